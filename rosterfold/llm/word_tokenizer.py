"""Cached word-level tokenization with `tokenizers`, encoding each distinct word only once."""

from collections.abc import Iterable
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rosterfold.llm.arrays import flatten_bytes, is_space
from rosterfold.llm.token_cache import TOKEN_IDS_TYPE, TokenCache

# Each fast path is enabled only if it matches the tokenizer's own output on this text.
_VALIDATION_TEXT = (
    "The quick brown fox's den, (jumps) over\n\ta LAZY dog:  3.14 naïve Straße; zu\r\n"
    "qvxzjk... it's é ́x ΟΔΟΣ 東京 a@b.example, end. "
)
_WORDS_PER_BATCH = 64


class WordTokenizer:
    """Produces the same token ids as the wrapped tokenizer, without special tokens.

    `tokenizer_json` is the content of a tokenizer's JSON file. Texts are split into words only if
    the tokenizer encodes whitespace-separated words independently; otherwise they are encoded
    whole.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = TokenCache()

        words = _VALIDATION_TEXT.split()
        plain_words = [
            word
            for word in words
            if word.isascii() and word.isalpha() and word.islower()
        ]
        self._by_word = (
            self._ids(words).flatten() == self._ids([_VALIDATION_TEXT]).flatten()
        )
        self._keeps_plain = self._ids(plain_words) == self._model_ids(plain_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        if not self._by_word:
            return self._ids(texts.to_pylist())
        data, offsets = flatten_bytes(texts)
        space_mask = is_space(data)
        normalized = np.where(space_mask, 0x20, data)
        return self._words.encode_texts(
            normalized, offsets, space_mask, self._encode_words
        )

    def _encode_words(self, raw_words: pa.Array) -> pa.Array:
        # Normalization and pre-tokenization cost more than the model and leave plain a-z words
        # unchanged, so those words go directly to the model.
        words = pc.ascii_ltrim(raw_words.view(pa.string()), " ")
        is_plain = np.asarray(pc.ascii_is_alpha(words)) & np.asarray(
            pc.ascii_is_lower(words)
        )
        is_plain &= self._keeps_plain
        strings = words.to_numpy(zero_copy_only=False)
        ids = pa.concat_arrays(
            [self._ids(strings[~is_plain]), self._model_ids(strings[is_plain])]
        )
        return ids.take(np.argsort(np.argsort(is_plain, stable=True)))

    def _ids(self, texts: Iterable[str]) -> pa.Array:
        encoded = (
            encoding.ids
            for batch in batched(texts, _WORDS_PER_BATCH)
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        )
        return pa.array(encoded, TOKEN_IDS_TYPE)

    def _model_ids(self, words: Iterable[str]) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        return pa.array(
            [[token.id for token in tokenize(word)] for word in words], TOKEN_IDS_TYPE
        )
