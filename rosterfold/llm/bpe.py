"""Byte-level BPE encoding and decoding with a two-tier lookup.

A regex splits each text into pre-tokens. A minimal perfect hash resolves those that exactly match
a vocabulary entry. The others start as a linked list of bytes, and a heap gives the next pair to
merge, so even a very long pre-token takes O(n log n).
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from rosterfold.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    is_space,
    slice_by_size,
    struct_array,
    text_portions,
)
from rosterfold.llm.columns import wrap_row, unwrap_row, sanitize_text
from rosterfold.llm.perfect_hash import PerfectHash
from rosterfold.llm.token_cache import (
    TOKEN_IDS_TYPE,
    TokenCache,
    concat_lists,
    cache_per_worker,
)

# The GPT-2 pre-tokenization pattern, which GPT-2-style byte-level vocabularies are trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Re-splitting a word is much cheaper than re-merging its bytes, so the word cache is smaller.
_WORD_CACHE_SIZE = 400_000
_IDS_PER_BATCH = 2**19


class Vocabulary:
    """A mapping of tokens to ranks. A rank is both the token's id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold every single byte")
        self._ranks = dict(ranks)
        self._tokens = pa.array(ranks.keys(), pa.binary())
        self._ids = pa.array(ranks.values(), pa.int32())
        self._table = PerfectHash(self._tokens)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token."""
        positions = self._table.find(pre_tokens)
        exact_match_ids = np.where(
            positions < 0, -1, self._ids.to_numpy()[positions]
        ).tolist()
        pairs = zip(exact_match_ids, pre_tokens.to_numpy(zero_copy_only=False))
        return pa.array(
            [self._merge(data) if rank < 0 else [rank] for rank, data in pairs],
            TOKEN_IDS_TYPE,
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to bytes, or to null if it is null or contains an unknown id."""
        tokens = self._tokens.take(pc.index_in(id_lists.flatten(), self._ids))
        list_offsets = lengths_to_offsets(_list_lengths(id_lists))
        data, token_offsets = flatten_bytes(tokens.fill_null(b""))
        unknown_counts = np.diff(
            np.searchsorted(np.flatnonzero(tokens.is_null()), list_offsets)
        )
        is_valid = pc.and_(id_lists.is_valid(), unknown_counts == 0)
        return pc.if_else(
            is_valid, binary_array(data, token_offsets[list_offsets]), None
        )

    def _merge(self, data: bytes) -> list[int]:
        """Merge the lowest-rank adjacent pair, leftmost first, until no pair forms a token."""
        get_rank, size = self._ranks.get, len(data)
        # Parts are indexed by start offset. A part merged into its left neighbour has end -1.
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(data[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, -1, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heappush(heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heappush(heap, (rank, start, ends[end]))

        ids, start = [], 0
        while start < size:
            ids.append(get_rank(data[start : ends[start]]))
            start = ends[start]
        return ids


class Encoder:
    """A text encoder that caches the token ids of common words and merged pre-tokens."""

    def __init__(self, vocabulary: Vocabulary):
        # This regex engine recognizes the same Unicode letters and digits as the one in tiktoken.
        self._splitter = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
        self._vocabulary = vocabulary
        self._words = TokenCache(_WORD_CACHE_SIZE)
        self._pre_tokens = TokenCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        data, offsets = flatten_bytes(texts)
        # The pattern always starts a new match at a space that is not followed by whitespace.
        space_positions = np.flatnonzero(data[:-1] == 0x20)
        next_bytes = data[space_positions + 1]
        split_mask = np.zeros(len(data), bool)
        split_mask[space_positions] = ~(
            is_space(next_bytes) | np.isin(next_bytes, _MULTIBYTE_SPACE_LEAD_BYTES)
        )
        return self._words.encode_texts(data, offsets, split_mask, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        split = self._splitter.pre_tokenize_str
        word_strings = words.view(pa.string()).to_numpy(zero_copy_only=False)
        matches = [[match for match, _ in split(word)] for word in word_strings]
        pre_tokens = pa.array(chain.from_iterable(matches), pa.binary())
        ids = self._pre_tokens.encode(pre_tokens, self._vocabulary.encode)
        return concat_lists(ids, lengths_to_offsets(list(map(len, matches))))


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document's full `text` into a `token_ids` column.

    Special tokens are not recognized and are encoded as ordinary text. Null or empty text yields no
    ids. Each row is encoded independently of other rows and columns, without a shuffle, so duplicate
    rows get identical ids and empty input gives empty output. There is no limit on text length, and
    an existing `token_ids` column is overwritten.
    """
    get_encoder = cache_per_worker(documents.sparkSession, lambda: Encoder(vocabulary))
    encode_udf = _chunked_arrow_udf(
        lambda texts: get_encoder().encode(texts), text_portions, "array<int>"
    )
    return documents.withColumn("token_ids", encode_udf(sanitize_text()))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `token_ids` into a binary `decoded` column.

    The result is null if the list is null, or contains a null or an out-of-vocabulary id.
    """
    decode_udf = _chunked_arrow_udf(
        vocabulary.decode,
        lambda id_lists: slice_by_size(_list_lengths(id_lists), _IDS_PER_BATCH),
        "binary",
    )
    return df.withColumn("decoded", decode_udf(F.col("token_ids")))


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply `encode` and then `decode`, using one Python worker per task instead of two."""
    get_encoder = cache_per_worker(documents.sparkSession, lambda: Encoder(vocabulary))

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = get_encoder().encode(texts)
        return struct_array(token_ids=ids, decoded=vocabulary.decode(ids))

    round_trip_udf = _chunked_arrow_udf(
        encode_and_decode, text_portions, "token_ids array<int>, decoded binary"
    )
    wrapped = wrap_row(documents, both=round_trip_udf(sanitize_text()))
    return unwrap_row(
        wrapped, token_ids=F.col("both.token_ids"), decoded=F.col("both.decoded")
    )


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _chunked_arrow_udf(
    func: Callable[[pa.Array], pa.Array],
    chunker: Callable[[pa.Array], Iterator[slice]],
    result_type: str,
) -> Callable[[Column], Column]:
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (func(batch[chunk]) for batch in batches for chunk in chunker(batch))

    # The optimizer would duplicate a deterministic UDF in every filter and call that uses its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()
