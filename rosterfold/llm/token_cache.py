"""Cache token ids so that each distinct word is tokenized once per Python worker."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from rosterfold.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    hash_values,
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Maps an array of byte strings to an array of token id lists.
Tokenize = Callable[[pa.Array], pa.Array]

# Space preallocated per word of cache capacity: about 60 bytes in total.
_SLOTS_PER_WORD = 3
_BYTES_PER_WORD = 16
_IDS_PER_WORD = 6


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file in the `TOKENIZER_DIR` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter that lazily creates one instance per worker, shared by that worker's tasks.

    The instance lives in a broadcast value, which a worker frees once its tasks no longer use it.
    """
    holder = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not holder.value:
            holder.value.append(factory())
        return holder.value[0]

    return get_or_create


def concat_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive offsets."""
    values, list_offsets = flatten_lists(lists)
    return list_array(values, list_offsets[offsets])


class _VarLengthBuffer:
    """Fixed-capacity, append-only storage for variable-length values. Entry 0 is an empty sentinel."""

    def __init__(self, capacity: int, mean_length: int, kind: type):
        self._values = np.empty(capacity * mean_length, kind)
        self._bounds = np.zeros(capacity + 2, np.int32)
        self.count = 1

    def contents(self) -> tuple[np.ndarray, np.ndarray]:
        return self._values, self._bounds[: self.count + 1]

    def has_room(self, values: np.ndarray, offsets: np.ndarray) -> bool:
        end = self._bounds[self.count] + len(values)
        return end <= len(self._values) and self.count + len(offsets) <= len(
            self._bounds
        )

    def add(self, values: np.ndarray, offsets: np.ndarray) -> None:
        start = self._bounds[self.count]
        self._values[start : start + len(values)] = values
        self._bounds[self.count : self.count + len(offsets)] = start + offsets
        self.count += len(offsets) - 1


class TokenCache:
    """Caches token ids for up to `capacity` words. Never evicts, since frequent words appear early."""

    def __init__(self, capacity: int = 1_500_000):
        # Free slots point to entry 0, the empty word.
        self._slots = np.zeros(capacity * _SLOTS_PER_WORD, np.int32)
        self._words = _VarLengthBuffer(capacity, _BYTES_PER_WORD, np.uint8)
        self._ids = _VarLengthBuffer(capacity, _IDS_PER_WORD, np.int32)

    def encode(self, words: pa.Array, tokenize: Tokenize) -> pa.Array:
        """Return the token ids of each word, calling `tokenize` only on distinct cache misses."""
        dict_encoded = words.dictionary_encode()
        distinct = dict_encoded.dictionary
        slots = (hash_values(distinct) % len(self._slots)).astype(np.intp)
        entries = self._slots[slots]
        cached_words = binary_array(*self._words.contents()).take(entries)
        misses = np.flatnonzero(pc.not_equal(cached_words, distinct))

        cached_ids = list_array(*self._ids.contents()).take(entries)
        ids = pa.concat_arrays([cached_ids, tokenize(distinct.take(misses))])
        indices = np.arange(len(distinct))
        indices[misses] = len(distinct) + np.arange(len(misses))

        to_insert = misses[entries[misses] == 0]
        new_words = flatten_bytes(distinct.take(to_insert))
        new_ids = flatten_lists(ids.take(indices[to_insert]))
        if self._words.has_room(*new_words) and self._ids.has_room(*new_ids):
            self._slots[slots[to_insert]] = self._words.count + np.arange(
                len(to_insert)
            )
            self._words.add(*new_words)
            self._ids.add(*new_ids)
        return ids.take(indices[dict_encoded.indices.to_numpy()])

    def encode_texts(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        split_mask: np.ndarray,
        tokenize: Tokenize,
    ) -> pa.Array:
        """Return the token ids of each text, starting a new word at each byte set in `split_mask`."""
        is_boundary = np.append(split_mask, True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids = self.encode(binary_array(data, word_offsets), tokenize)
        return concat_lists(ids, np.searchsorted(word_offsets, offsets))
