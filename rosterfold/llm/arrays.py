"""Vectorized NumPy helpers for processing Arrow batches of text within a task.

Variable-length values are stored contiguously in one flat array. Their offsets hold the start of
each value, followed by the end of the last one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task's working memory is a small multiple of this, or of its longest text.
CHUNK_BYTES = 2**21

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the offsets of values with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all `keys` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def expand_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given value lengths, return each element's parent index and position within that parent."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking the spans, which must be sorted and non-overlapping."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def slice_by_size(sizes: np.ndarray, target: int) -> Iterator[slice]:
    """Yield consecutive slices whose `sizes` sum to about `target`."""
    return (
        slice(*endpoints)
        for endpoints in pairwise(run_offsets(np.cumsum(sizes) // target))
    )


def text_portions(texts: pa.Array, target: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about `target` bytes without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), target)


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], target: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `target` bytes in their `text` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in text_portions(batch["text"], target)
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of a string array, which must not contain nulls."""
    utf32_bytes = flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) + _GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) // 8
    span_indices, block_indices = expand_lengths(extra_block_counts)
    block_starts = starts[long_spans][span_indices] + 8 * (block_indices + 1)
    blocks = (
        uint64_view[block_starts]
        & _LOW_BYTE_MASKS[np.minimum(ends[long_spans][span_indices] - block_starts, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(blocks ^ mix64(block_indices)),
        lengths_to_offsets(extra_block_counts)[:-1],
    )
    return mix64(hashes + lengths.astype(np.uint64))


def hash_values(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string or binary value."""
    data, offsets = flatten_bytes(values)
    return hash_spans(data, offsets[:-1], offsets[1:])


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of `length` hashes by repeatedly doubling the window size."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        window_size += step
        hashes = mix64(hashes[:-step] * _GAMMA + hashes[step:] + np.uint64(window_size))
    return hashes


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, tab, LF, vertical tab, form feed and CR."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch of texts. `bounds` holds each text's word offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordSpans:
        data, text_offsets = flatten_bytes(texts)
        in_word = ~is_space(data)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each `length`-word window within a text."""
        text_indices, positions = expand_lengths(
            np.maximum(self.counts() - length + 1, 0)
        )
        return text_indices, self.bounds[text_indices] + positions
