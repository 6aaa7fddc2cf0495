"""Substring deduplication: remove repeated passages, found by doubling the window at each level.

Every full-length window of words starts as a candidate and is tested using a short anchor window
inside it. If the anchor is repeated, it is doubled in length and tested again, until it reaches the
full window length or no candidates remain. After each level, only the text segments that still
contain candidates are kept.

The initial anchor is the short window with the minimum hash. Identical windows select the same
anchor, so no duplicate is missed. Adjacent windows usually share an anchor, so the first level, the
only one that processes the whole corpus, shuffles about one row per dozen words (Schleimer,
Wilkerson and Aiken, "Winnowing", 2003).
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.llm.arrays import (
    WordSpans,
    binary_array,
    lengths_to_offsets,
    span_mask,
    flatten_bytes,
    flatten_lists,
    list_array,
    mix64,
    run_offsets,
    struct_array,
    chunk_text_batches,
    text_portions,
    hash_windows,
)
from rosterfold.llm.columns import wrap_row, document_key, unwrap_row, sanitize_text
from rosterfold.llm.groups import attach, filter_unique_keys
from rosterfold.runtime.scratch import materialize, materialize_result

_SEGMENT_SCHEMA = "doc long, first long, words long, text string"
_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_substrings(
    documents: DataFrame, window: int = 35, min_window: int = 8
) -> DataFrame:
    """Remove every word covered by a repeated sequence of `window` words.

    Words are split on ASCII whitespace and compared without normalization. A window is repeated if
    the same words occur at another position, in the same or another document, and all occurrences
    are removed. Full windows are compared by a 128-bit hash. `min_window` is the lower bound on the
    initial anchor length and affects only performance.

    In the output, `text` is the remaining text, with the whitespace around each removed span kept.
    `n_words` is the original word count, `n_removed` is the number of words removed, and `removed`
    lists their zero-based, end-exclusive ranges. Texts that are null, empty or shorter than a window
    are unchanged. Ids may be null or non-unique; duplicate rows count as repeated text. Long texts
    are never truncated, and empty input gives empty output. Existing columns with the output names
    are overwritten; others are preserved.
    """
    if window < 1:
        raise ValueError(f"a window has at least one word, not {window}")
    keyed = wrap_row(documents, doc=document_key(documents), text=sanitize_text())
    repeated_spans = materialize_result(
        documents.sparkSession,
        lambda: _find_repeated_spans(keyed, level_lengths(window, min_window)),
    )
    deduped = attach(keyed, repeated_spans, "doc").select(
        "row",
        _remove_spans_udf(
            sanitize_text("row.text"), "spans.first", "spans.words"
        ).alias("cut"),
    )
    return unwrap_row(
        deduped,
        text=F.when(F.col("row.text").isNotNull(), F.col("cut.text")),
        **{name: F.col("cut")[name] for name in ("n_words", "n_removed", "removed")},
    )


def level_lengths(window: int, min_window: int) -> list[int]:
    """Return each level's window length in ascending order, by repeatedly halving `window`."""
    half = (window + 1) // 2
    return (
        [*level_lengths(half, min_window), window]
        if min_window <= half < window
        else [window]
    )


def _find_repeated_spans(texts: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return each `doc` that has repeated windows, with the word `spans` they cover."""
    segments = texts.selectExpr("doc", "0L AS first", "text")
    for level in range(len(lengths)):
        # One hash is enough before the last level, where a collision only delays pruning a candidate.
        keys = ["hash", "second_hash"] if level == len(lengths) - 1 else ["hash"]
        windows = segments.select("doc", "first", "text").mapInArrow(
            partial(_emit_anchor_windows, lengths=lengths, level=level, keys=keys),
            ", ".join(f"{name} long" for name in ["doc", "first", "place", *keys]),
        )
        unique_by_segment = filter_unique_keys(windows, keys).groupBy("doc", "first")
        unique_positions = unique_by_segment.agg(
            F.collect_list("place").alias("single")
        )
        annotated = attach(segments, unique_positions, "doc", "first")
        prune_segments = partial(_emit_candidate_segments, lengths=lengths, level=level)
        segments = materialize(annotated.mapInArrow(prune_segments, _SEGMENT_SCHEMA))
        if segments.isEmpty():
            break
    return segments.groupBy("doc").agg(
        F.collect_set(F.struct("first", "words")).alias("spans")
    )


def _anchors(
    hashes: np.ndarray, candidates: np.ndarray, lengths: Sequence[int], level: int
) -> np.ndarray:
    """Return the start index of each candidate's anchor window at the given level."""
    full_length = lengths[-1]
    if lengths[level] == full_length:
        return candidates
    # Pack the position into the low bits so that the sliding minimum also gives the argmin.
    min_hashes = hash_windows(hashes, lengths[0]) << 32
    min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
    width = 1
    target_width = full_length - lengths[0] + 1
    while width < target_width:
        step = min(width, target_width - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    anchors = (min_hashes[candidates] & 0xFFFFFFFF).astype(np.int64)

    for length, next_length in pairwise(lengths[: level + 1]):
        extended_left = np.maximum(anchors + length - next_length, candidates)
        anchors = np.where(
            anchors + next_length <= candidates + full_length, anchors, extended_left
        )
    return anchors


def _emit_anchor_windows(
    batches: Iterator[pa.RecordBatch],
    lengths: Sequence[int],
    level: int,
    keys: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per anchor window, with its hashes and its word offset (`place`) in the segment."""
    for segments in chunk_text_batches(batches):
        words = WordSpans.of(segments["text"])
        hashes = words.hashes()
        is_anchor = np.zeros(len(hashes), bool)
        is_anchor[_anchors(hashes, words.windows(lengths[-1])[1], lengths, level)] = (
            True
        )
        starts = np.flatnonzero(is_anchor)
        segment_idx = np.searchsorted(words.bounds, starts, side="right") - 1

        columns = {name: segments[name].take(segment_idx) for name in ("doc", "first")}
        columns["place"] = starts - words.bounds[segment_idx]
        for key in keys:
            columns[key] = hash_windows(hashes, lengths[level])[starts].view(np.int64)
            hashes = mix64(hashes)
        yield pa.record_batch(columns)


def _emit_candidate_segments(
    batches: Iterator[pa.RecordBatch], lengths: Sequence[int], level: int
) -> Iterator[pa.RecordBatch]:
    """Emit one segment per run of consecutive candidates whose anchors repeat (are not in `single`)."""
    for segments in chunk_text_batches(batches):
        words = WordSpans.of(segments["text"])
        unique_positions, offsets = flatten_lists(segments["single"])
        is_repeated = np.ones(len(words.starts), bool)
        is_repeated[
            np.repeat(words.bounds[:-1], np.diff(offsets)) + unique_positions
        ] = False

        segment_idx, candidates = words.windows(lengths[-1])
        keep_mask = is_repeated[_anchors(words.hashes(), candidates, lengths, level)]
        segment_idx = segment_idx[keep_mask]
        candidates = candidates[keep_mask]
        runs = run_offsets(segment_idx, candidates - np.arange(len(candidates)))
        segment_idx = segment_idx[runs[:-1]]
        first_word = candidates[runs[:-1]]
        word_counts = np.diff(runs) + lengths[-1] - 1
        byte_spans = zip(
            words.starts[first_word], words.ends[first_word + word_counts - 1]
        )
        yield pa.record_batch(
            {
                "doc": segments["doc"].take(segment_idx),
                "first": segments["first"].to_numpy()[segment_idx]
                + first_word
                - words.bounds[segment_idx],
                "words": word_counts,
                "text": pa.array(
                    [words.data[start:end].tobytes() for start, end in byte_spans],
                    pa.string(),
                ),
            }
        )


def _remove_spans_udf(text: Column, starts_col: str, lengths_col: str) -> Column:
    def remove_spans(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
        chunks = text_portions(texts)
        return pa.concat_arrays(
            [
                _remove_spans(texts[chunk], starts[chunk], lengths[chunk])
                for chunk in chunks
            ]
        )

    return F.arrow_udf(remove_spans, _REMOVAL_SCHEMA)(text, starts_col, lengths_col)


def _remove_spans(
    texts: pa.Array, span_starts: pa.Array, span_lengths: pa.Array
) -> pa.Array:
    """Remove the given word spans from each text. Spans may overlap."""
    words = WordSpans.of(texts)
    (starts, offsets), (lengths, _) = flatten_lists(span_starts), flatten_lists(
        span_lengths
    )
    starts = starts + np.repeat(words.bounds[:-1], np.diff(offsets))
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
    np.add.at(coverage_deltas, starts, 1)
    np.add.at(coverage_deltas, starts + lengths, -1)

    removed_idx = np.flatnonzero(np.cumsum(coverage_deltas))
    text_idx = np.searchsorted(words.bounds, removed_idx, side="right") - 1
    runs = run_offsets(text_idx, removed_idx - np.arange(len(removed_idx)))
    text_idx = text_idx[runs[:-1]]
    first_word = removed_idx[runs[:-1]]
    end_word = removed_idx[runs[1:] - 1] + 1
    text_run_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))

    byte_starts = words.starts[first_word]
    byte_ends = words.ends[end_word - 1]
    retained_bytes = words.data[~span_mask(len(words.data), byte_starts, byte_ends)]
    retained_offsets = (
        flatten_bytes(texts)[1]
        - lengths_to_offsets(byte_ends - byte_starts)[text_run_offsets]
    )
    ranges = struct_array(
        start=first_word - words.bounds[text_idx], end=end_word - words.bounds[text_idx]
    )
    return struct_array(
        text=binary_array(retained_bytes, retained_offsets).view(pa.string()),
        n_words=words.counts(),
        n_removed=np.diff(runs[text_run_offsets]),
        removed=list_array(ranges, text_run_offsets),
    )
