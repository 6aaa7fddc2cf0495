"""Exact similarity self-join of lines under an edit distance threshold.

With k edits allowed, a line is split into k + 1 segments, so any similar line contains one of them
unchanged at nearly the same position. Lines are indexed by length and segment, and probe the index
with their substrings at those positions (Li, Deng, Wang and Feng, "Pass-Join", 2011). Lengths are
rounded down and the later segments are aligned to the end of the line, so that one set of probes
covers matches of several lengths. Candidate pairs in a bucket are verified in bounded-size tiles.

Lines generated from one template would all collide on its segments, causing skew. They are split
again into many short segments and indexed by the k + 1 rarest, which cover the parts that differ.
If the lines differ too little for this to reduce the cost, the original buckets are used.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterfold.llm.arrays import (
    flatten_bytes,
    flatten_code_points,
    mix64,
    slice_by_size,
    hash_spans,
    expand_lengths,
    chunk_text_batches,
)
from rosterfold.llm.edit_distance import MAX_EDITS, banded_distances
from rosterfold.llm.groups import TILE_MEMBERS, map_groups, replicate_to_tiles
from rosterfold.operators.joins import lookup
from rosterfold.runtime import limits
from rosterfold.runtime.scratch import materialize

# Lines in a bucket larger than this are split again into finer segments.
SEGMENT_LINES = limits.Limit("spark.rosterfold.llm.maxSegmentLines", 1000)

_FINE_WIDTH = 5
_BYTES_AT_A_TIME = 2**18
_PAIRS_AT_A_TIME = 2**16


@dataclass(frozen=True)
class EditTolerance:
    """Allow one edit per `characters_per_edit` characters of the shorter line, up to `max_edits`."""

    max_edits: int = 3
    characters_per_edit: int = 10

    def __post_init__(self):
        if not 0 <= self.max_edits <= MAX_EDITS or self.characters_per_edit < 2:
            raise ValueError(
                f"allow 0 to {MAX_EDITS} edits, at most one per two characters"
            )

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        return np.minimum(lengths // self.characters_per_edit, self.max_edits)


class Probes(NamedTuple):
    """Substring probes: source `line`, hash `bucket`, and whether it is the line's `own` segment."""

    line: np.ndarray
    bucket: np.ndarray
    own: np.ndarray


def signatures(lines: pa.Array, tolerance: EditTolerance) -> Probes:
    """Build probes by splitting each line into k + 1 segments, where k edits are allowed."""
    builder = _ProbeBuilder(lines)
    for rows, rounded_lengths, edits, is_own in _segment_layouts(
        builder.lengths, tolerance
    ):
        width = rounded_lengths // (edits + 1)
        for segment in range(edits + 1):
            # Some unchanged segment has no more edits on each side than segments on that side.
            segments_after = edits - segment
            end_aligned_start = builder.lengths[rows] - (segments_after + 1) * width
            start = segment * width if segment <= segments_after else end_aligned_start
            index = mix64(mix64((rounded_lengths << 8) + edits) + segment)
            builder.probe(
                rows, start, width, index, is_own, reach=min(segment, segments_after)
            )
    return builder.probes()


def fine_signatures(lines: pa.Array, tolerance: EditTolerance) -> Probes:
    """Build probes from many short segments per line, any k + 1 of which suffice for k edits."""
    builder = _ProbeBuilder(lines)
    for rows, rounded_lengths, edits, is_own in _segment_layouts(
        builder.lengths, tolerance
    ):
        width = np.minimum(rounded_lengths // (edits + 1), _FINE_WIDTH)
        line, segment = expand_lengths(
            np.maximum(builder.lengths[rows] // np.maximum(width, 1), 1)
        )
        index = mix64(
            mix64((rounded_lengths[line] << 8) + edits) - segment.astype(np.uint64) - 1
        )
        builder.probe(
            rows[line],
            segment * width[line],
            width[line],
            index,
            is_own[line],
            reach=edits,
        )
    return builder.probes()


def similar_lines(
    lines: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Return each pair of similar lines once, as `id`, the smaller `other` id, and `edits`.

    `lines` must have a unique, orderable `id` and a `text`, both non-null. It is scanned repeatedly.
    """
    entries = _bucket_entries(lines, tolerance)
    return _verify_candidates(
        entries.withColumn("wanted", F.lit(True)), lines, tolerance
    ).distinct()


def lines_with_predecessor(
    lines: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Return the distinct `id`s of `similar_lines` without enumerating all pairs in large buckets.

    In a large bucket, every line is first compared with the line that has the smallest id. Lines
    matched in this pass no longer need to be compared with each other.
    """
    entries = _bucket_entries(lines, tolerance)
    large = entries.where(F.col("size") > TILE_MEMBERS.of(lines))
    matched_ids = lines.select("id").limit(0)
    if not large.isEmpty():
        with_min_id = lookup(
            large,
            large.groupBy("bucket").agg(F.min("id").alias("earliest")),
            ["bucket"],
        )
        pairs = _verify_candidates(
            with_min_id.withColumn("wanted", F.expr("id = earliest")), lines, tolerance
        )
        matched_ids = materialize(pairs.select("id").distinct())
    flagged = entries.join(matched_ids.withColumn("wanted", F.lit(False)), "id", "left")
    pairs = _verify_candidates(flagged.fillna(True, "wanted"), lines, tolerance)
    return pairs.select("id").union(matched_ids).distinct()


class _ProbeBuilder:
    """Accumulates probes for a batch of lines. Positions and `lengths` are in code points."""

    def __init__(self, lines: pa.Array):
        self._data, byte_offsets = flatten_bytes(lines)
        self._byte_of = np.append(
            np.flatnonzero((self._data & 0xC0) != 0x80), len(self._data)
        )
        self._bounds = np.searchsorted(self._byte_of, byte_offsets)
        self._found = [
            Probes(np.empty(0, np.intp), np.empty(0, np.int64), np.empty(0, bool))
        ]
        self.lengths = np.diff(self._bounds)

    def probe(
        self,
        line: np.ndarray,
        start: np.ndarray,
        width: np.ndarray,
        index: np.ndarray,
        is_own: np.ndarray,
        reach: int,
    ) -> None:
        """Probe each `index` with the distinct substrings that begin within `reach` of `start`."""
        seen_hashes = []
        for shift in sorted(range(-reach, reach + 1), key=abs):
            offset = self._bounds[line] + np.clip(
                start + shift, 0, self.lengths[line] - width
            )
            hashes = hash_spans(
                self._data, self._byte_of[offset], self._byte_of[offset + width]
            )
            is_new = np.ones(len(line), bool)
            for previous in seen_hashes:
                is_new &= hashes != previous
            seen_hashes.append(hashes)
            bucket = (hashes ^ index).view(np.int64)
            self._found.append(
                Probes(line[is_new], bucket[is_new], is_own[is_new] & (shift == 0))
            )

    def probes(self) -> Probes:
        return Probes(*map(np.concatenate, zip(*self._found)))


def _segment_layouts(
    lengths: np.ndarray, tolerance: EditTolerance
) -> Iterator[tuple[np.ndarray, np.ndarray, int, np.ndarray]]:
    """Yield the segment layouts of each line and its possible shorter matches, by allowed edits.

    Each item is (line indices, rounded lengths, allowed edits, whether it is the line's own layout).
    """
    length_diffs = np.arange(tolerance.max_edits + 1)
    match_lengths = np.maximum(lengths[:, None] - length_diffs, 0)
    edits = tolerance.edits(match_lengths)
    dropped_bits = np.where(edits > 0, np.maximum(np.frexp(match_lengths)[1] - 3, 0), 0)
    rounded_lengths = match_lengths >> dropped_bits << dropped_bits
    is_needed = length_diffs <= edits
    is_needed[:, 1:] &= (np.diff(rounded_lengths) != 0) | (np.diff(edits) != 0)
    for num_edits in np.unique(edits[is_needed]).tolist():
        rows, columns = np.nonzero(is_needed & (edits == num_edits))
        yield rows, rounded_lengths[rows, columns], num_edits, columns == 0


def _bucket_entries(lines: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return the `id`s in each `bucket` where a probe hits another line's `indexed` segment."""
    entries = _filter_colliding_probes(_generate_probes(lines, signatures, tolerance))
    is_skewed = F.col("size") > SEGMENT_LINES.of(lines)
    skewed = entries.where(is_skewed)
    if skewed.isEmpty():
        return entries

    fine_probes = _generate_probes(
        lines.join(skewed, "id", "semi"), fine_signatures, tolerance
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("id").orderBy("count", "bucket")
    )
    segments = lookup(
        fine_probes.where("indexed"), fine_probes.groupBy("bucket").count(), ["bucket"]
    )
    reindexed = segments.withColumn(
        "indexed", rarity_rank <= tolerance.max_edits + 1
    ).drop("count")
    refined = _filter_colliding_probes(
        materialize(reindexed.unionByName(fine_probes.where("NOT indexed")))
    )
    return entries.where(~is_skewed).unionByName(min(skewed, refined, key=_cost))


def _cost(entries: DataFrame) -> float:
    """Estimate the verification cost in pairs. Shuffling a line to a tile counts as one tile row."""
    pairs_per_entry = F.greatest("segments", F.lit(float(TILE_MEMBERS.of(entries))))
    return entries.agg(F.sum(pairs_per_entry)).first()[0] or 0


def _generate_probes(
    lines: DataFrame,
    signature_fn: Callable[[pa.Array, EditTolerance], Probes],
    tolerance: EditTolerance,
) -> DataFrame:
    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches, _BYTES_AT_A_TIME):
            line, bucket, is_own = signature_fn(chunk["text"], tolerance)
            yield pa.record_batch(
                {"id": chunk["id"].take(line), "bucket": bucket, "indexed": is_own}
            )

    schema = lines.selectExpr(
        "id", "bigint(NULL) AS bucket", "boolean(NULL) AS indexed"
    ).schema
    return materialize(
        lines.select("id", "text").mapInArrow(compute_signatures, schema)
    )


def _filter_colliding_probes(probes: DataFrame) -> DataFrame:
    colliding_buckets = (
        probes.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.count_if("indexed").alias("segments"))
        .where("size > 1 AND segments > 0")
    )
    return materialize(lookup(probes, colliding_buckets, ["bucket"]))


def _verify_candidates(
    entries: DataFrame, lines: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """Return similar pairs, including all those in a bucket with a `wanted` line. May repeat pairs."""
    wanted_counts = entries.where("wanted").groupBy("bucket").count()
    # Each such pair has a wanted line and an indexed line, so use the smaller side as the hosts.
    members = (
        lookup(entries, wanted_counts, ["bucket"])
        .withColumn("host", F.expr("IF(count < segments, wanted, indexed)"))
        .join(lines.select("id", "text"), "id")
    )
    tiles = replicate_to_tiles(
        members, "id", F.least("count", "segments"), F.col("size")
    )
    return map_groups(
        tiles.select("bucket", "tile", "id", "text", "indexed", "host", "visitor"),
        ["bucket", "tile"],
        ["id"],
        partial(_verify_tiles, tolerance=tolerance),
        lines.selectExpr("id", "id AS other", "bigint(NULL) AS edits").schema,
    )


def _verify_tiles(
    rows: pa.RecordBatch, tile_bounds: np.ndarray, tolerance: EditTolerance
) -> Iterator[pa.RecordBatch]:
    code_points, offsets = flatten_code_points(rows["text"])
    lengths = np.diff(offsets)
    tile_sizes = np.diff(tile_bounds)
    is_indexed, is_host, is_visitor = (
        np.asarray(rows[name]) for name in ("indexed", "host", "visitor")
    )
    host_rows = np.flatnonzero(is_host)
    host_tiles = np.searchsorted(tile_bounds, host_rows, side="right") - 1

    for chunk in slice_by_size(tile_sizes[host_tiles], _PAIRS_AT_A_TIME):
        host_idx, position = expand_lengths(tile_sizes[host_tiles[chunk]])
        left = host_rows[chunk][host_idx]
        right = tile_bounds[host_tiles[chunk]][host_idx] + position
        allowed_edits = tolerance.edits(np.minimum(lengths[left], lengths[right]))
        # A pair of hosts is generated twice, once in each host's tile row, so keep only one.
        is_canonical = is_visitor[right] & (~is_host[right] | (right < left))
        is_candidate = is_canonical & (is_indexed[left] | is_indexed[right])
        left = left[is_candidate]
        right = right[is_candidate]
        allowed_edits = allowed_edits[is_candidate]
        edits = banded_distances(code_points, offsets, left, right, tolerance.max_edits)
        is_similar = edits <= allowed_edits
        yield pa.record_batch(
            {
                "id": rows["id"].take(np.maximum(left, right)[is_similar]),
                "other": rows["id"].take(np.minimum(left, right)[is_similar]),
                "edits": edits[is_similar],
            }
        )
