"""Exact set-similarity self-join using Voronoi partitioning under Jaccard distance.

A region is joined by sampling pivots, computing each member's distance to them, and partitioning
the members into the pivots' Voronoi cells. A cell's primary members are its hosts; members
replicated into it for comparison are its guests. By the triangle inequality, a member can only have
a match in another cell if that pivot is at most twice the radius further away than its own. It is
replicated to those cells, unless it lies more than the radius beyond all their hosts. Each cell is
then processed recursively as a region until no hosts remain (Jacox and Samet, "Metric Space
Similarity Joins", 2008; Das Sarma, He and Chaudhuri, "ClusterJoin", 2014).

Every matching pair (a link) is found by comparing a member with a pivot. Guests of a region need
not be compared with each other. Oversized regions are split by Spark, one level at a time; the rest
recurse within a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    list_array,
    mix64,
    slice_by_size,
)
from rosterfold.llm.groups import TILE_MEMBERS, map_groups, replicate_to_tiles
from rosterfold.operators.joins import lookup
from rosterfold.operators.windows import top_per_key
from rosterfold.runtime.scratch import materialize

NUM_PIVOTS = 8

# A cell retaining more than this fraction of its region's hosts is tiled instead of split again.
_MAX_KEPT_SHARE = 0.75
# Tolerance added to distance windows, well above any rounding error.
_EPSILON = 1e-9
_ELEMENTS_PER_BATCH = 2**19
_PLACEMENT_SCHEMA = (
    "region long, size long, node long, host boolean, pivot boolean, settled boolean, "
    "linked array<long>, home long, distances array<double>"
)


def intersection_sizes(sets: pa.Array, pivots: pa.Array) -> np.ndarray:
    """Return the size of each set's intersection with each pivot. Sets must be non-empty."""
    elements, offsets = flatten_lists(pivots)
    vocabulary, inverse = np.unique(elements, return_inverse=True)
    membership = np.zeros((len(vocabulary) + 1, len(pivots)), np.int32)
    membership[inverse, np.repeat(np.arange(len(pivots)), np.diff(offsets))] = 1

    def count_shared(batch: slice) -> np.ndarray:
        elements, offsets = flatten_lists(sets[batch])
        indices = np.searchsorted(vocabulary, elements)
        indices[vocabulary.take(indices, mode="clip") != elements] = len(vocabulary)
        return np.add.reduceat(membership[indices], offsets[:-1])

    return np.vstack(
        [
            count_shared(batch)
            for batch in slice_by_size(_set_sizes(sets), _ELEMENTS_PER_BATCH)
        ]
    )


@dataclass(frozen=True)
class Placement:
    """Pivot distances and cell assignments for a region: one row per member, one column per pivot.

    `home` is the index of the nearest pivot. `settled` marks members known to be connected to the
    first pivot, and therefore to each other.
    """

    linked: np.ndarray
    home: np.ndarray
    distances: np.ndarray
    settled: np.ndarray

    @classmethod
    def of(
        cls, nodes: np.ndarray, sets: pa.Array, pivots: np.ndarray, threshold: Fraction
    ) -> Placement:
        intersections = intersection_sizes(sets, sets.take(pivots)).astype(np.int64)
        unions = _set_sizes(sets)[:, None] + _set_sizes(sets)[pivots] - intersections
        linked = intersections * threshold.denominator >= unions * threshold.numerator
        distances = 1 - intersections / unions
        # Break ties by hash so that members equidistant from several pivots are spread evenly.
        jitter = mix64(mix64(nodes)[:, None] ^ mix64(nodes[pivots])) * (
            _EPSILON / 2.0**70
        )
        settled = linked[:, linked[pivots[0]]].any(axis=1)
        return cls(linked, (distances + jitter).argmin(axis=1), distances, settled)


@dataclass(frozen=True)
class MetricJoin:
    """Finds pairs of sets whose Jaccard similarity is at least `threshold`.

    Unless `every_link` is set, it emits only enough pairs to produce the same connected components:
    when most of a region is settled, the unsettled members become its hosts. A large cluster of
    near-duplicates then takes linear time.
    """

    threshold: Fraction
    every_link: bool

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance of a matching pair."""
        return float(1 - self.threshold) + _EPSILON

    def join_region(
        self, nodes: np.ndarray, hosts: np.ndarray, sets: pa.Array
    ) -> np.ndarray:
        """Self-join one region in memory and return one pair of matching nodes per row."""
        pairs = [np.empty((0, 2), np.int64)]
        stack = [(np.arange(len(nodes)), hosts)]
        while stack:
            members, is_host = stack.pop()
            pivots = np.flatnonzero(is_host)[:NUM_PIVOTS]
            if len(members) < 2 or not len(pivots):
                continue
            placement = Placement.of(
                nodes[members], sets.take(members), pivots, self.threshold
            )
            member_idx, pivot_idx = np.nonzero(placement.linked)
            pairs.append(
                nodes[members][np.column_stack([member_idx, pivots[pivot_idx]])]
            )

            non_pivot = np.ones(len(members), bool)
            non_pivot[pivots] = False
            is_host = is_host & non_pivot
            unsettled = ~placement.settled & non_pivot
            if not self.every_link and unsettled.sum() < is_host.sum():
                is_host = unsettled
            window = placement.distances.min(axis=1) + 2 * self.radius
            for cell in np.unique(placement.home[is_host]):
                is_cell_host = is_host & (placement.home == cell)
                distance = placement.distances[:, cell]
                in_range = distance <= np.minimum(
                    window, distance[is_cell_host].max() + self.radius
                )
                in_cell = non_pivot & in_range & (~is_host | (placement.home <= cell))
                stack.append((members[in_cell], is_cell_host[in_cell]))
        return np.vstack(pairs)

    def join_tiles(
        self, batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the matching pairs of the consecutive regions delimited by `offsets`."""
        nodes = batch["node"].to_numpy()
        is_host = np.asarray(batch["host"])
        sets = batch["elements"]
        pairs = [
            self.join_region(nodes[a:b], is_host[a:b], sets[a:b])
            for a, b in pairwise(offsets)
        ]
        yield pa.record_batch(list(np.vstack(pairs).T), ["node", "other"])

    def measure_slices(
        self, batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the placements for each region slice. Every slice must start with its pivots."""
        for start, end in pairwise(offsets):
            chunk = batch[start:end]
            nodes = chunk["node"].to_numpy()
            pivots = np.flatnonzero(chunk["draw"].is_valid())
            placement = Placement.of(nodes, chunk["elements"], pivots, self.threshold)
            linked_pivots = nodes[np.nonzero(placement.linked)[1]]
            result = pa.record_batch(
                {
                    **{
                        name: chunk[name] for name in ("region", "size", "node", "host")
                    },
                    "pivot": np.isin(nodes, nodes[pivots]),
                    "settled": placement.settled,
                    "linked": list_array(
                        linked_pivots, lengths_to_offsets(placement.linked.sum(axis=1))
                    ),
                    "home": placement.home,
                    "distances": placement.distances.tolist(),
                }
            )
            yield result[len(pivots) :]


def join_regions(regions: DataFrame, sets: DataFrame, join: MetricJoin) -> DataFrame:
    """Return matching (`node`, `other`) pairs with `other` < `node`, possibly with duplicates.

    `regions` has distinct (`region`, `node`) rows with a `host` flag, and `sets` has the `elements`
    of each `node`. Both are read several times. A host whose id equals its region id is that
    region's first pivot.
    """
    levels = []
    regions = regions.withColumn("hosts_before", F.lit(float("inf")))
    needs_split = F.col("hosts").between(
        TILE_MEMBERS.of(sets) + 1, _MAX_KEPT_SHARE * F.col("hosts_before")
    )
    while not (sized := _with_region_sizes(regions)).where(needs_split).isEmpty():
        levels.append(
            materialize(_compute_placements(sized.where(needs_split), sets, join))
        )
        regions = _split_into_cells(levels[-1], join).unionByName(
            sized.where(~needs_split).drop("size", "hosts")
        )
        if not join.every_link:
            regions = _demote_settled_hosts(regions, reduce(DataFrame.union, levels))

    members = sized.join(sets.select("node", "elements"), "node")
    tiles = replicate_to_tiles(members, "node", F.col("hosts"), F.col("size"))
    tile_pairs = map_groups(
        tiles.select("region", "tile", "node", "host", "elements"),
        ["region", "tile"],
        _pivot_order(),
        join.join_tiles,
        "node long, other long",
    )
    pivot_pairs = (level.select("node", F.explode("linked")) for level in levels)
    return (
        reduce(DataFrame.union, pivot_pairs, tile_pairs)
        .where("node != other")
        .selectExpr("greatest(node, other) AS node", "least(node, other) AS other")
    )


def _with_region_sizes(regions: DataFrame) -> DataFrame:
    """Add each region's `size` and `hosts` count, dropping regions with no pairs to compare."""
    sizes = regions.groupBy("region").agg(
        F.count("*").alias("size"), F.count_if("host").alias("hosts")
    )
    return materialize(
        lookup(regions, sizes.where("hosts > 0 AND size > 1"), ["region"])
    )


def _pivot_order() -> list[Column]:
    return [
        F.col("node") != F.col("region"),
        F.xxhash64("region", "node"),
        F.col("node"),
    ]


def _compute_placements(
    regions: DataFrame, sets: DataFrame, join: MetricJoin
) -> DataFrame:
    """Compute each member's placement in slices, replicating the pivots to every slice."""
    num_slices = F.ceil(F.col("size") / TILE_MEMBERS.of(sets))
    pivots = top_per_key(
        regions.where("host"), ["region"], _pivot_order(), NUM_PIVOTS, "draw"
    )
    pivot_slices = F.when(
        F.col("draw").isNotNull(), F.sequence(F.lit(0).cast("long"), num_slices - 1)
    )
    sliced = (
        pivots.unionByName(regions, allowMissingColumns=True)
        .join(sets.select("node", "elements"), "node")
        .withColumn(
            "slice",
            F.explode(
                pivot_slices.otherwise(F.array(F.pmod(F.hash("node"), num_slices)))
            ),
        )
        .select("region", "size", "slice", "draw", "node", "host", "elements")
    )
    order = [F.asc_nulls_last("draw")]
    return map_groups(
        sliced, ["region", "slice"], order, join.measure_slices, _PLACEMENT_SCHEMA
    )


def _split_into_cells(placements: DataFrame, join: MetricJoin) -> DataFrame:
    """Build the next level's regions. Hosts are replicated only to higher-numbered cells."""
    non_pivots = placements.where("NOT pivot")

    def summarize_hosts(is_host: Column) -> Column:
        extents = (
            F.max(F.when(is_host & (F.col("home") == cell), F.get("distances", cell)))
            for cell in range(NUM_PIVOTS)
        )
        return F.struct(
            F.count_if(is_host).alias("hosts"), F.array(*extents).alias("extents")
        )

    host_stats = non_pivots.groupBy("region").agg(
        summarize_hosts(F.col("host")).alias("kept"),
        summarize_hosts(~F.col("settled")).alias("swapped"),
    )
    should_swap = f"{not join.every_link} AND swapped.hosts < kept.hosts"
    return (
        lookup(non_pivots, host_stats, ["region"])
        .withColumn("host", F.expr(f"IF({should_swap}, NOT settled, host)"))
        .selectExpr("*", "posexplode(distances) AS (cell, distance)")
        .where("NOT host OR home <= cell")
        .where(f"distance <= array_min(distances) + {2 * join.radius}D")
        .where(
            f"distance <= IF({should_swap}, swapped, kept).extents[cell] + {join.radius}D"
        )
        .selectExpr(
            "xxhash64(region, cell) AS region",
            "node",
            "host AND home = cell AS host",
            "double(kept.hosts) AS hosts_before",
        )
    )


def _demote_settled_hosts(regions: DataFrame, placements: DataFrame) -> DataFrame:
    """Make each region's largest already-connected cluster its guests, if that reduces hosts."""
    largest_cluster = F.max_by("region", F.struct("size", "region")).alias("crowd")
    clusters = placements.where("settled").groupBy("node").agg(largest_cluster)
    members = materialize(regions.join(clusters, "node", "left"))
    main_clusters = (
        members.groupBy("region", "crowd")
        .agg(F.count("*").alias("size"), F.count_if("host").alias("hosts"))
        .groupBy("region")
        .agg(
            F.expr("max(struct(size, crowd)) FILTER (WHERE crowd IS NOT NULL) AS main"),
            F.expr("sum(size - hosts) AS guests"),
        )
        .where("main.size > guests")
    )
    is_host = F.expr("IF(main IS NULL, host, crowd IS DISTINCT FROM main.crowd)")
    joined = lookup(members, main_clusters, ["region"], "left")
    return joined.withColumn("host", is_host).select(regions.columns)


def _set_sizes(sets: pa.Array) -> np.ndarray:
    return np.diff(sets.offsets.to_numpy()).astype(np.int64)
