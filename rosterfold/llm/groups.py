"""Skew-resistant group operations that stay distributed across tasks regardless of group size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterfold.llm.arrays import run_offsets
from rosterfold.runtime import limits

# Approximate number of members per tile side when a group is split for pairwise comparison.
TILE_MEMBERS = limits.Limit("spark.rosterfold.llm.tileMembers", 128)


def attach(
    texts: DataFrame, metadata: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join narrow per-document `metadata` to rows that contain text, without sorting the texts.

    The metadata grows with the corpus, so this uses a shuffle hash join and never a broadcast.
    """
    return texts.join(metadata.hint("shuffle_hash"), list(keys), how)


def filter_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-key columns of the rows whose key occurs exactly once.

    This uses a single aggregation, so each task shuffles only one row for a hot key.
    """
    value_columns = [column for column in df.columns if column not in keys]
    key_counts = df.groupBy(*keys).agg(
        F.count("*").alias("holders"),
        *(F.min(column).alias(column) for column in value_columns),
    )
    return key_counts.where("holders = 1").select(value_columns)


def rank_within_groups(
    rows: DataFrame,
    group_keys: Sequence[str],
    fraction: Column,
    tiebreakers: Sequence[Column | str],
) -> DataFrame:
    """Add each row's zero-based `rank` within its group and the `group_size`. Scans `rows` twice.

    Rows are ordered by `fraction`, which should be uniform over [0, 1], then by `tiebreakers`. The
    fraction range-partitions a group into slices that are sorted independently, and only the slice
    counts are combined.
    """
    sliced = rows.withColumn("fraction", fraction).withColumn(
        "slice", F.floor(F.col("fraction") * (2 * limits.get_shuffle_partitions(rows)))
    )
    group_window = Window.partitionBy(*group_keys)
    slice_keys = [*group_keys, "slice"]
    offsets = (
        sliced.groupBy(slice_keys)
        .count()
        .select(
            *slice_keys,
            (F.sum("count").over(group_window.orderBy("slice")) - F.col("count")).alias(
                "earlier"
            ),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    slice_rank = F.row_number().over(
        Window.partitionBy(slice_keys).orderBy("fraction", *tiebreakers)
    )
    ranked = sliced.join(offsets, slice_keys).withColumn(
        "rank", F.col("earlier") + slice_rank - 1
    )
    return ranked.select(*rows.columns, "rank", "group_size")


def replicate_to_tiles(
    members: DataFrame, id_column: str, num_hosts: Column, group_size: Column
) -> DataFrame:
    """Replicate group members to bounded-size tiles, pairing every `host` with every member once.

    A group has `group_size` members, of which `num_hosts` are hosts. Its tiles form a grid: each
    host is replicated across one row, and each member, as a `visitor`, down one column. A small
    group fits in a single `tile`.
    """
    tile_size = TILE_MEMBERS.of(members)
    height = F.ceil(num_hosts / tile_size)
    width = F.ceil(group_size / tile_size)
    row, column = (F.pmod(F.xxhash64(id_column), count) for count in (height, width))
    column_tiles = F.sequence(column, (height - 1) * width + column, width)
    row_tiles = F.sequence(row * width, row * width + width - 1)
    tiles = F.when(F.col("host"), F.array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    return members.withColumn("tile", F.explode(tiles)).withColumns(
        {
            "host": F.col("host") & (F.floor(F.col("tile") / width) == row),
            "visitor": F.col("tile") % width == column,
        }
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    function: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `function` to batches of complete, sorted groups, along with the group offsets.

    Keys must be numeric and groups bounded in size. Unlike `applyInArrow`, this has no per-group
    overhead, and partitions that are small in bytes are not coalesced.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            offsets = run_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
            pending = [batch[offsets[-1] :]]
            if len(offsets) > 1:
                yield from function(batch[: offsets[-1]], offsets)
        for batch in pending:
            yield from function(batch, np.array([0, len(batch)]))

    partitioned = rows.repartition(limits.get_shuffle_partitions(rows), *keys)
    return partitioned.sortWithinPartitions(*keys, *order).mapInArrow(
        process_partition, schema
    )
