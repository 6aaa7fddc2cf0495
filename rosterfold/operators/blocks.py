"""Skew handling: separate oversized blocks, such as very large teams, from ones that fit a task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.runtime import limits

# Caps the list of hashes sent to every task. A longer list is treated as matching all blocks.
_MAX_LISTED_BLOCKS = 10_000


def block_hash(block_cols: Sequence[str]) -> Column:
    """Hash the values of `block_cols`, including nulls."""
    return F.xxhash64(F.lit(0), *block_cols).alias("block_hash")


def in_blocks(hashes: DataFrame, block_cols: Sequence[str]) -> Column | None:
    """Return a predicate for rows whose block hash is in the distinct `hashes`, or None if empty."""
    hash_values = [row[0] for row in hashes.take(_MAX_LISTED_BLOCKS + 1)]
    if len(hash_values) > _MAX_LISTED_BLOCKS:
        return F.lit(True)
    return block_hash(block_cols).isin(hash_values) if hash_values else None


def in_large_block(df: DataFrame, block_cols: Sequence[str], max_rows: int) -> Column:
    """Return a predicate for blocks with more than `max_rows` rows. It may also match others."""
    sizes = df.groupBy(block_hash(block_cols)).count()
    is_large = in_blocks(
        sizes.where(F.col("count") > max_rows).select("block_hash"), block_cols
    )
    return F.lit(False) if is_large is None else is_large


def repartition_by_block(df: DataFrame, block_cols: Sequence[str]) -> DataFrame:
    """Repartition small blocks so that aggregations and windows within a block need no shuffle.

    Targets only about 8 MB per partition because the rows are exploded downstream.
    """
    size_bytes = limits.estimate_size_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(min(cores, size_bytes // 2**18), size_bytes // 2**23, 1)
    # Cap the partition count because size estimates can be far too high after a join.
    return df.repartition(
        min(num_partitions, 16 * limits.get_shuffle_partitions(df)), *block_cols
    )
