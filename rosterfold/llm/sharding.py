"""Stratified sharding that preserves the corpus's source mix, using only DataFrame functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.llm.columns import wrap_row, unwrap_row, hash_uniform
from rosterfold.llm.groups import rank_within_groups
from rosterfold.runtime.scratch import materialize


def assign_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    stratum: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within that shard, both gapless from 0.

    Each stratum is shuffled by a seeded hash of `key` and spaced evenly over the unit interval.
    Sorting by that fractional rank interleaves the strata, so every contiguous range has the overall
    stratum proportions. The sorted rows are split into shards whose row counts differ by at most one.

    Null is a valid stratum and a valid key. Rows with the same stratum and key get adjacent ranks,
    in arbitrary order, and distinct slots. Text is ignored, so duplicate texts may land in different
    shards. If there are fewer rows than shards, or no rows, some shards are empty. Existing `shard`
    and `slot` columns are overwritten. All other columns pass through the shuffle unchanged, so
    select only the ones you need.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    keyed = wrap_row(df, stratum=F.struct(stratum), key=F.col(key))
    shuffled = rank_within_groups(
        keyed, ["stratum"], hash_uniform(F.lit(seed), "key"), ["key"]
    )

    # Give each stratum its own pseudo-random offset, or small strata would cluster at the midpoint.
    stratum_offset = hash_uniform(F.lit(seed), "stratum")
    fractional_ranks = materialize(
        shuffled.select(
            "row",
            "stratum",
            ((F.col("rank") + stratum_offset) / F.col("group_size")).alias("point"),
        )
    )
    interleaved = rank_within_groups(fractional_ranks, [], F.col("point"), ["stratum"])
    sharded = interleaved.selectExpr(
        "*", f"rank * {num_shards} DIV group_size AS shard"
    )
    return unwrap_row(
        sharded,
        shard=F.col("shard").cast("int"),
        slot=F.expr(f"rank - (shard * group_size + {num_shards - 1}) DIV {num_shards}"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order gives slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
