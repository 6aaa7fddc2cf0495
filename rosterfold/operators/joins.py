"""Join helpers for skewed keys and for joining small batches to large tables."""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.runtime import limits

# Caps the broadcast table of salted keys (24 bytes each). The most skewed keys take priority.
MAX_SALTED_KEYS = 100_000


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a lookup `table` with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly
    from a shuffle, which is not the case for a table just grouped by the same keys. Adding the key
    hash to the join keys forces a separate shuffle.
    """
    key_hash = F.xxhash64(*keys)
    return (
        rows.withColumn("_key_hash", key_hash)
        .join(table.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], widening: int = 1
) -> DataFrame:
    """Inner join with salting for keys skewed on either or both sides. Reads both inputs twice.

    A hot key can have a small input size but a huge join output, which AQE does not detect. Its
    pairs are split into a grid of bounded buckets: each side's rows are hashed across that side's
    salts and replicated to every salt of the other side. When pairs are cheap to process, raise
    `widening` to multiply the rows per salt and reduce replication by the same factor.
    """
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    rows_per_salt = limits.ROWS_PER_SALT.of(left) * widening
    hot_keys = F.broadcast(
        left.select(key_hash, F.lit(True).alias("is_left"))
        .union(right.select(key_hash, F.lit(False)))
        .groupBy("_key_hash")
        .agg(
            F.ceil(F.count_if("is_left") / rows_per_salt).alias("_left_salts"),
            F.ceil(F.count_if(~F.col("is_left")) / rows_per_salt).alias("_right_salts"),
        )
        .where("_left_salts > 1 OR _right_salts > 1")
        .orderBy(
            F.expr("double(_left_salts + 1) * (_right_salts + 1)").desc(), "_key_hash"
        )
        .limit(MAX_SALTED_KEYS)
    )

    def add_salts(rows: DataFrame, own_salt_col: str, other_salt_col: str) -> DataFrame:
        assigned_salt = F.pmod(
            F.xxhash64(*rows.columns), F.coalesce(f"{own_salt_col}s", F.lit(1))
        )
        replica_salt = F.explode(
            F.expr(f"sequence(0, coalesce({other_salt_col}s, 1) - 1)")
        )
        return (
            rows.select("*", key_hash)
            .join(hot_keys, "_key_hash", "left")
            .where(f"{other_salt_col}s IS DISTINCT FROM 0")
            .select(
                *rows.columns,
                assigned_salt.alias(own_salt_col),
                replica_salt.alias(other_salt_col),
            )
        )

    salt_columns = ("_left_salt", "_right_salt")
    # Size estimates miss the replicated rows, so force a sort-merge join to prevent a broadcast.
    salted_inputs = add_salts(left, *salt_columns), add_salts(
        right, *reversed(salt_columns)
    ).hint("merge")
    return lookup(*salted_inputs, [*keys, *salt_columns]).drop(*salt_columns)


def make_key_prefilter(
    batch: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that prefilters a large table to cut the shuffle of a join with `batch`.

    The transform keeps at least the rows whose keys occur in the batch. It is a no-op if the table
    is small or the batch, which is counted first, is too large to broadcast.
    """
    get_batch_count = cache(batch.count)

    def prefilter(table: DataFrame) -> DataFrame:
        table_is_small = limits.estimate_size_bytes(
            table
        ) < limits.MIN_NARROWED_TABLE_BYTES.of(table)
        if table_is_small or get_batch_count() > limits.MAX_BROADCAST_BATCH_ROWS.of(
            table
        ):
            return table
        batch_key_hashes = F.broadcast(batch.select(F.xxhash64(*keys).alias("_wanted")))
        return table.join(
            batch_key_hashes, F.xxhash64(*keys) == F.col("_wanted"), "left_semi"
        )

    return prefilter


def anti_join(batch: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the rows of `batch` whose key is not in `table`. Reads `batch` several times."""
    return batch.join(
        table.select(key).transform(make_key_prefilter(batch, [key])), key, "left_anti"
    )


def upsert_rows(stored: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """Return the full table after upserting `changed` into `stored` on `key`."""
    return stored.join(changed, key, "left_anti").unionByName(
        changed.select(stored.columns)
    )
