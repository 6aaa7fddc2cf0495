"""Count the records that share a key with each record, without enumerating every pair."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.operators.joins import lookup, salted_join
from rosterfold.runtime import limits
from rosterfold.runtime.scratch import materialize


def count_overlaps(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the right records that share keys with each left record, grouped by shared rule set.

    `left` contains distinct rows of `left_id` and `keys`, and `right` of `right_id` and `keys`.
    One of the keys is the `rule` bit flag. Both inputs are read several times. The result has
    `left_id`, `rule_set` and `records`; a right record is counted once, under the combined bitmask
    of the rules it shares.

    Pairs are enumerated only for keys that produce few of them. Records with hot keys, such as a
    shared hotline number, are grouped by their set of hot keys (their *profile*) and counted per
    group. The counts are exact in both cases.
    """
    hot_keys = (
        left.selectExpr(*keys, "true AS is_left")
        .union(right.selectExpr(*keys, "false"))
        .groupBy(*keys)
        .agg(F.expr("double(count_if(is_left)) * count_if(NOT is_left) AS pairs"))
        .where(F.col("pairs") > limits.MAX_LISTED_PAIRS.of(left))
        .select(*keys)
    )
    if hot_keys.isEmpty():
        pairs = _join_pairs(left, right, keys)
        return pairs.groupBy("left_id", "rule_set").agg(F.count("*").alias("records"))

    hot_keys = materialize(hot_keys)
    left_profiles = _build_key_profiles(left, "left", hot_keys, keys)
    right_profiles = _build_key_profiles(right, "right", hot_keys, keys)
    profile_counts = _count_profile_overlaps(left_profiles, right_profiles)
    hot_key_counts = lookup(left_profiles, profile_counts, ["left_profile"])

    # An enumerated pair that also shares hot keys is already counted under their rule set.
    # Subtract it there and add it to the combined rule set to avoid double counting.
    pair_deltas = (
        _join_pairs(left, lookup(right, hot_keys, keys, "left_anti"), keys)
        .join(left_profiles, "left_id", "left")
        .transform(lookup, right_profiles, ["right_id"], "left")
        .select("left_id", "rule_set", _shared_rule_set().alias("counted"))
        .selectExpr(
            "left_id",
            "stack(2, rule_set | counted, 1L, counted, -1L) AS (rule_set, records)",
        )
    )
    return (
        hot_key_counts.select(pair_deltas.columns)
        .unionByName(pair_deltas)
        .groupBy("left_id", "rule_set")
        .agg(F.sum("records").alias("records"))
        .where("rule_set != 0 AND records > 0")
    )


def _join_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    joined = lookup(left, right, keys)
    return joined.groupBy("left_id", "right_id").agg(F.bit_or("rule").alias("rule_set"))


def _build_key_profiles(
    df: DataFrame, side: str, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Collect each record's hot keys into a sorted array, omitting records that have none."""
    profile = F.sort_array(F.collect_list(F.struct(*keys))).alias(f"{side}_profile")
    return materialize(
        lookup(df, hot_keys, keys, "left_semi").groupBy(f"{side}_id").agg(profile)
    )


def _shared_rule_set() -> Column:
    shared_keys = F.array_intersect("left_profile", "right_profile")
    rule_set = F.aggregate(
        shared_keys, F.lit(0), lambda acc, key: acc.bitwiseOR(key["rule"])
    )
    return F.coalesce(rule_set, F.lit(0))


def _count_profile_overlaps(
    left_profiles: DataFrame, right_profiles: DataFrame
) -> DataFrame:
    """Count right records per distinct left profile and rule set.

    Each pair of profiles is counted only once, on its lowest shared key.
    """
    left = left_profiles.select("left_profile").distinct()
    right = right_profiles.groupBy("right_profile").count()
    return (
        salted_join(
            left.withColumn("key", F.explode("left_profile")),
            right.withColumn("key", F.explode("right_profile")),
            ["key"],
        )
        .where(
            F.col("key")
            == F.array_min(F.array_intersect("left_profile", "right_profile"))
        )
        .groupBy("left_profile", _shared_rule_set().alias("rule_set"))
        .agg(F.sum("count").alias("records"))
    )
