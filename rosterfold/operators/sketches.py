"""Roster statistics from mergeable sketches: one scan, and only the sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.functions.contacts import blank_to_null, tag_contacts
from rosterfold.functions.dates import utc_date
from rosterfold.functions.json_text import json_array
from rosterfold.operators.members import extract_listings

# Pre-aggregate each key's sketches into this many groups so that no single task merges them all.
_MERGE_GROUPS = 256
# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# A frequent-items sketch that tracks m items has an error below 3.5 / m of all occurrences.
_TRACKED_PER_FREQUENT = 10


def _merge_group():
    return F.pmod(F.xxhash64("_scan_task"), F.lit(_MERGE_GROUPS))


def contact_reach(rosters: DataFrame) -> DataFrame:
    """Count listings and estimate distinct people, emails and phones per brokerage and `(all)`."""
    brokerage = F.coalesce(
        F.lower(blank_to_null(F.col("master_brokerage_name"))), F.lit("(none)")
    )
    contacts = F.posexplode_outer(F.arrays_zip("email_normalized", "phone_normalized"))
    metric_columns = {
        "distinct_people": "record_hash",
        "distinct_emails": "contacts.email_normalized",
        "distinct_phones": "contacts.phone_normalized",
    }
    sketches = (
        extract_listings(rosters.withColumn("brokerage", brokerage))
        .select("brokerage", "record_hash", contacts.alias("place", "contacts"))
        .withColumn("_scan_task", F.spark_partition_id())
        .groupBy("brokerage", _merge_group())
        .agg(
            F.expr("count_if(coalesce(place, 0) = 0) AS listings"),
            *(
                F.hll_sketch_agg(column, _HLL_BITS).alias(name)
                for name, column in metric_columns.items()
            ),
        )
    )
    return (
        sketches.rollup("brokerage")
        .agg(
            F.sum("listings").alias("listings"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in metric_columns
            ),
        )
        .fillna({"brokerage": "(all)"})
    )


def frequent_contacts(rosters: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return estimated counts for contacts that make up at least `min_share` of all occurrences.

    Estimates never undercount, and overcount by less than `min_share / 2` of all occurrences. No
    frequent contact is missed, and no contact with a share below `min_share / 2` is reported.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(_TRACKED_PER_FREQUENT / min_share)
    contacts = tag_contacts(F.col("email_normalized"), F.col("phone_normalized"))
    return (
        extract_listings(rosters)
        .select(F.inline(contacts))
        .withColumn("_scan_task", F.spark_partition_id())
        .groupBy(_merge_group())
        .agg(
            F.expr(
                f"approx_top_k_accumulate(kind || ':' || contact, {max_tracked}) AS sketch"
            ),
            F.count("*").alias("total"),
        )
        # Group by a constant because approx_top_k_combine fails in a task with no input sketches.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.expr("sum(total) AS total"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total")
        .where(F.col("count") / F.col("total") >= min_share)
        .selectExpr(
            "split(item, ':', 2)[0] AS kind",
            "split(item, ':', 2)[1] AS contact",
            "count AS occurrences",
        )
    )


def roster_sizes(
    rosters: DataFrame, percents: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate roster size percentiles per UTC month, with a relative rank error of 1/10,000."""
    month = F.trunc(utc_date(F.col("ingested_at")), "month").alias("ingest_month")
    sizes = rosters.select(
        month, F.array_size(json_array(F.col("team_members"))).alias("size")
    )
    percentiles = F.percentile_approx(
        "size", [percent / 100 for percent in percents], 10_000
    )
    return (
        sizes.groupBy("ingest_month")
        .agg(F.count("size").alias("roster_count"), percentiles.alias("roster_size"))
        .withColumn("pct", F.lit(list(percents)))
        .select(
            "ingest_month", "roster_count", F.inline(F.arrays_zip("pct", "roster_size"))
        )
        .select("ingest_month", "pct", "roster_count", "roster_size")
    )
