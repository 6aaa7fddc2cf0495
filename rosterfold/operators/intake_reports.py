"""Audit reports for stage 1, which silently filters and deduplicates rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.functions.dates import utc_date
from rosterfold.functions.json_text import json_array, json_shape
from rosterfold.functions.websites import domain, host
from rosterfold.operators.joins import lookup
from rosterfold.operators.members import (
    LISTING_ORDER,
    extract_listings,
    extract_roster_people,
    with_fingerprint,
)
from rosterfold.operators.windows import first_per_key
from rosterfold.runtime.scratch import materialize


def _get_fingerprint_owners(listings: DataFrame, members: DataFrame) -> DataFrame:
    """Return each fingerprint's owner as `holder`: the stored member, else the earliest listing."""
    columns = ("record_hash", "team_id", "research_uuid", "source_position")
    stored = members.selectExpr(
        *columns, "created_at AS ingested_at", "true AS is_stored"
    )
    candidates = stored.unionByName(
        listings.selectExpr(*columns, "ingested_at", "false AS is_stored")
    )
    order = [F.desc("is_stored"), *LISTING_ORDER, "team_id"]
    owners = first_per_key(
        candidates.where("record_hash IS NOT NULL"), ["record_hash"], order
    )
    return owners.select(
        "record_hash", F.struct("is_stored", *columns[1:]).alias("holder")
    )


def intake_funnel(rosters: DataFrame, members: DataFrame) -> DataFrame:
    """Report each roster's JSON shape and count its elements by stage 1 outcome."""
    rosters_with_shape = rosters.withColumn("shape", json_shape(F.col("team_members")))
    elements = materialize(
        with_fingerprint(
            extract_roster_people(rosters_with_shape, keep_empty=True)
        ).selectExpr(
            *LISTING_ORDER,
            "team_id",
            "shape",
            "IF(member_name IS NULL, NULL, record_hash) AS record_hash",
        )
    )
    is_owner = "holder.research_uuid = research_uuid AND holder.source_position = source_position"
    count_conditions = {
        "element_count": "source_position IS NOT NULL",
        "nameless": "source_position IS NOT NULL AND record_hash IS NULL",
        "stored_before": "holder.is_stored",
        "added": f"NOT holder.is_stored AND {is_owner}",
        "repeats": f"NOT holder.is_stored AND NOT ({is_owner})",
    }
    return (
        lookup(
            elements,
            _get_fingerprint_owners(elements, members),
            ["record_hash"],
            "left",
        )
        .groupBy("research_uuid", "shape")
        .agg(
            *(
                F.expr(f"int(count_if({condition})) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )


def fingerprint_losses(rosters: DataFrame, members: DataFrame) -> DataFrame:
    """Return people dropped as duplicates because their fingerprint is owned outside their team."""
    listings = materialize(
        extract_listings(rosters).select(
            "record_hash", "team_id", "member_name", *LISTING_ORDER
        )
    )
    listings_per_team = (
        listings.where("team_id IS NOT NULL")
        .groupBy("record_hash", "team_id")
        .agg(F.min("member_name").alias("member_name"), F.count("*").alias("listings"))
    )
    return (
        lookup(
            listings_per_team,
            _get_fingerprint_owners(listings, members),
            ["record_hash"],
        )
        .where("team_id IS DISTINCT FROM holder.team_id")
        .selectExpr(
            "record_hash",
            "team_id",
            "member_name",
            "holder.team_id AS holder_team_id",
            "holder.is_stored AS holder_is_stored",
            "listings",
        )
    )


def repair_domains(rosters: DataFrame) -> DataFrame:
    """Compare each roster's `domain`, as stored on members, with its website's actual `host`."""
    website = F.col("website")
    return rosters.select(
        "research_uuid", domain(website).alias("domain"), host(website).alias("host")
    ).withColumn("differs", F.expr("domain IS DISTINCT FROM host"))


def daily_intake(rosters: DataFrame) -> DataFrame:
    """Count rosters and listings per UTC day. Uses a single aggregation to support streaming."""
    flagged_rosters = rosters.withColumn(
        "is_array", json_array(F.col("team_members")).isNotNull()
    )
    is_first_row = "coalesce(source_position, 1) = 1"
    is_listing = "member_name IS NOT NULL"
    count_conditions = {
        "roster_count": is_first_row,
        "array_rosters": f"{is_first_row} AND is_array",
        "teamless_rosters": f"{is_first_row} AND team_id IS NULL",
        "listings": is_listing,
        "contactless_listings": f"{is_listing} AND size(email_normalized || phone_normalized) = 0",
    }
    return (
        extract_roster_people(flagged_rosters, keep_empty=True)
        .groupBy(utc_date(F.col("ingested_at")).alias("ingest_date"))
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )
