"""Membership and job title history derived from successive snapshots of team pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.operators.members import extract_listings
from rosterfold.operators.windows import OrderedGroups, first_per_key
from rosterfold.runtime.scratch import materialize


def roster_turnover(rosters: DataFrame) -> DataFrame:
    """Return who `joined` or `left` between consecutive page snapshots, by lowercased name.

    Empty snapshots are skipped, as they are more likely failed scrapes than empty teams.
    """
    page_key = ["team_id", "team_page_url"]
    order_columns = ["ingested_at", "research_uuid"]
    snapshots = materialize(
        extract_listings(rosters.dropna(subset=page_key))
        .groupBy(*reversed(order_columns), *page_key)
        .agg(F.collect_set(F.lower("member_name")).alias("people"))
    )
    movements_sql = """stack(2,
        'joined', array_except(people, previous.people),
        'left', array_except(previous.people, people)) AS (movement, movers)"""
    return (
        OrderedGroups.of(snapshots, page_key, order_columns)
        .with_previous("previous", F.struct("research_uuid", "people"))
        .rows.selectExpr("*", movements_sql)
        .selectExpr(
            "research_uuid",
            "explode(movers) AS person",
            "movement",
            "team_id",
            "previous.research_uuid AS previous_research_uuid",
            "ingested_at",
        )
    )


def designation_history(rosters: DataFrame) -> DataFrame:
    """Build each person's SCD Type 2 job title history; the current version has null `valid_to`."""
    person_key = ["person", "team_id"]
    listings_with_title = (
        extract_listings(rosters)
        .dropna(subset=["team_id", "member_designation"])
        .withColumns(
            {
                "person": F.lower("member_name"),
                "designation": F.lower("member_designation"),
            }
        )
    )
    observations = first_per_key(
        listings_with_title,
        [*person_key, "ingested_at"],
        ["research_uuid", "source_position"],
    )
    observations = materialize(
        observations.selectExpr(*person_key, "designation", "ingested_at AS valid_from")
    )
    return (
        OrderedGroups.of(observations, person_key, ["valid_from"])
        .with_previous("previous", F.col("designation"))
        .where(F.expr("designation IS DISTINCT FROM previous"))
        .with_position("version_no")
        .with_next("valid_to", F.col("valid_from"))
        .rows.selectExpr(
            "team_id",
            "person",
            "int(version_no) AS version_no",
            "designation",
            "valid_from",
            "valid_to",
        )
    )
