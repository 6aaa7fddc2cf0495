"""Queries that run the streaming jobs by replaying a stored table as micro-batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rosterfold.queries import shared_sql as sql
from rosterfold.queries.trial import RECORD_COLUMNS, RUN_TIME, create_scratch_warehouse
from rosterfold.schemas import (
    AGENTS,
    DAILY_INTAKE,
    GOLDEN,
    LOOKUP_ANSWERS,
    LOOKUP_REQUESTS,
    MEMBERS,
    ROSTERS,
)
from rosterfold.sources.warehouse import read_table
from rosterfold.streaming import jobs
from rosterfold.streaming.arrivals import replay

_ADDED_COLUMNS = (
    "record_hash",
    "id",
    "research_uuid",
    "source_position",
    "team_id",
    "member_name",
    "member_designation",
    "email_normalized",
    "phone_normalized",
    "processed",
)
_ROSTER_ORDER = ("ingested_at", "research_uuid")


def stream_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 1 on a stream of rosters and return all newly added members."""
    warehouse = create_scratch_warehouse(spark, data_dir, MEMBERS)
    initial_snapshot = warehouse.snapshot()
    job = partial(jobs.stream_members, warehouse, clock=lambda: RUN_TIME)
    replay(read_table(spark, data_dir, ROSTERS), ROSTERS, _ROSTER_ORDER, job)
    return (
        warehouse.snapshot()
        .written_since(initial_snapshot, MEMBERS)
        .select(*_ADDED_COLUMNS)
    )


STREAM_MEMBERS_SQL = (
    f"WITH {sql.added_member_ctes()} SELECT {', '.join(_ADDED_COLUMNS)} FROM added"
)


def stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 2 on a stream of members and return the final golden table."""
    warehouse = create_scratch_warehouse(spark, data_dir, MEMBERS, AGENTS, GOLDEN)
    index = jobs.index_agents(warehouse)
    job = partial(jobs.stream_merge, warehouse, clock=lambda: RUN_TIME, index=index)
    replay(warehouse.read(MEMBERS), MEMBERS, ["created_at", "id"], job)
    return warehouse.read(GOLDEN)


def stream_rosters_to_golden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both stages on a stream of rosters and return the final golden table.

    The members and golden tables start empty.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, AGENTS)
    index = jobs.index_agents(warehouse)
    job = partial(
        jobs.stream_rosters_to_golden, warehouse, clock=lambda: RUN_TIME, index=index
    )
    replay(read_table(spark, data_dir, ROSTERS), ROSTERS, _ROSTER_ORDER, job)
    return warehouse.read(GOLDEN).select(*RECORD_COLUMNS)


def stream_intake_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed rosters and their listings per day, including all late-arriving data."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    job = partial(jobs.stream_daily_intake, warehouse)
    replay(read_table(spark, data_dir, ROSTERS), ROSTERS, ["research_uuid"], job)
    return warehouse.read(DAILY_INTAKE)


STREAM_INTAKE_BY_DAY_SQL = f"""
WITH {sql.listing_ctes()},
listed AS (
    SELECT research_uuid, count(*) AS people,
        count(*) FILTER (len(email_normalized || phone_normalized) = 0) AS contactless
    FROM listings GROUP BY ALL)
SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS ingest_date, count(*) AS roster_count,
    count(*) FILTER ({sql.json_type("team_members")} = 'ARRAY') AS array_rosters,
    count(*) FILTER (team_id IS NULL) AS teamless_rosters,
    coalesce(sum(people), 0)::BIGINT AS listings,
    coalesce(sum(contactless), 0)::BIGINT AS contactless_listings
FROM rosters LEFT JOIN listed USING (research_uuid) GROUP BY ALL"""


def stream_contact_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve streamed phone and email lookups against golden records, once per request."""
    warehouse = create_scratch_warehouse(spark, data_dir, GOLDEN)
    requests_df = read_table(spark, data_dir, LOOKUP_REQUESTS)
    job = partial(jobs.stream_contact_lookups, warehouse)
    replay(requests_df, LOOKUP_REQUESTS, ["requested_at", "request_id"], job)
    return warehouse.read(LOOKUP_ANSWERS)


STREAM_CONTACT_LOOKUPS_SQL = f"""
SELECT request_id, r.kind, count(DISTINCT agent_id) AS hit_count,
    first(agent_id ORDER BY confidence_score DESC, agent_id) AS agent_id,
    first(full_name ORDER BY confidence_score DESC, agent_id) AS full_name
FROM lookup_requests r
LEFT JOIN (FROM {sql.REQUESTED_CONTACTS} JOIN {sql.GOLDEN_CONTACTS} USING (kind, contact))
    USING (request_id)
WHERE r.kind IN ('email', 'phone') GROUP BY request_id, r.kind"""
