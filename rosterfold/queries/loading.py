"""Queries for CSV ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterfold.plans import load, workflows
from rosterfold.queries import shared_sql as sql
from rosterfold.queries.trial import RUN_TIME, create_scratch_warehouse
from rosterfold.schemas import AGENT_CSV, AGENTS, GOLDEN, ROSTER_CSV, ROSTERS
from rosterfold.sources import csv
from rosterfold.sources.warehouse import read_table

_ROSTER_TABLES = sql.csv_ctes("roster_csv", ROSTERS)
_AGENT_TABLES = sql.csv_ctes("agent_csv", AGENTS)


def load_rosters_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the roster CSV into an empty table, quarantining invalid records."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    load.load_csv(warehouse, ROSTERS, read_table(spark, data_dir, ROSTER_CSV), RUN_TIME)
    return warehouse.read(ROSTERS)


LOAD_ROSTERS_CSV_SQL = f"WITH {_ROSTER_TABLES} SELECT * FROM rosters_loaded"


def load_agents_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the agent CSV into an empty table, quarantining invalid records."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    load.load_csv(warehouse, AGENTS, read_table(spark, data_dir, AGENT_CSV), RUN_TIME)
    return warehouse.read(AGENTS)


LOAD_AGENTS_CSV_SQL = f"WITH {_AGENT_TABLES} SELECT * FROM agents_loaded"


def check_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the roster and agent CSV records that fail validation, with location and reason."""
    rejected_rosters_df, rejected_agents_df = (
        csv.validate(read_table(spark, data_dir, source), table).rejected.select(
            F.lit(source.name).alias("source_table"), "file_name", "record_no", "reason"
        )
        for source, table in ((ROSTER_CSV, ROSTERS), (AGENT_CSV, AGENTS))
    )
    return rejected_rosters_df.unionByName(rejected_agents_df)


CHECK_CSV_RECORDS_SQL = f"""
WITH {_ROSTER_TABLES}, {_AGENT_TABLES}
SELECT * FROM (
    SELECT 'roster_csv' AS source_table, file_name, record_no, reason FROM rosters_checked
    UNION ALL SELECT 'agent_csv', file_name, record_no, reason FROM agents_checked)
WHERE reason IS NOT NULL"""


def refresh_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the agent CSV into the agents table and return every agent with its outcome."""
    warehouse = create_scratch_warehouse(spark, data_dir, AGENTS)
    outcomes_df = load.refresh_agents(
        warehouse, read_table(spark, data_dir, AGENT_CSV), RUN_TIME
    )
    refreshed_df = warehouse.read(AGENTS)
    return refreshed_df.join(outcomes_df, "agent_uuid", "left").fillna(
        {"outcome": "untouched"}
    )


REFRESH_AGENTS_SQL = f"""
WITH {_AGENT_TABLES},
versions AS (SELECT *, false AS delivered FROM agents UNION ALL SELECT *, true FROM agents_loaded)
SELECT * EXCLUDE (delivered), if(count(*) OVER (PARTITION BY agent_uuid) = 1,
    if(delivered, 'inserted', 'untouched'), if(delivered, 'replaced', 'stale')) AS outcome
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY agent_uuid ORDER BY updated_at DESC NULLS LAST, delivered) = 1"""


def bootstrap_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a warehouse from the roster and agent CSVs and return the initial golden table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    csv_dfs = (read_table(spark, data_dir, table) for table in (ROSTER_CSV, AGENT_CSV))
    workflows.bootstrap(warehouse, *csv_dfs, RUN_TIME)
    return warehouse.read(GOLDEN)


BOOTSTRAP_FROM_CSV_SQL = f"""
WITH {_ROSTER_TABLES}, {_AGENT_TABLES}, {sql.added_member_ctes("rosters_loaded", stored=None)},
{sql.resolved_ctes(f"(FROM added WHERE {sql.IS_PENDING})", "agents_loaded")},
{sql.upsert_ctes(sql.WINNERS, sql.EMPTY_GOLDEN)}
SELECT * FROM after"""
