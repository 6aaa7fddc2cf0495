"""Helpers for dry-running jobs against a data directory without modifying it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rosterfold.operators.matching import AgentIndex, resolve_members
from rosterfold.operators.members import get_pending_members
from rosterfold.runtime.scratch import scratch_path
from rosterfold.schemas import AGENTS, GOLDEN, MEMBERS, Table
from rosterfold.sources.warehouse import Warehouse

# A fixed timestamp keeps dry runs deterministic.
RUN_TIME = datetime(2026, 1, 1, tzinfo=UTC)

# The golden columns that lookups return, which exclude metadata and timestamps.
RECORD_COLUMNS = GOLDEN.columns[: GOLDEN.columns.index("source_metadata")]


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a warehouse in scratch space, seeded with `tables` from the data directory."""
    return Warehouse.open(spark, data_dir).branch(
        scratch_path(spark, "warehouse"), tables
    )


def read_backlog(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the two matching inputs, pending members and agents, from the data directory."""
    snapshot = Warehouse.open(spark, data_dir).snapshot()
    return get_pending_members(snapshot.read(MEMBERS)), snapshot.read(AGENTS)


def resolve_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pending members to agents and return the values each would merge into golden."""
    pending_df, agents_df = read_backlog(spark, data_dir)
    return resolve_members(pending_df, AgentIndex.of(agents_df))
