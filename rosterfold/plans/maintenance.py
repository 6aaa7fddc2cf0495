"""Warehouse integrity checks and table compaction."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.operators.constraints import find_foreign_key_violations
from rosterfold.schemas import (
    AGENTS,
    CONSUMED_MEMBERS,
    CORE_TABLES,
    GOLDEN,
    MEMBERS,
    ROSTERS,
    WAREHOUSE_TABLES,
    Table,
)
from rosterfold.sources.warehouse import Transaction, Snapshot, Warehouse

_FLAG_COLUMNS = {MEMBERS: "processed", GOLDEN: "needs_review"}

# Undeclared foreign keys that the jobs rely on: (table, column, target table, target column).
_FOREIGN_KEYS = (
    (MEMBERS, "research_uuid", ROSTERS, "research_uuid"),
    (ROSTERS, "sample_master_agent_uuid", AGENTS, "agent_uuid"),
    (MEMBERS, "team_id", AGENTS, "team_id"),
    (GOLDEN, "source_team_id", MEMBERS, "team_id"),
)

# Sort orders that enable file skipping for common filters. Including the primary key spreads a
# very large team across partitions.
_CLUSTERING_COLUMNS = {
    MEMBERS: ("processed", "team_id", "id"),
    AGENTS: ("team_id", "agent_uuid"),
    GOLDEN: ("source_team_id", "agent_id"),
}


def count_table_rows(snapshot: Snapshot) -> DataFrame:
    """Count the rows in each core table, plus processed members and records flagged for review."""

    def count_rows(table: Table) -> DataFrame:
        flagged_count = (
            F.count_if(_FLAG_COLUMNS[table])
            if table in _FLAG_COLUMNS
            else F.lit(None).cast("long")
        )
        return snapshot.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            flagged_count.alias("flagged_rows"),
        )

    return reduce(DataFrame.unionByName, map(count_rows, CORE_TABLES))


def find_orphaned_references(snapshot: Snapshot) -> DataFrame:
    """Return foreign key values with no match in the referenced table, tagged with `link_name`."""
    violations = (
        find_foreign_key_violations(
            snapshot.read(table), column, snapshot.read(target), target_column
        ).select(F.lit(f"{table.name}.{column}").alias("link_name"), "*")
        for table, column, target, target_column in _FOREIGN_KEYS
    )
    return reduce(DataFrame.unionByName, violations)


def compact(warehouse: Warehouse, max_folders: int = 1) -> list[str]:
    """Compact each table with more than `max_folders` folders into one, and return their names.

    Jobs write only changed rows, so reads get slower with every run until a table is compacted.
    """
    snapshot = warehouse.snapshot()

    def list_folders(table: Table) -> list[str]:
        consumed_folders = (
            snapshot.folders(CONSUMED_MEMBERS) if table is MEMBERS else []
        )
        return snapshot.folders(table) + consumed_folders

    fragmented_tables = [
        table for table in WAREHOUSE_TABLES if len(list_folders(table)) > max_folders
    ]
    for table in fragmented_tables:
        with warehouse.change() as txn:
            df, sort_columns = txn.read(table), _CLUSTERING_COLUMNS.get(table)
            txn.replace(
                table,
                df.orderBy(*sort_columns) if sort_columns else df.hint("rebalance"),
            )
            if table is MEMBERS:
                _preserve_streamed_ids(txn, snapshot.read(CONSUMED_MEMBERS))
    return [table.name for table in fragmented_tables]


def _preserve_streamed_ids(txn: Transaction, consumed: DataFrame) -> None:
    """Retain the IDs of streamed members that have no members row to store their processed flag."""
    existing_ids = txn.read(MEMBERS).selectExpr("id AS member_id")
    unmatched_df = consumed.join(existing_ids, "member_id", "left_anti")
    if not unmatched_df.isEmpty():
        txn.append(CONSUMED_MEMBERS, unmatched_df)
