"""Jobs that load rosters and agents into a warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.operators.agents import compare_versions
from rosterfold.operators.constraints import (
    ConstraintViolation,
    enforce_constraints,
    with_defaults,
)
from rosterfold.runtime.scratch import materialize_result, scratch_scope
from rosterfold.schemas import AGENTS, CORE_TABLES, REJECTED_RECORDS, Table
from rosterfold.sources import csv
from rosterfold.sources.warehouse import Transaction, Warehouse


def create_tables(warehouse: Warehouse) -> None:
    """Create any missing core tables as empty tables, including their column comments."""
    with warehouse.change() as txn:
        for table in CORE_TABLES:
            if not txn.folders(table):
                txn.replace(table, txn.read(table))


def insert_rows(
    warehouse: Warehouse, table: Table, df: DataFrame, run_time: datetime
) -> DataFrame:
    """Insert rows atomically, with defaults for omitted columns, and return the rows written."""
    with warehouse.change() as txn:
        existing = txn.read(table)
        written = txn.append(table, with_defaults(df, table, run_time))
        enforce_constraints(table, written, inserted=written, stored=existing)
    return written


@scratch_scope()
def load_csv(
    warehouse: Warehouse,
    table: Table,
    records: DataFrame,
    run_time: datetime,
    strict: bool = False,
) -> csv.ValidationResult:
    """Append CSV records to the rosters or agents table, and return the accepted and rejected rows.

    Rejected records are quarantined in `rejected_records`. With `strict`, any rejected record
    fails the load instead, and nothing is written.
    """
    with warehouse.change() as txn:
        validation = csv.validate(records, table, stored=txn.read(table))
        rejected = _quarantine_rejected(
            txn, table, validation.rejected, run_time, strict
        )
        return csv.ValidationResult(txn.append(table, validation.accepted), rejected)


def refresh_agents(
    warehouse: Warehouse, records: DataFrame, run_time: datetime, strict: bool = False
) -> DataFrame:
    """Upsert a new CSV batch of agents, keeping the latest version of each.

    Returns the `outcome` of every accepted `agent_uuid`. Rejections are handled as in `load_csv`.
    """

    def upsert_agents() -> DataFrame:
        with warehouse.change() as txn:
            validation = csv.validate(records, AGENTS)
            _quarantine_rejected(txn, AGENTS, validation.rejected, run_time, strict)
            compared = compare_versions(txn.read(AGENTS), validation.accepted)
            txn.upsert(AGENTS, compared.where("outcome != 'stale'"))
        return compared.select("agent_uuid", "outcome")

    return materialize_result(warehouse.spark, upsert_agents)


def _quarantine_rejected(
    txn: Transaction,
    table: Table,
    rejected: DataFrame,
    run_time: datetime,
    strict: bool,
) -> DataFrame:
    if strict and (
        first := rejected.orderBy("file_name", "record_no").drop("record_text").first()
    ):
        location = f"record {first.record_no} of {first.file_name}"
        raise ConstraintViolation(
            f"cannot load {table.name}: {first.reason} in {location}"
        )
    tagged_df = rejected.withColumn("target_table", F.lit(table.name))
    return txn.append(
        REJECTED_RECORDS, with_defaults(tagged_df, REJECTED_RECORDS, run_time)
    )
