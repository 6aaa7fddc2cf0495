"""Builders for small test tables. All names, addresses and numbers in the tests are synthetic."""

import json
from contextlib import AbstractContextManager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from rosterfold.schemas import Table
from rosterfold.sources.warehouse import Transaction, Warehouse


def day(offset: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def uuid(number: int) -> str:
    return f"abcdef00-0000-4000-8000-{number:012d}"


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, schema=to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def df_from_tuples(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    schema = DataType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_table(path: Path, table: Table, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)


def seed_table(warehouse: Warehouse, table: Table, rows: list[dict]) -> None:
    """Write the initial rows of a table in a local warehouse."""
    write_table(
        Path(warehouse.root.removeprefix("file:")) / f"{table.name}.parquet",
        table,
        rows,
    )


def make_member(
    member_id: str,
    name: str | None,
    team: str | None = "t1",
    emails=(),
    phones=(),
    **overrides,
) -> dict:
    return {
        "id": member_id,
        "member_name": name,
        "team_id": team,
        "email_normalized": list(emails),
        "phone_normalized": list(phones),
        "record_hash": member_id,
        "processed": False,
        **overrides,
    }


def make_agent(
    agent_uuid: str,
    name: str | None,
    team: str | None = "t1",
    emails=(),
    phones=(),
    **overrides,
) -> dict:
    return {
        "agent_uuid": agent_uuid,
        "full_name": name,
        "team_id": team,
        "email_clean": json.dumps(list(emails)),
        "phone_digits": json.dumps(list(phones)),
        **overrides,
    }


def make_golden_record(
    record_id: str, name: str, team: str | None = "t1", score: int = 80, **overrides
) -> dict:
    return {
        "agent_id": record_id,
        "full_name": name,
        "designation": None,
        "emails": [],
        "phone_numbers": [],
        "source_team_id": team,
        "confidence_score": score,
        "needs_review": score <= 60,
        "source_metadata": "{}",
        "created_at": day(0),
        "last_updated": day(0),
        **overrides,
    }


def csv_record(cells: list[str | None]) -> str:
    """Format cells as a CSV record, writing null as an unquoted empty cell."""

    def format_cell(cell: str | None) -> str:
        if cell is not None and (cell == "" or any(char in cell for char in '",\r\n')):
            return '"' + cell.replace('"', '""') + '"'
        return cell or ""

    return ",".join(map(format_cell, cells))


def simulate_append_failure(table: Table) -> AbstractContextManager:
    """Return a context manager that makes appends to the table raise OSError."""
    original_append = Transaction.append

    def failing_append(
        transaction: Transaction, target: Table, df: DataFrame, *args: str
    ) -> DataFrame:
        if target is table:
            raise OSError("storage outage")
        return original_append(transaction, target, df, *args)

    return mock.patch.object(Transaction, "append", failing_append)
