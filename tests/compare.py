"""Helpers for comparing results from Spark, DuckDB and plain Python."""

import io
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from rosterfold.runtime.session import overridden
from tests.build import df_from_tuples


def rows(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet file in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(query))


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, dict):
        return (1, [_sort_key(value[name]) for name in sorted(value)])
    if isinstance(value, list):
        return (1, [_sort_key(item) for item in value])
    return (1, float(f"{value:.6g}") if isinstance(value, float) else value)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: list[dict], expected: list[dict], ignore: tuple[str, ...] = ()
) -> None:
    """Assert that both lists contain the same rows, counting duplicates and ignoring order."""
    actual, expected = (
        sorted(
            ({k: v for k, v in row.items() if k not in ignore} for row in side),
            key=_sort_key,
        )
        for side in (actual, expected)
    )
    for left, right in zip(actual, expected):
        rows_match = left.keys() == right.keys() and all(
            _is_close(left[name], right[name]) for name in left
        )
        assert (
            rows_match
        ), f"of {len(actual)} and {len(expected)} rows, got\n{left}\nexpected\n{right}"
    assert len(actual) == len(expected)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list<{normalize_type(data_type.value_type)}>"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def evaluate(
    spark: SparkSession, column_fn: Callable[[Column], Column], texts: list
) -> list:
    """Apply a column function to the texts and return the results in input order."""
    input_df = df_from_tuples(spark, "text string", [(text,) for text in texts])
    return [row[0] for row in input_df.select(column_fn(F.col("text"))).collect()]


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    no_truncation = overridden(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    )
    with no_truncation, redirect_stdout(io.StringIO()) as stdout:
        df.collect()
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of each Parquet write inside the `with` block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, path: str) -> None:
        with redirect_stdout(io.StringIO()) as stdout:
            writer._df.explain()
        plans.append(stdout.getvalue())
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", explain_and_write):
        yield plans
