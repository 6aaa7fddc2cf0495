"""Apply a table's declared defaults and find violations of its constraints."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.operators.joins import make_key_prefilter
from rosterfold.schemas import RUN_TIME, Field, Table


class ConstraintViolation(ValueError):
    """Raised when rows to be written violate their table's constraints."""


def with_defaults(df: DataFrame, table: Table, run_time: datetime) -> DataFrame:
    """Conform `df` to the table's schema. Defaults apply only to missing columns, not to nulls."""

    def column_or_default(field: Field) -> Column:
        if field.name in df.columns:
            return F.col(field.name)
        return (
            F.lit(run_time)
            if field.default == RUN_TIME
            else F.expr(field.default or "NULL")
        )

    return df.select(
        *(column_or_default(f).cast(f.spark_type).alias(f.name) for f in table.fields)
    )


def _explode_matching_names(conditions: Mapping[str, str]) -> Column:
    """Generate one row for each name whose SQL condition is true."""
    cases = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return F.expr(f"explode(array_compact(array({cases})))")


def _null_conditions(table: Table) -> dict[str, str]:
    return {name: f"{name} IS NULL" for name in table.required}


def find_null_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per NOT NULL violation, with the offending column in `column_name`."""
    return df.withColumn(
        "column_name", _explode_matching_names(_null_conditions(table))
    )


def find_check_violations(df: DataFrame, table: Table, check_name: str) -> DataFrame:
    """Return the rows that fail the named CHECK constraint. As in SQL, a null result passes."""
    return df.where(f"NOT ({table.checks[check_name]})")


def _explode_key_values(df: DataFrame, table: Table, *extra_cols: str) -> DataFrame:
    """Explode each row into one row per key constraint, skipping keys that contain a null.

    The result has `constraint_name`, all key columns (null if not part of that constraint) and
    `extra_cols`.
    """
    key_cols = [
        name
        for name in table.columns
        if any(name in key for key in table.keys.values())
    ]

    def build_key_struct(constraint: str, key: tuple[str, ...]) -> str:
        values = ", ".join(
            f"{name if name in key else 'NULL'} AS {name}" for name in key_cols
        )
        is_complete = " AND ".join(f"{name} IS NOT NULL" for name in key)
        return f"struct('{constraint}' AS constraint_name, {values}, {is_complete} AS complete)"

    structs = ", ".join(
        build_key_struct(constraint, key) for constraint, key in table.keys.items()
    )
    return (
        df.selectExpr(f"inline(array({structs}))", *extra_cols)
        .where("complete")
        .drop("complete")
    )


def find_duplicate_keys(df: DataFrame, table: Table, id_col: str) -> DataFrame:
    """Return each duplicated primary or unique key value with its row count and lowest row id.

    UUIDs are compared case-insensitively, and keys that contain a null never conflict.
    """
    lowercase_uuids = {
        f.name: F.lower(f.name) for f in table.fields if f.kind == "uuid"
    }
    keys = _explode_key_values(df.withColumns(lowercase_uuids), table, id_col)
    return (
        keys.groupBy(*keys.columns[:-1])
        .agg(F.min(id_col).alias(f"first_{id_col}"), F.count("*").alias("row_count"))
        .where("row_count > 1")
        .select("constraint_name", f"first_{id_col}", *keys.columns[1:-1], "row_count")
    )


def find_foreign_key_violations(
    df: DataFrame, column: str, target: DataFrame, target_column: str
) -> DataFrame:
    """Return each non-null value of `column` that is missing from `target`, with its row count."""
    value_counts = df.groupBy(F.col(column).alias("missing_value")).agg(
        F.count("*").alias("row_count")
    )
    target_keys = target.select(F.col(target_column).alias("missing_value")).distinct()
    return value_counts.where("missing_value IS NOT NULL").join(
        target_keys, "missing_value", "left_anti"
    )


def enforce_constraints(
    table: Table,
    df: DataFrame,
    inserted: DataFrame | None = None,
    stored: DataFrame | None = None,
) -> None:
    """Raise `ConstraintViolation` if writing `df` would violate the table's constraints.

    All rows must satisfy the NOT NULL and CHECK constraints. The `inserted` subset must also have
    unique keys that do not occur in `stored`. Keys are compared exactly, as they are in the jobs.
    """
    conditions = {
        f"{name} is null": sql for name, sql in _null_conditions(table).items()
    }
    conditions |= {name: f"NOT ({sql})" for name, sql in table.checks.items()}
    violations = [
        df.select(_explode_matching_names(conditions).alias("constraint_name"))
    ]
    if inserted is not None:
        violations.append(_find_key_conflicts(table, inserted, stored))
    counts = (
        reduce(DataFrame.unionByName, violations)
        .groupBy("constraint_name")
        .count()
        .collect()
    )
    if counts:
        details = ", ".join(f"{name} ({count})" for name, count in sorted(counts))
        raise ConstraintViolation(f"cannot write to {table.name}: {details}")


def _find_key_conflicts(
    table: Table, inserted: DataFrame, stored: DataFrame | None
) -> DataFrame:
    """Return the `constraint_name` of each key that an inserted row shares with any other row.

    Keys with different hashes cannot be equal, so the full keys are shuffled only if hashes collide.
    """
    key = F.struct("*").alias("key")
    keys = _explode_key_values(inserted, table).select(
        key, F.lit(True).alias("is_inserted")
    )
    if stored is not None:
        stored_keys = _explode_key_values(stored, table).select(
            key, F.lit(False).alias("is_inserted")
        )
        keys = keys.unionByName(
            stored_keys.transform(make_key_prefilter(keys, ["key"]))
        )
    has_conflict = F.expr("count(*) > 1 AND bool_or(is_inserted) AS clashes")
    if keys.groupBy(F.xxhash64("key")).agg(has_conflict).where("clashes").isEmpty():
        keys = keys.limit(0)
    return (
        keys.groupBy("key")
        .agg(has_conflict)
        .where("clashes")
        .select("key.constraint_name")
    )
