"""Strict parsing and validation of CSV input files.

The dialect is RFC 4180 with a header, as exported by databases: cells map to columns by position,
an unquoted empty cell is null and a quoted one is an empty string. Spark's CSV reader silently
repairs malformed quoting, does not report record positions, and reads each file in a single task
in multiline mode. Files are therefore first split into *records* (`file_name`, `record_no`,
`record_text`), which are then parsed, validated and cast with column expressions.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterfold.functions.json_text import is_json
from rosterfold.operators.joins import lookup
from rosterfold.operators.windows import OrderedGroups
from rosterfold.runtime.scratch import materialize, materialize_result
from rosterfold.schemas import Field, Table

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|[^",\r\n]*+)'
_RECORD_KEY = ["file_name", "record_no"]

# Accepted formats for UUIDs and for timestamps with a UTC offset.
_UUID_PATTERN = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?[+-]\d\d(:\d\d)?\z"
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at `path` as raw records, each with its 1-based starting `line_no`.

    The first line of a file is its header. Every other record ends at the first line feed outside
    quotes. If a record has malformed quoting (a quote inside an unquoted cell, text after a closing
    quote or an unclosed quote), its first line becomes a record and parsing resumes on the next
    line. Large files are split across multiple tasks.
    """
    return materialize_result(spark, lambda: _split_into_records(spark, path))


def _split_into_records(spark: SparkSession, path: str) -> DataFrame:
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file_name"),
            F.struct(
                "_metadata.file_block_start", F.monotonically_increasing_id()
            ).alias("place"),
            "value",
        )
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "value")))["value"], "\n"
    )
    return (
        lines.join(_number_lines(lines), ["file_name", "place"])
        .groupBy("file_name", "record_no")
        .agg(
            F.regexp_replace(text, r"\r\z", "").alias("record_text"),
            F.min("line_no").alias("line_no"),
        )
    )


def _number_lines(lines: DataFrame) -> DataFrame:
    """Compute the `line_no` and `record_no` of each line from three per-line quoting flags."""
    cell_pattern = rf'(?:"{_QUOTED_TEXT_PATTERN}"|[^",]*+)'
    unclosed_pattern = rf'(?:{cell_pattern},)*+"{_QUOTED_TEXT_PATTERN}\z'
    line = F.col("value")
    flags = lines.select(
        "file_name",
        "place",
        line.rlike(rf"\A{unclosed_pattern}").alias("opens"),
        line.rlike(rf'\A{_QUOTED_TEXT_PATTERN}(?:\z|",{unclosed_pattern})').alias(
            "stays_open"
        ),
        line.rlike(rf'\A{_QUOTED_TEXT_PATTERN}"(?:,{cell_pattern})*+\r?\z').alias(
            "closes"
        ),
    )
    # The parser state is whether the record continues on the next line. Each line sets, preserves
    # or toggles it, so the current state is the last one set, inverted once per toggle since.
    opens_multiline = "(opens AND line_no > 1 AND closed_later <=> true)"
    toggle = F.expr(f"int({opens_multiline} AND NOT stays_open)")
    known_state = F.expr(
        f"IF({opens_multiline} = stays_open, int(stays_open) + flips, NULL)"
    )
    starts_record = (F.expr("coalesce(settled, 0) + flips") - toggle) % 2 == 0
    scanned = (
        OrderedGroups.of(flags, ["file_name"], ["place"])
        .with_next("closed_later", F.expr("IF(stays_open, NULL, closes)"))
        .with_position("line_no")
        .with_running_total("flips", toggle)
        .with_previous("settled", known_state)
        .with_running_total("records", starts_record.cast("int"))
    )
    return scanned.rows.selectExpr(
        "file_name", "place", "line_no", "int(records - 1) AS record_no"
    )


@dataclass(frozen=True)
class ValidationResult:
    """Typed `accepted` rows, deduplicated by key, and raw `rejected` records with a `reason`."""

    accepted: DataFrame
    rejected: DataFrame


def validate(
    records: DataFrame, table: Table, stored: DataFrame | None = None
) -> ValidationResult:
    """Parse records against the schema of `table` and split them into accepted and rejected.

    The rejection reason is the first that applies of `malformed`, `missing_value`, `bad_uuid`,
    `bad_json`, `bad_time` and `key_conflict`. A key conflicts if valid records with different text
    share it, or if it exists in `stored` with different values. Duplicate records count once, and
    a record identical to a stored row is neither accepted nor rejected.
    """
    key = table.primary_key
    parsed = _parse(records.where("record_no != 0"), table)
    parsed = materialize(
        parsed if stored is None else _check_against_stored(parsed, stored, table)
    )
    digest = F.sha2("record_text", 256)
    conflicts = materialize(
        parsed.where("reason IS NULL")
        .groupBy(key)
        .agg(F.when(F.min(digest) != F.max(digest), "key_conflict").alias("conflict"))
        .dropna()
    )
    reason = F.coalesce("reason", "conflict")
    validated = lookup(parsed, conflicts, [key], "left").withColumn("reason", reason)
    accepted = validated.where("reason IS NULL").select(*table.columns)
    rejected = validated.where("reason IS NOT NULL").select(*records.columns, "reason")
    return ValidationResult(
        accepted.dropDuplicates([key]), rejected.dropDuplicates(_RECORD_KEY)
    )


def get_record_outcomes(records: DataFrame, result: ValidationResult) -> DataFrame:
    """Return each record's `outcome` (rejection reason or `loaded`) and `record_key` if loaded."""
    first_cell = _parse_cell(F.regexp_extract("record_text", rf"\A{_CELL_PATTERN}", 0))
    return (
        records.where("record_no != 0")
        .join(result.rejected.select(*_RECORD_KEY, "reason"), _RECORD_KEY, "left")
        .select(
            *records.columns,
            F.coalesce("reason", F.lit("loaded")).alias("outcome"),
            F.when(F.col("reason").isNull(), F.lower(first_cell)).alias("record_key"),
        )
    )


def _check_against_stored(
    parsed: DataFrame, stored: DataFrame, table: Table
) -> DataFrame:
    """Drop valid records identical to a stored row, and flag those that conflict with one."""
    key = table.primary_key
    row = F.struct(*table.columns)
    existing = stored.select(F.lower(key).alias(key), row.alias("stored"))
    return (
        lookup(parsed, existing, [key], "left")
        .where(F.col("reason").isNotNull() | ~row.eqNullSafe(F.col("stored")))
        .withColumn(
            "reason",
            F.expr("coalesce(reason, IF(stored IS NULL, NULL, 'key_conflict'))"),
        )
        .drop("stored")
    )


def _parse(records: DataFrame, table: Table) -> DataFrame:
    """Add the table's typed columns and a rejection `reason`, without checking key conflicts."""
    text = F.col("record_text")
    raw_cells = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(rf"\G({_CELL_PATTERN}),"), 1
    )
    well_formed = text.rlike(
        rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN}){{{len(table.fields) - 1}}}\z"
    )
    cells = records.withColumn(
        "cells", F.when(well_formed, F.transform(raw_cells, _parse_cell))
    )
    cells = cells.selectExpr(
        "*", *(f"cells[{i}] AS {name}" for i, name in enumerate(table.columns))
    )

    def any_invalid(kind: str) -> Column:
        values = (F.col(f.name) for f in table.fields if f.kind == kind)
        return reduce(
            or_,
            (v.isNotNull() & ~_TYPE_VALIDATORS[kind](v) for v in values),
            F.lit(False),
        )

    reason = (
        F.when(F.col("cells").isNull(), "malformed")
        .when(
            F.expr(" OR ".join(f"{name} IS NULL" for name in table.required)),
            "missing_value",
        )
        .when(any_invalid("uuid"), "bad_uuid")
        .when(any_invalid("json"), "bad_json")
        .when(any_invalid("timestamp"), "bad_time")
    )
    return cells.select(
        *records.columns, *map(_cast_field, table.fields), reason.alias("reason")
    )


def _parse_cell(written: Column) -> Column:
    unquoted = F.replace(
        F.substring(written, 2, F.length(written) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(written.startswith('"'), unquoted).when(written != "", written)


_TYPE_VALIDATORS = {
    "uuid": lambda cell: cell.rlike(_UUID_PATTERN),
    "json": is_json,
    "timestamp": lambda cell: cell.rlike(_TIMESTAMP_PATTERN)
    & cell.try_cast("timestamp").isNotNull(),
}


def _cast_field(field: Field) -> Column:
    if field.kind not in ("text", *_TYPE_VALIDATORS):
        raise ValueError(f"cannot load the {field.kind} column {field.name} from CSV")
    cell = F.lower(field.name) if field.kind == "uuid" else F.col(field.name)
    return cell.try_cast(field.spark_type).alias(field.name)
