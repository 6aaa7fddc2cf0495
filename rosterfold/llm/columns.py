"""Column expressions shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: str = "text") -> Column:
    """Return the text column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def hash_uniform(*values: Column | str) -> Column:
    """Hash the values to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / 2.0**53


def document_key(documents: DataFrame) -> Column:
    """Return a numeric document key: `doc_id`, if a scan confirms it is unique and non-null.

    Otherwise fall back to a hash of id and text, which only duplicate rows share.
    """
    invalid_ids = (
        documents.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL")
    )
    return (
        F.col("doc_id").cast("long")
        if invalid_ids.isEmpty()
        else F.xxhash64("doc_id", "text")
    )


def wrap_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add temporary `columns` without name collisions."""
    return rows.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )


def unwrap_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Restore the columns nested by `wrap_row`, adding or overwriting the given `columns`."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")
