"""Fingerprints and surrogate ids. All are deterministic, so retries produce the same values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(emails: Column, phones: Column, name: Column) -> Column:
    """Return the MD5 of the concatenated emails, phones and name, treating nulls as empty.

    The hash ignores value boundaries and the team, so a person listed by two teams has a single
    fingerprint. See `strict_fingerprint` for an unambiguous alternative.
    """
    return F.md5(F.concat_ws("", emails, phones, name))


def strict_fingerprint(*cols: Column) -> Column:
    """Return the SHA-256 of the columns, serialized so that different values never encode alike."""
    fields = (col.alias(str(index)) for index, col in enumerate(cols))
    return F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}), 256)


def surrogate_id(*key: Column) -> Column:
    """Derive a UUID (version 8) from a natural key."""
    return F.regexp_replace(
        strict_fingerprint(*key),
        "^(.{8})(.{4})(.{3})(.{3})(.{12}).*",
        "$1-$2-8$3-8$4-$5",
    )
