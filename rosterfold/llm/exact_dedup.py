"""Exact deduplication by three-stage salted aggregation, using only DataFrame functions.

Each task first combines its own duplicates map-side. The partial results are aggregated by digest
and salt, which spreads the duplicates of one text over as many groups as there are salts. Finally,
the per-salt results are merged. The full text is part of the grouping key at every stage: the
digest is used to sort and partition rows, but never decides equality on its own.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.llm.columns import ascii_lower, wrap_row, unwrap_row
from rosterfold.runtime import limits
from rosterfold.runtime.scratch import materialize, materialize_result

TextFunction = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    """Return the SHA-256 of a text's UTF-8 bytes as lowercase hex."""
    return F.sha2(text, 256)


def find_exact_duplicates(
    documents: DataFrame,
    normalize: TextFunction = ascii_lower,
    digest: TextFunction = sha256,
) -> DataFrame:
    """Return each row's `doc_id`, `keep_id`, `group_size`, `kept` and normalized text `digest`.

    Among rows with the same normalized text, the one with the largest id is kept. Null text is
    treated as empty and a null id sorts lowest. Fully duplicated rows are each counted, and exactly
    one row per group is kept even if ids tie. Texts are compared in full regardless of length,
    empty input returns no rows, and other columns are ignored.
    """
    return _rank_duplicates(documents, normalize, digest).selectExpr(
        "member.doc_id", "* EXCEPT (member)"
    )


def drop_exact_duplicates(
    documents: DataFrame, normalize: TextFunction = ascii_lower
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, unchanged."""
    kept_keys = materialize_result(
        documents.sparkSession,
        lambda: _rank_duplicates(documents, normalize, sha256)
        .where("kept")
        .select("member"),
    )
    kept_rows = wrap_row(documents, member=_member_struct()).join(
        kept_keys, "member", "left_semi"
    )
    return unwrap_row(kept_rows.dropDuplicates(["member"]))


def _member_struct() -> Column:
    """Build the key that identifies a row and orders it within its duplicate group."""
    # Make the fields nullable, as they are when read back from Parquet, so the join needs no cast.
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id: bigint, spelling: bigint>"
    )


def _rank_duplicates(
    documents: DataFrame, normalize: TextFunction, digest: TextFunction
) -> DataFrame:
    # All rows in a task share a salt, so map-side aggregation shuffles each text once per task.
    salted = documents.select(
        _member_struct().alias("member"),
        normalize(F.coalesce("text", F.lit(""))).alias("content"),
        (F.spark_partition_id() % limits.get_shuffle_partitions(documents)).alias(
            "salt"
        ),
    )
    salt_groups = materialize(
        salted.groupBy(digest(F.col("content")).alias("digest"), "salt", "content")
        .agg(F.sort_array(F.collect_list("member"), asc=False).alias("members"))
        .selectExpr(
            "*", "struct(members[0] AS member, salt) AS winner", "size(members) AS size"
        )
    )
    merged_groups = (
        salt_groups.groupBy("digest", "content")
        .agg(
            F.collect_list("winner").alias("winners"), F.sum("size").alias("group_size")
        )
        .withColumn("best", F.array_max("winners"))
        .select("digest", F.explode("winners").alias("winner"), "best", "group_size")
    )
    return (
        salt_groups.join(merged_groups, ["digest", "winner"])
        .selectExpr("*", "posexplode(members) AS (place, member)")
        .selectExpr(
            "member",
            "best.member.doc_id AS keep_id",
            "group_size",
            "place = 0 AND winner.salt = best.salt AS kept",
            "digest",
        )
    )
