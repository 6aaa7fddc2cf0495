"""Operators that create and update golden records.

Functions that update records return only the affected rows, so write volume scales with the
batch size. Use `joins.upsert_rows` to get the full updated table.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.functions.contacts import merge_contacts, coalesce_to_empty_array
from rosterfold.functions.identifiers import surrogate_id
from rosterfold.operators.windows import first_per_key
from rosterfold.rules import DEFAULT_SCORING, Scoring
from rosterfold.schemas import GOLDEN, GOLDEN_KEY


def merge_priority() -> Column:
    """Return the ascending sort key that sets the merge order of members sharing a golden key."""
    return F.expr(
        "struct(-confidence_score, record_hash IS NULL, record_hash, member_id)"
    )


def pick_winners(resolved: DataFrame) -> DataFrame:
    """Select the highest-priority resolved member per golden key for a single merge run."""
    return first_per_key(resolved, GOLDEN_KEY, [merge_priority()])


def aggregate_contacts(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by `keys` and collect the distinct `emails` and `phone_numbers` of each group.

    Contacts are exploded first, so a group's aggregation state is bounded by the size of its
    result rather than its row count. This repeats input rows, so the additional `aggregates` must
    be insensitive to duplicates.
    """
    contacts = F.arrays_zip(
        coalesce_to_empty_array(F.col("emails")).alias("email"),
        coalesce_to_empty_array(F.col("phone_numbers")).alias("phone"),
    )
    return (
        df.select("*", F.inline_outer(contacts))
        .groupBy(*keys)
        .agg(
            merge_contacts(F.collect_set("email")).alias("emails"),
            merge_contacts(F.collect_set("phone")).alias("phone_numbers"),
            *aggregates,
        )
    )


def aggregate_by_golden_key(resolved: DataFrame) -> DataFrame:
    """Aggregate members to one row per golden key, matching the result of repeated merge runs."""
    return aggregate_contacts(
        resolved,
        GOLDEN_KEY,
        F.max("confidence_score").alias("confidence_score"),
        F.min_by("designation", merge_priority()).alias("designation"),
    )


def stamp_updated(records: DataFrame, run_time: datetime) -> DataFrame:
    """Set `last_updated` to `run_time` on every record, whether or not a value changed."""
    return records.withColumn("last_updated", F.lit(run_time))


def _merge_with_stored(
    golden: DataFrame, batch: DataFrame, scoring: Scoring
) -> DataFrame:
    """Left join each batch row to its `stored` golden record and merge their values."""
    stored = golden.select(*GOLDEN_KEY, F.struct(*GOLDEN.columns).alias("stored"))
    score = F.greatest("confidence_score", "stored.confidence_score")
    return batch.join(stored, list(GOLDEN_KEY), "left").withColumns(
        {
            "is_new": F.col("stored.agent_id").isNull(),
            "emails": merge_contacts(F.col("emails"), F.col("stored.emails")),
            "phone_numbers": merge_contacts(
                F.col("phone_numbers"), F.col("stored.phone_numbers")
            ),
            "confidence_score": score,
            "needs_review": scoring.needs_review(score),
        }
    )


def build_upsert_records(
    golden: DataFrame,
    batch: DataFrame,
    run_time: datetime,
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Build the records to upsert, flagged with `is_new`, from a batch unique on the golden key.

    An existing record gains the batch's contacts, keeps the higher score and has its review flag
    recomputed from that score. Its id, job title, metadata and creation time are preserved.
    """
    insert_values = {
        "agent_id": surrogate_id(*map(F.col, GOLDEN_KEY)),
        "designation": F.col("designation"),
        "source_metadata": F.lit("{}"),
        "created_at": F.lit(run_time),
    }
    is_new = F.col("is_new")
    insert_only_columns = {
        name: F.when(is_new, value).otherwise(F.col(f"stored.{name}"))
        for name, value in insert_values.items()
    }
    records = _merge_with_stored(golden, batch, scoring).withColumns(
        insert_only_columns
    )
    return stamp_updated(records, run_time).select(*GOLDEN.columns, "is_new")


def change_feed(
    golden: DataFrame, batch: DataFrame, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Preview an upsert, classifying each batch key as `inserted`, `changed` or `touched`."""

    def get_added_contacts(name: str) -> Column:
        return F.array_except(name, coalesce_to_empty_array(F.col(f"stored.{name}")))

    has_changes = F.expr(
        """size(added_emails) + size(added_phones) > 0
        OR confidence_score != stored.confidence_score OR needs_review != stored.needs_review"""
    )
    change_kind = (
        F.when(F.col("is_new"), "inserted")
        .when(has_changes, "changed")
        .otherwise("touched")
    )
    return (
        _merge_with_stored(golden, batch, scoring)
        .withColumns(
            {
                "added_emails": get_added_contacts("emails"),
                "added_phones": get_added_contacts("phone_numbers"),
            }
        )
        .withColumn("change_kind", change_kind)
        .selectExpr(
            *GOLDEN_KEY,
            "change_kind",
            "stored.confidence_score AS old_score",
            "confidence_score AS new_score",
            "stored.needs_review AS old_needs_review",
            "needs_review AS new_needs_review",
            "added_emails",
            "added_phones",
        )
    )


def validate_imports(imports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split externally scored records into a batch to upsert and rejected rows with a `reason`.

    The batch is deduplicated to the highest-scoring row per key; the earliest import breaks ties.
    """
    reject_reason = (
        F.when(F.col("full_name").isNull(), "missing_name")
        .when(F.col("source_team_id").isNull(), "missing_team")
        .when(F.col("confidence_score").isNull(), "missing_score")
        .when(~F.expr(GOLDEN.checks["score_range"]), "score_range")
    )
    valid_imports = imports.where(reject_reason.isNull())
    batch = first_per_key(
        valid_imports, GOLDEN_KEY, [F.desc("confidence_score"), "import_id"]
    )
    return batch, imports.withColumn("reason", reject_reason).where(
        "reason IS NOT NULL"
    )


def apply_latest_edits(
    golden: DataFrame, edits: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the manually edited records, with the latest non-null edit applied to each column."""
    editable_columns = ("designation", "needs_review")
    edit_order = F.struct("edited_at", "edit_id")
    latest_edits = edits.groupBy("agent_id").agg(
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), edit_order)).alias(
                f"edited_{name}"
            )
            for name in editable_columns
        )
    )
    records = golden.join(latest_edits, "agent_id").withColumns(
        {name: F.coalesce(f"edited_{name}", name) for name in editable_columns}
    )
    return stamp_updated(records, run_time).select(*GOLDEN.columns)
