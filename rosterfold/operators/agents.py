"""Contact parsing, consistency checks and version comparison for the agent master table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.functions.contacts import (
    NORMALIZERS,
    merge_contacts,
    coalesce_to_empty_array,
)
from rosterfold.functions.json_text import json_array

# Maps each contact kind to its raw column and the column cleaned by the source system.
_CONTACT_COLUMNS = {
    "email": ("email", "email_clean"),
    "phone": ("phone", "phone_digits"),
}


def filter_agents_with_team(agents: DataFrame) -> DataFrame:
    """Return the agents eligible for matching. A team is required; a name is not."""
    return agents.where(F.col("team_id").isNotNull())


def with_contact_lists(agents: DataFrame) -> DataFrame:
    """Add `emails` and `phones`, parsed from the cleaned columns without further normalization.

    Values that are not JSON arrays become empty arrays.
    """
    return agents.withColumns(
        {
            "emails": coalesce_to_empty_array(json_array(F.col("email_clean"))),
            "phones": coalesce_to_empty_array(json_array(F.col("phone_digits"))),
        }
    )


def contact_drift(agents: DataFrame) -> DataFrame:
    """Report where cleaned contacts differ from the raw ones normalized with the member rules.

    Matching compares contacts exactly, so any difference can cause a missed match.
    """
    comparisons = []
    for kind, (raw_col, clean_col) in _CONTACT_COLUMNS.items():
        expected = F.flatten(F.transform(json_array(F.col(raw_col)), NORMALIZERS[kind]))
        comparisons.append(
            F.struct(
                F.lit(kind).alias("kind"),
                merge_contacts(expected).alias("expected"),
                merge_contacts(json_array(F.col(clean_col))).alias("stored"),
            )
        )
    return (
        agents.select("agent_uuid", F.inline(F.array(*comparisons)))
        .where("expected != stored")
        .select(
            "agent_uuid",
            "kind",
            F.array_except("expected", "stored").alias("missing_values"),
            F.array_except("stored", "expected").alias("extra_values"),
        )
    )


def compare_versions(agents: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add an upsert `outcome` to incoming agents: `inserted`, `replaced` if newer, else `stale`.

    A null `updated_at` is treated as older than any timestamp.
    """
    stored = agents.selectExpr(
        "agent_uuid", "updated_at AS stored_at", "true AS is_stored"
    )
    outcome = (
        F.when(F.col("is_stored").isNull(), "inserted")
        .when(F.col("updated_at").isNull(), "stale")
        .when(F.expr("stored_at IS NULL OR updated_at > stored_at"), "replaced")
        .otherwise("stale")
    )
    return incoming.join(stored, "agent_uuid", "left").select(
        *incoming.columns, outcome.alias("outcome")
    )
