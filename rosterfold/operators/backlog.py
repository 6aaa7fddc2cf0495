"""Backlog analysis. Each merge run consumes one member per golden key and defers the rest."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.functions.contacts import tag_contacts
from rosterfold.operators.golden import merge_priority
from rosterfold.operators.windows import OrderedGroups
from rosterfold.runtime.scratch import materialize
from rosterfold.schemas import GOLDEN_KEY


def get_consumed_members(members: DataFrame, winners: DataFrame) -> DataFrame:
    """Return the member rows selected as winners in a merge run."""
    return members.join(winners.selectExpr("member_id AS id"), "id", "left_semi")


def member_outcomes(
    members: DataFrame, winners: DataFrame, golden: DataFrame
) -> DataFrame:
    """Return each member's `outcome` and updated `processed` flag for a run with these winners."""
    stored_keys = (
        golden.select(*GOLDEN_KEY).distinct().withColumn("key_stored", F.lit(True))
    )
    winner_effects = winners.join(stored_keys, list(GOLDEN_KEY), "left").selectExpr(
        "member_id AS id", "IF(key_stored, 'updated', 'inserted') AS effect"
    )
    outcome = (
        F.when(F.col("processed"), "done_before")
        .when(F.col("processed").isNull(), "flag_null")
        .when(F.col("team_id").isNull(), "no_team")
        .when(F.col("member_name").isNull(), "no_name")
        .otherwise(F.coalesce("effect", F.lit("deferred")))
    )
    return members.join(winner_effects, "id", "left").select(
        F.col("id").alias("member_id"),
        outcome.alias("outcome"),
        F.expr("processed OR effect IS NOT NULL").alias("processed"),
    )


def simulate_merge_runs(resolved: DataFrame, golden: DataFrame) -> DataFrame:
    """Return metrics for each merge run needed to drain the backlog, plus the final no-op run.

    A member's match does not depend on the golden table, so run k consumes the k-th member of each
    key. All runs can therefore be computed in one pass, even if a key would need millions of them.
    `resolved` is read twice.
    """
    by_priority = OrderedGroups.of(
        resolved.withColumn("turn", merge_priority()), GOLDEN_KEY, ["turn"]
    )
    contact_cols = ("emails", "phone_numbers")
    scheduled = materialize(
        by_priority.with_position("run_no").rows.select(
            *GOLDEN_KEY, *contact_cols, "run_no"
        )
    )
    first_run = scheduled.where("run_no = 1").select(*GOLDEN_KEY, "run_no")
    key_cols = list(GOLDEN_KEY)

    # Run 1 rewrites the contact lists of each stored record it updates, so those contacts are
    # attributed to run 1.
    added_contacts = (
        scheduled.unionByName(
            golden.join(first_run, key_cols).select(scheduled.columns)
        )
        .select(*key_cols, "run_no", F.inline(tag_contacts(*map(F.col, contact_cols))))
        .where("trim(contact) != ''")
        .groupBy(*key_cols, "kind", "contact")
        .agg(F.min("run_no").alias("run_no"))
    )
    consumed_counts = scheduled.groupBy("run_no").count()
    deltas = (
        consumed_counts.selectExpr("run_no", "count AS processed", "-count AS pending"),
        consumed_counts.selectExpr("run_no + 1 AS run_no"),
        consumed_counts.selectExpr("1 AS run_no", "sum(count) AS pending"),
        first_run.join(golden, key_cols, "left_anti").selectExpr(
            "run_no", "1 AS inserted"
        ),
        added_contacts.selectExpr("run_no", "1 AS contacts"),
        golden.join(first_run, key_cols, "left_anti").selectExpr(
            "1 AS run_no", "size(emails) + size(phone_numbers) AS contacts"
        ),
    )
    metric_cols = ("processed", "inserted", "pending", "contacts")
    per_run = (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), deltas)
        .groupBy("run_no")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_cols))
    )
    return (
        OrderedGroups.of(per_run, [], ["run_no"])
        .with_running_total("pending_after", F.col("pending"))
        .with_running_total("contacts_after", F.col("contacts"))
        .rows.selectExpr(
            "int(run_no) AS run_no",
            "processed AS total_processed",
            "inserted",
            "pending_after",
            "contacts_after",
        )
    )
