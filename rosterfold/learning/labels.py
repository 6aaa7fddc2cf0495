"""Evaluate the hand-tuned matching rules against manually labelled pairs."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.operators.matching import compare_pairs
from rosterfold.operators.windows import first_per_key
from rosterfold.rules import DEFAULT_SCORING, Rule, Scoring

PAIR_KEY = ("member_id", "agent_uuid")


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest non-null `same_person` label and its `labelled_at` for each pair."""
    valid_labels = labels.dropna(subset=[*PAIR_KEY, "same_person"])
    latest = first_per_key(
        valid_labels, PAIR_KEY, [F.desc("labelled_at"), F.desc("label_id")]
    )
    return latest.select(*PAIR_KEY, "same_person", "labelled_at")


def split_by_time(labels: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split labels into a training set (before `cutoff`) and a test set (at or after it)."""
    before_cutoff = F.col("labelled_at") < F.lit(cutoff)
    return labels.where(before_cutoff), labels.where(~before_cutoff)


def compare_labels_to_rules(
    labels: DataFrame,
    members: DataFrame,
    agents: DataFrame,
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Return the latest label and the rule results for each pair of known member and agent."""
    return compare_pairs(get_latest_labels(labels), members, agents, scoring)


def _aggregate_to_rows(
    comparisons: DataFrame, select_lists: Iterable[str]
) -> DataFrame:
    """Compute one row per list of SQL aggregates in a single pass, even for empty input."""
    structs_sql = ", ".join(f"struct({columns})" for columns in select_lists)
    return comparisons.selectExpr(f"array({structs_sql}) AS rows").select(
        F.inline("rows")
    )


def rule_accuracy(
    comparisons: DataFrame, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Compute the precision at each score and the cumulative recall at or above that score."""
    count_exprs = (f"""{score} AS score,
        count_if(pair_score = {score}) AS pairs,
        count_if(same_person AND pair_score = {score}) AS true_pairs,
        count_if(same_person AND pair_score >= {score}) AS true_found,
        count_if(same_person) AS all_true""" for score in (*map(scoring.of, Rule), 0))
    scored = comparisons.withColumn("pair_score", scoring.score(F.col("rule_set")))
    return _aggregate_to_rows(scored, count_exprs).selectExpr(
        "score",
        "pairs",
        "true_pairs",
        "try_divide(true_pairs, pairs) AS true_share",
        "try_divide(true_found, all_true) AS recall_at_score",
    )


def threshold_sweep(comparisons: DataFrame, step_pct: int = 5) -> DataFrame:
    """Compute precision and recall of name similarity alone at thresholds from 0 to 100 percent."""
    count_exprs = (f"""{threshold} AS threshold_pct,
        count_if(same_person AND whole_pct >= {threshold}) AS true_accepted,
        count_if(NOT same_person AND whole_pct >= {threshold}) AS false_accepted,
        count_if(same_person) AS all_true""" for threshold in range(0, 101, step_pct))
    similarity_pct = F.expr("shared_trigrams * 100L DIV greatest(total_trigrams, 1)")
    return _aggregate_to_rows(
        comparisons.withColumn("whole_pct", similarity_pct), count_exprs
    ).selectExpr(
        "threshold_pct",
        "true_accepted",
        "false_accepted",
        "all_true - true_accepted AS true_rejected",
        "try_divide(true_accepted, true_accepted + false_accepted) AS match_precision",
        "try_divide(true_accepted, all_true) AS match_recall",
    )


def rule_weights(comparisons: DataFrame) -> DataFrame:
    """Compute each rule's agreement and disagreement weights, in bits.

    `m_probability` and `u_probability` are the rule's agreement rates among matches and non-matches,
    with add-one smoothing (Fellegi and Sunter, "A Theory for Record Linkage", 1969).
    """

    def smoothed_rate_sql(rule: Rule, condition: str) -> str:
        return (
            f"(count_if({condition} AND {rule.flag}) + 1) / (count_if({condition}) + 2)"
        )

    rate_exprs = (
        f"""'{rule.flag}' AS rule_name,
        {smoothed_rate_sql(rule, "same_person")} AS m_probability,
        {smoothed_rate_sql(rule, "NOT same_person")} AS u_probability"""
        for rule in Rule
    )
    flagged = comparisons.withColumns(
        {rule.flag: rule.within(F.col("rule_set")) for rule in Rule}
    )
    return _aggregate_to_rows(flagged, rate_exprs).selectExpr(
        "*",
        "log2(m_probability / u_probability) AS agree_weight",
        "log2((1 - m_probability) / (1 - u_probability)) AS disagree_weight",
    )
