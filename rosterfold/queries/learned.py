"""Queries that evaluate match rules against labels and train models to improve on them."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rosterfold.learning import designations, labels, unsupervised
from rosterfold.plans import match_model
from rosterfold.plans.golden import assign_roles
from rosterfold.queries import shared_sql as sql
from rosterfold.queries.trial import read_backlog, create_scratch_warehouse
from rosterfold.schemas import (
    AGENTS,
    GOLDEN,
    MATCH_LABELS,
    MEMBERS,
    ROSTERS,
    TITLE_LABELS,
)
from rosterfold.sources.warehouse import Warehouse, read_table

# Labels from this time on are held out for testing.
TRAINING_CUTOFF = datetime(2025, 10, 1, tzinfo=UTC)

_LABELLED_TABLES = f"""
settled AS (
    SELECT member_id, agent_uuid, last(same_person ORDER BY labelled_at, label_id) AS same
    FROM match_labels WHERE same_person IS NOT NULL GROUP BY ALL),
{sql.pair_cte("members", pairing="settled")},
labelled AS (FROM pairs JOIN settled USING (member_id, agent_uuid))"""


def _load_compared_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    input_dfs = (
        read_table(spark, data_dir, table) for table in (MATCH_LABELS, MEMBERS, AGENTS)
    )
    return labels.compare_labels_to_rules(*input_dfs)


def match_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for each confidence score on the labelled pairs."""
    return labels.rule_accuracy(_load_compared_labels(spark, data_dir))


MATCH_RULE_ACCURACY_SQL = f"""
WITH {_LABELLED_TABLES}
SELECT s.score, count(*) FILTER (l.score = s.score) AS pairs,
    count(*) FILTER (same AND l.score = s.score) AS true_pairs,
    true_pairs / nullif(pairs, 0) AS true_share,
    count(*) FILTER (same AND l.score >= s.score) / nullif(count(*) FILTER (same), 0)
        AS recall_at_score
FROM (VALUES (100), (90), (80), (60), (0)) s(score) LEFT JOIN labelled l ON true GROUP BY s.score"""


def fuzzy_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at each name similarity threshold, to tune the fuzzy rule."""
    return labels.threshold_sweep(_load_compared_labels(spark, data_dir))


FUZZY_THRESHOLD_SWEEP_SQL = f"""
WITH {_LABELLED_TABLES}
SELECT pct::INT AS threshold_pct, count(*) FILTER (accepted AND same) AS true_accepted,
    count(*) FILTER (accepted AND NOT same) AS false_accepted,
    count(*) FILTER (NOT accepted AND same) AS true_rejected,
    true_accepted / nullif(true_accepted + false_accepted, 0) AS match_precision,
    true_accepted / nullif(true_accepted + true_rejected, 0) AS match_recall
FROM (
    SELECT pct, same, 100 * shared >= pct * greatest(total, 1) AS accepted
    FROM range(0, 101, 5) t(pct) LEFT JOIN labelled ON true)
GROUP BY pct"""


def learn_rule_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's Fellegi-Sunter match weights from the labelled pairs."""
    return labels.rule_weights(_load_compared_labels(spark, data_dir))


_RULE_RATES = "\nUNION ALL ".join(
    f"""SELECT '{flag}' AS rule_name,
        (count(*) FILTER (same AND {flag}) + 1) / (count(*) FILTER (same) + 2) AS m_probability,
        (count(*) FILTER (NOT same AND {flag}) + 1) / (count(*) FILTER (NOT same) + 2)
            AS u_probability
    FROM labelled"""
    for flag in ("email_match", "phone_match", "name_match", "fuzzy_match")
)

LEARN_RULE_WEIGHTS_SQL = f"""
WITH {_LABELLED_TABLES}
SELECT *, log2(m_probability / u_probability) AS agree_weight,
    log2((1 - m_probability) / (1 - u_probability)) AS disagree_weight
FROM ({_RULE_RATES})"""


def estimate_rule_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rule's reliability and the proportion of true matches without labels."""
    return unsupervised.estimate_rule_weights(*read_backlog(spark, data_dir))


def learn_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a match model on labels before the cutoff, then score the holdout set."""
    warehouse = create_scratch_warehouse(spark, data_dir, MATCH_LABELS, MEMBERS, AGENTS)
    return match_model.train_model(warehouse, TRAINING_CUTOFF)


def learned_member_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the backlog with the trained model, which also handles initials and typos."""
    return match_model.train_and_match(
        Warehouse.open(spark, data_dir).snapshot(), TRAINING_CUTOFF
    )


def pick_pairs_to_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 200 most informative unlabelled pairs for manual review (active learning)."""
    return match_model.next_pairs_to_label(
        Warehouse.open(spark, data_dir).snapshot(), budget=200
    )


def group_designations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every job title to a standard role, handling typos, abbreviations and extra text."""
    input_dfs = (
        read_table(spark, data_dir, table) for table in (ROSTERS, MEMBERS, GOLDEN)
    )
    return designations.group_designations(
        designations.count_designation_uses(*input_dfs)
    )


def standardize_designations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each golden record a standard role using title labels from before the cutoff.

    The role from the held-out labels is included for comparison.
    """
    return assign_roles(
        create_scratch_warehouse(spark, data_dir, GOLDEN, TITLE_LABELS), TRAINING_CUTOFF
    )
