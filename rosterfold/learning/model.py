"""Train a match probability model on labelled pairs and use it for matching and active learning."""

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterfold.learning.evidence import FEATURES, MatchProfiles, implied_level_mask
from rosterfold.learning.labels import PAIR_KEY
from rosterfold.operators.joins import lookup
from rosterfold.operators.windows import first_per_key, top_per_key
from rosterfold.runtime.scratch import materialize

MATCH_PROBABILITY = 0.5

# With few labels the model falls back on the hand-tuned rules. Training adds a few synthetic pairs,
# labelled according to the rules, for no agreement and for agreement on each of these levels alone.
_PRIOR_LABELS = {
    "address": True,
    "number": True,
    "full": True,
    "incomparable": False,
    "given": False,
}
_L2_PENALTY = 0.2


def _prior_patterns(pairs_per_pattern: float) -> pa.Table:
    def single_level_mask(level: str) -> int:
        grade_bits = (
            1 << FEATURES.index(f"{level}_{grade}") for grade in ("rare", "sole")
        )
        return implied_level_mask(level) + sum(grade_bits)

    evidence = [0, *map(single_level_mask, _PRIOR_LABELS)]
    return pa.table(
        {
            "evidence": evidence,
            "same_person": [False, *_PRIOR_LABELS.values()],
            "count": [pairs_per_pattern] * len(evidence),
        }
    )


def train(examples: DataFrame, prior_pairs: float = 2) -> LogisticRegressionModel:
    """Fit a logistic regression to pairs with `evidence` and `same_person`.

    Coefficients must be non-negative and a pair without evidence must score below 0.5, because
    `MatchProfiles.contenders` relies on both. Pairs are first aggregated by evidence pattern. Each
    level has four possible states, which bounds the number of patterns, and fitting them in a fixed
    order makes the model reproducible. The hand-tuned rules act as a prior equivalent to
    `prior_pairs` labels for each of six patterns; 0 disables it.
    """
    pattern_counts = examples.groupBy("evidence", "same_person").count()
    prior = examples.sparkSession.createDataFrame(_prior_patterns(prior_pairs))
    patterns = materialize(pattern_counts.unionByName(prior))
    regression = LogisticRegression(
        weightCol="count",
        regParam=_L2_PENALTY / patterns.agg(F.sum("count")).first()[0],
        standardization=False,
        tol=1e-5,
        lowerBoundsOnCoefficients=Matrices.dense(
            1, len(FEATURES), [0.0] * len(FEATURES)
        ),
        upperBoundsOnIntercepts=Vectors.dense([-0.1]),
    )
    feature_bits = F.expr(
        f"transform(sequence(0, {len(FEATURES) - 1}), i -> double(getbit(evidence, i)))"
    )
    return regression.fit(
        patterns.coalesce(1)
        .sortWithinPartitions(*patterns.columns)
        .withColumns(
            {
                "features": array_to_vector(feature_bits),
                "label": F.expr("int(same_person)"),
            }
        )
    )


def predict(model: LogisticRegressionModel, pairs: DataFrame) -> DataFrame:
    """Add `match_probability` to pairs with `evidence`, using a single SQL expression."""
    weights = enumerate(model.coefficients)
    terms = (f"{weight}D * getbit(evidence, {bit})" for bit, weight in weights)
    margin = " + ".join([f"{model.intercept}D", *terms])
    return pairs.withColumn("match_probability", F.expr(f"1 / (1 + exp(-({margin})))"))


def predict_best_agents(
    model: LogisticRegressionModel, profiles: MatchProfiles
) -> DataFrame:
    """Return the most likely same-team agent for each member with any evidence.

    Ties go to the lowest `agent_uuid`.
    """
    scored = predict(model, profiles.with_evidence(profiles.contenders()))
    return first_per_key(
        scored, ["member_id"], [F.desc("match_probability"), "agent_uuid"]
    )


def match_members(model: LogisticRegressionModel, profiles: MatchProfiles) -> DataFrame:
    """Return each member with its most likely agent, or nulls if none reaches `MATCH_PROBABILITY`."""
    accepted = predict_best_agents(model, profiles).where(
        f"match_probability >= {MATCH_PROBABILITY}"
    )
    return (
        profiles.members.selectExpr("person_id AS member_id", "team_id")
        .join(accepted, "member_id", "left")
        .select("member_id", "team_id", "agent_uuid", "match_probability")
    )


def select_pairs_to_label(
    unlabelled: DataFrame, examples: DataFrame, budget: int
) -> DataFrame:
    """Select the `budget` most informative scored pairs to label, ranked by `priority`.

    A label informs the model about its evidence pattern. With n labels, the estimate of a pattern's
    match rate p has variance p(1 - p) / (n + 1); `expected_gain` is the reduction in that variance
    from one more label, times the number of unlabelled pairs with the pattern. Each selected pair
    counts as labelled when scoring the next, which spreads the selection across patterns.
    """
    unlabelled = materialize(unlabelled)
    # Order by hash to get a deterministic pseudo-random sample of pairs within each pattern.
    candidates = top_per_key(
        unlabelled, ["evidence"], [F.xxhash64(*PAIR_KEY), *PAIR_KEY], budget, "pick"
    )
    pattern_counts = (
        unlabelled.selectExpr("evidence", "false AS labelled")
        .unionByName(examples.selectExpr("evidence", "true AS labelled"))
        .groupBy("evidence")
        .agg(
            F.expr("count_if(NOT labelled) AS similar_open"),
            F.expr("count_if(labelled) AS similar_labelled"),
        )
    )
    gain_sql = """similar_open * match_probability * (1 - match_probability)
        / (similar_labelled + pick) / (similar_labelled + pick + 1)"""
    agreements = F.filter(
        F.lit(list(FEATURES)), lambda _, bit: F.getbit("evidence", bit) == 1
    )
    gain_order = [F.desc("expected_gain"), *PAIR_KEY]
    return (
        lookup(candidates, pattern_counts, ["evidence"])
        .withColumn("expected_gain", F.expr(gain_sql))
        .orderBy(*gain_order)
        .limit(budget)
        .select(
            F.row_number().over(Window.orderBy(*gain_order)).alias("priority"),
            *PAIR_KEY,
            "match_probability",
            "expected_gain",
            "similar_open",
            "similar_labelled",
            agreements.alias("agreements"),
        )
    )
