"""Estimate the reliability of each rule without labels, using expectation-maximization.

The model covers every pair of a pending member and an agent on the same team. Pairs with the same
agreement pattern are interchangeable, so only the pair count per pattern is needed. These are
derived from key counts, with the no-agreement count as the remainder, so pairs are never enumerated.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.functions.numbers import checked_cast
from rosterfold.operators.agents import filter_agents_with_team
from rosterfold.operators.match_reports import block_sizes, candidate_counts
from rosterfold.operators.matching import (
    agents_as_people,
    build_index_keys,
    members_as_people,
    build_probe_keys,
)
from rosterfold.rules import DEFAULT_SCORING, Rule, Scoring
from rosterfold.runtime.scratch import materialize

# The two name rules are highly correlated, so they are combined into one feature.
FEATURES = {"email": Rule.EMAIL, "phone": Rule.PHONE, "name": Rule.NAME | Rule.FUZZY}

ITERATIONS = 20
START_SHARE, START_M, START_U = 0.01, 0.9, 0.01

Pattern = tuple[bool, ...]


def count_agreement_patterns(
    pending_members: DataFrame, agents: DataFrame, scoring: Scoring = DEFAULT_SCORING
) -> Counter[Pattern]:
    """Count the same-team pairs for each of the eight combinations of `FEATURES`."""
    targets = agents_as_people(filter_agents_with_team(agents))
    probe_keys = build_probe_keys(members_as_people(pending_members), targets, scoring)
    counts_by_rule_set = (
        candidate_counts(probe_keys, materialize(build_index_keys(targets)))
        .selectExpr("rule_set", "CAST(agents AS decimal(38)) AS pairs")
        .unionByName(
            block_sizes(pending_members, agents).selectExpr(
                "0 AS rule_set",
                "CAST(pending_members AS decimal(18)) * team_agents AS pairs",
            )
        )
        .groupBy("rule_set")
        .agg(F.sum("pairs"))
    )
    pattern_counts = Counter()
    for rule_set, pair_count in counts_by_rule_set.collect():
        pattern_counts[
            tuple(bool(rule_set & rules) for rules in FEATURES.values())
        ] += int(pair_count)
        if rule_set:
            pattern_counts[(False,) * len(FEATURES)] -= int(pair_count)
    return pattern_counts


def fit_mixture(
    pattern_counts: Mapping[Pattern, int], iterations: int = ITERATIONS
) -> tuple[float, np.ndarray, np.ndarray]:
    """Estimate the match rate and each feature's probability among matches (m) and non-matches (u)."""
    agreements = np.array(sorted(pattern_counts), dtype=bool).reshape(-1, len(FEATURES))
    pair_counts = np.array(
        [pattern_counts[pattern] for pattern in sorted(pattern_counts)], dtype=float
    )
    match_rate = START_SHARE
    m = np.full(len(FEATURES), START_M)
    u = np.full(len(FEATURES), START_U)
    for _ in range(iterations):
        p_match = match_rate * np.where(agreements, m, 1 - m).prod(axis=1)
        p_non_match = (1 - match_rate) * np.where(agreements, u, 1 - u).prod(axis=1)
        matches, non_matches = (
            pair_counts * p / (p_match + p_non_match) for p in (p_match, p_non_match)
        )
        match_rate = (matches.sum() + 1) / (pair_counts.sum() + 2)
        m, u = (
            (weights @ agreements + 1) / (weights.sum() + 2)
            for weights in (matches, non_matches)
        )
    return match_rate, m, u


def estimate_rule_weights(
    pending_members: DataFrame, agents: DataFrame, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Return each feature's fitted m and u probabilities, with the match rate and total pair count."""
    pattern_counts = count_agreement_patterns(pending_members, agents, scoring)
    match_rate, m, u = fit_mixture(pattern_counts)
    weights = pa.table(
        {"rule_name": list(FEATURES), "m_probability": m, "u_probability": u}
    )
    return pending_members.sparkSession.createDataFrame(weights).withColumns(
        {
            "match_share": F.lit(match_rate),
            "pairs": checked_cast(F.lit(str(pattern_counts.total())), "bigint"),
        }
    )
