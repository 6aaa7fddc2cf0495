"""Candidate generation and pairwise member-agent features for the match model.

A person is described by *match keys* (the `clues` column), such as "initial and surname are n lee".
A pair agrees on a level of a field when both share a match key of that level. The fewer agents in
the team have that key, the more informative the agreement is. Because every feature is an equality
test, the best agent can be found with equi-joins.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterfold.learning.clues import (
    LEVELS_BY_FIELD,
    LEVELS,
    extract_agent_match_keys,
    level_index_sql,
    extract_member_match_keys,
)
from rosterfold.operators.blocks import repartition_by_block, in_large_block
from rosterfold.operators.joins import lookup
from rosterfold.runtime import limits
from rosterfold.runtime.scratch import materialize

# `or_better`: the pair agrees on this level or a stronger one of the same field. `rare`: at most two
# agents in the team have the key, which allows for a duplicate entry. `sole`: only this agent has it.
GRADES = ("or_better", "rare", "sole")
# Feature names for the bits of the `evidence` bitmask, least significant first.
FEATURES = tuple(f"{level}_{grade}" for grade in GRADES for level in LEVELS)

_JOIN_KEYS = ["clue", "team_id"]


def implied_level_mask(level: str) -> int:
    """Return the bitmask covering a level and all weaker levels of the same field."""
    levels = next(levels for levels in LEVELS_BY_FIELD.values() if level in levels)
    return sum(
        1 << LEVELS.index(implied_level)
        for implied_level in levels[levels.index(level) :]
    )


@dataclass(frozen=True)
class MatchProfiles:
    """Match keys of members and agents.

    For each member, `clues` holds all match keys, `shared` those held by more than one agent in the
    team, and `common` those held by more than two. `holders` lists the agents that share a rare key
    with the member, plus the lowest-id agent for each common key.

    Only people for whom `in_large_team` is true are exploded by match key before the shuffle. All
    others are shuffled as one row per person.
    """

    members: DataFrame
    agents: DataFrame
    in_large_team: Column

    @classmethod
    def of(cls, members: DataFrame, agents: DataFrame) -> MatchProfiles:
        agent_keys = materialize(extract_agent_match_keys(agents))
        member_keys = materialize(extract_member_match_keys(members))
        people = member_keys.withColumn("is_agent", F.lit(False)).unionByName(
            agent_keys.where("team_id IS NOT NULL").withColumn("is_agent", F.lit(True))
        )
        is_large = in_large_block(
            people, ["team_id"], limits.MAX_GATHERED_TEAM_PEOPLE.of(members)
        )
        small_team_profiles = _aggregate_profiles(
            _holders_within_teams(people.where(~is_large))
        )
        large_team_profiles = _aggregate_profiles(
            _holders_by_join(member_keys.where(is_large), agent_keys.where(is_large))
        )
        return cls(
            materialize(small_team_profiles.unionByName(large_team_profiles)),
            agent_keys,
            is_large,
        )

    def only(self, members: DataFrame) -> MatchProfiles:
        """Return a copy filtered to the given members."""
        member_ids = members.selectExpr("id AS person_id")
        filtered_members = self.members.join(member_ids, "person_id", "left_semi")
        return replace(self, members=materialize(filtered_members))

    def contenders(self) -> DataFrame:
        """Return candidate (`member_id`, `agent_uuid`) pairs, possibly with duplicates.

        The candidates include each member's best match under any monotonic model, in which an
        agreement never lowers the probability. An agent that agrees on a rare key is in `holders`.
        An agent that agrees only on common keys scores no higher than the lowest-id agent with the
        same strongest key in each field, which is found by joining on that key combination. A few
        pairs per member therefore suffice, however many people share a name or a phone number.
        """
        member_combinations = _key_combinations(self.members).withColumnRenamed(
            "person_id", "member_id"
        )
        lookup_keys = member_combinations.selectExpr(
            "explode(combination) AS clue", "team_id"
        ).distinct()
        agent_common_keys = (
            self._agents_with(lookup_keys)
            .groupBy("person_id", "team_id")
            .agg(F.collect_list("clue").alias("common"))
        )
        join_keys = ["combination", "team_id"]
        min_agent_ids = (
            _key_combinations(agent_common_keys)
            .groupBy(*join_keys)
            .agg(F.min("person_id").alias("agent_uuid"))
        )
        single_key_pairs = self.members.selectExpr(
            "person_id AS member_id", "explode(holders) AS agent_uuid"
        )
        return single_key_pairs.unionByName(
            lookup(member_combinations, min_agent_ids, join_keys).select(
                single_key_pairs.columns
            )
        )

    def _agents_with(self, lookup_keys: DataFrame) -> DataFrame:
        """Return one row per agent and match key (`clue`) found in `lookup_keys` for the agent's team."""
        is_large = self.in_large_team
        keys_by_team = (
            lookup_keys.where(~is_large)
            .groupBy("team_id")
            .agg(F.collect_list("clue").alias("wanted"))
        )
        small_team_matches = (
            self.agents.where(~is_large)
            .join(keys_by_team, "team_id")
            .selectExpr(
                "person_id",
                "team_id",
                "explode(array_intersect(clues, wanted)) AS clue",
            )
        )
        large_team_keys = _explode_match_keys(self.agents.where(is_large))
        return small_team_matches.unionByName(
            lookup(
                large_team_keys, lookup_keys.where(is_large), _JOIN_KEYS, "left_semi"
            )
        )

    def with_evidence(self, pairs: DataFrame) -> DataFrame:
        """Add the `evidence` bitmask, one bit per `FEATURES` entry. Drop pairs with an unknown id."""
        members = self.members.selectExpr(
            "person_id AS member_id", "clues", "shared", "common"
        )
        agents = self.agents.selectExpr(
            "person_id AS agent_uuid", "clues AS agent_clues"
        )
        level_index = level_index_sql("clue")
        implied_masks = ", ".join(str(implied_level_mask(name)) for name in LEVELS)
        evidence_expr = f"""aggregate(array_intersect(clues, agent_clues), 0, (bits, clue) -> bits
            | array({implied_masks})[{level_index}]
            | IF(array_contains(common, clue), 0, shiftleft(1, {level_index} + {len(LEVELS)}))
            | IF(array_contains(shared, clue), 0, shiftleft(1, {level_index} + {2 * len(LEVELS)})))"""
        # Join members last to partition the comparison by member and avoid skew from popular agents.
        joined = lookup(lookup(pairs, agents, ["agent_uuid"]), members, ["member_id"])
        return joined.selectExpr(*pairs.columns, f"{evidence_expr} AS evidence")


def _explode_match_keys(people: DataFrame, *extra_cols: str) -> DataFrame:
    return people.selectExpr(
        "person_id", "team_id", *extra_cols, "explode_outer(clues) AS clue"
    )


def _holders_by_join(members: DataFrame, agents: DataFrame) -> DataFrame:
    """Return one row per member and match key, with the key's `agents` count and `holders` in the team."""
    key_stats = (
        _explode_match_keys(agents)
        .groupBy(*_JOIN_KEYS)
        .agg(
            F.count("*").alias("agents"),
            F.expr(
                "array(min(person_id), IF(count(*) = 2, max(person_id), NULL)) AS holders"
            ),
        )
    )
    return lookup(_explode_match_keys(members), key_stats, _JOIN_KEYS, "left")


def _holders_within_teams(people: DataFrame) -> DataFrame:
    """Window-based `_holders_by_join` for small teams. `is_agent` distinguishes agents from members."""
    agent_id = F.expr("IF(is_agent AND clue IS NOT NULL, person_id, NULL)")
    key_window = Window.partitionBy(*_JOIN_KEYS)
    agent_count, min_id, max_id = (
        agg_fn(agent_id).over(key_window) for agg_fn in (F.count, F.min, F.max)
    )
    return (
        _explode_match_keys(repartition_by_block(people, ["team_id"]), "is_agent")
        .withColumns(
            {
                "agents": agent_count,
                "holders": F.array(min_id, F.when(agent_count == 2, max_id)),
            }
        )
        .where("NOT is_agent")
    )


def _aggregate_profiles(member_keys: DataFrame) -> DataFrame:
    return member_keys.groupBy("person_id", "team_id").agg(
        F.collect_list("clue").alias("clues"),
        F.expr("collect_list(IF(agents > 1, clue, NULL)) AS shared"),
        F.expr("collect_list(IF(agents > 2, clue, NULL)) AS common"),
        F.expr(
            "array_compact(array_distinct(flatten(collect_list(holders)))) AS holders"
        ),
    )


def _key_combinations(people: DataFrame) -> DataFrame:
    """Return each `combination` of `common` match keys from two or more fields, one key per field."""
    product_expr = "array(array())"
    for levels in LEVELS_BY_FIELD.values():
        first_index = LEVELS.index(levels[0])
        last_index = LEVELS.index(levels[-1])
        field_filter = (
            f"{level_index_sql('clue')} BETWEEN {first_index} AND {last_index}"
        )
        field_keys_expr = (
            f"transform(filter(common, clue -> {field_filter}), clue -> array(clue))"
        )
        product_expr = f"flatten(transform({product_expr}, c -> array(c) || transform({field_keys_expr}, o -> c || o)))"
    combinations_expr = (
        f"explode(filter({product_expr}, c -> size(c) > 1)) AS combination"
    )
    return people.where("size(common) > 1").selectExpr(
        "person_id", "team_id", combinations_expr
    )
