"""Match people to agents in the same team.

To avoid a cross join within large teams, both sides are exploded into *match keys*: rows of
(`team_id`, `rule`, `value`). Two people match on a rule if and only if they share a key for that
rule. A very large team is therefore partitioned by match key and distributed across all tasks.

*People* are rows of `person_id`, `team_id`, `name`, `emails` and `phones`, regardless of source
table. To use a blocking key other than the team, put that value in `team_id`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterfold.functions.contacts import (
    merge_contacts,
    coalesce_to_empty_array,
    tag_contacts,
)
from rosterfold.functions.trigrams import name_key, meets_threshold, trigram_counts
from rosterfold.operators.agents import filter_agents_with_team, with_contact_lists
from rosterfold.operators.blocks import repartition_by_block, in_large_block
from rosterfold.operators.joins import lookup, salted_join
from rosterfold.operators.similarity import NameIndex, find_similar_keys
from rosterfold.operators.windows import first_per_key
from rosterfold.rules import DEFAULT_SCORING, Rule, Scoring
from rosterfold.runtime import limits
from rosterfold.runtime.scratch import materialize

MATCH_KEY = ("value", "rule", "team_id")
_PERSON_COLUMNS = ("person_id", "team_id", "name", "emails", "phones")


def members_as_people(members: DataFrame) -> DataFrame:
    """Project members onto the common person schema."""
    columns = ("id", "team_id", "member_name", "email_normalized", "phone_normalized")
    return members.select(*columns).toDF(*_PERSON_COLUMNS)


def agents_as_people(agents: DataFrame) -> DataFrame:
    """Project agents onto the common person schema, using their cleaned contacts."""
    columns = ("agent_uuid", "team_id", "full_name", "emails", "phones")
    return with_contact_lists(agents).select(*columns).toDF(*_PERSON_COLUMNS)


def matchable_agents(agents: DataFrame) -> DataFrame:
    """Return agents with a team in the person schema, materialized to parse their JSON once."""
    return materialize(agents_as_people(filter_agents_with_team(agents)))


def golden_as_people(golden: DataFrame) -> DataFrame:
    """Project golden records onto the common person schema."""
    columns = ("agent_id", "source_team_id", "full_name", "emails", "phone_numbers")
    return golden.select(*columns).toDF(*_PERSON_COLUMNS)


def explode_contacts(people: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per person and distinct (`kind`, `contact`), excluding blank contacts."""
    contacts = F.inline(tag_contacts(F.col("emails"), F.col("phones")))
    return people.select("person_id", "team_id", *extra_columns, contacts).where(
        "trim(contact) != ''"
    )


def build_exact_keys(people: DataFrame, *extra_columns: str) -> DataFrame:
    """Build each person's distinct email, phone and name match keys, retaining `name`."""
    values_by_rule = {
        Rule.EMAIL: F.array_distinct("emails"),
        Rule.PHONE: F.array_distinct("phones"),
        Rule.NAME: F.array(F.lower("name")),
    }
    rule_structs = [
        F.struct(F.lit(rule.value).alias("rule"), v.alias("values"))
        for rule, v in values_by_rule.items()
    ]
    columns = ("person_id", "team_id", "name", *extra_columns)
    return (
        people.select(*columns, F.inline(F.array(*rule_structs)))
        .select(*columns, "rule", F.explode("values").alias("value"))
        .where("value IS NOT NULL")
    )


def build_name_keys(people: DataFrame) -> DataFrame:
    """Return `person_id`, `team_id` and `name_key` for each person."""
    return people.select(
        "person_id", "team_id", name_key(F.col("name")).alias("name_key")
    )


def _with_fuzzy_keys(
    people: DataFrame, names: DataFrame, value_column: str
) -> DataFrame:
    fuzzy_keys = names.withColumns(
        {"rule": F.lit(Rule.FUZZY.value), "value": F.col(value_column)}
    )
    columns = ("person_id", *MATCH_KEY)
    return (
        build_exact_keys(people)
        .select(*columns)
        .unionByName(fuzzy_keys.select(*columns))
    )


def build_index_keys(targets: DataFrame) -> DataFrame:
    """Build index-side keys for all four rules. The fuzzy key is the target's own name key."""
    return _with_fuzzy_keys(targets, build_name_keys(targets), "name_key")


def build_probe_keys(
    people: DataFrame, targets: DataFrame, scoring: Scoring
) -> DataFrame:
    """Build probe-side keys for all four rules. Fuzzy keys are the name keys of similar targets."""
    names = build_name_keys(people)
    similar_keys = find_similar_keys(
        names, build_name_keys(targets), scoring.fuzzy_threshold, ["team_id"]
    )
    similar_keys = similar_keys.withColumnRenamed("left_key", "name_key")
    fuzzy_matches = lookup(names, similar_keys, ["name_key", "team_id"])
    return materialize(_with_fuzzy_keys(people, fuzzy_matches, "right_key"))


def find_matching_pairs(probe_keys: DataFrame, index_keys: DataFrame) -> DataFrame:
    """Return (`person_id`, `target_id`) pairs that share a key, with their `rule_set` bitmask."""
    return (
        salted_join(
            probe_keys,
            index_keys.withColumnRenamed("person_id", "target_id"),
            MATCH_KEY,
        )
        .groupBy("person_id", "target_id", "team_id")
        .agg(F.bit_or("rule").alias("rule_set"))
    )


def score_candidates(
    pending: DataFrame, agents: DataFrame, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Score every same-team member-agent pair that matches any rule, with a flag per rule."""
    targets = matchable_agents(agents)
    probe_keys = build_probe_keys(members_as_people(pending), targets, scoring)
    pairs = find_matching_pairs(probe_keys, build_index_keys(targets))
    rule_set = F.col("rule_set")
    return pairs.select(
        F.col("person_id").alias("member_id"),
        F.col("target_id").alias("agent_uuid"),
        "team_id",
        *(rule.within(rule_set).alias(rule.flag) for rule in Rule),
        scoring.score(rule_set).alias("score"),
    )


@dataclass(frozen=True)
class AgentIndex:
    """An index of agents for best-match lookups.

    Ties are broken by the lowest `agent_uuid`, so only the lowest agent per key can be the best
    match on that key. Keeping just that agent, in `holders` for the exact rules and in `bearers`
    for the fuzzy rule, makes matching linear even when thousands of people share a phone or a name.
    """

    scoring: Scoring
    people: DataFrame
    holders: DataFrame
    bearers: DataFrame
    names: NameIndex

    @classmethod
    def of(cls, agents: DataFrame, scoring: Scoring = DEFAULT_SCORING) -> AgentIndex:
        people = matchable_agents(agents)
        min_agent_uuid = F.min("person_id").alias("agent_uuid")
        names = build_name_keys(people)
        return cls(
            scoring,
            people,
            holders=build_exact_keys(people).groupBy(*MATCH_KEY).agg(min_agent_uuid),
            bearers=names.groupBy("name_key", "team_id").agg(min_agent_uuid),
            names=NameIndex.of(names, scoring.fuzzy_threshold, ["team_id"]),
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> AgentIndex:
        """Return a copy with `func` applied to each table, to materialize it or filter by team."""
        tables = map(func, (self.people, self.holders, self.bearers))
        return AgentIndex(self.scoring, *tables, self.names.transform(func))


def _find_exact_matches(people: DataFrame, index: AgentIndex) -> DataFrame:
    """Return each person's strongest exact `rule` and its lowest `agent_uuid` (null if unmatched).

    Only large teams are shuffled by match key. The others are shuffled once, as one row per person.
    """
    combined = people.select(
        *_PERSON_COLUMNS, F.lit(False).alias("is_agent")
    ).unionByName(index.people.withColumn("is_agent", F.lit(True)))
    is_large_team = in_large_block(
        combined, ["team_id"], limits.MAX_GATHERED_TEAM_PEOPLE.of(people)
    )
    min_agent_uuid = F.min(F.expr("IF(is_agent, person_id, NULL)")).over(
        Window.partitionBy(*MATCH_KEY)
    )
    small_team_candidates = (
        build_exact_keys(
            repartition_by_block(combined.where(~is_large_team), ["team_id"]),
            "is_agent",
        )
        .withColumn("agent_uuid", min_agent_uuid)
        .where("NOT is_agent")
    )
    large_team_candidates = lookup(
        build_exact_keys(people.where(is_large_team)),
        index.holders.where(is_large_team),
        MATCH_KEY,
        "left",
    )

    def select_best(candidates: DataFrame) -> DataFrame:
        order = [F.col("agent_uuid").isNull(), "rule", "agent_uuid"]
        return first_per_key(
            candidates.drop("is_agent", "value"), ["person_id", "team_id"], order
        )

    return select_best(small_team_candidates).unionByName(
        select_best(large_team_candidates)
    )


def find_best_matches(people: DataFrame, index: AgentIndex) -> DataFrame:
    """Return the best `agent_uuid` and its `score` for each `person_id` that matches any agent.

    The fuzzy rule is the most expensive, so it runs only for people with no exact match.
    """
    is_unmatched = F.col("agent_uuid").isNull()
    exact_matches = materialize(
        _find_exact_matches(people, index)
        .withColumn("name_key", F.when(is_unmatched, name_key(F.col("name"))))
        .drop("name")
    )

    unmatched = exact_matches.where(is_unmatched).select(
        "person_id", "team_id", "name_key"
    )
    join_keys = ["name_key", "team_id"]
    fuzzy_matches = (
        index.names.similar(unmatched)
        .withColumnRenamed("right_key", "name_key")
        .transform(lookup, index.bearers, join_keys)
        .groupBy(F.col("left_key").alias("name_key"), "team_id")
        .agg(
            F.min("agent_uuid").alias("agent_uuid"),
            F.lit(Rule.FUZZY.value).alias("rule"),
        )
    )
    return (
        exact_matches.where(~is_unmatched)
        .unionByName(lookup(unmatched, fuzzy_matches, join_keys))
        .select(
            "person_id", "agent_uuid", index.scoring.score(F.col("rule")).alias("score")
        )
    )


def get_unmatched_members(pending: DataFrame, best_matches: DataFrame) -> DataFrame:
    """Return the members that have no row in the output of `find_best_matches`."""
    return pending.join(best_matches.selectExpr("person_id AS id"), "id", "left_anti")


def resolve_members(pending: DataFrame, index: AgentIndex) -> DataFrame:
    """Resolve each pending member into a row to merge into the golden table.

    A matched member gets its agent's name, unless that is null, and the union of their contacts.
    An unmatched member keeps its own values with score 0. The job title is always the member's.
    """
    agent_details = index.people.withColumnRenamed("person_id", "agent_uuid").drop(
        "team_id"
    )
    matches = lookup(
        find_best_matches(members_as_people(pending), index),
        agent_details,
        ["agent_uuid"],
    )
    score = F.coalesce("score", F.lit(0))
    return pending.join(
        matches.withColumnRenamed("person_id", "id"), "id", "left"
    ).select(
        F.col("id").alias("member_id"),
        "agent_uuid",
        F.coalesce("name", "member_name").alias("full_name"),
        F.col("member_designation").alias("designation"),
        merge_contacts(F.col("email_normalized"), F.col("emails")).alias("emails"),
        merge_contacts(F.col("phone_normalized"), F.col("phones")).alias(
            "phone_numbers"
        ),
        F.col("team_id").alias("source_team_id"),
        score.alias("confidence_score"),
        index.scoring.needs_review(score).alias("needs_review"),
        "record_hash",
    )


def compare_pairs(
    pairs: DataFrame,
    members: DataFrame,
    agents: DataFrame,
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Evaluate the match rules on the given (`member_id`, `agent_uuid`) pairs, regardless of team.

    Adds `shared_trigrams`, `total_trigrams` and `rule_set`. Pairs with an unknown id are dropped.
    """

    def pack_struct(people: DataFrame, key: str, alias: str) -> DataFrame:
        return people.selectExpr(
            f"person_id AS {key}", f"struct(name, emails, phones) AS {alias}"
        )

    def has_overlap(field: str) -> Column:
        return F.arrays_overlap(
            coalesce_to_empty_array(member[field]),
            coalesce_to_empty_array(agent[field]),
        )

    member, agent = F.col("member"), F.col("agent")
    conditions = {
        Rule.EMAIL: has_overlap("emails"),
        Rule.PHONE: has_overlap("phones"),
        Rule.NAME: F.lower(member["name"]) == F.lower(agent["name"]),
        Rule.FUZZY: meets_threshold(scoring.fuzzy_threshold),
    }
    rule_set = sum(
        F.when(condition, rule.value).otherwise(0)
        for rule, condition in conditions.items()
    )
    return (
        lookup(
            pairs,
            pack_struct(members_as_people(members), "member_id", "member"),
            ["member_id"],
        )
        .transform(
            lookup,
            pack_struct(agents_as_people(agents), "agent_uuid", "agent"),
            ["agent_uuid"],
        )
        .withColumns(trigram_counts(name_key(member["name"]), name_key(agent["name"])))
        .withColumn("rule_set", rule_set)
        .drop("member", "agent")
    )
