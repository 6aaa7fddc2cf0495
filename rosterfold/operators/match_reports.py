"""Matching diagnostics: candidate pair volume, ambiguous matches and unmatched records."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.functions.numbers import checked_cast
from rosterfold.functions.trigrams import trigram_similarity
from rosterfold.operators.agents import filter_agents_with_team
from rosterfold.operators.joins import lookup, salted_join
from rosterfold.operators.lookups import CONTACT_KEY, review_queue
from rosterfold.operators.matching import (
    MATCH_KEY,
    AgentIndex,
    agents_as_people,
    find_best_matches,
    explode_contacts,
    build_exact_keys,
    golden_as_people,
    build_index_keys,
    matchable_agents,
    find_matching_pairs,
    members_as_people,
    build_name_keys,
    build_probe_keys,
    get_unmatched_members,
)
from rosterfold.operators.overlaps import count_overlaps
from rosterfold.operators.similarity import find_similar_keys
from rosterfold.operators.windows import first_per_key, top_per_key
from rosterfold.rules import DEFAULT_SCORING, Rule, Scoring
from rosterfold.runtime.scratch import materialize


def block_sizes(pending: DataFrame, agents: DataFrame) -> DataFrame:
    """Return the size of each team's member-agent cross join and its share of all such pairs."""
    people = pending.selectExpr("team_id", "true AS is_member").unionByName(
        agents.selectExpr("team_id", "false AS is_member")
    )
    team_counts = (
        people.groupBy("team_id")
        .agg(
            F.expr("count_if(is_member) AS pending_members"),
            F.expr("count_if(NOT is_member) AS team_agents"),
        )
        .where("pending_members > 0")
    )
    approx_pair_count = F.expr("double(pending_members) * team_agents")
    exact_pair_count = F.expr("CAST(pending_members AS decimal(18)) * team_agents")
    pair_share = F.try_divide(
        approx_pair_count, team_counts.agg(F.sum(approx_pair_count)).scalar()
    )
    return team_counts.withColumns(
        {
            "candidate_pairs": checked_cast(exact_pair_count, "bigint"),
            "pair_share": F.coalesce(pair_share, F.lit(0.0)),
        }
    )


def key_blocks(pending: DataFrame, agents: DataFrame) -> DataFrame:
    """Count members and agents for each email, phone and name key they share within a team."""
    member_keys = build_exact_keys(members_as_people(pending)).withColumn(
        "is_member", F.lit(True)
    )
    agent_keys = build_exact_keys(
        agents_as_people(filter_agents_with_team(agents))
    ).withColumn("is_member", F.lit(False))
    rule_names = F.create_map(
        *(F.lit(item) for rule in Rule for item in (rule.value, rule.flag))
    )
    return (
        member_keys.unionByName(agent_keys)
        .groupBy(*MATCH_KEY)
        .agg(
            F.expr("count_if(is_member) AS members"),
            F.expr("count_if(NOT is_member) AS agents"),
        )
        .where("members > 0 AND agents > 0")
        .select(
            "team_id",
            rule_names[F.col("rule")].alias("rule_name"),
            "value",
            "members",
            "agents",
        )
    )


def exact_rule_pairs(pending: DataFrame, agents: DataFrame, rule: Rule) -> DataFrame:
    """Return the same-team member-agent pairs that satisfy the given email, phone or name rule."""
    probe_keys, index_keys = (
        build_exact_keys(people).drop("name").where(F.col("rule") == rule.value)
        for people in (
            members_as_people(pending),
            agents_as_people(filter_agents_with_team(agents)),
        )
    )
    pairs = find_matching_pairs(probe_keys, index_keys)
    return pairs.selectExpr(
        "person_id AS member_id", "target_id AS agent_uuid", "team_id"
    )


def similar_name_pairs(
    pending: DataFrame, agents: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return same-team member-agent pairs with name similarity >= `threshold`, and trigram counts."""
    member_names = build_name_keys(members_as_people(pending))
    agent_names = build_name_keys(agents_as_people(filter_agents_with_team(agents)))
    key_pairs = find_similar_keys(member_names, agent_names, threshold, ["team_id"])
    members = member_names.toDF("member_id", "team_id", "left_key")
    return salted_join(
        materialize(
            lookup(members, key_pairs, ["left_key", "team_id"]).drop("left_key")
        ),
        agent_names.toDF("agent_uuid", "team_id", "right_key"),
        ["right_key", "team_id"],
    ).select(
        "member_id",
        "agent_uuid",
        "shared_trigrams",
        "total_trigrams",
        trigram_similarity().alias("similarity"),
    )


def candidate_counts(probe_keys: DataFrame, index_keys: DataFrame) -> DataFrame:
    """Count the matching `agents` per `person_id` and exact combination of rules (`rule_set`)."""
    counts = count_overlaps(
        probe_keys.withColumnRenamed("person_id", "left_id"),
        index_keys.withColumnRenamed("person_id", "right_id"),
        MATCH_KEY,
    )
    return counts.selectExpr("left_id AS person_id", "rule_set", "records AS agents")


def _top_candidates(
    probe_keys: DataFrame, index_keys: DataFrame, k: int, scoring: Scoring
) -> DataFrame:
    """Return each person's top `k` candidate agents with their `rank`.

    A top candidate always has one of the `k` lowest agent ids for some key, so only those are joined.
    """
    agent_keys = index_keys.withColumnRenamed("person_id", "agent_uuid")
    candidates = (
        lookup(
            probe_keys,
            top_per_key(agent_keys, MATCH_KEY, ["agent_uuid"], k, "rank"),
            MATCH_KEY,
        )
        .groupBy("person_id", "agent_uuid")
        .agg(scoring.score(F.min("rule")).alias("score"))
    )
    return top_per_key(
        candidates, ["person_id"], [F.desc("score"), "agent_uuid"], k, "rank"
    )


def ambiguous_matches(
    pending: DataFrame, agents: DataFrame, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Return members matching several agents, with the merge's choice, the runner-up and counts."""
    targets = matchable_agents(agents)
    probe_keys = build_probe_keys(members_as_people(pending), targets, scoring)
    index_keys = materialize(build_index_keys(targets))
    top_two = (
        _top_candidates(probe_keys, index_keys, 2, scoring)
        .groupBy("person_id")
        .agg(
            F.min_by("agent_uuid", "rank").alias("best_agent_uuid"),
            F.max("score").alias("best_score"),
            F.max_by("agent_uuid", "rank").alias("second_agent_uuid"),
            F.min("score").alias("second_score"),
        )
    )
    counts = (
        candidate_counts(probe_keys, index_keys)
        .groupBy("person_id", scoring.score(F.col("rule_set")).alias("score"))
        .agg(F.sum("agents").alias("agents"))
        .groupBy("person_id")
        .agg(
            F.sum("agents").alias("candidates"),
            F.max_by("agents", "score").alias("tied_at_best"),
        )
        .where("candidates > 1")
    )
    return top_two.join(counts, "person_id").withColumnRenamed("person_id", "member_id")


def unmatched_agents(
    members: DataFrame, agents: DataFrame, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Return the agents that no member, processed or not, resolves to, with a `reason`."""
    people = members_as_people(members).dropna(subset=["team_id", "name"])
    targets = matchable_agents(agents)
    probe_keys = build_probe_keys(people, targets, scoring)
    index_keys = materialize(build_index_keys(targets))
    selected_agents = (
        _top_candidates(probe_keys, index_keys, 1, scoring)
        .select("agent_uuid")
        .distinct()
    )
    candidate_agents = (
        lookup(
            index_keys, probe_keys.select(*MATCH_KEY).distinct(), MATCH_KEY, "left_semi"
        )
        .selectExpr("person_id AS agent_uuid", "true AS has_match")
        .distinct()
    )
    teams_with_members = people.selectExpr("team_id", "true AS has_members").distinct()
    reason = (
        F.when(F.col("team_id").isNull(), "no_team")
        .when(F.col("has_members").isNull(), "no_members")
        .when(F.col("has_match").isNull(), "no_match")
        .otherwise("outranked")
    )
    return (
        agents.join(selected_agents, "agent_uuid", "left_anti")
        .join(candidate_agents, "agent_uuid", "left")
        .transform(lookup, teams_with_members, ["team_id"], "left")
        .select("agent_uuid", "team_id", "full_name", reason.alias("reason"))
    )


def _best_match_by_contact(
    people: DataFrame, contact_owners: DataFrame, scoring: Scoring
) -> DataFrame:
    """Return each person's best agent match on any contact, with the agent's team and `score`."""
    score = F.when(F.col("kind") == "email", scoring.email).otherwise(scoring.phone)
    candidates = lookup(
        explode_contacts(people), contact_owners, CONTACT_KEY
    ).withColumn("score", score)
    best_matches = first_per_key(candidates, ["person_id"], [F.desc("score"), "owner"])
    return best_matches.selectExpr(
        "person_id AS member_id",
        "team_id",
        "owner.person_id AS agent_uuid",
        "owner.team_id AS agent_team_id",
        "score",
    )


def _min_agent_with_team() -> Column:
    return F.expr(
        "min(struct(person_id, team_id)) FILTER (WHERE team_id IS NOT NULL) AS owner"
    )


def propose_teams(
    members: DataFrame, agents: DataFrame, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Propose a team for each unprocessed, named member without one, or null if nothing matches.

    A contact is used only if all agents who share it and have a team are in the same team.
    """
    members_without_team = members.where(
        "NOT processed AND team_id IS NULL AND member_name IS NOT NULL"
    )
    contact_owners = (
        explode_contacts(agents_as_people(filter_agents_with_team(agents)))
        .groupBy(*CONTACT_KEY)
        .agg(
            _min_agent_with_team(), F.expr("min(team_id) = max(team_id) AS in_one_team")
        )
        .where("in_one_team")
    )
    return (
        members_without_team.selectExpr("id AS member_id")
        .join(
            _best_match_by_contact(
                members_as_people(members_without_team), contact_owners, scoring
            ),
            "member_id",
            "left",
        )
        .selectExpr(
            "member_id",
            "agent_uuid",
            "coalesce(score, 0) AS score",
            "agent_team_id AS proposed_team_id",
        )
    )


def cross_team_matches(
    pending: DataFrame,
    agents: DataFrame,
    scoring: Scoring = DEFAULT_SCORING,
    max_holders: int = 10,
) -> DataFrame:
    """Return members unmatched in their own team who share a contact with another team's agent.

    These members have probably changed teams. Contacts shared by more than `max_holders` agents
    are ignored as non-identifying.
    """
    best_matches = find_best_matches(
        members_as_people(pending), AgentIndex.of(agents, scoring)
    )
    unmatched_members = get_unmatched_members(pending, best_matches)
    # An unmatched member shares no contact with its own team's agents, so any match is cross-team.
    contact_owners = (
        explode_contacts(agents_as_people(agents))
        .groupBy(*CONTACT_KEY)
        .agg(_min_agent_with_team(), F.count("*").alias("holders"))
        .where(f"owner IS NOT NULL AND holders <= {max_holders}")
    )
    return _best_match_by_contact(
        members_as_people(unmatched_members), contact_owners, scoring
    )


def rematch_review_queue(
    golden: DataFrame, agents: DataFrame, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Return the records awaiting review that would score higher against the current agents."""
    queue = review_queue(golden).where("source_team_id IS NOT NULL")
    best_matches = find_best_matches(
        golden_as_people(queue), AgentIndex.of(agents, scoring)
    )
    agent_names = agents.selectExpr("agent_uuid", "full_name AS agent_name")
    return (
        queue.selectExpr("agent_id", "confidence_score AS old_score")
        .join(
            best_matches.withColumnsRenamed(
                {"person_id": "agent_id", "score": "new_score"}
            ),
            "agent_id",
        )
        .where("new_score > old_score")
        .transform(lookup, agent_names, ["agent_uuid"])
        .select("agent_id", "agent_uuid", "agent_name", "old_score", "new_score")
        .withColumn("clears_review", ~scoring.needs_review(F.col("new_score")))
    )
