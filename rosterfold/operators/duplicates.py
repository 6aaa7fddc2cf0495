"""Duplicate detection beyond the merge: between golden records, across teams, and transitively."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.functions.trigrams import name_key, trigram_similarity
from rosterfold.functions.websites import host
from rosterfold.operators.components import (
    connected_components,
    build_shared_value_edges,
)
from rosterfold.operators.golden import aggregate_contacts
from rosterfold.operators.joins import lookup, salted_join
from rosterfold.operators.matching import (
    MATCH_KEY,
    agents_as_people,
    explode_contacts,
    golden_as_people,
    build_index_keys,
    find_matching_pairs,
    members_as_people,
    build_probe_keys,
)
from rosterfold.operators.similarity import find_similar_keys
from rosterfold.rules import DEFAULT_SCORING, Rule, Scoring
from rosterfold.runtime.scratch import materialize
from rosterfold.schemas import CONSOLIDATED_GOLDEN, GOLDEN

# Values shared more widely than this (office lines, site builders) are not used for linking.
MAX_TEAM_HOLDERS = 10
MAX_IDENTITY_HOLDERS = 25
MAX_TEAMS_PER_HOST = 10


def _linking_keys(index_keys: DataFrame, max_holders: int) -> DataFrame:
    """Return all name keys and the non-blank contact keys shared by 2 to `max_holders` records.

    The `lowest` column holds the minimum `person_id` for each key.
    """
    return (
        index_keys.groupBy(*MATCH_KEY)
        .agg(F.count("*").alias("holders"), F.min("person_id").alias("lowest"))
        .where(
            F.col("rule").isin(Rule.NAME.value, Rule.FUZZY.value)
            | F.expr(f"holders BETWEEN 2 AND {max_holders} AND trim(value) != ''")
        )
    )


def find_near_duplicates(
    golden: DataFrame,
    scoring: Scoring = DEFAULT_SCORING,
    max_holders: int = MAX_TEAM_HOLDERS,
) -> DataFrame:
    """Return pairs of golden records in the same team that satisfy a match rule."""
    people = golden_as_people(golden).where("team_id IS NOT NULL")
    index_keys = build_index_keys(people)
    linkable_keys = lookup(
        index_keys, _linking_keys(index_keys, max_holders), MATCH_KEY, "left_semi"
    )
    return (
        find_matching_pairs(build_probe_keys(people, people, scoring), linkable_keys)
        .where("person_id < target_id")
        .withColumn("score", scoring.score(F.col("rule_set")))
        .selectExpr(
            "person_id AS agent_id_a",
            "target_id AS agent_id_b",
            "team_id AS source_team_id",
            "score",
        )
    )


def consolidate(
    golden: DataFrame,
    run_time: datetime,
    scoring: Scoring = DEFAULT_SCORING,
    max_holders: int = MAX_TEAM_HOLDERS,
) -> DataFrame:
    """Merge each connected component of near-duplicates into one surviving record.

    The survivor has the highest confidence score, with ties going to the oldest record. Linking
    each record to one representative per key yields the same components as using every pair from
    `find_near_duplicates`.
    """
    people = golden_as_people(golden).where("team_id IS NOT NULL")
    edges = lookup(
        build_probe_keys(people, people, scoring),
        _linking_keys(build_index_keys(people), max_holders),
        MATCH_KEY,
    ).selectExpr("person_id AS node", "lowest AS other")
    survivor_columns = [
        name for name in GOLDEN.columns if name not in ("emails", "phone_numbers")
    ]
    survivor_order = F.expr("struct(-confidence_score, created_at, agent_id)")
    clusters = aggregate_contacts(
        connected_components(golden.withColumn("node", F.col("agent_id")), edges),
        ["component"],
        F.min_by(F.struct(*survivor_columns), survivor_order).alias("survivor"),
        F.sort_array(F.collect_set("agent_id")).alias("merged_ids"),
    )
    merge_updates = {
        "needs_review": scoring.needs_review(F.col("confidence_score")),
        "last_updated": F.lit(run_time),
    }
    is_merged = F.size("merged_ids") > 1
    return (
        clusters.select("*", "survivor.*")
        .withColumns(
            {
                name: F.when(is_merged, value).otherwise(F.col(name))
                for name, value in merge_updates.items()
            }
        )
        .select(*CONSOLIDATED_GOLDEN.columns)
    )


def identity_clusters(
    members: DataFrame, agents: DataFrame, max_holders: int = MAX_IDENTITY_HOLDERS
) -> DataFrame:
    """Cluster members and agents across teams, linking transitively on shared emails and phones."""
    records = (
        members_as_people(members)
        .withColumn("person_id", F.expr("'member:' || person_id"))
        .unionByName(
            agents_as_people(agents).withColumn(
                "person_id", F.expr("'agent:' || person_id")
            )
        )
    )
    contacts = materialize(
        explode_contacts(records).selectExpr("person_id AS node", "contact", "kind")
    )
    clusters = connected_components(
        records.selectExpr("person_id AS node"),
        build_shared_value_edges(contacts, max_holders),
    )
    return clusters.toDF("record_key", "cluster_key", "cluster_size")


def team_families(rosters: DataFrame, max_teams: int = MAX_TEAMS_PER_HOST) -> DataFrame:
    """Cluster teams transitively by shared website host to find companies with several team ids."""
    team_hosts = rosters.where("team_id IS NOT NULL").select(
        F.col("team_id").alias("node"), host(F.col("website")).alias("host")
    )
    edges = build_shared_value_edges(team_hosts.dropna().distinct(), max_teams)
    clusters = connected_components(team_hosts.select("node").distinct(), edges)
    return clusters.toDF("team_id", "family_id", "family_size")


def find_name_variants(
    members: DataFrame, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Return pairs of distinct lowercased member names, across teams, that pass the fuzzy rule."""
    distinct_names = (
        members.select(F.lower("member_name").alias("name")).dropna().distinct()
    )
    names = materialize(distinct_names.withColumn("name_key", name_key(F.col("name"))))
    key_pairs = find_similar_keys(names, names, scoring.fuzzy_threshold).where(
        "left_key <= right_key"
    )
    with_left_names = salted_join(
        materialize(key_pairs), names.toDF("left_name", "left_key"), ["left_key"]
    )
    return (
        salted_join(
            materialize(with_left_names),
            names.toDF("right_name", "right_key"),
            ["right_key"],
        )
        .where("left_key < right_key OR left_name < right_name")
        .select(
            F.least("left_name", "right_name").alias("name_a"),
            F.greatest("left_name", "right_name").alias("name_b"),
            trigram_similarity().alias("similarity"),
        )
    )
