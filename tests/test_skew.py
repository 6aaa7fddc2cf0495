"""Test that skew-handling operators match naive results and spread hot keys across partitions."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from rosterfold.operators import match_reports
from rosterfold.operators.components import connected_components
from rosterfold.operators.duplicates import find_name_variants
from rosterfold.operators.joins import lookup, make_key_prefilter, salted_join
from rosterfold.operators.matching import AgentIndex, resolve_members
from rosterfold.operators.overlaps import count_overlaps
from rosterfold.operators.windows import OrderedGroups, first_per_key
from rosterfold.runtime import limits
from rosterfold.schemas import AGENTS, MEMBERS
from tests import plain
from tests.build import df_from_tuples
from tests.compare import executed_plan

# Make Spark plan a few thousand rows as it would a large table.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_TABLE_CONF)


def create_skewed_df(spark, num_rows: int):
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "sha2(string(id), 256) AS payload", "IF(id % 3 = 0, 0, id) AS key"
    )


def largest_partition_fraction(df) -> float:
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_against_aggregated_table_uses_skew_join(spark, as_if_large, how):
    skewed_df = create_skewed_df(spark, 30_000)
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"], how)
    assert "skew=true" in executed_plan(joined_df)
    assert joined_df.count() == 30_000


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large, configure):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false", limits.ROWS_PER_SALT: 5})
    left_df = create_skewed_df(spark, 900)
    right_df = left_df.withColumnRenamed("payload", "other")
    salted_df = salted_join(left_df, right_df, ["key"])
    unsalted_df = left_df.join(right_df, "key")
    assert Counter(salted_df.collect()) == Counter(unsalted_df.collect())
    assert (
        largest_partition_fraction(salted_df)
        < 0.3
        < 0.9
        < largest_partition_fraction(unsalted_df)
    )


@pytest.mark.parametrize("sizes", [(2_000, 20_000), (20_000, 2_000), (3, 20_000)])
def test_salted_join_handles_skew_on_either_side(spark, as_if_large, configure, sizes):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    left_df, right_df = (
        spark.range(size).selectExpr(f"id AS {name}", "id DIV 100000 AS key")
        for size, name in zip(sizes, ("one", "other"))
    )
    joined_df = salted_join(left_df, right_df, ["key"])
    assert joined_df.count() == sizes[0] * sizes[1]
    assert largest_partition_fraction(joined_df) < 0.3


def test_name_variant_pairs_are_spread_across_partitions(spark, as_if_large, configure):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    name_expr = "'Ann ' || translate(bin(id), '01', '.-') || ' Lee' AS member_name"
    pairs_df = find_name_variants(spark.range(1500).selectExpr(name_expr))
    assert pairs_df.count() == 1500 * 1499 // 2
    assert largest_partition_fraction(pairs_df) < 0.3


def test_first_per_key_applies_partial_limit_before_shuffle(spark):
    plan = executed_plan(
        first_per_key(create_skewed_df(spark, 300), ["key"], ["payload"])
    )
    assert "row_number(), 1, Partial" in plan


def test_key_prefilter_requires_small_batch_and_large_table(spark, configure):
    table_df = spark.range(100)
    assert make_key_prefilter(spark.range(10), ["id"])(table_df) is table_df
    configure({limits.MAX_BROADCAST_BATCH_ROWS: 10, limits.MIN_NARROWED_TABLE_BYTES: 0})
    assert make_key_prefilter(spark.range(10), ["id"])(table_df).count() == 10
    assert make_key_prefilter(spark.range(11), ["id"])(table_df) is table_df


@pytest.mark.parametrize("max_rows", [10, 1000], ids=["sliced", "plain"])
def test_ordered_groups_match_sequential_scan(spark, as_if_large, configure, max_rows):
    configure({limits.MAX_WINDOW_ROWS: max_rows})
    rng = random.Random(0)
    sizes = {"a": 1, "b": 200, "c": 3, "d": 60}
    values_by_group = {
        group: [rng.randrange(40) for _ in range(size)] for group, size in sizes.items()
    }
    input_rows = [
        (group, idx, value)
        for group in values_by_group
        for idx, value in enumerate(values_by_group[group])
    ]
    expected = []
    for group, values in values_by_group.items():
        zero_indices = (idx if value == 0 else None for idx, value in enumerate(values))
        last_zero_indices = accumulate(
            zero_indices, lambda acc, idx: acc if idx is None else idx
        )
        window_rows = zip(
            values, accumulate(values), [None, *last_zero_indices], [*values[1:], None]
        )
        expected += [(group, idx, *row, idx + 1) for idx, row in enumerate(window_rows)]

    input_df = df_from_tuples(
        spark, "g string, at int, value int", rng.sample(input_rows, len(input_rows))
    )
    windowed = (
        OrderedGroups.of(input_df, ["g"], ["at"])
        .with_running_total("total", F.col("value"))
        .with_previous("last_zero", F.expr("IF(value = 0, at, NULL)"))
        .with_next("following", F.col("value"))
        .with_position("position")
    )
    assert sorted(map(tuple, windowed.rows.collect())) == expected
    assert (largest_partition_fraction(windowed.rows) < 200 / len(input_rows)) == (
        max_rows < 200
    )


@pytest.mark.parametrize(
    "max_listed", [0, 36, 10**6], ids=["all_grouped", "mixed", "all_listed"]
)
def test_overlap_counts_match_brute_force(spark, configure, max_listed):
    configure({limits.MAX_LISTED_PAIRS: max_listed})
    rng = random.Random(max_listed)

    def random_key_rows() -> list[tuple]:
        return list(
            {
                (rng.randrange(60), rng.choice([1, 2, 4]), int(rng.paretovariate(0.7)))
                for _ in range(200)
            }
        )

    left_rows = random_key_rows()
    right_rows = random_key_rows()
    rule_sets = defaultdict(int)
    for left_id, *left_key in left_rows:
        for right_id, *right_key in right_rows:
            if left_key == right_key:
                rule_sets[left_id, right_id] |= left_key[0]
    counts_df = count_overlaps(
        df_from_tuples(spark, "left_id int, rule int, value long", left_rows),
        df_from_tuples(spark, "right_id int, rule int, value long", right_rows),
        ["value", "rule"],
    )
    expected = Counter(
        (left_id, rule_set) for (left_id, _), rule_set in rule_sets.items()
    )
    assert {
        (row.left_id, row.rule_set): row.records for row in counts_df.collect()
    } == expected


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    nodes = [f"n{number:03d}" for number in range(600)]
    edges = [
        *pairwise(nodes[:300]),
        *((nodes[399], node) for node in nodes[300:400] * 2),
        *(tuple(rng.choices(nodes[400:], k=2)) for _ in range(90)),
    ]
    components_df = connected_components(
        df_from_tuples(spark, "node string", [(node,) for node in nodes]),
        df_from_tuples(spark, "node string, other string", edges),
    )
    expected = [
        (node, min(component), len(component))
        for node, component in plain.components(nodes, edges).items()
    ]
    assert sorted(map(tuple, components_df.collect())) == expected


@pytest.fixture(scope="module")
def switchboard(spark):
    """Return 30,000 members and 30,000 agents that all share one team, name and phone number."""
    people_df = spark.range(30_000).selectExpr(
        "format_string('%05d', id) AS key", "'t1' AS team_id", "'Front Desk' AS name"
    )
    members_df = people_df.selectExpr(
        "key AS id",
        "team_id",
        "name AS member_name",
        "array(IF(key < '10000', key, 'unknown')) AS email_normalized",
        "array('5550100000') AS phone_normalized",
    )
    agents_df = people_df.selectExpr(
        "key AS agent_uuid",
        "team_id",
        "name AS full_name",
        "to_json(array(key)) AS email_clean",
        "'[5550100000]' AS phone_digits",
    )
    return members_df.to(MEMBERS.schema), agents_df.to(AGENTS.schema)


def test_matching_avoids_cartesian_product_on_shared_phone(switchboard):
    members_df, agents_df = switchboard
    by_score = resolve_members(members_df, AgentIndex.of(agents_df)).groupBy(
        "confidence_score"
    )
    summary_df = by_score.agg(F.count("*"), F.max("agent_uuid"))
    assert sorted(summary_df.collect()) == [
        (90, 20_000, "00000"),
        (100, 10_000, "09999"),
    ]


def test_candidates_on_shared_phone_are_counted_without_enumerating_pairs(switchboard):
    ambiguous_df = match_reports.ambiguous_matches(*switchboard)
    summary_df = ambiguous_df.groupBy(
        "best_score", "second_score", "candidates", "tied_at_best"
    ).count()
    assert sorted(summary_df.collect()) == [
        (90, 90, 30_000, 30_000, 20_000),
        (100, 90, 30_000, 1, 10_000),
    ]
