from collections import Counter, defaultdict
from itertools import product
from math import prod
from pathlib import Path
from statistics import mean

import pytest
from pyspark.sql import functions as F

from rosterfold.learning import designations, labels, model, roles, unsupervised
from rosterfold.learning.evidence import FEATURES, MatchProfiles
from rosterfold.plans import match_model
from rosterfold.queries import learned, matching, shared_sql
from rosterfold.runtime import limits
from rosterfold.runtime.scratch import materialize
from rosterfold.schemas import AGENTS, GOLDEN, MATCH_LABELS, MEMBERS, TITLE_LABELS
from rosterfold.sources.warehouse import Warehouse, read_table
from tests.build import (
    day,
    make_df,
    make_member,
    make_golden_record,
    seed_table,
    df_from_tuples,
)
from tests.compare import run_sql, written_plans


@pytest.fixture(scope="module")
def held_out(spark, data_dir) -> dict:
    predictions = learned.learn_match_model(spark, data_dir).collect()
    return {(row.member_id, row.agent_uuid): row for row in predictions}


def test_model_outperforms_rule_scores_on_held_out_labels(data_dir, held_out):
    pairs_cte = shared_sql.pair_cte("members", pairing="match_labels")
    rule_rows = run_sql(data_dir, f"WITH {pairs_cte} FROM pairs").to_pylist()
    rule_scores = {
        (row["member_id"], row["agent_uuid"]): row["score"] / 100 for row in rule_rows
    }
    model_mse = mean(
        (row.match_probability - row.same_person) ** 2 for row in held_out.values()
    )
    rule_mse = mean(
        (rule_scores[pair] - row.same_person) ** 2 for pair, row in held_out.items()
    )
    assert len(held_out) > 100
    assert model_mse < 0.7 * rule_mse


def test_model_is_independent_of_held_out_labels_and_row_order(
    spark, data_dir, held_out, tmp_path
):
    warehouse = Warehouse(spark, data_dir).branch(tmp_path, [MEMBERS, AGENTS])
    is_held_out = F.col("labelled_at") >= F.lit(learned.TRAINING_CUTOFF)
    labels_df = read_table(spark, data_dir, MATCH_LABELS).repartition(5)
    with warehouse.change() as txn:
        txn.replace(
            MATCH_LABELS,
            labels_df.withColumn("same_person", F.col("same_person") != is_held_out),
        )
    actual = learned.learn_match_model(spark, warehouse.root).collect()
    expected = [
        (*pair, not row.same_person, row.match_probability)
        for pair, row in held_out.items()
    ]
    assert sorted(actual) == sorted(expected)


def test_model_matches_have_no_more_errors_than_rule_matches(spark, data_dir, held_out):
    model_rows = learned.learned_member_matches(spark, data_dir).collect()
    model_matches = {row.member_id: row.agent_uuid for row in model_rows}
    rule_rows = run_sql(data_dir, matching.RESOLVE_MEMBERS_SQL).to_pylist()
    rule_matches = {row["member_id"]: row["agent_uuid"] for row in rule_rows}

    def count_errors(matches: dict) -> int:
        return sum(
            (matches[m] == a) != row.same_person
            for (m, a), row in held_out.items()
            if m in matches
        )

    assert sorted(row.member_id for row in model_rows) == sorted(rule_matches)
    assert all(
        (row.match_probability or 0) >= 0.5 for row in model_rows if row.agent_uuid
    )
    assert count_errors(model_matches) <= count_errors(rule_matches)


def test_candidate_search_matches_brute_force_scoring_within_teams(spark, awkward_dir):
    members_df, agents_df = (
        read_table(spark, awkward_dir, table) for table in (MEMBERS, AGENTS)
    )
    # Add the members as agents too, so that most blocking keys are high-frequency.
    extra_agents_df = members_df.selectExpr(
        "id AS agent_uuid",
        "team_id",
        "member_name AS full_name",
        "to_json(email_normalized) AS email_clean",
        "to_json(phone_normalized) AS phone_digits",
    )
    agents_df = agents_df.unionByName(extra_agents_df.to(AGENTS.schema))
    profiles = MatchProfiles.of(members_df, agents_df)
    all_pairs_df = members_df.join(agents_df, "team_id").selectExpr(
        "id AS member_id", "agent_uuid"
    )
    features_df = profiles.with_evidence(all_pairs_df)
    fitted_model = model.train(
        features_df.withColumn("same_person", F.bit_count("evidence") > 5)
    )

    candidates_by_member = defaultdict(list)
    for row in (
        model.predict(fitted_model, features_df)
        .where("match_probability >= 0.5")
        .collect()
    ):
        candidates_by_member[row.member_id].append(
            (-row.match_probability, row.agent_uuid)
        )
    actual = model.match_members(fitted_model, profiles).dropna().collect()
    assert len(actual) > 50
    assert {
        row.member_id: (-row.match_probability, row.agent_uuid) for row in actual
    } == {
        member_id: min(candidates)
        for member_id, candidates in candidates_by_member.items()
    }


def test_match_features_handle_common_name_and_contact_variants(spark):
    expected = {
        "full": make_member("1", 'van DÖREN, Marta "Tia" K. Jr.'),
        "close": make_member("2", "Mrata Doren"),
        "initial": make_member("3", "M. Doren"),
        "incomparable": make_member("4", "Марта Дорен"),
        "own_address": make_member(
            "5", "Zoe Doren", emails=["mailto:MDoren@x.example"]
        ),
        "mailbox": make_member("6", "Zoe Quill", emails=["marta.doren7@y.example"]),
        "number": make_member("7", "Zoe Quill", phones=["15550100001"]),
        None: make_member("8", "Zoe Doren", emails=["a"], phones=["0000000000"]),
    }
    agent = {
        "agent_uuid": "a",
        "team_id": "t1",
        "full_name": "Marta Doren",
        "email_clean": '["mdoren@x.example", "a"]',
        "phone_digits": '["555-010-0001", "0000000000"]',
    }
    members_df = make_df(spark, MEMBERS, list(expected.values()))
    pairs_df = members_df.selectExpr("id AS member_id", "'a' AS agent_uuid")
    feature_rows = (
        MatchProfiles.of(members_df, make_df(spark, AGENTS, [agent]))
        .with_evidence(pairs_df)
        .collect()
    )
    strongest_features = [
        next(
            (
                name.removesuffix("_or_better")
                for bit, name in enumerate(FEATURES)
                if bitmask >> bit & 1
            ),
            None,
        )
        for _, _, bitmask in sorted(feature_rows)
    ]
    assert strongest_features == list(expected)


def test_pairs_selected_for_labelling_are_unlabelled_diverse_and_uncertain(
    spark, data_dir
):
    selected_rows = sorted(learned.pick_pairs_to_label(spark, data_dir).collect())
    labelled_pairs = set(
        read_table(spark, data_dir, MATCH_LABELS).select(*labels.PAIR_KEY).collect()
    )
    selected_pairs = {(row.member_id, row.agent_uuid) for row in selected_rows}
    assert [row.priority for row in selected_rows] == list(range(1, 201))
    assert len(selected_pairs - labelled_pairs) == 200
    assert len({tuple(row.agreements) for row in selected_rows[:40]}) >= 10
    assert mean(0.05 < row.match_probability < 0.95 for row in selected_rows[:40]) > 0.7


def test_labelling_candidates_include_processed_members_and_runner_ups(warehouse):
    same_name_agents = [
        {"agent_uuid": key, "team_id": "t1", "full_name": "Ann Lee"} for key in "ab"
    ]
    seed_table(warehouse, AGENTS, same_name_agents)
    seed_table(warehouse, MEMBERS, [make_member("1", "Ann Lee", processed=True)])
    seed_table(
        warehouse, MATCH_LABELS, [{"label_id": 1, "member_id": "1", "agent_uuid": "a"}]
    )
    selected_df = match_model.next_pairs_to_label(warehouse.snapshot(), budget=5)
    assert selected_df.select(*labels.PAIR_KEY).collect() == [("1", "b")]


def test_active_learning_outperforms_random_sampling(spark, data_dir):
    snapshot = Warehouse(spark, str(Path(data_dir).with_name("sf0.1"))).snapshot()
    latest_labels_df = labels.get_latest_labels(snapshot.read(MATCH_LABELS))
    training_df, _ = labels.split_by_time(latest_labels_df, learned.TRAINING_CUTOFF)
    profiles = MatchProfiles.of(snapshot.read(MEMBERS), snapshot.read(AGENTS))
    bucket = F.pmod(F.xxhash64(*labels.PAIR_KEY), F.lit(100))
    pairs_df = materialize(profiles.with_evidence(training_df))
    seed_df, pool_df, test_df = map(
        pairs_df.where, (bucket == 0, bucket.between(1, 59), bucket >= 60)
    )

    def train_and_evaluate(sample_df) -> float:
        fitted_model = model.train(
            seed_df.unionByName(pool_df.join(sample_df, list(labels.PAIR_KEY), "semi"))
        )
        mse_expr = "avg(pow(match_probability - int(same_person), 2))"
        return model.predict(fitted_model, test_df).selectExpr(mse_expr).first()[0]

    selected_df = model.select_pairs_to_label(
        model.predict(model.train(seed_df), pool_df), seed_df, 60
    )
    random_samples = (
        pool_df.sort(F.xxhash64(F.lit(salt), *labels.PAIR_KEY)).limit(60)
        for salt in range(5)
    )
    assert train_and_evaluate(selected_df) < mean(
        map(train_and_evaluate, random_samples)
    )


def make_title_labels(*entries: tuple[str | None, str | None, int]) -> list[dict]:
    return [
        {
            "label_id": label_id,
            "designation": title,
            "role": role,
            "labelled_at": day(day_offset),
        }
        for label_id, (title, role, day_offset) in enumerate(entries)
    ]


def test_assigns_roles_to_labelled_similar_and_unseen_titles(warehouse):
    title_labels = make_title_labels(
        *[("Agent", "sales", 0)] * 3,
        (" AGENT ", "rentals", 0),
        ("Leasing Agent", "rentals", 0),
        ("Owner", "ownership", 0),
        ("Owner", "leadership", 0),
        ("Broker", None, 0),
        (" ", "sales", 0),
        *[("agent", "rentals", 273)] * 5,
        ("Broker", "brokering", 273),
    )
    expected = {
        "agent ": ("sales", "labelled", "rentals"),
        "Owner": ("leadership", "labelled", None),
        "Sr. Leasing Agnet | Agent Agent": ("rentals", "inferred", None),
        "Broker": ("sales", "inferred", "brokering"),
        " ": (None, "none", None),
        None: (None, "none", None),
    }
    seed_table(warehouse, TITLE_LABELS, [*title_labels, title_labels[5]])
    seed_table(
        warehouse,
        GOLDEN,
        [
            make_golden_record(f"{title}", "Ann", designation=title)
            for title in expected
        ],
    )
    actual = learned.standardize_designations(warehouse.spark, warehouse.root).collect()
    assert {row.designation: row[2:] for row in actual} == expected

    seed_table(warehouse, TITLE_LABELS, [])
    actual_without_labels = learned.standardize_designations(
        warehouse.spark, warehouse.root
    ).collect()
    assert [row.role for row in actual_without_labels] == [None] * len(expected)


def test_inferred_roles_match_held_out_labels(spark, data_dir):
    roles_df = learned.standardize_designations(
        spark, str(Path(data_dir).with_name("sf0.1"))
    )
    evaluation_df = roles_df.where("basis = 'inferred' AND known_role IS NOT NULL")
    titles = (
        evaluation_df.select(roles.normalized_title(), F.expr("role = known_role"))
        .distinct()
        .collect()
    )
    assert len(titles) > 100
    assert mean(is_correct for _, is_correct in titles) > 0.93


def test_unsupervised_weights_match_python_em_over_all_pairs(spark, awkward_dir):
    features = "email_match, phone_match, name_match OR fuzzy_match"
    pairs_table = run_sql(
        awkward_dir, f"WITH {shared_sql.pair_cte()} SELECT {features} FROM pairs"
    )
    pairs = [tuple(row.values()) for row in pairs_table.to_pylist()]

    def likelihood(pair: tuple, rates: list) -> float:
        return prod(rate if agrees else 1 - rate for agrees, rate in zip(pair, rates))

    def estimate_rates(weights: list) -> list:
        return [
            (sum(w for w, pair in zip(weights, pairs) if pair[i]) + 1)
            / (sum(weights) + 2)
            for i in range(3)
        ]

    match_prior, m, u = 0.01, [0.9] * 3, [0.01] * 3
    for _ in range(20):
        odds = [
            match_prior
            * likelihood(pair, m)
            / ((1 - match_prior) * likelihood(pair, u))
            for pair in pairs
        ]
        weights = [pair_odds / (1 + pair_odds) for pair_odds in odds]
        match_prior, m, u = (
            (sum(weights) + 1) / (len(pairs) + 2),
            estimate_rates(weights),
            estimate_rates([1 - w for w in weights]),
        )
    actual = learned.estimate_rule_weights(spark, awkward_dir).collect()
    assert [row.rule_name for row in actual] == ["email", "phone", "name"]
    for row, *expected in zip(actual, m, u):
        assert row[1:] == pytest.approx((*expected, match_prior, len(pairs)))


def test_fit_mixture_recovers_known_rates():
    m, u = (0.7, 0.5, 0.9), (0.001, 0.02, 0.005)
    pattern_counts = Counter()
    for pattern in product([False, True], repeat=3):
        for pair_count, rates in ((10**7, m), (99 * 10**7, u)):
            pattern_counts[pattern] += int(
                pair_count
                * prod(r if agrees else 1 - r for agrees, r in zip(pattern, rates))
            )
    match_prior, fitted_m, fitted_u = unsupervised.fit_mixture(
        pattern_counts, iterations=200
    )
    assert (match_prior, *fitted_m, *fitted_u) == pytest.approx(
        (0.01, *m, *u), rel=0.01
    )


def test_groups_title_variants_without_merging_similar_titles(spark):
    # The misspellings are intentional test data.
    variants = {
        "Agent": ["AGENT", "Agnt", "Aegnt", "Agent | Northside", "Senior Agent"],
        "Listing Agent": ["Listing Agnt", "Listin gAgent", "Senior Listing Agent"],
        "Leasing Agent": ["Leasing Agent (part time)"],
        "Broker": ["Senior Broker", "Brokre"],
        "Associate Broker": ["Assoc. Broker"],
        "Office Manager": ["Office Mgr", " office  manager "],
        "Team Lead": ["Team Leader"],
        "Buyer's Agent": ["Buyers Agent"],
        "CEO": [],
        "★": [],
    }
    expected = {
        title: role for role, titles in variants.items() for title in (role, *titles)
    } | {"CFO": "CFO"}
    counts = [
        (title, 500 if title == "Agent" else 30 if title in variants else 2, 0)
        for title in expected
    ]
    counts_df = df_from_tuples(
        spark, "designation string, uses long, golden_records long", counts
    )
    assert (
        dict(
            designations.group_designations(counts_df)
            .select("designation", "role")
            .collect()
        )
        == expected
    )


def test_groups_titles_into_few_roles_without_merging_frequent_titles(spark, data_dir):
    grouped_titles = learned.group_designations(spark, data_dir).collect()
    frequent_titles = [
        row
        for row in grouped_titles
        if row.uses > 0.01 * sum(other.uses for other in grouped_titles)
    ]
    assert all(row.role.lower() == row.designation.lower() for row in frequent_titles)
    assert len({row.role for row in grouped_titles}) < len(grouped_titles) / 5


def test_small_teams_get_same_profiles_without_shuffle_by_blocking_key(
    spark, awkward_dir, configure
):
    members_df, agents_df = (
        read_table(spark, awkward_dir, table) for table in (MEMBERS, AGENTS)
    )

    def collect_profiles() -> dict:
        profile_rows = MatchProfiles.of(members_df, agents_df).members.collect()
        assert len(profile_rows) == members_df.count()
        return {row[:2]: [sorted(values) for values in row[2:]] for row in profile_rows}

    with written_plans() as plans:
        baseline = collect_profiles()
    assert not any("hashpartitioning(clue" in plan for plan in plans)
    for max_team_size in (0, 40):
        configure({limits.MAX_GATHERED_TEAM_PEOPLE: max_team_size})
        assert collect_profiles() == baseline


def test_small_teams_get_same_candidates_without_join_on_blocking_key(
    spark, awkward_dir, configure
):
    members_df, agents_df = (
        read_table(spark, awkward_dir, table) for table in (MEMBERS, AGENTS)
    )
    # Replicate each agent three times so that every blocking key is high-frequency.
    replica_ids = F.expr(
        "explode(transform(array('a', 'b', 'c'), copy -> agent_uuid || copy))"
    )
    agents_df = agents_df.withColumn("agent_uuid", replica_ids)

    def collect_candidates() -> list:
        return sorted(
            materialize(MatchProfiles.of(members_df, agents_df).contenders()).collect()
        )

    with written_plans() as plans:
        baseline = collect_candidates()
    assert "LeftSemi" not in plans[-1]
    assert len(baseline) > len(set(baseline)) > 0
    for max_team_size in (0, 40):
        configure({limits.MAX_GATHERED_TEAM_PEOPLE: max_team_size})
        assert collect_candidates() == baseline
