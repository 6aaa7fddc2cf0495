import json
import re
from fractions import Fraction
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from rosterfold.operators import run_log
from rosterfold.operators.constraints import ConstraintViolation
from rosterfold.operators.matching import AgentIndex, resolve_members
from rosterfold.plans import golden, members, merge
from rosterfold.queries.trial import resolve_backlog
from rosterfold.rules import Scoring
from rosterfold.runtime import limits
from rosterfold.runtime.scratch import scratch_path
from rosterfold.schemas import (
    AGENTS,
    CONSUMED_MEMBERS,
    CORE_TABLES,
    GOLDEN,
    GOLDEN_EDITS,
    GOLDEN_IMPORTS,
    MEMBERS,
    MERGE_RUNS,
    REJECTED_IMPORTS,
    ROSTERS,
)
from rosterfold.sources.warehouse import Warehouse
from tests.build import (
    day,
    make_df,
    make_member,
    simulate_append_failure,
    make_golden_record,
    seed_table,
    uuid,
)
from tests.compare import assert_same_rows, rows, written_plans
from tests.scenario import (
    EXPECTED_AFTER_ONE_RUN,
    AGENT_ROWS,
    EXPECTED_AFTER_DRAIN,
    ROSTER_ROWS,
    T1,
    to_comparable_rows,
)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Warehouse:
    """Return a warehouse with the scenario data after stage 1 (`build_members`)."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("built"))
    seed_table(warehouse, ROSTERS, ROSTER_ROWS[::-1])
    seed_table(warehouse, AGENTS, AGENT_ROWS)
    members.build_members(warehouse, day(10))
    return warehouse


@pytest.fixture
def backlog(built, tmp_path) -> Warehouse:
    return built.branch(tmp_path, [ROSTERS, AGENTS, MEMBERS])


@pytest.fixture(scope="module")
def three_runs(built, tmp_path_factory):
    """Run three merges and return the warehouse and the golden rows after each run."""
    warehouse = built.branch(tmp_path_factory.mktemp("merged"), CORE_TABLES)
    golden_snapshots = []
    for run in (1, 2, 3):
        merge.merge_batch(warehouse, day(10 + run))
        golden_snapshots.append(rows(warehouse.read(GOLDEN)))
    return warehouse, golden_snapshots


def read_merge_runs(warehouse) -> list[tuple]:
    return sorted(
        warehouse.read(MERGE_RUNS).select("id", "status", "total_processed").collect()
    )


def read_unprocessed_member_names(warehouse) -> list[str]:
    return [
        row.member_name
        for row in warehouse.read(MEMBERS).where("NOT processed").collect()
    ]


def test_build_members_deduplicates_by_fingerprint_and_logs_no_run(backlog):
    expected_positions = [(1, position) for position in (1, 2, 3, 4, 7, 8, 9, 10)] + [
        (2, 2),
        (3, 1),
    ]
    assert members.build_members(backlog, day(11)).isEmpty()
    actual = backlog.read(MEMBERS).select("research_uuid", "source_position").collect()
    assert sorted(actual) == [
        (uuid(roster), position) for roster, position in expected_positions
    ]
    assert read_merge_runs(backlog) == []


def test_member_deferred_by_key_conflict_is_merged_in_next_run(three_runs):
    warehouse, (first, second, third) = three_runs
    assert to_comparable_rows(first) == EXPECTED_AFTER_ONE_RUN
    assert to_comparable_rows(second) == EXPECTED_AFTER_DRAIN
    assert_same_rows(third, second)
    assert_same_rows(second, first, ignore=("phone_numbers", "last_updated"))
    assert [row["full_name"] for row in second if row["last_updated"] == day(12)] == [
        "Alice Johnson"
    ]
    assert all(row["needs_review"] == (row["confidence_score"] <= 60) for row in third)
    assert read_merge_runs(warehouse) == [
        (1, "completed", 8),
        (2, "completed", 1),
        (3, "completed", 0),
    ]
    assert read_unprocessed_member_names(warehouse) == ["Nora Teamless"]


def test_merge_until_idle_matches_repeated_batch_merges(backlog, three_runs):
    batch_warehouse, golden_snapshots = three_runs
    metrics_df = merge.merge_until_idle(backlog, day(11))
    assert sorted(metrics_df.collect()) == [
        (1, 8, 8, 1, 10),
        (2, 1, 0, 0, 11),
        (3, 0, 0, 0, 11),
    ]
    assert_same_rows(
        rows(backlog.read(GOLDEN)), golden_snapshots[-1], ignore=("last_updated",)
    )
    assert read_merge_runs(backlog) == read_merge_runs(batch_warehouse)
    assert read_unprocessed_member_names(backlog) == ["Nora Teamless"]


def test_merge_until_idle_logs_duration_once(backlog):
    merge.merge_until_idle(backlog, day(11))
    has_duration_df = (
        backlog.read(MERGE_RUNS).sort("id").selectExpr("finished_at > started_at")
    )
    assert has_duration_df.collect() == [(True,), (False,), (False,)]


def test_count_exceeding_int32_is_logged_without_overflow(warehouse, configure):
    previous_run = {
        "id": 1,
        "started_at": day(0),
        "total_processed": 5,
        "status": "completed",
    }
    seed_table(warehouse, MERGE_RUNS, [previous_run])
    with warehouse.change() as txn:
        log_entry = run_log.create_running_entry(txn.read(MERGE_RUNS), day(0))
        txn.upsert(MERGE_RUNS, run_log.mark_completed(log_entry, day(0), F.lit(2**31)))
    assert read_merge_runs(warehouse) == [(1, "completed", 5), (2, "completed", 2**31)]
    assert (
        run_log.summarize_daily_health(warehouse.read(MERGE_RUNS))
        .first()
        .members_processed
        == 2**31 + 5
    )
    configure({"spark.sql.ansi.enabled": "false"})
    with pytest.raises(SparkRuntimeException, match="does not fit"):
        run_log.with_int_count(warehouse.read(MERGE_RUNS)).collect()


def test_merge_scans_agents_once_and_writes_records_once(backlog):
    with written_plans() as plans:
        merge.merge_batch(backlog, day(11))
    assert (
        sum(len(re.findall(r"FileScan parquet \[[^]]*email_clean", p)) for p in plans)
        == 1
    )
    assert sum("AS is_new" in plan for plan in plans) == 1


@pytest.mark.parametrize(
    "job", [members.build_members, merge.merge_until_idle, golden.consolidate_golden]
)
def test_job_cleans_up_scratch_files_except_its_result(spark, backlog, job):
    scratch_dir = Path(scratch_path(spark, "probe").removeprefix("file:")).parents[1]
    files_before = set(scratch_dir.rglob("*.parquet"))
    result_files = {Path(path).name for path in job(backlog, day(11)).inputFiles()}
    assert {
        path.name for path in set(scratch_dir.rglob("*.parquet")) - files_before
    } <= result_files


def test_failed_run_is_logged_rolled_back_and_retryable(backlog):
    seed_table(
        backlog, MERGE_RUNS, [{"id": 7, "started_at": day(9000), "status": "running"}]
    )
    with simulate_append_failure(CONSUMED_MEMBERS), pytest.raises(
        OSError, match="outage"
    ):
        merge.merge_batch(backlog, day(11))
    (failed_run,) = rows(backlog.read(MERGE_RUNS).where("status = 'failed'"))
    assert "outage" in failed_run["error_message"]
    assert failed_run["started_at"] < failed_run["finished_at"]
    assert backlog.read(GOLDEN).isEmpty()
    assert len(read_unprocessed_member_names(backlog)) == 10

    (retry_run,) = rows(merge.merge_batch(backlog, day(11)).log_entry)
    assert (retry_run["id"], retry_run["error_message"]) == (9, None)
    assert (
        failed_run["finished_at"] < retry_run["started_at"] < retry_run["finished_at"]
    )
    assert read_merge_runs(backlog) == [
        (7, "running", None),
        (8, "failed", None),
        (9, "completed", 8),
    ]
    assert to_comparable_rows(rows(backlog.read(GOLDEN))) == EXPECTED_AFTER_ONE_RUN


def test_merge_fails_on_constraint_violation(backlog):
    seed_table(backlog, GOLDEN, [make_golden_record("1", "Carol White", T1, score=150)])
    with pytest.raises(ConstraintViolation, match="score_range"):
        merge.merge_batch(backlog, day(11))
    assert (backlog.read(GOLDEN).count(), read_merge_runs(backlog)) == (
        1,
        [(1, "failed", None)],
    )


def test_drain_backlog_adds_lineage_metadata_only_to_upserted_records(backlog):
    metadata = {"origin": "manual", "n": "1", "tags": [1, {"a": None}]}
    original_json = json.dumps(metadata | {"member_ids": "old"})
    seed_table(
        backlog,
        GOLDEN,
        [
            make_golden_record(name, name, T1, source_metadata=original_json)
            for name in ("Alice Johnson", "Someone Else")
        ],
    )
    merge.drain_backlog(backlog, day(11), lineage=True)
    metadata_by_name = dict(
        backlog.read(GOLDEN).select("full_name", "source_metadata").collect()
    )
    member_ids = dict(backlog.read(MEMBERS).select("member_name", "id").collect())
    assert metadata_by_name["Someone Else"] == original_json
    assert json.loads(metadata_by_name["Alice Johnson"]) == metadata | {
        "source_tables": ["agents", "members"],
        "member_ids": sorted([member_ids["Alice J."], member_ids["alice johnson"]]),
        "agent_uuids": [uuid(1)],
    }
    assert json.loads(metadata_by_name["Ivan Gray"]) == {
        "source_tables": ["members"],
        "member_ids": [member_ids["Ivan Gray"]],
        "agent_uuids": [],
    }
    assert read_unprocessed_member_names(backlog) == ["Nora Teamless"]


def test_scores_and_thresholds_are_configurable(spark):
    scoring = Scoring(fuzzy=65, fuzzy_threshold=Fraction(1, 2), review_up_to=80)
    pending_df = make_df(
        spark,
        MEMBERS,
        [make_member("1", "Carl White", T1), make_member("2", "DANIEL BROWN", T1)],
    )
    resolved_df = resolve_members(
        pending_df, AgentIndex.of(make_df(spark, AGENTS, AGENT_ROWS), scoring)
    )
    actual = resolved_df.select(
        "full_name", "confidence_score", "needs_review"
    ).collect()
    assert sorted(actual) == [("Carol White", 65, True), ("Daniel Brown", 80, True)]
    with pytest.raises(ValueError, match="scores"):
        Scoring(phone=70)


def test_import_quarantines_invalid_rows_and_is_idempotent(spark, warehouse):
    seed_table(
        warehouse,
        GOLDEN,
        [make_golden_record("1", "Ann", score=90, emails=["a"], needs_review=True)],
    )
    import_rows = [
        make_golden_record("x", "Ann", score=10, emails=["loses"]),
        make_golden_record("x", "Ann", score=20, emails=["b"], designation="ignored"),
        make_golden_record("x", "Bob", score=101),
        make_golden_record("x", "Cy", team=None),
    ]
    imports_df = make_df(
        spark,
        GOLDEN_IMPORTS,
        [{"import_id": n, **row} for n, row in enumerate(import_rows)],
    )
    for _ in range(2):
        golden.import_records(warehouse, imports_df, day(1))
        expected = make_golden_record(
            "1", "Ann", score=90, emails=["a", "b"], last_updated=day(1)
        )
        assert rows(warehouse.read(GOLDEN)) == [expected]
    rejected = warehouse.read(REJECTED_IMPORTS).select("import_id", "reason").collect()
    assert dict(rejected) == {2: "score_range", 3: "missing_team"}


def test_noop_edit_still_sets_last_updated(spark, warehouse):
    seed_table(
        warehouse,
        GOLDEN,
        [make_golden_record("1", "Ann"), make_golden_record("2", "Bob")],
    )
    edits_df = make_df(
        spark, GOLDEN_EDITS, [{"edit_id": 1, "agent_id": "1", "edited_at": day(0)}]
    )
    golden.apply_edits(warehouse, edits_df, day(5))
    expected = [
        make_golden_record("1", "Ann", last_updated=day(5)),
        make_golden_record("2", "Bob"),
    ]
    assert_same_rows(rows(warehouse.read(GOLDEN)), expected)


def test_build_members_does_not_reinsert_rehashed_members(warehouse):
    duplicates = [
        make_member("undated", "Ivan Gray", emails=["a", "n"]),
        make_member(
            "oldest",
            "Ivan Gray",
            emails=["n", None, "a"],
            created_at=day(1),
            processed=True,
        ),
    ]
    seed_table(warehouse, MEMBERS, duplicates)
    seed_table(warehouse, ROSTERS, ROSTER_ROWS[1:2])
    assert {row.keeper_id for row in members.rehash_members(warehouse).collect()} == {
        "oldest"
    }
    assert warehouse.read(MEMBERS).select("id", "processed").collect() == [
        ("oldest", True)
    ]
    inserted_df = members.build_members(warehouse, day(2))
    assert [row.member_name for row in inserted_df.collect()] == ["Brown, Daniel"]


def test_small_teams_get_same_matches_without_shuffle_by_match_key(
    spark, awkward_dir, configure
):
    with written_plans() as plans:
        baseline = rows(resolve_backlog(spark, awkward_dir))
    assert not any("hashpartitioning(value" in plan for plan in plans)
    for max_team_size in (0, 40):
        configure({limits.MAX_GATHERED_TEAM_PEOPLE: max_team_size})
        assert_same_rows(rows(resolve_backlog(spark, awkward_dir)), baseline)


def test_build_members_over_all_rosters_shuffles_and_writes_members_once(
    warehouse, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    seed_table(warehouse, MEMBERS, [make_member("1", "Someone Else")])
    seed_table(warehouse, ROSTERS, ROSTER_ROWS)
    with written_plans() as plans:
        members.build_members(warehouse, day(2))
    # Expect one shuffle for the roster entries and one for the existing fingerprints.
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [2]
