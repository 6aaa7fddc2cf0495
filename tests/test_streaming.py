import json
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from rosterfold.operators.matching import AgentIndex
from rosterfold.queries import streams
from rosterfold.schemas import (
    AGENTS,
    CONSUMED_MEMBERS,
    DAILY_INTAKE,
    GOLDEN,
    LOOKUP_ANSWERS,
    LOOKUP_REQUESTS,
    MEMBERS,
    ROSTERS,
)
from rosterfold.sources.warehouse import Transaction
from rosterfold.streaming import jobs
from rosterfold.streaming.arrivals import read_arrivals, replay
from tests.build import (
    day,
    make_df,
    make_member,
    simulate_append_failure,
    make_golden_record,
    seed_table,
    uuid,
    write_table,
)
from tests.compare import assert_same_rows, rows
from tests.scenario import (
    AGENT_ROWS,
    EXPECTED_AFTER_DRAIN,
    ROSTER_ROWS,
    T1,
    to_comparable_rows,
)


class StreamingJobHarness:
    """Run a streaming job on a landing directory, restarting from the checkpoint on every run."""

    def __init__(self, warehouse, base_dir, table, job):
        self.warehouse = warehouse
        self.table = table
        self.job = job
        self.folder = base_dir / "landing"

    def run(self, *records: dict) -> None:
        if records:
            filename = f"{len(list(self.folder.glob('*')))}.parquet"
            write_table(self.folder / filename, self.table, list(records))
        stream_df = read_arrivals(self.warehouse.spark, self.table, str(self.folder))
        self.job(self.warehouse, stream_df).awaitTermination()

    def run_twice(self, target_table, *records: dict) -> None:
        """Fail just after a batch commits to `target_table`, then assert the retry is idempotent."""
        initial_folders = self.warehouse.snapshot().folders(target_table)
        original_publish = Transaction.publish

        def publish_then_fail(txn: Transaction) -> None:
            original_publish(txn)
            if txn.folders(target_table) != initial_folders:
                raise OSError("stopped")

        with mock.patch.object(Transaction, "publish", publish_then_fail):
            with pytest.raises(StreamingQueryException):
                self.run(*records)
        rows_before_retry = rows(self.warehouse.read(target_table))
        self.run()
        assert_same_rows(rows(self.warehouse.read(target_table)), rows_before_retry)


def make_roster_row(roster_id: int, day_offset: float, *names: str) -> dict:
    members_json = json.dumps([{"name": name} for name in names])
    return {
        "research_uuid": uuid(roster_id),
        "team_members": members_json,
        "ingested_at": day(day_offset),
    }


def test_replay_delivers_all_rows_in_order_across_batches(spark, tmp_path):
    rosters_df = make_df(
        spark, ROSTERS, [make_roster_row(number, -number) for number in range(100)]
    )
    batches = []

    def start_query(stream_df):
        writer = stream_df.writeStream.trigger(availableNow=True).foreachBatch(
            lambda batch_df, _: batches.append(
                sorted(row["ingested_at"] for row in rows(batch_df))
            )
        )
        return writer.start(checkpointLocation=str(tmp_path))

    replay(rosters_df, ROSTERS, ["ingested_at"], start_query)
    assert len(batches) == 3
    assert sum(batches, []) == [day(number) for number in range(-99, 1)]


def test_stream_members_deduplicates_late_data_by_fingerprint(warehouse, tmp_path):
    harness = StreamingJobHarness(warehouse, tmp_path, ROSTERS, jobs.stream_members)
    harness.run_twice(MEMBERS, make_roster_row(1, 900, "Ann", "Ann"))
    harness.run(make_roster_row(2, -900, "Ann", "Bob"))
    members = warehouse.read(MEMBERS).select("member_name", "research_uuid").collect()
    assert sorted(members) == [("Ann", uuid(1)), ("Bob", uuid(2))]


def test_stream_compacts_tables_periodically(warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "BATCHES_PER_COMPACTION", 2)
    harness = StreamingJobHarness(warehouse, tmp_path, ROSTERS, jobs.stream_members)
    harness.run(make_roster_row(1, 0, "Ann"))
    harness.run(make_roster_row(2, 0, "Bob"))
    assert (
        warehouse.read(MEMBERS).count(),
        len(warehouse.snapshot().folders(MEMBERS)),
    ) == (2, 1)


def test_stream_merge_upserts_members_into_one_record_with_stable_id(
    warehouse, tmp_path
):
    members = [make_member(key, "Carol White", T1, phones=[key]) for key in "123"]
    seed_table(warehouse, AGENTS, AGENT_ROWS)
    seed_table(warehouse, MEMBERS, members)
    harness = StreamingJobHarness(warehouse, tmp_path, MEMBERS, jobs.stream_merge)
    harness.run_twice(
        GOLDEN,
        *members[:2],
        make_member("done", "Carol White", T1, phones="9", processed=True),
    )
    (initial,) = rows(warehouse.read(GOLDEN))
    harness.run(*members)
    (updated,) = rows(warehouse.read(GOLDEN))
    assert (initial["phone_numbers"], updated["phone_numbers"]) == (
        ["1", "2"],
        ["1", "2", "3"],
    )
    assert updated["agent_id"] == initial["agent_id"]
    assert [row.processed for row in warehouse.read(MEMBERS).collect()] == [True] * 3


def test_failure_between_stages_loses_no_members(warehouse, tmp_path):
    seed_table(warehouse, AGENTS, AGENT_ROWS)
    harness = StreamingJobHarness(
        warehouse, tmp_path, ROSTERS, jobs.stream_rosters_to_golden
    )
    with simulate_append_failure(CONSUMED_MEMBERS), pytest.raises(
        StreamingQueryException, match="outage"
    ):
        harness.run(*ROSTER_ROWS)
    assert (warehouse.read(MEMBERS).count(), warehouse.read(GOLDEN).count()) == (10, 0)
    harness.run_twice(GOLDEN)
    assert to_comparable_rows(rows(warehouse.read(GOLDEN))) == EXPECTED_AFTER_DRAIN


def test_late_roster_is_counted_once_under_its_ingest_date(warehouse, tmp_path):
    harness = StreamingJobHarness(
        warehouse, tmp_path, ROSTERS, jobs.stream_daily_intake
    )
    harness.run(make_roster_row(1, 0, "Ann", "Bob"), make_roster_row(2, 400))
    harness.run_twice(DAILY_INTAKE, make_roster_row(3, 0.99, "Cy", " "))
    counts_df = warehouse.read(DAILY_INTAKE).select(
        "ingest_date", "roster_count", "listings"
    )
    assert sorted(counts_df.collect()) == [
        (day(0).date(), 2, 3),
        (day(400).date(), 1, 0),
    ]


def test_duplicate_lookup_requests_are_answered_once(warehouse, tmp_path):
    def make_request(request_id: int, term: str | None) -> dict:
        return {
            "request_id": request_id,
            "kind": "email",
            "term": term,
            "requested_at": day(0),
        }

    golden_records = [
        make_golden_record(f"{n:03d}", f"Person {n}", score=n // 2, emails=["a", "n"])
        for n in range(150)
    ]
    seed_table(warehouse, GOLDEN, golden_records)
    harness = StreamingJobHarness(
        warehouse, tmp_path, LOOKUP_REQUESTS, jobs.stream_contact_lookups
    )
    harness.run_twice(LOOKUP_ANSWERS, make_request(1, "N/A"), make_request(1, "N/A"))
    harness.run(make_request(1, "N/A"), make_request(2, None))
    answers_df = warehouse.read(LOOKUP_ANSWERS).select(
        "request_id", "hit_count", "agent_id"
    )
    assert sorted(answers_df.collect()) == [(1, 150, "148"), (2, 0, None)]


def test_replay_builds_agent_index_once_across_restarts(spark, awkward_dir):
    with mock.patch.object(AgentIndex, "of", wraps=AgentIndex.of) as index_spy:
        assert not streams.stream_rosters_to_golden(spark, awkward_dir).isEmpty()
    assert index_spy.call_count == 1
