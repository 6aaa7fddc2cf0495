"""Stage 2: merge pending members into golden records.

Golden records, processed flags and the `completed` log entry are committed in one transaction. On
failure, the tables are left unchanged and the run is logged as `failed`. Rerunning the job is the
only recovery step needed.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.operators import run_log
from rosterfold.operators.backlog import simulate_merge_runs
from rosterfold.operators.golden import (
    aggregate_by_golden_key,
    pick_winners,
    build_upsert_records,
)
from rosterfold.operators.joins import make_key_prefilter
from rosterfold.operators.lineage import with_lineage
from rosterfold.operators.matching import AgentIndex, resolve_members
from rosterfold.operators.members import get_pending_members
from rosterfold.plans.golden import write_golden
from rosterfold.rules import DEFAULT_SCORING, Scoring
from rosterfold.runtime.scratch import materialize, materialize_result, scratch_scope
from rosterfold.schemas import (
    AGENTS,
    CONSUMED_MEMBERS,
    GOLDEN,
    GOLDEN_KEY,
    MEMBERS,
    MERGE_RUNS,
)
from rosterfold.sources.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class MergeResult:
    """The golden `records` that a run inserted or updated, and its `log_entry`, as stored."""

    records: DataFrame
    log_entry: DataFrame


def now() -> datetime:
    """Return the UTC wall-clock time for log entries. Table rows use the job's `run_time`."""
    return datetime.now(UTC)


@scratch_scope()
def merge_batch(
    warehouse: Warehouse, run_time: datetime, scoring: Scoring = DEFAULT_SCORING
) -> MergeResult:
    """Run one merge, consuming the best member per golden key and leaving the others pending."""
    with _logged_run(warehouse, run_time, scoring) as run:
        best_members = materialize(pick_winners(run.resolve_backlog()))
        return run.complete(run.upserted(best_members, best_members), best_members)


@scratch_scope()
def drain_backlog(
    warehouse: Warehouse,
    run_time: datetime,
    scoring: Scoring = DEFAULT_SCORING,
    lineage: bool = False,
) -> MergeResult:
    """Consume every pending member in one run, producing the result that repeated runs converge to.

    With `lineage`, each written record's metadata lists its source members and agents for this run.
    """
    with _logged_run(warehouse, run_time, scoring) as run:
        resolved = materialize(run.resolve_backlog())
        records = run.upserted(aggregate_by_golden_key(resolved), resolved)
        return run.complete(
            with_lineage(records, resolved) if lineage else records, resolved
        )


def drain_members(
    warehouse: Warehouse, pending: DataFrame, index: AgentIndex, run_time: datetime
) -> MergeResult:
    """Merge a materialized batch of pending members like `drain_backlog`, using a prebuilt index."""
    with _logged_run(warehouse, run_time, index.scoring) as run:
        filtered_index = index.transform(make_key_prefilter(pending, ["team_id"]))
        resolved = materialize(resolve_members(pending, filtered_index))
        return run.complete(
            run.upserted(aggregate_by_golden_key(resolved), resolved), resolved
        )


def merge_until_idle(
    warehouse: Warehouse, run_time: datetime, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Produce the same tables and run log as repeating `merge_batch` until nothing is pending.

    Members are matched once rather than once per run, and the log attributes all elapsed time to
    the first run. Returns the metrics for each run.
    """
    return materialize_result(
        warehouse.spark, lambda: _merge_all(warehouse, run_time, scoring)
    )


def _merge_all(warehouse: Warehouse, run_time: datetime, scoring: Scoring) -> DataFrame:
    with _logged_run(warehouse, run_time, scoring) as run:
        resolved = materialize(run.resolve_backlog())
        run_metrics = simulate_merge_runs(resolved, run.change.read(GOLDEN))
        run.store(run.upserted(aggregate_by_golden_key(resolved), resolved), resolved)
        start = run.entry.select("started_at").scalar()
        end = now()
        entries = run_metrics.withColumns(
            {
                "id": run.entry.select("id").scalar() + F.col("run_no") - 1,
                "started_at": F.when(F.col("run_no") == 1, start).otherwise(end),
            }
        )
        run.change.upsert(
            MERGE_RUNS, run_log.mark_completed(entries, end, F.col("total_processed"))
        )
    return run_metrics


@dataclass(frozen=True)
class _MergeRun:
    """An in-progress merge, with its `running` log entry and its open transaction."""

    change: Transaction
    entry: DataFrame
    run_time: datetime
    scoring: Scoring

    def resolve_backlog(self) -> DataFrame:
        pending = materialize(
            get_pending_members(self.change.read(MEMBERS)).drop("website", "domain")
        )
        agents = self.change.read(AGENTS).transform(
            make_key_prefilter(pending, ["team_id"])
        )
        return resolve_members(pending, AgentIndex.of(agents, self.scoring))

    def upserted(self, batch: DataFrame, consumed: DataFrame) -> DataFrame:
        """Build upsert records for a `batch` derived from materialized, resolved `consumed` rows."""
        golden = self.change.read(GOLDEN).transform(
            make_key_prefilter(consumed, GOLDEN_KEY)
        )
        return build_upsert_records(golden, batch, self.run_time, self.scoring)

    def store(self, records: DataFrame, consumed: DataFrame) -> DataFrame:
        written = write_golden(self.change, records)
        self.change.append(CONSUMED_MEMBERS, consumed)
        return written

    def complete(self, records: DataFrame, consumed: DataFrame) -> MergeResult:
        written = self.store(records, consumed)
        completed_entry = run_log.mark_completed(
            self.entry, now(), F.lit(consumed.count())
        )
        return MergeResult(written, self.change.upsert(MERGE_RUNS, completed_entry))


@contextmanager
def _logged_run(
    warehouse: Warehouse, run_time: datetime, scoring: Scoring
) -> Iterator[_MergeRun]:
    with warehouse.change() as start_txn:
        entry = start_txn.append(
            MERGE_RUNS, run_log.create_running_entry(start_txn.read(MERGE_RUNS), now())
        )
    try:
        with warehouse.change() as txn:
            yield _MergeRun(txn, entry, run_time, scoring)
    except Exception as error:
        with warehouse.change() as failure_txn:
            message = f"{type(error).__name__}: {error}"
            failure_txn.upsert(MERGE_RUNS, run_log.mark_failed(entry, now(), message))
        raise
