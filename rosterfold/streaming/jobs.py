"""Streaming jobs that keep a warehouse up to date.

Each micro-batch is committed atomically and is idempotent, so a job can stop at any point and
resume from its checkpoint. Rows are deduplicated against the warehouse tables rather than in
streaming state, because seen keys must never expire and no watermark may drop late data.

Every job returns its running query. The query stops once it has processed all available data,
unless `every` sets a trigger interval such as "1 minute".
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rosterfold.operators.intake_reports import daily_intake
from rosterfold.operators.joins import anti_join
from rosterfold.operators.lookups import (
    resolve_contact_requests,
    filter_contact_requests,
)
from rosterfold.operators.matching import AgentIndex
from rosterfold.operators.members import get_pending_members
from rosterfold.plans.maintenance import compact
from rosterfold.plans.members import build_members
from rosterfold.plans.merge import drain_members, now
from rosterfold.rules import DEFAULT_SCORING, Scoring
from rosterfold.runtime.scratch import materialize, scratch_scope
from rosterfold.runtime.session import overridden
from rosterfold.schemas import (
    AGENTS,
    CONSUMED_MEMBERS,
    DAILY_INTAKE,
    GOLDEN,
    LOOKUP_ANSWERS,
    MEMBERS,
)
from rosterfold.sources.warehouse import Warehouse

Clock = Callable[[], datetime]

# A running stream is the warehouse's only writer, so it has to compact the tables itself.
BATCHES_PER_COMPACTION = 100


def index_agents(
    warehouse: Warehouse, scoring: Scoring = DEFAULT_SCORING
) -> AgentIndex:
    """Build and materialize an index of the current agents for reuse across micro-batches.

    Pass it as the `index` of a merge job to avoid reindexing on every restart. The job then uses
    the index's scoring instead of its own `scoring` argument.
    """
    return AgentIndex.of(warehouse.read(AGENTS), scoring).transform(materialize)


def stream_members(
    warehouse: Warehouse,
    rosters: DataFrame,
    clock: Clock = now,
    every: str | None = None,
) -> StreamingQuery:
    """Run stage 1 on a roster stream, deduplicating members by fingerprint with no time limit."""

    def process_batch(batch_df: DataFrame) -> None:
        build_members(warehouse, clock(), batch_df)

    return _start_query(warehouse, "members", rosters, process_batch, every)


def stream_merge(
    warehouse: Warehouse,
    members: DataFrame,
    clock: Clock = now,
    every: str | None = None,
    scoring: Scoring = DEFAULT_SCORING,
    index: AgentIndex | None = None,
) -> StreamingQuery:
    """Run stage 2 on a member stream, matching against the agents as of query start.

    Each micro-batch is fully drained because the stream would not redeliver deferred members.
    """
    index = index or index_agents(warehouse, scoring)

    def process_batch(batch_df: DataFrame) -> None:
        snapshot = warehouse.snapshot()
        processed_ids = snapshot.read(MEMBERS).where("processed").select("id")
        consumed_ids = processed_ids.union(snapshot.read(CONSUMED_MEMBERS))
        pending = materialize(
            anti_join(get_pending_members(batch_df), consumed_ids, "id").dropDuplicates(
                ["id"]
            )
        )
        if not pending.isEmpty():
            drain_members(warehouse, pending, index, clock())

    return _start_query(warehouse, "merge", members, process_batch, every)


def stream_rosters_to_golden(
    warehouse: Warehouse,
    rosters: DataFrame,
    clock: Clock = now,
    every: str | None = None,
    scoring: Scoring = DEFAULT_SCORING,
    index: AgentIndex | None = None,
) -> StreamingQuery:
    """Run both stages on a roster stream, matching against the agents as of query start.

    The merge processes all pending members in the table, not just those the micro-batch added, so
    members committed just before an interruption are merged when their batch is retried.
    """
    index = index or index_agents(warehouse, scoring)

    def process_batch(batch_df: DataFrame) -> None:
        run_time = clock()
        build_members(warehouse, run_time, batch_df)
        pending = materialize(get_pending_members(warehouse.read(MEMBERS)))
        if not pending.isEmpty():
            drain_members(warehouse, pending, index, run_time)

    return _start_query(warehouse, "rosters_to_golden", rosters, process_batch, every)


def stream_daily_intake(
    warehouse: Warehouse,
    rosters: DataFrame,
    every: str | None = None,
    state_partitions: int = 8,
) -> StreamingQuery:
    """Upsert daily totals into `daily_intake`. State is one row per day, so it needs no expiry."""

    def process_batch(updated_days: DataFrame) -> None:
        with warehouse.change() as txn:
            txn.upsert(DAILY_INTAKE, updated_days)

    # Spark keeps one state store per shuffle partition; the count is fixed at the first start.
    with overridden(
        rosters.sparkSession, {"spark.sql.shuffle.partitions": str(state_partitions)}
    ):
        return _start_query(
            warehouse,
            "daily_intake",
            daily_intake(rosters),
            process_batch,
            every,
            "update",
        )


def stream_contact_lookups(
    warehouse: Warehouse, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append a result to `lookup_answers` for each unanswered email or phone request."""

    def process_batch(batch_df: DataFrame) -> None:
        with warehouse.change() as txn:
            new_requests = anti_join(
                filter_contact_requests(batch_df),
                txn.read(LOOKUP_ANSWERS),
                "request_id",
            )
            answers = resolve_contact_requests(
                txn.read(GOLDEN), materialize(new_requests)
            )
            txn.append(LOOKUP_ANSWERS, answers)

    return _start_query(warehouse, "contact_lookups", requests, process_batch, every)


def _start_query(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            compact(warehouse, max_folders=BATCHES_PER_COMPACTION // 2)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(run_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
