"""Multi-job workflows. Each job commits independently, so a workflow can simply be rerun."""

from datetime import datetime

from pyspark.sql import DataFrame

from rosterfold.operators.constraints import ConstraintViolation
from rosterfold.plans.load import create_tables, load_csv
from rosterfold.plans.maintenance import count_table_rows
from rosterfold.plans.members import build_members
from rosterfold.plans.merge import MergeResult, merge_batch
from rosterfold.rules import DEFAULT_SCORING, Scoring
from rosterfold.schemas import AGENTS, GOLDEN, MEMBERS, ROSTERS
from rosterfold.sources.warehouse import Warehouse


def resolve(
    warehouse: Warehouse, run_time: datetime, scoring: Scoring = DEFAULT_SCORING
) -> MergeResult:
    """Run the standard pipeline: insert new members from the rosters, then merge once."""
    build_members(warehouse, run_time)
    return merge_batch(warehouse, run_time, scoring)


def bootstrap(
    warehouse: Warehouse,
    roster_records: DataFrame,
    agent_records: DataFrame,
    run_time: datetime,
    scoring: Scoring = DEFAULT_SCORING,
) -> MergeResult:
    """Initialize a warehouse from roster and agent CSVs, run both stages and reconcile row counts.

    After the first merge into an empty golden table, every consumed member has its own record.
    """
    if not warehouse.read(GOLDEN).isEmpty():
        raise ValueError(f"{warehouse.root} already holds golden records")
    create_tables(warehouse)
    load_csv(warehouse, ROSTERS, roster_records, run_time)
    load_csv(warehouse, AGENTS, agent_records, run_time)
    result = resolve(warehouse, run_time, scoring)
    counts = {
        row.table_name: row for row in count_table_rows(warehouse.snapshot()).collect()
    }
    golden_count = counts[GOLDEN.name].row_count
    processed_count = counts[MEMBERS.name].flagged_rows
    if golden_count != processed_count:
        raise ConstraintViolation(
            f"{processed_count} processed members but {golden_count} golden records"
        )
    return result
