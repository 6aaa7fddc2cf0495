"""Jobs other than the merge that write golden records, or tables derived from them."""

from datetime import datetime

from pyspark.sql import DataFrame

from rosterfold.learning import roles
from rosterfold.learning.labels import split_by_time
from rosterfold.operators.constraints import enforce_constraints, with_defaults
from rosterfold.operators.duplicates import consolidate
from rosterfold.operators.golden import (
    apply_latest_edits,
    validate_imports,
    build_upsert_records,
)
from rosterfold.operators.joins import lookup
from rosterfold.operators.profiles import build_agent_profiles
from rosterfold.operators.splits import split_records
from rosterfold.rules import DEFAULT_SCORING, Scoring
from rosterfold.runtime.scratch import scratch_scope
from rosterfold.schemas import (
    AGENT_PROFILES,
    AGENTS,
    CONSOLIDATED_GOLDEN,
    GOLDEN,
    GOLDEN_ROLES,
    REJECTED_IMPORTS,
    SPLIT_GOLDEN,
    TITLE_LABELS,
)
from rosterfold.sources.warehouse import Transaction, Warehouse


def write_golden(txn: Transaction, records: DataFrame) -> DataFrame:
    """Upsert and return `build_upsert_records` output. A constraint violation aborts `txn`."""
    existing = txn.read(GOLDEN)
    written = txn.upsert(GOLDEN, records, "is_new")
    enforce_constraints(
        GOLDEN, written, inserted=written.where("is_new"), stored=existing
    )
    return written.drop("is_new")


@scratch_scope()
def import_records(
    warehouse: Warehouse,
    imports: DataFrame,
    run_time: datetime,
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Upsert externally scored records using the merge rules, and return the records written.

    Rows without a valid key or score are quarantined in `rejected_imports`.
    """
    valid_df, rejected_df = validate_imports(imports)
    with warehouse.change() as txn:
        txn.append(
            REJECTED_IMPORTS, with_defaults(rejected_df, REJECTED_IMPORTS, run_time)
        )
        return write_golden(
            txn, build_upsert_records(txn.read(GOLDEN), valid_df, run_time, scoring)
        )


def apply_edits(
    warehouse: Warehouse, edits: DataFrame, run_time: datetime
) -> DataFrame:
    """Apply manual edits in chronological order, and return the records written."""
    with warehouse.change() as txn:
        return txn.upsert(GOLDEN, apply_latest_edits(txn.read(GOLDEN), edits, run_time))


@scratch_scope()
def consolidate_golden(
    warehouse: Warehouse, run_time: datetime, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Rebuild and return `consolidated_golden`, which has one record per group of duplicates.

    The golden table is not modified, because later merges still look up records by exact name.
    """
    with warehouse.change() as txn:
        consolidated = consolidate(txn.read(GOLDEN), run_time, scoring)
        return txn.replace(CONSOLIDATED_GOLDEN, consolidated)


@scratch_scope()
def split_fused_records(warehouse: Warehouse) -> DataFrame:
    """Rebuild and return `split_golden`, which splits false merges. Golden is not modified."""
    with warehouse.change() as txn:
        return txn.replace(
            SPLIT_GOLDEN, split_records(txn.read(GOLDEN), txn.read(AGENTS))
        )


@scratch_scope()
def build_profiles(warehouse: Warehouse) -> DataFrame:
    """Rebuild and return `agent_profiles`, which has an outreach profile per golden record."""
    with warehouse.change() as txn:
        profiles = build_agent_profiles(txn.read(GOLDEN), txn.read(AGENTS))
        return txn.replace(AGENT_PROFILES, profiles)


@scratch_scope()
def assign_roles(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Rebuild `golden_roles` from the titles labelled before `cutoff`. Golden is not modified.

    Returns the table with each title's `known_role` from the holdout labels, for evaluation.
    """
    with warehouse.change() as txn:
        training, holdout = split_by_time(
            roles.get_complete_labels(txn.read(TITLE_LABELS)), cutoff
        )
        written = txn.replace(
            GOLDEN_ROLES, roles.with_roles(txn.read(GOLDEN), training)
        )
    known_roles = roles.get_majority_roles(holdout).withColumnRenamed(
        "role", "known_role"
    )
    return lookup(
        written.select("*", roles.normalized_title()), known_roles, ["title"], "left"
    ).drop("title")
