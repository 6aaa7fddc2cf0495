"""Jobs that write the members table."""

from datetime import datetime

from pyspark.sql import DataFrame

from rosterfold.operators.constraints import enforce_constraints
from rosterfold.operators.joins import anti_join
from rosterfold.operators.members import (
    deduplicate_listings,
    extract_listings,
    get_rehash_changes,
    deduplicate_by_new_hash,
)
from rosterfold.runtime.scratch import materialize, scratch_scope
from rosterfold.schemas import MEMBERS, ROSTERS
from rosterfold.sources.warehouse import Warehouse


@scratch_scope()
def build_members(
    warehouse: Warehouse,
    run_time: datetime,
    rosters: DataFrame | None = None,
    per_team: bool = False,
) -> DataFrame:
    """Stage 1: append a member for each roster fingerprint that is not yet in the members table.

    Reads the warehouse's rosters unless `rosters` is given, and returns the inserted members with
    their `listings` count. Existing members are never updated, so the job is idempotent. Use the
    same `per_team` value for the lifetime of a members table.
    """
    with warehouse.change() as txn:
        existing = txn.read(MEMBERS)
        listings = extract_listings(
            txn.read(ROSTERS) if rosters is None else rosters, per_team
        )
        candidates = deduplicate_listings(listings, run_time)
        if rosters is None:
            # The full rosters table covers most existing members, so prefiltering them would save
            # nothing. Joining directly reuses the candidates' partitioning by fingerprint.
            new_members = candidates.join(
                existing.select("record_hash"), "record_hash", "left_anti"
            )
        else:
            new_members = anti_join(materialize(candidates), existing, "record_hash")
        inserted = txn.append(MEMBERS, new_members, "listings")
        enforce_constraints(MEMBERS, inserted, inserted=inserted, stored=existing)
    return inserted


def rehash_members(warehouse: Warehouse) -> DataFrame:
    """Recompute the fingerprints of members migrated from another system, and deduplicate them.

    Without this, people whose contacts were hashed in a different order would be inserted again.
    Returns the members that were updated or dropped.
    """
    with warehouse.change() as txn:
        before = txn.read(MEMBERS)
        after = txn.replace(MEMBERS, deduplicate_by_new_hash(before))
        enforce_constraints(MEMBERS, after, inserted=after)
    return get_rehash_changes(before, after)
