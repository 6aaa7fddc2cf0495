"""Job that purges contacts in response to opt-out requests."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from rosterfold.operators.golden import stamp_updated
from rosterfold.operators.lookups import CONTACT_KEY, explode_requested_contacts
from rosterfold.operators.opt_outs import (
    PURGED_TABLES,
    find_affected_rows,
    build_purge_report,
    remove_requested_contacts,
)
from rosterfold.runtime.scratch import materialize, scratch_scope
from rosterfold.schemas import GOLDEN
from rosterfold.sources.warehouse import Warehouse


@scratch_scope()
def purge_contacts(
    warehouse: Warehouse, requests: DataFrame, run_time: datetime
) -> DataFrame:
    """Remove the emails and phones in `requests` from the golden table and all its source tables.

    All four tables are updated atomically, so no lookup finds the contacts and no rerun restores
    them. Rows, roster positions and fingerprints are preserved, and changed golden records get a
    new update timestamp. Returns a report of what was removed and retained per record. The
    contacts remain in older data files until compaction removes them.
    """
    requested_contacts = materialize(
        explode_requested_contacts(requests).select(*CONTACT_KEY).distinct()
    )
    reports = []
    with warehouse.change() as txn:
        for table in PURGED_TABLES:
            purged_df = remove_requested_contacts(
                find_affected_rows(txn.read(table), table, requested_contacts), table
            )
            updates_df = (
                stamp_updated(purged_df, run_time) if table is GOLDEN else purged_df
            )
            reports.append(
                build_purge_report(txn.upsert(table, updates_df, "removed"), table)
            )
    return reduce(DataFrame.unionByName, reports)
