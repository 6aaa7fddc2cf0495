"""Queries for the merge (stage 2) and other jobs that write golden records."""

from pyspark.sql import DataFrame, SparkSession

from rosterfold.operators import backlog, run_log
from rosterfold.operators.golden import change_feed, pick_winners
from rosterfold.operators.lineage import read_lineage
from rosterfold.plans import golden as golden_jobs
from rosterfold.plans import merge, purge, workflows
from rosterfold.queries import shared_sql as sql
from rosterfold.queries.trial import RUN_TIME, resolve_backlog, create_scratch_warehouse
from rosterfold.schemas import (
    CORE_TABLES,
    GOLDEN,
    GOLDEN_EDITS,
    GOLDEN_IMPORTS,
    LOOKUP_REQUESTS,
    MEMBERS,
    MERGE_RUNS,
)
from rosterfold.sources.warehouse import read_table


def merge_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one merge and return the full golden table."""
    warehouse = create_scratch_warehouse(spark, data_dir, *CORE_TABLES)
    merge.merge_batch(warehouse, RUN_TIME)
    return warehouse.read(GOLDEN)


MERGE_BATCH_SQL = f"""
WITH {sql.resolved_ctes()}, {sql.upsert_ctes(sql.WINNERS)} SELECT * FROM after"""


def merge_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one merge and return its run log entry."""
    result = merge.merge_batch(
        create_scratch_warehouse(spark, data_dir, *CORE_TABLES), RUN_TIME
    )
    return run_log.with_int_count(result.log_entry)


def resolve_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard pipeline: add new roster members, merge once and return the golden table."""
    warehouse = create_scratch_warehouse(spark, data_dir, *CORE_TABLES)
    workflows.resolve(warehouse, RUN_TIME)
    return warehouse.read(GOLDEN)


RESOLVE_END_TO_END_SQL = f"""
WITH {sql.added_member_ctes()},
backlog AS (FROM (FROM members UNION ALL FROM added) WHERE {sql.IS_PENDING}),
{sql.resolved_ctes("backlog")}, {sql.upsert_ctes(sql.WINNERS)}
SELECT * FROM after"""


def drain_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all pending members in a single run and return the full golden table."""
    warehouse = create_scratch_warehouse(spark, data_dir, *CORE_TABLES)
    merge.drain_backlog(warehouse, RUN_TIME)
    return warehouse.read(GOLDEN)


DRAIN_BACKLOG_SQL = f"""
WITH {sql.resolved_ctes()}, {sql.upsert_ctes("resolved")} SELECT * FROM after"""


def merge_until_idle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the merge until a run processes no members, and return per-run backlog metrics."""
    return merge.merge_until_idle(
        create_scratch_warehouse(spark, data_dir, *CORE_TABLES), RUN_TIME
    )


MERGE_UNTIL_IDLE_SQL = f"""
WITH {sql.resolved_ctes()},
runs AS (SELECT unnest(range(1, coalesce(max(turn), 0) + 2))::INT AS run_no FROM resolved),
so_far AS (
    SELECT run_no, full_name, source_team_id, flatten(list(emails)) AS more_emails,
        flatten(list(phone_numbers)) AS more_phones
    FROM runs JOIN resolved ON turn <= run_no GROUP BY ALL)
SELECT run_no, (SELECT count(*) FROM resolved WHERE turn = run_no) AS total_processed,
    (SELECT count(*) FROM resolved ANTI JOIN golden USING (full_name, source_team_id)
        WHERE turn = 1 AND run_no = 1) AS inserted,
    (SELECT count(*) FROM resolved WHERE turn > run_no) AS pending_after,
    ((SELECT coalesce(sum(len(emails) + len(phone_numbers)), 0)
        FROM golden ANTI JOIN resolved USING (full_name, source_team_id))
    + (SELECT coalesce(sum(len({sql.sorted_union("emails", "more_emails")})
            + len({sql.sorted_union("phone_numbers", "more_phones")})), 0)
        FROM so_far LEFT JOIN golden USING (full_name, source_team_id)
        WHERE so_far.run_no = runs.run_no))::BIGINT AS contacts_after
FROM runs"""


def attach_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the backlog, recording lineage in each written record's metadata."""
    warehouse = create_scratch_warehouse(spark, data_dir, *CORE_TABLES)
    return read_lineage(merge.drain_backlog(warehouse, RUN_TIME, lineage=True).records)


def member_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's processed flag after one merge, and why it was merged or skipped."""
    return backlog.member_outcomes(
        read_table(spark, data_dir, MEMBERS),
        pick_winners(resolve_backlog(spark, data_dir)),
        read_table(spark, data_dir, GOLDEN),
    )


MEMBER_OUTCOMES_SQL = f"""
WITH {sql.resolved_ctes()}
SELECT id AS member_id, CASE WHEN m.processed THEN 'done_before'
        WHEN m.processed IS NULL THEN 'flag_null' WHEN team_id IS NULL THEN 'no_team'
        WHEN member_name IS NULL THEN 'no_name' WHEN turn > 1 THEN 'deferred'
        WHEN agent_id IS NOT NULL THEN 'updated' ELSE 'inserted' END AS outcome,
    if(turn = 1, true, m.processed) AS processed
FROM members m LEFT JOIN resolved ON member_id = id
LEFT JOIN golden USING (full_name, source_team_id)"""


def golden_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run one merge and return its inserts and updates, including overwritten review flags."""
    updates_df = pick_winners(resolve_backlog(spark, data_dir))
    return change_feed(read_table(spark, data_dir, GOLDEN), updates_df)


GOLDEN_CHANGE_FEED_SQL = f"""
WITH {sql.resolved_ctes()}, {sql.upsert_ctes(sql.WINNERS)},
compared AS (
    SELECT w.full_name, w.source_team_id, g.confidence_score AS old_score,
        w.confidence_score AS new_score, g.needs_review AS old_needs_review,
        w.needs_review AS new_needs_review,
        [v FOR v IN w.emails IF list_position(g.emails, v) IS NULL] AS added_emails,
        [v FOR v IN w.phone_numbers IF list_position(g.phone_numbers, v) IS NULL] AS added_phones
    FROM written w LEFT JOIN golden g USING (agent_id))
SELECT full_name, source_team_id, CASE WHEN old_score IS NULL THEN 'inserted'
        WHEN len(added_emails || added_phones) > 0 OR old_score <> new_score
            OR old_needs_review <> new_needs_review THEN 'changed'
        ELSE 'touched' END AS change_kind,
    * EXCLUDE (full_name, source_team_id)
FROM compared"""


def upsert_golden_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert records scored by an external system and return the full golden table."""
    warehouse = create_scratch_warehouse(spark, data_dir, GOLDEN)
    golden_jobs.import_records(
        warehouse, read_table(spark, data_dir, GOLDEN_IMPORTS), RUN_TIME
    )
    return warehouse.read(GOLDEN)


UPSERT_GOLDEN_IMPORTS_SQL = f"""
WITH offered AS (
    SELECT *, row_number() OVER (
        PARTITION BY full_name, source_team_id ORDER BY confidence_score DESC, import_id) AS turn
    FROM golden_imports
    WHERE full_name IS NOT NULL AND source_team_id IS NOT NULL
        AND confidence_score BETWEEN 0 AND 100
    QUALIFY turn = 1),
{sql.upsert_ctes("offered")}
SELECT * FROM after"""


def apply_golden_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply manual edits and return the full golden table.

    `last_updated` is set on every record that an edit references.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, GOLDEN)
    golden_jobs.apply_edits(
        warehouse, read_table(spark, data_dir, GOLDEN_EDITS), RUN_TIME
    )
    return warehouse.read(GOLDEN)


APPLY_GOLDEN_EDITS_SQL = f"""
SELECT golden.* REPLACE (coalesce(title, designation) AS designation,
    coalesce(flag, needs_review) AS needs_review,
    if(edits > 0, {sql.NOW}, last_updated) AS last_updated)
FROM golden LEFT JOIN (
    SELECT agent_id, count(*) AS edits,
        last(designation ORDER BY edited_at, edit_id) FILTER (designation IS NOT NULL) AS title,
        last(needs_review ORDER BY edited_at, edit_id) FILTER (needs_review IS NOT NULL) AS flag
    FROM golden_edits GROUP BY agent_id) USING (agent_id)"""


def purge_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge contacts, treating all email and phone lookup requests as opt-outs.

    Return the number of removed values and the remaining contacts for each affected record.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, *CORE_TABLES)
    return purge.purge_contacts(
        warehouse, read_table(spark, data_dir, LOOKUP_REQUESTS), RUN_TIME
    )


def _stored_contacts_sql(
    table: str, key: str, emails: str, phones: str, rows: str = ""
) -> str:
    return f"""SELECT '{table}', {key}, 'email', unnest({emails}) FROM {rows or table}
    UNION ALL SELECT '{table}', {key}, 'phone', unnest({phones}) FROM {rows or table}"""


_AGENT_VALUES = [
    f"{sql.json_array_values(raw_col)} || {sql.json_array_values(clean_col)}"
    for raw_col, clean_col in (("email", "email_clean"), ("phone", "phone_digits"))
]

PURGE_CONTACTS_SQL = f"""
WITH {sql.listing_ctes()},
stored(table_name, record_id, kind, value) AS (
    {_stored_contacts_sql("golden", "agent_id", "emails", "phone_numbers")}
    UNION ALL {_stored_contacts_sql("members", "id", "email_normalized", "phone_normalized")}
    UNION ALL {_stored_contacts_sql("agents", "agent_uuid", *_AGENT_VALUES)}
    UNION ALL {_stored_contacts_sql("rosters", "research_uuid", "[raw_email]", "[raw_phone]", "fields")}),
requested AS (SELECT kind, list(contact) AS asked FROM {sql.REQUESTED_CONTACTS} GROUP BY kind),
judged AS (
    SELECT *, if(kind = 'email', {sql.normalize_emails("value")}, {sql.normalize_phones("value")}) AS contacts,
        list_has_any(contacts, asked) AS goes
    FROM stored JOIN requested USING (kind))
SELECT table_name, record_id, kind, count(*) FILTER (goes) AS removed_values,
    {sql.sorted_union("flatten(list(contacts) FILTER (NOT goes))")} AS remaining
FROM judged GROUP BY table_name, record_id, kind HAVING removed_values > 0"""


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently started merge run."""
    return run_log.with_int_count(
        run_log.latest_run(read_table(spark, data_dir, MERGE_RUNS))
    )


LATEST_RUN_SQL = """
SELECT * REPLACE (total_processed::INT AS total_processed)
FROM merge_runs ORDER BY started_at DESC, id DESC LIMIT 1"""


def run_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize merge runs per day: counts by status, members processed and durations."""
    return run_log.summarize_daily_health(read_table(spark, data_dir, MERGE_RUNS))


RUN_LOG_HEALTH_SQL = """
SELECT (started_at AT TIME ZONE 'UTC')::DATE AS run_date, count(*) AS runs,
    count(*) FILTER (done) AS completed_runs, count(*) FILTER (status = 'failed') AS failed_runs,
    count(*) FILTER (status = 'running') AS open_runs,
    coalesce(sum(total_processed) FILTER (done), 0)::BIGINT AS members_processed,
    avg(took) FILTER (done) AS mean_seconds, max(took) FILTER (done) AS max_seconds
FROM (
    SELECT *, status = 'completed' AS done,
        (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS took
    FROM merge_runs)
GROUP BY ALL"""
