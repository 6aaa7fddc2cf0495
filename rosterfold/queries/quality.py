"""Constraint checks and data-quality reports."""

from pyspark.sql import DataFrame, SparkSession

from rosterfold.operators import constraints, golden_reports
from rosterfold.operators.agents import contact_drift
from rosterfold.plans import maintenance
from rosterfold.queries import shared_sql as sql
from rosterfold.queries.trial import create_scratch_warehouse
from rosterfold.schemas import AGENTS, CORE_TABLES, GOLDEN, GOLDEN_IMPORTS, MEMBERS
from rosterfold.sources.warehouse import read_table


def verify_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the five core tables, plus processed members and records flagged for review."""
    return maintenance.count_table_rows(
        create_scratch_warehouse(spark, data_dir, *CORE_TABLES).snapshot()
    )


VERIFY_TABLES_SQL = """
SELECT 'members' AS table_name, count(*) AS row_count, count(*) FILTER (processed) AS flagged_rows
FROM members
UNION ALL SELECT 'golden', count(*), count(*) FILTER (needs_review) FROM golden
UNION ALL SELECT 'rosters', count(*), NULL FROM rosters
UNION ALL SELECT 'agents', count(*), NULL FROM agents
UNION ALL SELECT 'merge_runs', count(*), NULL FROM merge_runs"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find NOT NULL constraint violations in the golden imports."""
    imports_df = read_table(spark, data_dir, GOLDEN_IMPORTS)
    return constraints.find_null_violations(imports_df, GOLDEN).select(
        "import_id", "column_name"
    )


CHECK_NOT_NULL_SQL = "\nUNION ALL ".join(
    f"SELECT import_id, '{name}' AS column_name FROM golden_imports WHERE {name} IS NULL"
    for name in GOLDEN.columns
    if name not in ("designation", "source_team_id")
)


def check_score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find golden imports with a confidence score outside the range 0 to 100."""
    imports_df = read_table(spark, data_dir, GOLDEN_IMPORTS)
    return constraints.find_check_violations(imports_df, GOLDEN, "score_range").select(
        "import_id", "agent_id", "full_name", "source_team_id", "confidence_score"
    )


CHECK_SCORE_RANGE_SQL = """
SELECT import_id, agent_id, full_name, source_team_id, confidence_score FROM golden_imports
WHERE confidence_score < 0 OR confidence_score > 100"""


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys and duplicate (name, team) keys in the golden imports."""
    imports_df = read_table(spark, data_dir, GOLDEN_IMPORTS)
    return constraints.find_duplicate_keys(imports_df, GOLDEN, "import_id")


CHECK_UNIQUE_SQL = """
SELECT 'primary_key' AS constraint_name, min(import_id) AS first_import_id,
    lower(agent_id) AS agent_id, NULL AS full_name, NULL AS source_team_id, count(*) AS row_count
FROM golden_imports WHERE agent_id IS NOT NULL GROUP BY lower(agent_id) HAVING count(*) > 1
UNION ALL SELECT 'name_team', min(import_id), NULL, full_name, lower(source_team_id), count(*)
FROM golden_imports WHERE full_name IS NOT NULL AND source_team_id IS NOT NULL
GROUP BY full_name, lower(source_team_id) HAVING count(*) > 1"""


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned references, which can occur because the tables have no foreign keys."""
    return maintenance.find_orphaned_references(
        create_scratch_warehouse(spark, data_dir, *CORE_TABLES).snapshot()
    )


CHECK_REFERENCES_SQL = """
SELECT link_name, missing_value, count(*) AS row_count FROM (
    SELECT 'members.research_uuid' AS link_name, research_uuid AS missing_value
    FROM members ANTI JOIN rosters USING (research_uuid)
    UNION ALL SELECT 'rosters.sample_master_agent_uuid', sample_master_agent_uuid
    FROM rosters ANTI JOIN agents ON sample_master_agent_uuid = agent_uuid
    UNION ALL SELECT 'members.team_id', team_id FROM members ANTI JOIN agents USING (team_id)
    UNION ALL SELECT 'golden.source_team_id', source_team_id
    FROM golden ANTI JOIN members ON source_team_id = team_id)
WHERE missing_value IS NOT NULL GROUP BY ALL"""


def reconcile_processed_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find processed members with contacts that are missing from their team's golden records."""
    return golden_reports.find_lost_contacts(
        read_table(spark, data_dir, MEMBERS), read_table(spark, data_dir, GOLDEN)
    )


RECONCILE_PROCESSED_MEMBERS_SQL = f"""
SELECT id AS member_id, team_id,
    coalesce(list(contact ORDER BY contact) FILTER (kind = 'email'), []) AS missing_emails,
    coalesce(list(contact ORDER BY contact) FILTER (kind = 'phone'), []) AS missing_phones
FROM {sql.MEMBER_CONTACTS} m ANTI JOIN {sql.GOLDEN_CONTACTS} g
    ON g.source_team_id = m.team_id AND g.kind = m.kind AND g.contact = m.contact
WHERE processed AND trim(contact, ' ') <> '' GROUP BY id, team_id"""


def suspect_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid emails and phones in the golden table; normalization does not validate them."""
    return golden_reports.find_invalid_contacts(read_table(spark, data_dir, GOLDEN))


SUSPECT_CONTACTS_SQL = f"""
SELECT agent_id, kind, contact, source_team_id FROM {sql.GOLDEN_CONTACTS}
WHERE NOT if(kind = 'email',
    len(string_split(contact, '@')) = 2 AND contact LIKE '_%@%.%'
        AND NOT regexp_matches(contact, '[[:space:]:]'),
    regexp_full_match(contact, '[0-9]{{10,15}}') AND replace(contact, contact[1], '') <> '')"""


def agent_contact_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find agents whose stored clean contacts differ from their normalized raw contacts.

    Raw contacts are normalized with the same rules as member contacts.
    """
    return contact_drift(read_table(spark, data_dir, AGENTS))


AGENT_CONTACT_DRIFT_SQL = f"""
WITH lists AS (
    SELECT agent_uuid, 'email' AS kind, {sql.json_array_values("email_clean")} AS clean,
        flatten([{sql.normalize_emails("raw")} FOR raw IN {sql.json_array_values("email")}]) AS cleaned FROM agents
    UNION ALL SELECT agent_uuid, 'phone', {sql.json_array_values("phone_digits")},
        flatten([{sql.normalize_phones("raw")} FOR raw IN {sql.json_array_values("phone")}]) FROM agents)
SELECT agent_uuid, kind,
    [c FOR c IN {sql.sorted_union("cleaned")} IF list_position(clean, c) IS NULL] AS missing_values,
    [c FOR c IN {sql.sorted_union("clean")} IF list_position(cleaned, c) IS NULL] AS extra_values
FROM lists WHERE {sql.sorted_union("cleaned")} <> {sql.sorted_union("clean")}"""


def shared_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails and phones that appear in multiple golden records.

    These are typically shared inboxes, office phone numbers or placeholder values.
    """
    return golden_reports.find_shared_contacts(read_table(spark, data_dir, GOLDEN))


SHARED_CONTACTS_SQL = f"""
SELECT kind, contact, count(*) AS records, count(DISTINCT source_team_id) AS teams,
    count(DISTINCT lower(full_name)) AS distinct_names
FROM {sql.GOLDEN_CONTACTS} GROUP BY ALL HAVING count(*) > 1"""


def team_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize match quality and contact coverage of the golden table, per team and overall."""
    return golden_reports.team_quality(read_table(spark, data_dir, GOLDEN))


TEAM_QUALITY_REPORT_SQL = """
SELECT team, count(*) AS records, count(*) FILTER (score = 100) AS email_matches,
    count(*) FILTER (score = 90) AS phone_matches, count(*) FILTER (score = 80) AS name_matches,
    count(*) FILTER (score = 60) AS fuzzy_matches, count(*) FILTER (score = 0) AS unmatched,
    count(*) FILTER (score NOT IN (100, 90, 80, 60, 0)) AS other_scores,
    count(*) FILTER (needs_review) AS review_records,
    count(*) FILTER (len(emails) + len(phone_numbers) = 0) AS unreachable, avg(score) AS mean_score
FROM (
    SELECT *, confidence_score AS score,
        unnest([coalesce(source_team_id, '(none)'), '(all)']) AS team
    FROM golden)
GROUP BY team"""
