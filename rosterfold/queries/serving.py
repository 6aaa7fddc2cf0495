"""Lookups, searches and exports of golden records."""

from pyspark.sql import DataFrame, SparkSession

from rosterfold.operators import lookups
from rosterfold.plans.golden import build_profiles
from rosterfold.queries import shared_sql as sql
from rosterfold.queries.trial import RECORD_COLUMNS, create_scratch_warehouse
from rosterfold.runtime.scratch import scratch_path
from rosterfold.schemas import AGENTS, GOLDEN, LOOKUP_REQUESTS
from rosterfold.sources import directory
from rosterfold.sources.warehouse import read_table

METADATA_PATTERNS = {
    "crm_emails": '{"enrichment": [{"origin": "crm_export", "field": "emails"}]}',
    "both_contacts": '{"enrichment": [{"field": "emails"}, {"field": "phone_numbers"}]}',
    "roster_and_form": '{"origin": "roster", "sources": ["web_form"]}',
    "history_list": '{"enrichment": []}',
    "null_origin": '{"origin": null}',
}


def _read_golden_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, GOLDEN), read_table(
        spark, data_dir, LOOKUP_REQUESTS
    )


def preview_golden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of ten golden records, with the table's total row count."""
    return lookups.preview(
        read_table(spark, data_dir, GOLDEN).select(*RECORD_COLUMNS), 10
    )


PREVIEW_GOLDEN_SQL = f"""
SELECT {sql.RECORD_SELECT_LIST}, count(*) OVER () AS golden_records FROM golden ORDER BY agent_id LIMIT 10"""


def lookup_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the golden records for all requested teams."""
    return lookups.find_by_team(*_read_golden_and_requests(spark, data_dir)).select(
        *RECORD_COLUMNS
    )


LOOKUP_BY_TEAM_SQL = f"""
SELECT {sql.RECORD_SELECT_LIST} FROM golden WHERE lower(source_team_id) IN (
    SELECT lower(trim(term, ' ')) FROM lookup_requests WHERE kind = 'team')"""


def lookup_by_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return golden records matched by name only (confidence scores from 60 to 80)."""
    golden_df = read_table(spark, data_dir, GOLDEN)
    return lookups.find_by_confidence(golden_df, low=60, high=80).select(
        *RECORD_COLUMNS
    )


LOOKUP_BY_CONFIDENCE_SQL = f"""
SELECT {sql.RECORD_SELECT_LIST} FROM golden WHERE confidence_score BETWEEN 60 AND 80"""


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return golden records flagged for manual review."""
    return lookups.review_queue(read_table(spark, data_dir, GOLDEN))


REVIEW_QUEUE_SQL = "SELECT * FROM golden WHERE needs_review"


def lookup_by_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return golden records that contain any requested email or phone."""
    return lookups.find_by_contact(*_read_golden_and_requests(spark, data_dir)).select(
        "kind",
        "contact",
        "agent_id",
        "full_name",
        "source_team_id",
        "confidence_score",
        "request_count",
    )


LOOKUP_BY_CONTACT_SQL = f"""
SELECT kind, contact, agent_id, full_name, source_team_id, confidence_score,
    count(DISTINCT request_id) AS request_count
FROM {sql.REQUESTED_CONTACTS} JOIN {sql.GOLDEN_CONTACTS} USING (kind, contact) GROUP BY ALL"""


def lookup_by_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return golden records that were enriched, entered manually or sourced from the CRM export."""
    predicates = {
        "has_key": lookups.has_key("enrichment"),
        "has_value": lookups.has_value("origin", "manual"),
        "has_element": lookups.has_element("sources", "crm_export"),
    }
    matches_df = lookups.find_by_metadata(
        read_table(spark, data_dir, GOLDEN), predicates
    )
    return matches_df.select("probe", "agent_id", "full_name", "source_team_id")


LOOKUP_BY_METADATA_SQL = f"""
SELECT unnest(list_distinct([
        if(list_contains(json_keys(meta), 'enrichment'), 'has_key', NULL),
        if({sql.json_field("meta", "origin")} = 'manual', 'has_value', NULL),
        if(list_contains(
            json_extract_string({sql.json_field("meta", "sources", "json_extract")}, '$[*]'),
            'crm_export'), 'has_element', NULL)])) AS probe,
    agent_id, full_name, source_team_id
FROM (
    SELECT *, CASE WHEN {sql.json_type("source_metadata")} = 'OBJECT' THEN source_metadata END
        AS meta
    FROM golden)"""


def lookup_nested_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pattern in `METADATA_PATTERNS`, return golden records whose metadata contains it."""
    matches_df = lookups.find_by_metadata_pattern(
        read_table(spark, data_dir, GOLDEN), METADATA_PATTERNS
    )
    return matches_df.select("probe", "agent_id", "full_name", "source_team_id")


def build_agent_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each golden record with its agents' brokerage, social links and CRM state."""
    return build_profiles(create_scratch_warehouse(spark, data_dir, GOLDEN, AGENTS))


def search_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five golden records by name similarity for each requested name."""
    return lookups.search_by_name(*_read_golden_and_requests(spark, data_dir))


SEARCH_BY_NAME_SQL = f"""
WITH compared AS (
    SELECT term, agent_id, full_name, source_team_id, {sql.trigram_overlap("t.grams", "g.grams")}
    FROM (SELECT term, {sql.trigrams("term")} AS grams
        FROM (SELECT DISTINCT term FROM lookup_requests WHERE kind = 'name')) t
    JOIN (SELECT *, {sql.trigrams("full_name")} AS grams FROM golden) g
        ON list_has_any(t.grams, g.grams))
SELECT term, (row_number() OVER (PARTITION BY term ORDER BY shared / total DESC, agent_id))::INT
    AS hit_rank, agent_id, full_name, source_team_id, shared / total AS similarity
FROM compared WHERE 2 * shared >= total QUALIFY hit_rank <= 5"""


def review_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three same-team agents by name similarity for each record awaiting review."""
    return lookups.review_suggestions(
        read_table(spark, data_dir, GOLDEN), read_table(spark, data_dir, AGENTS)
    )


REVIEW_SUGGESTIONS_SQL = f"""
WITH compared AS (
    SELECT agent_id, agent_uuid, a.full_name AS agent_name, {sql.trigram_overlap("g.grams", "a.grams")}
    FROM (SELECT *, {sql.trigrams("full_name")} AS grams FROM golden WHERE needs_review) g
    JOIN {sql.parsed_agents()} a ON a.team_id = g.source_team_id)
SELECT agent_id,
    (row_number() OVER (PARTITION BY agent_id ORDER BY shared / total DESC, agent_uuid))::INT
    AS suggestion_rank, agent_uuid, agent_name, shared / total AS similarity
FROM compared WHERE total > 0 AND 2 * shared >= total QUALIFY suggestion_rank <= 3"""


def export_team_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each team's directory as paginated JSON, then read back and summarize the pages."""
    output_path = scratch_path(spark, "directory")
    directory.write_directory(
        directory.build_directory_pages(read_table(spark, data_dir, GOLDEN)),
        output_path,
    )
    return directory.read_directory(spark, output_path).selectExpr(
        "source_team_id",
        "page_no",
        "people.agent_id AS agent_ids",
        "element_at(people, 1).full_name AS first_entry",
        "element_at(people, -1).full_name AS last_entry",
        "size(array_remove(people.needs_review, false)) AS review_records",
    )


EXPORT_TEAM_DIRECTORY_SQL = """
SELECT source_team_id, ceil(place / 100)::INT AS page_no,
    list(agent_id ORDER BY place) AS agent_ids,
    min(full_name) AS first_entry, max(full_name) AS last_entry,
    (count(*) FILTER (needs_review))::INT AS review_records
FROM (
    SELECT *, row_number() OVER (PARTITION BY source_team_id ORDER BY full_name, agent_id) AS place
    FROM golden WHERE source_team_id IS NOT NULL)
GROUP BY ALL"""
