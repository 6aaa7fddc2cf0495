"""Queries for deduplication, identity resolution and team clustering."""

from pyspark.sql import DataFrame, SparkSession

from rosterfold.operators import duplicates
from rosterfold.plans import golden as golden_jobs
from rosterfold.queries import shared_sql as sql
from rosterfold.queries.trial import RECORD_COLUMNS, RUN_TIME, create_scratch_warehouse
from rosterfold.schemas import AGENTS, GOLDEN, MEMBERS, ROSTERS
from rosterfold.sources.warehouse import read_table


def golden_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of golden records within a team that are likely duplicates."""
    return duplicates.find_near_duplicates(read_table(spark, data_dir, GOLDEN))


_DUPLICATE_TABLES = f"""
personal AS (
    FROM {sql.GOLDEN_CONTACTS} WHERE trim(contact, ' ') <> ''
    QUALIFY count(*) OVER (PARTITION BY source_team_id, kind, contact) <= 10),
names AS (SELECT *, {sql.trigrams("full_name")} AS grams FROM golden),
links AS (
    SELECT a.agent_id AS node, b.agent_id AS other, source_team_id,
        if(kind = 'email', 100, 90) AS score
    FROM personal a JOIN personal b USING (source_team_id, kind, contact)
    UNION ALL SELECT node, other, source_team_id, if(same, 80, 60) FROM (
        SELECT a.agent_id AS node, b.agent_id AS other, source_team_id,
            lower(a.full_name) = lower(b.full_name) AS same, {sql.trigram_overlap("a.grams", "b.grams")}
        FROM names a JOIN names b USING (source_team_id))
    WHERE same OR total > 0 AND 5 * shared >= 4 * total)"""

GOLDEN_NEAR_DUPLICATES_SQL = f"""
WITH {_DUPLICATE_TABLES}
SELECT node AS agent_id_a, other AS agent_id_b, source_team_id, max(score) AS score
FROM links WHERE node < other GROUP BY ALL"""


def consolidate_golden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each cluster of duplicate golden records into one surviving record in a new table."""
    warehouse = create_scratch_warehouse(spark, data_dir, GOLDEN)
    consolidated_df = golden_jobs.consolidate_golden(warehouse, RUN_TIME)
    return consolidated_df.select(*RECORD_COLUMNS, "merged_ids")


CONSOLIDATE_GOLDEN_SQL = f"""
WITH RECURSIVE {_DUPLICATE_TABLES}, nodes AS (SELECT agent_id AS node FROM golden),
{sql.COMPONENT_CTES},
folded AS (
    SELECT first(agent_id ORDER BY confidence_score DESC, created_at, agent_id) AS agent_id,
        flatten(list(emails)) AS all_emails, flatten(list(phone_numbers)) AS all_phones,
        list(agent_id ORDER BY agent_id) AS merged_ids
    FROM golden JOIN components ON node = agent_id GROUP BY component)
SELECT agent_id, full_name, designation, {sql.sorted_union("all_emails")} AS emails,
    {sql.sorted_union("all_phones")} AS phone_numbers, source_team_id, confidence_score,
    if(len(merged_ids) = 1, needs_review, confidence_score <= 60) AS needs_review, merged_ids
FROM golden JOIN folded USING (agent_id)"""


def split_fused_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the golden table with over-merged same-name records split into one row per person."""
    return golden_jobs.split_fused_records(
        create_scratch_warehouse(spark, data_dir, GOLDEN, AGENTS)
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster members and agents across all teams into identities by shared emails and phones."""
    return duplicates.identity_clusters(
        read_table(spark, data_dir, MEMBERS), read_table(spark, data_dir, AGENTS)
    )


IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT 'member:' || id AS node FROM members
    UNION ALL SELECT 'agent:' || agent_uuid FROM agents),
held AS (
    FROM (SELECT 'member:' || id AS node, kind, contact FROM {sql.MEMBER_CONTACTS}
        UNION ALL SELECT 'agent:' || agent_uuid, kind, contact FROM {sql.AGENT_CONTACTS})
    WHERE trim(contact, ' ') <> '' QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 25),
links AS (SELECT a.node, b.node AS other FROM held a JOIN held b USING (kind, contact)),
{sql.COMPONENT_CTES}
SELECT node AS record_key, component AS cluster_key, size AS cluster_size FROM components"""


def team_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster teams by shared website host to find companies split across multiple team IDs."""
    return duplicates.team_families(read_table(spark, data_dir, ROSTERS))


TEAM_FAMILIES_SQL = f"""
WITH RECURSIVE nodes AS (SELECT DISTINCT team_id AS node FROM rosters WHERE team_id IS NOT NULL),
held AS (
    FROM (SELECT DISTINCT team_id AS node, {sql.extract_host("website")} AS host FROM rosters)
    WHERE node IS NOT NULL QUALIFY count(*) OVER (PARTITION BY host) <= 10),
links AS (SELECT a.node, b.node AS other FROM held a JOIN held b USING (host)),
{sql.COMPONENT_CTES}
SELECT node AS team_id, component AS family_id, size AS family_size FROM components"""


def approx_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants across all member names, without blocking by team.

    The result is exact: every pair that meets the similarity threshold is returned.
    """
    return duplicates.find_name_variants(read_table(spark, data_dir, MEMBERS))


APPROX_NAME_PAIRS_SQL = f"""
WITH names AS (
    SELECT name, {sql.trigrams("name")} AS grams
    FROM (SELECT DISTINCT lower(member_name) AS name FROM members)),
pieces AS (SELECT name, len(grams) AS size, unnest(grams) AS gram FROM names)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM pieces a JOIN pieces b USING (gram) WHERE a.name < b.name
GROUP BY a.name, b.name, a.size, b.size HAVING 9 * count(*) >= 4 * (a.size + b.size)"""
