"""Queries for member-to-agent matching and match diagnostics."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from rosterfold.operators import match_reports, matching
from rosterfold.queries import shared_sql as sql
from rosterfold.queries.trial import read_backlog, resolve_backlog
from rosterfold.schemas import AGENTS, GOLDEN, MEMBERS
from rosterfold.sources.warehouse import read_table

NEAR_MISS_THRESHOLD = Fraction(3, 5)

_CONTACT_SCORE = "if(kind = 'email', 100, 90)"


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all matching pairs of pending members and same-team agents, with a flag per rule."""
    return matching.score_candidates(*read_backlog(spark, data_dir))


SCORE_CANDIDATES_SQL = f"""
WITH {sql.pair_cte()} SELECT * EXCLUDE (shared, total) FROM pairs WHERE score > 0"""


def resolve_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending member's best match, if any, with resolved name, contacts and score."""
    return resolve_backlog(spark, data_dir).drop("record_hash")


RESOLVE_MEMBERS_SQL = f"""
WITH {sql.resolved_ctes()} SELECT * EXCLUDE (record_hash, turn) FROM resolved"""


def fuzzy_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar member and agent names within each team, including fuzzy rule near misses."""
    return match_reports.similar_name_pairs(
        *read_backlog(spark, data_dir), NEAR_MISS_THRESHOLD
    )


FUZZY_NAME_PAIRS_SQL = f"""
WITH {sql.pair_cte()}
SELECT member_id, agent_uuid, shared::INT AS shared_trigrams, total::INT AS total_trigrams,
    shared / total AS similarity
FROM pairs WHERE total > 0 AND 5 * shared >= 3 * total"""


def team_block_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending members, agents and candidate pairs per team.

    Useful for detecting data skew and teams with no agents.
    """
    return match_reports.block_sizes(*read_backlog(spark, data_dir))


TEAM_BLOCK_SIZES_SQL = f"""
SELECT *, coalesce(candidate_pairs / nullif(sum(candidate_pairs) OVER (), 0), 0) AS pair_share
FROM (
    SELECT team_id, pending_members, coalesce(agents, 0) AS team_agents,
        pending_members * team_agents AS candidate_pairs
    FROM (SELECT team_id, count(*) AS pending_members FROM {sql.PENDING} GROUP BY ALL)
    LEFT JOIN (SELECT team_id, count(*) AS agents FROM agents GROUP BY ALL) USING (team_id))"""


def ambiguous_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members that match multiple agents, with the selected and second-best candidates."""
    return match_reports.ambiguous_matches(*read_backlog(spark, data_dir))


AMBIGUOUS_MATCHES_SQL = f"""
WITH {sql.candidate_ctes()}
SELECT member_id, a.agent_uuid AS best_agent_uuid, a.score AS best_score,
    b.agent_uuid AS second_agent_uuid, b.score AS second_score, count(*) AS candidates,
    count(*) FILTER (c.score = a.score) AS tied_at_best
FROM candidates a JOIN candidates b USING (member_id) JOIN candidates c USING (member_id)
WHERE a.place = 1 AND b.place = 2 GROUP BY ALL"""


def unmatched_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agents that no member resolves to, with the reason.

    These agents are never written to the golden table.
    """
    return match_reports.unmatched_agents(
        read_table(spark, data_dir, MEMBERS), read_table(spark, data_dir, AGENTS)
    )


UNMATCHED_AGENTS_SQL = f"""
WITH usable AS (FROM members WHERE team_id IS NOT NULL AND member_name IS NOT NULL),
{sql.candidate_ctes("usable")}
SELECT agent_uuid, team_id, full_name, CASE WHEN team_id IS NULL THEN 'no_team'
    WHEN team_id NOT IN (SELECT team_id FROM usable) THEN 'no_members'
    WHEN agent_uuid NOT IN (SELECT agent_uuid FROM candidates) THEN 'no_match'
    ELSE 'outranked' END AS reason
FROM agents WHERE agent_uuid NOT IN (SELECT agent_uuid FROM candidates WHERE place = 1)"""


def recover_teamless_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a team for each member with a null team ID, based on agents that share a contact."""
    return match_reports.propose_teams(
        read_table(spark, data_dir, MEMBERS), read_table(spark, data_dir, AGENTS)
    )


RECOVER_TEAMLESS_MEMBERS_SQL = f"""
WITH telling AS (
    FROM {sql.AGENT_CONTACTS} WHERE team_id IS NOT NULL AND trim(contact, ' ') <> ''
    QUALIFY count(DISTINCT team_id) OVER (PARTITION BY kind, contact) = 1),
offers AS (
    SELECT m.id, agent_uuid, {_CONTACT_SCORE} AS score, telling.team_id AS proposed_team_id
    FROM {sql.MEMBER_CONTACTS} m JOIN telling USING (kind, contact)
    QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY score DESC, agent_uuid) = 1)
SELECT id AS member_id, agent_uuid, coalesce(score, 0) AS score, proposed_team_id
FROM members LEFT JOIN offers USING (id)
WHERE NOT processed AND team_id IS NULL AND member_name IS NOT NULL"""


def cross_team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members unmatched in their own team who share a contact with another team's agent.

    These members have probably changed teams.
    """
    return match_reports.cross_team_matches(*read_backlog(spark, data_dir))


CROSS_TEAM_MATCHES_SQL = f"""
WITH {sql.candidate_ctes()},
personal AS (
    FROM {sql.AGENT_CONTACTS} WHERE trim(contact, ' ') <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 10)
SELECT m.id AS member_id, m.team_id, agent_uuid, a.team_id AS agent_team_id,
    {_CONTACT_SCORE} AS score
FROM (FROM {sql.MEMBER_CONTACTS} WHERE {sql.IS_PENDING}) m JOIN personal a USING (kind, contact)
WHERE a.team_id <> m.team_id AND m.id NOT IN (SELECT member_id FROM candidates)
QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY score DESC, agent_uuid) = 1"""


def rematch_review_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rematch the review queue against current agents and return records whose score improves."""
    return match_reports.rematch_review_queue(
        read_table(spark, data_dir, GOLDEN), read_table(spark, data_dir, AGENTS)
    )


REMATCH_REVIEW_RECORDS_SQL = f"""
WITH queue AS (
    SELECT agent_id AS id, source_team_id AS team_id, full_name AS member_name,
        emails AS email_normalized, phone_numbers AS phone_normalized, confidence_score
    FROM golden WHERE needs_review),
{sql.candidate_ctes("queue")}
SELECT id AS agent_id, agent_uuid, full_name AS agent_name, confidence_score AS old_score,
    score AS new_score, score > 60 AS clears_review
FROM queue JOIN candidates ON member_id = id JOIN agents USING (agent_uuid)
WHERE place = 1 AND score > confidence_score"""
