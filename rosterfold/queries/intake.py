"""Queries for stage 1 (building members from rosters) and roster reports."""

from pyspark.sql import DataFrame, SparkSession

from rosterfold.operators import history, intake_reports, sketches
from rosterfold.operators.members import (
    PERSON_FIELDS,
    extract_listings,
    extract_roster_people,
)
from rosterfold.plans import members as member_jobs
from rosterfold.queries import shared_sql as sql
from rosterfold.queries.trial import RUN_TIME, create_scratch_warehouse
from rosterfold.schemas import MEMBERS, ROSTERS
from rosterfold.sources.warehouse import read_table

_PLACE = ("research_uuid", "source_position", "team_id")
_RAW = (*_PLACE, *(f"raw_{field}" for field in PERSON_FIELDS))
_CONTACTS = ("email_normalized", "phone_normalized")
_CLEAN = (
    *_PLACE,
    "ingested_at",
    "member_name",
    "member_designation",
    *_CONTACTS,
    "record_hash",
)
_PER_TEAM = (*_PLACE, "member_name", *_CONTACTS, "member_designation")


def flatten_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each roster into one row per array element, with its position and four raw fields."""
    return extract_roster_people(read_table(spark, data_dir, ROSTERS)).select(*_RAW)


FLATTEN_ROSTERS_SQL = f"WITH {sql.listing_ctes()} SELECT {', '.join(_RAW)} FROM fields"


def clean_roster_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return named listings, including duplicates, with normalized contacts and fingerprints."""
    return extract_listings(read_table(spark, data_dir, ROSTERS)).select(*_CLEAN)


CLEAN_ROSTER_PEOPLE_SQL = (
    f"WITH {sql.listing_ctes()} SELECT {', '.join(_CLEAN)} FROM listings"
)


def build_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 1 and return the members that it appends."""
    warehouse = create_scratch_warehouse(spark, data_dir, ROSTERS, MEMBERS)
    initial_snapshot = warehouse.snapshot()
    member_jobs.build_members(warehouse, RUN_TIME)
    return warehouse.snapshot().written_since(initial_snapshot, MEMBERS)


BUILD_MEMBERS_SQL = f"WITH {sql.added_member_ctes()} SELECT * FROM added"


def build_members_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new members table, deduplicating people within each team rather than globally."""
    warehouse = create_scratch_warehouse(spark, data_dir, ROSTERS)
    inserted = member_jobs.build_members(warehouse, RUN_TIME, per_team=True)
    return inserted.select(*_PER_TEAM, "record_hash", "listings")


BUILD_MEMBERS_PER_TEAM_SQL = f"""
WITH {sql.listing_ctes()}
SELECT {", ".join(_PER_TEAM)},
    {sql.strict_hash("team_id", *_CONTACTS, "member_name")} AS record_hash,
    count(*) OVER same AS listings
FROM listings
WINDOW same AS (PARTITION BY team_id, member_name, email_normalized, phone_normalized)
QUALIFY row_number() OVER (same ORDER BY {sql.LISTING_ORDER}) = 1"""


def rehash_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate members to order-independent fingerprints, and return those updated or dropped."""
    return member_jobs.rehash_members(
        create_scratch_warehouse(spark, data_dir, MEMBERS)
    )


REHASH_MEMBERS_SQL = """
SELECT id AS member_id, record_hash AS old_hash, new_hash,
    first(id) OVER (PARTITION BY new_hash ORDER BY created_at NULLS LAST, id) AS keeper_id
FROM (
    SELECT *, md5(array_to_string(list_concat(list_sort(list_distinct(email_normalized)),
        list_sort(list_distinct(phone_normalized)), [coalesce(member_name, '')]), '')) AS new_hash
    FROM members)
QUALIFY old_hash IS DISTINCT FROM new_hash OR id <> keeper_id"""


def roster_intake_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each roster's elements by outcome: missing name, already stored, added or duplicate."""
    return intake_reports.intake_funnel(
        read_table(spark, data_dir, ROSTERS), read_table(spark, data_dir, MEMBERS)
    )


ROSTER_INTAKE_FUNNEL_SQL = f"""
WITH {sql.added_member_ctes()}
SELECT research_uuid,
    CASE WHEN team_members IS NULL THEN 'missing' WHEN kind IS NULL THEN 'invalid'
        WHEN kind IN ('ARRAY', 'OBJECT') THEN lower(kind) ELSE 'scalar' END AS shape,
    elements::INT AS element_count, (elements - named)::INT AS nameless,
    known::INT AS stored_before,
    fresh::INT AS added, (named - known - fresh)::INT AS repeats
FROM (
    SELECT *, {sql.json_type("team_members")} AS kind,
        (SELECT count(*) FROM elements WHERE research_uuid = r.research_uuid) AS elements,
        (SELECT count(*) FROM listings WHERE research_uuid = r.research_uuid) AS named,
        (SELECT count(*) FROM listings l SEMI JOIN members USING (record_hash)
            WHERE l.research_uuid = r.research_uuid) AS known,
        (SELECT count(*) FROM added WHERE research_uuid = r.research_uuid) AS fresh
    FROM rosters r)"""


def fingerprint_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people dropped from a team because a member outside it has the same fingerprint."""
    return intake_reports.fingerprint_losses(
        read_table(spark, data_dir, ROSTERS), read_table(spark, data_dir, MEMBERS)
    )


FINGERPRINT_LOSSES_SQL = f"""
WITH {sql.added_member_ctes()},
holders AS (
    SELECT record_hash, team_id AS holder_team_id, true AS holder_is_stored FROM members
    UNION ALL SELECT record_hash, team_id, false FROM added)
SELECT record_hash, team_id, min(member_name) AS member_name, holder_team_id, holder_is_stored,
    count(*) AS listings
FROM listings JOIN holders USING (record_hash)
WHERE team_id IS NOT NULL AND team_id IS DISTINCT FROM holder_team_id GROUP BY ALL"""


def repair_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each roster's actual website host with the domain that stage 1 stores."""
    return intake_reports.repair_domains(read_table(spark, data_dir, ROSTERS))


REPAIR_DOMAINS_SQL = f"""
SELECT research_uuid, lower(string_split(website, '/')[1]) AS domain, {sql.extract_host("website")} AS host,
    domain IS DISTINCT FROM host AS differs
FROM rosters"""


def roster_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people who joined or left between consecutive scrapes of each team page."""
    return history.roster_turnover(read_table(spark, data_dir, ROSTERS))


ROSTER_TURNOVER_SQL = f"""
WITH {sql.listing_ctes()},
seen AS (SELECT DISTINCT research_uuid AS visit, lower(member_name) AS person FROM listings),
visits AS (
    SELECT research_uuid, team_id, ingested_at, lag(research_uuid) OVER (
        PARTITION BY team_id, team_page_url ORDER BY ingested_at, research_uuid) AS previous
    FROM rosters SEMI JOIN listings USING (research_uuid)
    WHERE team_id IS NOT NULL AND team_page_url IS NOT NULL)
SELECT research_uuid, person, if(min(visit) = previous, 'left', 'joined') AS movement, team_id,
    previous AS previous_research_uuid, ingested_at
FROM (SELECT *, unnest([research_uuid, previous]) AS visit FROM visits WHERE previous IS NOT NULL)
JOIN seen USING (visit)
GROUP BY research_uuid, person, team_id, previous, ingested_at HAVING count(*) = 1"""


def designation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's job title history (SCD Type 2); golden keeps only the first title."""
    return history.designation_history(read_table(spark, data_dir, ROSTERS))


DESIGNATION_HISTORY_SQL = f"""
WITH {sql.listing_ctes()},
sightings AS (
    SELECT team_id, lower(member_name) AS person, ingested_at AS valid_from,
        first(lower(member_designation) ORDER BY research_uuid, source_position) AS designation
    FROM listings WHERE team_id IS NOT NULL AND member_designation IS NOT NULL GROUP BY ALL),
changes AS (
    FROM sightings QUALIFY designation
        IS DISTINCT FROM lag(designation) OVER (PARTITION BY team_id, person ORDER BY valid_from))
SELECT team_id, person, (row_number() OVER life)::INT AS version_no, designation, valid_from,
    lead(valid_from) OVER life AS valid_to
FROM changes WINDOW life AS (PARTITION BY team_id, person ORDER BY valid_from)"""


def approx_contact_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of people, emails and phones, per brokerage and overall."""
    return sketches.contact_reach(read_table(spark, data_dir, ROSTERS))


def approx_frequent_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely placeholders and hotlines: contacts with at least 0.1% of all occurrences."""
    return sketches.frequent_contacts(read_table(spark, data_dir, ROSTERS))


def approx_roster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly roster size percentiles, where a shift can indicate scraping problems."""
    return sketches.roster_sizes(read_table(spark, data_dir, ROSTERS))
