"""Queries for each step of the two pipeline stages, in order, for debugging a record's lineage.

None of them writes to a table. Most expose an intermediate result of the code that the jobs run.
The jobs never compute the array rosters, blocks, per-rule pairs or consumed members explicitly, so
those queries derive them from the same parsers, keys and top-ranked members.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterfold.functions.contacts import merge_contacts
from rosterfold.functions.trigrams import trigram_similarity
from rosterfold.functions.websites import domain
from rosterfold.operators import (
    agents,
    backlog,
    golden,
    joins,
    match_reports,
    matching,
    members,
)
from rosterfold.queries import shared_sql as sql
from rosterfold.queries.trial import RUN_TIME, read_backlog, resolve_backlog
from rosterfold.rules import DEFAULT_SCORING, Rule
from rosterfold.runtime.scratch import materialize
from rosterfold.schemas import AGENTS, GOLDEN, MATCH_LABELS, MEMBERS, ROSTERS
from rosterfold.sources.warehouse import read_table

_LISTED = f"WITH {sql.listing_ctes()}"
_FIRST_LISTED = f"WITH {sql.added_member_ctes(stored=None)}"
_RESOLVED = f"WITH {sql.resolved_ctes()}"


def _read_roster_people(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    people_df = members.extract_roster_people(read_table(spark, data_dir, ROSTERS))
    return people_df.select("research_uuid", "source_position", *columns)


def _read_first_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    listings_df = members.extract_listings(read_table(spark, data_dir, ROSTERS))
    return members.deduplicate_listings(listings_df, RUN_TIME).drop("listings")


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the members table with its declared schema and column comments."""
    return read_table(spark, data_dir, MEMBERS)


SCAN_TABLE_SQL = "SELECT * FROM members"


def filter_array_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rosters whose `team_members` is a JSON array."""
    return members.array_rosters(read_table(spark, data_dir, ROSTERS))


FILTER_ARRAY_ROSTERS_SQL = (
    f"SELECT * FROM rosters WHERE {sql.json_type('team_members')} = 'ARRAY'"
)


def explode_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per roster element, flagging whether it is a parseable JSON object."""
    return members.explode_rosters(read_table(spark, data_dir, ROSTERS)).selectExpr(
        "research_uuid",
        "source_position",
        "startswith(element, '{') IS TRUE AS is_object",
    )


EXPLODE_ROSTER_SQL = f"""{_LISTED}
SELECT research_uuid, source_position, (json_type(element) = 'OBJECT') IS TRUE AS is_object
FROM elements"""


def extract_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster's website and the domain assigned to its members."""
    rosters_df = read_table(spark, data_dir, ROSTERS)
    return rosters_df.select(
        "research_uuid", "website", domain(F.col("website")).alias("domain")
    )


EXTRACT_DOMAIN_SQL = """
SELECT research_uuid, website, lower(string_split(website, '/')[1]) AS domain FROM rosters"""


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each element's name and job title, before and after trimming and nulling blanks."""
    columns = ("raw_name", "member_name", "raw_designation", "member_designation")
    return _read_roster_people(spark, data_dir, *columns)


BLANK_TO_NULL_SQL = f"""{_LISTED}
SELECT research_uuid, source_position, raw_name, member_name, raw_designation, member_designation
FROM people"""


def normalize_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each element's raw email field and its normalized email list."""
    return _read_roster_people(spark, data_dir, "raw_email", "email_normalized")


NORMALIZE_EMAILS_SQL = f"""{_LISTED}
SELECT research_uuid, source_position, raw_email, email_normalized FROM people"""


def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each element's raw phone field and its normalized phone list."""
    return _read_roster_people(spark, data_dir, "raw_phone", "phone_normalized")


NORMALIZE_PHONES_SQL = f"""{_LISTED}
SELECT research_uuid, source_position, raw_phone, phone_normalized FROM people"""


def filter_named_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elements that have a name and therefore count as listings."""
    return members.filter_named_people(
        _read_roster_people(spark, data_dir, "member_name")
    )


FILTER_NAMED_MEMBERS_SQL = f"""{_LISTED}
SELECT research_uuid, source_position, member_name FROM listings"""


def fingerprint_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's stored hash and one recomputed from its name and contacts as ordered."""
    members_df = read_table(spark, data_dir, MEMBERS).withColumnRenamed(
        "record_hash", "stored_hash"
    )
    return members.with_fingerprint(members_df).select(
        "id", "stored_hash", "record_hash"
    )


FINGERPRINT_MEMBERS_SQL = """
SELECT id, record_hash AS stored_hash, md5(array_to_string(
    list_concat(email_normalized, phone_normalized, [coalesce(member_name, '')]), ''))
    AS record_hash
FROM members"""


def first_per_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings by record hash, keeping the earliest."""
    return _read_first_listings(spark, data_dir).drop("id", "created_at", "processed")


FIRST_PER_HASH_SQL = (
    f"{_FIRST_LISTED} SELECT * EXCLUDE (id, created_at, processed) FROM added"
)


def assign_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate member ID that each record hash is assigned if it is new."""
    return _read_first_listings(spark, data_dir).select("record_hash", "id")


ASSIGN_SURROGATE_IDS_SQL = f"{_FIRST_LISTED} SELECT record_hash, id FROM added"


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full members table after appending the listings with a new record hash."""
    members_df = read_table(spark, data_dir, MEMBERS)
    batch_df = materialize(_read_first_listings(spark, data_dir))
    return members_df.unionByName(joins.anti_join(batch_df, members_df, "record_hash"))


INSERT_IF_ABSENT_SQL = (
    f"WITH {sql.added_member_ctes()} FROM members UNION ALL FROM added"
)


def filter_pending_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unprocessed members that are eligible for the next merge."""
    return members.get_pending_members(read_table(spark, data_dir, MEMBERS))


FILTER_PENDING_MEMBERS_SQL = f"SELECT * FROM members WHERE {sql.IS_PENDING}"


def filter_teamed_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agents that have a team and are therefore eligible for matching."""
    return agents.filter_agents_with_team(read_table(spark, data_dir, AGENTS))


FILTER_TEAMED_AGENTS_SQL = "SELECT * FROM agents WHERE team_id IS NOT NULL"


def parse_agent_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's emails and phones, parsed into the arrays used for matching."""
    parsed_df = agents.with_contact_lists(read_table(spark, data_dir, AGENTS))
    return parsed_df.select("agent_uuid", "emails", "phones")


PARSE_AGENT_CONTACTS_SQL = (
    f"SELECT agent_uuid, emails, phones FROM {sql.parsed_agents()}"
)


def block_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members and agents per shared blocking key: a team plus an email, phone or name."""
    return match_reports.key_blocks(*read_backlog(spark, data_dir))


BLOCK_CANDIDATES_SQL = f"""
WITH sought AS (
    SELECT team_id, kind, contact FROM {sql.MEMBER_CONTACTS} WHERE {sql.IS_PENDING}
    UNION ALL SELECT team_id, 'name', lower(member_name) FROM {sql.PENDING}),
held AS (
    SELECT team_id, kind, contact FROM {sql.AGENT_CONTACTS}
    UNION ALL SELECT team_id, 'name', lower(full_name) FROM agents)
SELECT team_id, kind || '_match' AS rule_name, contact AS value, members, agents
FROM (SELECT *, count(*) AS members FROM sought GROUP BY ALL)
JOIN (SELECT *, count(*) AS agents FROM held GROUP BY ALL) USING (team_id, kind, contact)"""


def _rule_pairs_sql(rule: Rule) -> str:
    pairs_sql = f"SELECT member_id, agent_uuid, team_id FROM pairs WHERE {rule.flag}"
    return f"WITH {sql.pair_cte()} {pairs_sql}"


def match_email_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pending members to agents on the same team by shared email."""
    return match_reports.exact_rule_pairs(*read_backlog(spark, data_dir), Rule.EMAIL)


MATCH_EMAIL_OVERLAP_SQL = _rule_pairs_sql(Rule.EMAIL)


def match_phone_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pending members to agents on the same team by shared phone number."""
    return match_reports.exact_rule_pairs(*read_backlog(spark, data_dir), Rule.PHONE)


MATCH_PHONE_OVERLAP_SQL = _rule_pairs_sql(Rule.PHONE)


def match_name_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pending members to agents on the same team by exact name, ignoring case."""
    return match_reports.exact_rule_pairs(*read_backlog(spark, data_dir), Rule.NAME)


MATCH_NAME_EXACT_SQL = _rule_pairs_sql(Rule.NAME)


def match_name_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pending members to agents on the same team whose names meet the fuzzy threshold."""
    threshold = DEFAULT_SCORING.fuzzy_threshold
    pairs_df = match_reports.similar_name_pairs(
        *read_backlog(spark, data_dir), threshold
    )
    return pairs_df.select("member_id", "agent_uuid", "similarity")


MATCH_NAME_FUZZY_SQL = f"""
WITH {sql.pair_cte()}
SELECT member_id, agent_uuid, shared / total AS similarity FROM pairs WHERE fuzzy_match"""


def name_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trigram counts and similarity for every labelled pair, with no threshold applied."""
    pairs_df = (
        read_table(spark, data_dir, MATCH_LABELS)
        .select("member_id", "agent_uuid")
        .distinct()
    )
    compared_df = matching.compare_pairs(
        pairs_df,
        read_table(spark, data_dir, MEMBERS),
        read_table(spark, data_dir, AGENTS),
    )
    return compared_df.select(
        *pairs_df.columns,
        "shared_trigrams",
        "total_trigrams",
        trigram_similarity().alias("similarity"),
    )


NAME_SIMILARITY_SQL = f"""
WITH {sql.pair_cte("members", pairing="match_labels")}
SELECT DISTINCT member_id, agent_uuid, shared::INT AS shared_trigrams, total::INT AS total_trigrams,
    shared / greatest(total, 1) AS similarity
FROM pairs"""


def best_match_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-scoring agent for each pending member that has a match."""
    pending_df, agents_df = read_backlog(spark, data_dir)
    best_df = matching.find_best_matches(
        matching.members_as_people(pending_df), matching.AgentIndex.of(agents_df)
    )
    return best_df.withColumnRenamed("person_id", "member_id")


BEST_MATCH_PER_MEMBER_SQL = f"""
WITH {sql.candidate_ctes()} SELECT member_id, agent_uuid, score FROM candidates WHERE place = 1"""


def unmatched_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending members that match no agent under any rule."""
    pending_df, agents_df = read_backlog(spark, data_dir)
    best_df = matching.find_best_matches(
        matching.members_as_people(pending_df), matching.AgentIndex.of(agents_df)
    )
    return matching.get_unmatched_members(pending_df, best_df)


UNMATCHED_MEMBERS_SQL = f"""
WITH {sql.candidate_ctes()} SELECT * FROM {sql.PENDING} ANTI JOIN candidates ON member_id = id"""


def survive_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply survivorship rules to matched members: use the agent's name and merge contacts."""
    return (
        resolve_backlog(spark, data_dir)
        .where("agent_uuid IS NOT NULL")
        .drop("record_hash")
    )


SURVIVE_MATCHED_SQL = f"""{_RESOLVED}
SELECT * EXCLUDE (record_hash, turn) FROM resolved WHERE confidence_score > 0"""


def survive_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched members with their own name and contacts, scored 0 and flagged for review."""
    return (
        resolve_backlog(spark, data_dir).where("agent_uuid IS NULL").drop("record_hash")
    )


SURVIVE_UNMATCHED_SQL = f"""{_RESOLVED}
SELECT * EXCLUDE (record_hash, turn) FROM resolved WHERE confidence_score = 0"""


def best_per_golden_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked resolved member per name and team, which the next run consumes."""
    return golden.pick_winners(resolve_backlog(spark, data_dir)).drop("record_hash")


BEST_PER_GOLDEN_KEY_SQL = (
    f"{_RESOLVED} SELECT * EXCLUDE (record_hash, turn) FROM {sql.WINNERS}"
)


def upsert_golden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the golden records inserted or updated by upserting the top-ranked members."""
    golden_df = read_table(spark, data_dir, GOLDEN)
    return golden.build_upsert_records(
        golden_df, best_per_golden_key(spark, data_dir), RUN_TIME
    )


_WRITTEN = (
    "SELECT *, agent_id NOT IN (SELECT agent_id FROM golden) AS is_new FROM written"
)
UPSERT_GOLDEN_SQL = f"{_RESOLVED}, {sql.upsert_ctes(sql.WINNERS)} {_WRITTEN}"


def accumulate_golden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upserted golden records after merging all pending members, regardless of rank."""
    golden_df = read_table(spark, data_dir, GOLDEN)
    return golden.build_upsert_records(
        golden_df,
        golden.aggregate_by_golden_key(resolve_backlog(spark, data_dir)),
        RUN_TIME,
    )


ACCUMULATE_GOLDEN_SQL = f"{_RESOLVED}, {sql.upsert_ctes('resolved')} {_WRITTEN}"


def merge_contact_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts of each matched member and its agent, along with their sorted unions."""
    pending_df, agents_df = read_backlog(spark, data_dir)
    people_df = matching.members_as_people(pending_df)
    index = matching.AgentIndex.of(agents_df)
    member_contacts_df = people_df.selectExpr(
        "person_id", "emails AS member_emails", "phones AS member_phones"
    )
    agent_contacts_df = index.people.selectExpr(
        "person_id AS agent_uuid", "emails AS agent_emails", "phones AS agent_phones"
    )
    matches_df = (
        matching.find_best_matches(people_df, index)
        .drop("score")
        .join(member_contacts_df, "person_id")
    )
    merged_columns = {
        kind: merge_contacts(F.col(f"member_{kind}"), F.col(f"agent_{kind}"))
        for kind in ("emails", "phones")
    }
    joined_df = joins.lookup(matches_df, agent_contacts_df, ["agent_uuid"])
    return joined_df.withColumnRenamed("person_id", "member_id").withColumns(
        merged_columns
    )


MERGE_CONTACT_ARRAYS_SQL = f"""
WITH {sql.candidate_ctes()}
SELECT agent_uuid, member_id, m.email_normalized AS member_emails,
    m.phone_normalized AS member_phones, a.emails AS agent_emails, a.phones AS agent_phones,
    {sql.sorted_union("m.email_normalized", "a.emails")} AS emails,
    {sql.sorted_union("m.phone_normalized", "a.phones")} AS phones
FROM candidates JOIN members m ON m.id = member_id JOIN {sql.parsed_agents()} a USING (agent_uuid)
WHERE place = 1"""


def flag_needs_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each golden record's stored review flag and the flag recomputed from its score."""
    flags_df = read_table(spark, data_dir, GOLDEN).select(
        "agent_id", "confidence_score", "needs_review"
    )
    return flags_df.withColumn(
        "by_score", DEFAULT_SCORING.needs_review(F.col("confidence_score"))
    )


FLAG_NEEDS_REVIEW_SQL = """
SELECT agent_id, confidence_score, needs_review, confidence_score <= 60 AS by_score FROM golden"""


def touch_last_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps of every golden record after one run.

    Upserted records get a new `last_updated` even if no other column changed.
    """
    golden_df = read_table(spark, data_dir, GOLDEN)
    updated_df = joins.upsert_rows(
        golden_df, materialize(upsert_golden(spark, data_dir)), "agent_id"
    )
    return updated_df.select("agent_id", "created_at", "last_updated")


TOUCH_LAST_UPDATED_SQL = f"""{_RESOLVED}, {sql.upsert_ctes(sql.WINNERS)}
SELECT agent_id, created_at, last_updated FROM after"""


def consumed_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the members table that the next run consumes."""
    members_df = read_table(spark, data_dir, MEMBERS)
    return backlog.get_consumed_members(
        members_df, best_per_golden_key(spark, data_dir)
    )


CONSUMED_MEMBERS_SQL = (
    f"{_RESOLVED} FROM members SEMI JOIN {sql.WINNERS} ON member_id = id"
)


def mark_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full members table after one run, with consumed members marked as processed."""
    members_df = read_table(spark, data_dir, MEMBERS)
    return members.mark_processed(members_df, best_per_golden_key(spark, data_dir))


MARK_PROCESSED_SQL = f"""{_RESOLVED}
SELECT members.* REPLACE (if(turn = 1, true, processed) AS processed)
FROM members LEFT JOIN resolved ON member_id = id"""


def count_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members that the next run consumes."""
    return best_per_golden_key(spark, data_dir).agg(F.count("*").alias("members"))


COUNT_PROCESSED_SQL = f"{_RESOLVED} SELECT count(*) AS members FROM {sql.WINNERS}"


def count_golden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in the golden table."""
    return read_table(spark, data_dir, GOLDEN).agg(F.count("*").alias("records"))


COUNT_GOLDEN_SQL = "SELECT count(*) AS records FROM golden"
