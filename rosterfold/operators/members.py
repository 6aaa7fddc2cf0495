"""Stage 1: extract members from company rosters and deduplicate them by name and contacts.

A *listing* is one named person on one roster. A *member* is the earliest listing per fingerprint.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.functions.contacts import (
    blank_to_null,
    normalize_emails,
    normalize_phones,
)
from rosterfold.functions.identifiers import (
    fingerprint,
    strict_fingerprint,
    surrogate_id,
)
from rosterfold.functions.json_text import STRICT_JSON_OPTIONS, json_array, json_objects
from rosterfold.functions.websites import domain
from rosterfold.operators.joins import lookup
from rosterfold.operators.windows import first_per_key
from rosterfold.schemas import MEMBERS

# JSON keys read from each roster element.
PERSON_FIELDS = ("name", "email", "phone", "designation")
LISTING_ORDER = ("ingested_at", "research_uuid", "source_position")


def array_rosters(rosters: DataFrame) -> DataFrame:
    """Keep rosters whose `team_members` is a JSON array, as only these can produce listings."""
    return rosters.where(json_array(F.col("team_members")).isNotNull())


def explode_rosters(rosters: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode rosters into one row per array `element`, with a 1-based `source_position`.

    With `keep_empty`, a roster without elements produces one row in which both columns are null.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    elements = explode(json_objects(F.col("team_members"))).alias(
        "source_position", "element"
    )
    return (
        rosters.select("*", elements)
        .withColumn("source_position", F.col("source_position") + 1)
        .drop("team_members")
    )


def parse_person_fields(element: Column) -> Column:
    """Parse a roster element into a struct of `PERSON_FIELDS` strings; null for non-objects."""
    schema = ", ".join(f"{field} string" for field in PERSON_FIELDS)
    return F.from_json(
        F.when(element.startswith("{"), element), schema, STRICT_JSON_OPTIONS
    )


def extract_fields(elements: DataFrame) -> DataFrame:
    """Replace `element` with `raw_name`, `raw_email`, `raw_phone` and `raw_designation`."""
    person = parse_person_fields(F.col("element"))
    # Use a generator so that the JSON is not parsed again for each filter on its fields.
    fields = F.inline(F.array(person)).alias(
        *(f"raw_{field}" for field in PERSON_FIELDS)
    )
    return elements.select("*", fields).drop("element")


def clean_fields(people: DataFrame) -> DataFrame:
    """Add the trimmed name and job title and the normalized contact arrays."""
    return people.withColumns(
        {
            "member_name": blank_to_null(F.col("raw_name")),
            "member_designation": blank_to_null(F.col("raw_designation")),
            "email_normalized": normalize_emails(F.col("raw_email")),
            "phone_normalized": normalize_phones(F.col("raw_phone")),
        }
    )


def extract_roster_people(rosters: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return every roster element, named or not, with raw fields, clean fields and roster columns."""
    return clean_fields(extract_fields(explode_rosters(rosters, keep_empty)))


def filter_named_people(people: DataFrame) -> DataFrame:
    """Drop people without a name, even if they have contacts."""
    return people.where(F.col("member_name").isNotNull())


def with_fingerprint(people: DataFrame, per_team: bool = False) -> DataFrame:
    """Add `record_hash`. With `per_team`, the same person in two teams gets two hashes."""
    hash_inputs = [
        F.col(name) for name in ("email_normalized", "phone_normalized", "member_name")
    ]
    record_hash = (
        strict_fingerprint(F.col("team_id"), *hash_inputs)
        if per_team
        else fingerprint(*hash_inputs)
    )
    return people.withColumn("record_hash", record_hash)


def extract_listings(rosters: DataFrame, per_team: bool = False) -> DataFrame:
    """Extract, clean and fingerprint every named person on every roster, without a shuffle."""
    return with_fingerprint(
        filter_named_people(extract_roster_people(rosters)), per_team
    )


def deduplicate_listings(listings: DataFrame, run_time: datetime) -> DataFrame:
    """Return the earliest listing per fingerprint as a new member, with a `listings` count."""
    derived_columns = {
        "id": surrogate_id(F.col("record_hash")),
        "domain": domain(F.col("website")),
        "created_at": F.lit(run_time),
        "processed": F.lit(False),
    }
    source_columns = [
        name
        for name in MEMBERS.columns
        if name not in (*derived_columns, "record_hash")
    ]
    earliest = F.min_by(F.struct(*source_columns), F.struct(*LISTING_ORDER))
    return (
        listings.groupBy("record_hash")
        .agg(earliest.alias("earliest"), F.count("*").alias("listings"))
        .select("record_hash", "listings", "earliest.*")
        .withColumns(derived_columns)
        .select(*MEMBERS.columns, "listings")
    )


def is_pending() -> Column:
    """Return the predicate for members pending merge. A null `processed` does not count as false."""
    return F.expr("NOT processed AND team_id IS NOT NULL AND member_name IS NOT NULL")


def get_pending_members(members: DataFrame) -> DataFrame:
    """Return the members that the next merge will process."""
    return members.where(is_pending())


def mark_processed(members: DataFrame, processed_ids: DataFrame) -> DataFrame:
    """Set `processed` for members in `processed_ids`, whose `member_id` values must be distinct."""
    # Written as an OR so that a filter on unprocessed members is still pushed down to the scan.
    is_processed = F.expr("processed OR member_id IS NOT NULL")
    return (
        members.join(
            processed_ids.select("member_id"), F.expr("id = member_id"), "left"
        )
        .withColumn("processed", is_processed)
        .drop("member_id")
    )


def with_new_hash(members: DataFrame) -> DataFrame:
    """Add `new_hash`, a fingerprint that does not depend on the stored order of contacts."""
    emails, phones = (
        F.sort_array(F.array_distinct(name))
        for name in ("email_normalized", "phone_normalized")
    )
    return members.withColumn(
        "new_hash", fingerprint(emails, phones, F.col("member_name"))
    )


def deduplicate_by_new_hash(members: DataFrame) -> DataFrame:
    """Keep the oldest member per new hash and set its `record_hash` to that hash."""
    oldest_first = [F.asc_nulls_last("created_at"), "id"]
    deduplicated = first_per_key(with_new_hash(members), ["new_hash"], oldest_first)
    return deduplicated.withColumn("record_hash", F.col("new_hash")).drop("new_hash")


def get_rehash_changes(members: DataFrame, rehashed: DataFrame) -> DataFrame:
    """Return the members that rehashing updates or removes, each with the surviving member's id."""
    survivors = rehashed.selectExpr("record_hash AS new_hash", "id AS keeper_id")
    return (
        lookup(with_new_hash(members), survivors, ["new_hash"])
        .where("record_hash IS DISTINCT FROM new_hash OR id != keeper_id")
        .selectExpr(
            "id AS member_id", "record_hash AS old_hash", "new_hash", "keeper_id"
        )
    )
