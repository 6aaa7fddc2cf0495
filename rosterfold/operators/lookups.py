"""Golden record lookups. Search requests arrive in bulk as tables and are resolved with joins."""

import json
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.functions.contacts import NORMALIZERS, tag_contacts
from rosterfold.functions.json_text import (
    json_contains,
    json_elements,
    json_entries,
    json_quote,
)
from rosterfold.functions.trigrams import name_key, trigram_similarity
from rosterfold.operators.joins import lookup, make_key_prefilter
from rosterfold.operators.overlaps import count_overlaps
from rosterfold.operators.similarity import find_similar_keys
from rosterfold.operators.windows import first_per_key, top_per_key
from rosterfold.runtime.scratch import materialize

CONTACT_KEY = ("contact", "kind")
SEARCH_THRESHOLD = Fraction(1, 2)

MetadataPredicate = Callable[[Column], Column]


def preview(golden: DataFrame, n: int) -> DataFrame:
    """Return the `n` records with the lowest ids, with the total row count as `golden_records`."""
    row_count = golden.agg(F.count("*")).scalar()
    return golden.withColumn("golden_records", row_count).orderBy("agent_id").limit(n)


def find_by_team(golden: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the records whose team matches the trimmed term of a `team` request, ignoring case."""
    teams = (
        requests.where("kind = 'team'")
        .select(F.lower(F.trim("term")).alias("team"))
        .distinct()
    )
    records = golden.withColumn("team", F.lower("source_team_id"))
    records = records.transform(make_key_prefilter(teams, ["team"]))
    return lookup(records, teams, ["team"], "left_semi").drop("team")


def find_by_confidence(golden: DataFrame, low: int, high: int) -> DataFrame:
    """Return the records with a confidence score between `low` and `high`, inclusive."""
    return golden.where(F.col("confidence_score").between(low, high))


def review_queue(golden: DataFrame) -> DataFrame:
    """Return the records flagged for review.

    Uses the stored flag rather than the score, since the flag may have been overridden manually.
    """
    return golden.where("needs_review")


def explode_golden_contacts(golden: DataFrame) -> DataFrame:
    """Explode each record into one row per distinct `kind` and `contact`."""
    contacts = tag_contacts(F.col("emails"), F.col("phone_numbers"))
    return golden.select("*", F.inline(contacts)).drop("emails", "phone_numbers")


def filter_contact_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct email and phone requests."""
    contact_requests = requests.where(F.col("kind").isin(*NORMALIZERS))
    return contact_requests.select("request_id", "kind", "term").distinct()


def explode_requested_contacts(requests: DataFrame) -> DataFrame:
    """Normalize each request's term and return one row per `request_id`, `kind` and `contact`."""
    kind, term = F.col("kind"), F.col("term")
    contacts = F.coalesce(
        *(
            F.when(kind == name, normalize(term))
            for name, normalize in NORMALIZERS.items()
        )
    )
    return requests.select("request_id", "kind", F.explode(contacts).alias("contact"))


def find_by_contact(golden: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the records matching each requested contact, with that contact's `request_count`.

    Terms are normalized like roster contacts, so one term may expand to several contacts.
    """
    requested_contacts = explode_requested_contacts(filter_contact_requests(requests))
    counts = requested_contacts.groupBy(*CONTACT_KEY).agg(
        F.count("*").alias("request_count")
    )
    return lookup(
        explode_golden_contacts(golden).transform(
            make_key_prefilter(counts, CONTACT_KEY)
        ),
        counts,
        CONTACT_KEY,
    )


def resolve_contact_requests(golden: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the hit count and best matching record for each row of `filter_contact_requests`.

    Placeholder values can be frequent in both requests and records, so this avoids a many-to-many
    join: the best record is selected per contact, and hits are counted by `count_overlaps`.
    """
    requested_contacts = explode_requested_contacts(requests)
    golden_contacts = explode_golden_contacts(golden).select(
        *CONTACT_KEY, "agent_id", "full_name", "confidence_score"
    )
    filtered_contacts = materialize(
        golden_contacts.transform(make_key_prefilter(requested_contacts, CONTACT_KEY))
    )
    confidence_order = [F.desc("confidence_score"), "agent_id"]
    candidates = lookup(
        requested_contacts,
        first_per_key(filtered_contacts, CONTACT_KEY, confidence_order),
        CONTACT_KEY,
    )
    best_matches = first_per_key(candidates, ["request_id"], confidence_order)
    hit_counts = count_overlaps(
        requested_contacts.selectExpr(
            "request_id AS left_id", *CONTACT_KEY, "1 AS rule"
        ),
        filtered_contacts.selectExpr("agent_id AS right_id", *CONTACT_KEY, "1 AS rule"),
        [*CONTACT_KEY, "rule"],
    )
    return (
        requests.join(
            hit_counts.withColumnRenamed("left_id", "request_id"), "request_id", "left"
        )
        .join(best_matches.drop("kind"), "request_id", "left")
        .selectExpr(
            "request_id",
            "kind",
            "coalesce(records, 0) AS hit_count",
            "agent_id",
            "full_name",
        )
    )


def has_key(key: str) -> MetadataPredicate:
    """Build a predicate that checks for a top-level `key`, even if its value is null."""
    return lambda entries: entries[key].isNotNull()


def has_value(key: str, text: str) -> MetadataPredicate:
    """Build a predicate that checks whether the top-level `key` equals the string `text`."""
    return lambda entries: entries[key] == json_quote(F.lit(text))


def has_element(key: str, text: str) -> MetadataPredicate:
    """Build a predicate that checks whether the top-level `key` is an array containing `text`."""
    return lambda entries: F.array_contains(
        json_elements(entries[key]), json_quote(F.lit(text))
    )


def find_by_metadata(
    golden: DataFrame, predicates: Mapping[str, MetadataPredicate]
) -> DataFrame:
    """Return one row per record and matching metadata predicate, with its name in `probe`.

    All predicates are evaluated in a single scan.
    """

    def evaluate_predicates(entries: Column) -> Column:
        return F.array(
            *(
                F.when(predicate(entries), name)
                for name, predicate in predicates.items()
            )
        )

    parsed_once = F.array(json_entries(F.col("source_metadata")))
    matched_names = F.array_compact(
        F.flatten(F.transform(parsed_once, evaluate_predicates))
    )
    return golden.withColumn("probe", F.explode(matched_names))


def find_by_metadata_pattern(
    golden: DataFrame, patterns: Mapping[str, str]
) -> DataFrame:
    """Return one row per record and JSON pattern in its metadata, with its name in `probe`."""
    metadata = F.col("source_metadata")
    hits = (
        F.when(json_contains(metadata, json.loads(patterns[name])), name)
        for name in patterns
    )
    return golden.withColumn("probe", F.explode(F.array_compact(F.array(*hits))))


def top_k_similar(
    probes: DataFrame,
    targets: DataFrame,
    target_id: str,
    k: int,
    threshold: Fraction,
    blocking_keys: Sequence[str] = (),
) -> DataFrame:
    """Join each probe to its `k` most similar targets, adding `similarity` and `rank`.

    Both inputs must contain `name_key` and the `blocking_keys`; ties go to the lowest `target_id`.
    Only the first `k` targets per name key can rank, and probes with the same key share their
    results, so common names do not multiply the work.
    """
    probe_key = ["name_key", *blocking_keys]
    target_key = ["right_key", *blocking_keys]
    keyed_targets = targets.withColumnRenamed("name_key", "right_key")
    top_targets = top_per_key(keyed_targets, target_key, [target_id], k, "rank").drop(
        "rank"
    )
    hits = (
        find_similar_keys(probes, targets, threshold, blocking_keys)
        .select(
            F.col("left_key").alias("name_key"),
            *target_key,
            trigram_similarity().alias("similarity")
        )
        .transform(lookup, top_targets, target_key)
        .drop("right_key")
    )
    top_hits = top_per_key(
        hits, probe_key, [F.desc("similarity"), target_id], k, "rank"
    )
    return lookup(probes, top_hits, probe_key)


def search_by_name(
    golden: DataFrame,
    requests: DataFrame,
    k: int = 5,
    threshold: Fraction = SEARCH_THRESHOLD,
) -> DataFrame:
    """Return the `k` most similar records, across teams, for each distinct `name` request term."""
    terms = (
        requests.where("kind = 'name' AND term IS NOT NULL").select("term").distinct()
    )
    hits = top_k_similar(
        terms.withColumn("name_key", name_key(F.col("term"))),
        golden.withColumn("name_key", name_key(F.col("full_name"))),
        "agent_id",
        k,
        threshold,
    )
    return hits.selectExpr(
        "term",
        "rank AS hit_rank",
        "agent_id",
        "full_name",
        "source_team_id",
        "similarity",
    )


def review_suggestions(
    golden: DataFrame,
    agents: DataFrame,
    k: int = 3,
    threshold: Fraction = SEARCH_THRESHOLD,
) -> DataFrame:
    """Suggest the `k` same-team agents with the most similar names for each record under review."""
    name_key_col = name_key(F.col("full_name")).alias("name_key")
    hits = top_k_similar(
        review_queue(golden).select(
            "agent_id", F.col("source_team_id").alias("team_id"), name_key_col
        ),
        agents.select("agent_uuid", "team_id", "full_name", name_key_col),
        "agent_uuid",
        k,
        threshold,
        ["team_id"],
    )
    return hits.selectExpr(
        "agent_id",
        "rank AS suggestion_rank",
        "agent_uuid",
        "full_name AS agent_name",
        "similarity",
    )
