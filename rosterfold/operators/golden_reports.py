"""Data quality reports for golden records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.functions.contacts import is_valid_contact
from rosterfold.operators.joins import lookup
from rosterfold.operators.lookups import CONTACT_KEY, explode_golden_contacts
from rosterfold.operators.matching import (
    explode_contacts,
    golden_as_people,
    members_as_people,
)
from rosterfold.rules import DEFAULT_SCORING, Rule, Scoring


def team_quality(golden: DataFrame, scoring: Scoring = DEFAULT_SCORING) -> DataFrame:
    """Count records per `team` by score, review status and missing contact details.

    Records with a null team are reported as `(none)` and the grand total as `(all)`.
    """
    score = F.col("confidence_score")
    score_buckets = {f"{rule.flag}es": scoring.of(rule) for rule in Rule} | {
        "unmatched": 0
    }
    team_label = F.expr(
        "IF(grouping(source_team_id) = 1, '(all)', coalesce(source_team_id, '(none)'))"
    )
    return (
        golden.rollup("source_team_id")
        .agg(
            team_label.alias("team"),
            F.count("*").alias("records"),
            *(
                F.count_if(score == value).alias(name)
                for name, value in score_buckets.items()
            ),
            F.count_if(~score.isin(*score_buckets.values())).alias("other_scores"),
            F.count_if("needs_review").alias("review_records"),
            F.count_if(F.size("emails") + F.size("phone_numbers") == 0).alias(
                "unreachable"
            ),
            F.avg(score).alias("mean_score"),
        )
        .drop("source_team_id")
    )


def find_invalid_contacts(golden: DataFrame) -> DataFrame:
    """Return the emails and phone numbers in golden records that fail validation."""
    return (
        explode_golden_contacts(golden)
        .where(~is_valid_contact(F.col("kind"), F.col("contact")))
        .select("agent_id", "kind", "contact", "source_team_id")
    )


def find_shared_contacts(golden: DataFrame) -> DataFrame:
    """Return contacts shared by several records (e.g. office inboxes), which cause false matches."""
    contacts = explode_golden_contacts(golden)
    # Few contacts are shared, so filter to those before running the expensive distinct counts.
    shared_contacts = (
        contacts.groupBy(*CONTACT_KEY)
        .agg(F.count("*").alias("records"))
        .where("records > 1")
    )
    return (
        lookup(contacts, shared_contacts, CONTACT_KEY)
        .groupBy("kind", "contact", "records")
        .agg(
            F.count_distinct("source_team_id").alias("teams"),
            F.count_distinct(F.lower("full_name")).alias("distinct_names"),
        )
    )


def find_lost_contacts(members: DataFrame, golden: DataFrame) -> DataFrame:
    """Return processed members with contacts that are missing from their team's golden records."""

    def collect_contacts(kind: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col("kind") == kind, F.col("contact")))
        )

    join_keys = [*CONTACT_KEY, "team_id"]
    golden_contacts = (
        explode_contacts(golden_as_people(golden)).select(*join_keys).distinct()
    )
    return (
        lookup(
            explode_contacts(members_as_people(members.where("processed"))),
            golden_contacts,
            join_keys,
            "left_anti",
        )
        .groupBy(F.col("person_id").alias("member_id"), "team_id")
        .agg(
            collect_contacts("email").alias("missing_emails"),
            collect_contacts("phone").alias("missing_phones"),
        )
    )
