"""Build outreach profiles: golden records enriched with agent master fields the merge omits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.functions.contacts import coalesce_to_empty_array
from rosterfold.functions.json_text import json_elements, json_entries, json_string
from rosterfold.operators.agents import with_contact_lists
from rosterfold.operators.joins import lookup, salted_join
from rosterfold.operators.lookups import CONTACT_KEY, explode_golden_contacts
from rosterfold.runtime.scratch import materialize
from rosterfold.schemas import AGENT_PROFILES, GOLDEN_KEY

_ARRAY_COLUMNS = ("agent_uuids", "crm_tags", "social_urls")


def build_agent_profiles(golden: DataFrame, agents: DataFrame) -> DataFrame:
    """Build one profile per golden record from the agents with exactly the same name and team.

    If any of those agents share an email or phone with the record, the rest are treated as
    different people and ignored. The brokerage and CRM stage are the latest non-null values across
    the agents, and their CRM tags and social links are unioned.
    """
    details = materialize(_select_agent_details(agents))
    contact_matches = salted_join(
        explode_golden_contacts(golden).select("agent_id", *GOLDEN_KEY, *CONTACT_KEY),
        explode_golden_contacts(details).select(
            "agent_uuid", *GOLDEN_KEY, *CONTACT_KEY
        ),
        [*GOLDEN_KEY, *CONTACT_KEY],
    )
    confirmed = lookup(
        contact_matches.select("agent_id", "agent_uuid").distinct(),
        details,
        ["agent_uuid"],
    )
    profiles = (
        lookup(
            golden,
            _aggregate_details(details, *GOLDEN_KEY).toDF(*GOLDEN_KEY, "named"),
            GOLDEN_KEY,
            "left",
        )
        .join(
            _aggregate_details(confirmed, "agent_id").toDF("agent_id", "confirmed"),
            "agent_id",
            "left",
        )
        .withColumn("profile", F.coalesce("confirmed", "named"))
        .select("*", "profile.*")
    )
    filled = profiles.withColumns(
        {name: coalesce_to_empty_array(F.col(name)) for name in _ARRAY_COLUMNS}
    )
    return filled.select(*AGENT_PROFILES.columns)


def _select_agent_details(agents: DataFrame) -> DataFrame:
    """Select each agent's profile fields, using the golden table's key and contact column names."""
    valid_agents = with_contact_lists(agents.dropna(subset=["full_name", "team_id"]))
    crm = F.col("crm")
    links = json_entries(F.col("social_links"))
    return valid_agents.withColumn("crm", json_entries(crm)).select(
        "agent_uuid",
        "full_name",
        F.col("team_id").alias("source_team_id"),
        "emails",
        F.col("phones").alias("phone_numbers"),
        "updated_at",
        "brokerage",
        json_string(crm["stage"]).alias("crm_stage"),
        F.arrays_zip(
            coalesce_to_empty_array(
                F.transform(json_elements(crm["tags"]), json_string)
            ).alias("tag"),
            coalesce_to_empty_array(
                F.transform(F.map_values(links), json_string)
            ).alias("url"),
        ).alias("listed"),
    )


def _aggregate_details(details: DataFrame, *keys: str) -> DataFrame:
    """Group agent details by `keys` and aggregate each group into a profile struct."""
    latest_first = F.expr(
        "struct(updated_at IS NULL, -unix_micros(updated_at), agent_uuid)"
    )

    def latest_non_null(name: str) -> Column:
        return F.min_by(name, F.when(F.col(name).isNotNull(), latest_first)).alias(name)

    array_aggs = (
        F.sort_array(F.collect_set(source_column)).alias(name)
        for name, source_column in zip(_ARRAY_COLUMNS, ("agent_uuid", "tag", "url"))
    )
    profile = F.struct(
        latest_non_null("brokerage"), latest_non_null("crm_stage"), *array_aggs
    )
    return details.select("*", F.inline_outer("listed")).groupBy(*keys).agg(profile)
