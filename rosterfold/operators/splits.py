"""Split false merges: golden records that combine different people with the same name and team."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.operators.components import (
    connected_components,
    build_shared_value_edges,
)
from rosterfold.operators.joins import lookup, salted_join
from rosterfold.operators.lookups import CONTACT_KEY
from rosterfold.operators.matching import (
    agents_as_people,
    explode_contacts,
    golden_as_people,
)
from rosterfold.operators.windows import OrderedGroups
from rosterfold.runtime.scratch import materialize
from rosterfold.schemas import GOLDEN_KEY, SPLIT_GOLDEN


def split_records(golden: DataFrame, agents: DataFrame) -> DataFrame:
    """Split each golden record into one part per distinct person.

    An agent matches a record if it has the exact same name and team and shares a contact. Matching
    agents connected through their own contacts count as one person, identified by the lowest
    `agent_uuid`. If a record matches several people, each part gets that person's contacts from
    the record, part 0 gets any unmatched contacts, and all parts are flagged for review. All other
    records are returned unsplit as part 1.
    """
    golden_contacts = explode_contacts(
        golden_as_people(golden), "name"
    ).withColumnRenamed("person_id", "agent_id")
    contact_owners = materialize(_assign_contact_owners(golden_contacts, agents))
    people = contact_owners.select("agent_id", "agent_uuid").distinct()
    numbered = OrderedGroups.of(people, ["agent_id"], ["agent_uuid"]).with_position(
        "part_no"
    )
    parts = materialize(numbered.rows)
    false_merge_ids = parts.where("part_no = 2").select("agent_id")

    def collect_contacts(kind: str) -> Column:
        return F.sort_array(
            F.collect_set(F.when(F.col("kind") == kind, F.col("contact")))
        )

    split_df = (
        golden_contacts.join(false_merge_ids, "agent_id")
        .join(contact_owners, ["agent_id", *CONTACT_KEY], "left")
        .groupBy("agent_id", "agent_uuid", "name", "team_id")
        .agg(
            collect_contacts("email").alias("emails"),
            collect_contacts("phone").alias("phone_numbers"),
        )
        .withColumnsRenamed(dict(zip(("name", "team_id"), GOLDEN_KEY)))
        .join(parts, ["agent_id", "agent_uuid"], "left")
        .withColumns(
            {
                "part_no": F.expr("int(coalesce(part_no, 0))"),
                "needs_review": F.lit(True),
            }
        )
    )
    unsplit_df = (
        golden.join(false_merge_ids, "agent_id", "left_anti")
        .join(parts.where("part_no = 1"), "agent_id", "left")
        .withColumn("part_no", F.lit(1))
    )
    return unsplit_df.select(*SPLIT_GOLDEN.columns).unionByName(split_df)


def _assign_contact_owners(golden_contacts: DataFrame, agents: DataFrame) -> DataFrame:
    """Return each record's matched contacts with the `agent_uuid` of the person who owns them."""
    agent_contacts = explode_contacts(
        agents_as_people(agents), "name"
    ).withColumnRenamed("person_id", "agent_uuid")
    agent_contacts = materialize(agent_contacts.dropna())
    node = F.struct("agent_id", "agent_uuid").alias("node")
    joined = salted_join(
        golden_contacts, agent_contacts, ["name", "team_id", *CONTACT_KEY]
    )
    matches = materialize(joined.select(node, *CONTACT_KEY))
    nodes = matches.select("node").distinct().select("node", "node.*")
    node_contacts = lookup(nodes, agent_contacts, ["agent_uuid"]).select(
        "node", "agent_id", *CONTACT_KEY
    )
    components = connected_components(matches, build_shared_value_edges(node_contacts))
    return components.select("component.*", *CONTACT_KEY).distinct()
