"""Lineage metadata that tracks the source members and agents of each golden record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.functions.json_text import json_entries, json_object
from rosterfold.schemas import AGENTS, GOLDEN_KEY, MEMBERS

LINEAGE_KEYS = ("source_tables", "member_ids", "agent_uuids")


def with_lineage(records: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return the records derived from `resolved`, with `LINEAGE_KEYS` set in their metadata.

    Other entries are preserved. Metadata that is not a JSON object is replaced.
    """
    agents_table_name = F.when(F.count("agent_uuid") > 0, AGENTS.name)
    sources = resolved.groupBy(*GOLDEN_KEY).agg(
        F.array_compact(F.array(agents_table_name, F.lit(MEMBERS.name))).alias(
            "source_tables"
        ),
        F.sort_array(F.collect_list("member_id")).alias("member_ids"),
        F.sort_array(F.collect_set("agent_uuid")).alias("agent_uuids"),
    )
    lineage = F.map_from_arrays(
        F.lit(list(LINEAGE_KEYS)), F.array(*map(F.to_json, LINEAGE_KEYS))
    )
    other_entries = F.map_filter(
        json_entries(F.col("source_metadata")), lambda key, _: ~key.isin(*LINEAGE_KEYS)
    )
    metadata = json_object(F.coalesce(F.map_concat(other_entries, lineage), lineage))
    return (
        records.join(sources, list(GOLDEN_KEY))
        .withColumn("source_metadata", metadata)
        .select(records.columns)
    )


def read_lineage(records: DataFrame) -> DataFrame:
    """Return each record's key and metadata, with the lineage arrays parsed into columns."""
    schema = ", ".join(f"{key} array<string>" for key in LINEAGE_KEYS)
    lineage_columns = F.inline(F.array(F.from_json("source_metadata", schema)))
    return records.select(*GOLDEN_KEY, lineage_columns, "source_metadata")
