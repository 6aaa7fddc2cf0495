"""Table definitions: columns, comments, defaults and constraints.

Parquet enforces none of these, so readers apply the schema and `operators.constraints` applies
the defaults and constraints before a job writes.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_SPARK_TYPES = {
    "text": StringType(),
    "uuid": StringType(),
    "json": StringType(),
    "texts": ArrayType(StringType()),
    "int": IntegerType(),
    "bigint": LongType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}

RUN_TIME = "<run time>"


@dataclass(frozen=True)
class Field:
    """A column definition. `default` (Spark SQL or `RUN_TIME`) applies if the input omits it."""

    name: str
    kind: str
    comment: str
    required: bool = False
    default: str | None = None

    @property
    def spark_type(self) -> DataType:
        return _SPARK_TYPES[self.kind]


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    `unique` maps constraint names to key columns, and `checks` maps them to SQL conditions.
    """

    name: str
    fields: tuple[Field, ...]
    primary_key: str | None = None
    unique: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.fields if f.required]

    @property
    def keys(self) -> dict[str, tuple[str, ...]]:
        """The primary key and the unique keys, by constraint name."""
        primary = {"primary_key": (self.primary_key,)} if self.primary_key else {}
        return {**primary, **self.unique}

    def only(self, *names: str) -> list[Field]:
        """Return the named fields, for reuse in a derived table."""
        return [self.fields[self.columns.index(name)] for name in names]

    @cached_property
    def schema(self) -> StructType:
        """The Spark schema. All columns are nullable so invalid rows can be read and reported."""
        return StructType(
            [
                StructField(f.name, f.spark_type, True, {"comment": f.comment})
                for f in self.fields
            ]
        )


ROSTERS = Table(
    "rosters",
    (
        Field(
            "research_uuid", "uuid", "One visit to a company's team page", required=True
        ),
        Field("team_id", "uuid", "Team the page belongs to"),
        Field("website", "text", "Company website as found"),
        Field("team_page_url", "text", "Page visited"),
        Field(
            "team_members",
            "json",
            "People on the page: name, email, phone, designation",
        ),
        Field("research_email", "text", "Office email"),
        Field("research_phone", "text", "Office phone"),
        Field("analysis", "text", "Free-text notes on the visit"),
        Field("sample_master_agent_uuid", "uuid", "One known agent of the team"),
        Field("master_brokerage_name", "text", "Brokerage of the team"),
        Field(
            "ingested_at",
            "timestamp",
            "Time of the visit",
            required=True,
            default=RUN_TIME,
        ),
    ),
    primary_key="research_uuid",
)

AGENTS = Table(
    "agents",
    (
        Field("agent_uuid", "uuid", "One known agent", required=True, default="uuid()"),
        Field("full_name", "text", "Name used for matching and in golden records"),
        Field("first_name", "text", "Given name"),
        Field("last_name", "text", "Family name"),
        Field("email", "json", "Emails as collected", default="'[]'"),
        Field("email_clean", "json", "Emails used for matching", default="'[]'"),
        Field("phone", "json", "Phones as collected", default="'[]'"),
        Field("phone_digits", "json", "Phones used for matching", default="'[]'"),
        Field("team_id", "uuid", "Team within which the agent is matched"),
        Field("social_links", "json", "Profile links by network", default="'{}'"),
        Field("facebook", "text", "Profile link"),
        Field("instagram", "text", "Handle"),
        Field("social_score", "text", "Free-text rating of the agent's reach"),
        Field("brokerage", "text", "Brokerage name"),
        Field("crm", "json", "Attributes from the customer system", default="'{}'"),
        Field("updated_at", "timestamp", "Time of this version", default=RUN_TIME),
    ),
    primary_key="agent_uuid",
)

MEMBERS = Table(
    "members",
    (
        Field(
            "id",
            "uuid",
            "One form in which a person was seen",
            required=True,
            default="uuid()",
        ),
        Field("research_uuid", "uuid", "Roster that first listed this form"),
        Field("team_id", "uuid", "Team of that roster"),
        Field("website", "text", "Website of that roster"),
        Field("domain", "text", "Website up to its first slash, lower case"),
        Field("member_name", "text", "Trimmed name"),
        Field("email_normalized", "texts", "Lower-case emails"),
        Field("phone_normalized", "texts", "Phone digits without extensions"),
        Field("member_designation", "text", "Trimmed job title"),
        Field("record_hash", "text", "Fingerprint of emails, phones and name"),
        Field("source_position", "int", "Place in the roster's list, from 1"),
        Field(
            "created_at",
            "timestamp",
            "Time of the run that stored it",
            default=RUN_TIME,
        ),
        Field(
            "processed", "boolean", "Whether a merge has consumed it", default="false"
        ),
    ),
    primary_key="id",
    unique={"fingerprint": ("record_hash",)},
)

GOLDEN_KEY = ("full_name", "source_team_id")

GOLDEN = Table(
    "golden",
    (
        Field(
            "agent_id",
            "uuid",
            "One person in one team",
            required=True,
            default="uuid()",
        ),
        Field(
            "full_name",
            "text",
            "The matched agent's name, else the member's",
            required=True,
        ),
        Field("designation", "text", "Job title when the record was created"),
        Field("emails", "texts", "Every email seen", required=True, default="array()"),
        Field(
            "phone_numbers",
            "texts",
            "Every phone seen",
            required=True,
            default="array()",
        ),
        Field("source_team_id", "uuid", "The person's team"),
        Field(
            "confidence_score",
            "int",
            "Best match score so far, 0 to 100",
            required=True,
        ),
        Field(
            "needs_review",
            "boolean",
            "Awaits manual review",
            required=True,
            default="false",
        ),
        Field(
            "source_metadata",
            "json",
            "Origin and lineage",
            required=True,
            default="'{}'",
        ),
        Field(
            "created_at",
            "timestamp",
            "Time of the insert",
            required=True,
            default=RUN_TIME,
        ),
        Field(
            "last_updated",
            "timestamp",
            "Time of last write",
            required=True,
            default=RUN_TIME,
        ),
    ),
    primary_key="agent_id",
    unique={"name_team": GOLDEN_KEY},
    checks={"score_range": "confidence_score BETWEEN 0 AND 100"},
)

MERGE_RUNS = Table(
    "merge_runs",
    (
        Field("id", "bigint", "One merge run, numbered from 1", required=True),
        Field(
            "started_at",
            "timestamp",
            "Start, by the clock",
            required=True,
            default=RUN_TIME,
        ),
        Field("finished_at", "timestamp", "End, by the clock"),
        Field("total_processed", "bigint", "Members consumed by a completed run"),
        Field("status", "text", "running, completed or failed", required=True),
        Field("error_message", "text", "Why a failed run stopped"),
    ),
    primary_key="id",
)

CORE_TABLES = (ROSTERS, AGENTS, MEMBERS, GOLDEN, MERGE_RUNS)

# Input tables from upstream systems.

_CSV_RECORD_FIELDS = (
    Field("file_name", "text", "Delivered file", required=True),
    Field("record_no", "int", "Place in the file; 0 is the header", required=True),
    Field(
        "record_text", "text", "The record without its final line break", required=True
    ),
)
ROSTER_CSV = Table("roster_csv", _CSV_RECORD_FIELDS)
AGENT_CSV = Table("agent_csv", _CSV_RECORD_FIELDS)

GOLDEN_IMPORTS = Table(
    "golden_imports",
    (
        Field(
            "import_id",
            "bigint",
            "One record offered to golden, unchecked",
            required=True,
        ),
        *(replace(f, required=False, default=None) for f in GOLDEN.fields),
    ),
    primary_key="import_id",
)

GOLDEN_EDITS = Table(
    "golden_edits",
    (
        Field(
            "edit_id",
            "bigint",
            "One manual change; may be delivered twice",
            required=True,
        ),
        Field("agent_id", "uuid", "Golden record to change"),
        Field("designation", "text", "New job title, null for no change"),
        Field("needs_review", "boolean", "New review flag, null for no change"),
        Field("reviewer", "text", "Author of the change"),
        Field("edited_at", "timestamp", "Time of the change", required=True),
    ),
)

LOOKUP_REQUESTS = Table(
    "lookup_requests",
    (
        Field(
            "request_id", "bigint", "One search; may be delivered twice", required=True
        ),
        Field("kind", "text", "email, phone, name or team"),
        Field("term", "text", "Search text as typed"),
        Field("requested_at", "timestamp", "Time of the search", required=True),
    ),
)

MATCH_LABELS = Table(
    "match_labels",
    (
        Field(
            "label_id",
            "bigint",
            "One manual label; may be delivered twice",
            required=True,
        ),
        Field("member_id", "uuid", "Member of the labelled pair"),
        Field("agent_uuid", "uuid", "Agent of the labelled pair"),
        Field("same_person", "boolean", "The label, null if undecided"),
        Field("reviewer", "text", "Author of the label"),
        Field("labelled_at", "timestamp", "Time of the label", required=True),
    ),
)

TITLE_LABELS = Table(
    "title_labels",
    (
        Field(
            "label_id",
            "bigint",
            "One manual label; may be delivered twice",
            required=True,
        ),
        Field("designation", "text", "Job title as some member has it"),
        Field("role", "text", "The standard role that it means, null if undecided"),
        Field("reviewer", "text", "Author of the label"),
        Field("labelled_at", "timestamp", "Time of the label", required=True),
    ),
)

# Auxiliary and derived tables that the jobs maintain alongside the core tables.

CONSUMED_MEMBERS = Table(
    "consumed_members",
    (Field("member_id", "uuid", "A member that a merge has consumed", required=True),),
    primary_key="member_id",
)

_REJECTION_FIELDS = (
    Field("reason", "text", "First rule that the record breaks", required=True),
    Field(
        "rejected_at", "timestamp", "Time of the run", required=True, default=RUN_TIME
    ),
)
REJECTED_RECORDS = Table(
    "rejected_records",
    (
        Field("target_table", "text", "Table being loaded", required=True),
        *_CSV_RECORD_FIELDS,
        Field(
            "line_no",
            "bigint",
            "First line of a record that was read from a file, from 1",
        ),
        *_REJECTION_FIELDS,
    ),
)
REJECTED_IMPORTS = Table(
    "rejected_imports", (*GOLDEN_IMPORTS.fields, *_REJECTION_FIELDS)
)

CONSOLIDATED_GOLDEN = Table(
    "consolidated_golden",
    (
        *GOLDEN.fields,
        Field("merged_ids", "texts", "Golden records folded in", required=True),
    ),
    primary_key="agent_id",
)

SPLIT_GOLDEN = Table(
    "split_golden",
    (
        Field(
            "agent_id",
            "uuid",
            "The golden record that the part comes from",
            required=True,
        ),
        Field(
            "part_no",
            "int",
            "Its persons count from 1; 0 has what none claims",
            required=True,
        ),
        Field("agent_uuid", "uuid", "The person's lowest agent"),
        *GOLDEN.only(
            "full_name", "source_team_id", "emails", "phone_numbers", "needs_review"
        ),
    ),
    unique={"part": ("agent_id", "part_no")},
)

AGENT_PROFILES = Table(
    "agent_profiles",
    (
        *GOLDEN.only(
            "agent_id", "full_name", "source_team_id", "emails", "phone_numbers"
        ),
        Field("agent_uuids", "texts", "The agents behind the record", required=True),
        Field("brokerage", "text", "Their latest brokerage"),
        Field("crm_stage", "text", "Their latest stage in the customer system"),
        Field(
            "crm_tags", "texts", "All their tags in the customer system", required=True
        ),
        Field("social_urls", "texts", "All their profile links", required=True),
    ),
    primary_key="agent_id",
)

GOLDEN_ROLES = Table(
    "golden_roles",
    (
        *GOLDEN.only("agent_id", "designation"),
        Field("role", "text", "The standard role of the job title"),
        Field("basis", "text", "none, labelled or inferred", required=True),
    ),
    primary_key="agent_id",
)

DAILY_INTAKE = Table(
    "daily_intake",
    (
        Field("ingest_date", "date", "UTC date of the visits", required=True),
        Field("roster_count", "bigint", "Rosters of that date"),
        Field("array_rosters", "bigint", "Rosters whose people are a JSON array"),
        Field("teamless_rosters", "bigint", "Rosters without a team"),
        Field("listings", "bigint", "Named people listed, repeats included"),
        Field(
            "contactless_listings", "bigint", "Listings with neither email nor phone"
        ),
    ),
    primary_key="ingest_date",
)

LOOKUP_ANSWERS = Table(
    "lookup_answers",
    (
        Field("request_id", "bigint", "The answered request", required=True),
        Field("kind", "text", "email or phone"),
        Field("hit_count", "bigint", "Golden records holding a requested contact"),
        Field("agent_id", "uuid", "Most confident of those records"),
        Field("full_name", "text", "Its name"),
    ),
    primary_key="request_id",
)

WAREHOUSE_TABLES = (
    *CORE_TABLES,
    CONSUMED_MEMBERS,
    REJECTED_RECORDS,
    REJECTED_IMPORTS,
    CONSOLIDATED_GOLDEN,
    SPLIT_GOLDEN,
    AGENT_PROFILES,
    GOLDEN_ROLES,
    DAILY_INTAKE,
    LOOKUP_ANSWERS,
)
