"""Shared SQL expressions and CTEs for the DuckDB versions of the queries."""

from rosterfold.queries.trial import RECORD_COLUMNS, RUN_TIME
from rosterfold.schemas import Table

NOW = f"TIMESTAMPTZ '{RUN_TIME.isoformat()}'"
IS_PENDING = "NOT processed AND team_id IS NOT NULL AND member_name IS NOT NULL"
PENDING = f"(SELECT * FROM members WHERE {IS_PENDING})"
LISTING_ORDER = "ingested_at, research_uuid, source_position"
RECORD_SELECT_LIST = ", ".join(RECORD_COLUMNS)
SCORE = """CASE WHEN email_match THEN 100 WHEN phone_match THEN 90 WHEN name_match THEN 80
    WHEN fuzzy_match THEN 60 ELSE 0 END"""


def json_type(text: str) -> str:
    """Return SQL for the type of a JSON value, or null if it is not strictly valid JSON.

    The extra check is needed because DuckDB's parser accepts trailing commas and NaN.
    """
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN json_valid({text})
        AND NOT regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')
        THEN json_type({text}) END"""


def json_array_values(text: str) -> str:
    """Return SQL for a JSON array's elements as strings, or an empty list for non-arrays."""
    elements = f"json_extract_string({text}, '$[*]')"
    return f"CASE WHEN {json_type(text)} = 'ARRAY' THEN {elements} ELSE [] END"


def json_field(document: str, key: str, extract: str = "json_extract_string") -> str:
    """Return SQL that extracts a top-level JSON field, taking the last value of a duplicate key."""
    position = f"list_position(list_reverse(json_keys({document})), '{key}')"
    return f"list_reverse({extract}({document}, '$.*'))[{position}]"


def sorted_union(*lists: str) -> str:
    """Return SQL that merges, deduplicates and sorts lists, dropping nulls and blanks."""
    values = f"list_concat({', '.join(lists)}, [])"
    return (
        f"list_sort(list_distinct(list_filter({values}, lambda v: trim(v, ' ') <> '')))"
    )


def _split_contacts(field: str) -> str:
    return f"regexp_split_to_array({field}, '[[:space:]]*[,;/][[:space:]]*')"


def normalize_emails(field: str) -> str:
    """Return SQL that parses a free-text field into a list of normalized emails."""
    return sorted_union(
        f"[lower(trim(piece, ' ')) FOR piece IN {_split_contacts(field)}]"
    )


def normalize_phones(field: str) -> str:
    """Return SQL that parses a free-text field into a list of normalized phone numbers."""
    digits = "regexp_replace(split_part(lower(piece), 'x', 1), '[^0-9]', '', 'g')"
    return sorted_union(f"[{digits} FOR piece IN {_split_contacts(field)}]")


def trigrams(name: str) -> str:
    """Return SQL for the distinct trigrams of a name."""
    words = rf"regexp_extract_all(lower(coalesce({name}, '')), '[\p{{L}}\p{{Nd}}]+')"
    word_trigrams = (
        "[substr('  ' || word || ' ', i + 1, 3) FOR i IN range(length(word) + 1)]"
    )
    return f"list_distinct(flatten([{word_trigrams} FOR word IN {words}]))"


def trigram_overlap(left: str, right: str) -> str:
    """Return SQL for the intersection (`shared`) and union (`total`) sizes of two trigram lists."""
    return f"""len(list_intersect({left}, {right})) AS shared,
        len({left}) + len({right}) - shared AS total"""


def strict_hash(*parts: str) -> str:
    """Return SQL for the SHA-256 hash of the parts, JSON-encoded to preserve field boundaries."""
    fields = ", ".join(f"'{i}': {part}" for i, part in enumerate(parts))
    return f"sha256(json_merge_patch('{{}}', to_json({{{fields}}}))::VARCHAR)"


def surrogate_id(*natural_key: str) -> str:
    """Return SQL that derives a deterministic, UUID-formatted surrogate key from a natural key."""
    uuid_format_args = r"'^(.{8})(.{4})(.{3})(.{3})(.{12}).*', '\1-\2-8\3-8\4-\5'"
    return f"regexp_replace({strict_hash(*natural_key)}, {uuid_format_args})"


def extract_host(website: str) -> str:
    """Return SQL for a URL's hostname without `www.`, or null if the result contains no dot."""
    no_scheme = f"regexp_replace(lower(trim({website}, ' ')), '^[a-z]+://', '')"
    host = rf"regexp_replace(regexp_split_to_array({no_scheme}, '[/?#:]')[1], '^www\.', '')"
    return f"CASE WHEN contains({host}, '.') THEN {host} END"


def explode_contacts(relation: str, email_list: str, phone_list: str) -> str:
    """Return a subquery that explodes each row into its distinct non-null (`kind`, `contact`)."""
    return f"""(
        SELECT *, 'email' AS kind, unnest(list_distinct({email_list})) AS contact FROM {relation}
        UNION ALL SELECT *, 'phone', unnest(list_distinct({phone_list})) FROM {relation})"""


def parsed_agents(agents: str = "agents") -> str:
    """Return a subquery of agents with their name trigrams (`grams`) and parsed contact lists."""
    return f"""(SELECT agent_uuid, team_id, full_name, {trigrams("full_name")} AS grams,
        {json_array_values("email_clean")} AS emails, {json_array_values("phone_digits")} AS phones
        FROM {agents})"""


GOLDEN_CONTACTS = explode_contacts("golden", "emails", "phone_numbers")
MEMBER_CONTACTS = explode_contacts("members", "email_normalized", "phone_normalized")
AGENT_CONTACTS = explode_contacts(parsed_agents(), "emails", "phones")
REQUESTED_CONTACTS = f"""(
    SELECT DISTINCT request_id, kind,
        unnest(if(kind = 'email', {normalize_emails("term")}, {normalize_phones("term")})) AS contact
    FROM lookup_requests WHERE kind IN ('email', 'phone'))"""


def listing_ctes(rosters: str = "rosters") -> str:
    """Build the roster-parsing CTEs: `elements`, `fields`, `people` and `listings`."""
    raw_fields = (
        f"{json_field('element', k)} AS raw_{k}"
        for k in ("name", "email", "phone", "designation")
    )
    return f"""
elements AS (
    SELECT * EXCLUDE (items, team_members, analysis), unnest(items) AS element,
        generate_subscripts(items, 1)::INT AS source_position
    FROM (SELECT *, CASE WHEN {json_type("team_members")} = 'ARRAY'
        THEN json_extract(team_members, '$[*]') END AS items FROM {rosters})),
fields AS (SELECT *, {", ".join(raw_fields)} FROM elements),
people AS (
    SELECT *, nullif(trim(raw_name, ' '), '') AS member_name,
        nullif(trim(raw_designation, ' '), '') AS member_designation,
        {normalize_emails("raw_email")} AS email_normalized, {normalize_phones("raw_phone")} AS phone_normalized
    FROM fields),
listings AS (
    SELECT *, md5(array_to_string(email_normalized || phone_normalized || [member_name], ''))
        AS record_hash
    FROM people WHERE member_name IS NOT NULL)"""


def added_member_ctes(rosters: str = "rosters", stored: str | None = "members") -> str:
    """Build the listing CTEs plus `added`, the deduplicated new members that stage 1 appends."""
    return f"""{listing_ctes(rosters)},
added AS (
    SELECT {surrogate_id("record_hash")} AS id, research_uuid, team_id, website,
        lower(string_split(website, '/')[1]) AS domain, member_name, email_normalized,
        phone_normalized, member_designation, record_hash, source_position,
        {NOW} AS created_at, false AS processed
    FROM listings {f"ANTI JOIN {stored} USING (record_hash)" if stored else ""}
    QUALIFY row_number() OVER (PARTITION BY record_hash ORDER BY {LISTING_ORDER}) = 1)"""


def pair_cte(members: str = PENDING, agents: str = "agents", pairing: str = "") -> str:
    """Build the `pairs` CTE, which scores each member against every agent on the same team.

    If `pairing` names a table, score the member-agent pairs in that table instead.
    """
    agents_subquery = parsed_agents(agents)
    join_clause = (
        f"JOIN {pairing} p ON p.member_id = m.id JOIN {agents_subquery} a ON a.agent_uuid = p.agent_uuid"
        if pairing
        else f"JOIN {agents_subquery} a ON a.team_id = m.team_id"
    )
    return f"""
compared_pairs AS MATERIALIZED (
    SELECT m.id AS member_id, a.agent_uuid, m.team_id,
        len(list_intersect(m.grams, a.grams)) AS shared, len(m.grams) + len(a.grams) AS sizes,
        coalesce(list_has_any(m.email_normalized, a.emails), false) AS email_match,
        coalesce(list_has_any(m.phone_normalized, a.phones), false) AS phone_match,
        coalesce(lower(m.member_name) = lower(a.full_name), false) AS name_match
    FROM (SELECT *, {trigrams("member_name")} AS grams FROM {members}) m {join_clause}),
pairs AS (
    SELECT * EXCLUDE (sizes), sizes - shared AS total,
        total > 0 AND 5 * shared >= 4 * total AS fuzzy_match, {SCORE} AS score
    FROM compared_pairs)"""


def candidate_ctes(members: str = PENDING, agents: str = "agents") -> str:
    """Build `pairs` plus `candidates`: pairs that score above 0, ranked per member as `place`."""
    return f"""{pair_cte(members, agents)},
candidates AS (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY score DESC, agent_uuid) AS place
    FROM pairs WHERE score > 0)"""


def resolved_ctes(members: str = PENDING, agents: str = "agents") -> str:
    """Build the candidate CTEs plus `resolved`, the members merged with their best match, if any.

    `turn` is the member's rank within its golden key, and so the number of the run that consumes it.
    """
    return f"""{candidate_ctes(members, agents)},
resolved AS (
    SELECT *, confidence_score <= 60 AS needs_review, row_number() OVER (
        PARTITION BY full_name, source_team_id
        ORDER BY confidence_score DESC, record_hash NULLS LAST, member_id) AS turn
    FROM (
        SELECT m.id AS member_id, a.agent_uuid, coalesce(a.full_name, m.member_name) AS full_name,
            m.member_designation AS designation,
            {sorted_union("m.email_normalized", "a.emails")} AS emails,
            {sorted_union("m.phone_normalized", "a.phones")} AS phone_numbers,
            m.team_id AS source_team_id, coalesce(c.score, 0) AS confidence_score, m.record_hash
        FROM {members} m LEFT JOIN candidates c ON c.member_id = m.id AND c.place = 1
        LEFT JOIN {parsed_agents(agents)} a ON a.agent_uuid = c.agent_uuid))"""


WINNERS = "(SELECT * FROM resolved WHERE turn = 1)"
EMPTY_GOLDEN = "(SELECT * FROM golden WHERE false)"


def upsert_ctes(batch: str, golden: str = "golden") -> str:
    """Build `written`, the upserted records, and `after`, the golden table after the upsert.

    `batch` must have a `turn` column.
    """
    return f"""
written AS (
    SELECT coalesce(g.agent_id, {surrogate_id("b.full_name", "b.source_team_id")}) AS agent_id,
        b.full_name,
        if(g.agent_id IS NULL, b.designation, g.designation) AS designation,
        {sorted_union("b.emails", "g.emails")} AS emails,
        {sorted_union("b.phones", "g.phone_numbers")} AS phone_numbers, b.source_team_id,
        greatest(b.score, g.confidence_score) AS confidence_score,
        greatest(b.score, g.confidence_score) <= 60 AS needs_review,
        coalesce(g.source_metadata, '{{}}') AS source_metadata,
        coalesce(g.created_at, {NOW}) AS created_at, {NOW} AS last_updated
    FROM (
        SELECT full_name, source_team_id, first(designation ORDER BY turn) AS designation,
            flatten(list(emails)) AS emails, flatten(list(phone_numbers)) AS phones,
            max(confidence_score) AS score
        FROM {batch} GROUP BY ALL) b
    LEFT JOIN {golden} g USING (full_name, source_team_id)),
after AS (FROM written UNION ALL FROM {golden} ANTI JOIN written USING (agent_id))"""


# Connected components: label each node with the smallest node reachable from it.
# Requires `nodes(node)` and `links(node, other)`, with every edge listed in both directions.
COMPONENT_CTES = """
reachable(node, other) AS (
    SELECT node, node FROM nodes
    UNION SELECT r.node, l.other FROM reachable r JOIN links l ON l.node = r.other),
components AS (
    SELECT node, min(other) AS component, count(*) AS size FROM reachable GROUP BY node)"""


def csv_ctes(records: str, table: Table) -> str:
    """Build the CTEs that parse CSV records and validate them against a table's schema.

    `<table>_checked` holds every record with its rejection `reason`, if any. `<table>_loaded` holds
    the valid records, cast and deduplicated.
    """
    cell_regex = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
    uuid_regex = "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    time_regex = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?[+-](0\d|1[0-7])(:[0-5]\d)?"

    def any_field_matches(kind: str, predicate: str) -> str:
        return " OR ".join(
            f"({f.name} IS NOT NULL AND {predicate.replace('#', f.name)})"
            for f in table.fields
            if f.kind == kind
        )

    parsed_columns = (
        f"""if(starts_with(cells[{i}], '"'), replace(cells[{i}][2:-2], '""', '"'),
            nullif(cells[{i}], '')) AS {name}"""
        for i, name in enumerate(table.columns, 1)
    )
    casts = {"uuid": "lower({})", "timestamp": "{}::TIMESTAMPTZ"}
    typed_columns = (
        f"{casts.get(f.kind, '{}').format(f.name)} AS {f.name}" for f in table.fields
    )
    is_invalid_time = f"(NOT regexp_full_match(#, '{time_regex}') OR try_cast(# AS TIMESTAMPTZ) IS NULL)"
    return f"""
{table.name}_cells AS (
    SELECT *, {", ".join(parsed_columns)}
    FROM (SELECT DISTINCT *, regexp_extract_all(record_text || ',', '({cell_regex}),', 1) AS cells
        FROM {records} WHERE record_no <> 0)),
{table.name}_checked AS (
    SELECT *, coalesce(fault, CASE WHEN count(DISTINCT record_text) FILTER (fault IS NULL)
        OVER (PARTITION BY lower({table.primary_key})) > 1 THEN 'key_conflict' END) AS reason
    FROM (SELECT *, CASE
        WHEN len(cells) <> {len(table.fields)} OR array_to_string(cells, ',') <> record_text
            THEN 'malformed'
        WHEN {" OR ".join(f"{name} IS NULL" for name in table.required)} THEN 'missing_value'
        WHEN {any_field_matches("uuid", f"NOT regexp_full_match(#, '{uuid_regex}')")} THEN 'bad_uuid'
        WHEN {any_field_matches("json", f"{json_type('#')} IS NULL")} THEN 'bad_json'
        WHEN {any_field_matches("timestamp", is_invalid_time)} THEN 'bad_time' END AS fault
        FROM {table.name}_cells)),
{table.name}_loaded AS (
    SELECT DISTINCT {", ".join(typed_columns)} FROM {table.name}_checked WHERE reason IS NULL)"""
