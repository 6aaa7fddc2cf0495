"""Tests for profiles, splits, opt-outs and metadata patterns, with plain Python references."""

import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from rosterfold.operators import lookups
from rosterfold.operators.opt_outs import PURGED_TABLES
from rosterfold.plans import golden, members, merge, purge
from rosterfold.queries import linking, serving
from rosterfold.schemas import (
    AGENT_PROFILES,
    AGENTS,
    CORE_TABLES,
    GOLDEN,
    LOOKUP_REQUESTS,
    MEMBERS,
    ROSTERS,
)
from rosterfold.sources.warehouse import Warehouse, read_table
from tests import plain
from tests.build import (
    make_agent,
    day,
    make_df,
    make_member,
    make_golden_record,
    seed_table,
)
from tests.compare import assert_same_rows, rows

CONTACT_COLUMNS = ("emails", "phone_numbers")
JSON_DOCUMENTS = [
    *(
        '{"a": [{"b": 1, "c": "x"}, {"b": 2}], "d": null}',
        '{"a": [{"b": 2, "c": "x"}]}',
        "{}",
    ),
    *(
        '{"a": []}',
        '{"a": [{}]}',
        '{"d": null}',
        '{"d": "null"}',
        '{"D": null}',
        '{"a": "[]"}',
    ),
    *(
        '{"a": [{"b": 1.0}, {"b": 20e-1}]}',
        '{"a": [{"b": "1"}]}',
        '{"a": [{"b": true}]}',
    ),
    *(
        '{"a": 1, "a": [[1, 2], 3]}',
        '{"a": [[2]]}',
        '{"a": [2]}',
        '{"a": 1}',
        '{"a": {"a": 1}}',
    ),
    *(
        r'"x\n"',
        r' "x\n" ',
        r'["x\n"]',
        "[]",
        "null",
        "true",
        "false",
        "0",
        "-0.0",
        "1.5",
    ),
    *(
        "9007199254740993",
        "9007199254740992",
        r'{"a": ["{\"b\": 1}"]}',
        '{"k\\"": {"": [null]}}',
    ),
]
# These documents are intentionally malformed.
INVALID_JSON_DOCUMENTS = ["", "{", "{} x", "1, 2", "[1,]", "{'a': 1}", "NaN"]


def contains(value, pattern) -> bool:
    if isinstance(pattern, dict):
        return isinstance(value, dict) and all(
            key in value and contains(value[key], subpattern)
            for key, subpattern in pattern.items()
        )
    if isinstance(pattern, list):
        return isinstance(value, list) and all(
            any(contains(element, subpattern) for element in value)
            for subpattern in pattern
        )
    return value == pattern and isinstance(value, bool) == isinstance(pattern, bool)


def test_metadata_containment_matches_python_for_all_document_pairs(spark):
    golden_rows = [
        make_golden_record(text, "Ann", source_metadata=text)
        for text in JSON_DOCUMENTS + INVALID_JSON_DOCUMENTS
    ]
    matches_df = lookups.find_by_metadata_pattern(
        make_df(spark, GOLDEN, golden_rows), {d: d for d in JSON_DOCUMENTS}
    )
    assert set(matches_df.select("agent_id", "probe").collect()) == {
        (text, pattern)
        for text in JSON_DOCUMENTS
        for pattern in JSON_DOCUMENTS
        if contains(json.loads(text), json.loads(pattern))
    }


def test_metadata_lookup_matches_python_on_sample_data(spark, data_dir):
    expected = [
        (name, row["agent_id"], row["full_name"], row["source_team_id"])
        for row in pq.read_table(f"{data_dir}/golden.parquet").to_pylist()
        for name, pattern in serving.METADATA_PATTERNS.items()
        if contains(
            plain.parse_json_or_none(row["source_metadata"], dict), json.loads(pattern)
        )
    ]
    assert len({match[0] for match in expected}) >= 4
    assert sorted(serving.lookup_nested_metadata(spark, data_dir).collect()) == sorted(
        expected
    )


def test_profiles_prefer_agents_with_shared_contact_and_latest_values(warehouse):
    def make_crm_json(stage, tags) -> str:
        return json.dumps({"stage": stage, "tags": tags, "more": {"stage": "nested"}})

    links = '{"x": "old", "x": "https://a.example", "y": 7, "z": {"w": "nested"}}'
    agent_rows = [
        make_agent(
            "a",
            "Ann",
            emails=["e"],
            brokerage="Undated",
            crm=make_crm_json("cold", ["b", 1, "a"]),
        ),
        make_agent(
            "c",
            "Ann",
            phones=["1"],
            updated_at=day(1),
            brokerage="Tied",
            crm=make_crm_json("won", "c"),
        ),
        make_agent(
            "b",
            "Ann",
            emails=["e"],
            updated_at=day(1),
            brokerage="Acme",
            social_links=links,
        ),
        make_agent(
            "d",
            "Ann",
            emails=["e"],
            updated_at=day(2),
            crm=make_crm_json(3, ["a", " A"]),
        ),
        make_agent("e", "Ann", phones=["e"], updated_at=day(3), brokerage="Namesake"),
        make_agent(
            "f",
            "Bob",
            brokerage="Beta",
            crm='{"stage": "lead"} x',
            social_links='["u"]',
        ),
        make_agent("g", "Bob", team="t2"),
        make_agent("h", "Cy", team=None),
    ]
    golden_rows = [
        make_golden_record("1", "Ann", emails=["e", None], phone_numbers=["1"]),
        make_golden_record("2", "Bob", emails=["z"]),
        make_golden_record("3", "Cy", team=None),
    ]
    seed_table(warehouse, AGENTS, agent_rows)
    seed_table(warehouse, GOLDEN, golden_rows)
    for _ in range(2):
        golden.build_profiles(warehouse)
    profiles = sorted(warehouse.read(AGENT_PROFILES).collect())
    assert profiles[0][:5] == ("1", "Ann", "t1", ["e", None], ["1"])
    assert [row[5:] for row in profiles] == [
        (list("abcd"), "Acme", "won", [" A", "a", "b"], ["https://a.example"]),
        (["f"], "Beta", None, [], []),
        ([], None, None, [], []),
    ]


def test_splits_overmerged_records_by_person_and_keeps_others_intact(warehouse):
    agent_rows = [
        make_agent("c", "Ann", emails=["c"], phones=["7"]),
        make_agent("d", "Ann", emails=["d"], phones=["7", "8", " "]),
        make_agent("e", "Ann", phones=["8", "1"]),
        make_agent("b", "Ann", emails=["b", "7"], phones=[" ", "9"]),
        make_agent("a", "Ann", phones=["9", "8"]),
        make_agent("f", "Ann", team="t2", emails=["free"]),
        make_agent("h", "Bob", emails=["x", "y"]),
        make_agent("g", "Bob", emails=["y"]),
        make_agent("i", "CY", emails=["z"]),
    ]
    golden_rows = [
        make_golden_record(
            "1",
            "Ann",
            emails=["free", "d", "c", "b", "d", None],
            phone_numbers=["1", " "],
        ),
        make_golden_record("2", "Bob", emails=["y", "x", ""]),
        make_golden_record("3", "Cy", emails=["z"]),
    ]
    seed_table(warehouse, AGENTS, agent_rows)
    seed_table(warehouse, GOLDEN, golden_rows)
    assert sorted(golden.split_fused_records(warehouse).collect()) == [
        ("1", 0, None, "Ann", "t1", ["free"], [], True),
        ("1", 1, "b", "Ann", "t1", ["b"], [], True),
        ("1", 2, "c", "Ann", "t1", ["c", "d"], ["1"], True),
        ("2", 1, "g", "Bob", "t1", ["y", "x", ""], [], False),
        ("3", 1, None, "Cy", "t1", ["z"], [], False),
    ]
    assert_same_rows(rows(warehouse.read(GOLDEN)), golden_rows)


def load_records_with_same_name_agents(data_dir: str) -> list[tuple[dict, list[dict]]]:
    """Pair each golden record with the agents that have the same name and team.

    Every record and agent gets a `contacts` set of (column, value) tuples.
    """

    def to_contact_set(emails: list, phones: list) -> set:
        contact_lists = dict(zip(CONTACT_COLUMNS, (emails, phones)))
        return {
            (kind, str(v))
            for kind in contact_lists
            for v in contact_lists[kind] or []
            if v is not None
        }

    agents_by_key = defaultdict(list)
    for row in pq.read_table(f"{data_dir}/agents.parquet").to_pylist():
        contact_lists = (
            plain.parse_json_or_none(row[name], list)
            for name in ("email_clean", "phone_digits")
        )
        if row["team_id"] is not None:
            agents_by_key[row["full_name"], row["team_id"]].append(
                row | {"contacts": to_contact_set(*contact_lists)}
            )
    return [
        (
            row | {"contacts": to_contact_set(row["emails"], row["phone_numbers"])},
            agents_by_key[row["full_name"], row["source_team_id"]],
        )
        for row in pq.read_table(f"{data_dir}/golden.parquet").to_pylist()
    ]


def test_splits_match_python_on_sample_data(spark, data_dir):
    expected = []
    for record, candidates in load_records_with_same_name_agents(data_dir):
        record_contacts, *candidate_contacts = (
            {c for c in r["contacts"] if c[1].strip(" ")} for r in [record, *candidates]
        )
        contacts_by_agent = {
            row["agent_uuid"]: contacts
            for row, contacts in zip(candidates, candidate_contacts)
            if contacts & record_contacts
        }
        components = plain.components(
            contacts_by_agent,
            [
                (a, b)
                for a in contacts_by_agent
                for b in contacts_by_agent
                if contacts_by_agent[a] & contacts_by_agent[b]
            ],
        )
        person_ids = sorted({min(component) for component in components.values()})
        if len(person_ids) < 2:
            expected.append(
                record | {"part_no": 1, "agent_uuid": min(person_ids, default=None)}
            )
            continue
        parts = {
            p: record_contacts
            & set().union(*(contacts_by_agent[key] for key in components[p]))
            for p in person_ids
        }
        parts = {None: record_contacts.difference(*parts.values()), **parts}
        for part_no, (person_id, part) in enumerate(parts.items()):
            contact_lists = {
                kind: sorted(value for value_kind, value in part if value_kind == kind)
                for kind in CONTACT_COLUMNS
            }
            changes = {
                "part_no": part_no,
                "agent_uuid": person_id,
                "needs_review": True,
                **contact_lists,
            }
            expected += [record | changes] if part else []
    actual = rows(linking.split_fused_records(spark, data_dir))
    assert any(row["part_no"] == 2 for row in actual)
    assert_same_rows(
        actual, [{name: row[name] for name in actual[0]} for row in expected]
    )


def test_profiles_match_python_on_sample_data(spark, data_dir):
    def filter_strings(values) -> list[str]:
        return [value for value in values if isinstance(value, str)]

    def latest_first_key(row: dict) -> tuple:
        return -(row["updated_at"] or day(-9999)).timestamp(), row["agent_uuid"]

    expected = []
    for record, candidates in load_records_with_same_name_agents(data_dir):
        contact_matches = [
            row for row in candidates if row["contacts"] & record["contacts"]
        ]
        linked_agents = sorted(contact_matches or candidates, key=latest_first_key)
        crms = [
            plain.parse_json_or_none(row["crm"], dict) or {} for row in linked_agents
        ]
        links = [
            plain.parse_json_or_none(row["social_links"], dict) or {}
            for row in linked_agents
        ]
        tags = [crm["tags"] for crm in crms if isinstance(crm.get("tags"), list)]
        profile = {
            "agent_uuids": sorted(row["agent_uuid"] for row in linked_agents),
            "brokerage": next(
                iter(filter_strings(row["brokerage"] for row in linked_agents)), None
            ),
            "crm_stage": next(
                iter(filter_strings(crm.get("stage") for crm in crms)), None
            ),
            "crm_tags": sorted(set(filter_strings(sum(tags, [])))),
            "social_urls": sorted(
                {
                    url
                    for agent_links in links
                    for url in filter_strings(agent_links.values())
                }
            ),
        }
        expected.append(
            {name: (record | profile)[name] for name in AGENT_PROFILES.columns}
        )
    assert_same_rows(rows(serving.build_agent_profiles(spark, data_dir)), expected)


def test_purge_removes_only_matching_values_in_full(spark, warehouse):
    team_members = [
        7,
        {"name": "Ann", "email": "b@x; A@x", "phone": 12, "n": [1]},
        {"phone": 34},
        "a@x",
    ]
    tables = {
        GOLDEN: [
            make_golden_record("1", "Ann", emails=["c@x", " A@x", None, "a@x"]),
            make_golden_record("2", "Bob"),
        ],
        MEMBERS: [
            make_member("1", "Ann", emails=["12"], phones=["1-2", "34"], processed=None)
        ],
        AGENTS: [
            make_agent(
                "1", "Ann", emails=["a@x", None, 5], phone='"12"', email='["a@x/d@x"]'
            )
        ],
        ROSTERS: [{"research_uuid": "1", "team_members": json.dumps(team_members)}],
    }
    for table, seed_rows in tables.items():
        seed_table(warehouse, table, seed_rows)
    before = {table: rows(warehouse.read(table)) for table in tables}
    terms = [("email", "A@X"), ("email", "a@x"), ("phone", "(1) 2"), ("Phone", "34")]
    requests_df = make_df(
        spark, LOOKUP_REQUESTS, [{"kind": kind, "term": term} for kind, term in terms]
    )

    assert sorted(purge.purge_contacts(warehouse, requests_df, day(5)).collect()) == [
        ("agents", "1", "email", 2, ["5"]),
        ("golden", "1", "email", 2, ["c@x"]),
        ("members", "1", "phone", 1, ["34"]),
        ("rosters", "1", "email", 1, []),
        ("rosters", "1", "phone", 1, ["34"]),
    ]
    team_members[1] |= {"email": None, "phone": None}
    changes = {
        GOLDEN: {"emails": ["c@x", None], "last_updated": day(5)},
        MEMBERS: {"phone_normalized": ["34"]},
        AGENTS: {"email": "[]", "email_clean": "[null,5]"},
        ROSTERS: {"team_members": json.dumps(team_members, separators=",:")},
    }
    for table, (first_row, *other_rows) in before.items():
        assert_same_rows(
            rows(warehouse.read(table)), [first_row | changes[table], *other_rows]
        )
    assert purge.purge_contacts(warehouse, requests_df, day(6)).isEmpty()


def test_purged_contacts_are_not_found_after_pipeline_rerun(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark, awkward_dir).branch(tmp_path, CORE_TABLES)
    requests_df = read_table(spark, awkward_dir, LOOKUP_REQUESTS)
    assert not lookups.find_by_contact(warehouse.read(GOLDEN), requests_df).isEmpty()
    purge.purge_contacts(warehouse, requests_df, day(400))
    members.build_members(warehouse, day(401))
    merge.drain_backlog(warehouse, day(401))
    assert lookups.find_by_contact(warehouse.read(GOLDEN), requests_df).isEmpty()


def test_failed_purge_leaves_all_tables_unchanged(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, awkward_dir).branch(tmp_path, PURGED_TABLES[:-1])
    # Write an intentionally corrupt file so that the purge fails on the last table.
    (tmp_path / f"{PURGED_TABLES[-1].name}.parquet").write_text("no Parquet")
    before = [warehouse.snapshot().folders(table) for table in PURGED_TABLES]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        purge.purge_contacts(
            warehouse, read_table(spark, awkward_dir, LOOKUP_REQUESTS), day(400)
        )
    assert [warehouse.snapshot().folders(table) for table in PURGED_TABLES] == before
