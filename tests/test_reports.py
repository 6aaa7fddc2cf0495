"""Test the reports on small, hand-computed cases covering boundaries and tie-breaking."""

import hashlib
import json

import pytest

from rosterfold.queries.catalog import QUERIES
from rosterfold.schemas import CORE_TABLES
from tests.build import make_agent, day, make_member, make_golden_record, seed_table
from tests.compare import rows

# Fingerprint of a member named Ann with no contacts.
ANN = hashlib.md5(b"Ann").hexdigest()


@pytest.fixture
def report(warehouse):
    """Return a function that runs a query on the given tables and returns sorted column tuples."""

    def run_report(query_name: str, columns: str, **tables: list[dict]) -> list[tuple]:
        for table in CORE_TABLES:
            seed_table(warehouse, table, tables.get(table.name, []))
        result_df = QUERIES[query_name](warehouse.spark, warehouse.root).select(
            columns.split()
        )
        return [tuple(row.values()) for row in rows(result_df.sort(result_df.columns))]

    return run_report


def make_roster_row(
    research_uuid: str, day_offset: float, *people, team: str | None = "t1", **overrides
) -> dict:
    team_members = [
        {"name": person} if isinstance(person, str) else person for person in people
    ]
    return {
        "research_uuid": research_uuid,
        "team_id": team,
        "team_page_url": "/team",
        "team_members": json.dumps(team_members),
        "ingested_at": day(day_offset),
        **overrides,
    }


def test_turnover_compares_with_previous_non_empty_roster(report):
    rosters = [
        make_roster_row("d", 3, "Ann"),
        make_roster_row("c", 3, "ANN", "Cy", "Cy"),
        make_roster_row("b", 2),
        make_roster_row("z", 1, "Ann", "Bob"),
        make_roster_row("y", 2, "Dee", team_page_url="/about"),
    ]
    columns = "research_uuid person movement previous_research_uuid"
    assert report("roster_turnover", columns, rosters=rosters) == [
        ("c", "bob", "left", "z"),
        ("c", "cy", "joined", "z"),
        ("d", "cy", "left", "c"),
    ]


def test_recurring_designation_starts_new_version(report):
    titles = {
        "a": (0, "Agent"),
        "b": (1, "AGENT"),
        "d": (2, "Owner"),
        "c": (2, "Broker"),
    }
    titles |= {"e": (3, None), "f": (4, "Agent")}
    rosters = [
        make_roster_row(k, offset, {"name": "Ann", "designation": t})
        for k, (offset, t) in titles.items()
    ]
    columns = "version_no designation valid_from valid_to"
    assert report("designation_history", columns, rosters=rosters) == [
        (1, "agent", day(0), day(2)),
        (2, "broker", day(2), day(4)),
        (3, "agent", day(4), None),
    ]


def test_intake_funnel_accounts_for_every_element(report):
    rosters = [
        make_roster_row("a", 1, "Bob", "Cy"),
        make_roster_row("b", 0, "Ann", "Ann", "Bob", "Bob", " ", 7),
        make_roster_row("c", 0, team_members="null"),
        make_roster_row("d", 0, team_members="[1,]"),
    ]
    columns = "research_uuid shape element_count nameless stored_before added repeats"
    assert report(
        "roster_intake_funnel",
        columns,
        rosters=rosters,
        members=[make_member(ANN, "x")],
    ) == [
        ("a", "array", 2, 0, 0, 1, 1),
        ("b", "array", 6, 2, 2, 1, 1),
        ("c", "scalar", 0, 0, 0, 0, 0),
        ("d", "invalid", 0, 0, 0, 0, 0),
    ]


def test_fingerprint_collision_keeps_stored_or_earliest_record(report):
    rosters = [
        make_roster_row("b", 0, "Ann", "Bob", "Bob"),
        make_roster_row("a", 0, "Bob", team="t2"),
    ]
    existing_members = [make_member(ANN, "Ann", team=None)]
    columns = "member_name team_id holder_team_id holder_is_stored listings"
    assert report(
        "fingerprint_losses", columns, rosters=rosters, members=existing_members
    ) == [
        ("Ann", "t1", None, True, 1),
        ("Bob", "t1", "t2", False, 2),
    ]


def test_unmatched_agents_reports_first_reason_and_breaks_ties_by_lowest_uuid(report):
    agents = [
        make_agent("c", "Zed", phones="1"),
        make_agent("b", "Yan", phones="1"),
        make_agent("a", "Ann"),
    ]
    agents += [
        make_agent("d", "Bob"),
        make_agent("e", "Ann", team="t2"),
        make_agent("f", "Ann", team=None),
    ]
    members = [
        make_member("1", "Ann", phones="1", processed=True),
        make_member("2", None, team="t2"),
    ]
    assert report(
        "unmatched_agents", "agent_uuid reason", agents=agents, members=members
    ) == [
        ("a", "outranked"),
        ("c", "outranked"),
        ("d", "no_match"),
        ("e", "no_members"),
        ("f", "no_team"),
    ]


def test_team_recovery_uses_only_contacts_unique_to_one_team(report):
    agents = [make_agent("b", None, "t1", "ex", "1"), make_agent("c", None, "t1", "e")]
    agents += [make_agent("a", None, "t2", "x", "2"), make_agent("0", None, None, "e")]
    contacts_by_id = {"1": ("e", "2"), "2": ("x", "12"), "3": ("x", "")}
    members = [
        make_member(key, "Ann", None, *contacts)
        for key, contacts in contacts_by_id.items()
    ]
    columns = "member_id agent_uuid score proposed_team_id"
    assert report(
        "recover_teamless_members", columns, agents=agents, members=members
    ) == [
        ("1", "b", 100, "t1"),
        ("2", "a", 90, "t2"),
        ("3", None, 0, None),
    ]


def test_cross_team_matches_ignore_contacts_shared_by_more_than_ten_agents(report):
    agents = [make_agent(f"a{n}", None, "t2", ["eleven"], ["10"]) for n in range(10)]
    agents += [make_agent("b", None, None, ["eleven"]), make_agent("c", "Cy")]
    members = [
        make_member("1", "Ann", phones=["10"]),
        make_member("2", "Bob", emails=["eleven"]),
    ]
    members += [make_member("3", "Cy", phones=["10"])]
    columns = "member_id agent_uuid agent_team_id score"
    actual = report("cross_team_matches", columns, agents=agents[::-1], members=members)
    assert actual == [("1", "a0", "t2", 90)]


def test_change_feed_distinguishes_inserted_changed_and_touched_records(report):
    golden = [
        make_golden_record(name, name, score=60, emails=["a"])
        for name in ("Ann", "Bob")
    ]
    golden += [
        make_golden_record("Cy", "Cy", score=60, needs_review=False),
        make_golden_record("Eve", "Eve", score=61),
    ]
    members = [
        make_member("1", "Ann", emails="a"),
        make_member("2", "Bob", emails="ba"),
        make_member("3", "Cy"),
    ]
    members += [make_member("4", "Dee"), make_member("5", "Eve")]
    columns = "full_name change_kind old_needs_review new_needs_review added_emails"
    assert report("golden_change_feed", columns, golden=golden, members=members) == [
        ("Ann", "touched", True, True, []),
        ("Bob", "changed", True, True, ["b"]),
        ("Cy", "changed", False, True, []),
        ("Dee", "inserted", None, True, []),
        ("Eve", "touched", False, False, []),
    ]


def test_members_sharing_a_key_are_ranked_by_score_then_fingerprint_then_id(report):
    expected = [
        (make_member("a", "Ann"), "deferred"),
        (make_member("b", "A. N.", emails="e"), "updated"),
        (make_member("c", "Bob", record_hash=None), "deferred"),
        (make_member("d", "Bob", record_hash="z"), "deferred"),
        (make_member("e", "Bob", record_hash="y"), "inserted"),
        (make_member("f", "Cy", record_hash=None), "inserted"),
        (make_member("g", "Cy", record_hash=None), "deferred"),
        (make_member("h", None, None, processed=True), "done_before"),
        (make_member("i", None, None, processed=None), "flag_null"),
        (make_member("j", None, None), "no_team"),
        (make_member("k", None), "no_name"),
    ]
    tables = {
        "agents": [make_agent("1", "Ann", emails="e")],
        "golden": [make_golden_record("1", "Ann")],
    }
    members = [row for row, _ in reversed(expected)]
    actual = report("member_outcomes", "member_id outcome", members=members, **tables)
    assert actual == [(row["id"], outcome) for row, outcome in expected]


def test_identity_clusters_ignore_contacts_shared_by_more_than_25_records(report):
    members = [make_member(f"a{n:02d}", None, None, emails=["25"]) for n in range(24)]
    members += [make_member(f"b{n:02d}", None, phones=["26"]) for n in range(25)]
    members += [make_member("c", None, phones=["25", "chain"])]
    agents = [make_agent("1", None, "t2", ["25"], ["26", "chain"])]
    actual = report(
        "identity_clusters", "cluster_key cluster_size", members=members, agents=agents
    )
    assert actual == [("agent:1", 26)] * 26 + [
        (f"member:b{n:02d}", 1) for n in range(25)
    ]


def test_team_clusters_ignore_hosts_shared_by_more_than_ten_teams(report):
    sites = [(f"a{n}", "https://www.Ten.example/x") for n in range(10)] * 2
    sites += [(f"b{n:02d}", "eleven.example") for n in range(11)]
    sites += [("a9", "chain.example"), ("c", "CHAIN.example:80")]
    rosters = [
        make_roster_row(f"{n}", 0, team=team, website=site)
        for n, (team, site) in enumerate(sites)
    ]
    actual = report("team_families", "family_id family_size", rosters=rosters)
    assert actual == [("a0", 11)] * 11 + [(f"b{n:02d}", 1) for n in range(11)]
