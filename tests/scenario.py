"""Synthetic data with hand-computed results, covering every score and way a record is dropped."""

import json

from tests.build import day, uuid

T1, T2 = uuid(901), uuid(902)

AGENT_ROWS = [
    dict(
        zip(
            ("agent_uuid", "full_name", "team_id", "email_clean", "phone_digits"),
            row,
            strict=True,
        )
    )
    for row in (
        (uuid(1), "Alice Johnson", T1, '["alice@acme.example"]', '["5550100001"]'),
        (uuid(2), "Robert Smith", T1, "[]", '["5550100002"]'),
        (uuid(3), "Carol White", T1, '["carol@acme.example"]', None),
        (uuid(4), "Daniel Brown", T1, None, "[]"),
        (uuid(5), None, T1, '["erin@acme.example", "", null]', "[]"),
        (uuid(6), "Frank Green", T2, '["frank@beta.example"]', "[]"),
        (uuid(7), "Grace Hall", None, '["grace@acme.example"]', "[]"),
    )
]

_FIRST_PAGE_MEMBERS = [
    {
        "name": " Alice J. ",
        "email": "ALICE@acme.example; aj@home.example",
        "designation": "Broker",
    },
    {"name": "Bob Smith", "phone": "(555) 010-0002 ext. 9 / Fax: 555-010-0099"},
    {"name": "CAROL WHITE", "designation": " "},
    {"name": "Brown, Daniel"},
    {"name": "  ", "email": "blank@acme.example"},
    7,
    {"name": "Erin Black", "email": "erin@acme.example"},
    {"name": "Frank Green", "email": "frank@beta.example"},
    {"name": "alice johnson", "phone": 5550100077, "designation": "Owner"},
    {"name": "Grace Hall", "email": "grace@acme.example"},
]

ROSTER_ROWS = [
    {
        "research_uuid": uuid(n),
        "team_id": team_id,
        "team_members": json.dumps(members),
        "ingested_at": day(n),
    }
    for n, team_id, members in (
        (1, T1, _FIRST_PAGE_MEMBERS),
        (2, T2, [{"name": "Brown, Daniel"}, {"name": "Ivan Gray", "email": "N/A"}]),
        (3, None, [{"name": "Nora Teamless"}]),
        (4, T1, {"name": "Not A List"}),
        (5, T1, None),
        (6, T1, []),
    )
]

COMPARED_COLUMNS = (
    "full_name",
    "source_team_id",
    "designation",
    "emails",
    "phone_numbers",
    "confidence_score",
)
_ALICE_FIELDS = (
    "Alice Johnson",
    T1,
    "Broker",
    ["aj@home.example", "alice@acme.example"],
)
_OTHER_RECORDS = [
    ("Carol White", T1, None, ["carol@acme.example"], [], 80),
    ("Daniel Brown", T1, None, [], [], 60),
    ("Erin Black", T1, None, ["erin@acme.example"], [], 100),
    ("Frank Green", T1, None, ["frank@beta.example"], [], 0),
    ("Grace Hall", T1, None, ["grace@acme.example"], [], 0),
    ("Ivan Gray", T2, None, ["a", "n"], [], 0),
    ("Robert Smith", T1, None, [], ["5550100002"], 90),
]
EXPECTED_AFTER_ONE_RUN = [(*_ALICE_FIELDS, ["5550100001"], 100), *_OTHER_RECORDS]
# Alice's first roster entry takes precedence, so her second entry's phone is merged one run later.
EXPECTED_AFTER_DRAIN = [
    (*_ALICE_FIELDS, ["5550100001", "5550100077"], 100),
    *_OTHER_RECORDS,
]


def to_comparable_rows(records: list[dict]) -> list[tuple]:
    return sorted(tuple(row[name] for name in COMPARED_COLUMNS) for row in records)
