"""Generate a small test dataset in which almost every row is an edge case.

All values, including the corrupted ones, are synthetic. They are sampled from small pools so
that ties, shared contact details, duplicate names and nulls occur in every combination.
"""

import hashlib
import json
import random
from pathlib import Path

from rosterfold import schemas
from tests.build import csv_record, day, uuid, write_table

TEAMS = [uuid(900), uuid(900), uuid(900), uuid(901), uuid(902), uuid(900).upper(), None]
NAMES = [
    *(
        "Ann Lee",
        "ANN LEE",
        "Lee, Ann",
        "Ann B Lee",
        " Ann Lee ",
        "Ann\tLee",
        "Ann Lee",
    ),
    *(
        "José Díaz",
        "José Díaz",
        "JOSÉ DÍAZ",
        "Pat O'Brien",
        "Pat OBrien",
        "P. OBrien",
    ),
    *(
        "Мария Иванова",
        "МАРИЯ ИВАНОВА",
        "𐐀𐐁 𐐂𐐃𐐄",
        "𐐨𐐩 𐐪𐐫𐐬 🏡",
        'Kim "K" Ng',
        "Agent 007",
        "x",
    ),
    *(
        "Maximiliana Theodora van der Westhuizen-Oppenheimer of Lower Bridgewater",
        "---",
        "",
        "  ",
    ),
    *(
        "Maximiliana Theodora van der Westhuisen-Oppenheimer of Lower Bridgewater",
        "Zed Quill",
    ),
]
EMAILS = [f"p{n}@x.example" for n in range(12)] + [
    "a",
    "n",
    "",
    " ",
    " p1@x.example",
    "P1@x.example",
]
PHONES = (
    [f"55501000{n:02d}" for n in range(12)]
    + ["0000000000"] * 4
    + ["12", "34", "1234", "", "a"]
)
RAW_EMAILS = [
    *EMAILS[:5],
    "N/A",
    " P2@X.example ;p1@x.example,\t/",
    "\tp3@x.example",
    ["p4@x.example"],
]
RAW_PHONES = [
    5550100001,
    "(555) 010-0002 ext. 9",
    "Fax: 555-010-0003 / 5550100004",
    "12, 34",
    "1234",
]
TITLES = ["Agent", "agent", " Broker ", "Owner", "", " ", None]
SITES = [
    *(
        "https://www.One.example/a",
        "one.example:80",
        " HTTP://two.example?x ",
        "www.two.example#top",
    ),
    *("three.example", "www.www.three.example", "localhost", "", "/about", None),
]
EDGE_CASE_ELEMENTS = [
    *(
        "7",
        "null",
        "true",
        "[1]",
        '"Ann Lee"',
        r'"{\"name\": \"Ann Lee\"}"',
        '{"Name": "Ann Lee"}',
    ),
    *(
        '{"name": "Lee, Ann", "name": "Zed Quill"}',
        '{"name": "x", "name": null}',
        '{"name": 12}',
    ),
    '{"profile": {"name": "Ann Lee"}}',
]
INVALID_JSON_ARRAYS = [
    None,
    "",
    "null",
    "{}",
    '"[1]"',
    "7",
    "[1,]",
    "[NaN]",
    '["a"] x',
    '["a"',
    "['a']",
]
METADATA = [
    *(
        "{}",
        '{"origin": "manual", "sources": ["a", "crm_export"]}',
        '{"sources": "crm_export"}',
    ),
    *(
        '{"enrichment": null}',
        '{"x": {"origin": "manual", "enrichment": 1}}',
        "[1]",
        "not json",
    ),
    *(
        '{"origin": "manual", "origin": "web"}',
        r'{"origin": "manual"}',
        '{"origin": "Manual"}',
    ),
    *(
        r'{"sources": "[\"crm_export\"]"}',
        '{"member_ids": 3, "note": "a \\"b\\"", "n": [1.5, null]}',
    ),
]
BAD_CELLS = [
    None,
    "",
    "junk",
    "{",
    "2025-02-30 00:00:00+00",
    "2025-01-01 00:00:00",
    "[1,]",
]


class _RandomData(random.Random):
    def maybe(self, values):
        return None if self.random() < 0.1 else self.choice(values)

    def some(self, values) -> list:
        return [self.maybe(values) for _ in range(self.choice([0, 0, 1, 1, 2, 3]))]

    def time(self):
        return day(self.choice([0, 0, 0.99, 1, 31.5, 200, 280, 300]))

    def json_list(self, values) -> str | None:
        return (
            self.choice(INVALID_JSON_ARRAYS)
            if self.random() < 0.25
            else json.dumps(self.some(values))
        )

    def again(self, rows: list[dict]) -> list[dict]:
        return rows + self.sample(rows, len(rows) // 5)


def _random_roster(draw: _RandomData, number: int) -> dict:
    def random_member_json() -> str:
        if draw.random() < 0.25:
            return draw.choice(EDGE_CASE_ELEMENTS)
        pools = {
            "name": NAMES,
            "email": RAW_EMAILS,
            "phone": RAW_PHONES,
            "designation": TITLES,
        }
        fields = [
            "name",
            "designation",
            *draw.sample(["email", "phone"], draw.choice([0, 0, 1, 2])),
        ]
        return json.dumps(
            {key: draw.maybe(pools[key]) for key in fields}, ensure_ascii=number % 2
        )

    members_json = (
        f"[{', '.join(random_member_json() for _ in range(draw.randrange(12)))}]"
    )
    return {
        "research_uuid": uuid(number),
        "team_id": draw.choice(TEAMS),
        "website": draw.choice(SITES),
        "team_page_url": draw.maybe(["/team", "/about"]),
        "team_members": (
            INVALID_JSON_ARRAYS[number]
            if number < len(INVALID_JSON_ARRAYS)
            else members_json
        ),
        "analysis": draw.maybe(["", 'Says "hi",\nthen\r\n\\ leaves']),
        "sample_master_agent_uuid": draw.maybe([uuid(100), uuid(999)]),
        "master_brokerage_name": draw.maybe(["Acme", " ACME ", "Beta", " "]),
        "ingested_at": draw.time(),
    }


def _random_agent(draw: _RandomData, number: int) -> dict:
    return {
        "agent_uuid": uuid(100 + number),
        "full_name": draw.maybe(NAMES[:-3]),
        "email": draw.json_list(RAW_EMAILS[:-1]),
        "email_clean": draw.json_list(EMAILS),
        "phone": draw.json_list(RAW_PHONES),
        "phone_digits": draw.json_list([*PHONES, 5550100001]),
        "team_id": draw.choice([*TEAMS[:5], uuid(904), None]),
        "updated_at": draw.maybe([draw.time()]),
    }


def _random_member(draw: _RandomData, number: int) -> dict:
    name_hash = hashlib.md5(NAMES[number].encode()).hexdigest() if number < 3 else None
    return {
        "id": uuid(200 + number),
        "research_uuid": draw.maybe([uuid(20), uuid(998)]),
        "team_id": draw.choice(TEAMS),
        "member_name": draw.maybe(NAMES),
        "email_normalized": draw.maybe([draw.some(EMAILS)]),
        "phone_normalized": draw.maybe([draw.some(PHONES)]),
        "member_designation": draw.choice(TITLES),
        "record_hash": name_hash or draw.maybe([f"{draw.getrandbits(64):x}"]),
        "created_at": draw.maybe([draw.time()]),
        "processed": draw.maybe([False, False, False, True]),
    }


def _random_golden_record(
    draw: _RandomData, number: int, name: str, team: str | None
) -> dict:
    return {
        "agent_id": uuid(500 + number),
        "full_name": name,
        "designation": draw.choice(TITLES),
        "emails": draw.some(EMAILS),
        "phone_numbers": draw.some(PHONES) + ["0000000000"] * (team == TEAMS[0]),
        "source_team_id": team,
        "confidence_score": draw.choice([0, 60, 65, 80, 90, 100]),
        "needs_review": draw.random() < 0.5,
        "source_metadata": METADATA[number % len(METADATA)],
        "created_at": draw.time(),
        "last_updated": draw.time(),
    }


def _random_import(draw: _RandomData, number: int) -> dict:
    record = _random_golden_record(
        draw, draw.randrange(40), draw.choice(NAMES[:9]), draw.choice(TEAMS)
    )
    record["confidence_score"] = draw.choice([-1, 0, 60, 60, 100, 101])
    record["agent_id"] = draw.choice([str.upper, str.lower])(record["agent_id"])
    return {
        "import_id": number,
        **{name: draw.maybe([value]) for name, value in record.items()},
    }


def _random_csv_records(
    draw: _RandomData, table: schemas.Table, rows: list[dict]
) -> list[dict]:
    records = []
    for row in rows:
        cells = [
            None if row.get(name) is None else str(row[name]) for name in table.columns
        ]
        cells[0] = draw.choice([str.upper, str.lower])(cells[0])
        if draw.random() < 0.3:
            cells[draw.choice([0, 1, 4, 8, -1, -1])] = draw.choice(BAD_CELLS)
        records.append(
            csv_record(cells) + draw.choice([""] * 20 + [",", '"', ',"open'])
        )
    header = ",".join(table.columns)
    return draw.again(
        [
            {"file_name": file_name, "record_no": record_no, "record_text": text}
            for file_name, file_records in (
                ("a.csv", records[:30]),
                ("b.csv", records[25:]),
            )
            for record_no, text in enumerate([header, *file_records])
        ]
    )


def _random_edit(draw: _RandomData, number: int) -> dict:
    return {
        "edit_id": number,
        "agent_id": draw.maybe([uuid(draw.randrange(495, 515))]),
        "designation": draw.choice(TITLES),
        "needs_review": draw.choice([True, False, None]),
        "edited_at": draw.time(),
    }


def _random_request(draw: _RandomData, number: int) -> dict:
    terms_by_kind = {
        "email": RAW_EMAILS[:-1],
        "phone": [*RAW_PHONES[1:], "000-000-0000; 12"],
        "name": [*NAMES, "Ann Lea", "Oppenheimer"],
        "team": [f" {uuid(901).upper()} ", "none"],
        "Email": EMAILS,
    }
    kind = draw.choice(list(terms_by_kind))
    return {
        "request_id": number,
        "kind": draw.maybe([kind]),
        "term": draw.maybe(terms_by_kind[kind]),
        "requested_at": draw.time(),
    }


def _random_label(draw: _RandomData, number: int) -> dict:
    return {
        "label_id": number,
        "member_id": draw.maybe([uuid(draw.randrange(198, 225))]),
        "agent_uuid": draw.maybe([uuid(draw.randrange(99, 112))]),
        "same_person": draw.maybe([True, False]),
        "labelled_at": draw.time(),
    }


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    draw = _RandomData(seed)

    def generate_rows(row_factory, numbers) -> list[dict]:
        return [
            row_factory(draw, number) for number in draw.sample(numbers, len(numbers))
        ]

    golden_keys = draw.sample(
        [(name, team) for name in NAMES for team in TEAMS[2:]], 70
    )
    csv_ids = [*range(5, 55), 50, 51, 52]
    tables = {
        schemas.ROSTERS: generate_rows(_random_roster, range(60)),
        schemas.AGENTS: generate_rows(_random_agent, range(40)),
        schemas.MEMBERS: generate_rows(_random_member, range(200)),
        schemas.GOLDEN: [
            _random_golden_record(draw, number, *key)
            for number, key in enumerate(golden_keys)
        ],
        schemas.MERGE_RUNS: [
            {
                "id": number,
                "started_at": draw.time(),
                "finished_at": draw.maybe([draw.time()]),
                "total_processed": draw.maybe(range(9)),
                "status": draw.choice(
                    ["completed", "completed", "failed", "running", "Completed"]
                ),
            }
            for number in range(1, 30)
        ],
        schemas.ROSTER_CSV: _random_csv_records(
            draw, schemas.ROSTERS, generate_rows(_random_roster, csv_ids)
        ),
        schemas.AGENT_CSV: _random_csv_records(
            draw, schemas.AGENTS, generate_rows(_random_agent, csv_ids)
        ),
        schemas.GOLDEN_IMPORTS: generate_rows(_random_import, range(80)),
        schemas.GOLDEN_EDITS: draw.again(generate_rows(_random_edit, range(60))),
        schemas.LOOKUP_REQUESTS: draw.again(generate_rows(_random_request, range(120))),
        schemas.MATCH_LABELS: draw.again(generate_rows(_random_label, range(250))),
    }
    for table, rows in tables.items():
        write_table(output_dir / f"{table.name}.parquet", table, rows)
