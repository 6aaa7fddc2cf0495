import random
from pathlib import Path

import pytest

from rosterfold.operators.constraints import ConstraintViolation
from rosterfold.plans import load
from rosterfold.runtime import limits
from rosterfold.schemas import AGENTS, REJECTED_RECORDS, ROSTER_CSV, ROSTERS
from rosterfold.sources import csv
from tests import plain
from tests.build import csv_record, day, make_df, seed_table, uuid
from tests.compare import assert_same_rows, rows, written_plans


def roster(number: int, **cells) -> str:
    row = {
        "research_uuid": uuid(number),
        "ingested_at": "2025-01-01 00:00:00+00",
        **cells,
    }
    return csv_record([row.get(name) for name in ROSTERS.columns])


def create_roster_csv_df(spark, *texts: str):
    records = [
        {"file_name": "a.csv", "record_no": record_no, "record_text": text}
        for record_no, text in enumerate(["header", *texts])
    ]
    return make_df(spark, ROSTER_CSV, records)


def read_csv_records(spark, input_dir: Path) -> list[tuple]:
    records = csv.read_records(spark, str(input_dir)).collect()
    return sorted(
        (Path(row.file_name).name, row.record_no, row.record_text) for row in records
    )


@pytest.mark.parametrize("max_lines", [20, 10_000], ids=["sliced", "plain"])
def test_read_records_round_trips_written_records(
    spark, configure, tmp_path, max_lines
):
    rng = random.Random(0)

    def random_field() -> str:
        return "".join(
            rng.choices(["a", "é", ",", '"', "\n", "\r\n", "\\"], k=rng.randrange(5))
        )

    expected = []
    for name, line_break in (("unix.csv", "\n"), ("windows.csv", "\r\n")):
        texts = [
            "header",
            *(
                csv_record([random_field(), None, random_field(), random_field()])
                for _ in range(150)
            ),
        ]
        (tmp_path / name).write_bytes(
            "".join(text + line_break for text in texts).encode()
        )
        expected += [(name, record_no, text) for record_no, text in enumerate(texts)]
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    configure({**small_split_conf, limits.MAX_WINDOW_ROWS: max_lines})
    assert read_csv_records(spark, tmp_path) == expected


def test_unbalanced_quote_does_not_consume_following_records(spark, tmp_path):
    # The second and fourth records are intentionally malformed.
    texts = ["h", 'a 5" nail,b', '"c\nd",e', 'f,"never closed', 'g,"h"', "i"]
    (tmp_path / "a.csv").write_text("\n".join(texts))
    assert [text for _, _, text in read_csv_records(spark, tmp_path)] == texts


def test_rejects_only_the_record_with_an_unterminated_quote(spark, warehouse, tmp_path):
    # The first data record is intentionally malformed.
    texts = ["header", f'{uuid(0)},"never closed', *map(roster, range(1, 1001))]
    (tmp_path / "a.csv").write_text("\n".join(texts))
    records_df = csv.read_records(spark, str(tmp_path / "a.csv"))
    result = load.load_csv(warehouse, ROSTERS, records_df, day(0))
    assert result.accepted.count() == 1000
    rejected_df = result.rejected.select("line_no", "record_text", "reason")
    assert rejected_df.collect() == [(2, texts[1], "malformed")]


@pytest.mark.parametrize("max_lines", [20, 10_000], ids=["sliced", "plain"])
def test_matches_sequential_parser_on_malformed_input(
    spark, configure, tmp_path, max_lines
):
    # Use random content to cover every kind of malformed record.
    text = (
        "".join(random.Random(1).choices(["a", ",", '"', "\n"], [2, 3, 3, 3], k=6000))
        + "\n"
    )
    (tmp_path / "a.csv").write_text(text)
    configure(
        {"spark.sql.files.maxPartitionBytes": "500", limits.MAX_WINDOW_ROWS: max_lines}
    )
    records_df = csv.read_records(spark, str(tmp_path)).select("line_no", "record_text")
    assert sorted(records_df.collect()) == plain.split_csv_records(text)


def test_fields_are_cast_but_otherwise_unchanged(spark):
    notes = ' "Quoted",\r\n\\ ' * 10_000
    text = roster(
        1,
        team_id=uuid(2).upper(),
        website="",
        analysis=notes,
        ingested_at="2025-01-02 05:30:00+05:30",
    )
    accepted_df = csv.validate(
        create_roster_csv_df(spark, text, text), ROSTERS
    ).accepted
    expected_fields = {
        "research_uuid": uuid(1),
        "team_id": uuid(2),
        "website": "",
        "analysis": notes,
    }
    assert rows(accepted_df) == [
        dict.fromkeys(ROSTERS.columns) | expected_fields | {"ingested_at": day(1)}
    ]


def test_rejected_records_report_first_failed_check(spark):
    expected = {
        roster(1) + ",": "malformed",
        roster(2).replace(",", ',a"b', 1): "malformed",
        roster(3, ingested_at=None, team_id="x"): "missing_value",
        roster(4, team_id="", team_members="{"): "bad_uuid",
        roster(5, team_members="[1] 2", ingested_at="x"): "bad_json",
        roster(6, ingested_at="2025-02-30 00:00:00+00"): "bad_time",
        roster(7, ingested_at="2025-01-01 00:00:00"): "bad_time",
        roster(8): "key_conflict",
        roster(8).upper(): "key_conflict",
    }
    result = csv.validate(create_roster_csv_df(spark, *expected, roster(7)), ROSTERS)
    assert dict(result.rejected.select("record_text", "reason").collect()) == expected
    assert [row.research_uuid for row in result.accepted.collect()] == [uuid(7)]


def test_reload_skips_existing_rows_and_rejects_key_conflicts(spark, warehouse):
    load.load_csv(
        warehouse,
        ROSTERS,
        create_roster_csv_df(spark, roster(1), roster(2), "junk"),
        day(0),
    )
    load.load_csv(
        warehouse,
        ROSTERS,
        create_roster_csv_df(spark, roster(1), roster(2, website="x"), roster(3)),
        day(1),
    )
    stored_rows = warehouse.read(ROSTERS).select("research_uuid", "website").collect()
    assert sorted(stored_rows) == [(uuid(1), None), (uuid(2), None), (uuid(3), None)]
    rejected_df = warehouse.read(REJECTED_RECORDS).select(
        "target_table", "record_no", "reason"
    )
    assert sorted(rejected_df.collect()) == [
        ("rosters", 2, "key_conflict"),
        ("rosters", 3, "malformed"),
    ]


def test_load_does_not_recompute_parsing_or_conflict_detection(spark, warehouse):
    with written_plans() as plans:
        load.load_csv(
            warehouse,
            ROSTERS,
            create_roster_csv_df(spark, roster(1), "junk").repartition(2),
            day(0),
        )
    for function_name in ("regexp_extract_all", "sha2"):
        assert sum(function_name in plan for plan in plans) == 1


def test_strict_load_writes_nothing_on_invalid_record(spark, warehouse):
    with pytest.raises(ConstraintViolation, match="malformed in record 2 of a.csv"):
        load.load_csv(
            warehouse,
            ROSTERS,
            create_roster_csv_df(spark, roster(1), "junk"),
            day(0),
            strict=True,
        )
    assert not Path(warehouse.root.removeprefix("file:")).exists()


def test_refresh_keeps_latest_version_and_is_idempotent(spark, warehouse):
    versions = {
        uuid(1): (day(1), day(2), "replaced"),
        uuid(2): (None, day(1), "replaced"),
        uuid(3): (day(1), day(1), "stale"),
        uuid(4): (None, None, "stale"),
    }
    seed_table(
        warehouse,
        AGENTS,
        [{"agent_uuid": key, "updated_at": v[0]} for key, v in versions.items()],
    )
    texts = (
        csv_record([key, "New", *[None] * 13, incoming_ts and str(incoming_ts)])
        for key, (_, incoming_ts, _) in versions.items()
    )
    records_df = create_roster_csv_df(spark, *texts)

    outcomes_df = load.refresh_agents(warehouse, records_df, day(9))
    assert dict(outcomes_df.collect()) == {
        key: outcome for key, (_, _, outcome) in versions.items()
    }
    after_first_refresh = rows(warehouse.read(AGENTS))
    assert {row["agent_uuid"] for row in after_first_refresh if row["full_name"]} == {
        uuid(1),
        uuid(2),
    }
    load.refresh_agents(warehouse, records_df, day(10))
    assert_same_rows(rows(warehouse.read(AGENTS)), after_first_refresh)
