import json

import pyarrow.parquet as pq
import pytest

from rosterfold import cli
from rosterfold.schemas import (
    AGENTS,
    GOLDEN,
    GOLDEN_EDITS,
    GOLDEN_IMPORTS,
    LOOKUP_REQUESTS,
    MEMBERS,
    ROSTERS,
)
from tests.build import (
    csv_record,
    day,
    make_member,
    make_golden_record,
    uuid,
    write_table,
)
from tests.scenario import (
    AGENT_ROWS,
    EXPECTED_AFTER_DRAIN,
    ROSTER_ROWS,
    T1,
    to_comparable_rows,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(*args, exit_code: int = 0) -> dict:
        assert (
            cli.main([str(arg) for arg in (tmp_path / "warehouse", *args)]) == exit_code
        )
        return json.loads(capsys.readouterr().out)

    return run_command


@pytest.fixture
def deliveries(tmp_path):
    for table, input_rows in ((ROSTERS, ROSTER_ROWS), (AGENTS, AGENT_ROWS)):
        csv_rows = (
            [row.get(name) and str(row[name]) for name in table.columns]
            for row in input_rows
        )
        (tmp_path / table.name).write_text(
            "\n".join(map(csv_record, [table.columns, *csv_rows]))
        )


def test_individual_commands_run_in_sequence(run, deliveries, tmp_path):
    write_table(
        tmp_path / "imports",
        GOLDEN_IMPORTS,
        [make_golden_record("x", "WHITE, CAROL", T1, import_id=1)],
    )
    write_table(tmp_path / "edits", GOLDEN_EDITS, [{"edit_id": 1, "edited_at": day(0)}])
    write_table(
        tmp_path / "opt_outs", LOOKUP_REQUESTS, [{"kind": "email", "term": "N"}]
    )
    commands = [
        (["init"], {}),
        (
            ["load", "rosters", tmp_path / "rosters", "--strict"],
            {"accepted": 6, "rejected": 0},
        ),
        (["refresh-agents", tmp_path / "agents"], {"inserted": 7}),
        (["build-members"], {"added": 10}),
        (["rehash-members"], {"changed": 0}),
        (["merge", "--until-idle"], {"runs": 3}),
        (["import-golden", tmp_path / "imports"], {"written": 1}),
        (["apply-edits", tmp_path / "edits"], {"written": 0}),
        (["consolidate"], {"records": 8}),
        (["split-fused"], {"split_records": 0}),
        (["build-profiles"], {"profiles": 9}),
        (["assign-roles"], {}),
        (["purge", tmp_path / "opt_outs"], {"golden": 1, "members": 1, "rosters": 1}),
        (
            ["export-directory", tmp_path / "pages"],
            {"output": str(tmp_path / "pages" / "000001")},
        ),
        (["query", "count_golden", "--output", tmp_path / "count"], {}),
    ]
    for args, expected in commands:
        assert expected.items() <= run(*args).items(), args
    assert pq.read_table(tmp_path / "count").to_pylist() == [{"records": 9}]


def test_builds_golden_records_from_csv_end_to_end(run, deliveries, tmp_path):
    first_run = run("bootstrap", tmp_path / "rosters", tmp_path / "agents")["log_entry"]
    assert (first_run["id"], first_run["status"], first_run["total_processed"]) == (
        1,
        "completed",
        8,
    )
    assert run("drain")["log_entry"]["total_processed"] == 1
    assert "golden" in run("compact")["compacted"]
    assert (
        to_comparable_rows(run("sql", "SELECT * FROM golden")["rows"])
        == EXPECTED_AFTER_DRAIN
    )
    assert [entry["id"] for entry in run("query", "latest_run")["rows"]] == [2]
    assert (
        "already holds"
        in run("bootstrap", tmp_path / "rosters", tmp_path / "agents", exit_code=1)[
            "error"
        ]
    )


def test_attaches_existing_table_and_serves_lookups(run, tmp_path):
    write_table(
        tmp_path / "old.parquet",
        GOLDEN,
        [make_golden_record("1", "Ann", phone_numbers=["12"])],
    )
    request = {"request_id": 1, "kind": "phone", "term": "1-2", "requested_at": day(0)}
    write_table(tmp_path / "landing" / "0.parquet", LOOKUP_REQUESTS, [request])
    run("init", "--golden", tmp_path / "old.parquet")
    run("stream", "contact-lookups", tmp_path / "landing")
    assert run("sql", "SELECT full_name FROM lookup_answers")["rows"] == [
        {"full_name": "Ann"}
    ]


def test_later_runs_use_saved_model(run, tmp_path):
    write_table(tmp_path / "warehouse" / "agents.parquet", AGENTS, AGENT_ROWS)
    pending_members = [
        make_member("1", "Carol B. White", T1),
        make_member("2", "Zed Quill", T1),
    ]
    write_table(tmp_path / "warehouse" / "members.parquet", MEMBERS, pending_members)
    assert "FileNotFoundError" in run("match-with-model", exit_code=1)["error"]
    assert run("train-model", "2025-10-01")["held_out_pairs"] == 0
    matches = {
        row["member_id"]: row["agent_uuid"] for row in run("match-with-model")["rows"]
    }
    assert matches == {"1": uuid(3), "2": None}


def test_reports_error_with_nonzero_exit_code(run):
    result = run("merge", exit_code=1)
    assert result["status"] == "error"
    assert result["error"].startswith("FileNotFoundError")
