import re
import shutil
from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from uuid import UUID

import pytest

from rosterfold.operators import constraints
from rosterfold.operators.constraints import ConstraintViolation
from rosterfold.operators.members import get_pending_members
from rosterfold.plans import load, maintenance
from rosterfold.runtime import files
from rosterfold.runtime.scratch import materialize, scratch_path, scratch_scope
from rosterfold.schemas import AGENTS, CONSUMED_MEMBERS, CORE_TABLES, GOLDEN, MEMBERS
from rosterfold.sources import directory
from rosterfold.sources.views import register_views
from rosterfold.sources.warehouse import Warehouse, read_table
from tests.build import day, make_df, make_member, make_golden_record, seed_table
from tests.compare import executed_plan, rows


def names(warehouse) -> dict[str, str]:
    golden_rows = warehouse.read(GOLDEN).select("agent_id", "full_name").collect()
    assert len(golden_rows) == len(dict(golden_rows))
    return dict(golden_rows)


def read_processed_flags(warehouse) -> dict[str, bool]:
    return dict(warehouse.read(MEMBERS).select("id", "processed").collect())


def upsert(warehouse, *records: dict) -> None:
    with warehouse.change() as txn:
        txn.upsert(GOLDEN, make_df(warehouse.spark, GOLDEN, list(records)))


@pytest.fixture
def used(spark, warehouse):
    """Return a warehouse with several committed transactions."""
    seed_table(
        warehouse,
        GOLDEN,
        [make_golden_record("1", "first"), make_golden_record("2", "kept")],
    )
    seed_table(
        warehouse,
        MEMBERS,
        [
            make_member("a", "A"),
            make_member("b", "B"),
            make_member("c", "C", processed=None),
        ],
    )
    upsert(warehouse, make_golden_record("1", "second"), make_golden_record("3", "new"))
    upsert(warehouse, make_golden_record("1", "third"))
    with warehouse.change() as txn:
        txn.append(
            CONSUMED_MEMBERS, make_df(spark, CONSUMED_MEMBERS, [{"member_id": "a"}])
        )
    return warehouse


def test_reads_latest_record_per_key_before_and_after_compaction(used):
    expected = {"1": "third", "2": "kept", "3": "new"}, {
        "a": True,
        "b": False,
        "c": None,
    }
    assert (names(used), read_processed_flags(used)) == expected
    assert maintenance.compact(used) == ["members", "golden"]
    assert (names(used), read_processed_flags(used)) == expected
    assert [
        len(used.snapshot().folders(t)) for t in (GOLDEN, MEMBERS, CONSUMED_MEMBERS)
    ] == [1, 1, 0]


def test_compaction_retains_consumed_ids_missing_from_members(spark, used):
    with used.change() as txn:
        txn.append(
            CONSUMED_MEMBERS,
            make_df(spark, CONSUMED_MEMBERS, [{"member_id": "streamed"}]),
        )
    maintenance.compact(used)
    assert used.read(CONSUMED_MEMBERS).collect() == [("streamed",)]


def test_pending_filter_is_pushed_down_despite_consumed_members(used):
    plan = executed_plan(get_pending_members(used.read(MEMBERS)))
    assert re.search(r"DataFilters: \[[^\]]*NOT processed", plan), plan


def test_branch_inherits_source_data_and_isolates_writes(used, tmp_path):
    branch = used.branch(tmp_path / "branch", CORE_TABLES)
    upsert(branch, make_golden_record("1", "fourth"))
    assert (names(branch)["1"], names(used)["1"]) == ("fourth", "third")
    assert read_processed_flags(branch) == read_processed_flags(used)


def test_copied_warehouse_reads_its_own_files(spark, used, tmp_path):
    copy = Warehouse(
        spark, shutil.copytree(used.root.removeprefix("file:"), tmp_path / "copy")
    )
    assert (names(copy), read_processed_flags(copy)) == (
        names(used),
        read_processed_flags(used),
    )
    for table in (GOLDEN, MEMBERS):
        assert all(
            f"{tmp_path}/copy/" in path for path in copy.read(table).inputFiles()
        )


def test_snapshot_py4j_calls_stay_bounded_with_thousands_of_manifests(spark, warehouse):
    upsert(warehouse, make_golden_record("1", "first"))
    manifest_dir = Path(warehouse.root.removeprefix("file:")) / "manifests"
    for version in range(2, 5001):
        shutil.copy(
            manifest_dir / f"{1:012d}.json", manifest_dir / f"{version:012d}.json"
        )
    upsert(warehouse, make_golden_record("1", "second"))

    client = spark.sparkContext._gateway._gateway_client
    with mock.patch.object(
        client, "send_command", wraps=client.send_command
    ) as send_command_spy:
        warehouse.snapshot()
    assert send_command_spy.call_count < 1000
    assert names(warehouse) == {"1": "second"}


def test_only_first_concurrent_commit_succeeds(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.change() as slow_txn:
        slow_txn.upsert(
            GOLDEN, make_df(spark, GOLDEN, [make_golden_record("1", "slow")])
        )
        upsert(warehouse, make_golden_record("2", "quick"))
    assert names(warehouse) == {"2": "quick"}


def test_unwritten_table_is_empty_but_missing_directory_raises(spark, tmp_path):
    golden_df = read_table(spark, str(tmp_path), GOLDEN)
    assert (golden_df.columns, golden_df.count()) == (GOLDEN.columns, 0)
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "mistyped"), GOLDEN)


def test_create_tables_writes_column_comments_and_skips_existing_tables(
    spark, warehouse
):
    seed_table(warehouse, GOLDEN, [make_golden_record("1", "kept")])
    load.create_tables(warehouse)
    assert (
        spark.read.parquet(*warehouse.snapshot().folders(MEMBERS)).schema
        == MEMBERS.schema
    )
    assert names(warehouse) == {"1": "kept"}


def test_defaults_fill_omitted_columns_but_not_nulls(spark, warehouse):
    input_df = make_df(spark, AGENTS, [{"full_name": "Ann Lee"}] * 2).select(
        "full_name", "crm"
    )
    first, second = rows(load.insert_rows(warehouse, AGENTS, input_df, day(3)))
    assert UUID(first["agent_uuid"]) != UUID(second["agent_uuid"])
    expected = {
        "email": "[]",
        "social_links": "{}",
        "crm": None,
        "team_id": None,
        "updated_at": day(3),
    }
    assert expected.items() <= first.items()


@pytest.mark.parametrize(
    ("offered", "complaint"),
    [
        ([make_golden_record("2", None)], "full_name is null"),
        ([make_golden_record("2", "B", score=101)], "score_range"),
        ([make_golden_record("a", "B")], "primary_key"),
        ([make_golden_record("2", "Ann")], "name_team"),
        ([make_golden_record("2", "B"), make_golden_record("3", "B")], "name_team"),
    ],
)
def test_constraint_violation_leaves_table_unchanged(
    spark, warehouse, offered, complaint
):
    seed_table(warehouse, GOLDEN, [make_golden_record("a", "Ann")])
    with pytest.raises(ConstraintViolation, match=complaint):
        load.insert_rows(warehouse, GOLDEN, make_df(spark, GOLDEN, offered), day(0))
    assert names(warehouse) == {"a": "Ann"}


def test_existing_duplicates_do_not_block_unrelated_inserts(spark, warehouse):
    seed_table(
        warehouse,
        GOLDEN,
        [make_golden_record("1", "Ann"), make_golden_record("2", "Ann")],
    )
    load.insert_rows(
        warehouse,
        GOLDEN,
        make_df(spark, GOLDEN, [make_golden_record("3", "Bob")]),
        day(0),
    )
    assert names(warehouse) == {"1": "Ann", "2": "Ann", "3": "Bob"}


def test_unique_keys_are_case_sensitive(spark, warehouse):
    seed_table(warehouse, GOLDEN, [make_golden_record("1", "Ann", team="t1")])
    input_df = make_df(
        spark,
        GOLDEN,
        [
            make_golden_record("2", "Ann", team="T1"),
            make_golden_record("3", "ANN", team="t1"),
        ],
    )
    assert load.insert_rows(warehouse, GOLDEN, input_df, day(0)).count() == 2


def test_keys_containing_null_never_conflict(spark, warehouse):
    null_team_df = make_df(
        spark,
        GOLDEN,
        [
            make_golden_record("1", "Ann", team=None),
            make_golden_record("2", "Ann", team=None),
        ],
    )
    assert load.insert_rows(warehouse, GOLDEN, null_team_df, day(0)).count() == 2


def test_read_directory_returns_latest_complete_export(spark, tmp_path):
    for people in ("xy", "cab"):
        golden_df = make_df(
            spark,
            GOLDEN,
            [
                make_golden_record(name, name, emails=[f"{name}@x.example"])
                for name in people
            ],
        )
        directory.write_directory(
            directory.build_directory_pages(golden_df, page_size=2), str(tmp_path)
        )
    (tmp_path / "000003").mkdir()
    pages_df = directory.read_directory(spark, str(tmp_path)).selectExpr(
        "page_no", "flatten(people.emails)"
    )
    assert sorted(pages_df.collect()) == [
        (1, ["a@x.example", "b@x.example"]),
        (2, ["c@x.example"]),
    ]


def test_register_views_exposes_tables_and_functions_in_sql(spark, warehouse):
    seed_table(
        warehouse, GOLDEN, [make_golden_record("1", "Lee, Ann", emails=["b", " "])]
    )
    register_views(warehouse)
    statement = """SELECT similarity(full_name, ' ann B lee'), similarity(designation, ''),
        merge_contacts(emails, array('a', NULL)) FROM golden"""
    assert spark.sql(statement).collect() == [(0.8, 0.0, ["a", "b"])]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "rows")


def test_scratch_scope_deletes_only_files_created_within_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_df = materialize(outer_df)
        assert inner_df.count() == 3
    assert not any(files.exists(spark, path) for path in inner_df.inputFiles())
    assert outer_df.count() == 3


def test_keys_are_shuffled_only_on_hash_collision(spark):
    existing_df = make_df(spark, GOLDEN, [make_golden_record("1", "Ann")])
    no_conflicts_df, conflicts_df = (
        constraints._find_key_conflicts(
            GOLDEN, make_df(spark, GOLDEN, [make_golden_record("2", name)]), existing_df
        )
        for name in ("Bob", "Ann")
    )
    assert (
        "Exchange"
        not in no_conflicts_df._jdf.queryExecution().executedPlan().toString()
    )
    assert (no_conflicts_df.collect(), conflicts_df.collect()) == ([], [("name_team",)])
    assert "hashpartitioning(key#" in executed_plan(conflicts_df)


def test_tables_are_written_with_zstd(spark, warehouse):
    with warehouse.change() as txn:
        txn.append(GOLDEN, make_df(spark, GOLDEN, [make_golden_record("1", "Ann")]))
    assert {path.split(".")[-2] for path in warehouse.read(GOLDEN).inputFiles()} == {
        "zstd"
    }
