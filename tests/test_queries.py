"""Compare queries with reference SQL: all on edge-case data, the main jobs also on sample data."""

import json
import re

import pytest

from rosterfold.queries import merging, serving, shared_sql, steps, streams
from rosterfold.queries.catalog import QUERIES, STATEMENTS
from rosterfold.runtime import limits
from tests import plain
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    executed_plan,
    rows,
    run_sql,
)

MAIN_JOBS = (
    "load_rosters_csv",
    "load_agents_csv",
    "build_members",
    "score_candidates",
    "resolve_end_to_end",
    "drain_backlog",
    "search_by_name",
    "consolidate_golden",
)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), awkward_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_query_matches_sql_on_sample_tables(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, STATEMENTS[name])


@pytest.fixture
def large_table_strategies(configure):
    """Force every operator to use its strategy for large, skewed tables on the edge-case data."""
    configure(
        {
            limits.MAX_WINDOW_ROWS: 1,
            limits.ROWS_PER_SALT: 2,
            limits.MAX_LISTED_PAIRS: 6,
            limits.MAX_NAMES_PER_SIGNATURE: 1,
            limits.MAX_GATHERED_TEAM_PEOPLE: 1,
            limits.MIN_NARROWED_TABLE_BYTES: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.mark.parametrize(
    "name",
    [
        "resolve_end_to_end",
        "merge_until_idle",
        "score_candidates",
        "fuzzy_name_pairs",
        "ambiguous_matches",
        "approx_name_pairs",
        "roster_turnover",
        "designation_history",
        "export_team_directory",
        "stream_contact_lookups",
    ],
)
def test_large_table_strategies_match_sql(
    spark, awkward_dir, large_table_strategies, name
):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), awkward_dir, STATEMENTS[name])


def assert_matches_full_drain(
    actual: list[dict], data_dir: str, ctes: str, golden_table: str
) -> None:
    """Assert the rows match a single-batch drain; new records may use any member's job title."""
    statement = f"""WITH {ctes}, {shared_sql.upsert_ctes("resolved", golden_table)}
        SELECT *, if(agent_id IN (SELECT agent_id FROM {golden_table}), [designation],
            (SELECT list(designation) FROM resolved r
            WHERE r.full_name = after.full_name
                AND r.source_team_id = after.source_team_id)) AS titles
        FROM after"""
    expected = run_sql(data_dir, statement)
    allowed_titles = {row["agent_id"]: row["titles"] for row in expected.to_pylist()}
    assert_same_rows(
        actual, expected.select(list(actual[0])).to_pylist(), ignore=("designation",)
    )
    assert all(row["designation"] in allowed_titles[row["agent_id"]] for row in actual)


def test_stream_merge_matches_full_drain(spark, awkward_dir, large_table_strategies):
    actual = rows(streams.stream_merge(spark, awkward_dir))
    assert_matches_full_drain(actual, awkward_dir, shared_sql.resolved_ctes(), "golden")


def test_stream_rosters_to_golden_matches_full_drain(spark, awkward_dir):
    resolved_ctes = shared_sql.resolved_ctes(
        f"(FROM added WHERE {shared_sql.IS_PENDING})"
    )
    ctes = f"{shared_sql.added_member_ctes(stored=None)}, {resolved_ctes}"
    actual = rows(streams.stream_rosters_to_golden(spark, awkward_dir))
    assert_matches_full_drain(actual, awkward_dir, ctes, shared_sql.EMPTY_GOLDEN)


def test_lineage_is_added_to_metadata_of_any_shape(spark, awkward_dir):
    statement = f"""WITH {shared_sql.resolved_ctes()}
        SELECT full_name, source_team_id, source_metadata, list_sort(list(member_id)) AS member_ids,
            list_sort(list_distinct(list(agent_uuid))) AS agent_uuids,
            if(count(agent_uuid) > 0, ['agents', 'members'], ['members']) AS source_tables
        FROM resolved LEFT JOIN golden USING (full_name, source_team_id) GROUP BY ALL"""
    expected = run_sql(awkward_dir, statement).to_pylist()
    for row in expected:
        lineage = {
            name: value for name, value in row.items() if isinstance(value, list)
        }
        row["source_metadata"] = (
            plain.parse_json_or_none(row["source_metadata"], dict) or {}
        ) | lineage
    actual = rows(merging.attach_lineage(spark, awkward_dir))
    for row in actual:
        row["source_metadata"] = json.loads(row["source_metadata"])
    assert_same_rows(actual, expected)


def test_merge_and_report_returns_its_log_entry(spark, awkward_dir):
    (entry,) = rows(merging.merge_and_report(spark, awkward_dir))
    (processed_count,) = run_sql(awkward_dir, steps.COUNT_PROCESSED_SQL)[
        "members"
    ].to_pylist()
    assert (entry["id"], entry["status"], entry["total_processed"]) == (
        30,
        "completed",
        processed_count,
    )


def test_predicate_pushdown_and_column_pruning(spark, data_dir):
    confidence_plan = executed_plan(serving.lookup_by_confidence(spark, data_dir))
    assert "GreaterThanOrEqual(confidence_score,60)" in confidence_plan
    emails_plan = executed_plan(steps.normalize_emails(spark, data_dir))
    assert "ReadSchema: struct<research_uuid:string,team_members:string>" in emails_plan
    assert "Exchange" not in emails_plan


@pytest.mark.parametrize("name", ["lookup_by_team", "lookup_by_contact"])
def test_lookups_prefilter_large_golden_table(
    spark, awkward_dir, large_table_strategies, name
):
    result_df = QUERIES[name](spark, awkward_dir)
    assert re.search("BroadcastHashJoin.*LeftSemi", executed_plan(result_df))
    assert_matches_sql(result_df, awkward_dir, STATEMENTS[name])
