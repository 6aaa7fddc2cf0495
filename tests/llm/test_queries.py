"""Corpus query tests: parity with reference SQL, edge-case and empty tables, and query plans."""

import math
import re
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rosterfold.llm import queries
from rosterfold.runtime.scratch import materialize
from tests.build import df_from_tuples
from tests.compare import assert_matches_sql, rows, written_plans
from tests.llm import corpus

QUERIES_WITH_SQL = [
    "repeated_passages",
    "nearest_embeddings",
    "near_copies",
    "url_verdicts",
    "exact_copies",
]
QUERIES_WITHOUT_SQL = [
    "bpe_round_trip",
    "mixed_shards",
    "predicted_languages",
    "repeated_lines",
    "packed_sequences",
]
TEXTS = [
    *corpus.EDGE_CASE_TEXTS,
    *corpus.EDGE_CASE_TEXTS,
    " w\n" * 40 + "end",
    "\tstart " + "v  " * 40,
]


def write_tables(
    spark, output_dir: Path, texts: list, embeddings: list, urls: list
) -> str:
    tables = {
        "documents": corpus.make_documents(spark, texts).selectExpr(
            "*",
            "nullif('en', IF(doc_id % 3 = 0, 'en', '')) AS lang",
            "string(NULL) AS source",
        ),
        "embeddings": df_from_tuples(
            spark, "vec_id long, embedding array<float>", enumerate(embeddings)
        ),
        "pages": df_from_tuples(spark, "page_id long, url string", enumerate(urls)),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    embeddings = [
        [1.0, -0.3],
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [0.2, 0.1],
        [0.2, 0.1],
    ]
    urls = [None, "", "://", "x://NET/", "http://example.net/en/"]
    return write_tables(spark, tmp_path_factory.mktemp("odd"), TEXTS, embeddings, urls)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("empty"), [], [], [])


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql(spark, request, name, tables):
    input_dir = request.getfixturevalue(tables)
    sql = getattr(queries, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(queries, name)(spark, input_dir), input_dir, sql)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_retains_all_edge_case_documents(spark, odd_dir, name):
    result = rows(getattr(queries, name)(spark, odd_dir))
    assert {row["doc_id"] for row in result} == set(range(len(TEXTS)))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_empty_tables_return_empty_results(spark, empty_dir, name):
    assert rows(getattr(queries, name)(spark, empty_dir)) == []


def test_shards_include_text_size_and_checksum(spark, odd_dir):
    for row in rows(queries.mixed_shards(spark, odd_dir)):
        text_bytes = (TEXTS[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )


@pytest.mark.parametrize("name", ["mixed_shards", "url_verdicts", "exact_copies"])
def test_native_queries_run_no_python_on_executors(spark, data_dir, name):
    with written_plans() as plans:
        materialize(getattr(queries, name)(spark, data_dir))
    assert not re.search("Python|Arrow|RDD|Cartesian|NestedLoop", "".join(plans))
