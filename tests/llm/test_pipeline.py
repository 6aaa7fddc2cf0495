import random

import pytest

import corpus_pipeline
from rosterfold.llm import queries
from rosterfold.runtime.scratch import materialize
from tests.build import df_from_tuples
from tests.compare import rows
from tests.llm import corpus

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, n_chars long"
SYLLABLES = {
    "xx": ["ta", "ri", "mon", "el", "su"],
    "yy": ["kö", "pf", "zu", "wi", "bach"],
}


def random_text(rng: random.Random, lang: str, num_words: int = 150) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


def run_all_stages(spark, docs_df) -> list[list[dict]]:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, ""))
        results.append(rows(docs_df))
    return results


def test_each_stage_removes_only_its_injected_cases(spark):
    rng = random.Random(18)
    docs_by_id = {
        doc_id: (random_text(rng, lang), lang)
        for doc_id, lang in enumerate(["xx", "yy"] * 60)
    }
    passage = random_text(rng, "xx", 51)
    injected_texts = {
        200: None,
        201: "1234 5678",
        202: "Съешь же ещё этих мягких булок",
        203: docs_by_id[0][0].upper(),
        204: docs_by_id[2][0] + " tarimon",
        205: f"{passage}\n{random_text(rng, 'xx')}",
        206: passage,
    }
    docs_by_id |= {doc_id: (text, None) for doc_id, text in injected_texts.items()}
    input_rows = [
        (doc_id, text, lang, len(text or ""))
        for doc_id, (text, lang) in docs_by_id.items()
    ]
    docs_df = corpus.with_clashing_columns(
        df_from_tuples(spark, DOCUMENT_SCHEMA, input_rows)
    )

    *filter_results, pieces = run_all_stages(spark, docs_df)
    remaining_ids = set(docs_by_id)
    for result, dropped_ids in zip(
        filter_results, [{200, 201, 202}, {0}, {204}, {206}], strict=True
    ):
        remaining_ids -= dropped_ids
        assert sorted(row["doc_id"] for row in result) == sorted(remaining_ids)
        assert list(result[0]) == docs_df.columns
        corpus.assert_keeps_clashing_columns(result)
    for row in filter_results[-1]:
        assert row["text"] == docs_by_id[row["doc_id"]][0].removeprefix(passage)
        assert row["n_chars"] == len(row["text"])
    assert {piece["doc_id"] for piece in pieces} == remaining_ids


@pytest.mark.parametrize("repeats", [0, 2], ids=["empty", "repeated"])
def test_handles_rows_with_all_columns_null_except_text(spark, repeats):
    input_rows = [(None, text, None, None) for text in [None, "", "a", "b c"] * repeats]
    row_counts = [
        len(result)
        for result in run_all_stages(
            spark, df_from_tuples(spark, DOCUMENT_SCHEMA, input_rows)
        )
    ]
    assert row_counts == ([4, 2, 2, 2, 2] if repeats else [0] * 5)


def test_most_sample_documents_are_packed(spark, data_dir):
    packed_count = (
        corpus_pipeline.run(spark, data_dir).select("doc_id").distinct().count()
    )
    assert (
        0.7
        < packed_count / queries.read_table(spark, data_dir, "documents").count()
        < 0.95
    )
