from collections import Counter

import pytest
from pyspark.sql import functions as F

from rosterfold.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.compare import executed_plan, rows
from tests.llm import corpus


@pytest.mark.parametrize("digest", [sha256, lambda text: F.length(text) % 2])
def test_matches_brute_force_even_with_hash_collisions(spark, digest):
    long_text = "Long text. " * 300_000
    texts = [*corpus.EDGE_CASE_TEXTS, "A", "a ", "É", "é", "Éa", "ÉA", "\u212a", "k"]
    texts += [
        long_text + "x",
        long_text.upper() + "X",
        long_text + "y",
        *["Hot", "hot", "other"] * 200,
    ]
    normalized_texts = [(text or "").encode().lower() for text in texts]
    result = rows(
        find_exact_duplicates(corpus.make_documents(spark, texts), digest=digest).sort(
            "doc_id"
        )
    )
    for row, normalized in zip(result, normalized_texts, strict=True):
        group_ids = [
            doc_id
            for doc_id, other in enumerate(normalized_texts)
            if other == normalized
        ]
        assert (row["keep_id"], row["group_size"]) == (max(group_ids), len(group_ids))
        assert row["kept"] == (row["doc_id"] == max(group_ids))


def test_keeps_one_row_per_group_with_null_ids_tied_ids_and_duplicate_rows(spark):
    texts = ["a", "A", "b", "b", "c", "c", "C", "d"]
    ids = [None, -5, None, None, 1, 1, 1, 1]
    input_df = corpus.with_clashing_columns(corpus.make_documents(spark, texts, ids))
    flagged_rows = rows(find_exact_duplicates(input_df))
    kept_counts = Counter(
        (row["keep_id"], row["group_size"]) for row in flagged_rows if row["kept"]
    )
    assert len(flagged_rows) == 8 and kept_counts == Counter(
        [(-5, 2), (None, 2), (1, 3), (1, 1)]
    )

    deduplicated_rows = rows(drop_exact_duplicates(input_df))
    assert Counter(
        (row["doc_id"], row["text"].lower()) for row in deduplicated_rows
    ) == Counter([(-5, "a"), (None, "b"), (1, "c"), (1, "d")])
    corpus.assert_keeps_clashing_columns(deduplicated_rows)


def test_drop_exact_duplicates_shuffles_each_join_side_once(spark, data_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = executed_plan(
        drop_exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert plan.count("Exchange hashpartitioning") == 2
