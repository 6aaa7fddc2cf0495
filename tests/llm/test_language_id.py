import random
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rosterfold.llm import kneser_ney, queries
from rosterfold.llm.language_id import train_identifier
from tests.build import df_from_tuples
from tests.compare import assert_same_rows, rows
from tests.llm import corpus

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def identifier(spark, data_dir):
    return train_identifier(queries.read_table(spark, data_dir, "documents"))


def reference_probability(texts: list[str], ngram: str) -> float:
    padded = [f"   {text.lower()} " for text in texts]
    counts_by_order = [
        Counter(text[i : i + 4] for text in padded for i in range(len(text) - 3))
    ]
    for _ in range(3):
        counts_by_order.insert(0, Counter(gram[1:] for gram in counts_by_order[0]))
    probability = 1 / (sys.maxunicode + 1)
    for order, counts in enumerate(counts_by_order, 1):
        suffix = ngram[-order:]
        if context_counts := [
            count for gram, count in counts.items() if gram[:-1] == suffix[:-1]
        ]:
            backoff_mass = kneser_ney.DISCOUNT * len(context_counts) * probability
            probability = (
                max(counts[suffix] - kneser_ney.DISCOUNT, 0) + backoff_mass
            ) / sum(context_counts)
    return probability


def to_code_points(ngrams: list[str]) -> np.ndarray:
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


def test_models_match_reference_kneser_ney_and_sum_to_one_when_pruned(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("aAbcé ", k=60)) for _ in range(20)]
    labelled_df = df_from_tuples(
        spark, LABELLED_SCHEMA, [(lang, text) for lang in "xy" for text in texts]
    )
    models = kneser_ney.estimate_models(
        kneser_ney.count_ngrams(labelled_df), {"x": 0.0, "y": 5.0}
    )

    ngrams = ["".join(rng.choices("abcéz ", k=4)) for _ in range(60)]
    expected = [reference_probability(texts, ngram) for ngram in ngrams]
    assert models["x"].probabilities(to_code_points(ngrams)) == pytest.approx(expected)
    surprisals = -np.log2(
        [reference_probability(texts, ngram) for ngram in ("   a", "  ab", " ab ")]
    )
    entropies = models["x"].cross_entropy(
        kneser_ney.Ngrams.of(pa.array(["ab", "", "Ab"]))
    )
    assert entropies[[0, 2]] == pytest.approx([surprisals.mean()] * 2)

    continuations = np.tile(to_code_points(["aab "]), (sys.maxunicode + 1, 1))
    continuations[:, -1] = np.arange(len(continuations))
    assert models["y"].probabilities(continuations).sum() == pytest.approx(1)


def test_held_out_accuracy(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "documents").select(
        "doc_id", "lang"
    )
    result = rows(
        queries.predicted_languages(spark, data_dir).join(labels_df, "doc_id")
    )
    held_out = [row for row in result if row["held_out"]]
    assert (
        len(result) == labels_df.count() and 0.15 < len(held_out) / len(result) < 0.25
    )
    assert all(0 <= row["score"] <= 1 for row in result)
    assert sum(row["lang_pred"] == row["lang"] for row in held_out) > 0.97 * len(
        held_out
    )
    assert sum(row["rejected"] for row in held_out) < 0.04 * len(held_out)


def test_held_out_labels_do_not_leak_into_predictions(spark, data_dir, tmp_path):
    relabelled_df = queries.read_table(spark, data_dir, "documents").withColumn(
        "lang", F.expr("IF(crc32(binary(string(doc_id))) % 5 = 0, 'xx', lang)")
    )
    relabelled_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        *(rows(queries.predicted_languages(spark, d)) for d in (data_dir, tmp_path))
    )


def test_rejects_unseen_languages_and_random_text(spark, identifier):
    random_text = "".join(
        random.Random(6).choices("abcdefghijklmnopqrstuvwxyz  ", k=400)
    )
    texts = [
        "Съешь же ещё этих мягких булок " * 9,
        "東京は日本の首都です。" * 9,
        random_text,
    ]
    for row in rows(identifier.identify(corpus.make_documents(spark, texts))):
        assert (
            row["rejected"]
            and row["score"] < 0.5
            and row["lang_pred"] in identifier.models
        )


def test_handles_edge_cases_and_scores_long_texts_in_full(spark, data_dir, identifier):
    long_docs_df = queries.read_table(spark, data_dir, "documents").where(
        "n_chars > 3000"
    )
    english, german = (
        long_docs_df.where(F.col("lang") == lang).first().text for lang in ("en", "de")
    )
    texts = [*corpus.EDGE_CASE_TEXTS, "12 + 34", english * 20 + german * 900]
    input_df = corpus.with_clashing_columns(corpus.make_documents(spark, texts))
    result = rows(identifier.identify(input_df).sort("doc_id"))
    for row, text in zip(result, texts, strict=True):
        has_no_letters = not any(map(str.isalpha, text or ""))
        assert (row["lang_pred"] == "und") == has_no_letters
        assert not has_no_letters or (row["rejected"], row["score"]) == (True, 0)
    assert result[-1]["lang_pred"] == "de"
    corpus.assert_keeps_clashing_columns(result, {"score", "rejected"})


def test_handles_ties_low_resource_languages_and_empty_training_set(spark):
    labelled_rows = [
        ("b", "same"),
        ("a", "same"),
        ("c", "zzz"),
        ("d", None),
        ("e", "1"),
        (None, "x"),
    ]
    input_df = corpus.make_documents(spark, ["same", "zz", None])

    def train_and_predict(training_rows):
        predictions_df = (
            train_identifier(df_from_tuples(spark, LABELLED_SCHEMA, training_rows))
            .identify(input_df)
            .sort("doc_id")
        )
        return [(row["lang_pred"], row["rejected"]) for row in rows(predictions_df)]

    assert train_and_predict(labelled_rows) == [
        ("a", False),
        ("c", False),
        ("und", True),
    ]
    assert train_and_predict([]) == [("und", False), ("und", False), ("und", True)]
