import random
import re
from collections import Counter

import pytest

from rosterfold.llm.substring_dedup import level_lengths, remove_repeated_substrings
from tests.compare import rows
from tests.llm import corpus


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_removed_positions(texts: list, window: int) -> list[set[int]]:
    """Return, for each text, the word positions covered by a repeated `window`-word n-gram."""
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in map(split, texts)
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        for ngrams in ngrams_by_doc
    ]


def test_level_lengths_double_up_to_window_size():
    assert level_lengths(35, 8) == [9, 18, 35]
    assert level_lengths(64, 8) == [8, 16, 32, 64]
    assert level_lengths(5, 1) == [1, 2, 3, 5]
    assert level_lengths(3, 8) == [3]


@pytest.mark.parametrize("window, shortest", [(35, 8), (12, 1), (1, 8)])
def test_matches_brute_force(spark, window, shortest):
    rng = random.Random(window)
    passages = [
        corpus.random_words(rng, n)
        for n in (8, 17, 20, window - 1, window, window + 1, 90)
    ]
    texts = [*corpus.EDGE_CASE_TEXTS, "x " * window, "y " * (window + 1), "p q r " * 30]
    for _ in range(80):
        parts = rng.choices(passages, k=2) + [
            corpus.random_words(rng, rng.randrange(50), 2)
        ]
        words = [
            w
            for part in parts
            for w in part + corpus.random_words(rng, rng.randrange(3))
        ]
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", "\t \r"]) for word in words)
        )

    result = rows(
        remove_repeated_substrings(
            corpus.make_documents(spark, texts), window, shortest
        ).sort("doc_id")
    )
    for row, text, removed in zip(
        result, texts, brute_force_removed_positions(texts, window), strict=True
    ):
        assert split(row["text"]) == [
            word for i, word in enumerate(split(text)) if i not in removed
        ]
        assert (row["n_words"], row["n_removed"]) == (len(split(text)), len(removed))
        assert [i for span in row["removed"] for i in range(*span.values())] == sorted(
            removed
        )
        assert removed or row["text"] == text


def test_removes_repeated_passage_at_end_of_long_text(spark):
    rng = random.Random(2)
    body = " ".join(corpus.random_words(rng, 400_000))
    passage = " ".join(corpus.random_words(rng, 35))
    input_df = corpus.make_documents(
        spark, [f"{body}\n{passage}", f"Before  {passage}\nafter"]
    )
    result = rows(remove_repeated_substrings(input_df).sort("doc_id"))
    assert [row["text"] for row in result] == [f"{body}\n", "Before  \nafter"]


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    texts = ["a b c x", "y a b c", "d e f", "g h i", "j k l", "j k l"]
    input_df = corpus.with_clashing_columns(
        corpus.make_documents(spark, texts, [None, 1, None, 1, 2, 2])
    )
    result = rows(remove_repeated_substrings(input_df, window=3))
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(
        [(None, " x"), (1, "y "), (None, "d e f"), (1, "g h i"), (2, ""), (2, "")]
    )
    corpus.assert_keeps_clashing_columns(result, {"n_words"})
