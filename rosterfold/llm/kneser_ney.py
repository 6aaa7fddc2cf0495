"""Per-language character n-gram models with interpolated Kneser-Ney smoothing.

Spark counts the n-grams and estimates the weights (Chen and Goodman, "An Empirical Study of
Smoothing Techniques for Language Modeling", 1998). A model is stored as a sorted array of n-gram
hashes with a parallel array of weights. Case, digits and whitespace are normalized.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.llm.arrays import (
    flatten_code_points,
    mix64,
    run_offsets,
    chunk_text_batches,
)

ORDER = 4
DISCOUNT = 0.75

_MULTIPLIERS = mix64(np.arange(ORDER)) | 1
_UNIFORM_PROBABILITY = 1 / (sys.maxunicode + 1)


def _hashes(columns: Sequence[np.ndarray], count: int) -> np.ndarray:
    """Hash `count` n-grams, given as one array of code points per character position."""
    hashes = np.full(count, len(columns), np.uint64)
    for column, multiplier in zip(columns, _MULTIPLIERS):
        hashes += column * multiplier
    return hashes


def _normalize_character(character: str) -> str:
    return (
        " "
        if character.isspace()
        else "0" if character.isdigit() else character.lower()[0]
    )


@dataclass(frozen=True)
class Ngrams:
    """The n-grams ending at each character of a batch of texts, including a trailing pad space.

    They are dictionary-encoded: `distinct` has one row of normalized code points per distinct raw
    n-gram, and `occurrences` holds indices into those rows.
    """

    distinct: np.ndarray
    occurrences: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Ngrams:
        padded = pc.binary_join_element_wise(
            " " * (ORDER - 1), texts.cast(pa.string()), " ", ""
        )
        code_points, offsets = flatten_code_points(padded)
        windows = np.lib.stride_tricks.sliding_window_view(code_points, ORDER)
        is_within_text = np.ones(len(windows), bool)
        is_within_text[offsets[1:-1, None] - np.arange(1, ORDER)] = False

        encoded = pa.array(
            _hashes(windows.T, len(windows))[is_within_text]
        ).dictionary_encode()
        occurrences = encoded.indices.to_numpy().astype(np.intp)
        window_idx = np.empty(len(encoded.dictionary), np.intp)
        window_idx[occurrences] = np.flatnonzero(is_within_text)
        alphabet, alphabet_idx = np.unique(windows[window_idx], return_inverse=True)
        normalized = np.array(
            [ord(_normalize_character(chr(code))) for code in alphabet], "<u4"
        )
        return cls(
            normalized[alphabet_idx],
            occurrences,
            offsets - (ORDER - 1) * np.arange(len(offsets)),
        )

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average `values`, which is aligned with `distinct`, over the n-grams of each text."""
        return np.add.reduceat(values[self.occurrences], self.bounds[:-1]) / np.diff(
            self.bounds
        )


class HashArray:
    """Maps strings of up to `ORDER` characters to weights, by binary search on their hashes."""

    def __init__(self, strings: pa.Array, weights: np.ndarray, default: float):
        code_points, offsets = flatten_code_points(strings)
        hashes = np.empty(len(strings), np.uint64)
        for length in range(ORDER + 1):
            rows = np.flatnonzero(np.diff(offsets) == length)
            hashes[rows] = _hashes(
                [code_points[offsets[rows] + i] for i in range(length)], len(rows)
            )
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._weights = weights[order]
        self._otherwise = default

    def __getitem__(self, strings: np.ndarray) -> np.ndarray:
        """Look up the weight of each row of code points, falling back to the default."""
        query_hashes = _hashes(strings.T, len(strings))
        positions = np.minimum(
            np.searchsorted(self._hashes, query_hashes), len(self._hashes) - 1
        )
        return np.where(
            self._hashes[positions] == query_hashes,
            self._weights[positions],
            self._otherwise,
        )


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities (`shares`) and per-context backoff weights (`backoffs`)."""

    shares: HashArray
    backoffs: HashArray

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each row's last code point given the preceding ones."""
        probability = np.full(len(ngrams), _UNIFORM_PROBABILITY)
        for length in range(1, ORDER + 1):
            suffix = ngrams[:, -length:]
            probability = (
                self.shares[suffix] + self.backoffs[suffix[:, :-1]] * probability
            )
        return probability

    def cross_entropy(self, ngrams: Ngrams) -> np.ndarray:
        """Return the cross-entropy of each text in bits per character."""
        return ngrams.mean(-np.log2(self.probabilities(ngrams.distinct)))


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Count the `occurrences` of each `ngram` in `text`, grouped by all other columns."""
    labels = texts.drop("text")
    label_columns = labels.columns

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.table(batch.select(label_columns)).append_column(
                "row", [np.arange(len(batch))]
            )
            groups = rows.group_by(label_columns, use_threads=False).aggregate(
                [("row", "list")]
            )
            for chunk in chunk_text_batches(
                batch.take(group.values) for group in groups["row_list"]
            ):
                ngrams = Ngrams.of(chunk["text"])
                decoded = ngrams.distinct.tobytes().decode("utf-32-le")
                strings = [
                    decoded[i : i + ORDER] for i in range(0, len(decoded), ORDER)
                ]
                yield (
                    chunk.select(label_columns)
                    .take(np.zeros(len(strings), int))
                    .append_column("ngram", pa.array(strings))
                    .append_column(
                        "occurrences", pa.array(np.bincount(ngrams.occurrences))
                    )
                )

    schema = labels.selectExpr(
        "*", "string(NULL) AS ngram", "bigint(NULL) AS occurrences"
    ).schema
    grouped = texts.mapInArrow(count_partition, schema).groupBy(*label_columns, "ngram")
    return grouped.agg(F.sum("occurrences").alias("occurrences"))


def estimate_models(
    counts: DataFrame, min_counts: Mapping[str, float]
) -> dict[str, CharacterModel]:
    """Estimate a model for each language in `min_counts` from n-gram counts by `lang`.

    All counts contribute to the estimate. N-grams below their language's minimum count are then
    pruned, and their probability mass moves to their context's backoff weight.
    """
    if not min_counts:
        return {}
    order_counts = (
        counts.where(F.col("lang").isin(list(min_counts)))
        .groupBy("lang", "ngram")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("occurrences").alias("weight"),
        )
    )
    all_counts = order_counts
    for _ in range(ORDER - 1):
        # Lower orders use continuation counts: the number of distinct preceding characters.
        order_counts = order_counts.groupBy(
            "lang", F.substring("ngram", 2, ORDER).alias("ngram")
        ).agg(F.sum("occurrences").alias("occurrences"), F.count("*").alias("weight"))
        all_counts = all_counts.unionByName(order_counts)

    min_count_map = F.map_from_arrays(
        F.lit(list(min_counts)), F.lit(list(min_counts.values()))
    )
    is_stored = F.col("occurrences") >= min_count_map[F.col("lang")]
    contexts = (
        all_counts.groupBy("lang", F.expr("left(ngram, length(ngram) - 1) AS context"))
        .agg(
            F.sum("weight").alias("total"),
            F.sum(F.when(is_stored, F.col("weight") - DISCOUNT)).alias("spent"),
            F.collect_list(F.when(is_stored, F.struct("ngram", "weight"))).alias(
                "stored"
            ),
        )
        .where("spent > 0")
        .selectExpr(
            "lang",
            "context",
            "1 - spent / total AS backoff",
            "stored.ngram AS ngrams",
            f"transform(stored.weight, weight -> (weight - {DISCOUNT}D) / total) AS shares",
        )
        .toArrow()
        .sort_by("lang")
    )
    languages = contexts["lang"].to_numpy()
    return {
        languages[start]: _build_model(contexts[start:end])
        for start, end in pairwise(run_offsets(languages))
    }


def _build_model(contexts: pa.Table) -> CharacterModel:
    (batch,) = contexts.combine_chunks().to_batches()
    return CharacterModel(
        shares=HashArray(
            batch["ngrams"].flatten(), batch["shares"].flatten().to_numpy(), 0
        ),
        backoffs=HashArray(batch["context"], batch["backoff"].to_numpy(), 1),
    )
