"""Language identification using character language models and calibrated rejection thresholds.

A text is assigned the language whose model gives it the lowest cross-entropy, and is rejected if
that exceeds the language's threshold. The threshold is calibrated on held-out labelled texts: only
a small fraction of them may exceed it, and it lies at least halfway between their median and the
median of the same texts reversed. Reversed texts serve as negative examples because they have the
language's letters but not its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.llm.arrays import struct_array, text_portions
from rosterfold.llm.columns import wrap_row, unwrap_row, hash_uniform, sanitize_text
from rosterfold.llm.kneser_ney import (
    ORDER,
    CharacterModel,
    Ngrams,
    count_ngrams,
    estimate_models,
)
from rosterfold.runtime.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_CALIBRATION_SHARE = 0.1
# Skip the calibration holdout for a language if it would leave fewer training characters than this.
_MIN_CHARACTERS = 10_000
# Bits per character above the median that are always accepted, even with a small or atypical holdout.
_MIN_THRESHOLD_MARGIN = 1.0
# The odds that a text fits the language are 1:1 at the threshold and 99:1 at the median.
_LOG_ODDS_AT_MEDIAN = math.log(99)
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


@dataclass(frozen=True)
class Calibration:
    """A language's `median` cross-entropy and rejection `threshold`, in bits per character."""

    median: float
    threshold: float

    def fit(self, cross_entropy: np.ndarray) -> np.ndarray:
        """Map cross-entropy to a goodness-of-fit score from 0 to 1, with 0.5 at the threshold."""
        excess = (cross_entropy - self.threshold) / (self.threshold - self.median)
        return np.exp(-np.logaddexp(0, excess * _LOG_ODDS_AT_MEDIAN))


@dataclass(frozen=True)
class LanguageIdentifier:
    """Trained per-language models, with calibrations for the languages that had held-out data."""

    models: Mapping[str, CharacterModel]
    calibrations: Mapping[str, Calibration] = field(default_factory=dict)

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add `lang_pred`, `score`, `cross_entropy` and `rejected` columns, based only on `text`.

        Ties are broken by language name. The score, from 0 to 1, is the language's posterior among
        the trained languages times the text's goodness of fit. A rejected text is still assigned
        its closest language. A text that is null or has no letters is `und` and rejected, with
        score 0. If there are no models, all other texts are also `und`, but not rejected. Texts are
        never truncated, duplicate rows get the same result, and empty input returns no rows.
        Existing columns with the output names are overwritten, and the rest are preserved.
        """

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                self.predict(texts[chunk])
                for texts in batches
                for chunk in text_portions(texts)
            )

        # Mark the UDF nondeterministic so the optimizer does not duplicate it in a filter on its result.
        prediction = F.arrow_udf(
            predict_batches, _PREDICTION_SCHEMA
        ).asNondeterministic()(sanitize_text())
        scored = wrap_row(documents, prediction=prediction)
        output_columns = scored.select("prediction.*").columns
        return unwrap_row(
            scored, **{name: F.col("prediction")[name] for name in output_columns}
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Compute the columns that `identify` adds, as a struct array, for in-memory texts."""
        ngrams = Ngrams.of(texts)
        languages = sorted(self.models)
        has_letters = (
            ngrams.mean(np.strings.isalpha(ngrams.distinct[:, -1].view("<U1"))) > 0
        )
        best_idx = np.full(len(texts), len(languages))
        score = np.zeros(len(texts))
        min_entropy = np.full(len(texts), np.nan)
        rejected = ~has_letters
        if languages:
            entropies = np.array(
                [self.models[lang].cross_entropy(ngrams) for lang in languages]
            )
            best_idx[has_letters], min_entropy = entropies.argmin(axis=0)[
                has_letters
            ], entropies.min(axis=0)
            score = has_letters / np.exp2(
                (min_entropy - entropies) * np.diff(ngrams.bounds)
            ).sum(axis=0)
        for lang_idx, lang in enumerate(languages):
            if calibration := self.calibrations.get(lang):
                is_predicted = best_idx == lang_idx
                score[is_predicted] *= calibration.fit(min_entropy[is_predicted])
                rejected[is_predicted] = (
                    min_entropy[is_predicted] > calibration.threshold
                )
        return struct_array(
            lang_pred=pa.array([*languages, UNDETERMINED]).take(best_idx),
            score=score,
            cross_entropy=pa.array(min_entropy, mask=best_idx == len(languages)),
            rejected=rejected,
        )

    def calibrated(
        self, texts: DataFrame, false_rejection_rate: float
    ) -> LanguageIdentifier:
        """Return a copy with thresholds calibrated on held-out `text` and `lang` rows."""
        entropies = texts.where(F.col("lang").isin(list(self.models))).select(
            "lang",
            self._own_bits(F.col("text")).alias("bits"),
            self._own_bits(F.reverse("text")).alias("reversed"),
        )
        stats = entropies.groupBy("lang").agg(
            F.median("bits"),
            F.percentile("bits", 1 - false_rejection_rate),
            F.median("reversed"),
        )
        calibrations = {
            lang: Calibration(
                median,
                max(
                    quantile,
                    (median + reversed_median) / 2,
                    median + _MIN_THRESHOLD_MARGIN,
                ),
            )
            for lang, median, quantile, reversed_median in stats.collect()
        }
        return replace(self, calibrations=calibrations)

    def _own_bits(self, text: Column) -> Column:
        """Return the text's cross-entropy under its `lang` model, rounded up to limit cardinality."""

        def compute_cross_entropy(texts: pa.Array, langs: pa.Array) -> pa.Array:
            entropies = np.zeros(len(texts))
            labels = langs.to_numpy(zero_copy_only=False)
            for lang, model in self.models.items():
                rows = np.flatnonzero(labels == lang)
                lang_texts = texts.take(rows)
                for chunk in text_portions(lang_texts):
                    entropies[rows[chunk]] = model.cross_entropy(
                        Ngrams.of(lang_texts[chunk])
                    )
            return pa.array(np.ceil(entropies * 100) / 100)

        return F.arrow_udf(compute_cross_entropy, "double")(text, "lang")


def train_identifier(
    labelled: DataFrame,
    false_rejection_rate: float = 0.01,
    max_ngrams: int = 4_000_000,
    max_languages: int = 250,
) -> LanguageIdentifier:
    """Train an identifier on the full `text` of every row with a `lang` and at least one letter.

    At most `false_rejection_rate` of each language's calibration texts are rejected. The models are
    shipped to every task, so in total they store at most the `max_ngrams` most frequent n-grams,
    for the `max_languages` languages with the most text. Duplicate rows are each counted.
    """
    texts = (
        labelled.select(F.col("lang").cast("string"), sanitize_text().alias("text"))
        .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("spare", hash_uniform("text") < _CALIBRATION_SHARE)
    )
    with scratch_scope():
        counts = materialize(count_ngrams(texts))
        lang_sizes = (
            counts.groupBy("lang")
            .agg(
                F.sum("occurrences").alias("total"),
                F.expr("sum(IF(spare, 0, occurrences)) AS rest"),
            )
            .orderBy(F.desc("total"), "lang")
            .take(max_languages)
        )
        calibration_langs = [
            row.lang for row in lang_sizes if row.rest >= _MIN_CHARACTERS
        ]
        is_held_out = F.col("spare") & F.col("lang").isin(calibration_langs)
        # At most n n-grams of each order can have a relative frequency of 1/n or more.
        min_counts = {
            row.lang: row.total * ORDER * len(lang_sizes) / max_ngrams
            for row in lang_sizes
        }
        identifier = LanguageIdentifier(
            estimate_models(counts.where(~is_held_out), min_counts)
        )
    return identifier.calibrated(texts.where(is_held_out), false_rejection_rate)
