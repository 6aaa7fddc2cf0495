"""Trigram similarity of names.

A name is tokenized into lowercase runs of letters and digits. Each word is padded with two leading
spaces and one trailing space, then split into character trigrams. The similarity of two names is
the Jaccard index of their trigram sets: the size of the intersection over the size of the union.
"""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = r"[\p{L}\p{Nd}]+"
# Uses a lookahead to capture overlapping trigrams, skipping those that span a word boundary.
_TRIGRAM_PATTERN = r"(?=(  \S|.\S.))."


def name_key(name: Column) -> Column:
    """Normalize a name to its sorted, distinct words. Names with equal keys have equal trigrams."""
    words = F.regexp_extract_all(F.lower(name), F.lit(_WORD_PATTERN), 0)
    return F.concat_ws("  ", F.sort_array(F.array_distinct(words)))


def trigrams(key: Column) -> Column:
    """Return the distinct trigrams of a `name_key`."""
    padded = F.concat(F.lit("  "), key, F.lit(" "))
    return F.array_distinct(F.regexp_extract_all(padded, F.lit(_TRIGRAM_PATTERN), 1))


def trigram_counts(left_key: Column, right_key: Column) -> dict[str, Column]:
    """Return `shared_trigrams` and `total_trigrams` for two name keys, for use with `withColumns`."""
    left = trigrams(left_key)
    right = trigrams(right_key)
    shared = F.size(F.array_intersect(left, right))
    return {
        "shared_trigrams": shared,
        "total_trigrams": F.size(left) + F.size(right) - shared,
    }


def trigram_similarity() -> Column:
    """Compute the similarity from the `trigram_counts` columns, or 0 if there are no trigrams."""
    return F.coalesce(F.try_divide("shared_trigrams", "total_trigrams"), F.lit(0.0))


def meets_threshold(threshold: Fraction) -> Column:
    """Return whether the similarity from the `trigram_counts` columns is at least `threshold`.

    The threshold must be positive. The comparison uses integer arithmetic to avoid rounding errors,
    so 8 out of 10 is exactly 4/5.
    """
    shared = F.col("shared_trigrams").cast("long")
    total = F.col("total_trigrams").cast("long")
    return (total > 0) & (shared * threshold.denominator >= total * threshold.numerator)
