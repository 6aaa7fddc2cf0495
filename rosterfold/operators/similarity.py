"""An exact trigram similarity join that avoids all-pairs comparison within large blocks.

Names are deduplicated into keys, and each key gets a few signatures, chosen so that any two keys
that meet the threshold share at least one. An equi-join on signatures generates candidate pairs.
A size filter and a 128-bit sketch prune nearly all false positives inside the join, and the
remaining pairs are verified by counting trigrams.

* A block with few indexed names uses a single signature, which costs one row per name.
* High thresholds allow only a few differing trigrams. The trigrams are partitioned so that at least
  one partition has no differences, and each partition is a signature (Arasu, Ganti and Kaushik,
  "Efficient Exact Set-Similarity Joins", 2006). This needs no frequency statistics.
* Blocks in which too many names share a partition signature, and all large blocks under a low
  threshold, use prefix filtering on the block's rarest trigrams (Xiao, Wang, Lin and Yu, "Efficient
  Similarity Joins for Near Duplicate Detection", 2008). A trigram that is not rare enough is paired
  with a second one, and signatures that are still skewed are salted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.functions.trigrams import meets_threshold, trigrams
from rosterfold.operators.blocks import in_blocks, block_hash, in_large_block
from rosterfold.operators.joins import lookup, salted_join
from rosterfold.runtime import limits
from rosterfold.runtime.scratch import materialize

TIGHT_THRESHOLD = Fraction(3, 4)

# Comparing a name with this many sketches is cheaper than shuffling it once per signature.
_MAX_WHOLE_BLOCK = 200
# Partition the sketch instead of the trigrams when a pair may differ in at most this many trigrams.
_MAX_SKETCH_ALLOWANCE = 9
# A trigram found in at most this many indexed names of a block is used as a signature on its own.
_RARE_TRIGRAM = 8
# Longer strings would produce too many trigram pairs, so they use single-trigram signatures.
_MAX_PAIRED_SIZE = 96
# The sketch prunes nearly all pairs inside the join, so a salted-join tile can cover far more pairs
# than it could if they were all emitted.
_TILE_WIDENING = 16

# Name features included in each signature row. Identical keys share all their signatures, so they
# are paired only on the `leading` ones.
_SIGNED = ("key", "size", "reach", "low", "high", "leading")


@dataclass(frozen=True)
class NameIndex:
    """A signature index over names, with the function that builds compatible probe signatures."""

    threshold: Fraction
    block: tuple[str, ...]
    signatures: DataFrame
    _sign: Callable[[DataFrame], DataFrame]
    _salted: bool

    @classmethod
    def of(
        cls, names: DataFrame, threshold: Fraction, block: Sequence[str] = ()
    ) -> NameIndex:
        """Build an index from rows with the `block` columns and `name_key`. Duplicates are allowed."""
        if not 0 < threshold <= 1:
            raise ValueError(f"threshold must lie in (0, 1], not {threshold}")
        features = materialize(_build_name_features(names, block))
        max_small_block_size = min(
            _MAX_WHOLE_BLOCK, limits.MAX_NAMES_PER_SIGNATURE.of(names)
        )
        is_large = in_large_block(features, block, max_small_block_size)
        is_high_threshold = threshold >= TIGHT_THRESHOLD

        def build_base_signatures(rows: DataFrame) -> DataFrame:
            signature_rows = _block_signatures(rows.where(~is_large))
            if is_high_threshold:
                signature_rows = signature_rows.unionByName(
                    _partition_signatures(rows.where(is_large), threshold)
                )
            return signature_rows

        use_prefix_filter = (
            _is_oversized_block(features.where(is_large), threshold, block)
            if is_high_threshold
            else is_large
        )
        if use_prefix_filter is None:
            signatures = build_base_signatures(features)
            return cls(
                threshold,
                tuple(block),
                signatures,
                build_base_signatures,
                _salted=False,
            )

        trigram_rows = _explode_trigrams(features.where(use_prefix_filter))
        frequencies = materialize(trigram_rows.groupBy("block_hash", "trigram").count())

        def build_signatures(rows: DataFrame, probing: bool = True) -> DataFrame:
            signature_rows = _rare_trigram_signatures(
                rows.where(use_prefix_filter), threshold, frequencies, probing
            )
            return materialize(
                signature_rows.unionByName(
                    build_base_signatures(rows.where(~use_prefix_filter))
                )
            )

        return cls(
            threshold,
            tuple(block),
            build_signatures(features, probing=False),
            build_signatures,
            _salted=True,
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> NameIndex:
        """Return a copy with `func` applied to the signatures, to materialize or filter them."""
        return replace(self, signatures=func(self.signatures))

    def similar(self, names: DataFrame) -> DataFrame:
        """Return each pair of an input `left_key` and indexed `right_key` that meets the threshold.

        The result also has the block columns, `shared_trigrams` and `total_trigrams`.
        """
        probes = self._sign(_build_name_features(names, self.block))
        left, right = (
            signatures.withColumnsRenamed({name: f"{side}_{name}" for name in _SIGNED})
            for side, signatures in (("left", probes), ("right", self.signatures))
        )
        join_with_salt = partial(salted_join, left, widening=_TILE_WIDENING)
        # Size estimates miss the row fan-out from signatures, so prevent a broadcast join.
        join = join_with_salt if self._salted else left.hint("merge").join
        candidates = (
            join(right, ["signature", *self.block])
            .where(
                _may_reach_threshold(self.threshold)
                & F.expr("left_leading OR left_key != right_key")
            )
            .selectExpr(
                *self.block,
                "left_key",
                "right_key",
                "int(left_size + right_size) AS sizes",
            )
            .distinct()
        )
        intersection = F.array_intersect(
            trigrams(F.col("left_key")), trigrams(F.col("right_key"))
        )
        count_if_identical = F.expr("IF(left_key = right_key, int(sizes / 2), NULL)")
        shared_count = F.coalesce(count_if_identical, F.size(intersection))
        # Filters are not pushed down through a generator, so the trigrams are counted only once.
        return (
            candidates.withColumn("shared_trigrams", F.explode(F.array(shared_count)))
            .selectExpr("* EXCEPT (sizes)", "sizes - shared_trigrams AS total_trigrams")
            .where(meets_threshold(self.threshold))
        )


def find_similar_keys(
    left: DataFrame, right: DataFrame, threshold: Fraction, block: Sequence[str] = ()
) -> DataFrame:
    """Build a single-use index on `right` and probe it with `left`. See `NameIndex.similar`."""
    return NameIndex.of(right, threshold, block).similar(left)


def _build_name_features(names: DataFrame, block: Sequence[str]) -> DataFrame:
    """Return distinct keys with their trigram hashes and a sketch that flips one bit per trigram."""
    hashes = F.transform(
        trigrams(F.col("key")), lambda t: F.shiftrightunsigned(F.hash(t), 1)
    )
    # Keep the key and sketch non-nullable, or the join adds a null check that recomputes them.
    sketch_template = "aggregate(hashes, 0L, (bits, h) -> IF(h & 64 = {}, bits ^ shiftleft(1L, h), bits))"
    return (
        names.selectExpr(*block, "coalesce(name_key, '') AS key")
        .distinct()
        .select("*", block_hash(block), hashes.alias("hashes"))
        .selectExpr(
            "*",
            "bigint(size(hashes)) AS size",
            f"coalesce({sketch_template.format(0)}, 0) AS low",
            f"coalesce({sketch_template.format(64)}, 0) AS high",
        )
    )


def _may_reach_threshold(threshold: Fraction) -> Column:
    """Prefilter pairs on two necessary conditions: enough possible overlap and similar sketches."""
    p, q = threshold.as_integer_ratio()
    # Doubles represent these integers exactly and avoid overflow checks in the join's inner loop.
    size_sum = "(double(left_size) + right_size)"
    hamming_distance = (
        "(double(bit_count(left_low ^ right_low)) + bit_count(left_high ^ right_high))"
    )
    return F.expr(f"""{hamming_distance} * {q + p} <= {size_sum} * {q - p}
        AND double(least(left_reach, right_reach)) * {q + p} >= {size_sum} * {p}""")


def _is_oversized_block(
    names: DataFrame, threshold: Fraction, block: Sequence[str]
) -> Column | None:
    """Return a predicate for blocks too skewed for partition signatures, or None if none are."""
    signature_counts = (
        _partition_signatures(names, threshold)
        .groupBy("signature", block_hash(block))
        .count()
    )
    hot_signatures = signature_counts.where(
        F.col("count") > limits.MAX_NAMES_PER_SIGNATURE.of(names)
    )
    return in_blocks(hot_signatures.select("block_hash").distinct(), block)


def _with_signature(
    rows: DataFrame, names: DataFrame, *parts: Column | str
) -> DataFrame:
    """Hash `parts` into a signature and select the columns that the join needs.

    `rows` must be derived from `names`, which has the schema of `_build_name_features`.
    """
    feature_columns = [
        column for column in names.columns if column not in ("block_hash", "hashes")
    ]
    signature = F.xxhash64("block_hash", *parts).alias("signature")
    return rows.select(signature, *feature_columns, "reach", "leading")


def _block_signatures(names: DataFrame) -> DataFrame:
    """Return one row per key, with a signature shared by every key in its block."""
    return names.selectExpr("*", "size AS reach", "true AS leading").transform(
        _with_signature, names
    )


def _partition_signatures(names: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one signature row per key and trigram partition.

    A matching pair with `total` trigrams differs in at most (1 - threshold) * total of them. This
    `allowance` determines the partitioning, so a key gets signatures for every allowance it could
    have in a pair. Large allowances are rounded up to three significant bits to limit their number
    for long strings.
    """
    p, q = threshold.as_integer_ratio()
    min_allowance = f"size * {q - p} DIV {q}"
    max_allowance = f"size * {q - p} DIV {p}"
    allowances = f"""array_distinct(transform(sequence({min_allowance}, {max_allowance}),
        n -> n | (shiftleft(1, greatest(length(bin(n)) - 3, 0)) - 1)))"""
    width = "int(64 DIV (allowance + 1))"
    mask = f"shiftleft(shiftrightunsigned(-1L, 64 - {width}), {width} * int(slot))"
    partition_hash = f"""IF(allowance <= {_MAX_SKETCH_ALLOWANCE}, xxhash64(low & {mask}, high & {mask}),
        xxhash64(sort_array(filter(hashes, h -> h % (allowance + 1) = slot))))"""
    return (
        names.selectExpr("*", f"explode({allowances}) AS allowance")
        .selectExpr("*", "explode(sequence(0, allowance)) AS slot")
        .selectExpr("*", "size AS reach", "slot = 0 AS leading")
        .transform(_with_signature, names, "allowance", "slot", F.expr(partition_hash))
    )


def _explode_trigrams(names: DataFrame) -> DataFrame:
    return names.selectExpr("* EXCEPT (hashes)", "explode_outer(hashes) AS trigram")


def _rare_trigram_signatures(
    names: DataFrame, threshold: Fraction, frequencies: DataFrame, probing: bool
) -> DataFrame:
    """Return a row per key and trigram (or trigram pair) that could be the rarest shared in a match.

    `reach` counts those trigrams plus all more frequent ones, which is an upper bound on the pair's
    overlap. `ample` marks a `reach` high enough for the smaller name in a matching pair, so two
    signatures are never joined unless at least one is `ample`.
    """
    p, q = threshold.as_integer_ratio()
    ranked = (
        lookup(_explode_trigrams(names), frequencies, ["block_hash", "trigram"])
        .groupBy(names.drop("hashes").columns)
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "trigram")), asc=False).alias(
                "ranked"
            )
        )
        .selectExpr("*", f"int((size * {p} + {q - 1}) DIV {q}) AS needed")
        .where("size(ranked) >= needed")
    )
    # Positions start at the most frequent trigram; `second` is -1 when there is no second trigram.
    is_rare = f"ranked[first].count <= {_RARE_TRIGRAM}"
    use_single = f"{is_rare} OR needed = 1 OR size * {q} > {_MAX_PAIRED_SIZE * p}"
    use_pair = f"NOT {is_rare} AND first > 0 AND size <= {_MAX_PAIRED_SIZE}"
    second_positions = f"""IF({use_single}, array(-1), array())
        || IF({use_pair}, sequence(greatest(needed - 2, 0), first - 1), array())"""
    index_side_ample = (
        "explode(IF(ample, array(true, false), array(true)))" if probing else "ample"
    )
    return (
        ranked.selectExpr(
            "*", "explode(sequence(needed - 1, size(ranked) - 1)) AS first"
        )
        .selectExpr("*", f"explode({second_positions}) AS second")
        .selectExpr("*", "IF(second < 0, first + 1L, second + 2L) AS reach")
        .selectExpr(
            "*",
            "reach = size AS leading",
            f"reach * {p + q} >= size * {2 * p} AS ample",
        )
        .selectExpr("*", f"{index_side_ample} AS lane")
        .transform(
            _with_signature,
            names,
            "lane",
            F.expr("array(ranked[first], get(ranked, second)).trigram"),
        )
    )
