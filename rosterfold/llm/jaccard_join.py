"""Exact Jaccard similarity self-join of documents on their word shingles.

Similar pairs are found by the metric-space join in `voronoi`. Pivots alone cannot separate
unrelated texts, since those are all at distance 1 and so fall in every window. The corpus is
therefore first partitioned into initial regions such that any two similar documents share one:

1. A document with too many shingles unique to it cannot have a match, and is assigned no region.
2. Documents with identical shingle sets are collapsed into one node.
3. Prefix filtering: similar sets share one of their rarest shingles (Xiao, Wang, Lin and Yu,
   "Efficient Similarity Joins for Near Duplicate Detection", 2008). All sets with such a shingle
   go to the region of the one with the highest mean shingle frequency, which is the first pivot.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterfold.llm.arrays import (
    WordSpans,
    lengths_to_offsets,
    list_array,
    run_offsets,
    chunk_text_batches,
    hash_windows,
)
from rosterfold.llm.columns import wrap_row, document_key, unwrap_row, sanitize_text
from rosterfold.llm.groups import attach, filter_unique_keys
from rosterfold.llm.voronoi import MetricJoin, join_regions
from rosterfold.operators.components import connected_components
from rosterfold.operators.joins import lookup
from rosterfold.operators.windows import first_per_key
from rosterfold.runtime.scratch import materialize, materialize_result

_SKETCH_SCHEMA = (
    "doc long, doc_id long, n_shingles long, fingerprint binary, elements array<long>"
)


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and each hash's text index."""
    words = WordSpans.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    word_counts = words.counts()
    sizes = np.where(word_counts < length, word_counts > 0, word_counts - length + 1)
    text_idx = np.repeat(np.arange(len(texts)), sizes)
    offsets = lengths_to_offsets(sizes)

    shingles = np.empty(len(text_idx), np.uint64)
    shingles[(word_counts >= length)[text_idx]] = hash_windows(word_hashes, length)[
        words.windows(length)[1]
    ]
    for count in np.unique(
        word_counts[(word_counts > 0) & (word_counts < length)]
    ).tolist():
        short_rows = np.flatnonzero(word_counts == count)
        packed_hashes = word_hashes[
            words.bounds[short_rows, None] + np.arange(count)
        ].ravel()
        shingles[offsets[short_rows]] = hash_windows(packed_hashes, count)[::count]

    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    distinct_idx = run_offsets(text_idx, shingles)[:-1]
    return shingles[distinct_idx].view(np.int64), text_idx[distinct_idx]


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    A shingle is `shingle_words` consecutive words, compared by 64-bit hash. Words are split on ASCII
    whitespace, with A to Z lowercased. A text with fewer words forms a single shingle. A text that
    is null or has no words has an empty set and matches nothing. Ids may be null or non-unique, and
    a repeated row is treated like any other duplicate. Texts are never truncated, the threshold is
    inclusive, and empty input returns no rows. Columns other than `doc_id` and `text` are ignored.
    """

    threshold: Fraction = Fraction(3, 4)
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs a word"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's lowest id)."""
        texts = self._keyed(documents)
        labelled = materialize_result(
            documents.sparkSession, lambda: self._labelled(texts)
        )
        return labelled.selectExpr(
            "doc_id", "n_shingles", "leader.doc_id AS component_id"
        )

    def drop_near_copies(self, documents: DataFrame) -> DataFrame:
        """Return the row with the lowest id (nulls last) in each connected component, unchanged."""
        texts = self._keyed(documents)
        representatives = materialize_result(
            documents.sparkSession,
            lambda: self._labelled(texts).where("doc = leader.doc").select("doc"),
        )
        return unwrap_row(
            attach(texts, representatives, "doc", how="left_semi").dropDuplicates(
                ["doc"]
            )
        )

    def pairs(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all (`node`, `other`) edges between distinct sets, and a `doc_id` to `node` mapping.

        Documents with identical sets share a node, which is their lowest id when ids are unique.
        """
        members, sets = self._nodes(self._keyed(documents))
        return self._links(sets, every_link=True).distinct(), members.select(
            "doc_id", "node"
        )

    def _keyed(self, documents: DataFrame) -> DataFrame:
        key = document_key(documents)
        doc_id = F.col("doc_id").cast("long")
        return wrap_row(documents, doc=key, doc_id=doc_id, text=sanitize_text())

    def _labelled(self, texts: DataFrame) -> DataFrame:
        """Label each document with its connected component's representative, as `leader`."""
        members, sets = self._nodes(texts)
        components = connected_components(
            sets.select("node"), self._links(sets, every_link=False)
        )
        assigned = materialize(lookup(members.where("linkable"), components, ["node"]))
        sort_key = F.expr("struct(doc_id IS NULL AS nameless, doc_id, doc)")
        representatives = assigned.groupBy("component").agg(
            F.min(sort_key).alias("leader")
        )
        singletons = members.where("NOT linkable").withColumn("leader", sort_key)
        return (
            lookup(assigned, representatives, ["component"])
            .select(singletons.columns)
            .union(singletons)
        )

    def _nodes(self, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each document with its `node`, and each linkable node's `size` and `elements`."""
        probe_fn, sketch_fn = (
            partial(fn, threshold=self.threshold, length=self.shingle_words)
            for fn in (_generate_probes, _build_sketches)
        )
        probes = texts.select("doc", "text").mapInArrow(
            probe_fn, "shingle long, doc long"
        )
        unique_counts = materialize(
            filter_unique_keys(probes, ["shingle"]).groupBy("doc").count()
        )
        with_counts = attach(texts, unique_counts, "doc").fillna(0, "count")
        sketches = materialize(
            with_counts.select("doc", "doc_id", "text", "count").mapInArrow(
                sketch_fn, _SKETCH_SCHEMA
            )
        )

        linkable = sketches.where("fingerprint IS NOT NULL")
        nodes = linkable.selectExpr(
            "fingerprint", "doc AS node", "n_shingles AS size", "elements"
        )
        sets = materialize(first_per_key(nodes, ["fingerprint"], ["node"]))
        output_exprs = (
            "doc",
            "doc_id",
            "n_shingles",
            "node",
            "fingerprint IS NOT NULL AS linkable",
        )
        members = lookup(linkable, sets.select("fingerprint", "node"), ["fingerprint"])
        singletons = sketches.where("fingerprint IS NULL").withColumn(
            "node", F.col("doc")
        )
        return (
            members.selectExpr(*output_exprs).union(
                singletons.selectExpr(*output_exprs)
            ),
            sets,
        )

    def _links(self, sets: DataFrame, every_link: bool) -> DataFrame:
        return join_regions(
            self._regions(sets), sets, MetricJoin(self.threshold, every_link)
        )

    def _regions(self, sets: DataFrame) -> DataFrame:
        """Assign initial regions so each similar pair shares one, with the smaller set as a `host`."""
        p, q = self.threshold.as_integer_ratio()
        postings = sets.select("node", "size", F.explode("elements").alias("shingle"))
        shared_shingles = materialize(
            postings.groupBy("shingle").count().where("count > 1")
        )
        # If this is the rarest shingle two sets share, `reach` is an upper bound on their overlap.
        node_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
        full_window = node_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        prefixes = materialize(
            postings.join(shared_shingles, "shingle")
            .withColumns(
                {
                    "reach": F.row_number().over(node_window),
                    "total": F.sum("count").over(full_window),
                }
            )
            .selectExpr(
                "shingle", "node", "size", "bigint(reach)", "total / size AS typicality"
            )
            .where(f"reach * {q} >= size * {p}")
        )
        # A pair is compared in the power-of-two size band of its smaller set.
        size_band = "length(bin(size))"
        min_band = f"length(bin(size * {p} DIV {q}))"
        entries = prefixes.selectExpr(
            "*", f"explode(sequence({min_band}, {size_band})) AS band"
        )
        entries = entries.selectExpr(
            "*", f"band = {size_band} AND reach * {p + q} >= size * {2 * p} AS host"
        )
        pivots = (
            entries.groupBy("shingle", "band")
            .agg(
                F.expr("max(struct(typicality, node)) FILTER (WHERE host) AS hub"),
                F.expr("min(size) FILTER (WHERE host) AS least_size"),
                F.count("*").alias("holders"),
            )
            .where("hub IS NOT NULL AND holders > 1")
        )
        return materialize(
            lookup(entries, pivots, ["shingle", "band"])
            .where(f"reach * {p + q} >= (size + least_size) * {p}")
            .groupBy(F.col("hub.node").alias("region"), "node")
            .agg(F.bool_or("host").alias("host"))
        )


def _generate_probes(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, length: int
) -> Iterator[pa.RecordBatch]:
    """Sample shingles by hash, at 4/3 of the fraction that a matching set may be missing.

    Every document that contains a sampled shingle emits it, so the sampled shingles that are unique
    to one document can be identified exactly.
    """
    sample_rate = min(max(float(1 - threshold) * 4 / 3, 0.05), 1)
    for chunk in chunk_text_batches(batches):
        shingles, text_idx = shingle_sets(chunk["text"], length)
        is_sampled = (shingles & 0xFF) < sample_rate * 0x100
        yield pa.record_batch(
            {
                "shingle": shingles[is_sampled],
                "doc": chunk["doc"].take(text_idx[is_sampled]),
            }
        )


def _build_sketches(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size, and its elements unless its unshared shingle `count` rules out a match."""
    p, q = threshold.as_integer_ratio()
    for chunk in chunk_text_batches(batches):
        shingles, text_idx = shingle_sets(chunk["text"], length)
        sizes = np.bincount(text_idx, minlength=len(chunk))
        is_linkable = (sizes > 0) & (
            (sizes - chunk["count"].to_numpy()) * q >= sizes * p
        )
        elements, offsets = shingles[is_linkable[text_idx]], lengths_to_offsets(
            sizes * is_linkable
        )
        fingerprints = [
            hashlib.sha256(text_shingles).digest() if len(text_shingles) else None
            for text_shingles in np.split(elements, offsets[1:-1])
        ]
        yield pa.record_batch(
            {
                "doc": chunk["doc"],
                "doc_id": chunk["doc_id"],
                "n_shingles": sizes,
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "elements": list_array(elements, offsets),
            }
        )
