"""Corpus-wide line deduplication by exact match or bounded edit distance."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.llm.arrays import expand_lengths, chunk_text_batches
from rosterfold.llm.columns import wrap_row, document_key, unwrap_row, sanitize_text
from rosterfold.llm.edit_join import EditTolerance, lines_with_predecessor, signatures
from rosterfold.llm.groups import attach, filter_unique_keys
from rosterfold.runtime.scratch import materialize, materialize_result


def remove_repeated_lines(
    documents: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Remove every line that is within the edit tolerance of an earlier line in the corpus.

    Lines are split on line feeds and compared by code point, without normalization. They are
    ordered by `doc_id` (nulls first), then by line index. Each line is compared against all earlier
    input lines, including those that are themselves removed. Blank lines are always kept.

    In the output, `text` is the deduplicated text, `n_lines` is the original line count, and
    `removed_lines` holds the zero-based indices of the removed lines. A null or empty text counts
    as one blank line and is unchanged. Different texts with the same id are ordered by a hash, and
    duplicate rows count as one document. Lines are never truncated for comparison, and empty input
    gives empty output. Existing columns with the output names are overwritten; others are preserved.
    """
    keyed = wrap_row(
        documents,
        doc=document_key(documents),
        doc_id=F.col("doc_id"),
        text=sanitize_text(),
    )
    removals = materialize_result(
        documents.sparkSession, lambda: _find_lines_to_remove(keyed, tolerance)
    )
    with_removals = _with_lines(attach(keyed, removals, "doc"))
    deduped_text = F.array_join(
        F.transform(_line_indices_except("places"), lambda i: F.col("lines")[i]), "\n"
    )
    return unwrap_row(
        with_removals,
        text=F.when(F.col("row.text").isNotNull(), deduped_text),
        n_lines=F.size("lines"),
        removed_lines=F.coalesce("places", F.array()),
    )


def _with_lines(texts: DataFrame) -> DataFrame:
    return texts.withColumn("lines", F.split(sanitize_text("row.text"), "\n"))


def _line_indices_except(excluded_col: str) -> Column:
    all_indices = F.sequence(F.lit(0), F.size("lines") - 1)
    return F.array_except(all_indices, F.coalesce(excluded_col, F.array()))


def _find_lines_to_remove(texts: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return each `doc` that has duplicate lines, with the line indices to remove in `places`."""
    candidates = materialize_result(
        texts.sparkSession, lambda: _find_candidate_lines(texts, tolerance)
    )
    first_occurrences = materialize(
        candidates.groupBy("text").agg(F.min("id").alias("id"))
    )
    retained = first_occurrences.join(
        lines_with_predecessor(first_occurrences, tolerance), "id", "left_anti"
    )
    duplicates = candidates.join(retained, "id", "left_anti").select("id.*")
    return duplicates.groupBy("doc").agg(
        F.sort_array(F.collect_set("place")).alias("places")
    )


def _find_candidate_lines(texts: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return the `id` and `text` of non-blank lines with a collision in at least one bucket.

    Most lines have no collisions, so only a few integers per probe are ever shuffled for them.
    """
    probes = texts.select("doc", "text").mapInArrow(
        partial(_generate_probes, tolerance=tolerance),
        "bucket long, doc long, place int, probes int",
    )
    unique_lines = materialize(
        filter_unique_keys(probes, ["bucket"])
        .groupBy("doc", "place", "probes")
        .count()
        .where("count = probes")
        .groupBy("doc")
        .agg(F.collect_list("place").alias("alone"))
    )
    candidate_lines = F.transform(
        _line_indices_except("alone"),
        lambda i: F.struct(i.alias("place"), F.col("lines")[i].alias("text")),
    )
    return (
        _with_lines(attach(texts, unique_lines, "doc"))
        .select("doc_id", "doc", F.inline_outer(candidate_lines))
        .where(F.col("text").rlike(r"\S"))
        .selectExpr("struct(doc_id, doc, place) AS id", "text")
    )


def _generate_probes(
    batches: Iterator[pa.RecordBatch], tolerance: EditTolerance
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches):
        lines = pc.split_pattern(chunk["text"], "\n")
        doc_idx, line_numbers = expand_lengths(pc.list_value_length(lines).to_numpy())
        line_idx, buckets, _ = signatures(lines.flatten(), tolerance)
        yield pa.record_batch(
            {
                "bucket": buckets,
                "doc": chunk["doc"].take(doc_idx[line_idx]),
                "place": line_numbers[line_idx].astype(np.int32),
                "probes": np.bincount(line_idx)[line_idx].astype(np.int32),
            }
        )
