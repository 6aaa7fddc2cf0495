"""Pack tokenized documents into fixed-length sequences with little padding.

Only the histogram of piece lengths is collected to the driver, where `packing_plan` decides which
lengths to combine. Each piece's position is then derived from its rank among pieces of equal length.
"""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_lists,
    expand_lengths,
    chunk_text_batches,
)
from rosterfold.llm.columns import hash_uniform, sanitize_text
from rosterfold.llm.groups import rank_within_groups
from rosterfold.llm.packing_plan import END_TO_END, Run, plan_runs
from rosterfold.llm.token_cache import cache_per_worker
from rosterfold.llm.word_tokenizer import WordTokenizer
from rosterfold.runtime.scratch import materialize

ID_BYTES = 4

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_RUN_SCHEMA = (
    "length long, first long, pieces long, abreast long, position long, method string"
)


def split_into_pieces(
    documents: DataFrame, tokenizer_file: str, end_id: int, window: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into full windows plus a remainder.

    Each piece has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens` and
    `ids` (encoded as little-endian uint32). A null or empty text yields only `end_id`. Every row is
    treated as a document, including duplicates and rows with a null id; other columns are ignored.
    Long texts are never truncated, and empty input gives empty output.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_tokenizer = cache_per_worker(
        documents.sparkSession, lambda: WordTokenizer(tokenizer_json)
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for chunk in chunk_text_batches(batches):
            ids, offsets = flatten_lists(get_tokenizer().encode(chunk["text"]))
            terminated_ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            token_counts = np.diff(offsets) + 1
            doc_idx, piece_idx = expand_lengths((token_counts + window - 1) // window)
            lengths = np.minimum(token_counts[doc_idx] - piece_idx * window, window)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "start": piece_idx * window,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_idx],
                    "ids": binary_array(
                        terminated_ids, ID_BYTES * lengths_to_offsets(lengths)
                    ),
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def pack(
    pieces: DataFrame,
    window: int,
    max_padding: float = 0.01,
    payload: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Assign each piece from `split_into_pieces` a `sequence_id` and `offset`, both gapless from 0.

    `max_padding` caps the fraction of padding in every sequence except the last. Where whole pieces
    cannot meet that limit, some are split in two. Pieces of equal length are assigned in a
    deterministic pseudo-random order. `payload` transforms `ids` for the output; it is applied
    before the shuffle for pieces that are guaranteed not to be split.
    """
    pieces = materialize(
        pieces.select("doc_id", "start", "length", "doc_tokens", "ids")
    )
    histogram = np.zeros(window + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    runs = plan_runs(histogram, int(max_padding * window))
    columns = {name: [run[i] for run in runs] for i, name in enumerate(Run._fields)}
    plan = pieces.sparkSession.createDataFrame(pa.table(columns), _RUN_SCHEMA)

    may_be_split = F.col("length").isin(
        [run.length for run in runs if run.method == END_TO_END]
    )
    projected = pieces.withColumns(
        {
            "draw": F.xxhash64("doc_id", "start", "doc_tokens", "ids"),
            "payload": F.when(~may_be_split, payload(F.col("ids"))),
            "ids": F.when(may_be_split, F.col("ids")),
        }
    )
    assigned = (
        rank_within_groups(
            projected, ["length"], hash_uniform("doc_id", "start"), ["draw"]
        )
        .join(F.broadcast(plan), "length")
        .withColumn("turn", F.col("rank") - F.col("first"))
        .where("turn BETWEEN 0 AND pieces - 1")
        .selectExpr(
            "*",
            f"position + turn DIV abreast * {window} + turn % abreast * length AS at",
        )
        .selectExpr("*", f"least(length, {window} - at % {window}) AS fits")
        .selectExpr("*", "stack(2, 0L, fits, fits, length - fits) AS (skipped, taken)")
        .where("taken > 0")
    )
    sliced_ids = F.substring(
        "ids", F.col("skipped") * ID_BYTES + 1, F.col("taken") * ID_BYTES
    )
    return assigned.withColumn(
        "ids", F.coalesce("payload", payload(sliced_ids))
    ).selectExpr(
        "doc_id",
        "start + skipped AS start",
        "taken AS length",
        "ids",
        "doc_tokens",
        f"(at + skipped) DIV {window} AS sequence_id",
        f"(at + skipped) % {window} AS offset",
    )


def assemble_sequences(packed: DataFrame, window: int, pad_id: int = 0) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, padded to `window`, and piece `lengths`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        F.lit(window * ID_BYTES),
        F.lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id", padded.alias("ids"), F.col("pieces.length").alias("lengths")
        )
    )
