"""Pipeline from raw documents to packed training sequences, built on the `rosterfold.llm` operators.

Each stage reads the full output of the previous one, and its result is written as Parquet under
`spark.checkpoint.dir` before the next stage starts.

The first stage drops texts that are null, empty or contain no letters. A null `lang` only excludes
a document from training the language identifier. Texts are never truncated. Ids may be null or
non-unique, and duplicate rows are removed in the second stage. Empty input gives empty output. All
stages but the last preserve every input column, regardless of its name.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterfold.llm import packing
from rosterfold.llm.columns import wrap_row, unwrap_row
from rosterfold.llm.exact_dedup import drop_exact_duplicates
from rosterfold.llm.jaccard_join import JaccardJoin
from rosterfold.llm.language_id import train_identifier
from rosterfold.llm.queries import (
    END_ID,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    read_table,
)
from rosterfold.llm.substring_dedup import remove_repeated_substrings
from rosterfold.llm.token_cache import tokenizer_file
from rosterfold.runtime.scratch import materialize_result


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size. Arrow buffers are off-heap, and the joins already fill the heap."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "1m")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages."""
    _configure_arrow_batch_size(spark)
    classified = train_identifier(docs).identify(wrap_row(docs, text=F.col("text")))
    return unwrap_row(classified.where("NOT rejected"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 3/4), keeping the smallest id in each cluster."""
    _configure_arrow_batch_size(spark)
    return JaccardJoin().drop_near_copies(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 35-word span, and drop documents that have all their words removed.

    If the `n_chars` column exists, it is updated to the length of the remaining text.
    """
    _configure_arrow_batch_size(spark)
    cleaned = remove_repeated_substrings(
        wrap_row(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    )
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(F.col("n_removed") > 0, length).otherwise(
            F.col("row.n_chars")
        )
    return unwrap_row(cleaned.where("n_removed = 0 OR n_removed < n_words"), **updates)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token ids a position in a packed sequence."""
    _configure_arrow_batch_size(spark)
    chunks = packing.split_into_pieces(
        docs, tokenizer_file(PACKING_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    return packing.pack(chunks, SEQUENCE_TOKENS).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""

    def apply_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_result(spark, apply_stages)
