"""Streaming sources: read a landing directory, or replay a stored table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterfold.runtime.limits import estimate_size_bytes
from rosterfold.runtime.scratch import (
    COMPRESSION,
    materialize,
    scratch_path,
    scratch_scope,
)
from rosterfold.schemas import Table

# Maximum files per replayed batch. Size estimates can be far too high for the output of a join.
_MAX_FILES = 20_000


def read_arrivals(
    spark: SparkSession,
    table: Table,
    landing_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `landing_dir`, oldest first, with the table's declared schema."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(table.schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def replay(
    df: DataFrame,
    table: Table,
    order_by: Sequence[str],
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay stored rows through a streaming job in the given order, for backfills or testing.

    `start_query` must resume the job from its checkpoint on the given stream, and the query must
    stop once it has processed all available data. Each batch is written only after the previous
    one has been processed, so ordering does not depend on file timestamps or listing order.
    """
    spark = df.sparkSession
    # Write one file per core for each batch, provided the files stay between 1 and 128 MB.
    batch_mb = estimate_size_bytes(df) // num_batches // 2**20
    target_files = max(
        min(spark.sparkContext.defaultParallelism, batch_mb), batch_mb // 128, 1
    )
    files_per_batch = min(target_files, _MAX_FILES)
    with scratch_scope():
        partitioned_df = df.repartitionByRange(num_batches * files_per_batch, *order_by)
        batch_id_col = F.floor(F.spark_partition_id() / files_per_batch)
        batched_df = materialize(partitioned_df.withColumn("_batch", batch_id_col))
        landing_dir = scratch_path(spark, table.name)
        for batch_id in range(num_batches):
            batch_df = batched_df.where(F.col("_batch") == batch_id).drop("_batch")
            batch_df.write.options(**COMPRESSION).mode("append").parquet(landing_dir)
            start_query(read_arrivals(spark, table, landing_dir)).awaitTermination()
