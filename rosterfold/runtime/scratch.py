"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rosterfold.runtime.files import TemporaryFolder
from rosterfold.runtime.session import overridden

# These tables are mostly hexadecimal IDs and hashes, which Spark's default codec compresses poorly.
COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
_WRITE_OPTIONS = {
    **COMPRESSION,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
# Shuffle files are not reused once a table is written, so delete them without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(TemporaryFolder(spark, f"file:{tempfile.gettempdir()}").path)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """An unused path under `spark.checkpoint.dir`.

    It lasts until the enclosing `scratch_scope` ends, or else as long as the application.
    """
    temp_dir = TemporaryFolder(spark, _get_scratch_root(spark))
    _scope.get([]).append(temp_dir)
    return f"{temp_dir.path}/{name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch directories created inside a `with` block and delete them on exit."""
    temp_dirs: list[TemporaryFolder] = []
    token = _scope.set(temp_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in scratch space and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint. It also allows downstream column pruning and gives
    the optimizer accurate size statistics for choosing a join strategy.
    """
    return _write_and_reload(rows, scratch_path(rows.sparkSession, "rows"))


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize a job's result and delete all other scratch data that the job created."""
    path = scratch_path(spark, "rows")
    with scratch_scope():
        return _write_and_reload(job(), path)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    with overridden(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.options(**_WRITE_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
