"""Create, update and report on merge log entries."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.functions.dates import seconds_between, utc_date
from rosterfold.functions.numbers import checked_cast

RUNNING = "running"
COMPLETED = "completed"
FAILED = "failed"


def create_running_entry(log: DataFrame, started_at: datetime) -> DataFrame:
    """Create the `running` entry for the next run, with an id one above the log's maximum."""
    return log.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("id")).withColumns(
        {
            "started_at": F.lit(started_at),
            "finished_at": F.lit(None).cast("timestamp"),
            "total_processed": F.lit(None).cast("long"),
            "status": F.lit(RUNNING),
            "error_message": F.lit(None).cast("string"),
        }
    )


def mark_completed(
    entries: DataFrame, finished_at: datetime, total_processed: Column
) -> DataFrame:
    """Mark entries as completed, recording the finish time and processed count."""
    return entries.withColumns(
        {
            "finished_at": F.lit(finished_at),
            "total_processed": total_processed.cast("long"),
            "status": F.lit(COMPLETED),
        }
    )


def mark_failed(entries: DataFrame, finished_at: datetime, message: str) -> DataFrame:
    """Mark entries as failed, recording the finish time and error message."""
    return entries.withColumns(
        {
            "finished_at": F.lit(finished_at),
            "status": F.lit(FAILED),
            "error_message": F.lit(message),
        }
    )


def with_int_count(entries: DataFrame) -> DataFrame:
    """Cast `total_processed` to `int` for consumers that expect it. Overflow raises an error."""
    return entries.withColumn(
        "total_processed", checked_cast(F.col("total_processed"), "int")
    )


def latest_run(log: DataFrame) -> DataFrame:
    """Return the most recently started entry, breaking ties by highest id."""
    return log.orderBy(F.desc("started_at"), F.desc("id")).limit(1)


def summarize_daily_health(log: DataFrame) -> DataFrame:
    """Count runs by status per UTC day, with the throughput and durations of completed runs."""
    status = F.col("status")
    is_completed = status == COMPLETED
    duration_seconds = F.when(
        is_completed, seconds_between(F.col("started_at"), F.col("finished_at"))
    )
    processed_count = F.sum(F.when(is_completed, F.col("total_processed")))
    return log.groupBy(utc_date(F.col("started_at")).alias("run_date")).agg(
        F.count("*").alias("runs"),
        F.count_if(is_completed).alias("completed_runs"),
        F.count_if(status == FAILED).alias("failed_runs"),
        F.count_if(status == RUNNING).alias("open_runs"),
        F.coalesce(processed_count, F.lit(0)).alias("members_processed"),
        F.avg(duration_seconds).alias("mean_seconds"),
        F.max(duration_seconds).alias("max_seconds"),
    )
