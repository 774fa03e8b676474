"""Streaming failure alerts from scheduler records. Only failures enter the state store."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, sequence, window
from pyspark.sql.streaming import DataStreamWriter

from placeflow.functions.clock import format_local
from placeflow.plans.monitoring import (
    CHECK_INTERVAL,
    LOOKBACK_WINDOW,
    failed,
    task_label,
)
from placeflow.sources import tables
from placeflow.sources.warehouse import Warehouse
from placeflow.streaming.batches import create_stream_writer

# Number of salt values used to spread a run's tasks across join state keys. Existing checkpoints depend on this value.
TASK_SHARES = 8


def failure_counts(
    warehouse: Warehouse,
    task_runs_df: DataFrame,
    watermark_delay: timedelta | None = None,
) -> DataStreamWriter:
    """Count each job's failed tasks in sliding windows.

    Windows stay open unless `watermark_delay` is set, which evicts the state of older windows and drops their late tasks.
    """
    failures_df = failed(task_runs_df)
    if watermark_delay is not None:
        failures_df = failures_df.withWatermark(
            "start_date", _format_interval(watermark_delay)
        )
    counts_df = failures_df.groupBy(
        window(
            "start_date",
            _format_interval(LOOKBACK_WINDOW),
            _format_interval(CHECK_INTERVAL),
        ),
        "dag_id",
    ).agg(
        count("*").alias("failed_tasks"),
        F.min("start_date").alias("first_failure"),
        F.max("start_date").alias("last_failure"),
    )
    counts_df = counts_df.withColumns(
        {"window_start": col("window.start"), "window_end": col("window.end")}
    )
    table = warehouse.table(tables.FAILURE_COUNTS)
    writer = create_stream_writer(
        warehouse,
        "failure_counts",
        counts_df,
        lambda batch: table.upsert(batch.rows, unique=True),
    )
    return writer.outputMode("update")


def failed_run_tasks(
    warehouse: Warehouse,
    job_runs_df: DataFrame,
    task_runs_df: DataFrame,
    num_salts: int = TASK_SHARES,
) -> DataStreamWriter:
    """Append an alert for each failed task of a failed run as soon as both records have arrived.

    Increase `num_salts` before first starting the stream if a single run can have a very large number of failed tasks.
    """
    exploded_salt = explode(sequence(lit(0), lit(num_salts - 1)))
    failed_runs_df = failed(job_runs_df).select(
        "run_id", "dag_id", "logical_date", exploded_salt.alias("share")
    )
    task_salt = pmod(F.hash("task_run_id"), lit(num_salts))
    failed_tasks_df = failed(task_runs_df).select(
        "task_run_id", "run_id", "task_id", "start_date", task_salt.alias("share")
    )
    alerts_df = failed_tasks_df.join(failed_runs_df, ["run_id", "share"]).select(
        "task_run_id",
        "run_id",
        task_label().alias("label"),
        format_local("logical_date").alias("run_time"),
        format_local("start_date").alias("task_time"),
    )
    table = warehouse.table(tables.FAILED_RUN_TASKS)
    return create_stream_writer(
        warehouse,
        "failed_run_tasks",
        alerts_df,
        lambda batch: batch.append(table, batch.rows),
    )


def _format_interval(duration: timedelta) -> str:
    return f"{int(duration.total_seconds())} seconds"
