"""Health monitoring queries for scheduled jobs."""

from pyspark.sql import DataFrame, SparkSession

from placeflow.jobs.alerts import check_health
from placeflow.plans import monitoring
from placeflow.queries.setting import FIRST_CHECK_TIME, RUN_TIME, new_warehouse
from placeflow.sources.inputs import read_input, read_inputs


def health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current alert lines: failures in the last hour and runs lasting 30 minutes or more."""
    return check_health(
        new_warehouse(spark),
        *read_inputs(spark, data_dir, "job_runs", "task_runs"),
        RUN_TIME
    ).lines


def alert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the current alert as text lines in display order."""
    report = monitoring.build_health_report(
        *read_inputs(spark, data_dir, "job_runs", "task_runs"), RUN_TIME
    )
    return monitoring.format_alert_lines(report)


def health_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the health check at ten-minute intervals over the past six weeks and return each check's counts."""
    return monitoring.health_replay(
        *read_inputs(spark, data_dir, "job_runs", "task_runs"),
        FIRST_CHECK_TIME,
        RUN_TIME
    )


def job_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly failure rate and run durations for each job."""
    return monitoring.job_reliability(read_input(spark, data_dir, "job_runs"))


def failed_run_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the root-cause task of each failed run."""
    return monitoring.failed_run_causes(
        *read_inputs(spark, data_dir, "job_runs", "task_runs")
    )


def job_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each job's consecutive failures into outages and compute the time to recovery."""
    return monitoring.job_outages(read_input(spark, data_dir, "job_runs"))
