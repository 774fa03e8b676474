"""Queries that run the streaming jobs on replayed input tables. Each returns its sink table after the last micro-batch."""

from pyspark.sql import DataFrame, SparkSession

from placeflow.models.clusters import ClusterModel
from placeflow.queries.setting import new_warehouse
from placeflow.schemas import APP_SCORE_TYPE, SCORE_COLUMNS
from placeflow.sources import tables
from placeflow.sources.inputs import read_input
from placeflow.streaming import alerts, places, readings
from placeflow.streaming.batches import run_available_now
from placeflow.streaming.feeds import replay


def stream_waiting_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the event table, handling late-arriving and corrected readings."""
    warehouse = new_warehouse(spark)
    run_available_now(
        readings.waiting_events(warehouse, replay(spark, data_dir, "waiting_readings"))
    )
    return warehouse.read(tables.WAITING_EVENTS)


def stream_region_waiting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly queue metrics per region for a live dashboard."""
    warehouse = new_warehouse(spark)
    app_places = read_input(spark, data_dir, "app_places")
    run_available_now(
        readings.region_waiting(
            warehouse, replay(spark, data_dir, "waiting_readings"), app_places
        )
    )
    return warehouse.read(tables.REGION_WAITING).drop("known", "total_waiting")


def stream_publish_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update queue lengths and scores in the app table from each place's latest reading."""
    warehouse = new_warehouse(spark)
    app_places = read_input(spark, data_dir, "app_places")
    run_available_now(
        readings.publish_scores(
            warehouse, replay(spark, data_dir, "waiting_readings"), app_places
        )
    )
    score_exprs = (
        f"cast({name} as {APP_SCORE_TYPE}) as {name}" for name in SCORE_COLUMNS
    )
    return warehouse.read(tables.APP_PLACES).selectExpr(
        "restaurant_id", "waiting", *score_exprs, "scored_at"
    )


def stream_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest day files, keeping the latest valid record for each place."""
    warehouse = new_warehouse(spark)
    run_available_now(
        places.day_files(warehouse, replay(spark, data_dir, "day_file_lines"))
    )
    return warehouse.read(tables.LATEST_PLACES).drop("file_name", "line_no")


def stream_place_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when and how often the crawler has seen each restaurant."""
    warehouse = new_warehouse(spark)
    app_places = read_input(spark, data_dir, "app_places")
    run_available_now(
        places.discoveries(
            warehouse, replay(spark, data_dir, "search_pages"), app_places
        )
    )
    return warehouse.read(tables.DISCOVERIES).drop("first_request")


def stream_place_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each place's features and cluster from its latest crawl."""
    warehouse = new_warehouse(spark)
    model = ClusterModel.load(spark, data_dir)
    run_available_now(
        places.features(warehouse, replay(spark, data_dir, "place_raw"), model)
    )
    return warehouse.read(tables.LATEST_FEATURES).drop("record_id")


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed tasks per job in one-hour windows that slide every ten minutes."""
    warehouse = new_warehouse(spark)
    run_available_now(
        alerts.failure_counts(warehouse, replay(spark, data_dir, "task_runs"))
    )
    return warehouse.read(tables.FAILURE_COUNTS)


def stream_failed_run_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each failed task of a failed run, regardless of which event arrives first."""
    warehouse = new_warehouse(spark)
    job_runs, task_runs = (
        replay(spark, data_dir, name) for name in ("job_runs", "task_runs")
    )
    run_available_now(alerts.failed_run_tasks(warehouse, job_runs, task_runs))
    return warehouse.read(tables.FAILED_RUN_TASKS)
