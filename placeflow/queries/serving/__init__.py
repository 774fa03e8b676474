"""Queries that build and publish the map's serving table and build the dashboard tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from placeflow.jobs import backlog, serve
from placeflow.jobs.weekly import WeeklyRefresh
from placeflow.models.clusters import ClusterModel
from placeflow.plans import serving
from placeflow.queries.setting import RUN_TIME, new_warehouse, write_and_read_table
from placeflow.schemas import INPUT_SCHEMAS, MAP_SCHEMA, conform_to_schema
from placeflow.sources import tables
from placeflow.sources.inputs import read_input, read_inputs

log = logging.getLogger(__name__)


def map_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the serving table: each scored place with its latest queue length, scores and cluster."""
    warehouse = new_warehouse(spark)
    serve.refresh_serving(warehouse, *_load_places_and_scores(spark, data_dir))
    return conform_to_schema(
        warehouse.read(tables.SERVING), {"id": "bigint"} | MAP_SCHEMA
    )


def publish_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the serving rows into the app table and return the updated table."""
    warehouse = new_warehouse(spark)
    serve.bootstrap_app_places(warehouse, read_input(spark, data_dir, "app_places"))
    serve.publish(
        warehouse, serving.build_map_rows(*_load_places_and_scores(spark, data_dir))
    )
    return conform_to_schema(
        warehouse.read(tables.APP_PLACES), INPUT_SCHEMAS["app_places"]
    )


def publish_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all loaded crawls in order and return the app table with each row's publish time and count."""
    warehouse = new_warehouse(spark)
    sources = read_inputs(spark, data_dir, "place_raw", "app_places")
    backlog.publish_backlog(
        warehouse, *sources, ClusterModel.load(spark, data_dir), RUN_TIME
    )
    return warehouse.read(tables.BACKLOG_PLACES)


def serving_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the extract for the app database, sorted by the target table's key."""
    return serving.build_app_extract(map_search(spark, data_dir))


def publish_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that publishing would make to the app table (dry run)."""
    map_rows = serving.build_map_rows(*_load_places_and_scores(spark, data_dir))
    return serving.publish_diff(map_rows, read_input(spark, data_dir, "app_places"))


def serving_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find text values that exceed the serving database's column length limits."""
    return serving.find_oversized_text_fields(_load_scored_places(spark, data_dir))


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on today's crawl and return the app table, which is unchanged if a stage fails."""
    warehouse = new_warehouse(spark)
    serve.bootstrap_app_places(warehouse, read_input(spark, data_dir, "app_places"))
    try:
        WeeklyRefresh(
            warehouse, partial(read_input, spark, data_dir), data_dir, RUN_TIME
        ).run()
    except Exception:
        log.exception("a stage failed, so nothing was published")
    return warehouse.read(tables.APP_PLACES).select(*INPUT_SCHEMAS["app_places"])


def map_search_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard version of the serving table, with address and category split without normalization."""
    return write_and_read_table(
        tables.DASHBOARD_PLACES,
        serving.build_dashboard_rows(*_load_places_and_scores(spark, data_dir)),
    )


def waiting_per_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard table that compares ratings with queue lengths, scores and clusters."""
    return write_and_read_table(
        tables.WAITING_PER_RATING,
        serving.build_dashboard_rows(*_load_places_and_scores(spark, data_dir)),
    )


def visitors_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard table of each served place's hourly visit levels and leaf category."""
    return write_and_read_table(
        tables.VISITORS_BY_CATEGORY,
        serving.visitors_by_category(_load_scored_places(spark, data_dir)),
    )


def category_hour_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical hourly visit profile and peak hour for each category."""
    return serving.compute_category_hour_curve(
        serving.visitors_by_category(_load_scored_places(spark, data_dir))
    )


def _load_places_and_scores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    place_raw, readings = read_inputs(spark, data_dir, "place_raw", "waiting_readings")
    return serving.get_clustered_places(
        place_raw, ClusterModel.load(spark, data_dir)
    ), serving.get_latest_scores(readings)


def _load_scored_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.get_scored_places(
        *read_inputs(spark, data_dir, "place_raw", "waiting_readings")
    )
