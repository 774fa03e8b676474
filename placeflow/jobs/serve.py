"""Serving jobs: build features, scores and the serving table, publish to the app, and refresh the dashboard tables.

The first four leave their table unchanged when there is nothing to write, and return the number of rows written.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if, lit, octet_length

from placeflow.functions.clock import timestamp_lit
from placeflow.models.clusters import ClusterModel
from placeflow.operators.reuse import cached
from placeflow.plans import scoring, serving
from placeflow.plans.features import build_place_features
from placeflow.sources import tables
from placeflow.sources.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)


def refresh_features(
    warehouse: Warehouse, place_raw: DataFrame, model: ClusterModel, run_time: datetime
) -> int:
    """Rebuild the feature table from each place's latest crawl."""
    features = build_place_features(place_raw, model).withColumn(
        "calculated_at", timestamp_lit(run_time)
    )
    return _refresh_table(warehouse, tables.FEATURES, features)


def refresh_scores(
    warehouse: Warehouse, features: DataFrame, run_time: datetime, seed: int | None
) -> int:
    """Rebuild the scores for the local hour of `run_time`. Without a seed, expected queue lengths are used."""
    with cached(
        scoring.select_scoring_features(features, run_time)
    ) as scoring_features:
        return _refresh_table(
            warehouse,
            tables.SCORES,
            scoring.compute_scores(scoring_features, run_time, seed),
        )


def refresh_serving(warehouse: Warehouse, places: DataFrame, scores: DataFrame) -> int:
    """Rebuild the serving table under an exclusive lock, and warn about strings too long for the serving database."""
    observation = Observation()
    oversized_counts = (
        count_if(octet_length(name) > max_bytes).alias(name)
        for name, max_bytes in serving.MAX_TEXT_LENGTHS.items()
    )
    with warehouse.exclusive("serving"):
        rows_written = _refresh_table(
            warehouse,
            tables.SERVING,
            serving.build_map_rows(places, scores).observe(
                observation, *oversized_counts
            ),
        )
    for name, count in observation.get.items() if rows_written else ():
        if count:
            log.warning(
                "%d values of %s are longer than %d bytes",
                count,
                name,
                serving.MAX_TEXT_LENGTHS[name],
            )
    return rows_written


def bootstrap_app_places(warehouse: Warehouse, app_places: DataFrame) -> None:
    """Initialize the warehouse's app table from `app_places` if it does not exist."""
    target = warehouse.table(tables.APP_PLACES)
    if not target.exists():
        target.replace(_with_null_stream_columns(app_places))


def publish(warehouse: Warehouse, df: DataFrame) -> int:
    """Atomically upsert serving rows into the warehouse's app table. For duplicate ids, the last row is kept."""
    rows_upserted = warehouse.table(tables.APP_PLACES).upsert(
        _with_null_stream_columns(df.withColumnRenamed("id", "restaurant_id"))
    )
    log.info("extracted and upserted %d places", rows_upserted)
    return rows_upserted


def refresh_dashboards(
    warehouse: Warehouse, place_raw: DataFrame, readings: DataFrame, model: ClusterModel
) -> None:
    """Rebuild the dashboards' copy of the serving table, then its two downstream tables."""
    places = warehouse.table(tables.DASHBOARD_PLACES)
    places.replace(
        serving.build_dashboard_rows(
            serving.get_clustered_places(place_raw, model),
            serving.get_latest_scores(readings),
        )
    )
    warehouse.table(tables.WAITING_PER_RATING).replace(places.read())
    visitors = serving.visitors_by_category(
        serving.get_scored_places(place_raw, places.read())
    )
    log.info(
        "dashboards show %d places",
        warehouse.table(tables.VISITORS_BY_CATEGORY).replace(visitors),
    )


def _refresh_table(warehouse: Warehouse, spec: TableSpec, df: DataFrame) -> int:
    rows_written = warehouse.table(spec).create().replace(df, unless_empty=True)
    if rows_written:
        log.info("replaced %s with %d rows", spec.name, rows_written)
    else:
        log.warning("no rows for %s; it stays as it was", spec.name)
    return rows_written


def _with_null_stream_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({"scored_at": lit(None), "reading_id": lit(None)})
