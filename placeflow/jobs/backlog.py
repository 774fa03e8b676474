"""Publish the backlog of loaded crawls to the app, one day at a time."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit, monotonically_increasing_id

from placeflow.models.clusters import ClusterModel
from placeflow.operators.dedupe import first_per_key
from placeflow.operators.reuse import collect_distinct_days
from placeflow.operators.skew import salted_join
from placeflow.plans.features import build_crawl_features
from placeflow.plans.scoring import compute_scores
from placeflow.plans.serving import with_map_text_fields
from placeflow.sources import tables
from placeflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def publish_backlog(
    warehouse: Warehouse,
    place_raw: DataFrame,
    app_places: DataFrame,
    model: ClusterModel,
    run_time: datetime,
) -> None:
    """Score each crawl day's rows for the hour of `run_time`, and upsert them into a copy of the app's table.

    If a place has several rows in one day, the last one loaded is kept, as if they were upserted sequentially. Each
    day is committed together with its watermark, so a retry resumes from the first unpublished day.
    """
    target = warehouse.table(tables.BACKLOG_PLACES)
    serving = warehouse.table(tables.BACKLOG_SERVING)
    if not target.exists():
        target.replace(
            app_places.withColumns({"published_from": lit(None), "upserts": lit(0)})
        )
    for day in collect_distinct_days(place_raw, "update_time"):
        if not target.has_reached("crawl_day", day.toordinal()):
            crawl = place_raw.filter(col("update_time") == day)
            rows_extracted = serving.replace(
                _build_serving_rows(warehouse, crawl, model, run_time)
            )
            batch = serving.read().withColumnRenamed("id", "restaurant_id")
            batch = batch.withColumns({"published_from": lit(day), "upserts": lit(1)})
            rows_upserted = target.merge(
                batch, _upsert_latest, marks={"crawl_day": day.toordinal()}
            )
            log.info(
                "crawl of %s: extracted %d rows and upserted %d",
                day,
                rows_extracted,
                rows_upserted,
            )


def _build_serving_rows(
    warehouse: Warehouse, crawl: DataFrame, model: ClusterModel, run_time: datetime
) -> DataFrame:
    """Write features and scores deduplicated by `record_id`, then join them back to get a serving row per crawl row."""
    features = warehouse.table(tables.BACKLOG_FEATURES)
    scores = warehouse.table(tables.BACKLOG_SCORES)
    features.replace(
        build_crawl_features(first_per_key(crawl, ["record_id"], ["id"]), model)
    )
    scores.replace(compute_scores(features.read(), run_time, keep=("record_id",)))
    join_keys = ["id", "record_id"]
    scores_with_cluster = scores.read().join(
        features.read().select(*join_keys, "cluster"), join_keys
    )
    places = with_map_text_fields(crawl).withColumn(
        "row_no", monotonically_increasing_id()
    )
    return salted_join(places, scores_with_cluster, join_keys, salt_by="row_no")


def _upsert_latest(stored: DataFrame, batch: DataFrame) -> DataFrame:
    combined = stored.unionByName(batch, allowMissingColumns=True)
    latest = first_per_key(
        combined.drop("upserts"), ["restaurant_id"], [desc_nulls_last("record_id")]
    )
    return latest.join(
        combined.groupBy("restaurant_id").agg(F.sum("upserts").alias("upserts")),
        "restaurant_id",
    )
