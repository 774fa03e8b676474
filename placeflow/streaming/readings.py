"""Streaming jobs for queue readings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from placeflow.functions.clock import from_micros, hour_start, local_day, to_local
from placeflow.functions.values import mean_of
from placeflow.jobs.backfill import (
    IncrementalBatch,
    apply_queue_changes,
    stage_queue_changes,
)
from placeflow.jobs.serve import bootstrap_app_places
from placeflow.operators.reuse import cached
from placeflow.plans.serving import get_latest_scores
from placeflow.plans.waiting import get_place_regions
from placeflow.schemas import SCORE_COLUMNS, TIMESTAMP_COLUMN
from placeflow.sources import tables
from placeflow.sources.warehouse import Warehouse
from placeflow.streaming.batches import MicroBatch, create_stream_writer


def waiting_events(warehouse: Warehouse, readings_df: DataFrame) -> DataStreamWriter:
    """Maintain the event table incrementally. Late or corrected readings may insert, update or delete events."""

    def process_batch(batch: MicroBatch) -> None:
        if not warehouse.table(tables.CHANGED_STEPS).has_reached(
            batch.stream, batch.number
        ):
            (first_day,) = batch.rows.agg(F.min(local_day(TIMESTAMP_COLUMN))).first()
            stage_queue_changes(
                warehouse,
                IncrementalBatch(
                    batch.rows, first_day or date.max, {batch.stream: batch.number}
                ),
            )
        apply_queue_changes(warehouse)

    return create_stream_writer(
        warehouse,
        "waiting_events",
        readings_df.select("id", TIMESTAMP_COLUMN, "reading_id", "waiting"),
        process_batch,
    )


def region_waiting(
    warehouse: Warehouse, readings_df: DataFrame, app_places_df: DataFrame
) -> DataStreamWriter:
    """Maintain hourly queue metrics per region, counting each reading once.

    Duplicates of a reading share the same `loaded_at`, so each batch is deduplicated only against previously counted
    readings within its own `loaded_at` range.
    """
    counted_table = warehouse.table(tables.COUNTED_READINGS)
    metrics_table = warehouse.table(tables.REGION_WAITING)

    def process_batch(batch: MicroBatch) -> None:
        loaded_at_range = batch.rows.agg(
            F.min(unix_micros("loaded_at")), F.max(unix_micros("loaded_at"))
        ).first()
        if loaded_at_range[0] is None:
            return
        min_loaded_at, max_loaded_at = map(from_micros, loaded_at_range)
        seen_df = counted_table.read(since=to_local(min_loaded_at).date()).filter(
            col("loaded_at").between(min_loaded_at, max_loaded_at)
        )
        seen_df = seen_df.selectExpr("reading_id", "true as seen")
        deduplicated_df = batch.rows.dropDuplicates(["reading_id"])
        # Use a left join so that deduplication runs first; the optimizer would push an anti join below it.
        with cached(
            deduplicated_df.join(seen_df, "reading_id", "left").filter("seen is null")
        ) as new_readings_df:
            place_metrics_df = new_readings_df.groupBy("hour_start", "id").agg(
                count("*").alias("readings"),
                count_if(col("waiting") > 0).alias("queued"),
                count("waiting").alias("known"),
                F.sum("waiting").alias("total_waiting"),
                F.max("waiting").alias("max_waiting"),
            )
            batch.fold(
                metrics_table,
                _aggregate_by_region(
                    place_metrics_df.join(
                        get_place_regions(app_places_df), "id", "left"
                    )
                ),
                _aggregate_by_region,
            )
            batch.append(counted_table, new_readings_df)

    projected_df = readings_df.select(
        "reading_id",
        "id",
        "waiting",
        "loaded_at",
        hour_start(TIMESTAMP_COLUMN).alias("hour_start"),
    )
    return create_stream_writer(
        warehouse, "region_waiting", projected_df, process_batch
    )


def _aggregate_by_region(figures: DataFrame) -> DataFrame:
    return figures.groupBy("hour_start", "region").agg(
        *(
            F.sum(name).alias(name)
            for name in ("readings", "queued", "known", "total_waiting")
        ),
        F.max("max_waiting").alias("max_waiting"),
        mean_of(F.sum("total_waiting"), F.sum("known")).alias("avg_waiting"),
    )


def publish_scores(
    warehouse: Warehouse, readings_df: DataFrame, app_places_df: DataFrame
) -> DataStreamWriter:
    """Update the app table, seeded from `app_places_df`, with the latest queue lengths and scores. No places are inserted."""
    bootstrap_app_places(warehouse, app_places_df)

    def process_batch(batch: MicroBatch) -> None:
        latest_scores_df = get_latest_scores(batch.rows).withColumnsRenamed(
            {"id": "restaurant_id", TIMESTAMP_COLUMN: "scored_at"}
        )
        batch.amend(warehouse.table(tables.APP_PLACES), latest_scores_df)

    projected_df = readings_df.select(
        "id", TIMESTAMP_COLUMN, "reading_id", "waiting", *SCORE_COLUMNS
    )
    return create_stream_writer(
        warehouse, "publish_scores", projected_df, process_batch
    )
