"""Streaming jobs for search responses, day file lines and crawled places."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from placeflow.models.clusters import ClusterModel
from placeflow.operators.reuse import cached
from placeflow.plans.features import build_place_features
from placeflow.plans.latest import newest_lines, summed_sightings
from placeflow.plans.lines import parse_and_validate_lines, drop_header_lines
from placeflow.plans.search import is_restaurant, explode_documents, parse_responses
from placeflow.sources import tables
from placeflow.sources.warehouse import Warehouse
from placeflow.streaming.batches import MicroBatch, create_stream_writer


def day_files(warehouse: Warehouse, lines_df: DataFrame) -> DataStreamWriter:
    """Upsert each place's record from its latest day file. Quarantine invalid lines without blocking the rest of the file."""

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as validated_df:
            batch.append(
                warehouse.table(tables.QUARANTINE),
                validated_df.filter("reason is not null"),
            )
            batch.amend(
                warehouse.table(tables.LATEST_PLACES),
                newest_lines(validated_df.filter("reason is null")),
            )

    return create_stream_writer(
        warehouse,
        "day_files",
        parse_and_validate_lines(drop_header_lines(lines_df)),
        process_batch,
    )


def features(
    warehouse: Warehouse, place_raw_df: DataFrame, model: ClusterModel
) -> DataStreamWriter:
    """Upsert the features and cluster assignment from each place's latest crawl."""

    def process_batch(batch: MicroBatch) -> None:
        batch.amend(
            warehouse.table(tables.LATEST_FEATURES),
            build_place_features(batch.rows, model),
        )

    return create_stream_writer(warehouse, "features", place_raw_df, process_batch)


def discoveries(
    warehouse: Warehouse, search_pages_df: DataFrame, app_places_df: DataFrame
) -> DataStreamWriter:
    """Track restaurants found in search results and flag those not yet in the app."""
    published_df = app_places_df.selectExpr("restaurant_id as id", "false as is_new")

    def process_batch(batch: MicroBatch) -> None:
        discoveries_df = (
            summed_sightings(batch.rows)
            .drop("is_new")
            .join(published_df, "id", "left")
            .fillna({"is_new": True})
        )
        batch.amend(warehouse.table(tables.DISCOVERIES), discoveries_df)

    search_results_df = explode_documents(
        parse_responses(search_pages_df), ["request_id", "query", "fetched_at"]
    )
    sightings_df = search_results_df.filter(
        is_restaurant() & col("id").isNotNull()
    ).selectExpr(
        "id",
        "1 as sightings",
        "fetched_at as first_seen",
        "fetched_at as last_seen",
        "query as first_query",
        "request_id as first_request",
        "true as is_new",
    )
    return create_stream_writer(warehouse, "discoveries", sightings_df, process_batch)
