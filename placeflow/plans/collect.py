"""Join a crawl's search hits with its place pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, to_json, transform, when

from placeflow.plans.pages import select_fetch_per_place_day, with_page_details
from placeflow.plans.search import search_hits, aggregate_hits
from placeflow.schemas import PLACE_SCHEMA


def build_crawl_outcomes(search_pages: DataFrame, place_pages: DataFrame) -> DataFrame:
    """Return one row per crawl date and search result id, with `restaurant` and `collected` flags.

    HTML is parsed only for collected places.
    """
    outcomes = aggregate_hits(search_hits(search_pages)).join(
        select_fetch_per_place_day(place_pages), ["crawl_date", "id"], "left"
    )
    is_restaurant = col("id").isNotNull() & (col("hit_count") > 0)
    flags = {
        "restaurant": is_restaurant,
        "collected": is_restaurant & col("fetch_id").isNotNull(),
    }
    return with_page_details(
        outcomes.withColumns(flags | {"html": when(is_restaurant, col("html"))})
    )


def get_collected_places(outcomes: DataFrame) -> DataFrame:
    """Return the restaurants that have page details, in day file column order."""
    return (
        outcomes.filter("collected")
        .withColumnRenamed("crawl_date", "update_time")
        .select(*PLACE_SCHEMA)
    )


def to_day_file_format(places: DataFrame) -> DataFrame:
    """Serialize the visit profile as JSON, rounded to six decimals so an interpolated 9.9999999 is not read as 9."""
    return places.withColumn(
        "hourly_visit",
        to_json(transform("hourly_visit", lambda level: F.round(level, 6))),
    )


def count_rows_by_stage(outcomes: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Count the rows remaining after each stage, for every crawl date with searches."""
    counts = outcomes.groupBy("crawl_date").agg(
        F.sum("hits").alias("hits"),
        F.sum("hit_count").alias("restaurant_hits"),
        count_if("restaurant").alias("restaurants"),
        count_if("collected").alias("collected"),
        count_if(col("collected") & col("failed")).alias("placeholders"),
    )
    return (
        search_pages.select("crawl_date")
        .distinct()
        .join(counts, "crawl_date", "left")
        .fillna(0)
    )
