"""Data quality checks on the loaded tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    count_if,
    datediff,
    expr,
    lit,
)

from placeflow.functions.clock import local_day
from placeflow.functions.geo import has_valid_coordinates
from placeflow.functions.text import is_blank
from placeflow.functions.visits import parse_profile


def run_raw_quality_checks(place_raw: DataFrame) -> DataFrame:
    """Count failing rows per crawl and check. A rule that evaluates to null counts as a failure."""
    rules = {
        "name": ~is_blank("place_name"),
        "category": ~is_blank("category_name"),
        "address": ~is_blank("address_name"),
        "point": has_valid_coordinates(col("x"), col("y")),
        "rating": col("rating").between(0, 5),
        "counts": (col("review_count") >= 0) & (col("blog_count") >= 0),
        "hours": (array_min("profile") >= 0) & (array_max("profile") <= 100),
    }
    places = place_raw.withColumn("profile", parse_profile("hourly_visit")).groupBy(
        "update_time", "id"
    )
    places = places.agg(
        count("*").alias("copies"),
        *(count_if(~rule.eqNullSafe(True)).alias(name) for name, rule in rules.items()),
    )
    crawls = places.groupBy("update_time").agg(
        F.sum("copies").alias("row_count"),
        expr("sum(copies - 1) as repeated_id"),
        *(F.sum(name).alias(name) for name in rules),
    )
    checks = crawls.unpivot(
        ["update_time", "row_count"], None, "check_name", "failures"
    )
    return checks.select("update_time", "check_name", "row_count", "failures")


def check_id_integrity(
    place_raw: DataFrame, readings: DataFrame, app_places: DataFrame
) -> DataFrame:
    """Find ids present in only one or two of the three tables. Uses one aggregation instead of two outer joins."""
    combined = (
        place_raw.select("id", "update_time")
        .unionByName(
            readings.select("id", "calculation_timestamp"), allowMissingColumns=True
        )
        .unionByName(
            app_places.selectExpr("restaurant_id as id", "true as published"),
            allowMissingColumns=True,
        )
    )
    places = combined.groupBy("id").agg(
        count("update_time").alias("raw_rows"),
        count("calculation_timestamp").alias("reading_rows"),
        (count("published") > 0).alias("in_app"),
        F.max("update_time").alias("last_crawl"),
        F.max("calculation_timestamp").alias("last_reading"),
    )
    return places.filter("raw_rows = 0 or reading_rows = 0 or not in_app")


def compute_arrival_delays(place_raw: DataFrame, readings: DataFrame) -> DataFrame:
    """Count rows by source and arrival delay, measured in local days from event date to load date.

    The maximum delay is how far back a backfill must rewrite. Late-arriving rows can be missed by a high-water mark.
    """

    def select_delays(source: str, df: DataFrame, day: Column) -> DataFrame:
        return df.select(
            lit(source).alias("source"),
            datediff(local_day("loaded_at"), day).alias("days_late"),
        )

    crawl_delays = select_delays("place_raw", place_raw, col("update_time"))
    reading_delays = select_delays(
        "waiting_readings", readings, local_day("calculation_timestamp")
    )
    return (
        crawl_delays.union(reading_delays)
        .groupBy("source", "days_late")
        .agg(count("*").alias("row_count"))
    )
