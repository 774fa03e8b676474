"""Analytics queries over the queue readings."""

from pyspark.sql import DataFrame, SparkSession

from placeflow.plans import waiting
from placeflow.queries.setting import write_and_read_table
from placeflow.sources import tables
from placeflow.sources.inputs import read_input, read_inputs


def readings_as_of_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its place's name and rating as of the reading date."""
    readings, place_raw = read_inputs(spark, data_dir, "waiting_readings", "place_raw")
    return waiting.readings_as_of_crawl(readings, place_raw, ["place_name", "rating"])


def waiting_by_rating_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate queue lengths by hour and by the place's rating band at the time of the reading."""
    return waiting.aggregate_waiting_by_rating_band(
        *read_inputs(spark, data_dir, "waiting_readings", "place_raw")
    )


def queue_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous queueing period with its duration and peak queue length."""
    return waiting.queue_episodes(read_input(spark, data_dir, "waiting_readings"))


def time_weighted_waiting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted average queue length per place and day."""
    return waiting.compute_time_weighted_waiting(
        read_input(spark, data_dir, "waiting_readings")
    )


def best_visit_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the quietest and busiest open hour for each place."""
    return waiting.find_best_visit_hours(
        read_input(spark, data_dir, "waiting_readings")
    )


def waiting_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile queue length by region and hour."""
    return waiting.estimate_waiting_quantiles(
        *read_inputs(spark, data_dir, "waiting_readings", "app_places")
    )


def queued_places_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of places with a queue per day and trailing week from stored daily sketches."""
    sketches = waiting.build_queued_place_sketches(
        read_input(spark, data_dir, "waiting_readings")
    )
    return waiting.estimate_queued_places(
        write_and_read_table(tables.QUEUED_SKETCHES, sketches)
    )
