"""Collection queries, from search planning to the daily restaurant list."""

from pyspark.sql import DataFrame, SparkSession

from placeflow.functions.clock import timestamp_lit, to_local
from placeflow.jobs.collect import collect_days
from placeflow.jobs.crawl import build_call_log, crawl_day
from placeflow.plans import collect, pages, search
from placeflow.queries.setting import RUN_TIME, new_warehouse
from placeflow.sources.inputs import read_input, read_inputs
from placeflow.sources.recorded import RecordedCalls
from placeflow.sources.web import Pace


def search_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List a crawl's API calls in order, one per district and food search word."""
    return search.search_seeds(
        *read_inputs(spark, data_dir, "districts", "search_words")
    )


def live_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a full crawl from recorded responses and return the call log, with each call's attempts and error."""
    districts, words, responses = read_inputs(
        spark, data_dir, "districts", "search_words", "service_answers"
    )
    calls = RecordedCalls(responses, Pace(), timestamp_lit(RUN_TIME))
    crawl_date = to_local(RUN_TIME).date()
    return build_call_log(
        *crawl_day(
            new_warehouse(spark),
            districts,
            words,
            calls,
            crawl_date,
            calls.last_page + 1,
        )
    )


def search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hit of each search, up to and including its final page."""
    return search.search_hits(read_input(spark, data_dir, "search_pages"))


def restaurant_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurants found each day, with the fields of their first hit."""
    return search.restaurant_list(search_hits(spark, data_dir))


def search_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which planned searches are missing or incomplete and need a retry."""
    return search.search_coverage(
        *read_inputs(spark, data_dir, "districts", "search_words", "search_pages")
    )


def page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the rating, review count, blog count and first photo from each fetched page."""
    return pages.page_fields(read_input(spark, data_dir, "place_pages"))


def chart_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the height of each hourly bar in the visitor charts."""
    return pages.extract_chart_bars(read_input(spark, data_dir, "place_pages"))


def visit_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each chart to 24 hourly visit levels, interpolating missing bars."""
    return pages.build_visit_profiles(read_input(spark, data_dir, "place_pages"))


def place_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of page details per place and day, with placeholders for failed fetches."""
    return pages.place_details(read_input(spark, data_dir, "place_pages"))


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's page fetches by outcome, to distinguish service failures from page layout changes."""
    return pages.count_fetch_outcomes(read_input(spark, data_dir, "place_pages"))


def collect_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the output rows of each collection stage per day."""
    responses, fetches = read_inputs(spark, data_dir, "search_pages", "place_pages")
    return collect.count_rows_by_stage(
        collect.build_crawl_outcomes(responses, fetches), responses
    )


def collect_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each crawl day's restaurants, with their page details, to daily CSV files."""
    responses, fetches = read_inputs(spark, data_dir, "search_pages", "place_pages")
    return collect_days(responses, fetches, new_warehouse(spark).day_files).places
