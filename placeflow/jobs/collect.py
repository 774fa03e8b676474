"""Convert search responses and place pages into daily CSV files."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from placeflow.operators.reuse import MAX_DAYS, collect_bounded, materialize
from placeflow.plans.collect import (
    to_day_file_format,
    get_collected_places,
    build_crawl_outcomes,
    count_rows_by_stage,
)
from placeflow.sources.day_files import write_days

log = logging.getLogger(__name__)


class CollectionResult(NamedTuple):
    """The collected places before CSV formatting, and the number of rows written."""

    places: DataFrame
    written: int


def collect_days(
    search_pages: DataFrame, place_pages: DataFrame, output_dir: str
) -> CollectionResult:
    """Write the restaurants of each crawl day in the input to that day's files. Pages are read only once."""
    outcomes = materialize(build_crawl_outcomes(search_pages, place_pages))
    for day_counts in sorted(
        collect_bounded(
            count_rows_by_stage(outcomes, search_pages),
            MAX_DAYS,
            "the list of crawl days",
        )
    ):
        log.info(
            "%s: %d hits, %d of restaurants, %d distinct, %d with details, of which %d placeholders",
            *day_counts
        )
    places = get_collected_places(outcomes)
    rows_written = write_days(to_day_file_format(places), output_dir).rows
    log.info("wrote %d places to %s", rows_written, output_dir)
    return CollectionResult(places, rows_written)
