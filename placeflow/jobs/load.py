"""Load daily CSV files, either atomically per day or line by line with invalid lines quarantined."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from placeflow.operators.reuse import cached
from placeflow.plans.crawls import deduplicate_crawls
from placeflow.plans.lines import parse_and_validate_lines, drop_header_lines
from placeflow.sources.day_files import (
    resolve_day_folder,
    read_lines,
    read_places,
    write_days,
)
from placeflow.sources.tables import ACCEPTED_LINES, QUARANTINE, RAW_PLACES
from placeflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class InvalidDayFileError(ValueError):
    """Raised when a day's files contain a line that cannot be loaded."""


def load_day(warehouse: Warehouse, input_dir: str, day: date) -> int:
    """Overwrite the raw table with one day's files. Any invalid line fails the load and leaves the table unchanged."""
    path = resolve_day_folder(warehouse.spark, input_dir, day)
    _validate_day_files(warehouse.spark, path)
    rows_loaded = warehouse.table(RAW_PLACES).replace(
        read_places(warehouse.spark, [path])
    )
    log.info("loaded %d places of %s", rows_loaded, day)
    return rows_loaded


def load_days(
    warehouse: Warehouse, input_dir: str, days: list[date]
) -> dict[date, InvalidDayFileError]:
    """Load the days in order, skipping any that fail validation, and return the errors by day."""
    errors = {}
    for day in sorted(days):
        try:
            load_day(warehouse, input_dir, day)
        except InvalidDayFileError as error:
            log.error("%s was not loaded: %s", day, error)
            errors[day] = error
    return errors


def _validate_day_files(spark: SparkSession, path: str) -> None:
    """Validate all lines without shuffling them. A file's first line is its header and only has to be non-blank."""
    splits = parse_and_validate_lines(read_lines(spark, path)).groupBy("file", "offset")
    splits = splits.agg(
        count("reason").alias("unreadable"),
        expr(
            "min(position) <=> min(position) filter (where reason is not null and trim(line) != '') as opens_so"
        ),
        expr("max_by(reason, if(reason is null, null, position)) as last_reason"),
    )
    invalid_splits = splits.withColumn(
        "bad", expr("unreadable - int(offset = 0 and opens_so)")
    ).filter("bad > 0")
    invalid_count, example = invalid_splits.agg(
        F.sum("bad"), F.min(struct("file", "last_reason"))
    ).first()
    if invalid_count:
        raise InvalidDayFileError(
            f"{invalid_count} bad lines, such as one with bad {example.last_reason} in {example.file}"
        )


def load_with_quarantine(warehouse: Warehouse, lines: DataFrame) -> tuple[int, int]:
    """Store valid lines as typed rows, quarantine invalid ones with their reason, and return both counts."""
    with cached(parse_and_validate_lines(drop_header_lines(lines))) as validated:
        valid_count = warehouse.table(ACCEPTED_LINES).upsert(
            validated.filter("reason is null"), unique=True
        )
        invalid_count = warehouse.table(QUARANTINE).upsert(
            validated.filter("reason is not null"), unique=True
        )
    log.info("accepted %d lines and quarantined %d", valid_count, invalid_count)
    return valid_count, invalid_count


def export_days(place_raw: DataFrame, output_dir: str) -> DataFrame:
    """Export the deduplicated crawl history as daily files, and return the rows read back from them."""
    write_result = write_days(deduplicate_crawls(place_raw), output_dir)
    log.info("exported %d places to %s", write_result.rows, output_dir)
    return read_places(place_raw.sparkSession, write_result.folders, line_breaks=True)
