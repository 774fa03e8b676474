"""Day file ingestion, export and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from placeflow.jobs.load import export_days, load_days, load_with_quarantine
from placeflow.operators.reuse import collect_distinct_days
from placeflow.plans import quality
from placeflow.queries.setting import new_warehouse
from placeflow.sources import tables
from placeflow.sources.day_files import write_lines_as_day_files
from placeflow.sources.inputs import read_input, read_inputs


def load_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw table with each day's files in order and return it. Days with a malformed line are rejected."""
    warehouse = new_warehouse(spark)
    lines = read_input(spark, data_dir, "day_file_lines")
    write_lines_as_day_files(lines, warehouse.day_files)
    load_days(warehouse, warehouse.day_files, collect_distinct_days(lines, "file_date"))
    return warehouse.read(tables.RAW_PLACES)


def day_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines and return the quarantined lines with their rejection reasons."""
    warehouse = new_warehouse(spark)
    load_with_quarantine(warehouse, read_input(spark, data_dir, "day_file_lines"))
    return warehouse.read(tables.QUARANTINE)


def export_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the crawl history as day files and read it back."""
    return export_days(
        read_input(spark, data_dir, "place_raw"), new_warehouse(spark).day_files
    )


def raw_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each loaded crawl for duplicate IDs, missing values and out-of-range values."""
    return quality.run_raw_quality_checks(read_input(spark, data_dir, "place_raw"))


def id_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places that are missing from the crawls, the readings or the app table."""
    return quality.check_id_integrity(
        *read_inputs(spark, data_dir, "place_raw", "waiting_readings", "app_places")
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delays for crawls and readings, to show whether a backfill is needed and how far back."""
    return quality.compute_arrival_delays(
        *read_inputs(spark, data_dir, "place_raw", "waiting_readings")
    )
