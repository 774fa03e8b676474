"""Full builds, incremental loads and late-data backfills of the history tables, plus crawl history analytics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest

from placeflow.jobs import backfill, history
from placeflow.plans import crawls, waiting
from placeflow.queries.setting import new_warehouse, runs, write_and_read_table
from placeflow.sources import tables
from placeflow.sources.inputs import read_input, read_inputs


def waiting_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event table, with one row per reading at which a place's queue length changed."""
    return write_and_read_table(
        tables.WAITING_EVENTS,
        waiting.waiting_events(read_input(spark, data_dir, "waiting_readings")),
    )


def waiting_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily snapshot of queue events: mean length, max length and event count per place and local day."""
    events = waiting.waiting_events(read_input(spark, data_dir, "waiting_readings"))
    return write_and_read_table(tables.WAITING_DAILY, waiting.waiting_daily(events))


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's rating and previous rating at every crawl."""
    warehouse = new_warehouse(spark)
    history.update_rating_history(
        warehouse, read_input(spark, data_dir, "place_raw"), run_no=1
    )
    return warehouse.read(tables.RATING_HISTORY).drop("written_in")


def name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's name and previous name at every crawl."""
    warehouse = new_warehouse(spark)
    history.update_name_history(
        warehouse, read_input(spark, data_dir, "place_raw"), run_no=1
    )
    return warehouse.read(tables.NAME_HISTORY).drop("written_in")


def waiting_events_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event table in three incremental runs, each adding the events after the high-water mark."""
    warehouse = new_warehouse(spark)
    readings = read_input(spark, data_dir, "waiting_readings")
    for _, is_loaded in runs():
        history.update_waiting_events(warehouse, readings.filter(is_loaded))
    return warehouse.read(tables.WAITING_EVENTS)


def waiting_daily_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily snapshot in three incremental runs, each recomputing only the latest days."""
    warehouse = new_warehouse(spark)
    readings = read_input(spark, data_dir, "waiting_readings")
    for _, is_loaded in runs():
        history.update_waiting_events(warehouse, readings.filter(is_loaded))
        history.update_waiting_daily(warehouse)
    return warehouse.read(tables.WAITING_DAILY)


def rating_history_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rating history in three incremental runs, each adding the crawls after the high-water mark."""
    warehouse = new_warehouse(spark)
    place_raw = read_input(spark, data_dir, "place_raw")
    for run_no, is_loaded in runs():
        history.update_rating_history(warehouse, place_raw.filter(is_loaded), run_no)
    return warehouse.read(tables.RATING_HISTORY).drop("written_in")


def name_history_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the name history in three incremental runs, each adding the crawls after the high-water mark."""
    warehouse = new_warehouse(spark)
    place_raw = read_input(spark, data_dir, "place_raw")
    for run_no, is_loaded in runs():
        history.update_name_history(warehouse, place_raw.filter(is_loaded), run_no)
    return warehouse.read(tables.NAME_HISTORY).drop("written_in")


def history_models_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the history job three times and return the size of all four history tables after each run."""
    warehouse = new_warehouse(spark)
    readings, place_raw = read_inputs(spark, data_dir, "waiting_readings", "place_raw")
    for run_no, is_loaded in runs():
        history.update_history(
            warehouse, readings.filter(is_loaded), place_raw.filter(is_loaded), run_no
        )
    return warehouse.read(tables.HISTORY_RUNS)


def waiting_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event inserts, updates and deletes from three backfill runs over late and corrected readings."""
    warehouse = new_warehouse(spark)
    readings = read_input(spark, data_dir, "waiting_readings")
    for run_no, is_loaded in runs():
        backfill.repair_waiting_history(warehouse, readings.filter(is_loaded), run_no)
    return warehouse.read(tables.EVENT_CHANGES)


def place_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the rating and name history after three backfill runs, with the last run that changed each row."""
    warehouse = new_warehouse(spark)
    place_raw = read_input(spark, data_dir, "place_raw")
    for run_no, is_loaded in runs():
        backfill.repair_place_history(warehouse, place_raw.filter(is_loaded), run_no)
    ratings = warehouse.read(tables.RATING_HISTORY)
    names = warehouse.read(tables.NAME_HISTORY)
    join_keys = ["restaurant_id", "changed_at"]
    value_columns = [
        "prev_rating",
        "new_rating",
        "rating_diff",
        "prev_name",
        "new_name",
    ]
    written_in = greatest(ratings.written_in, names.written_in).alias("written_in")
    return ratings.join(names, join_keys).select(*join_keys, *value_columns, written_in)


def store_waiting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert readings into the reading history over three runs, then summarize it by local day."""
    warehouse = new_warehouse(spark)
    readings = read_input(spark, data_dir, "waiting_readings")
    for run_no, is_loaded in runs():
        backfill.upsert_readings(warehouse, readings.filter(is_loaded), run_no)
    return waiting.summarize_history_by_day(warehouse.read(tables.READING_HISTORY))


def rating_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 rating increases and decreases for each crawl."""
    return crawls.find_top_rating_changes(
        crawls.rating_history(read_input(spark, data_dir, "place_raw"))
    )


def crawl_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, returning, removed, renamed and re-rated places in each crawl."""
    return crawls.crawl_churn(read_input(spark, data_dir, "place_raw"))


def place_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SCD Type 2 versions of each place's attributes, each valid from one change to the next."""
    return crawls.place_versions(read_input(spark, data_dir, "place_raw"))
