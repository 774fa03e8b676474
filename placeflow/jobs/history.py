"""Incrementally update the four history tables from their watermarks.

A table is fully rebuilt when it does not exist or `full_refresh` is set. Otherwise only rows newer than those stored
are computed and merged by key; late-arriving rows are ignored. To include them, maintain the tables with `backfill`
instead.
"""

import logging
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from placeflow.functions.clock import from_micros, local_day, to_micros
from placeflow.jobs.concurrency import run_concurrently
from placeflow.plans import crawls, waiting
from placeflow.schemas import TIMESTAMP_COLUMN
from placeflow.sources.tables import (
    HISTORY_RUNS,
    HISTORY_TALLIES,
    NAME_HISTORY,
    QUEUES_AT_MARK,
    RATING_HISTORY,
    WAITING_DAILY,
    WAITING_EVENTS,
)
from placeflow.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

# Watermark used when the events table is empty.
INITIAL_WATERMARK = datetime(1900, 1, 1, tzinfo=UTC)


def update_history(
    warehouse: Warehouse,
    readings: DataFrame,
    place_raw: DataFrame,
    run_no: int,
    full_refresh: bool = False,
) -> None:
    """Update all four tables and record their statistics under `run_no`.

    The daily snapshot runs after the events. A failure is raised only after the independent tables have been updated.
    """

    def update_waiting_tables() -> None:
        update_waiting_events(warehouse, readings, full_refresh)
        update_waiting_daily(warehouse, full_refresh)

    run_concurrently(
        warehouse.spark,
        update_waiting_tables,
        lambda: update_rating_history(warehouse, place_raw, run_no, full_refresh),
        lambda: update_name_history(warehouse, place_raw, run_no, full_refresh),
    )
    stats = _compute_table_stats(warehouse, full_refresh).withColumn(
        "run_no", lit(run_no)
    )
    warehouse.table(HISTORY_RUNS).amend(stats)


def update_waiting_events(
    warehouse: Warehouse, readings: DataFrame, full_refresh: bool = False
) -> int:
    """Add events newer than the latest stored event.

    An event's previous reading may predate the watermark, so a state table holds each place's last reading up to the
    watermark. A run then reads only the readings that are past the watermark or newly loaded.
    """
    table = warehouse.table(WAITING_EVENTS)
    state_table = warehouse.table(QUEUES_AT_MARK)
    needs_rebuild = full_refresh or not table.exists()
    unprocessed = (
        readings if needs_rebuild else get_unprocessed_readings(warehouse, readings)
    )

    def write_events() -> tuple[int, int]:
        if needs_rebuild:
            return table.replace(waiting.waiting_events(readings)), _high_water_mark(
                table
            )
        readings_with_state = unprocessed.select(*waiting.QUEUE_COLUMNS).union(
            state_table.read()
        )
        events = waiting.get_waiting_events_after(
            readings_with_state, from_micros(_high_water_mark(table))
        )
        return table.upsert(events, unique=True), _high_water_mark(table)

    (rows_written, watermark), (max_loaded_at,) = run_concurrently(
        warehouse.spark,
        write_events,
        unprocessed.agg(F.max(unix_micros("loaded_at"))).first,
    )
    if max_loaded_at is not None:
        queues = waiting.newest_queues(
            unprocessed.filter(
                col(TIMESTAMP_COLUMN) <= timestamp_micros(lit(watermark))
            )
        )
        (state_table.replace if needs_rebuild else state_table.amend)(
            queues, marks={TIMESTAMP_COLUMN: watermark, "loaded_at": max_loaded_at}
        )
    return _log_rows_written(table, rows_written)


def get_unprocessed_readings(warehouse: Warehouse, readings: DataFrame) -> DataFrame:
    """Return the readings not yet reflected in the stored queue state. The filter is pushed down to the scan."""
    watermarks = warehouse.table(QUEUES_AT_MARK).snapshot().marks
    if not watermarks:
        return readings
    event_watermark, load_watermark = (
        timestamp_micros(lit(watermarks[name]))
        for name in (TIMESTAMP_COLUMN, "loaded_at")
    )
    return readings.filter(
        (col(TIMESTAMP_COLUMN) > event_watermark) | (col("loaded_at") >= load_watermark)
    )


def _high_water_mark(events: Table) -> int:
    (max_measured_at,) = (
        events.read(since=events.newest_day())
        .agg(F.max(unix_micros("measured_at")))
        .first()
    )
    return to_micros(INITIAL_WATERMARK) if max_measured_at is None else max_measured_at


def update_waiting_daily(warehouse: Warehouse, full_refresh: bool = False) -> int:
    """Recompute daily summaries from the latest stored day onward, as the last run may have left it incomplete."""
    events = warehouse.table(WAITING_EVENTS)
    table = warehouse.table(WAITING_DAILY)
    if full_refresh or not table.exists():
        return _log_rows_written(
            table, table.replace(waiting.waiting_daily(events.read()))
        )
    watermark = table.newest_day()
    return _log_rows_written(
        table,
        table.replace(
            waiting.waiting_daily(events.read(since=watermark)), since=watermark
        ),
    )


def update_rating_history(
    warehouse: Warehouse, place_raw: DataFrame, run_no: int, full_refresh: bool = False
) -> int:
    """Add ratings from crawls newer than the latest stored crawl."""
    return _extend(
        warehouse.table(RATING_HISTORY),
        crawls.rating_history,
        place_raw,
        run_no,
        full_refresh,
    )


def update_name_history(
    warehouse: Warehouse, place_raw: DataFrame, run_no: int, full_refresh: bool = False
) -> int:
    """Add names from crawls newer than the latest stored crawl."""
    return _extend(
        warehouse.table(NAME_HISTORY),
        crawls.name_history,
        place_raw,
        run_no,
        full_refresh,
    )


def _extend(
    table: Table,
    build_history: Callable,
    place_raw: DataFrame,
    run_no: int,
    full_refresh: bool,
) -> int:
    """Rebuild a history table, or upsert the crawls past its watermark.

    A run compares only the crawls that it adds, so a place's first row of the run has no previous value.
    """
    if full_refresh or not table.exists():
        return _log_rows_written(
            table,
            table.replace(
                build_history(place_raw).withColumn("written_in", lit(run_no))
            ),
        )
    if not (watermark := table.newest_day()):
        log.warning(
            "%s is empty and so has no high-water mark; fill it with a full refresh",
            table.spec.name,
        )
        return 0
    new_crawls = place_raw.filter(col("update_time") > watermark)
    new_rows = build_history(new_crawls).withColumn("written_in", lit(run_no))
    return _log_rows_written(
        table, table.upsert(new_rows, unique=True, since=watermark + timedelta(days=1))
    )


def _compute_table_stats(warehouse: Warehouse, full_refresh: bool) -> DataFrame:
    """Return each table's row count, place count and latest day.

    Updates the stored per-place counts, scanning only the days not yet finalized unless `full_refresh` is set.
    """
    counts_table = warehouse.table(HISTORY_TALLIES)
    increments, latest_days = [], {}
    for table in map(
        warehouse.table, (WAITING_EVENTS, WAITING_DAILY, RATING_HISTORY, NAME_HISTORY)
    ):
        spec = table.spec
        watermark = None if full_refresh else counts_table.mark(spec.name)
        latest_days[spec.name] = table.newest_day()
        day_col = (
            col(spec.by_day)
            if spec.schema[spec.by_day] == "date"
            else local_day(spec.by_day)
        )
        is_closed = (day_col < lit(latest_days[spec.name])).cast("int")
        df = table.read(since=watermark and date.fromordinal(watermark))
        increments.append(df.select(lit(spec.name), "restaurant_id", is_closed, lit(1)))
    stored_counts = (
        counts_table.read()
        .filter(lit(not full_refresh))
        .withColumn("all_rows", col("closed_rows"))
    )
    totals = (
        reduce(DataFrame.union, increments, stored_counts)
        .groupBy("model", "restaurant_id")
        .sum("closed_rows", "all_rows")
    )
    watermarks = {
        name: (day or date.min).toordinal() for name, day in latest_days.items()
    }
    counts_table.replace(totals.toDF(*HISTORY_TALLIES.schema), marks=watermarks)

    def build_stats_struct(table_name: str) -> Column:
        matches_table = col("model") == table_name
        row_count = coalesce(F.sum(when(matches_table, col("all_rows"))), lit(0))
        fields = [
            lit(table_name),
            row_count,
            count_if(matches_table),
            lit(latest_days[table_name]).cast("date"),
        ]
        return struct(
            *(
                field.alias(column)
                for field, column in zip(fields, list(HISTORY_RUNS.schema)[1:])
            )
        )

    return (
        counts_table.read()
        .agg(array(*map(build_stats_struct, latest_days)).alias("sizes"))
        .select(inline("sizes"))
    )


def _log_rows_written(table: Table, rows_written: int) -> int:
    log.info("wrote %d rows to %s", rows_written, table.spec.name)
    return rows_written
