"""Incremental history jobs that handle late-arriving and corrected rows, so results always match a full rebuild.

Each job stores the latest processed `loaded_at` as its watermark. A run reads the rows loaded since then, recomputes
only the affected places, and writes only the changed rows.
"""

import logging
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    isnull,
    lit,
    posexplode,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from placeflow.functions.clock import local_day
from placeflow.jobs.concurrency import run_concurrently
from placeflow.operators.dedupe import first_per_key
from placeflow.operators.reuse import materialize
from placeflow.operators.skew import broadcast_or_salted_join
from placeflow.plans import crawls, waiting
from placeflow.schemas import TIMESTAMP_COLUMN
from placeflow.sources import tables
from placeflow.sources.warehouse import Watermarks, Table, TableSpec, Warehouse

log = logging.getLogger(__name__)


class IncrementalBatch(NamedTuple):
    """New rows, the earliest day they affect, and the watermarks to commit once they are processed."""

    rows: DataFrame
    first_day: date
    marks: Watermarks


def get_incremental_batch(
    table: Table, df: DataFrame, day_col: Column
) -> IncrementalBatch | None:
    """Return the rows loaded since the table's watermark, or None if there are none.

    The bound is inclusive because more rows may have arrived with the same timestamp.
    """
    watermark = table.mark("loaded_at")
    if watermark is not None:
        df = df.filter(col("loaded_at") >= timestamp_micros(lit(watermark)))
    first_day, max_loaded_at = df.agg(
        F.min(day_col), F.max(unix_micros("loaded_at"))
    ).first()
    return first_day and IncrementalBatch(df, first_day, {"loaded_at": max_loaded_at})


def upsert_readings(warehouse: Warehouse, readings: DataFrame, run_no: int) -> None:
    """Upsert new readings into the history, keeping only the latest correction of each."""

    def keep_latest_corrections(stored: DataFrame, batch: DataFrame) -> DataFrame:
        return first_per_key(
            stored.unionByName(batch),
            ["id", TIMESTAMP_COLUMN],
            [desc("reading_id"), "written_in"],
        )

    table = warehouse.table(tables.READING_HISTORY).create()
    if new_batch := get_incremental_batch(table, readings, local_day(TIMESTAMP_COLUMN)):
        rows_merged = table.merge(
            new_batch.rows.withColumn("written_in", lit(run_no)),
            keep_latest_corrections,
            marks=new_batch.marks,
        )
        log.info("merged %d readings into the history", rows_merged)


def stage_queue_changes(warehouse: Warehouse, batch: IncrementalBatch) -> None:
    """Stage the batch's changes to the queue log. Once they are committed, a retry applies exactly these changes."""
    apply_queue_changes(warehouse)
    queue_log = warehouse.table(tables.QUEUE_LOG).read(since=batch.first_day)
    steps = waiting.changed_steps(
        batch.rows, queue_log, warehouse.read(tables.NEWEST_QUEUES)
    )
    warehouse.table(tables.CHANGED_STEPS).replace(steps, marks=batch.marks)


def apply_queue_changes(warehouse: Warehouse) -> None:
    """Apply the most recently staged changes to the queue log, latest queues and events tables."""

    def build_event_changes(steps: DataFrame) -> DataFrame:
        return waiting.event_changes(steps).withColumn(
            "withdrawn", col("action") == "delete"
        )

    run_concurrently(
        warehouse.spark,
        lambda: _apply_changes_once(warehouse, tables.QUEUE_LOG, lambda steps: steps),
        lambda: _apply_changes_once(
            warehouse, tables.NEWEST_QUEUES, waiting.newest_queues
        ),
        lambda: _apply_changes_once(
            warehouse, tables.WAITING_EVENTS, build_event_changes
        ),
    )


def repair_waiting_history(
    warehouse: Warehouse, readings: DataFrame, run_no: int
) -> None:
    """Repair the events and the daily snapshot, and log the changed events exactly once under `run_no`.

    An interrupted run is completed first, from its staged changes. A retry leaves later rows for the next run.
    """
    staging = warehouse.table(tables.CHANGED_STEPS)
    _finish_repair(warehouse)
    if not staging.has_reached("run", run_no) and (
        batch := get_incremental_batch(staging, readings, local_day(TIMESTAMP_COLUMN))
    ):
        stage_queue_changes(
            warehouse, batch._replace(marks=batch.marks | {"run": run_no})
        )
        _finish_repair(warehouse)


def _finish_repair(warehouse: Warehouse) -> None:
    staging = warehouse.table(tables.CHANGED_STEPS)
    change_log = warehouse.table(tables.EVENT_CHANGES)
    run_no = staging.mark("run")

    def log_changes() -> None:
        if run_no is not None and not change_log.has_reached("run", run_no):
            changes = waiting.event_changes(staging.read()).withColumn(
                "run_no", lit(run_no)
            )
            log.info(
                "run %d changes %d events",
                run_no,
                change_log.append(changes, marks={"run": run_no}),
            )

    def recompute_daily_summaries(steps: DataFrame) -> DataFrame:
        join_keys = list(tables.WAITING_DAILY.key)
        day_col = local_day("measured_at").alias("snapshot_date")
        affected_keys = waiting.event_changes(steps).select(day_col, "restaurant_id")
        (first_day,) = affected_keys.agg(F.min("snapshot_date")).first()
        events = warehouse.table(tables.WAITING_EVENTS).read(
            since=first_day or date.max
        )
        place_ids = affected_keys.select("restaurant_id").distinct()
        events = broadcast_or_salted_join(
            events, place_ids, ["restaurant_id"], "semi", salt_by="measured_at"
        )
        summaries = affected_keys.distinct().join(
            waiting.waiting_daily(events), join_keys, "left"
        )
        return summaries.withColumn("withdrawn", isnull("waiting_event_count"))

    apply_queue_changes(warehouse)
    run_concurrently(
        warehouse.spark,
        log_changes,
        lambda: _apply_changes_once(
            warehouse, tables.WAITING_DAILY, recompute_daily_summaries
        ),
    )


def _apply_changes_once(
    warehouse: Warehouse, spec: TableSpec, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply the staged changes to a table idempotently.

    The first staged version covers all readings, so it overwrites anything another job has left in the table.
    """
    staging = warehouse.table(tables.CHANGED_STEPS)
    table = warehouse.table(spec)
    version = staging.snapshot().version
    if version and not table.has_reached(staging.spec.name, version):
        write = table.replace if version == 1 else table.amend
        log.info(
            "wrote %d rows to %s",
            write(transform(staging.read()), marks={staging.spec.name: version}),
            spec.name,
        )


def repair_place_history(
    warehouse: Warehouse, place_raw: DataFrame, run_no: int
) -> None:
    """Repair the rating and name history, tagging new and changed rows with `run_no`."""
    run_concurrently(
        warehouse.spark,
        lambda: _repair_history_table(
            warehouse.table(tables.RATING_HISTORY),
            crawls.rating_history,
            place_raw,
            run_no,
        ),
        lambda: _repair_history_table(
            warehouse.table(tables.NAME_HISTORY), crawls.name_history, place_raw, run_no
        ),
    )


def _repair_history_table(
    table: Table,
    build_history: Callable[[DataFrame], DataFrame],
    place_raw: DataFrame,
    run_no: int,
) -> None:
    if not (batch := get_incremental_batch(table, place_raw, col("update_time"))):
        return
    place_ids = materialize(batch.rows.select("id").distinct())
    recomputed = build_history(
        broadcast_or_salted_join(
            place_raw, place_ids, ["id"], "semi", salt_by="record_id"
        )
    )
    recomputed = recomputed.filter(col("changed_at") >= batch.first_day)
    (key,), join_keys = table.spec.key, ["restaurant_id", "changed_at"]
    stored = table.read(since=batch.first_day).select(
        *join_keys, struct(*recomputed.columns).alias("old")
    )
    stored = broadcast_or_salted_join(
        stored,
        place_ids.toDF("restaurant_id"),
        ["restaurant_id"],
        "semi",
        salt_by="changed_at",
    )
    joined = recomputed.select(
        *join_keys, struct(*recomputed.columns).alias("new")
    ).join(stored, join_keys, "left")
    # The key is derived from the value, so a correction must also delete the row stored under the old key.
    edits = array_compact(
        array("new", when(col("old")[key] != col("new")[key], col("old")))
    )
    changes = joined.filter("new is distinct from old").select(
        posexplode(edits).alias("withdrawn", "row")
    )
    write = table.replace if table.mark("loaded_at") is None else table.amend
    rows_written = write(
        changes.select("row.*", "withdrawn", lit(run_no).alias("written_in")),
        marks=batch.marks,
    )
    log.info("run %d wrote %d rows to %s", run_no, rows_written, table.spec.name)
