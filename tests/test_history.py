"""Test crash recovery, reruns and full refreshes of the history jobs."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr

from placeflow.jobs import backfill
from placeflow.jobs.history import (
    get_unprocessed_readings,
    update_history,
    update_waiting_events,
)
from placeflow.plans.crawls import rating_history
from placeflow.plans.waiting import (
    summarize_history_by_day,
    waiting_daily,
    waiting_events,
)
from placeflow.queries.setting import runs
from placeflow.sources import tables
from placeflow.sources.inputs import read_input, read_inputs
from tests.support import (
    MONDAY,
    SimulatedCrash,
    assert_same_rows,
    at,
    frame,
    collect_rows,
    run_equivalent_sql,
    values,
)

MODELS = [
    tables.WAITING_EVENTS,
    tables.WAITING_DAILY,
    tables.RATING_HISTORY,
    tables.NAME_HISTORY,
]


def test_backfill_matches_full_rebuild_after_crash_before_each_commit(
    spark, awkward, warehouse, stop_at_commit
):
    readings = read_input(spark, awkward, "waiting_readings")
    crash_tables_by_run = {
        1: ["changed_steps", "queue_log"],
        2: ["newest_queues", "event_changes"],
        3: ["waiting_events", "waiting_daily"],
    }
    for run_no, is_loaded in runs():
        for table in crash_tables_by_run[run_no]:
            stop_at_commit(table)
            with pytest.raises(SimulatedCrash):
                backfill.repair_waiting_history(
                    warehouse, readings.filter(is_loaded), run_no
                )
        backfill.repair_waiting_history(warehouse, readings.filter(is_loaded), run_no)
    assert_same_rows(
        warehouse.read(tables.EVENT_CHANGES),
        run_equivalent_sql(awkward, "waiting_history_backfill"),
    )
    for spec in MODELS[:2]:
        assert_same_rows(warehouse.read(spec), run_equivalent_sql(awkward, spec.name))


def test_rerun_without_new_rows_preserves_run_numbers(spark, awkward, warehouse):
    readings, place_raw = read_inputs(spark, awkward, "waiting_readings", "place_raw")
    for run_no in (1, 2):
        backfill.upsert_readings(warehouse, readings, run_no)
        backfill.repair_place_history(warehouse, place_raw, run_no)
    expected_days = [
        day | {"last_run": 1}
        for day in run_equivalent_sql(awkward, "store_waiting_history")
    ]
    assert_same_rows(
        summarize_history_by_day(warehouse.read(tables.READING_HISTORY)), expected_days
    )
    for spec in MODELS[2:]:
        assert_same_rows(
            warehouse.read(spec),
            [row | {"written_in": 1} for row in run_equivalent_sql(awkward, spec.name)],
        )


def _make_constant_readings(spark):
    """Return readings every six hours for 25 days for 100 places, all with a queue length of 1."""
    timestamp_expr = (
        "timestamp '2025-01-06 00:00:00Z' + make_dt_interval(0, int(6 * (id div 100)))"
    )
    return spark.range(10_000).selectExpr(
        "id as reading_id",
        "id % 100 as id",
        "1 as waiting",
        f"{timestamp_expr} as calculation_timestamp",
        f"{timestamp_expr} as loaded_at",
    )


def _add_late_reading(readings, offset: int, event_time: str, queue_length: int):
    late_row = {
        "id": 7,
        "reading_id": 10**6 + offset,
        "calculation_timestamp": at(event_time),
        "waiting": queue_length,
    }
    late_df = frame(
        readings.sparkSession,
        "waiting_readings",
        [late_row | {"loaded_at": at("2025-03-01", days=offset)}],
    )
    return readings.union(late_df.select(readings.columns))


def test_late_reading_writes_only_changed_rows(spark, warehouse, rows_written):
    readings = _make_constant_readings(spark)
    backfill.repair_waiting_history(warehouse, readings, 1)
    for run_no, queue_length in [(2, 5), (3, 1)]:
        rows_written.clear()
        readings = _add_late_reading(readings, run_no, "2025-01-08 01:00", queue_length)
        backfill.repair_waiting_history(warehouse, readings, run_no)
        assert len(rows_written) == 6 and max(rows_written.values()) == 2
        assert_same_rows(
            warehouse.read(tables.WAITING_EVENTS), waiting_events(readings)
        )
        assert_same_rows(
            warehouse.read(tables.WAITING_DAILY),
            waiting_daily(waiting_events(readings)),
        )


def test_change_log_replay_matches_table_after_retry_with_new_rows(
    spark, warehouse, stop_at_commit
):
    readings = _add_late_reading(
        _make_constant_readings(spark), 1, "2025-01-08 01:00", 5
    )
    stop_at_commit("event_changes", after=True)
    with pytest.raises(SimulatedCrash):
        backfill.repair_waiting_history(warehouse, readings, 1)
    readings = _add_late_reading(
        _add_late_reading(readings, 2, "2025-01-08 01:00", 6), 3, "2025-01-08 02:00", 1
    )
    for run_no in (1, 2):
        backfill.repair_waiting_history(warehouse, readings, run_no)
    changes = collect_rows(warehouse.read(tables.EVENT_CHANGES).orderBy("run_no"))
    replayed = {}
    for change in changes:
        assert replayed.pop(change["event_id"], None) == change["old_count"]
        if change["action"] != "delete":
            replayed[change["event_id"]] = change["new_count"]
    assert Counter(change["action"] for change in changes) == {
        "insert": 103,
        "update": 1,
        "delete": 1,
    }
    for events in (warehouse.read(tables.WAITING_EVENTS), waiting_events(readings)):
        assert values(events, "event_id", "waiting_count") == sorted(replayed.items())


def test_late_crawl_writes_only_affected_and_next_rows(spark, warehouse, rows_written):
    days = [MONDAY.replace(day=day) for day in (6, 13, 20, 27)]
    crawl = {
        "record_id": 5,
        "rating": 4,
        "place_name": "a",
        "loaded_at": at("2025-02-01"),
    }
    rows = [
        crawl | {"id": place_id, "update_time": day}
        for place_id in range(200)
        for day in days
    ]
    backfill.repair_place_history(warehouse, frame(spark, "place_raw", rows), 1)
    rows_written.clear()
    late_row = rows[1] | {"record_id": 1, "rating": 2, "loaded_at": at("2025-03-01")}
    place_raw = frame(spark, "place_raw", [*rows, late_row])
    backfill.repair_place_history(warehouse, place_raw, 2)
    assert +rows_written == {"rating_history": 3}
    assert_same_rows(
        warehouse.read(tables.RATING_HISTORY).drop("written_in"),
        rating_history(place_raw),
    )


def test_incremental_run_reads_only_new_rows_but_compares_against_late_reading(
    spark, warehouse, tmp_path, capsys
):
    history = _make_constant_readings(spark).withColumn(
        "waiting", expr("int(reading_id div 100)")
    )
    update_waiting_events(warehouse, history)
    new_readings = _add_late_reading(
        _add_late_reading(history.limit(0), 1, "2025-01-30 18:00", 3),
        2,
        "2025-02-01 00:00",
        3,
    )
    _add_late_reading(new_readings, 3, "2025-02-02 00:00", 4).union(
        history
    ).write.parquet(str(tmp_path / "readings"))
    readings = spark.read.parquet(str(tmp_path / "readings"))
    unprocessed = get_unprocessed_readings(warehouse, readings)
    unprocessed.explain("formatted")
    assert (
        "PushedFilters: [Or(GreaterThan(calculation_timestamp"
        in capsys.readouterr().out
        and unprocessed.count() == 103
    )
    assert update_waiting_events(warehouse, readings) == 1
    assert (
        update_waiting_events(
            warehouse, _add_late_reading(history.limit(0), 4, "2025-02-03 00:00", 4)
        )
        == 0
    )
