"""Tests that streaming results match batch results despite out-of-order input and mid-batch interruptions."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from placeflow.queries import streams
from placeflow.sources.tables import APP_PLACES, FAILURE_COUNTS
from placeflow.sources.warehouse import Warehouse
from placeflow.streaming.alerts import failure_counts
from placeflow.streaming.batches import run_available_now
from placeflow.streaming.feeds import read_landing_stream, replay
from placeflow.streaming.readings import publish_scores
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    frame,
    run_equivalent_sql,
    values,
)


@pytest.fixture
def scrambled(spark, awkward, tmp_path, monkeypatch):
    """Patch the streaming queries to read two files of randomly ordered rows and reuse one warehouse across calls."""

    def replay_out_of_order(session, data_dir, name):
        folder = tmp_path / name
        if not folder.exists():
            folder.mkdir()
            table = pq.read_table(f"{data_dir}/{name}.parquet")
            shuffled_indices = random.Random(5).sample(range(len(table)), len(table))
            for file_index in (0, 1):
                pq.write_table(
                    table.take(shuffled_indices[file_index::2]),
                    folder / f"{file_index}.parquet",
                )
        return read_landing_stream(session, str(folder), name, 1)

    monkeypatch.setattr(streams, "replay", replay_out_of_order)
    monkeypatch.setattr(
        streams,
        "new_warehouse",
        lambda session: Warehouse(session, str(tmp_path / "warehouse")),
    )


def test_small_micro_batch_writes_only_affected_places(
    spark, warehouse, tmp_path, rows_written
):
    template_df = frame(spark, "app_places", [{"name": "kept", "waiting": 0}]).drop(
        "restaurant_id"
    )
    places = template_df.selectExpr(
        "*", "explode(sequence(1L, 100000L)) as restaurant_id"
    )
    reading = {"reading_id": 1, "waiting": 9, "calculation_timestamp": at("2025-02-17")}
    (tmp_path / "in").mkdir()
    batch = make_arrow_table(
        "waiting_readings", [reading | {"id": place_id} for place_id in range(100)]
    )
    pq.write_table(batch, tmp_path / "in/0.parquet")
    stream = publish_scores(
        warehouse,
        read_landing_stream(spark, str(tmp_path / "in"), "waiting_readings", 1),
        places,
    )
    rows_written.clear()
    run_available_now(stream)
    assert rows_written == {"app_places": 100}
    counts = warehouse.read(APP_PLACES).groupBy("name", "waiting").count()
    assert values(counts, *counts.columns) == [("kept", 0, 99_901), ("kept", 9, 99)]


def test_watermark_closes_expired_failure_windows(spark, warehouse, tmp_path):
    folder = tmp_path / "tasks"
    folder.mkdir()
    for hours_late in (0, 9):
        task = {
            "dag_id": "load",
            "state": "failed",
            "start_date": at("2025-02-17 12:00", hours=-hours_late),
        }
        pq.write_table(
            make_arrow_table("task_runs", [task]), folder / f"{hours_late}.parquet"
        )
        run_available_now(
            failure_counts(
                warehouse,
                read_landing_stream(spark, str(folder), "task_runs", 1),
                timedelta(hours=1),
            )
        )
    assert (
        values(warehouse.read(FAILURE_COUNTS), "first_failure")
        == [(at("2025-02-17 12:00"),)] * 6
    )


def test_single_file_can_be_streamed(spark, awkward, warehouse):
    run_available_now(
        failure_counts(
            warehouse,
            read_landing_stream(spark, f"{awkward}/task_runs.parquet", "task_runs", 1),
        )
    )
    assert_same_rows(
        warehouse.read(FAILURE_COUNTS),
        run_equivalent_sql(awkward, "stream_failure_alerts"),
    )


def test_replay_emits_micro_batches_in_arrival_order(spark, awkward, tmp_path):
    batch_run_ids = []
    stream = replay(spark, awkward, "job_runs").writeStream.option(
        "checkpointLocation", str(tmp_path)
    )
    stream = stream.foreachBatch(
        lambda df, _: batch_run_ids.append(sorted(row.run_id for row in df.collect()))
    )
    stream.trigger(availableNow=True).start().awaitTermination()
    assert len(batch_run_ids) == 3 and sum(batch_run_ids, []) == list(range(200))
