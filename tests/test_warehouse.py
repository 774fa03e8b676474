import time
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from placeflow.operators.reuse import (
    collect_bounded,
    materialize_and_clean_up,
    materialize,
    new_scratch_path,
)
from placeflow.sources.files import Location
from placeflow.sources.leases import RunInProgress
from placeflow.sources.warehouse import TableSpec, Warehouse
from tests.support import SimulatedCrash, values

SCHEMA = {"id": "bigint", "day": "date", "note": "string"}
PLAIN_SPEC = TableSpec("plain", SCHEMA, ("id",))
DAILY_SPEC = TableSpec("daily", SCHEMA, ("id", "day"), by_day="day")
BUCKETED_SPEC = TableSpec("bucketed", SCHEMA, ("id",), by_key=True)


def _make_notes_df(spark, note_expr: str, start: int, end: int):
    """Return one row per id in [start, end), dated 1, 2 or 3 January 2025."""
    return spark.range(start, end).selectExpr(
        "id", "make_date(2025, 1, 1 + id % 3) as day", f"{note_expr} as note"
    )


@pytest.mark.parametrize(
    "spec", [PLAIN_SPEC, DAILY_SPEC, BUCKETED_SPEC], ids=lambda spec: spec.name
)
def test_upsert_inserts_updates_and_is_idempotent(spark, warehouse, spec):
    table = warehouse.table(spec)
    table.replace(_make_notes_df(spark, "'old'", 0, 4))
    for _ in range(2):
        assert table.upsert(_make_notes_df(spark, "null", 3, 5)) == 2
    assert values(table.read(), "id", "note") == [
        (0, "old"),
        (1, "old"),
        (2, "old"),
        (3, None),
        (4, None),
    ]
    snapshot_before = table.snapshot()
    assert table.upsert(_make_notes_df(spark, "'none'", 0, 0)) == 0
    assert table.snapshot() == snapshot_before
    assert warehouse.leftovers() == []


@pytest.mark.parametrize(
    "spec", [DAILY_SPEC, BUCKETED_SPEC], ids=lambda spec: spec.name
)
def test_upsert_rewrites_only_affected_partitions(spark, warehouse, spec):
    table = warehouse.table(spec)
    table.replace(_make_notes_df(spark, "'old'", 0, 40))
    folders_before = set(table.snapshot().folders)
    table.upsert(_make_notes_df(spark, "'new'", 7, 8))
    assert (
        len(folders_before) > 2
        and len(folders_before - set(table.snapshot().folders)) == 1
    )


@pytest.mark.parametrize("stored", [0, 3])
def test_upsert_keeps_last_row_per_key_in_batch(spark, warehouse, stored):
    table = warehouse.table(BUCKETED_SPEC)
    table.replace(_make_notes_df(spark, "'old'", 0, stored))
    table.upsert(
        _make_notes_df(spark, "string(-id)", 0, 60).selectExpr(
            "id % 3 as id", "day", "note"
        )
    )
    assert values(table.read(), "id", "note") == [(0, "-57"), (1, "-58"), (2, "-59")]


@pytest.mark.parametrize(
    "spec", [PLAIN_SPEC, DAILY_SPEC, BUCKETED_SPEC], ids=lambda spec: spec.name
)
def test_deltas_are_visible_immediately_and_compacted_periodically(
    spark, tmp_path, spec
):
    warehouse = Warehouse(spark, str(tmp_path), buckets=2, fold_every=3)
    table = warehouse.table(spec)
    table.replace(_make_notes_df(spark, "'old'", 0, 3))
    base_folders = set(table.snapshot().folders)
    table.amend(_make_notes_df(spark, "'first'", 1, 4))
    table.amend(
        _make_notes_df(spark, "'second'", 2, 4).selectExpr("*", "id = 2 as withdrawn")
    )
    assert base_folders < set(table.snapshot().folders)
    assert values(table.read(), "id", "note") == [
        (0, "old"),
        (1, "first"),
        (3, "second"),
    ]
    table.amend(_make_notes_df(spark, "'third'", 3, 4))
    assert values(table.read(), "id", "note") == [
        (0, "old"),
        (1, "first"),
        (3, "third"),
    ]
    assert len(table.snapshot().folders) <= 2 and warehouse.leftovers() == []


def test_since_limits_read_and_replace_to_matching_partitions(spark, warehouse):
    table = warehouse.table(DAILY_SPEC)
    table.replace(_make_notes_df(spark, "'old'", 0, 3))
    assert len(table.read(since=date(2025, 1, 2)).inputFiles()) == 2
    table.replace(_make_notes_df(spark, "'new'", 4, 5), since=date(2025, 1, 2))
    assert values(table.read(), "id", "note") == [(0, "old"), (4, "new")]
    assert table.newest_day() == date(2025, 1, 2)


def test_each_date_partition_is_written_as_one_sorted_file(spark, warehouse):
    table = warehouse.table(replace(DAILY_SPEC, order=("note",)))
    table.replace(_make_notes_df(spark, "md5(string(id))", 0, 300))
    notes_per_file = [
        pq.read_table(file)["note"].to_pylist() for file in table.read().inputFiles()
    ]
    assert len(notes_per_file) == 3 and all(
        notes == sorted(notes) for notes in notes_per_file
    )


def test_failed_write_leaves_table_unchanged_and_cleans_up_staging(spark, warehouse):
    table = warehouse.table(PLAIN_SPEC)
    table.replace(_make_notes_df(spark, "'old'", 0, 1))
    with pytest.raises(PySparkException):
        table.replace(
            _make_notes_df(spark, "raise_error('made to fail')", 0, 1).coalesce(1)
        )
    assert values(table.read(), "note") == [("old",)]
    assert warehouse.leftovers() == []


def test_orphaned_folders_from_earlier_runs_are_listed_but_not_deleted(
    spark, warehouse, stop_at_commit
):
    warehouse.table(PLAIN_SPEC).replace(_make_notes_df(spark, "'first'", 0, 1))
    stop_at_commit("plain")
    with pytest.raises(SimulatedCrash):
        warehouse.table(PLAIN_SPEC).replace(_make_notes_df(spark, "'stopped'", 0, 1))
    restarted = Warehouse(spark, warehouse.root.path)
    assert values(restarted.read(PLAIN_SPEC), "note") == [("first",)]
    restarted.table(PLAIN_SPEC).replace(_make_notes_df(spark, "'second'", 0, 1))
    assert values(restarted.read(PLAIN_SPEC), "note") == [("second",)]
    assert [Path(folder).is_dir() for folder in restarted.leftovers()] == [True, True]


def test_merge_fails_on_commit_conflict_and_preserves_concurrent_write(
    spark, warehouse
):
    def merge_with_concurrent_write(existing_df, batch_df):
        Warehouse(spark, warehouse.root.path).table(PLAIN_SPEC).append(
            _make_notes_df(spark, "'other'", 0, 1)
        )
        return existing_df.union(batch_df)

    with pytest.raises(FileExistsError):
        warehouse.table(PLAIN_SPEC).merge(
            _make_notes_df(spark, "'mine'", 1, 2), merge_with_concurrent_write
        )
    assert values(warehouse.read(PLAIN_SPEC), "note") == [("other",)]


def test_lock_is_exclusive_until_released(warehouse):
    with warehouse.exclusive("job"), pytest.raises(RunInProgress), warehouse.exclusive(
        "job"
    ):
        pass
    with warehouse.exclusive("job"):
        pass


def test_lease_is_renewed_for_active_run_and_expires_for_killed_run(warehouse):
    with warehouse.exclusive("job", lease=timedelta(seconds=2)):
        time.sleep(2.5)
        (lock_file,) = Path(warehouse.root.path).glob("locks/job/[0-9]*")
        with pytest.raises(RunInProgress), warehouse.exclusive("job"):
            pass
    # Simulate a killed run, which leaves a recently renewed lock file behind.
    lock_file.write_text("{}")
    with warehouse.exclusive("job"):
        pass


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(
            master="yarn", applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/place")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "x")


def test_cleanup_removes_only_intermediate_materializations(spark):
    input_df = materialize(spark.range(3))
    intermediate_files = []

    def double_ids():
        intermediate_df = materialize(input_df.selectExpr("2 * id as id"))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert (
        values(materialize_and_clean_up(double_ids), "id") == [(0,), (2,), (4,)]
        and input_df.count() == 3
    )
    assert intermediate_files and not any(
        Location(spark, file).exists() for file in intermediate_files
    )


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(3), 3, "the range")) == 3
    with pytest.raises(ValueError, match="the range has more than 3 rows"):
        collect_bounded(spark.range(4), 3, "the range")
