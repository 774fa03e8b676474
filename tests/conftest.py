from collections import Counter

import pytest

from placeflow.session import build_session
from placeflow.sources.warehouse import Table, Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import SimulatedCrash, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the session time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny query plans, where the JVM's optimizing JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Schedule one simulated crash just before or after a table's nth commit, when the data is already staged."""
    original_commit = Table._commit
    crash_schedule = {}

    def commit_with_crash(table, *args):
        crash_point = next(crash_schedule.get(table.spec.name, iter([])), None)
        if crash_point != "before":
            original_commit(table, *args)
        if crash_point:
            raise SimulatedCrash(f"stopped {crash_point} committing {table.spec.name}")

    def schedule_crash(name: str, nth: int = 1, after: bool = False) -> None:
        crash_schedule[name] = iter(
            [None] * (nth - 1) + ["after" if after else "before"]
        )

    monkeypatch.setattr(Table, "_commit", commit_with_crash)
    return schedule_crash


@pytest.fixture
def rows_written(monkeypatch) -> Counter:
    """Count the rows written to each table."""
    original_stage = Table._stage
    row_counts = Counter()

    def stage_spy(table, *args):
        directories, row_count = original_stage(table, *args)
        row_counts[table.spec.name] += row_count
        return directories, row_count

    monkeypatch.setattr(Table, "_stage", stage_spy)
    return row_counts


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs execute like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
