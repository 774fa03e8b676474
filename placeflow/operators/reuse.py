"""Helpers for materializing and caching reused DataFrames, and for collecting small results to the driver."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from placeflow.operators.skew import rebalance_for_write
from placeflow.sources.files import OwnLocation

MAX_DAYS = 100_000

_scratch_locations: ContextVar[list[OwnLocation] | None] = ContextVar(
    "made_on_the_way", default=None
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under `spark.checkpoint.dir`. Only a local session may do without that setting."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="placeflow-"))
        checkpoint_dir = context.getCheckpointDir()
    path = f"{checkpoint_dir.rstrip('/')}/placeflow-{context.applicationId}/{label}-{uuid.uuid4().hex}"
    if (locations := _scratch_locations.get()) is not None:
        locations.append(OwnLocation(spark, path))
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to the checkpoint directory as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and gives downstream steps accurate size
    statistics, column pruning and metadata-only counts.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_partitioned(rows: DataFrame, column: str) -> DataFrame:
    """Like `materialize`, but partitioned by `column` so that filters on it benefit from partition pruning."""
    path = new_scratch_path(rows.sparkSession, "step")
    rebalance_for_write(rows, column).write.partitionBy(column).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def materialize_and_clean_up(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate scratch directories it created."""
    locations, context = [], copy_context()
    context.run(_scratch_locations.set, locations)
    try:
        return materialize(context.run(build))
    finally:
        for location in locations:
            location.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the `with` block. Partitions lost with an executor are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a model or a vocabulary. Raise `ValueError` if it exceeds `limit` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"{description} has more than {limit:,} rows")
    return collected


def collect_distinct_days(rows: DataFrame, column: str) -> list[date]:
    """Return the distinct dates in `column` in ascending order."""
    return sorted(
        day
        for (day,) in collect_bounded(
            rows.select(column).distinct(), MAX_DAYS, f"the list of {column}"
        )
    )
