"""Helpers for reading documents and filtering them by ID, avoiding a shuffle of the text where possible."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit

from placeflow.operators.skew import MAX_BROADCAST_KEYS, SLICES_PER_PARTITION
from placeflow.sources.inputs import input_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select (`doc_id`, `text`) from rows with a non-null ID, with the text as UTF-8 bytes (empty if null)."""
    text = coalesce(col("text").cast("binary"), lit(b"")).alias("text")
    return documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), text
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Add a broadcast hint if `df` has at most `max_rows` rows. Triggers a count, so `df` should be cheap to read."""
    return broadcast(df) if df.count() <= max_rows else df


def keep_ids(documents: DataFrame, materialized_ids: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is in `materialized_ids`, preserving all columns and their order."""
    return _filter_by_ids(documents, materialized_ids, "left_semi")


def exclude_ids(documents: DataFrame, materialized_ids: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is non-null and not in `materialized_ids`, preserving columns and their order."""
    return _filter_by_ids(
        documents.filter(col("doc_id").isNotNull()), materialized_ids, "left_anti"
    )


def _filter_by_ids(
    documents: DataFrame, materialized_ids: DataFrame, how: str
) -> DataFrame:
    ids = broadcast_if_small(materialized_ids.toDF("doc_id")).alias("listed")
    return documents.alias("given").join(
        ids, col("given.doc_id") == col("listed.doc_id"), how
    )


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def task_count(df: DataFrame, num_units: int) -> int:
    """Return the task count: one per work unit, capped at a few per shuffle partition. Excess units share tasks."""
    return max(1, min(num_units, SLICES_PER_PARTITION * shuffle_partitions(df)))
