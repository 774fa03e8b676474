"""Skewed key detection and salted joins.

A bounded sample determines only how the data is partitioned. Every row contributes to the result, and the result does
not depend on which rows are sampled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from placeflow.functions.values import typed_lit

# Rows are divided into equal logical slices, a few per shuffle partition. A key that fills a slice is skewed.
SLICES_PER_PARTITION = 4
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 16
WRITERS_PER_FOLDER = 16
# A broadcast hash table with this many keys takes a few tens of megabytes on each executor.
MAX_BROADCAST_KEYS = 1_000_000


def slice_count(rows: DataFrame) -> int:
    """Return the number of slices based on the session's shuffle partition count."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES)


def key_hash(keys: list[Column | str]) -> Column:
    """Hash key columns of any type to the bigint used to identify skewed keys."""
    return xxhash64(*keys) if keys else lit(0).cast("bigint")


def find_skewed_keys(
    rows: DataFrame, keys: list[str], order: list[Column]
) -> dict[int, list[list[int]]]:
    """Map each skewed key's hash to the lower bounds of its slices, given as values of `order`."""
    positions = rows.select(
        key_hash(keys).alias("key"), array(*order).cast("array<bigint>").alias("at")
    )
    row_count = positions.count()
    if row_count < SAMPLES_PER_SLICE:
        return {}
    sample = positions.sample(
        fraction=min(1.0, SAMPLES_PER_SLICE * slice_count(rows) / row_count), seed=0
    )
    samples_by_key = sample.groupBy("key").agg(
        sort_array(collect_list("at")).alias("sampled")
    )
    lower_bounds = F.filter("sampled", lambda _, index: index % SAMPLES_PER_SLICE == 0)
    return dict(
        samples_by_key.filter(size("sampled") >= SAMPLES_PER_SLICE)
        .select("key", lower_bounds)
        .collect()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str = "inner",
    *,
    salt_by: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join where `left` may be skewed and `right` has few rows per join key.

    Skewed keys are salted with a hash of `salt_by`, and their rows in `right` are replicated for each salt value.
    Skew detection scans `left` two extra times; if that is expensive, pass a cheaper DataFrame with the same keys as
    `like`.
    """
    skewed_keys = find_skewed_keys(left if like is None else like, on, [])
    if not skewed_keys:
        return left.join(right, on, how)
    hashed_key = key_hash(
        [col(key).cast(left.schema[key].dataType.simpleString()) for key in on]
    )
    salt_counts = [len(slices) for slices in skewed_keys.values()]
    lookup = map_from_arrays(
        typed_lit(list(skewed_keys), "array<bigint>"),
        typed_lit(salt_counts, "array<bigint>"),
    )
    num_salts = when(hashed_key.isin(list(skewed_keys)), lookup[hashed_key]).otherwise(
        1
    )
    salted = left.withColumn("_share", pmod(xxhash64(salt_by), num_salts))
    replicated = right.withColumn("_share", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*on, "_share"], how).drop("_share")


def broadcast_or_salted_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str = "inner",
    *,
    salt_by: str,
) -> DataFrame:
    """Use a broadcast join if `right` is small, otherwise `salted_join`. Expects a narrow, cheap-to-count `right`."""
    if right.count() <= MAX_BROADCAST_KEYS:
        return left.join(broadcast(right), on, how)
    return salted_join(left, right, on, how, salt_by=salt_by)


def ensure_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` before expensive per-row work. Skip the shuffle if there are enough input files."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, key)
        if 0 < len(rows.inputFiles()) < parallelism
        else rows
    )


def rebalance_for_write(
    rows: DataFrame, folder: str, spread_by: str | None = None
) -> DataFrame:
    """Rebalance by the output partition column `folder` to reduce the number of files written.

    Spark splits partitions that are too large for one task and coalesces small ones. `spread_by` adds a salt so that
    medium-sized partitions can also be written by several tasks.
    """
    if not spread_by:
        return rows.hint("rebalance", folder)
    salted = rows.withColumn("_share", pmod(F.hash(spread_by), lit(WRITERS_PER_FOLDER)))
    return salted.hint("rebalance", folder, "_share").drop("_share")
