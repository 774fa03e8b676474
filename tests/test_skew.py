"""Tests that skew-aware operators match native Spark operations and distribute hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lag,
    last,
    rank,
    spark_partition_id,
)

from placeflow.operators import skew
from placeflow.operators.sequence import Sequence
from placeflow.operators.skew import salted_join
from tests.support import assert_same_rows

NUM_ROWS = 6000


@pytest.fixture
def lopsided(spark):
    """Return skewed rows: 2/3 share a hot key, 1/6 have a null key, `rare` is mostly null and most scores tie."""
    return spark.range(NUM_ROWS).selectExpr(
        "case when id % 3 < 2 then -1 when id % 2 = 0 then id % 199 end as key",
        "xxhash64(id) as time",
        "if(pmod(hash(id), 400) = 0, id, null) as rare",
        "if(id % 5 < 3, 0, id % 700 - 350) as score",
    )


def _max_partition_fraction(df, column: str) -> float:
    partition_stats = df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.max(column)
    )
    return max(partition.rows for partition in partition_stats.collect()) / NUM_ROWS


def test_sequence_matches_native_window_functions(lopsided, many_tasks):
    sequence = Sequence.of(lopsided, ["key"], [col("time")]).previous(
        before=col("rare"), last=col("score")
    )
    sequence = sequence.last_known(known=col("before")).running_sum(total=col("score"))
    w = Window.partitionBy("key").orderBy("time")
    expected = lopsided.withColumns(
        {"before": lag("rare").over(w), "last": lag("score").over(w)}
    )
    expected = expected.withColumns(
        {"known": last("before", True).over(w), "total": F.sum("score").over(w)}
    )
    assert_same_rows(sequence.rows, expected)
    assert (
        _max_partition_fraction(sequence.rows, "total")
        < 0.5
        < _max_partition_fraction(expected, "total")
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_rank_matches_native_window_when_most_rows_tie(lopsided, many_tasks, keys):
    ranked = (
        Sequence.of(lopsided, keys, [col("score")]).rank("rank", salt_by="time").rows
    )
    assert_same_rows(
        ranked,
        lopsided.withColumn(
            "rank", rank().over(Window.partitionBy(*keys).orderBy("score"))
        ),
    )
    assert _max_partition_fraction(ranked, "rank") < 0.5


@pytest.mark.parametrize(
    ("position", "heavy_ties"), [("score", True), ("pmod(time, 2000)", False)]
)
def test_deduplicates_ties_regardless_of_tie_count(lopsided, position, heavy_ties):
    df = lopsided.withColumn("at", expr(position))
    sequence = (
        Sequence.of(df, ["key"], [col("at")])
        .without_ties(desc("time"))
        .previous(last=col("time"))
    )
    assert sequence.heavy_ties == heavy_ties
    deduplicated = df.groupBy("key", "at").agg(F.max("time").alias("time"))
    expected = deduplicated.withColumn(
        "last", lag("time").over(Window.partitionBy("key").orderBy("at"))
    )
    assert_same_rows(sequence.rows.select(*expected.columns), expected)


def test_hash_collisions_do_not_merge_keys(spark):
    # Hashing skips nulls, so (1, null) and (null, 1) collide.
    df = spark.range(900).selectExpr(
        "id", "if(id % 3 = 0, 1, null) as a", "if(id % 3 = 0, null, 1) as b"
    )
    expected = df.withColumn(
        "last", lag("id").over(Window.partitionBy("a", "b").orderBy("id"))
    )
    assert_same_rows(
        Sequence.of(df, ["a", "b"], [col("id")]).previous(last=col("id")).rows, expected
    )


def test_unrepresentative_sample_does_not_affect_results(lopsided):
    sequence = Sequence.of(
        lopsided, ["key"], [col("time")], like=lopsided.withColumn("time", col("score"))
    )
    expected = lopsided.withColumn(
        "last", lag("score").over(Window.partitionBy("key").orderBy("time"))
    )
    assert_same_rows(sequence.previous(last=col("score")).rows, expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_native_join(spark, lopsided, many_tasks, how):
    labels = spark.range(-2, 200).selectExpr("int(id div 2) as key", "id as label")
    joined = salted_join(lopsided, labels, ["key"], how, salt_by="time")
    assert_same_rows(joined, lopsided.join(labels, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, lopsided, many_tasks):
    labels = spark.range(-1, 200).selectExpr("id as key", "id as label")
    assert (
        _max_partition_fraction(
            salted_join(lopsided, labels, ["key"], "left", salt_by="time"), "label"
        )
        < 0.5
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(101, True), (100, False)])
def test_keys_are_broadcast_only_up_to_the_limit(
    spark, lopsided, many_tasks, monkeypatch, capsys, limit, is_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", limit)
    keys = spark.range(-1, 100).toDF("key")
    joined = skew.broadcast_or_salted_join(
        lopsided, keys, ["key"], "semi", salt_by="time"
    )
    joined.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert_same_rows(joined, lopsided.join(keys, "key", "semi"))
