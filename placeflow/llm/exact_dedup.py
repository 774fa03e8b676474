"""Exact deduplication using a Parquet-backed extendible hash index (Fagin et al., 1979).

The leading bits of a text's hash select a directory slot, which points to a bucket. A bucket with too many hashes
splits in two, and the directory doubles if the bucket's local depth equals the global depth. Each bucket covers a hash
range and is merged by a single task, which compares texts byte for byte and resolves hash collisions by chaining.

Only built-in Spark functions run on the executors.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    inline,
    lit,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from placeflow.functions.values import typed_lit
from placeflow.llm.frames import task_count, select_texts
from placeflow.operators.reuse import materialize, new_scratch_path
from placeflow.operators.skew import find_skewed_keys, key_hash, salted_join
from placeflow.sources.files import Location, VersionLog

BUCKET_CAPACITY = 4096
# Caps the directory, and the metadata collected to the driver, at 2^20 slots. Buckets at this depth grow unsplit.
MAX_DEPTH = 20

_ENTRY_SCHEMA = "key bigint, chain int, text binary, text_sha256 string, keep_id bigint, group_size bigint, bucket int"


class Directory:
    """Mapping from slots to buckets. A bucket ID is a 1 bit followed by the bucket's hash prefix."""

    def __init__(self, slots: list[int]):
        self.slots = list(slots)

    @property
    def depth(self) -> int:
        return len(self.slots).bit_length() - 1

    def split(self, bucket: int) -> None:
        """Split the bucket's slots between two child buckets. No-op if the bucket was already split."""
        local_depth = bucket.bit_length() - 1
        if local_depth == self.depth:
            self.slots = [bucket_id for bucket_id in self.slots for _ in range(2)]
        half_size = 1 << (self.depth - local_depth - 1)
        start = (bucket - (1 << local_depth)) * 2 * half_size
        if self.slots[start] == bucket:
            self.slots[start : start + 2 * half_size] = [2 * bucket] * half_size + [
                2 * bucket + 1
            ] * half_size

    def bucket_of(self, key_col: str) -> Column:
        return get(
            typed_lit(self.slots, "array<int>"), _leading_bits(key_col, self.depth)
        )


class HashIndex:
    """Persistent index of distinct texts, each with its occurrence count and largest document ID.

    Inserts are atomic and rewrite only the affected buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_capacity: int = BUCKET_CAPACITY,
        hash_of: Callable[[str], Column] = xxhash64,
    ):
        self.spark = spark
        self.bucket_capacity = bucket_capacity
        self.hash_of = hash_of
        self._home = Location(spark, path)
        self._versions = VersionLog(self._home / "directories")
        self._version = self._versions.newest()
        manifest = (
            self._versions.read(self._version)
            if self._version
            else {"slots": [1], "folders": {}}
        )
        self.directory = Directory(manifest["slots"])
        self._folders = {
            int(bucket): folder for bucket, folder in manifest["folders"].items()
        }

    def entries(self, buckets: set[int] | None = None) -> DataFrame:
        """Read the entries in `buckets`, or in all buckets if None. `chain` is a zero-based index within each `key`."""
        buckets_by_folder = {}
        for bucket, folder in self._folders.items():
            if buckets is None or bucket in buckets:
                buckets_by_folder.setdefault(folder, []).append(bucket)
        dfs = [
            self._read(folder).filter(col("bucket").isin(ids))
            for folder, ids in buckets_by_folder.items()
        ]
        empty_df = self.spark.range(0).select(
            inline(array().cast(f"array<struct<{_ENTRY_SCHEMA}>>"))
        )
        return reduce(DataFrame.unionByName, dfs, empty_df.limit(0))

    def insert(self, documents: DataFrame) -> DataFrame:
        """Upsert the documents and return (`doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256`) for each one.

        A duplicate group contains all rows with byte-identical text, including those from earlier inserts. The largest
        ID in each group is kept. Null and empty texts form one group. Repeated rows each count toward `group_size` and
        get the same result.
        """
        texts = select_texts(documents).withColumn("key", self.hash_of("text"))
        keys = materialize(texts.select("doc_id", "key"))
        affected_buckets = {
            bucket
            for (bucket,) in keys.select(self.directory.bucket_of("key"))
            .distinct()
            .collect()
        }
        existing = self.entries(affected_buckets).select(
            "key", "text", "keep_id", "group_size"
        )
        directory = Directory(self.directory.slots)
        for bucket in _find_overflowing_buckets(
            keys.select("key").union(existing.select("key")), self.bucket_capacity
        ):
            directory.split(bucket)

        folder = self._home.new_child("buckets-")
        entries = (
            _build_entries(texts, keys)
            .unionByName(existing)
            .withColumn("bucket", directory.bucket_of("key"))
        )
        num_partitions = task_count(
            entries,
            len(set(directory.slots) - (set(self.directory.slots) - affected_buckets)),
        )
        _merge_by_bucket(entries, num_partitions).write.partitionBy("bucket").parquet(
            folder.path
        )
        folders = {
            bucket: name
            for bucket, name in self._folders.items()
            if bucket not in affected_buckets
        }
        folders |= {
            int(name.removeprefix("bucket=")): folder.name for name in folder.names()
        }
        self._versions.add(
            self._version + 1, {"slots": directory.slots, "folders": folders}
        )
        self._version, self.directory, self._folders = (
            self._version + 1,
            directory,
            folders,
        )
        return _label_duplicates(texts, keys, self._read(folder.name))

    def _read(self, folder: str) -> DataFrame:
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet((self._home / folder).path)


def find_exact_duplicates(
    documents: DataFrame, bucket_capacity: int = BUCKET_CAPACITY
) -> DataFrame:
    """Label exact duplicates by running `HashIndex.insert` on a new index in the shared scratch directory.

    Texts are compared in full regardless of length, null text is treated as empty, and repeated rows get the same
    result. Rows with a null ID and extra columns are ignored. Empty input produces an empty result.
    """
    spark = documents.sparkSession
    return HashIndex(
        spark, new_scratch_path(spark, "hash-index"), bucket_capacity
    ).insert(documents)


def _leading_bits(key_col: str, depth: int) -> Column:
    return shiftrightunsigned(key_col, 64 - depth).cast("int") if depth else lit(0)


def _find_overflowing_buckets(keys: DataFrame, capacity: int) -> list[int]:
    """Return the buckets at any depth, existing or not, with more than `capacity` distinct hashes, parents first."""
    leaf_bucket = (_leading_bits("key", MAX_DEPTH - 1) + (1 << (MAX_DEPTH - 1))).alias(
        "deepest"
    )
    leaf_counts = keys.distinct().groupBy(leaf_bucket).count()
    ancestors = explode(
        array(*(shiftright("deepest", shift) for shift in range(MAX_DEPTH)))
    ).alias("bucket")
    bucket_counts = (
        leaf_counts.select(ancestors, "count")
        .groupBy("bucket")
        .agg(F.sum("count").alias("load"))
    )
    return sorted(
        bucket for bucket, _ in bucket_counts.filter(col("load") > capacity).collect()
    )


def _build_entries(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Build one index entry per row, pre-aggregating skewed keys before the shuffle by bucket."""
    entries = texts.select(
        "key",
        "text",
        col("doc_id").alias("keep_id"),
        lit(1).cast("bigint").alias("group_size"),
    )
    skewed_keys = list(find_skewed_keys(keys, ["key"], []))
    if not skewed_keys:
        return entries
    is_skewed = key_hash(["key"]).isin(skewed_keys)
    return entries.filter(~is_skewed).unionByName(
        _merge_entries(entries.filter(is_skewed), "key", "text")
    )


def _merge_entries(entries: DataFrame, *group_cols: str) -> DataFrame:
    return entries.groupBy(*group_cols).agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def _merge_by_bucket(entries: DataFrame, num_partitions: int) -> DataFrame:
    """Merge duplicates and chain hash collisions. Both reuse the bucket partitioning, so texts are shuffled once."""
    groups = _merge_entries(
        entries.repartitionById(num_partitions, "bucket"), "bucket", "key", "text"
    )
    chain = row_number().over(Window.partitionBy("bucket", "key").orderBy("text")) - 1
    return groups.withColumns({"chain": chain, "text_sha256": sha2("text", 256)})


def _label_duplicates(
    texts: DataFrame, keys: DataFrame, entries: DataFrame
) -> DataFrame:
    """Join each document to its duplicate group on the hash, adding the text to the join key where hashes collide."""
    value_cols = ["keep_id", "group_size", "text_sha256"]
    labeled = salted_join(
        keys,
        entries.filter("chain = 0").select("key", *value_cols),
        ["key"],
        salt_by="doc_id",
    )
    collision_keys = entries.filter("chain = 1").select("key")
    if not collision_keys.isEmpty():
        colliding = materialize(
            salted_join(
                texts, collision_keys, ["key"], "left_semi", salt_by="doc_id", like=keys
            )
        )
        resolved = salted_join(
            colliding,
            entries.join(collision_keys, "key"),
            ["key", "text"],
            salt_by="doc_id",
        )
        labeled = salted_join(
            labeled, collision_keys, ["key"], "left_anti", salt_by="doc_id", like=keys
        )
        labeled = labeled.unionByName(resolved.select(labeled.columns))
    return labeled.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id as kept", "text_sha256"
    )
