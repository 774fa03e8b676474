"""Versioned Parquet tables with atomic commits.

Spark writes each change to a new staging folder. The change is committed by a small version record listing the table's
current folders, so readers see either the old or the new snapshot and an interrupted run has no effect. Tables
partitioned by day or key hash rewrite only the affected partitions. Small, frequent changes use merge-on-read: they are
appended as amendments (delta files), resolved at read time, and periodically compacted into the table.

Superseded folders are deleted only if this run wrote them. `Warehouse.leftovers` lists those from earlier runs.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, field
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from placeflow.functions.clock import local_day
from placeflow.operators.dedupe import first_per_key
from placeflow.operators.reuse import MAX_DAYS, cached, collect_bounded
from placeflow.operators.skew import rebalance_for_write
from placeflow.schemas import Schema, conform_to_schema, to_ddl, create_empty_df
from placeflow.sources.buckets import read_bucketed, write_bucketed
from placeflow.sources.day_files import list_superseded_versions
from placeflow.sources.files import Location, OwnLocation, VersionLog
from placeflow.sources.leases import LEASE_DURATION, leased

Watermarks = dict[str, int]
MergeFn = Callable[[DataFrame, DataFrame], DataFrame]

COMPACTION_INTERVAL = 16
_AMENDMENT_PREFIX = "amendment-"
_AMENDMENT_COLUMNS = {"amended_in": "bigint", "withdrawn": "boolean"}


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and storage layout.

    `by_day` partitions the table by the local date of a date or timestamp column. `by_key` hash-partitions it by key
    instead. A `bucketed` table is always overwritten in full and joins on its key without a shuffle. `order` sets the
    sort order within each file. For writes covering only a day or two, `spread_by` names a column that distributes each
    day across tasks. `resolve(base_df, amendments_df)` merges amendments on read; by default the latest one wins.
    """

    name: str
    schema: Schema
    key: tuple[str, ...] = ()
    by_day: str | None = None
    by_key: bool = False
    order: tuple[str, ...] = ()
    spread_by: str | None = None
    bucketed: bool = False
    resolve: MergeFn | None = None


@dataclass(frozen=True)
class Snapshot:
    """A table version: its data folders and the committed watermark of each source (`marks`)."""

    version: int
    buckets: int
    folders: list[str] = field(default_factory=list)
    marks: Watermarks = field(default_factory=dict)


class Table:
    """A table with optimistic concurrency: each change is one commit, which fails if another run commits first."""

    def __init__(self, root: Location, spec: TableSpec, buckets: int, fold_every: int):
        self.spark = root.spark
        self.spec = spec
        self._buckets = buckets
        self._fold_every = fold_every
        self._data = root / "data"
        self._versions = VersionLog(root / "versions")
        self._own_writes: dict[str, OwnLocation] = {}

    def snapshot(self) -> Snapshot:
        version = self._versions.newest()
        return (
            Snapshot(**self._versions.read(version))
            if version
            else Snapshot(0, self._buckets)
        )

    def exists(self) -> bool:
        return self._versions.newest() > 0

    def create(self) -> "Table":
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(self.snapshot(), [], {})
        return self

    def mark(self, source: str) -> int | None:
        return self.snapshot().marks.get(source)

    def has_reached(self, source: str, offset: int) -> bool:
        """Return whether the source's committed watermark is at or past `offset`."""
        watermark = self.mark(source)
        return watermark is not None and watermark >= offset

    def newest_day(self) -> date | None:
        """Return the latest non-empty date partition, using only metadata."""
        return max(
            (
                date.fromisoformat(_get_partition_value(folder))
                for folder in self.snapshot().folders
            ),
            default=None,
        )

    def read(self, since: date | None = None) -> DataFrame:
        """Read the table, pruning date partitions before `since` if given."""
        return self._resolved(_filter_since_day(self.snapshot().folders, since))

    def added_after(self, snapshot: Snapshot) -> DataFrame:
        """Read rows added since `snapshot`, assuming append-only changes. Older files are not listed or opened."""
        return self._resolved(
            sorted(set(self.snapshot().folders) - set(snapshot.folders))
        )

    def replace(
        self,
        df: DataFrame,
        *,
        since: date | None = None,
        unless_empty: bool = False,
        marks: Watermarks | None = None,
    ) -> int:
        """Overwrite the table, or its date partitions from `since` onward, and return the number of rows written."""
        snapshot = self.snapshot()
        return self._write(
            snapshot,
            df,
            _filter_since_day(snapshot.folders, since),
            marks,
            unless_empty,
        )

    def append(self, df: DataFrame, *, marks: Watermarks | None = None) -> int:
        return self._write(self.snapshot(), df, [], marks)

    def amend(self, df: DataFrame, *, marks: Watermarks | None = None) -> int:
        """Write an amendment with one row per key and return its row count. Set `withdrawn` to true to delete a key."""
        snapshot = self.snapshot()
        missing_columns = {
            name: lit(None)
            for name in self.spec.schema | _AMENDMENT_COLUMNS
            if name not in df.columns
        }
        folders, row_count = self._stage(
            snapshot,
            df.withColumns(missing_columns | {"amended_in": lit(snapshot.version)}),
            True,
        )
        self._commit(snapshot, snapshot.folders + folders, marks or {})
        snapshot = self.snapshot()
        amendment_folders = [
            folder
            for folder in snapshot.folders
            if folder.startswith(_AMENDMENT_PREFIX)
        ]
        if (
            len({folder.partition("/")[0] for folder in amendment_folders})
            >= self._fold_every
        ):
            folders_to_compact = _filter_by_partitions(
                snapshot.folders, set(map(_get_partition_value, amendment_folders))
            )
            self._write(
                snapshot, self._resolved(folders_to_compact), folders_to_compact, None
            )
        return row_count

    def merge(
        self, batch_df: DataFrame, merge_fn: MergeFn, *, marks: Watermarks | None = None
    ) -> int:
        """Rewrite the affected partitions as `merge_fn(existing_df, batch_df)` and return the incoming row count."""
        snapshot = self.snapshot()
        if not snapshot.folders:
            return self._write(
                snapshot,
                merge_fn(self._resolved([]), batch_df),
                [],
                marks,
                unless_empty=True,
            )
        with cached(batch_df):
            counts_df = batch_df.groupBy(self._part_column(snapshot)).count()
            partition_counts = dict(
                collect_bounded(
                    counts_df, MAX_DAYS, f"the list of parts of {self.spec.name}"
                )
            )
            if partition_counts:
                replaced_folders = _filter_by_partitions(
                    snapshot.folders, set(partition_counts)
                )
                self._write(
                    snapshot,
                    merge_fn(self._resolved(replaced_folders), batch_df),
                    replaced_folders,
                    marks,
                )
        return sum(partition_counts.values())

    def upsert(
        self, batch_df: DataFrame, *, unique: bool = False, since: date | None = None
    ) -> int:
        """Insert the batch, replacing existing rows with the same key.

        The batch is deduplicated by keeping the last row per key. With `unique`, the caller guarantees that there are
        no duplicate keys; with `since`, that no row predates that day.
        """
        df = conform_to_schema(batch_df, self.spec.schema)
        if not unique:
            numbered_df = df.withColumn("row_no", monotonically_increasing_id())
            df = first_per_key(numbered_df, list(self.spec.key), [desc("row_no")]).drop(
                "row_no"
            )
        snapshot = self.snapshot()
        if not _filter_since_day(snapshot.folders, since):
            return self._write(snapshot, df, [], None, unless_empty=True)
        return self.merge(
            df,
            lambda existing_df, updates_df: self._without_keys(
                existing_df, updates_df
            ).union(updates_df),
        )

    def _without_keys(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return existing_df.join(
            updates_df,
            [existing_df[name].eqNullSafe(updates_df[name]) for name in self.spec.key],
            "anti",
        )

    def _last_amendment_wins(
        self, base_df: DataFrame, amendments_df: DataFrame
    ) -> DataFrame:
        latest_df = first_per_key(
            amendments_df, list(self.spec.key), [desc("amended_in")]
        )
        return self._without_keys(base_df, amendments_df).union(
            latest_df.filter("withdrawn is not true").select(*base_df.columns)
        )

    def _resolved(self, folders: list[str]) -> DataFrame:
        amendment_folders = [
            folder for folder in folders if folder.startswith(_AMENDMENT_PREFIX)
        ]
        base_df = self._scan(
            sorted(set(folders) - set(amendment_folders)), self.spec.schema
        )
        if not amendment_folders:
            return base_df
        resolve = self.spec.resolve or self._last_amendment_wins
        return conform_to_schema(
            resolve(
                base_df,
                self._scan(amendment_folders, self.spec.schema | _AMENDMENT_COLUMNS),
            ),
            self.spec.schema,
        )

    def _scan(self, folders: list[str], schema: Schema) -> DataFrame:
        paths = [f"{self._data.path}/{folder}" for folder in folders]
        if not paths:
            return create_empty_df(self.spark, schema)
        if self.spec.bucketed and len(paths) == 1:
            return read_bucketed(
                self.spark, paths[0], schema, self.spec.key, self.snapshot().buckets
            )
        return (
            self.spark.read.schema(to_ddl(schema))
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _part_column(self, snapshot: Snapshot) -> Column:
        spec = self.spec
        if spec.by_day:
            partition_expr = (
                col(spec.by_day)
                if spec.schema[spec.by_day] == "date"
                else local_day(spec.by_day)
            )
        else:
            partition_expr = (
                pmod(xxhash64(*spec.key), lit(snapshot.buckets))
                if spec.by_key
                else lit("")
            )
        return partition_expr.cast("string").alias("part")

    def _write(
        self,
        snapshot: Snapshot,
        df: DataFrame,
        replaced_folders: list[str],
        marks: Watermarks | None,
        unless_empty: bool = False,
    ) -> int:
        staged_folders, row_count = self._stage(snapshot, df)
        if row_count or not unless_empty:
            retained_folders = sorted(set(snapshot.folders) - set(replaced_folders))
            self._commit(snapshot, retained_folders + staged_folders, marks or {})
            self._drop_own(replaced_folders, retained_folders + staged_folders)
        return row_count

    def _drop_own(self, replaced_folders: list[str], active_folders: list[str]) -> None:
        """Delete unreferenced folders written by this run, including staging folders from aborted writes."""
        for name in self._own_writes.keys() - {
            folder.partition("/")[0] for folder in active_folders
        }:
            self._own_writes.pop(name).discard()
        for name, _, partition in (
            folder.partition("/") for folder in replaced_folders
        ):
            if name in self._own_writes:
                (self._own_writes[name] / partition).discard()

    def _stage(
        self, snapshot: Snapshot, df: DataFrame, is_amendment: bool = False
    ) -> tuple[list[str], int]:
        """Write `df` to a staging location not yet visible to readers. Return the staged folders and the row count."""
        staging = self._data.new_child(_AMENDMENT_PREFIX if is_amendment else "")
        observation = Observation()
        partition_columns = ["part"] if self.spec.by_day or self.spec.by_key else []
        df = conform_to_schema(
            df, self.spec.schema | (_AMENDMENT_COLUMNS if is_amendment else {})
        )
        if partition_columns:
            df = rebalance_for_write(
                df.select("*", self._part_column(snapshot)), "part", self.spec.spread_by
            )
        if partition_columns or self.spec.order:
            df = df.sortWithinPartitions(*partition_columns, *self.spec.order)
        row_count = 0
        try:
            if self.spec.bucketed:
                write_bucketed(df, staging.path, self.spec.key, snapshot.buckets)
                row_count = (
                    self.spark.read.schema(df.schema).parquet(staging.path).count()
                )
            else:
                df.observe(observation, count("*").alias("rows")).write.partitionBy(
                    *partition_columns
                ).parquet(staging.path)
                row_count = observation.get["rows"]
        finally:
            if not row_count:
                staging.discard()
        if not row_count:
            return [], 0
        self._own_writes[staging.name] = staging
        folders = (
            [f"{staging.name}/{partition}" for partition in staging.names()]
            if partition_columns
            else [staging.name]
        )
        return folders, row_count

    def _commit(
        self, snapshot: Snapshot, folders: list[str], marks: Watermarks
    ) -> None:
        new_snapshot = Snapshot(
            snapshot.version + 1, snapshot.buckets, folders, snapshot.marks | marks
        )
        self._versions.add(new_snapshot.version, asdict(new_snapshot))


def _get_partition_value(folder: str) -> str:
    return folder.partition("/part=")[2]


def _filter_by_partitions(folders: list[str], partitions: set[str]) -> list[str]:
    return [folder for folder in folders if _get_partition_value(folder) in partitions]


def _filter_since_day(folders: list[str], day: date | None) -> list[str]:
    return [
        folder
        for folder in folders
        if day is None or _get_partition_value(folder) >= day.isoformat()
    ]


class Warehouse:
    """The storage root for the jobs' tables, models, day files and checkpoints.

    New tables partitioned by key get `buckets` partitions, one per core by default. A table is compacted once it
    accumulates `fold_every` amendments.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        self.spark = spark
        self.buckets = buckets or spark.sparkContext.defaultParallelism
        self.fold_every = fold_every
        self.root = Location(spark, str(path))
        self.day_files = f"{self.root.path}/day_files"
        self._tables: dict[str, Table] = {}

    def table(self, spec: TableSpec) -> Table:
        if spec.name not in self._tables:
            self._tables[spec.name] = Table(
                self.root / f"tables/{spec.name}", spec, self.buckets, self.fold_every
            )
        return self._tables[spec.name]

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def save_model(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Save a new model version using `write_fn` and return its path. Older versions are retained."""
        folder = (self.root / f"models/{name}/data").new_child()
        write_fn(folder.path)
        versions = VersionLog(self.root / f"models/{name}/versions")
        versions.add(versions.newest() + 1, {"folder": folder.name})
        return folder.path

    def model_path(self, name: str, version: int | None = None) -> str:
        """Return the path of a model version, defaulting to the latest."""
        versions = VersionLog(self.root / f"models/{name}/versions")
        version = version or versions.newest()
        if not 0 < version <= versions.newest():
            raise FileNotFoundError(
                f"{self.root.path} holds no such version of the model {name}"
            )
        return f"{self.root.path}/models/{name}/data/{versions.read(version)['folder']}"

    def exclusive(
        self, job_name: str, lease: timedelta = LEASE_DURATION
    ) -> AbstractContextManager[None]:
        """Lock the job, failing if another run is active. After a crashed run, wait for its short lease to expire."""
        return leased(self.root / f"locks/{job_name}", lease)

    def leftovers(self) -> list[str]:
        """List orphaned table folders and superseded day files. They are safe to delete while no job is running."""
        orphaned_paths = list_superseded_versions(self.spark, self.day_files)
        for name in (self.root / "tables").names():
            data_dir, versions = self.root / f"tables/{name}/data", VersionLog(
                self.root / f"tables/{name}/versions"
            )
            active_folders = (
                set(versions.read(versions.newest())["folders"])
                if versions.newest()
                else set()
            )
            for write_dir in data_dir.names():
                partitions = [
                    f"{write_dir}/{entry}"
                    for entry in (data_dir / write_dir).names()
                    if entry.startswith("part=")
                ]
                orphaned_paths += [
                    f"{data_dir.path}/{folder}"
                    for folder in partitions or [write_dir]
                    if folder not in active_folders
                ]
        return orphaned_paths
