"""CSV day files: each crawl day is a `day=yyyyMMdd` partition of UTF-8 files, each with a header line.

`write_days` stores each day in a versioned `edition=N` subdirectory of its partition. Rewriting a day adds a version
that atomically supersedes the previous one without deleting it.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    date_format,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    right,
    to_date,
    xxhash64,
)

from placeflow.functions.values import floor_div
from placeflow.operators.skew import rebalance_for_write, slice_count
from placeflow.schemas import PLACE_SCHEMA, to_ddl
from placeflow.sources.files import Location

# Bounds on the chunk size, in lines, when splitting a large file.
MIN_PIECE, MAX_PIECE = 1_000, 1_000_000

# Quotes inside a field are escaped by doubling; backslashes and whitespace are preserved.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    # Defaults to NUL if unset, which would drop NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class WriteResult(NamedTuple):
    rows: int
    folders: list[str]


def day_path(root: str, day: date) -> str:
    return f"{root}/day={day.isoformat().replace('-', '')}"


def resolve_day_folder(spark: SparkSession, root: str, day: date) -> str:
    """Return the path of the day's latest version, or the partition directory itself if it has no versions."""
    return max(
        _list_versions(Location(spark, day_path(root, day))),
        default=day_path(root, day),
    )


def list_superseded_versions(spark: SparkSession, root: str) -> list[str]:
    root_dir = Location(spark, root)
    return [
        version_path
        for partition in root_dir.names()
        for version_path in _list_versions(root_dir / partition)[:-1]
    ]


def _list_versions(day: Location) -> list[str]:
    return [f"{day.path}/{name}" for name in day.names() if name.startswith("edition=")]


def write_days(places: DataFrame, root: str) -> WriteResult:
    """Write places partitioned by `update_time`. Days in the input are fully replaced; other days are unchanged."""
    root_dir = Location(places.sparkSession, root)
    observation = Observation()
    written_paths = []
    rebalanced_df = rebalance_for_write(
        places.select(
            *PLACE_SCHEMA, date_format("update_time", "yyyyMMdd").alias("day")
        ),
        "day",
        "id",
    )
    writer = rebalanced_df.observe(observation, count("*").alias("rows")).write.options(
        **CSV_OPTIONS, emptyValue=""
    )
    staging_dir = root_dir.new_child("_")
    try:
        writer.partitionBy("day").csv(staging_dir.path)
        for partition in staging_dir.names():
            latest_version = max(
                (
                    int(version_path.rpartition("=")[2])
                    for version_path in _list_versions(root_dir / partition)
                ),
                default=0,
            )
            version_dir = root_dir / f"{partition}/edition={latest_version + 1:06}"
            (staging_dir / partition).publish_as(version_dir)
            written_paths.append(version_dir.path)
    finally:
        staging_dir.discard()
    return WriteResult(observation.get["rows"], written_paths)


def read_places(
    spark: SparkSession, folders: list[str], line_breaks: bool = False
) -> DataFrame:
    """Read places from all files under `folders`, matching columns by position. A malformed line fails the read.

    With `line_breaks`, quoted fields may span lines, but files can no longer be split across tasks.
    """
    reader = spark.read.schema(to_ddl(PLACE_SCHEMA | {"update_time": "string"}))
    raw_df = reader.options(
        **CSV_OPTIONS, mode="FAILFAST", multiLine=line_breaks, recursiveFileLookup=True
    ).csv(folders)
    return raw_df.withColumn(
        "update_time", to_date(replace("update_time", lit("-")), "yyyyMMdd")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every `line` under a path with its source `file`, split `offset` and `position` in read order."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("offset"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line"),
    )


def write_lines_as_day_files(lines: DataFrame, root: str) -> None:
    """Write numbered lines as day files under a new directory, splitting large files into chunks."""
    chunk_size = min(max(lines.count() // slice_count(lines), MIN_PIECE), MAX_PIECE)
    sanitized_name = regexp_replace(right("file_name", lit(80)), r"[^\w.-]", "_")
    chunk_name = concat_ws(
        "-",
        sanitized_name,
        F.hex(xxhash64("file_name")),
        floor_div(col("line_no"), chunk_size),
    )
    chunked_df = lines.select(
        date_format("file_date", "yyyyMMdd").alias("day"),
        chunk_name.alias("file"),
        "line_no",
        "line",
    )
    headers_df = chunked_df.select(
        "day", "file", lit(None), lit(",".join(PLACE_SCHEMA))
    ).distinct()
    output_df = (
        chunked_df.filter("line_no != 1").union(headers_df).repartition("day", "file")
    )
    output_df.sortWithinPartitions("day", "file", "line_no").drop(
        "line_no"
    ).write.partitionBy("day", "file").text(root)
