"""Streaming sources for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from placeflow.operators.reuse import new_scratch_path
from placeflow.schemas import INPUT_SCHEMAS, to_ddl
from placeflow.sources.files import Location
from placeflow.sources.inputs import input_path, read_input

MIN_FILE_BYTES = 512 << 10
# Sort columns that reproduce each input table's arrival order.
ARRIVAL_ORDER_COLUMNS = {
    "search_pages": ["request_id"],
    "day_file_lines": ["file_name", "line_no"],
    "place_raw": ["loaded_at", "record_id"],
    "waiting_readings": ["loaded_at", "reading_id"],
    "job_runs": ["run_id"],
    "task_runs": ["task_run_id"],
}


def read_landing_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a landing folder using the schema of the input table `table_name`."""
    if Location(spark, path).is_file():
        # The file source requires a directory or a glob, so convert a single file's path to a glob matching only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(to_ddl(INPUT_SCHEMAS[table_name]))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay(
    spark: SparkSession, data_dir: str, table_name: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored input table as a stream of micro-batches.

    Tables with at least `num_batches` files are streamed in place. Others are first range-partitioned by arrival order.
    """
    df = read_input(spark, data_dir, table_name)
    source = Location(spark, input_path(data_dir, table_name))
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        num_files = num_batches * min(
            spark.sparkContext.defaultParallelism,
            1 + source.size() // (num_batches * MIN_FILE_BYTES),
        )
        source = Location(spark, new_scratch_path(spark, table_name))
        # The row ID breaks ties so that a large group of duplicates can span several files.
        df.repartitionByRange(
            num_files, *ARRIVAL_ORDER_COLUMNS[table_name], monotonically_increasing_id()
        ).write.parquet(source.path)
        for position, file_name in enumerate(source.names(), 1):
            # The file source processes files by modification time, oldest first.
            (source / file_name).set_modified(1000 * position)
    return read_landing_stream(
        spark, source.path, table_name, math.ceil(num_files / num_batches)
    )
