"""Read and write Parquet in Spark's native bucketed layout, which avoids a shuffle when joining on the bucket key.

Spark stores bucketing metadata in its catalog, so a directory is registered as an external table while it is written or opened.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from placeflow.schemas import Schema, to_ddl
from placeflow.sources.files import Location


def write_bucketed(
    df: DataFrame, path: str, bucket_columns: tuple[str, ...], num_buckets: int
) -> None:
    """Write the DataFrame as Parquet with one sorted file per bucket."""
    writer = (
        df.repartition(num_buckets, *bucket_columns)
        .write.bucketBy(num_buckets, *bucket_columns)
        .sortBy(*bucket_columns)
    )
    with _temp_catalog_table(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=Location(df.sparkSession, path).absolute
        )


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: Schema,
    bucket_columns: tuple[str, ...],
    num_buckets: int,
) -> DataFrame:
    bucket_clause = "CLUSTERED BY ({0}) SORTED BY ({0}) INTO {1} BUCKETS".format(
        ", ".join(bucket_columns), num_buckets
    )
    escaped_path = (
        Location(spark, path).absolute.replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temp_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({to_ddl(schema)}) USING parquet {bucket_clause} OPTIONS (path '{escaped_path}')"
        )
        return spark.table(table_name)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"placeflow_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
