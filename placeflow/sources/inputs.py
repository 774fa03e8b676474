"""Readers for the input tables, each stored as a Parquet file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from placeflow.schemas import INPUT_SCHEMAS, to_ddl


def input_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(
        input_path(data_dir, name)
    )


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, data_dir, name) for name in names]
