"""Fixed run times and scratch warehouse helpers shared by the queries."""

from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from placeflow.functions.clock import timestamp_lit
from placeflow.operators.reuse import new_scratch_path
from placeflow.sources.warehouse import TableSpec, Warehouse

RUN_TIME = datetime(2025, 2, 17, 3, tzinfo=UTC)
SEED = 0
# History job run times before RUN_TIME, the first health check to replay, and the start of the forecast's test week.
EARLIER_RUN_TIMES = (
    datetime(2025, 1, 19, 19, tzinfo=UTC),
    datetime(2025, 2, 2, 19, tzinfo=UTC),
)
FIRST_CHECK_TIME = datetime(2025, 1, 6, tzinfo=UTC)
TEST_WEEK_START = datetime(2025, 2, 9, 15, tzinfo=UTC)


def runs() -> Iterator[tuple[int, Column]]:
    """Return each history run's number with a predicate selecting the rows loaded before that run."""
    return enumerate(
        [
            *(
                col("loaded_at") < timestamp_lit(run_time)
                for run_time in EARLIER_RUN_TIMES
            ),
            lit(True),
        ],
        1,
    )


def new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def write_and_read_table(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Write the DataFrame to a table in a new scratch warehouse and read it back."""
    table = new_warehouse(df.sparkSession).table(spec)
    table.replace(df)
    return table.read()
