"""Deduplication and top-N selection per key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_n_per_key(
    df: DataFrame,
    keys: list[str],
    order_by: list[Column | str],
    n: int,
    rank_column: str | None = None,
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in `rank_column` if given.

    Spark also applies the limit map-side, so each task shuffles at most `n` rows per key, however many rows the key
    has.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("_position", row_number).filter(col("_position") <= n)
    return (
        top_rows.withColumnRenamed("_position", rank_column)
        if rank_column
        else top_rows.drop("_position")
    )


def first_per_key(
    df: DataFrame, keys: list[str], order_by: list[Column | str]
) -> DataFrame:
    """Deduplicate to one row per key. Nondeterministic unless `order_by` breaks all ties between distinct rows."""
    return top_n_per_key(df, keys, order_by, 1)
