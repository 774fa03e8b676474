"""Predict a place's queue length at a given time.

The prediction is the baseline for that hour of the week, multiplied by a factor for the place and hour of the day.
Factors based on few readings are shrunk toward the place's overall factor, which is in turn shrunk toward 1.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    sequence,
    transform,
    weekday,
)

from placeflow.functions.clock import local_day, local_hour
from placeflow.functions.values import typed_lit
from placeflow.operators.reuse import cached, collect_bounded
from placeflow.operators.skew import salted_join
from placeflow.schemas import TIMESTAMP_COLUMN
from placeflow.sources.files import Location

HOURS_PER_WEEK = 7 * 24
# Strength of each factor's prior, as a pseudo-count of queueing visitors.
PLACE_PRIOR = 5.0
HOUR_PRIOR = 1.5
# Smoothing weight of the two adjacent hours, relative to the hour itself.
NEIGHBOUR_WEIGHT = 0.35


@dataclass(frozen=True)
class QueueForecast:
    """Holds the baseline queue per hour of the week (`usual`), 24 hourly `factors` per place, and the global `mean`."""

    usual: list[float]
    mean: float
    factors: DataFrame

    @staticmethod
    def train(readings: DataFrame, folder: str) -> None:
        """Train on finalized readings with a non-null queue length, and save the model to a new folder."""
        hourly_stats = readings.groupBy("id", _hour_of_week().alias("week_hour"))
        with cached(
            hourly_stats.agg(
                count("*").alias("readings"), F.sum("waiting").alias("total")
            )
        ) as hourly_stats:
            weekly_profile = hourly_stats.groupBy("week_hour").agg(
                # Average the per-place means, so that a place with many readings does not dominate the baseline.
                expr("greatest(avg(total / readings), 0) as usual"),
                F.sum("total").alias("total"),
                F.sum("readings").alias("readings"),
            )
            rows = collect_bounded(weekly_profile, HOURS_PER_WEEK, "the week")
            mean = sum(row.total for row in rows) / max(
                1, sum(row.readings for row in rows)
            )
            baseline = _impute_missing_hours(
                {row.week_hour: row.usual for row in rows}, max(mean, 0.0)
            )
            _compute_hourly_factors(hourly_stats, baseline).write.parquet(
                f"{folder}/factors"
            )
        Location(readings.sparkSession, f"{folder}/week.json").create_record(
            {"usual": baseline, "mean": mean}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        factors = spark.read.schema("id bigint, factors array<double>").parquet(
            f"{folder}/factors"
        )
        return cls(
            **Location(spark, f"{folder}/week.json").read_record(), factors=factors
        )

    def predict(self, df: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Add `predicted` to rows with an `id` and a timestamp. Unseen places fall back to the baseline."""
        joined = salted_join(
            df, self.factors, ["id"], "left", salt_by=TIMESTAMP_COLUMN, like=like
        )
        factor = coalesce(col("factors")[local_hour(TIMESTAMP_COLUMN)], lit(1.0))
        predicted = typed_lit(self.usual, "array<double>")[_hour_of_week()] * factor
        return joined.select(
            *df.columns, F.round(greatest(predicted, lit(0.0)), 6).alias("predicted")
        )


def _hour_of_week() -> Column:
    return weekday(local_day(TIMESTAMP_COLUMN)) * 24 + local_hour(TIMESTAMP_COLUMN)


def _impute_missing_hours(baseline: dict[int, float], fallback: float) -> list[float]:
    """Fill each missing hour of the week with that hour's mean on the other days, or `fallback` if there is none."""
    by_hour = [
        [baseline[key] for key in sorted(baseline) if key % 24 == hour] or [fallback]
        for hour in range(24)
    ]
    means = [sum(values) / len(values) for values in by_hour]
    return [baseline.get(hour, means[hour % 24]) for hour in range(HOURS_PER_WEEK)]


def _compute_hourly_factors(
    hourly_stats: DataFrame, baseline: list[float]
) -> DataFrame:
    """Compute the smoothed ratio of observed (`seen`) to expected (`due`) queues per place and hour of the day."""
    expected = typed_lit(baseline, "array<double>")[col("week_hour")] * col("readings")
    df = hourly_stats.select(
        "id",
        expr("week_hour % 24 as hour"),
        col("total").alias("seen"),
        expected.alias("due"),
    )
    hourly_sums = (
        expr(
            f"array({', '.join(f'sum(if(hour = {hour}, {name}, 0D))' for hour in range(24))}) as {name}"
        )
        for name in ("seen", "due")
    )
    overall_factor = (F.sum("seen") + PLACE_PRIOR) / (F.sum("due") + PLACE_PRIOR)
    place_stats = df.groupBy("id").agg(*hourly_sums, overall_factor.alias("overall"))

    def smooth(name: str, hour: Column) -> Column:
        return col(name)[hour] + NEIGHBOUR_WEIGHT * (
            col(name)[(hour + 23) % 24] + col(name)[(hour + 1) % 24]
        )

    def compute_factor(hour: Column) -> Column:
        return (smooth("seen", hour) + HOUR_PRIOR * col("overall")) / (
            smooth("due", hour) + HOUR_PRIOR
        )

    return place_stats.select(
        "id", transform(sequence(lit(0), lit(23)), compute_factor).alias("factors")
    )
