"""Compute visitor counts, queue lengths and recommendation scores from place features.

Both plans scan the features twice, first for the min/max visit levels, so pass a stored or cached DataFrame.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    expr,
    lit,
    posexplode_outer,
    transform,
)

from placeflow.functions.clock import timestamp_lit, to_local
from placeflow.functions.scores import (
    STRATEGIES,
    hour_ratio,
    queue_length,
    recommendation_score,
    visitors,
)
from placeflow.functions.values import typed_lit, deterministic_normal
from placeflow.schemas import HOUR_COLUMNS, SCORE_COLUMNS

_BASE_FEATURE_EXPRS = [
    "id",
    "double(base_population) as base_population",
    "double(quality_score) as quality_score",
]


def select_scoring_features(
    features: DataFrame, run_time: datetime, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Select the columns needed for scoring at `run_time`, plus those in `keep`."""
    return features.selectExpr(*_BASE_FEATURE_EXPRS, _hour_column(run_time), *keep)


def compute_scores(
    features: DataFrame,
    run_time: datetime,
    seed: int | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Score every row for the local hour of `run_time`, passing through the columns in `keep`.

    With a seed, the queue length is sampled around its expected value, deterministically by seed, id and run time.
    """
    hour_column = _hour_column(run_time)
    min_levels, max_levels = _level_ranges(features, [hour_column])
    run_ts = timestamp_lit(run_time)
    noise = (
        None
        if seed is None
        else deterministic_normal(lit(seed).cast("bigint"), col("id"), run_ts)
    )
    df = select_scoring_features(features, run_time, keep)
    df = df.withColumn(
        "hour_ratio", hour_ratio(col(hour_column), min_levels[0], max_levels[0])
    )
    return _with_score_columns(df, noise).select(
        "id",
        "hour_ratio",
        "current_visitors",
        "waiting",
        *SCORE_COLUMNS,
        run_ts.alias("calculation_timestamp"),
        *keep,
    )


def hourly_scores(features: DataFrame) -> DataFrame:
    """Compute expected scores for all 24 hours. The best hour is found before exploding to avoid a shuffle."""
    min_levels, max_levels = _level_ranges(features, HOUR_COLUMNS)

    def balanced_score(ratio: Column) -> Column:
        visitor_count = visitors(col("base_population"), ratio)
        return recommendation_score(
            STRATEGIES["balanced"],
            col("quality_score"),
            visitor_count,
            queue_length(visitor_count, ratio),
        )

    ratios = transform(
        array(*HOUR_COLUMNS),
        lambda level, hour: hour_ratio(level, min_levels[hour], max_levels[hour]),
    )
    profiles = features.withColumn("ratios", ratios).selectExpr(
        *_BASE_FEATURE_EXPRS, "ratios"
    )
    profiles = profiles.withColumn("day", transform("ratios", balanced_score))
    profiles = profiles.withColumn(
        "best_hour", array_position("day", array_max("day")) - 1
    )
    # Plain posexplode would add a non-empty array filter, which evaluates the ratios a second time.
    hourly = _with_score_columns(
        profiles.select(
            "*", posexplode_outer("ratios").alias("local_hour", "hour_ratio")
        )
    )
    return hourly.selectExpr(
        "id",
        "local_hour",
        "current_visitors",
        "waiting",
        *SCORE_COLUMNS,
        "local_hour <=> best_hour as is_best",
    )


def _hour_column(run_time: datetime) -> str:
    return HOUR_COLUMNS[to_local(run_time).hour]


def _level_ranges(features: DataFrame, columns: list[str]) -> tuple[Column, Column]:
    """Return the min and max visit level of each column across all places, as two array literals."""
    agg_exprs = (
        expr(f"array({', '.join(f'{agg_func}({name})' for name in columns)})")
        for agg_func in ("min", "max")
    )
    min_levels, max_levels = features.agg(*agg_exprs).first()
    return typed_lit(min_levels, "array<int>"), typed_lit(max_levels, "array<int>")


def _with_score_columns(df: DataFrame, noise: Column | None = None) -> DataFrame:
    ratio = col("hour_ratio")
    visitor_count = col("current_visitors")
    df = df.withColumn("current_visitors", visitors(col("base_population"), ratio))
    return df.withColumn(
        "waiting", queue_length(visitor_count, ratio, noise)
    ).withColumns(
        {
            f"rec_{strategy}": recommendation_score(
                weights, col("quality_score"), visitor_count, col("waiting")
            )
            for strategy, weights in STRATEGIES.items()
        }
    )
