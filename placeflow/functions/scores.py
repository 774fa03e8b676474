"""Formulas for popularity, queue length and recommendation scores."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, log1p, try_divide, when


class Weights(NamedTuple):
    """Coefficients for the three components of a recommendation score."""

    quality: float
    visitors: float
    waiting: float


# Weights per strategy. Quality and visitors increase the score; queue length is a penalty.
STRATEGIES = {
    "quality": Weights(0.6, 0.2, 0.2),
    "balanced": Weights(0.4, 0.35, 0.25),
    "convenience": Weights(0.3, 0.2, 0.5),
}
# Half-saturation constants: the values at which each component reaches half of its maximum effect.
HALF_EFFECT = Weights(10.0, 20.0, 10.0)
# Weight of blog posts relative to reviews.
BLOG_WEIGHT = 0.7
# Visitors per unit of popularity at peak occupancy.
PEAK_VISITORS = 2.5
# Baseline fraction of visitors who queue, and the additional fraction at peak occupancy.
QUEUE_BASE, QUEUE_RUSH = 0.2, 0.8
# Standard deviation of queue length, relative to its expected value.
QUEUE_SPREAD = 0.5


def popularity_score(review_count: Column, blog_count: Column) -> Column:
    """Return a weighted sum of the log-scaled counts, or null if either count is null or negative."""
    return when(
        (review_count >= 0) & (blog_count >= 0),
        log1p(review_count) + BLOG_WEIGHT * log1p(blog_count),
    )


def hour_ratio(level: Column, min_level: Column, max_level: Column) -> Column:
    """Min-max scale a visit level using the range across all places in that hour."""
    return (level.cast("int") - min_level) / greatest(max_level - min_level, lit(1))


def visitors(popularity: Column, ratio: Column) -> Column:
    return popularity * PEAK_VISITORS * ratio


def queue_length(
    num_visitors: Column, ratio: Column, z_score: Column | None = None
) -> Column:
    """Return the expected number of queueing visitors, optionally shifted by `z_score` standard deviations."""
    length = num_visitors * (QUEUE_BASE + ratio * ratio * QUEUE_RUSH)
    if z_score is not None:
        length = length + length * QUEUE_SPREAD * z_score
    return when(num_visitors < 1, 0).when(
        num_visitors >= 1, least(greatest(length, lit(0.0)), num_visitors).cast("int")
    )


def recommendation_score(
    weights: Weights, quality: Column, num_visitors: Column, num_waiting: Column
) -> Column:
    """Return the score for one strategy's weights, or null if an operand is null or a divisor is zero."""
    return (
        try_divide(weights.quality * quality, quality + HALF_EFFECT.quality)
        + try_divide(
            weights.visitors * num_visitors, num_visitors + HALF_EFFECT.visitors
        )
        - try_divide(weights.waiting * num_waiting, num_waiting + HALF_EFFECT.waiting)
    )
