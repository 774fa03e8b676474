"""Check that sampled and approximate results stay within their documented error bounds."""

import math
from collections import defaultdict
from datetime import timedelta
from statistics import NormalDist

import numpy as np

from placeflow.plans.scoring import compute_scores
from placeflow.queries import features, queues
from placeflow.queries.catalog import load_equivalent_sql
from placeflow.queries.setting import RUN_TIME
from tests.support import (
    get_test_data_dir,
    collect_rows,
    run_sql,
    run_equivalent_sql,
    values,
)


def _queue_length_probabilities(visitors: float, hour_ratio: float) -> np.ndarray:
    """Return the probability of each queue length from 0 to the number of visitors."""
    mean = visitors * (0.2 + 0.8 * hour_ratio**2)
    return np.diff(
        [
            0,
            *(
                NormalDist(mean, mean / 2).cdf(length)
                for length in range(1, int(visitors) + 1)
            ),
            1,
        ]
    )


def test_sampled_queue_lengths_match_distribution_and_affect_scores(spark):
    data_dir = get_test_data_dir("sf0.1")
    expected_by_id = {
        row["id"]: row for row in run_equivalent_sql(data_dir, "expected_scores")
    }
    sampled_rows = collect_rows(features.realtime_scores(spark, data_dir))
    assert {row["id"]: row["waiting"] is None for row in sampled_rows} == {
        place_id: row["waiting"] is None for place_id, row in expected_by_id.items()
    }
    non_null_pairs = [
        (row, expected_by_id[row["id"]])
        for row in sampled_rows
        if row["waiting"] is not None
    ]
    pmfs = [
        _queue_length_probabilities(
            expected["current_visitors"], expected["hour_ratio"]
        )
        for _, expected in non_null_pairs
    ]
    for power in (1, 2):
        means, second_moments = (
            np.array([p @ np.arange(len(p)) ** (power * n) for p in pmfs])
            for n in (1, 2)
        )
        total = sum(row["waiting"] ** power for row, _ in non_null_pairs)
        assert abs(total - means.sum()) < 4 * math.sqrt(
            (second_moments - means**2).sum()
        )
    for row, expected in non_null_pairs:
        assert 0 <= row["waiting"] <= expected["current_visitors"]
        if expected["rec_convenience"] is not None:
            scores_before_penalty = [
                r["rec_convenience"] + 0.5 * r["waiting"] / (r["waiting"] + 10)
                for r in (row, expected)
            ]
            assert math.isclose(*scores_before_penalty, abs_tol=1e-12)


def test_sampling_depends_on_seed_and_run_time_but_not_on_partitioning(spark):
    places_df = spark.range(300).selectExpr(
        "id", "20D as base_population", "9D as quality_score", "int(id) as time12"
    )

    def sample_queues(df, run_time=RUN_TIME, seed=1):
        return values(compute_scores(df, run_time, seed), "id", "waiting")

    assert sample_queues(places_df) == sample_queues(places_df.repartition(7))
    assert (
        sample_queues(places_df, seed=2)
        != sample_queues(places_df)
        != sample_queues(places_df, RUN_TIME + timedelta(days=1))
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, awkward):
    for data_dir in (awkward, get_test_data_dir("sf0.1")):
        groups = run_sql(
            data_dir,
            f"""SELECT region, hour(local_time) AS hour, list(readings.waiting) AS lengths
            FROM ({load_equivalent_sql("settled_readings")}) readings LEFT JOIN app_places ON id = restaurant_id
            WHERE readings.waiting IS NOT NULL GROUP BY ALL""",
        )
        lengths_by_group = {
            (group["region"], group["hour"]): np.array(group["lengths"])
            for group in groups.to_pylist()
        }
        for row in collect_rows(queues.waiting_quantiles(spark, data_dir)):
            lengths = lengths_by_group.pop((row["region"], row["local_hour"]))
            assert row["readings"] == len(lengths)
            for quantile, estimate in (
                (0.5, row["p50"]),
                (0.9, row["p90"]),
                (0.99, row["p99"]),
            ):
                assert estimate in lengths
                assert (lengths < estimate).sum() <= (quantile + 0.005) * len(
                    lengths
                ) + 1
                assert (lengths <= estimate).sum() >= (quantile - 0.005) * len(
                    lengths
                ) - 1
        assert not lengths_by_group


def test_approx_distinct_place_counts_are_within_five_percent(spark, awkward):
    for data_dir in (awkward, get_test_data_dir("sf0.1")):
        queued_places_sql = """SELECT (calculation_timestamp + INTERVAL 9 HOUR)::DATE AS day, list(DISTINCT id) AS places
            FROM waiting_readings WHERE waiting > 0 GROUP BY day"""
        places_by_day = defaultdict(
            list, zip(*run_sql(data_dir, queued_places_sql).to_pydict().values())
        )
        estimates = collect_rows(queues.queued_places_estimate(spark, data_dir))
        assert sorted(row["local_day"] for row in estimates) == sorted(places_by_day)
        for row in estimates:
            for column, window_days in (("day_places", 1), ("week_places", 7)):
                exact_count = len(
                    {
                        place_id
                        for lag in range(window_days)
                        for place_id in places_by_day[row["local_day"] - timedelta(lag)]
                    }
                )
                assert abs(row[column] - exact_count) <= max(2, 0.05 * exact_count)
