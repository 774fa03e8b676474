"""Hand-computed examples that pin down the semantics shared by the queries and their SQL equivalents."""

import hashlib
import math
from datetime import date
from decimal import Decimal

import pytest

from placeflow.plans import published, search, waiting
from placeflow.plans.features import day_parts, build_place_features
from placeflow.plans.scoring import compute_scores
from placeflow.queries.setting import RUN_TIME
from tests.support import MONDAY, at, frame, values


def _make_readings_df(spark, *lengths: int | None):
    """Return one place's readings with the given queue lengths, every 40 minutes from 23:00 local time."""
    times = (at("2025-01-06 14:00", minutes=40 * step) for step in range(len(lengths)))
    rows = [
        {"id": 7, "reading_id": 1, "calculation_timestamp": time, "waiting": n}
        for time, n in zip(times, lengths)
    ]
    return frame(spark, "waiting_readings", rows)


def test_search_seeds_are_numbered_by_district_word_and_page(spark):
    districts = frame(
        spark,
        "districts",
        [{"district_id": 9, "district": "b"}, {"district_id": 2, "district": "a"}],
    )
    words = frame(
        spark,
        "search_words",
        [{"word_no": 5, "word": "y"}, {"word_no": 1, "word": "x"}],
    )
    calls = values(
        search.search_seeds(districts, words, pages=2), "call_no", "query", "page"
    )
    assert calls[:3] + calls[-1:] == [
        (1, "a x", 1),
        (2, "a x", 2),
        (3, "a y", 1),
        (8, "b y", 2),
    ]


@pytest.mark.parametrize(
    "trailing",
    ["", " \n", ',"meta":{"is_end":true}', ',"whole":true}', ",{}", "]", "}", " x"],
)
def test_json_body_with_trailing_text_yields_no_hits(spark, trailing):
    # The response bodies are intentionally malformed.
    body = '{"documents":[{"id":"1","category_group_code":"FD6"}]}' + trailing
    page = {
        "request_id": 1,
        "crawl_date": MONDAY,
        "query": "q",
        "page": 1,
        "body": body,
    }
    assert search.search_hits(frame(spark, "search_pages", [page])).count() == (
        not trailing.strip()
    )


def test_features_and_scores_at_half_occupancy(spark):
    place = {
        "record_id": 1,
        "update_time": MONDAY,
        "rating": 4,
        "review_count": 99,
        "blog_count": 9,
    }
    raw = frame(
        spark,
        "place_raw",
        [place | {"id": n, "hourly_visit": str([40.9 * n] * 24)} for n in (0, 1, 2)],
    )
    assert values(day_parts(raw), "id", "breakfast", "late_night", "over_night")[1] == (
        1,
        200,
        200,
        160,
    )
    features = build_place_features(raw)
    assert round(math.log(100) + 0.7 * math.log(10), 4) == 6.217
    feature_values = values(features, "base_population", "quality_score", "time12")
    assert feature_values[1] == (Decimal("6.217"), Decimal("24.8679"), 40)

    visitors = 6.217 * 2.5 * 40 / 81
    balanced_score = (
        0.4 * 24.8679 / 34.8679 + 0.35 * visitors / (visitors + 20) - 0.25 * 3 / 13
    )
    scores = values(
        compute_scores(features, RUN_TIME),
        "id",
        "current_visitors",
        "waiting",
        "rec_balanced",
    )
    assert scores[1] == pytest.approx((1, visitors, 3, balanced_score))


def test_value_to_null_emits_no_event_but_any_reading_after_null_does(spark):
    readings = _make_readings_df(spark, 2, 2, None, 2, 5)
    events = values(
        waiting.waiting_events(readings), "measured_at", "waiting_count", "event_id"
    )
    assert [(f"{time:%H:%M}", length) for time, length, _ in events] == [
        ("14:00", 2),
        ("16:00", 2),
        ("16:40", 5),
    ]
    assert events[0][2] == hashlib.md5(b"7-2025-01-06 14:00:00.000000").hexdigest()


def test_time_weighted_waiting_splits_at_local_midnight_but_episodes_do_not(spark):
    readings = _make_readings_df(spark, 3, 6, 2)
    micros_per_minute = 60_000_000
    days = values(
        waiting.compute_time_weighted_waiting(readings),
        "local_day",
        "covered_micros",
        "avg_waiting",
    )
    assert days == [
        (MONDAY, 60 * micros_per_minute, 4.0),
        (date(2025, 1, 7), 80 * micros_per_minute, 3.0),
    ]
    episodes = values(
        waiting.queue_episodes(readings), "readings", "peak_waiting", "peak_at"
    )
    assert episodes == [(3, 6, at("2025-01-06 14:40"))]


def test_search_stats_include_subtotals_and_group_unmatched_places_under_null(spark):
    places = frame(
        spark,
        "app_places",
        [{"restaurant_id": n, "region": "North", "city": f"c{n}"} for n in (0, 1)],
    )
    searches = spark.range(120).selectExpr(
        "id as search_id", "id % 3 as restaurant_id", "id % 10 as user_id"
    )
    stats = published.compute_search_stats(searches.union(searches), places).filter(
        "depth < 2"
    )
    assert values(stats, "depth", "region", "searches", "users", "places") == [
        (0, None, 120, 10, 3),
        (1, None, 40, 10, 1),
        (1, "North", 80, 10, 2),
    ]
