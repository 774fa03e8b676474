"""End-to-end query tests on a dataset of three places and one job, with hand-computed expected rows."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest

from placeflow.queries.catalog import discover_queries
from tests.support import at, values, write_tables

JAN_6 = date(2025, 1, 6)
JAN_13 = date(2025, 1, 13)
JAN_20 = date(2025, 1, 20)
FEB_3 = date(2025, 2, 3)
# Load timestamps that first become visible in the first, second and third history runs, respectively.
FIRST = at("2025-01-14")
SECOND = at("2025-01-21")
THIRD = at("2025-02-04")


def _make_rows(columns: str, *rows: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row)) for row in rows]


def _md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


TABLES = {
    "place_raw": _make_rows(
        "record_id id update_time place_name rating loaded_at",
        (1, 1, JAN_6, "Soup", 4, FIRST),
        (2, 1, JAN_6, "Crawled again", 1, FIRST),
        (3, 2, JAN_6, "Grill", 3, FIRST),
        (4, 1, JAN_20, "Soup", 4.5, SECOND),
        (5, 2, JAN_20, "Grill", 3, SECOND),
        (6, 1, JAN_13, "Broth", None, THIRD),
        (7, 3, FEB_3, None, 0, THIRD),
        address_name="North  Hill",
        category_name="food > soup ",
    ),
    "waiting_readings": _make_rows(
        "reading_id id calculation_timestamp waiting rec_quality loaded_at",
        (1, 1, at("2025-01-05 14:00"), 2, 0.5, FIRST),
        (2, 1, at("2025-01-12 15:00"), 4, 0.5, FIRST),
        (3, 1, at("2025-01-12 15:00"), 6, 0.5, SECOND),
        (4, 1, at("2025-01-12 16:00"), 6, 0.5, SECOND),
        (5, 1, at("2025-01-12 17:00"), 1, 0.25, SECOND),
        (6, 3, at("2025-02-03 01:00"), 9, 10, THIRD),
    ),
    "app_places": _make_rows(
        "restaurant_id name waiting rating rec_quality",
        (1, "Soup", 7, 4, 0.25),
        (2, "Grill", 0, 3, None),
        region="North",
        city="",
        category="soup",
        address="North  Hill",
    ),
    "job_runs": _make_rows(
        "run_id state logical_date start_date end_date",
        (
            1,
            "failed",
            at("2025-01-07 00:00"),
            at("2025-01-07 00:00"),
            at("2025-01-07 00:45"),
        ),
        (2, "queued", None, at("2025-01-07 01:00"), None),
        (3, "failed", None, at("2025-01-07 02:00"), at("2025-01-07 02:01")),
        (4, "success", None, at("2025-01-07 03:00:00.9"), at("2025-01-07 03:01")),
        (5, "failed", None, at("2025-01-07 04:00"), at("2025-01-07 04:01")),
        dag_id="load",
    ),
}
EXPECTED = {
    "map_search": _make_rows(
        "id name region city category waiting rec_quality cluster",
        (1, "Soup", "North", "", "soup", 1, Decimal("0.25"), None),
        (3, None, "North", "", "soup", 9, None, None),
    ),
    "publish_diff": _make_rows(
        "restaurant_id action changed_columns",
        (1, "update", ["rating", "waiting"]),
        (2, "stale", []),
        (3, "insert", []),
    ),
    "rating_history": _make_rows(
        "restaurant_id changed_at prev_rating new_rating rating_diff rating_history_id",
        (1, JAN_6, None, 4, None, _md5("1-4.0-2025-01-06")),
        (1, JAN_13, 4, None, None, _md5("1-_dbt_utils_surrogate_key_null_-2025-01-13")),
        (1, JAN_20, None, 4.5, None, _md5("1-4.5-2025-01-20")),
        (2, JAN_6, None, 3, None, _md5("2-3.0-2025-01-06")),
        (2, JAN_20, 3, 3, 0, _md5("2-3.0-2025-01-20")),
        (3, FEB_3, None, 0, None, _md5("3-0.0-2025-02-03")),
    ),
    "name_history": _make_rows(
        "restaurant_id changed_at prev_name new_name name_history_id",
        (1, JAN_6, None, "Soup", _md5("1-Soup-2025-01-06")),
        (1, JAN_13, "Soup", "Broth", _md5("1-Broth-2025-01-13")),
        (1, JAN_20, "Broth", "Soup", _md5("1-Soup-2025-01-20")),
        (2, JAN_6, None, "Grill", _md5("2-Grill-2025-01-06")),
        (2, JAN_20, "Grill", "Grill", _md5("2-Grill-2025-01-20")),
        (3, FEB_3, None, None, _md5("3-_dbt_utils_surrogate_key_null_-2025-02-03")),
    ),
    # The 13 January crawl arrives behind the watermark, and runs do not look up previous values from earlier runs.
    "rating_history_incremental": _make_rows(
        "restaurant_id changed_at new_rating",
        *[
            (1, JAN_6, 4),
            (1, JAN_20, 4.5),
            (2, JAN_6, 3),
            (2, JAN_20, 3),
            (3, FEB_3, 0),
        ],
        prev_rating=None,
        rating_diff=None,
    ),
    "name_history_incremental": _make_rows(
        "restaurant_id changed_at new_name",
        *[
            (1, JAN_6, "Soup"),
            (1, JAN_20, "Soup"),
            (2, JAN_6, "Grill"),
            (2, JAN_20, "Grill"),
            (3, FEB_3, None),
        ],
        prev_name=None,
    ),
    # The correction to 6 does not update the stored 4, but it suppresses the change event for the next reading of 6.
    "waiting_events_incremental": _make_rows(
        "restaurant_id measured_at waiting_count",
        (1, at("2025-01-05 14:00"), 2),
        (1, at("2025-01-12 15:00"), 4),
        (1, at("2025-01-12 17:00"), 1),
        (3, at("2025-02-03 01:00"), 9),
    ),
    "waiting_daily_incremental": _make_rows(
        "snapshot_date restaurant_id avg_waiting max_waiting waiting_event_count",
        *[
            (date(2025, 1, 5), 1, 2.0, 2, 1),
            (JAN_13, 1, 2.5, 4, 2),
            (FEB_3, 3, 9.0, 9, 1),
        ],
    ),
    "place_versions": _make_rows(
        "id version_no place_name valid_from valid_to crawls",
        (1, 1, "Soup", JAN_6, JAN_13, 1),
        (1, 2, "Broth", JAN_13, JAN_20, 1),
        (1, 3, "Soup", JAN_20, None, 1),
        (2, 1, "Grill", JAN_6, None, 2),
        (3, 1, None, FEB_3, None, 1),
    ),
    "crawl_churn": _make_rows(
        "update_time places new_places returned_places gone_places renamed rerated",
        *[
            (JAN_6, 2, 2, 0, 0, 0, 0),
            (JAN_13, 1, 0, 0, 1, 1, 1),
            (JAN_20, 2, 0, 1, 0, 1, 1),
            (FEB_3, 1, 1, 0, 2, 0, 0),
        ],
    ),
    "readings_as_of_crawl": _make_rows(
        "id calculation_timestamp waiting crawl_date place_name",
        (1, at("2025-01-05 14:00"), 2, None, None),
        (1, at("2025-01-12 15:00"), 6, JAN_13, "Broth"),
        (1, at("2025-01-12 16:00"), 6, JAN_13, "Broth"),
        (1, at("2025-01-12 17:00"), 1, JAN_13, "Broth"),
        (3, at("2025-02-03 01:00"), 9, FEB_3, None),
    ),
    "job_outages": _make_rows(
        "first_run_id failed_runs recovered_at outage_seconds",
        (1, 2, at("2025-01-07 03:00:00.9"), 10_800),
        (5, 1, None, None),
    ),
}


@pytest.fixture(scope="module")
def town(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("town"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, town, name):
    expected = EXPECTED[name]
    assert values(discover_queries()[name](spark, town), *expected[0]) == [
        tuple(row.values()) for row in expected
    ]


def test_run_alerts_as_long_running_from_30_minutes_then_as_failed_for_rest_of_hour(
    spark, town
):
    checks = discover_queries()["health_replay"](spark, town)
    assert checks.count() == 42 * 144 + 19
    assert values(
        checks.filter("would_alert"), "checked_at", "failed_jobs", "long_running"
    ) == [
        (at("2025-01-07 00:30"), 0, 1),
        (at("2025-01-07 00:40"), 0, 1),
        (at("2025-01-07 00:50"), 1, 0),
        (at("2025-01-07 01:00"), 1, 0),
    ]
