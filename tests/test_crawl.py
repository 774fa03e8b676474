"""Tests for crawl pagination using recorded API responses. All responses are synthetic."""

import json
import re
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import current_timestamp

from placeflow.jobs.crawl import crawl_day
from placeflow.sources.recorded import TIMED_OUT, RecordedCalls
from placeflow.sources.web import Pace
from tests.support import MONDAY, SimulatedCrash, frame, values


def make_crawl_inputs(spark, districts):
    rows = [
        {"district_id": district_id, "district": name}
        for district_id, name in enumerate(districts)
    ]
    return frame(spark, "districts", rows), frame(
        spark, "search_words", [{"word_no": 1, "word": "soup"}]
    )


def make_recorded_client(spark, page_counts: dict[str, int]) -> RecordedCalls:
    """Build a replay client with the given number of search pages per district. Page n lists restaurant n."""
    responses = []
    for district, n_pages in page_counts.items():
        for page in range(1, n_pages + 1):
            body = {
                "documents": [{"id": str(page), "category_group_code": "FD6"}],
                "meta": {"is_end": page == n_pages},
            }
            request = {
                "kind": "search",
                "request": f"{district} soup",
                "page": page,
                "attempt": 1,
            }
            responses.append(
                request
                | {"answer_id": len(responses), "delay_ms": 5, "body": json.dumps(body)}
            )
    return RecordedCalls(
        frame(spark, "service_answers", responses), Pace(), current_timestamp()
    )


def test_later_pages_do_not_scan_completed_searches(
    spark, warehouse, monkeypatch, capsys
):
    page_counts = {"long": 4} | {f"short{i}": 1 + i % 2 for i in range(10)}
    client = make_recorded_client(spark, page_counts)
    rows_scanned = {}
    original_searches = client.searches

    def spy_on_searches(due, page):
        paths = [unquote(urlparse(uri).path) for uri in due.inputFiles()]
        rows_scanned[page] = sum(pq.read_metadata(path).num_rows for path in paths)
        return original_searches(due, page)

    monkeypatch.setattr(client, "searches", spy_on_searches)
    responses_df, fetches_df = crawl_day(
        warehouse, *make_crawl_inputs(spark, page_counts), client, MONDAY, 5
    )
    assert [rows_scanned[page] for page in (2, 3, 4)] == [11, 6, 1]
    original_searches(responses_df.select("query"), 4).explain()
    assert re.search(r"PartitionFilters: \[[^]]*page#\d+ = 4", capsys.readouterr().out)
    assert values(responses_df, "request_id", "query", "page", "fetch_error") == [
        (5 * district_id + page, f"{district} soup", page, None)
        for district_id, (district, n_pages) in enumerate(page_counts.items())
        for page in range(1, n_pages + 1)
    ]
    assert values(fetches_df, "id", "fetch_error") == [
        (place_id, TIMED_OUT) for place_id in (1, 2, 3, 4)
    ]


def test_restart_paginates_only_searches_in_current_plan(
    spark, warehouse, stop_at_commit
):
    client = make_recorded_client(spark, {"kept": 4, "dropped": 4, "new": 3})
    stop_at_commit("search_calls", nth=2, after=True)
    with pytest.raises(SimulatedCrash):
        crawl_day(
            warehouse, *make_crawl_inputs(spark, ["kept", "dropped"]), client, MONDAY, 5
        )
    responses_df, _ = crawl_day(
        warehouse, *make_crawl_inputs(spark, ["kept", "new"]), client, MONDAY, 5
    )
    assert values(responses_df, "query", "page") == [
        (f"{district} soup", page)
        for district, n_pages in [("dropped", 2), ("kept", 4), ("new", 3)]
        for page in range(1, n_pages + 1)
    ]


@pytest.mark.parametrize("length", [0, 1, 3])
def test_last_page_matches_recorded_page_count(spark, length):
    assert make_recorded_client(spark, {"north": length}).last_page == length
