"""Test the crawler, app database, alerts and CLI without network access or a server."""

import io
import json
import urllib.request
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from placeflow import cli
from placeflow.jobs.alerts import check_health
from placeflow.jobs.crawl import crawl_day
from placeflow.plans.collect import get_collected_places, build_crawl_outcomes
from placeflow.sources import tables, web
from placeflow.sources.app_database import AppDatabase
from tests import pictures
from tests.support import (
    MONDAY,
    SimulatedCrash,
    assert_same_rows,
    at,
    frame,
    run_equivalent_sql,
    values,
)


def test_crawl_paginates_retries_and_resumes_without_duplicate_calls(
    spark, warehouse, tmp_path, stop_at_commit
):
    call_log = tmp_path / "calls.txt"
    chart = pictures.render_bar_chart([5] * 24)
    listings = {"north soup": [[1, 2], [3]], "north grill": [[2]], "south soup": [[]]}

    class FakeService:
        """Fake API that always fails for 'south grill' and place 2, and fails once for place 3."""

        def note(self, call: str) -> int:
            with call_log.open("a") as log_file:
                log_file.write(f"{call}\n")
            return call_log.read_text().splitlines().count(call)

        def search(self, query, page, size, time_limit):
            self.note(f"{query} {page}")
            if query not in listings:
                raise TimeoutError
            documents = [
                {"id": str(place_id), "category_group_code": "FD6"}
                for place_id in listings[query][page - 1]
            ]
            return json.dumps(
                {
                    "documents": documents,
                    "meta": {"is_end": page == len(listings[query])},
                }
            )

        def place(self, place_id, time_limit):
            if self.note(f"place {place_id}") <= {2: 9, 3: 1}.get(place_id, 0):
                raise ConnectionError("reset")
            return '<span class="num_star">4</span>', chart

    districts = [
        {"district_id": district_id, "district": name}
        for district_id, name in enumerate(["north", "south", "north"])
    ]
    words = [{"word_no": 1, "word": "soup"}, {"word_no": 2, "word": "grill"}]
    search_inputs = frame(spark, "districts", districts), frame(
        spark, "search_words", words
    )
    rate_limit = web.Pace(connections=2, pause=0, attempts=2)
    crawl_args = (
        warehouse,
        *search_inputs,
        web.LiveApiClient(FakeService(), rate_limit),
        MONDAY,
        3,
    )
    stop_at_commit("search_calls", after=True)
    with pytest.raises(SimulatedCrash):
        crawl_day(*crawl_args)
    responses, fetches = crawl_day(*crawl_args)

    called_once = [
        "north grill 1",
        "north soup 1",
        "north soup 2",
        "south soup 1",
        "place 1",
    ]
    called_twice = ["place 2", "place 3"]
    assert sorted(call_log.read_text().splitlines()) == sorted(
        called_once + 2 * [*called_twice, "south grill 1"]
    )
    assert values(fetches, "id", "attempts", "fetch_error") == [
        (1, 1, None),
        (2, 2, "reset"),
        (3, 2, None),
    ]
    assert values(
        get_collected_places(build_crawl_outcomes(responses, fetches)), "id", "rating"
    ) == [(1, 4), (2, 0), (3, 4)]


def test_retries_use_exponential_backoff(monkeypatch):
    def raise_timeout(row):
        raise TimeoutError

    delays = []
    monkeypatch.setattr(web.time, "sleep", delays.append)
    assert (
        web.Pace(pause=0.5).attempt(raise_timeout, {})["fetch_error"] == "TimeoutError"
    )
    assert delays == [0.5, 1.0, 2.0]


def test_http_service_sends_api_key_only_to_search_and_tolerates_missing_chart(
    monkeypatch,
):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append((request.full_url, request.headers, timeout))
        if request.full_url.endswith(".png"):
            raise urllib.request.HTTPError(request.full_url, 404, "not found", {}, None)
        return io.BytesIO(b"text")

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # Dummy API key for testing.
    auth_headers = {"Authorization": "made-up"}
    service = web.HttpService(
        "http://s.example",
        "http://p.example/{id}",
        "http://p.example/{id}.png",
        auth_headers,
    )
    assert (service.search("a b&c", 2, 6, 10), service.place(7, 5)) == (
        "text",
        ("text", None),
    )
    assert requests[:2] == [
        ("http://s.example?query=a+b%26c&page=2&size=6", auth_headers, 10),
        ("http://p.example/7", {}, 5),
    ]


def test_upsert_is_atomic_and_tolerates_task_retries(spark, monkeypatch):
    with duckdb.connect() as conn:
        conn.execute(
            """CREATE TABLE places ("restaurant_ID" BIGINT PRIMARY KEY, name TEXT CHECK (name != '5'))"""
        )
        conn.execute("INSERT INTO places VALUES (0, 'kept'), (1, 'old')")
        monkeypatch.setattr(
            AppDatabase,
            "_execute",
            lambda _, session, statement: conn.execute(statement),
        )
        monkeypatch.setattr(
            AppDatabase,
            "_stage",
            lambda _, df, name: conn.from_arrow(df.union(df).toArrow()).create(name),
        )
        updates = spark.range(1, 9).selectExpr(
            "id as restaurant_ID", "string(id) as name"
        )
        database = AppDatabase("unused")
        database.upsert(
            updates.filter("restaurant_ID < 3"), "main.places", "restaurant_ID"
        )
        with pytest.raises(duckdb.ConstraintException):
            database.upsert(updates, "places", "restaurant_ID")
        assert conn.sql("FROM places ORDER BY 1").fetchall() == [
            (0, "kept"),
            (1, "1"),
            (2, "2"),
        ]
        assert conn.sql("SHOW TABLES").fetchall() == [("places",)]


def test_alert_has_ordered_sections_and_is_skipped_when_healthy(spark, warehouse):
    runs = [
        {
            "run_id": 1,
            "dag_id": "slow",
            "state": "running",
            "start_date": at("2025-02-17 02:30"),
        },
        {
            "run_id": 2,
            "dag_id": "early",
            "state": "failed",
            "logical_date": at("2025-02-17 02:00"),
        },
        {
            "run_id": 3,
            "dag_id": "late",
            "state": "failed",
            "logical_date": at("2025-02-17 02:59:59.9"),
        },
    ]
    empty_task_runs = frame(spark, "task_runs", [])
    now = at("2025-02-17 03:00")
    assert (
        check_health(
            warehouse, frame(spark, "job_runs", []), empty_task_runs, now
        ).folder
        is None
    )
    alert_dir = check_health(
        warehouse, frame(spark, "job_runs", runs), empty_task_runs, now
    ).folder
    assert list(Path(alert_dir).parent.iterdir()) == [Path(alert_dir)]
    assert "".join(
        file.read_text() for file in sorted(Path(alert_dir).glob("*.txt"))
    ).splitlines() == [
        "Failed jobs",
        "- late at 2025-02-17 11:59:59",
        "- early at 2025-02-17 11:00:00",
        "Long-running jobs",
        "- slow at 2025-02-17 11:30:00",
    ]


def test_cli_runs_queries_and_jobs(
    spark, awkward, warehouse, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(["queries"])
    assert "map_search " in capsys.readouterr().out

    cli.main(["query", "top_places", "--data", awkward, "--out", str(tmp_path / "top")])
    assert_same_rows(
        pq.read_table(tmp_path / "top"), run_equivalent_sql(awkward, "top_places")
    )

    path_args = ["--data", awkward, "--warehouse", warehouse.root.path]
    assert (
        cli.main(["refresh", *path_args, "--stage", "publish"])
        == "a stage yielded no rows"
    )
    assert warehouse.read(tables.APP_PLACES).count() == 70
    cli.main(["health", *path_args, "--run-time", "2025-02-17T12:00+09:00"])
    assert "/alerts/20250217-120000-" in capsys.readouterr().out
