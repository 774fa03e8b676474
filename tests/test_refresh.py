"""Tests for collection and the weekly refresh, checked against row-by-row Python and DuckDB reference results."""

import csv
import json
import logging
from collections import Counter
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from placeflow.jobs import serve
from placeflow.jobs.archive import archive_refresh
from placeflow.jobs.collect import collect_days
from placeflow.jobs.weekly import STAGES, WeeklyRefresh
from placeflow.models.clusters import ClusterModel
from placeflow.plans.serving import get_clustered_places, get_latest_scores
from placeflow.plans.waiting import waiting_events
from placeflow.queries import collect, serving
from placeflow.queries.catalog import load_equivalent_sql
from placeflow.queries.setting import RUN_TIME
from placeflow.schemas import INPUT_SCHEMAS, PLACE_SCHEMA, SCORE_COLUMNS
from placeflow.sources import tables
from placeflow.sources.day_files import resolve_day_folder
from placeflow.sources.inputs import read_input, read_inputs
from placeflow.sources.leases import RunInProgress
from placeflow.sources.warehouse import Warehouse
from tests import pictures
from tests.support import (
    SimulatedCrash,
    make_arrow_table,
    assert_same_rows,
    frame,
    get_test_data_dir,
    collect_rows,
    run_sql,
    run_equivalent_sql,
    values,
    write_tables,
)

TODAY = date(2025, 2, 17)


@pytest.fixture(scope="module")
def crawled() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="module")
def fetches(crawled) -> list[dict]:
    rows = (
        pq.read_table(f"{crawled}/place_pages.parquet").sort_by("fetch_id").to_pylist()
    )
    images = [
        None if row["fetch_error"] else pictures.decode(row["chart_png"])
        for row in rows
    ]
    return [
        row | {"bars": image and pictures.bars(image)}
        for row, image in zip(rows, images)
    ]


@pytest.fixture(scope="module")
def collected(spark, crawled, fetches) -> list[dict]:
    fields = {
        row["fetch_id"]: row
        for row in collect_rows(collect.page_fields(spark, crawled))
    }
    zero = make_arrow_table("place_raw", [{"rating": 0}])["rating"][0].as_py()
    placeholder = {
        "rating": zero,
        "review_count": 0,
        "blog_count": 0,
        "hourly_visit": [0.0] * 24,
        "img_url": "None",
    }
    details = {}
    for fetch in fetches:
        key = fetch["crawl_date"], fetch["id"]
        if fetch["fetch_error"]:
            details.setdefault(key, placeholder)
        elif fetch["bars"]:
            known = {
                slot: bar for slot, bar in enumerate(fetch["bars"]) if bar is not None
            }
            profile = (
                np.interp(range(24), list(known), list(known.values())).tolist()
                if known
                else [None] * 24
            )
            details.setdefault(
                key, fields[fetch["fetch_id"]] | {"hourly_visit": profile}
            )
    listings = {
        (row["crawl_date"], row["id"]): row
        for row in run_equivalent_sql(crawled, "restaurant_list")
    }
    joined = [
        listings[key] | details[key] | {"update_time": key[0]}
        for key in listings.keys() & details.keys()
    ]
    return [{name: row[name] for name in PLACE_SCHEMA} for row in joined]


@pytest.fixture(scope="module")
def refreshed(crawled, collected) -> pa.Table:
    def to_raw_row(row: dict) -> dict:
        profile = json.dumps(
            [level and round(level, 6) for level in row["hourly_visit"]]
        )
        return {name: None if value == "" else value for name, value in row.items()} | {
            "hourly_visit": profile
        }

    raw = make_arrow_table(
        "place_raw",
        [to_raw_row(row) for row in collected if row["update_time"] == TODAY],
    )
    scores = run_sql(
        crawled,
        f"SELECT *, 1 AS reading_id FROM ({load_equivalent_sql('expected_scores')})",
        place_raw=raw,
    )
    unrounded_sql = load_equivalent_sql("publish_places").replace(
        "DECIMAL(15, 14)", "DOUBLE"
    )
    return run_sql(crawled, unrounded_sql, place_raw=raw, waiting_readings=scores)


def _make_weekly_refresh(
    warehouse: Warehouse, data_dir: str, run_time=RUN_TIME
) -> WeeklyRefresh:
    return WeeklyRefresh(
        warehouse, partial(read_input, warehouse.spark, data_dir), data_dir, run_time
    )


def test_chart_bars(spark, crawled, fetches):
    expected = [
        {"fetch_id": fetch["fetch_id"], "id": fetch["id"], "slot": slot, "bar": bar}
        for fetch in fetches
        for slot, bar in enumerate(fetch["bars"] or [])
    ]
    assert_same_rows(collect.chart_bars(spark, crawled), expected)


def test_stage_counts(spark, crawled, collected):
    hits = run_equivalent_sql(crawled, "search_hits")
    stages = [
        Counter(hit["crawl_date"] for hit in hits),
        Counter(
            hit["crawl_date"] for hit in hits if hit["category_group_code"] == "FD6"
        ),
        Counter(
            row["crawl_date"] for row in run_equivalent_sql(crawled, "restaurant_list")
        ),
        Counter(row["update_time"] for row in collected),
        Counter(row["update_time"] for row in collected if row["img_url"] == "None"),
    ]
    counts = collect.collect_stage_counts(spark, crawled)
    assert values(counts, *counts.columns) == [
        (day, *(stage[day] for stage in stages)) for day in sorted(stages[0])
    ]


def test_day_files_are_plain_csv_and_rerun_overwrites_only_its_partition(
    spark, crawled, collected, warehouse
):
    def get_day_folders() -> list[str]:
        return [
            resolve_day_folder(spark, warehouse.day_files, day)
            for day in (TODAY - timedelta(days=1), TODAY)
        ]

    responses, pages = read_inputs(spark, crawled, "search_pages", "place_pages")
    assert_same_rows(
        collect_days(responses, pages, warehouse.day_files).places, collected
    )
    yesterday_folder, today_folder = get_day_folders()
    collect_days(
        responses.filter(responses.crawl_date == TODAY), pages, warehouse.day_files
    )
    assert (
        yesterday_folder in get_day_folders() and today_folder not in get_day_folders()
    )
    assert warehouse.leftovers() == [today_folder]

    files = [
        file for folder in get_day_folders() for file in Path(folder).glob("*.csv")
    ]
    csv_rows = [
        row
        for file in files
        for row in csv.DictReader(file.read_text("utf-8").splitlines())
    ]
    assert list(csv_rows[0]) == list(PLACE_SCHEMA)
    written = [
        (int(row["id"]), row["place_name"], len(json.loads(row["hourly_visit"])))
        for row in csv_rows
    ]
    assert sorted(written) == sorted(
        (row["id"], row["place_name"] or "", 24) for row in collected
    )


def test_interrupted_refresh_resumes_from_first_incomplete_stage(
    spark, crawled, refreshed, warehouse, stop_at_commit
):
    stop_at_commit("scores", nth=2)
    with pytest.raises(SimulatedCrash):
        _make_weekly_refresh(warehouse, crawled).run()
    assert not warehouse.table(tables.SERVING).exists()

    restarted = Warehouse(spark, warehouse.root.path)
    counts = _make_weekly_refresh(restarted, crawled).run()
    assert tuple(counts) == STAGES and len(set(counts.values())) == 1
    assert restarted.table(tables.RAW_PLACES).snapshot().version == 1
    assert_same_rows(
        restarted.read(tables.APP_PLACES).select(*INPUT_SCHEMAS["app_places"]),
        refreshed,
    )

    assert _make_weekly_refresh(restarted, crawled).run() == counts
    _make_weekly_refresh(restarted, crawled).publish()
    assert_same_rows(
        restarted.read(tables.APP_PLACES).select(*INPUT_SCHEMAS["app_places"]),
        refreshed,
    )


def test_score_versions_are_archived_once_and_latest_takes_precedence(spark, warehouse):
    places = spark.range(1, 3).selectExpr(
        "id", "9D as quality_score", "int(id) as time12"
    )
    for population in (2.0, 4.0):
        serve.refresh_scores(
            warehouse,
            places.withColumn("base_population", lit(population)),
            RUN_TIME,
            None,
        )
        archive_refresh(warehouse, RUN_TIME)
        archive_refresh(warehouse, RUN_TIME)
    readings = warehouse.read(tables.SCORE_ARCHIVE)
    assert readings.count() == 4 and not warehouse.table(tables.CRAWL_ARCHIVE).exists()
    assert values(waiting_events(readings), "restaurant_id", "waiting_count") == [
        (1, 0),
        (2, 10),
    ]
    assert values(readings, "reading_id", "id") == [(1, 1), (2, 2), (3, 1), (4, 2)]


def test_archived_record_ids_match_only_for_duplicates_and_increase_across_loads(
    spark, warehouse
):
    for names in (["a", "a", "b"], ["c"]):
        raw_df = frame(
            spark,
            "place_raw",
            [{"id": 1, "update_time": TODAY, "place_name": name} for name in names],
        )
        warehouse.table(tables.RAW_PLACES).replace(raw_df)
        archive_refresh(warehouse, RUN_TIME)
    a, a_dup, b, c = (
        rec_id
        for _, rec_id in values(
            warehouse.read(tables.CRAWL_ARCHIVE), "place_name", "record_id"
        )
    )
    assert a == a_dup != b and c > max(a, b)


def test_stage_failure_leaves_app_places_unchanged(spark, crawled, stop_at_commit):
    stop_at_commit("raw_places")
    before = values(
        read_input(spark, crawled, "app_places"), "restaurant_id", "name", "waiting"
    )
    assert (
        values(
            serving.weekly_refresh(spark, crawled), "restaurant_id", "name", "waiting"
        )
        == before
    )


def test_refresh_stops_when_run_date_has_no_crawl(crawled, warehouse):
    assert _make_weekly_refresh(
        warehouse, crawled, RUN_TIME + timedelta(days=9)
    ).run() == {"collect": 0}


def test_load_failure_leaves_app_places_unchanged(spark, tmp_path):
    document = {"id": "1", "category_group_code": "FD6", "x": "east"}
    response = {
        "request_id": 1,
        "query": "q",
        "page": 1,
        "body": json.dumps({"documents": [document]}),
    }
    data_dir = write_tables(
        tmp_path,
        search_pages=[response | {"crawl_date": TODAY}],
        place_pages=[
            {"fetch_id": 1, "id": 1, "crawl_date": TODAY, "fetch_error": "timed out"}
        ],
        app_places=[{"restaurant_id": 1, "name": "old", "rec_quality": 0.5}],
    )
    assert values(serving.weekly_refresh(spark, data_dir), "name", *SCORE_COLUMNS) == [
        ("old", 0.5, None, None)
    ]


def test_serving_job_logs_oversized_values_preserves_rows_and_requires_lock(
    spark, awkward, warehouse, caplog
):
    place_raw, readings = read_inputs(spark, awkward, "place_raw", "waiting_readings")
    places = get_clustered_places(place_raw, ClusterModel.load(spark, awkward))
    scores = get_latest_scores(readings)
    with caplog.at_level(logging.WARNING):
        written_count = serve.refresh_serving(warehouse, places, scores)
    oversized_counts = Counter(
        row["column_name"] for row in run_equivalent_sql(awkward, "serving_size_check")
    )
    assert (
        f"{oversized_counts['image_url']} values of image_url are longer than 500 bytes"
        in caplog.messages
    )

    assert serve.refresh_serving(warehouse, places, scores.filter("id < 0")) == 0
    with warehouse.exclusive("serving"), pytest.raises(RunInProgress):
        serve.refresh_serving(warehouse, places, scores)
    assert warehouse.read(tables.SERVING).count() == written_count > 0


def test_model_load_error_names_missing_artifact(spark, tmp_path: Path):
    pq.write_table(
        make_arrow_table("model_columns", []), tmp_path / "model_columns.parquet"
    )
    with pytest.raises(FileNotFoundError, match="lacks its model_centroids"):
        ClusterModel.load(spark, str(tmp_path))
