"""Check crawl backlog publishing against a row-by-row reference upsert."""

from itertools import groupby
from operator import itemgetter

import pytest

from placeflow.jobs.backlog import publish_backlog
from placeflow.models.clusters import ClusterModel
from placeflow.queries.catalog import load_equivalent_sql
from placeflow.queries.setting import RUN_TIME
from placeflow.schemas import SCORE_COLUMNS
from placeflow.sources.inputs import read_inputs
from placeflow.sources.tables import BACKLOG_PLACES
from tests.support import SimulatedCrash, make_arrow_table, assert_same_rows, run_sql


def compute_expected_rows(data_dir: str) -> list[dict]:
    score_casts = ", ".join(f"{name}::DOUBLE AS {name}" for name in SCORE_COLUMNS)
    initial_table = run_sql(
        data_dir,
        f"SELECT * REPLACE ({score_casts}), NULL AS published_from, 0 AS upserts FROM app_places",
    )
    target = {row["restaurant_id"]: row for row in initial_table.to_pylist()}
    rows = run_sql(
        data_dir, "SELECT * FROM place_raw ORDER BY update_time, record_id"
    ).to_pylist()
    scoring_sql = (
        f"SELECT *, 1 AS reading_id FROM ({load_equivalent_sql('expected_scores')})"
    )
    for day, (*batch,) in groupby(rows, itemgetter("update_time")):
        # Use record_id as the place ID so that each record is scored separately.
        raw_table = make_arrow_table(
            "place_raw", [row | {"id": row["record_id"]} for row in batch]
        )
        scores = run_sql(data_dir, scoring_sql, place_raw=raw_table)
        unrounded_sql = load_equivalent_sql("map_search").replace(
            "DECIMAL(15, 14)", "DOUBLE"
        )
        serving_rows = run_sql(
            data_dir, unrounded_sql, place_raw=raw_table, waiting_readings=scores
        ).to_pylist()
        rows_by_record_id = {row.pop("id"): row for row in serving_rows}
        for row in batch:
            audit_fields = {
                "published_from": day,
                "upserts": target.get(row["id"], {}).get("upserts", 0) + 1,
            }
            target[row["id"]] = (
                {"restaurant_id": row["id"]}
                | rows_by_record_id[row["record_id"]]
                | audit_fields
            )
    return list(target.values())


def test_backlog_resumed_after_crash_matches_row_by_row_upsert(
    spark, awkward, warehouse, stop_at_commit
):
    job_args = (
        *read_inputs(spark, awkward, "place_raw", "app_places"),
        ClusterModel.load(spark, awkward),
        RUN_TIME,
    )
    stop_at_commit("backlog_places", nth=3, after=True)
    with pytest.raises(SimulatedCrash):
        publish_backlog(warehouse, *job_args)
    publish_backlog(warehouse, *job_args)
    assert_same_rows(warehouse.read(BACKLOG_PLACES), compute_expected_rows(awkward))
    assert warehouse.leftovers() == []
