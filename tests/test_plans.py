"""Test physical plans for the expected scans, shuffles and Python UDF calls."""

import re

import pytest
from pyspark.sql.functions import col, lit

from placeflow.jobs import serve
from placeflow.operators.sequence import Sequence
from placeflow.plans import waiting
from placeflow.queries.catalog import discover_queries
from placeflow.queries.setting import RUN_TIME
from placeflow.sources.inputs import read_input
from placeflow.sources.tables import FEATURES, RAW_PLACES, SCORES
from tests.support import get_test_data_dir


@pytest.fixture
def plan_of(spark, many_tasks, capsys):
    def get_physical_plan(query) -> str:
        df = (
            discover_queries()[query](spark, get_test_data_dir("sf0.01"))
            if isinstance(query, str)
            else query
        )
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def _count_operators(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("search_hits", 1),
        ("cluster_assignment", 1),
        ("hourly_scores", 0),
        ("publish_diff", 3),
        ("id_integrity_check", 1),
        ("place_versions", 2),
        ("region_stats", 1),
        ("top_places", 1),
        ("job_reliability", 1),
    ],
)
def test_number_of_shuffles(plan_of, name, shuffles):
    assert _count_operators(plan_of(name), "Exchange") == shuffles


@pytest.mark.parametrize(
    "name",
    [
        "search_seeds",
        "search_coverage",
        "strategy_ranks",
        "crawl_churn",
        "readings_as_of_crawl",
        "health_replay",
    ],
)
def test_no_cartesian_product_or_single_partition(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan_of(name)
    )


def test_deduplicates_before_shuffle_and_prunes_columns(plan_of):
    plan = plan_of("day_parts")
    assert "row_number(), 1, Partial" in plan
    assert (
        "ReadSchema: struct<record_id:bigint,id:bigint,hourly_visit:string,update_time:date>"
        in plan
    )


def test_waiting_events_prunes_scan_to_four_columns(spark, plan_of):
    plan = plan_of(
        waiting.waiting_events(
            read_input(spark, get_test_data_dir("sf0.01"), "waiting_readings")
        )
    )
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<reading_id:bigint,id:bigint,waiting:int,calculation_timestamp:timestamp>"
    }


def test_json_is_parsed_once_despite_filters_on_parsed_fields(plan_of):
    assert plan_of("restaurant_list").count("from_json(StructField(id") == 1


def test_join_with_empty_table_is_optimized_away(spark, warehouse, plan_of):
    batch = read_input(spark, get_test_data_dir("sf0.01"), "place_raw")
    plan = plan_of(warehouse.read(RAW_PLACES).join(batch, "id", "anti"))
    assert not re.search("Join|Exchange|parquet", plan)


def test_state_filters_are_pushed_down(plan_of):
    assert "EqualTo(state,failed)" in plan_of("failed_run_causes")


def test_pages_and_charts_are_parsed_once_and_only_where_needed(plan_of):
    details_plan = plan_of("place_details")
    counts_plan = plan_of("collect_stage_counts")
    assert (details_plan.count("read_pages("), details_plan.count("read_charts(")) == (
        1,
        1,
    )
    assert (counts_plan.count("read_pages("), counts_plan.count("read_charts(")) == (
        0,
        1,
    )


@pytest.mark.parametrize("steps", [1, 3])
def test_chained_steps_on_skewed_key_scan_source_once(spark, plan_of, steps):
    readings = read_input(spark, get_test_data_dir("sf0.01"), "waiting_readings")
    sequence = Sequence.of(readings, ["id"], [col("reading_id")], chained=True)
    for step in range(steps):
        sequence = sequence.running_sum(
            **{f"sum{step}": col(f"sum{step - 1}") if step else lit(1)}
        )
    assert (
        sequence.heavy and plan_of(sequence.rows).count("waiting_readings.parquet") == 1
    )


def test_queue_episodes_scans_readings_once(plan_of):
    assert plan_of("queue_episodes").count("waiting_readings.parquet") == 1


def test_stored_features_and_scores_join_without_a_shuffle(spark, warehouse, plan_of):
    place_count = serve.refresh_features(
        warehouse,
        read_input(spark, get_test_data_dir("sf0.01"), "place_raw"),
        None,
        RUN_TIME,
    )
    serve.refresh_scores(warehouse, warehouse.read(FEATURES), RUN_TIME, None)
    joined = warehouse.read(FEATURES).join(warehouse.read(SCORES), "id")
    assert (
        _count_operators(plan_of(joined), "Exchange") == 0
        and joined.count() == place_count
    )
