"""Test connected components, duplicate listings and both spatial searches against brute-force references."""

import random
import re
import unicodedata
from collections import Counter, defaultdict
from functools import partial
from itertools import pairwise

import pyarrow as pa
import pytest

from placeflow.operators.components import connected_components
from placeflow.plans import published
from placeflow.queries import learning
from placeflow.queries.catalog import load_equivalent_sql
from placeflow.sources.inputs import read_input
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_test_data_dir,
    run_sql,
    run_equivalent_sql,
    values,
    write_tables,
)


def find_connected_components(edges: list[tuple]) -> dict:
    neighbours, roots = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in sorted(neighbours):
        frontier = {start} - roots.keys()
        while frontier:
            roots |= dict.fromkeys(frontier, start)
            frontier = {
                neighbour
                for node in frontier
                for neighbour in neighbours[node]
                if neighbour not in roots
            }
    return roots


def expected_listings(data_dir: str) -> list[dict]:
    def normalize_text(text):
        return "".join(unicodedata.normalize("NFC", text or "").lower().split())

    def get_match_keys(place: dict) -> set[tuple]:
        phone = (re.sub("[^0-9]", "", place["phone"] or ""),)
        return set(
            filter(
                all,
                [
                    phone,
                    (
                        normalize_text(place["place_name"]),
                        normalize_text(place["address_name"]),
                    ),
                ],
            )
        )

    match_keys = {
        place["id"]: get_match_keys(place)
        for place in run_equivalent_sql(data_dir, "measured_crawls")
        if place["is_current"]
    }
    edges = [
        (src, dst)
        for src in match_keys
        for dst in match_keys
        if src == dst or match_keys[src] & match_keys[dst]
    ]
    groups = find_connected_components(edges)
    group_sizes = Counter(groups.values())
    return [
        {"id": place_id, "group_id": group_id, "group_size": group_sizes[group_id]}
        for place_id, group_id in groups.items()
    ]


def expected_areas(data_dir: str) -> list[dict]:
    neighbours_sql = f"SELECT one.restaurant_id, list(other.restaurant_id) FROM ({load_equivalent_sql('place_distances')})"
    neighbours = dict(
        zip(
            *run_sql(data_dir, f"{neighbours_sql} WHERE metres <= 100 GROUP BY 1")
            .to_pydict()
            .values()
        )
    )
    core_ids = {
        place_id
        for place_id, neighbour_ids in neighbours.items()
        if len(neighbour_ids) >= 5
    }
    areas = find_connected_components(
        [(src, dst) for src in core_ids for dst in neighbours[src] if dst in core_ids]
    )
    rows = []
    for place_id, neighbour_ids in neighbours.items():
        area_id = min(
            (
                areas[neighbour_id]
                for neighbour_id in neighbour_ids
                if neighbour_id in core_ids
            ),
            default=None,
        )
        kind = (
            "core" if place_id in core_ids else "alone" if area_id is None else "border"
        )
        rows.append({"restaurant_id": place_id, "kind": kind, "area_id": area_id})
    return rows


@pytest.fixture(scope="module")
def crowded_map(tmp_path_factory) -> str:
    """Write places with duplicate coordinates, barely separated dense clusters, and points near a pole and the antimeridian."""
    rng = random.Random(3)

    def sample_points_near(
        x: float, y: float, metres: float, count: int
    ) -> list[tuple]:
        return [
            tuple(degrees + rng.uniform(-metres, metres) / 1e5 for degrees in (x, y))
            for _ in range(count)
        ]

    points = (
        sample_points_near(127, 37, 700, 350)
        + sample_points_near(127, 37, 0, 200)
        + sample_points_near(127.003, 37, 60, 80)
    )
    points += (
        sample_points_near(10, 0, 4, 40)
        + sample_points_near(10.00098, 0, 4, 40)
        + sample_points_near(10.00194, 0, 4, 40)
    )
    points += [(rng.uniform(-180, 180), 90 - rng.random() / 500) for _ in range(30)]
    points += [
        ((x + 180) % 360 - 180, y) for x, y in sample_points_near(180, 0, 150, 30)
    ]
    places = [
        {
            "restaurant_id": place_id,
            "x": f"{x:.9f}",
            "y": f"{y:.9f}",
            "waiting": (waiting := rng.randrange(-2, 40)),
            # Scores increase with queue length, so a cell's top candidates are valid alternatives for few places.
            "rec_convenience": (waiting + rng.randrange(5)) / 100,
            "cluster": rng.randrange(2),
        }
        for place_id, (x, y) in zip(rng.sample(range(10_000), len(points)), points)
    ]
    return write_tables(tmp_path_factory.mktemp("map"), app_places=places)


def test_connected_components_handle_long_chain_hub_and_random_edges(spark, many_tasks):
    rng = random.Random(4)
    nodes = rng.sample(range(-(10**12), 10**12), 700)
    edges = [*pairwise(nodes[:200]), *((nodes[200], dst) for dst in nodes[200:450])]
    edges += [tuple(rng.choices(nodes[450:], k=2)) for _ in range(120)] * 2
    components = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    )
    expected = [
        (node, root)
        for node, root in find_connected_components(edges).items()
        if node != root
    ]
    assert values(components, "node", "root") == sorted(expected)


def test_duplicate_listings(spark, awkward):
    for data_dir in (awkward, get_test_data_dir("sf0.01")):
        assert_same_rows(
            learning.duplicate_listings(spark, data_dir), expected_listings(data_dir)
        )


def test_dining_areas(spark, awkward):
    for data_dir in (awkward, get_test_data_dir("sf0.01")):
        assert_same_rows(
            published.find_dining_areas(read_input(spark, data_dir, "app_places")),
            expected_areas(data_dir),
        )


@pytest.mark.parametrize("list_size", [2, 32])
def test_dining_areas_are_independent_of_list_size(
    spark, crowded_map, monkeypatch, list_size
):
    monkeypatch.setattr(
        published, "dense_areas", partial(published.dense_areas, list_size=list_size)
    )
    assert_same_rows(
        published.find_dining_areas(read_input(spark, crowded_map, "app_places")),
        expected_areas(crowded_map),
    )


@pytest.mark.parametrize("list_size", [4, 128])
def test_alternatives_are_independent_of_list_size(
    spark, crowded_map, monkeypatch, list_size
):
    monkeypatch.setattr(
        published, "best_within", partial(published.best_within, list_size=list_size)
    )
    assert_matches_sql(spark, crowded_map, "nearby_alternatives")
