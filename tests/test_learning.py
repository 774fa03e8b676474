"""Test models against NumPy reference implementations and held-out data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sequence, when

from placeflow.jobs import training
from placeflow.models.categories import CategoryModel
from placeflow.models.clusters import MEASURES, ClusterModel
from placeflow.models.kmeans import KMeansConfig
from placeflow.operators.neighbours import find_nearest_neighbours
from placeflow.plans.crawls import current_places
from placeflow.queries import learning
from placeflow.queries.setting import TEST_WEEK_START
from placeflow.sources.inputs import read_input
from tests.support import (
    MONDAY,
    assert_same_rows,
    frame,
    get_test_data_dir,
    collect_rows,
    run_equivalent_sql,
    values,
)


def load_feature_vectors(data_dir: str) -> tuple[list[int], np.ndarray]:
    rows = sorted(
        tuple(row.values())
        for row in run_equivalent_sql(data_dir, "model_inputs")
        if None not in row["features"]
    )
    return [place_id for place_id, _ in rows], np.array(
        [features for _, features in rows]
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack(
        [((points - centroid) ** 2).sum(1) for centroid in centroids], axis=1
    )


def validate_clusters(
    points: np.ndarray, labels: np.ndarray, k: int
) -> tuple[float, float]:
    """Assert that all clusters are non-empty and converged; return the within-cluster and total sums of squares."""
    assert set(labels) == set(range(k))
    centroids = np.array([points[labels == cluster].mean(0) for cluster in range(k)])
    assert (squared_distances(points, centroids).argmin(1) == labels).mean() >= 0.97
    return ((points - centroids[labels]) ** 2).sum(), (
        (points - points.mean(0)) ** 2
    ).sum()


def compute_recall(
    matches: dict[int, list[tuple]], ids: list[int], points: np.ndarray
) -> float:
    """Assert that each point has five sorted (distance, id) matches with correct distances; return recall@5."""
    index_by_id = {place_id: index for index, place_id in enumerate(ids)}
    hits = 0
    assert matches.keys() == index_by_id.keys()
    for place_id, neighbours in matches.items():
        distances = ((points - points[index_by_id[place_id]]) ** 2).sum(1)
        assert (
            neighbours == sorted(neighbours)
            and len({match_id for _, match_id in neighbours} - {place_id})
            == len(neighbours)
            == 5
        )
        assert np.allclose(
            [distance for distance, _ in neighbours],
            [distances[index_by_id[match_id]] for _, match_id in neighbours],
        )
        hits += sum(
            distance <= np.partition(distances, 5)[5] + 1e-9
            for distance, _ in neighbours
        )
    return hits / (5 * len(ids))


@pytest.fixture(params=["awkward", "sf0.01"])
def data_dir(request, awkward) -> str:
    return awkward if request.param == "awkward" else get_test_data_dir(request.param)


def test_refit_matches_ten_lloyd_iterations(spark, data_dir):
    model, (_, points) = ClusterModel.load(spark, data_dir), load_feature_vectors(
        data_dir
    )
    centroids = model.centroids.copy()
    for _ in range(10):
        labels = squared_distances(points, centroids).argmin(1)
        for index in set(labels):
            centroids[index] = points[labels == index].mean(0)
    expected = [
        {
            "cluster": cluster,
            "column_name": name,
            "coordinate": coordinate,
            "places": int((labels == index).sum()),
        }
        for index, cluster in enumerate(model.clusters)
        for name, coordinate in zip(model.scaler.columns, centroids[index].tolist())
    ]
    assert_same_rows(learning.refit_centroids(spark, data_dir), expected)


def test_trained_clusters_are_compact_and_independent_of_partitioning(
    spark, data_dir, warehouse
):
    place_raw = read_input(spark, data_dir, "place_raw")
    labels = dict(
        values(training.train_clusters(warehouse, place_raw), "id", "cluster")
    )
    places = [
        place
        for place in run_equivalent_sql(data_dir, "measured_crawls")
        if place["is_current"]
    ]
    assert {place["id"]: place["quality_score"] is None for place in places} == {
        place_id: label is None for place_id, label in labels.items()
    }
    places = [place for place in places if place["quality_score"] is not None]
    categories = sorted({place["category"] for place in places} - {None})
    features = np.array(
        [
            [
                *map(place.get, MEASURES),
                *(place["category"] == category for category in categories),
            ]
            for place in places
        ]
    )
    points = (features - features.mean(0)) / np.where(
        features.std(0) > 0, features.std(0), 1
    )
    within_ss, total_ss = validate_clusters(
        points, np.array([labels[place["id"]] for place in places]), 6
    )
    assert within_ss < 0.75 * total_ss
    saved_model = ClusterModel.load(spark, warehouse.model_path(training.CLUSTER_MODEL))
    for cluster, centroid in enumerate(saved_model.centroids):
        assert np.allclose(
            centroid,
            points[[labels[place["id"]] == cluster for place in places]].mean(0),
        )

    assert (
        dict(
            values(
                training.train_clusters(warehouse, place_raw.repartition(5)),
                "id",
                "cluster",
            )
        )
        == labels
    )
    model_paths = [
        warehouse.model_path(training.CLUSTER_MODEL, version) for version in (1, 2)
    ]
    assert len(set(model_paths)) == 2 and ClusterModel.load(
        spark, model_paths[0]
    ).clusters == list(range(6))


@pytest.mark.parametrize("kinds", [1, 4, 6])
def test_rare_points_get_own_clusters_when_most_points_are_identical(
    spark, warehouse, kinds
):
    base_row = {"record_id": 1, "update_time": MONDAY, "blog_count": 0, "rating": 4}
    places = [
        base_row | {"id": place_id, "review_count": place_id if place_id < kinds else 0}
        for place_id in range(3000)
    ]
    labels = training.train_clusters(warehouse, frame(spark, "place_raw", places))
    assert values(labels.select("cluster").distinct(), "cluster") == [
        (cluster,) for cluster in range(kinds)
    ]


def _make_places_with_outliers(spark):
    """Return 50,000 similar places plus 12 outliers with much higher review counts."""
    base_place = frame(
        spark,
        "place_raw",
        [{"record_id": 1, "update_time": MONDAY, "blog_count": 0, "rating": 4}],
    )
    places = base_place.withColumn("id", explode(sequence(lit(-12), lit(49_999))))
    return places.withColumn(
        "review_count", expr("if(id < 0, 1000000000000, 100 + pmod(hash(id), 100))")
    )


def test_small_outlier_group_gets_own_cluster(spark, warehouse):
    labels = training.train_clusters(
        warehouse, _make_places_with_outliers(spark), clusters=3
    )
    cluster_sizes = labels.groupBy("cluster").agg(
        count("*").alias("places"), F.max("id").alias("last")
    )
    assert values(cluster_sizes, "places", "last")[0] == (12, -1)


def test_non_convergence_is_logged(spark, warehouse, caplog):
    place_raw = read_input(spark, get_test_data_dir("sf0.1"), "place_raw").withColumn(
        "category_name", lit("food")
    )
    training.train_clusters(warehouse, place_raw, effort=KMeansConfig(max_passes=1))
    assert "6 clusters did not settle" in caplog.text


def test_oversized_category_model_is_rejected(spark, awkward, warehouse):
    with pytest.raises(ValueError, match="list of categories has more than 2 rows"):
        training.train_categories(
            warehouse, read_input(spark, awkward, "place_raw"), hashes=1 << 23
        )


def test_models_train_with_high_cardinality_categories(spark, warehouse):
    place_raw = read_input(spark, get_test_data_dir("sf0.01"), "place_raw")
    place_raw = place_raw.withColumn(
        "category_name", expr("'food > kind ' || id % 300")
    )
    labels = training.train_clusters(warehouse, place_raw).dropna()
    assert values(labels.select("cluster").distinct(), "cluster") == [
        (cluster,) for cluster in range(6)
    ]
    assert (
        training.train_categories(warehouse, place_raw)
        .filter("predicted is null")
        .isEmpty()
    )


def test_chosen_cluster_count_maximizes_calinski_harabasz_score(spark, data_dir):
    ids, points = load_feature_vectors(data_dir)
    rows = collect_rows(learning.choose_cluster_count(spark, data_dir).orderBy("id"))
    scores = {}
    for k in range(2, 9):
        assignments = [row for row in rows if row["k"] == k]
        assert [row["id"] for row in assignments] == ids
        within_ss, total_ss = validate_clusters(
            points, np.array([row["cluster"] for row in assignments]), k
        )
        scores[k] = (total_ss - within_ss) / (k - 1) / (within_ss / (len(ids) - k))
        assert all(math.isclose(row["separation"], scores[k]) for row in assignments)
    assert all(
        row["chosen"] == (row["k"] == max(scores, key=scores.get)) for row in rows
    )


def test_similar_places_approx_has_high_recall(spark, awkward):
    for data_dir in (awkward, get_test_data_dir("sf0.1")):
        matches = defaultdict(list)
        for row in collect_rows(learning.similar_places_approx(spark, data_dir)):
            matches[row["id"]].append((row["squared_distance"], row["similar_id"]))
            assert row["match_no"] == len(matches[row["id"]])
        assert compute_recall(matches, *load_feature_vectors(data_dir)) > 0.97


def test_multilevel_neighbour_search_has_high_recall_with_duplicate_points(
    spark, many_tasks
):
    points = np.random.default_rng(6).normal(size=(3000, 4))
    points[::3] = points[0]
    df = spark.createDataFrame(
        pa.table({"id": range(len(points)), "vector": points.tolist()})
    )
    rows = collect_rows(find_nearest_neighbours(df, 5, fan_out=16))
    matches = {
        row["id"]: [tuple(match.values()) for match in row["nearest"]] for row in rows
    }
    assert compute_recall(matches, list(range(len(points))), points) > 0.95


def test_forecast_beats_mean_baseline_without_data_leakage(spark, warehouse):
    data_dir = get_test_data_dir("sf0.01")
    non_null_rows = [
        row
        for row in run_equivalent_sql(data_dir, "settled_readings")
        if row["waiting"] is not None
    ]
    train_mean = np.mean(
        [
            row["waiting"]
            for row in non_null_rows
            if row["calculation_timestamp"] < TEST_WEEK_START
        ]
    )
    key_cols = ["id", "calculation_timestamp"]
    readings = read_input(spark, data_dir, "waiting_readings")
    predictions = training.train_forecast(warehouse, readings, TEST_WEEK_START)
    assert values(predictions, *key_cols, "waiting") == sorted(
        (*map(row.get, key_cols), row["waiting"])
        for row in non_null_rows
        if row["calculation_timestamp"] >= TEST_WEEK_START
    )
    actual, predicted = np.array(values(predictions, "waiting", "predicted")).T
    assert abs(actual - predicted).mean() < 0.65 * abs(actual - train_mean).mean()

    perturbed = readings.withColumn(
        "waiting",
        col("waiting") + (col(key_cols[1]) >= TEST_WEEK_START).cast("int") * 50,
    )
    retrained_predictions = training.train_forecast(
        warehouse, perturbed, TEST_WEEK_START
    )
    assert values(retrained_predictions, *key_cols, "predicted") == values(
        predictions, *key_cols, "predicted"
    )


def test_forecasts_are_finite_for_edge_cases_and_empty_training_set(
    spark, awkward, warehouse
):
    readings = read_input(spark, awkward, "waiting_readings")
    for test_start in (TEST_WEEK_START, TEST_WEEK_START.replace(year=2000)):
        predicted = values(
            training.train_forecast(warehouse, readings, test_start), "predicted"
        )
        assert predicted and all(0 <= value < math.inf for (value,) in predicted)


def test_category_model_learns_from_training_split_only(spark, warehouse):
    place_raw = read_input(spark, get_test_data_dir("sf0.1"), "place_raw")
    predictions = training.train_categories(warehouse, place_raw)
    rows = collect_rows(predictions)
    assert all((row["split"] == "fill") == (row["category"] is None) for row in rows)
    test_rows = [row for row in rows if row["split"] == "test"]
    assert 0.17 < len(test_rows) / sum(row["split"] != "fill" for row in rows) < 0.23
    ((_, majority_class_count),) = Counter(
        row["category"] for row in test_rows
    ).most_common(1)
    assert sum(
        row["predicted"] == row["category"] for row in test_rows
    ) > majority_class_count + 0.35 * len(test_rows)

    saved_model = CategoryModel.load(
        spark, warehouse.model_path(training.CATEGORY_MODEL)
    )
    assert values(
        saved_model.predict(current_places(place_raw)), "id", "predicted"
    ) == values(predictions, "id", "predicted")
    perturbed_category = when(
        col("id").isin([row["id"] for row in test_rows]), "a > leak"
    ).otherwise(col("category_name"))
    retrained_predictions = training.train_categories(
        warehouse, place_raw.withColumn("category_name", perturbed_category)
    )
    assert values(retrained_predictions, "id", "predicted") == values(
        predictions, "id", "predicted"
    )


@pytest.mark.parametrize("path", [None, "food > soup", "as it is"])
def test_predictions_are_always_training_categories(spark, awkward, warehouse, path):
    place_raw = read_input(spark, awkward, "place_raw")
    place_raw = (
        place_raw
        if path == "as it is"
        else place_raw.withColumn("category_name", lit(path).cast("string"))
    )
    rows = collect_rows(training.train_categories(warehouse, place_raw))
    train_categories = {row["category"] for row in rows if row["split"] == "train"}
    assert {row["predicted"] for row in rows} <= (train_categories or {None})
