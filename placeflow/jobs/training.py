"""Training jobs. Each saves a new version of its model and returns the model's results on the input data."""

import logging
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnull, lit, map_from_arrays, nullif, when

from placeflow.functions.clock import timestamp_lit
from placeflow.functions.text import main_category
from placeflow.functions.values import typed_lit, deterministic_uniform
from placeflow.models import kmeans
from placeflow.models.categories import NUM_HASH_FEATURES, CategoryModel
from placeflow.models.clusters import (
    MEASURES,
    ClusterModel,
    Scaler,
    nearest_centroid_index,
)
from placeflow.models.forecast import QueueForecast
from placeflow.models.kmeans import KMeansConfig
from placeflow.operators.reuse import cached, materialize
from placeflow.plans.crawls import current_places
from placeflow.plans.features import get_latest_measures
from placeflow.plans.waiting import settled_readings
from placeflow.schemas import TIMESTAMP_COLUMN, create_empty_df
from placeflow.sources.inputs import read_input
from placeflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CLUSTER_MODEL = "clusters"
FORECAST_MODEL = "queue_forecast"
CATEGORY_MODEL = "categories"
TEST_FRACTION = 0.2


def train_clusters(
    warehouse: Warehouse,
    place_raw: DataFrame,
    clusters: int = 6,
    seed: int = 0,
    effort: KMeansConfig = KMeansConfig(),
) -> DataFrame:
    """Fit the feature columns, scaler and centroids on the current places, and return their cluster assignments."""
    places = materialize(
        get_latest_measures(place_raw).select("id", "category", *MEASURES)
    )
    complete_places = places.dropna(subset=MEASURES)
    scaler = Scaler.fit(complete_places)
    with cached(_encode_features(complete_places, scaler)) as points:
        candidates = kmeans.sample_candidates(points, scaler, clusters, seed, effort)
        if not (k := min(clusters, len(candidates.flags))):
            log.warning("no place has complete features, so no cluster model was saved")
            return places.select("id", lit(None).cast("int").alias("cluster"))
        model = kmeans.fit(points, scaler, candidates, [k], seed, effort)[k].model
    return (
        ClusterModel.load(warehouse.spark, _save_clusters(warehouse, model))
        .label(places)
        .select("id", "cluster")
    )


def refit_clusters(
    warehouse: Warehouse,
    place_raw: DataFrame,
    model: ClusterModel,
    iterations: int = 10,
) -> DataFrame:
    """Refit a model's centroids on the current places, preserving cluster ids, and return them with cluster sizes."""
    cluster_sizes = []
    if model.clusters:
        result = kmeans.refit(
            materialize(_encode_features(get_latest_measures(place_raw), model.scaler)),
            model,
            iterations,
        )
        model = result.means
        cluster_sizes = result.sizes.tolist()
    centroids = read_input(
        warehouse.spark, _save_clusters(warehouse, model), "model_centroids"
    )
    size_by_cluster = map_from_arrays(
        typed_lit(model.clusters, "array<int>"),
        typed_lit(cluster_sizes, "array<bigint>"),
    )
    return centroids.withColumn("places", size_by_cluster[col("cluster")])


def select_cluster_count(
    warehouse: Warehouse,
    place_raw: DataFrame,
    scaler: Scaler,
    k_values: range = range(2, 9),
    seed: int = 0,
    effort: KMeansConfig = KMeansConfig(),
) -> DataFrame:
    """Fit a model for each k in shared passes over the data, and save the one with the best separation score."""
    points = materialize(_encode_features(get_latest_measures(place_raw), scaler))
    candidates = kmeans.sample_candidates(points, scaler, max(k_values), seed, effort)
    valid_k_values = [k for k in k_values if k < len(candidates.flags)]
    fits = kmeans.fit(points, scaler, candidates, valid_k_values, seed, effort)
    best_k = max(fits, key=lambda k: fits[k].separation, default=None)
    if fits:
        log.info(
            "separation by number of clusters: %s",
            {k: fit.separation for k, fit in fits.items()},
        )
        _save_clusters(warehouse, fits[best_k].model)
    assignments = (
        points.select(
            lit(k),
            "id",
            nearest_centroid_index(fit.model.distances()),
            lit(fit.separation),
        )
        for k, fit in fits.items()
    )
    empty_df = create_empty_df(
        warehouse.spark,
        {"k": "int", "id": "bigint", "cluster": "int", "separation": "double"},
    )
    return reduce(DataFrame.union, assignments, empty_df).withColumn(
        "chosen", col("k") == best_k
    )


def _encode_features(places: DataFrame, scaler: Scaler) -> DataFrame:
    return scaler.encode(places.filter(scaler.is_complete())).select(
        "id", "flag", *scaler.scaled_names
    )


def _save_clusters(warehouse: Warehouse, model: ClusterModel) -> str:
    model_dir = warehouse.save_model(
        CLUSTER_MODEL, partial(model.save, warehouse.spark)
    )
    log.info(
        "saved %d clusters over %d columns in %s",
        len(model.clusters),
        len(model.scaler.columns),
        model_dir,
    )
    return model_dir


def train_forecast(
    warehouse: Warehouse, readings: DataFrame, test_start: datetime
) -> DataFrame:
    """Train on the readings before `test_start`, and return the remaining readings with their predictions."""
    is_test = col(TIMESTAMP_COLUMN) >= timestamp_lit(test_start)
    labeled = settled_readings(readings, ["waiting"]).filter("waiting is not null")
    model_dir = warehouse.save_model(
        FORECAST_MODEL, partial(QueueForecast.train, labeled.filter(~is_test))
    )
    model = QueueForecast.load(warehouse.spark, model_dir)
    predictions = materialize(
        model.predict(labeled.filter(is_test), like=readings.filter(is_test))
    )
    errors = predictions.agg(
        *(
            avg(F.abs(col("waiting") - estimate))
            for estimate in (col("predicted"), model.mean)
        )
    )
    log.info(
        "mean absolute error %s; always predicting the mean gives %s", *errors.first()
    )
    return predictions


def train_categories(
    warehouse: Warehouse,
    place_raw: DataFrame,
    seed: int = 0,
    hashes: int = NUM_HASH_FEATURES,
) -> DataFrame:
    """Fit the category classifier on the 'train' split, and predict for 'train', 'test' and 'fill' (unlabeled)."""
    places = current_places(place_raw).withColumn(
        "category", nullif(main_category("category_name"), lit(""))
    )
    is_test = deterministic_uniform(lit(seed), col("id")) < TEST_FRACTION
    split = when(isnull("category"), "fill").when(is_test, "test").otherwise("train")
    places = materialize(
        places.select(
            "id", "category", split.alias("split"), "place_name", "hourly_visit"
        )
    )
    model = CategoryModel.train(places.filter("split = 'train'"), hashes)
    warehouse.save_model(CATEGORY_MODEL, partial(model.save, warehouse.spark))
    predictions = materialize(model.predict(places).drop("place_name", "hourly_visit"))
    (accuracy,) = (
        predictions.filter("split = 'test'")
        .selectExpr("avg(int(predicted <=> category))")
        .first()
    )
    log.info("accuracy on the test places: %s", accuracy)
    return predictions
