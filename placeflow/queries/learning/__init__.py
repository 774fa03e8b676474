"""Model training and place matching queries."""

from pyspark.sql import DataFrame, SparkSession

from placeflow.jobs import training
from placeflow.models.clusters import ClusterModel, Scaler
from placeflow.plans import matching
from placeflow.queries.setting import SEED, TEST_WEEK_START, new_warehouse
from placeflow.sources.inputs import read_input


def train_cluster_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a six-cluster model, and return each place's cluster assignment."""
    return training.train_clusters(
        new_warehouse(spark), read_input(spark, data_dir, "place_raw"), seed=SEED
    )


def refit_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the saved centroids with ten k-means iterations over today's places, preserving cluster IDs."""
    model = ClusterModel.load(spark, data_dir)
    return training.refit_clusters(
        new_warehouse(spark), read_input(spark, data_dir, "place_raw"), model
    )


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the places for k from 2 to 8 and flag the k with the best cluster separation."""
    scaler = Scaler.load(spark, data_dir)
    return training.select_cluster_count(
        new_warehouse(spark),
        read_input(spark, data_dir, "place_raw"),
        scaler,
        seed=SEED,
    )


def waiting_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last week's readings with predictions from a model trained on the preceding weeks."""
    return training.train_forecast(
        new_warehouse(spark),
        read_input(spark, data_dir, "waiting_readings"),
        TEST_WEEK_START,
    )


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of labeled and unlabeled places from their names and visit profiles."""
    return training.train_categories(
        new_warehouse(spark), read_input(spark, data_dir, "place_raw"), SEED
    )


def similar_places_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each place's five approximate nearest neighbors by feature similarity, nationwide."""
    return matching.find_similar_places(
        read_input(spark, data_dir, "place_raw"), Scaler.load(spark, data_dir)
    )


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find place IDs that refer to the same business, matching on phone or on name and address."""
    return matching.find_duplicate_listings(read_input(spark, data_dir, "place_raw"))
