"""Queries for place features, clusters and scores."""

from pyspark.sql import DataFrame, SparkSession

from placeflow.jobs.serve import refresh_features, refresh_scores
from placeflow.models.clusters import ClusterModel, Scaler
from placeflow.operators.reuse import materialize
from placeflow.plans import features, scoring
from placeflow.plans.serving import get_clustered_places
from placeflow.queries.setting import RUN_TIME, SEED, new_warehouse
from placeflow.sources import tables
from placeflow.sources.inputs import read_input


def static_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the feature table: popularity, quality, hourly visit levels and cluster for every place."""
    warehouse = new_warehouse(spark)
    model = ClusterModel.load(spark, data_dir)
    refresh_features(
        warehouse, read_input(spark, data_dir, "place_raw"), model, RUN_TIME
    )
    return warehouse.read(tables.FEATURES)


def day_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each crawled place's visits by daypart."""
    return features.day_parts(read_input(spark, data_dir, "place_raw"))


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each place's scaled feature vector for the saved cluster model."""
    return features.model_inputs(
        read_input(spark, data_dir, "place_raw"), Scaler.load(spark, data_dir)
    )


def cluster_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's nearest saved centroid and the squared distance to it."""
    clustered = get_clustered_places(
        read_input(spark, data_dir, "place_raw"), ClusterModel.load(spark, data_dir)
    )
    return clustered.select("id", "cluster", "squared_distance")


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the features of the places in each cluster."""
    model = ClusterModel.load(spark, data_dir)
    return features.build_cluster_profiles(
        features.build_place_features(read_input(spark, data_dir, "place_raw"), model)
    )


def cluster_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cluster transitions between each place's consecutive crawls."""
    return features.count_cluster_transitions(
        read_input(spark, data_dir, "place_raw"), ClusterModel.load(spark, data_dir)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each crawl's feature drift from the scaler's training data."""
    return features.compute_feature_drift(
        read_input(spark, data_dir, "place_raw"), Scaler.load(spark, data_dir)
    )


def realtime_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the score table for the current hour, sampling queue lengths around their expected values."""
    warehouse = new_warehouse(spark)
    refresh_scores(warehouse, _load_features(spark, data_dir), RUN_TIME, SEED)
    return warehouse.read(tables.SCORES)


def expected_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores for the current hour using expected queue lengths."""
    return scoring.compute_scores(
        materialize(
            scoring.select_scoring_features(_load_features(spark, data_dir), RUN_TIME)
        ),
        RUN_TIME,
    )


def hourly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each place's expected queue length and scores for every hour of the day, and flag its best hour."""
    return scoring.hourly_scores(materialize(_load_features(spark, data_dir)))


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_place_features(read_input(spark, data_dir, "place_raw"))
