"""Restaurant clustering model: a list of feature columns, a scaler and centroids.

A place has a few numeric features and a one-hot encoded category. The one-hot columns' contribution to its distance
from a centroid depends only on the category and is precomputed, so cluster assignment costs the same for any number
of categories.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    expr,
    get,
    lit,
    stddev_pop,
    struct,
    when,
)

from placeflow.functions.values import typed_lit
from placeflow.functions.visits import DAY_PARTS
from placeflow.operators.reuse import collect_bounded
from placeflow.schemas import INPUT_SCHEMAS, conform_to_schema
from placeflow.sources.inputs import input_path, read_input

NULLABLE_MEASURES = ["base_population", "quality_score"]
MEASURES = [*NULLABLE_MEASURES, *DAY_PARTS]
FLAG_PREFIX = "category_"
MAX_COLUMNS = 100_000
MAX_COORDINATES = 1_000_000


@dataclass(frozen=True, eq=False)
class Scaler:
    """Standardizes features as (raw - center) / spread. `columns` lists them in training order."""

    columns: list[str]
    center: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, column_stats: list[tuple[str, float, float]]) -> Self:
        """Build a scaler from (name, center, spread) tuples. Constant columns (spread 0) are only centered."""
        centers = np.array([center for _, center, _ in column_stats], float)
        spreads = np.array([spread or 1.0 for _, _, spread in column_stats], float)
        return cls([name for name, _, _ in column_stats], centers, spreads)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        rows = _load_model_rows(spark, folder, "model_columns", MAX_COLUMNS)
        rows.sort(key=lambda row: (row.column_no, row.column_name))
        return cls.of(
            [
                (row.column_name, row.center, row.spread)
                for row in rows
                if row.column_name != "id"
            ]
        )

    @classmethod
    def fit(cls, places: DataFrame) -> Self:
        """Fit zero-mean, unit-variance scaling for each numeric feature and each observed category's one-hot column."""
        agg_exprs = (
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in MEASURES
        )
        total, *stats = places.agg(F.count("*"), *agg_exprs).first()
        column_stats = [
            (name, mean or 0.0, varies and std)
            for name, (mean, std, varies) in zip(MEASURES, stats)
        ]
        counts = places.filter("category is not null").groupBy("category").count()
        for category, count in sorted(
            collect_bounded(
                counts, MAX_COLUMNS - len(MEASURES), "the list of categories"
            )
        ):
            frequency = count / total
            column_stats.append(
                (
                    FLAG_PREFIX + category,
                    frequency,
                    (frequency * (1 - frequency)) ** 0.5,
                )
            )
        return cls.of(column_stats)

    @cached_property
    def measure_positions(self) -> list[int]:
        return [
            position for position, name in enumerate(self.columns) if name in MEASURES
        ]

    @cached_property
    def flag_positions(self) -> list[int]:
        return [
            position
            for position, name in enumerate(self.columns)
            if name.startswith(FLAG_PREFIX)
        ]

    @cached_property
    def scaled_names(self) -> list[str]:
        return [
            f"scaled_{self.columns[position]}" for position in self.measure_positions
        ]

    def scale(self, raw: np.ndarray | float) -> np.ndarray:
        return (raw - self.center) / self.spread

    def is_complete(self) -> Column:
        """Return whether all numeric features that the model uses are non-null."""
        not_null_checks = [
            f"{name} is not null" for name in NULLABLE_MEASURES if name in self.columns
        ]
        return expr(" and ".join(not_null_checks) or "true")

    def vector(self) -> Column:
        """Build a place's scaled feature vector. Columns missing from the data default to 0 before scaling."""
        features = []
        for position, (name, off, on) in enumerate(
            zip(self.columns, self.scale(0).tolist(), self.scale(1).tolist())
        ):
            if name in MEASURES:
                features.append(self._scaled_measure(position))
            elif name.startswith(FLAG_PREFIX):
                features.append(
                    when(
                        col("category") == name.removeprefix(FLAG_PREFIX), on
                    ).otherwise(off)
                )
            else:
                features.append(lit(off))
        return array(*features).cast("array<double>")

    def encode(self, places: DataFrame) -> DataFrame:
        """Add the compact form of `vector`: the `scaled_names` and `flag`, a 1-based category index (0 for none).

        Null numeric features become NaN, which propagates through sums like null but needs no check in generated code.
        """
        categories = [
            self.columns[position].removeprefix(FLAG_PREFIX)
            for position in self.flag_positions
        ]
        flag = array_position(typed_lit(categories, "array<string>"), col("category"))
        scaled = (
            coalesce(self._scaled_measure(position), lit(np.nan))
            for position in self.measure_positions
        )
        return places.withColumns(
            dict(
                zip(self.scaled_names, scaled), flag=coalesce(flag.cast("int"), lit(0))
            )
        )

    def _scaled_measure(self, position: int) -> Column:
        return (col(self.columns[position]) - float(self.center[position])) / float(
            self.spread[position]
        )


@dataclass(frozen=True, eq=False)
class ClusterModel:
    """`centroids` has one row per id in `clusters` (sorted ascending), and one scaled coordinate per scaler column."""

    scaler: Scaler
    clusters: list[int]
    centroids: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Read `model_columns` and `model_centroids`. Missing coordinates default to 0; unknown columns are ignored."""
        scaler = Scaler.load(spark, folder)
        rows = _load_model_rows(spark, folder, "model_centroids", MAX_COORDINATES)
        lookup = {(row.cluster, row.column_name): row.coordinate for row in rows}
        clusters = sorted({row.cluster for row in rows})
        coordinates = [
            lookup.get((cluster, name), 0.0)
            for cluster in clusters
            for name in scaler.columns
        ]
        return cls(
            scaler,
            clusters,
            np.array(coordinates).reshape(len(clusters), len(scaler.columns)),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        scaler = self.scaler
        columns = [
            pa.array(scaler.columns, pa.string()),
            np.arange(len(scaler.columns)),
            scaler.center,
            scaler.spread,
        ]
        centroids = [
            np.repeat(np.array(self.clusters, int), len(scaler.columns)),
            pa.array(scaler.columns * len(self.clusters), pa.string()),
            self.centroids.ravel(),
        ]
        for name, values in {
            "model_columns": columns,
            "model_centroids": centroids,
        }.items():
            df = spark.createDataFrame(
                pa.table(values, names=list(INPUT_SCHEMAS[name]))
            )
            conform_to_schema(df, INPUT_SCHEMAS[name]).coalesce(1).write.parquet(
                input_path(folder, name)
            )

    @cached_property
    def measure_coordinates(self) -> np.ndarray:
        return self.centroids[:, self.scaler.measure_positions]

    @cached_property
    def flag_distances(self) -> np.ndarray:
        """Squared distances over all columns except the numeric features, indexed by `flag` and centroid."""
        off_terms, on_terms = (
            (self.scaler.scale(raw) - self.centroids) ** 2 for raw in (0, 1)
        )
        baseline = np.delete(off_terms, self.scaler.measure_positions, axis=1).sum(1)
        return np.vstack(
            [
                baseline,
                baseline + (on_terms - off_terms)[:, self.scaler.flag_positions].T,
            ]
        )

    def distances(self) -> Column:
        """Return the squared distance from an encoded place to each centroid."""
        distances = []
        for centroid, by_flag in zip(
            self.measure_coordinates.tolist(), self.flag_distances.T.tolist()
        ):
            terms = (
                f"pow({name} - double('{coord!r}'), 2)"
                for name, coord in zip(self.scaler.scaled_names, centroid)
            )
            distances.append(
                expr(" + ".join(terms) or "0")
                + get(typed_lit(by_flag, "array<double>"), "flag")
            )
        return array(*distances).cast("array<double>")

    def label(self, places: DataFrame) -> DataFrame:
        """Add the nearest `cluster` (lowest id on ties) and `squared_distance`; null if a numeric feature is null."""
        nearest = get(
            typed_lit(self.clusters, "array<int>"), nearest_centroid_index("_distances")
        )
        distances = when(self.scaler.is_complete(), self.distances())
        distances_df = self.scaler.encode(places).withColumn("_distances", distances)
        min_distance = array_min("_distances")
        return distances_df.select(
            *places.columns,
            nearest.alias("cluster"),
            min_distance.alias("squared_distance"),
        )


def nearest_centroid_index(distances: Column | str) -> Column:
    """Return the zero-based index of the minimum distance, taking the first on ties."""
    return array_position(distances, array_min(distances)).cast("int") - 1


def _load_model_rows(
    spark: SparkSession, folder: str, table_name: str, limit: int
) -> list:
    try:
        df = read_input(spark, folder, table_name)
    except AnalysisException as error:
        raise FileNotFoundError(
            f"the cluster model in {folder} lacks its {table_name}"
        ) from error
    return collect_bounded(df, limit, table_name)
