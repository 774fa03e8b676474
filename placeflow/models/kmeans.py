"""k-means over encoded places, initialized with k-means|| (Bahmani et al., 2012).

Spark ML's k-means cannot warm-start from saved centroids, and its initialization depends on the partitioning. Here all
sampling is based on hashes of the place id. Each iteration is a single aggregation over all places that updates several
models at once and returns one row per model, cluster and category flag.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import count as count_from
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, lit

from placeflow.functions.values import deterministic_uniform
from placeflow.functions.workers import pickle_by_value
from placeflow.models.clusters import MAX_COORDINATES, ClusterModel, Scaler
from placeflow.operators.reuse import collect_bounded
from placeflow.schemas import to_ddl

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class KMeansConfig:
    """Initialization and convergence settings for k-means.

    Initialization runs `draws` sampling rounds of `oversampling` candidates per cluster, then keeps the best of `tries`
    k-means++ runs over the candidates. Fitting converges when the fraction of places reassigned in an iteration is at
    most `tolerance`; at 0, every centroid is exactly the mean of its cluster. Otherwise it stops with a warning after
    `max_passes` iterations.
    """

    tolerance: float = 0.0
    max_passes: int = 200
    draws: int = 3
    oversampling: int = 16
    tries: int = 12


class Groups(NamedTuple):
    """Counts and sums of scaled measures for groups of places that share a category flag."""

    flags: np.ndarray
    counts: np.ndarray
    sums: np.ndarray

    def pick(self, indices: list[int]) -> "Groups":
        return Groups(*(values[indices] for values in self))


@dataclass(frozen=True)
class IterationResult:
    """The cluster `sizes` and `means` after assigning all places with `model`.

    `switched` counts the places reassigned since the previous iteration. `cost` is the sum of squared distances to the
    centroids.
    """

    model: ClusterModel
    means: ClusterModel
    sizes: np.ndarray
    switched: int
    cost: float


@dataclass(frozen=True)
class FitResult:
    """A fitted model, the Calinski-Harabasz index of its clusters, and whether it converged."""

    model: ClusterModel
    separation: float | None
    settled: bool


def refit(
    points: DataFrame, model: ClusterModel, max_iterations: int
) -> IterationResult:
    """Run Lloyd's algorithm from an existing model until the centroids converge or `max_iterations` is reached."""
    for _ in range(max_iterations):
        (result,) = _run_iteration(points, [(model, model)])
        if np.allclose(result.means.centroids, model.centroids, rtol=0, atol=1e-13):
            break
        model = result.means
    return result


def sample_candidates(
    points: DataFrame,
    scaler: Scaler,
    num_clusters: int,
    seed: int,
    config: KMeansConfig,
) -> Groups:
    """Sample distinct candidate centroids, each weighted by the number of places nearest to it.

    Returns more than `num_clusters` candidates if there are enough distinct points. Each round samples places in
    proportion to their squared distance from the nearest existing candidate.
    """
    columns = ["flag", *scaler.scaled_names]
    flag_squared_norms = np.append(0, scaler.spread[scaler.flag_positions] ** -2.0)
    schema = to_ddl(dict(points.dtypes) | {"nearest": "bigint", "distance": "double"})

    def assign_candidates(chosen: np.ndarray) -> DataFrame:
        return points.mapInArrow(
            partial(
                pickle_by_value(_assign_nearest_candidate),
                chosen=chosen,
                steps=flag_squared_norms,
            ),
            schema,
        )

    candidates = np.empty((0, len(columns)))
    for round_index in count_from():
        if round_index >= config.draws and len(candidates) > num_clusters:
            break
        sample_key = -F.log(
            deterministic_uniform(lit(seed), lit(round_index), col("id"))
        ) / col("distance")
        ranked = (
            assign_candidates(candidates)
            .filter("distance > 0")
            .orderBy(sample_key, "id")
            .select(*columns)
        )
        if not (sampled := ranked.take(config.oversampling * num_clusters)):
            break
        candidates = np.unique(np.vstack([candidates, sampled]), axis=0)
    weights = dict(assign_candidates(candidates).groupBy("nearest").count().collect())
    counts = np.array([weights[index] for index in range(len(candidates))])
    return Groups(
        candidates[:, 0].astype(int), counts, candidates[:, 1:] * counts[:, None]
    )


def fit(
    points: DataFrame,
    scaler: Scaler,
    candidates: Groups,
    cluster_counts: list[int],
    seed: int,
    config: KMeansConfig,
) -> dict[int, FitResult]:
    """Fit one model per cluster count over all places. No cluster count may exceed the number of candidates."""
    initial_models = [
        _init_centroids(scaler, candidates, k, seed, config.tries)
        for k in cluster_counts
    ]
    pending, fits = (
        _run_iteration(points, [(model, model) for model in initial_models]),
        {},
    )
    for iterations_left in reversed(range(config.max_passes)):
        results, pending = (
            _run_iteration(
                points,
                [
                    (prev.model, _reseed_empty_clusters(points, prev))
                    for prev in pending
                ],
            ),
            [],
        )
        for result in results:
            converged = bool(
                result.sizes.all()
                and result.switched <= config.tolerance * result.sizes.sum()
            )
            if iterations_left and not converged:
                pending.append(result)
                continue
            fits[len(result.sizes)] = FitResult(
                result.model, _calinski_harabasz_score(result), converged
            )
            if not converged:
                log.warning(
                    "%d clusters did not settle: %d places still move",
                    len(result.sizes),
                    result.switched,
                )
    return dict(sorted(fits.items()))


def _run_iteration(
    points: DataFrame, model_pairs: list[tuple[ClusterModel, ClusterModel]]
) -> list[IterationResult]:
    """Run one k-means iteration for every (previous, current) model pair in a single pass over the points."""
    if not model_pairs:
        return []
    tables = [
        (_distance_tables(previous), _distance_tables(model))
        for previous, model in model_pairs
    ]
    measures = model_pairs[0][1].scaler.scaled_names
    keys = ["model", "cluster", "flag"]
    stat_columns = ["places", "switched", "cost", *measures]
    schema = to_ddl(
        dict.fromkeys(keys, "bigint") | dict.fromkeys(stat_columns, "double")
    )
    aggregate_stats = partial(
        pickle_by_value(_aggregate_cluster_stats),
        tables=tables,
        names=keys + stat_columns,
    )
    sums = (
        points.select("flag", *measures)
        .mapInArrow(aggregate_stats, schema)
        .groupBy(*keys)
        .sum(*stat_columns)
    )
    totals = np.array(
        sorted(
            collect_bounded(sums, MAX_COORDINATES, "the table of clusters by category")
        ),
        float,
    )
    totals = totals.reshape(-1, len(keys + stat_columns))
    results = []
    for model_index, (_, model) in enumerate(model_pairs):
        stats = totals[totals[:, 0] == model_index]
        _, clusters, flags, counts, reassigned, cost = stats[:, :6].T
        means, sizes = _update_centroids(
            model, clusters.astype(int), Groups(flags.astype(int), counts, stats[:, 6:])
        )
        results.append(
            IterationResult(model, means, sizes, int(reassigned.sum()), cost.sum())
        )
    return results


def _aggregate_cluster_stats(
    batches: Iterator[pa.RecordBatch], tables: list[tuple], names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of the iteration statistics by cluster and flag, for each batch and model."""
    for batch in filter(len, batches):
        flags = batch["flag"].to_numpy()
        scaled = np.column_stack(batch.columns)[:, 1:]
        num_flags = flags.max() + 1
        for model_index, (previous, current) in enumerate(tables):
            distances = _distances(scaled, flags, *current)
            labels = distances.argmin(1)
            previous_labels = _distances(scaled, flags, *previous).argmin(1)
            group_keys, group_indices = np.unique(
                labels * num_flags + flags, return_inverse=True
            )
            stats = [
                np.ones(len(batch)),
                labels != previous_labels,
                distances.min(1),
                *scaled.T,
            ]
            keys = [
                np.full(len(group_keys), model_index),
                *np.divmod(group_keys, num_flags),
            ]
            yield pa.record_batch(
                [*keys, *(np.bincount(group_indices, stat) for stat in stats)],
                names=names,
            )


def _assign_nearest_candidate(
    batches: Iterator[pa.RecordBatch], chosen: np.ndarray, steps: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Append the index of the `nearest` candidate and the squared `distance` to it.

    `chosen` holds the candidates as (flag, measures) rows. If it is empty, every distance is 1.
    """
    for batch in filter(len, batches):
        points = np.column_stack(batch.drop_columns(["id"]).columns).astype(float)
        distances = (
            _point_distances(points, chosen, steps)
            if len(chosen)
            else np.ones((len(batch), 1))
        )
        yield batch.append_column(
            "nearest", pa.array(distances.argmin(1))
        ).append_column("distance", pa.array(distances.min(1)))


def _point_distances(
    points: np.ndarray, others: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """Return pairwise squared distances, exactly 0 for equal points. `steps` holds each flag's squared norm."""
    flags = points[:, :1].astype(int)
    other_flags = others[:, 0].astype(int)
    flag_distances = (steps[flags] + steps[other_flags]) * (flags != other_flags)
    return sum(
        (
            (points[:, [axis]] - others[:, axis]) ** 2
            for axis in range(1, others.shape[1])
        ),
        flag_distances,
    )


def _distance_tables(model: ClusterModel) -> tuple[np.ndarray, np.ndarray]:
    return model.measure_coordinates, model.flag_distances


def _distances(
    scaled: np.ndarray,
    flags: np.ndarray,
    centroids: np.ndarray,
    flag_distances: np.ndarray,
) -> np.ndarray:
    """Compute `ClusterModel.distances` in NumPy. In SQL, the centroids would be recompiled on every iteration."""
    return (
        sum(
            (scaled[:, [axis]] - coords) ** 2 for axis, coords in enumerate(centroids.T)
        )
        + flag_distances[flags]
    )


def _update_centroids(
    model: ClusterModel, labels: np.ndarray, groups: Groups
) -> tuple[ClusterModel, np.ndarray]:
    """Set each centroid to the mean of its assigned groups and return the new model and the cluster sizes.

    `labels` holds each group's centroid index. Empty clusters keep their centroid.
    """
    scaler = model.scaler
    num_clusters = len(model.clusters)
    flag_counts = np.zeros((num_clusters, len(scaler.flag_positions) + 1))
    sums = np.zeros((num_clusters, len(scaler.measure_positions)))
    np.add.at(flag_counts, (labels, groups.flags), groups.counts)
    np.add.at(sums, labels, groups.sums)
    sizes = flag_counts.sum(1, keepdims=True)
    flag_fractions = np.zeros_like(model.centroids)
    flag_fractions[:, scaler.flag_positions] = flag_counts[:, 1:] / np.maximum(sizes, 1)
    means = scaler.scale(flag_fractions)
    means[:, scaler.measure_positions] = sums / np.maximum(sizes, 1)
    return replace(
        model, centroids=np.where(sizes > 0, means, model.centroids)
    ), sizes.ravel().astype(int)


def _calinski_harabasz_score(result: IterationResult) -> float | None:
    means = result.means.centroids
    sizes = result.sizes
    within = result.cost - sizes @ ((means - result.model.centroids) ** 2).sum(1)
    if len(sizes) < 2 or sizes.sum() == len(sizes) or within <= 0:
        return None
    between = sizes @ ((means - np.average(means, axis=0, weights=sizes)) ** 2).sum(1)
    score = (between / (len(sizes) - 1)) / (within / (sizes.sum() - len(sizes)))
    # Round for reproducibility: the trailing digits depend on the order in which partial sums are merged.
    return float(f"{score:.12g}")


def _group_distances(model: ClusterModel, groups: Groups) -> np.ndarray:
    return np.maximum(
        _distances(
            groups.sums / groups.counts[:, None], groups.flags, *_distance_tables(model)
        ),
        0,
    )


def _build_model_from_centroids(scaler: Scaler, chosen: Groups) -> ClusterModel:
    num_clusters = len(chosen.flags)
    empty_model = ClusterModel(
        scaler, list(range(num_clusters)), np.zeros((num_clusters, len(scaler.columns)))
    )
    return _update_centroids(empty_model, np.arange(num_clusters), chosen)[0]


def _init_centroids(
    scaler: Scaler, candidates: Groups, num_clusters: int, seed: int, num_runs: int
) -> ClusterModel:
    """Run k-means++ on the weighted candidates `num_runs` times and return the lowest-cost model."""
    rng = np.random.default_rng([seed, num_clusters])
    runs = []
    for _ in range(num_runs):
        chosen = []
        weights = candidates.counts.astype(float)
        while len(chosen) < num_clusters:
            weights[chosen] = 0
            chosen.append(rng.choice(len(weights), p=weights / weights.sum()))
            model = _build_model_from_centroids(scaler, candidates.pick(chosen))
            weights = (
                candidates.counts * _group_distances(model, candidates).min(1) + 1e-300
            )
        cost = np.inf
        distances = _group_distances(model, candidates)
        while (new_cost := candidates.counts @ distances.min(1)) < cost:
            model, _ = _update_centroids(model, distances.argmin(1), candidates)
            cost = new_cost
            distances = _group_distances(model, candidates)
        runs.append((cost, model))
    return min(runs, key=lambda run: run[0])[1]


def _reseed_empty_clusters(points: DataFrame, result: IterationResult) -> ClusterModel:
    """Return the iteration's updated model, reseeding each empty cluster at the place farthest from any centroid."""
    model = result.means
    for empty_index in np.flatnonzero(result.sizes == 0):
        farthest_first = points.orderBy(array_min(model.distances()).desc(), "id")
        flag, *measures = farthest_first.select(
            "flag", *model.scaler.scaled_names
        ).first()
        centroids = model.centroids.copy()
        place = Groups(np.array([flag]), np.ones(1), np.array([measures]))
        centroids[empty_index] = _build_model_from_centroids(
            model.scaler, place
        ).centroids[0]
        model = replace(model, centroids=centroids)
    return model
