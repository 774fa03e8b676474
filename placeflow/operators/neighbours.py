"""Approximate nearest neighbours using beam search over a hierarchy of pivot layers.

Each layer is a pseudo-random subset of the next, `fan_out` times smaller, and the last holds all distinct vectors.
Every vector is assigned to its nearest pivot. In the next layer, a query is compared only with the vectors assigned to
its `beam` nearest pivots, so the work per vector and layer is constant. No layer is broadcast or collected.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    flatten,
    posexplode,
    sort_array,
)

from placeflow.functions.values import deterministic_uniform
from placeflow.functions.workers import pickle_by_value
from placeflow.operators.dedupe import top_n_per_key
from placeflow.operators.reuse import materialize
from placeflow.operators.skew import slice_count, salted_join

QUERIES_PER_GROUP = 20_000
DISTANCES_PER_BLOCK = 2_000_000


def find_nearest_neighbours(
    points: DataFrame, k: int, fan_out: int = 128, beam: int = 8
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each (`id`, `vector`) row.

    Returns (`id`, `nearest`), where `nearest` is a sorted array of structs of exact `squared_distance` and `id`.
    """
    # Deduplicate equal vectors into one site so they are searched once. Only their first k + 1 ids can be in a result.
    top_points = top_n_per_key(points, ["vector"], ["id"], k + 1)
    sites = materialize(
        top_points.groupBy("vector").agg(
            F.min("id").alias("site"), collect_list("id").alias("ids")
        )
    )
    num_sites, first_site = sites.agg(count("*"), F.min("site")).first()

    beam = max(beam, k + 1)
    probes = sites.selectExpr("*", "0 as choice", "0L as cell")
    num_cells = 1
    for layer_size in _layer_sizes(num_sites, fan_out):
        is_pivot = (deterministic_uniform(col("site")) < layer_size / num_sites) | (
            col("site") == first_site
        )
        pivots = probes.filter(is_pivot).withColumn("ids", array("site"))
        routed = materialize(
            sites.join(
                _search_probed_cells(
                    probes,
                    pivots,
                    beam,
                    _num_salt_buckets(sites, num_sites, num_cells, beam),
                ),
                "site",
            )
        )
        probes = routed.select(
            *sites.columns, posexplode("nearest.id").alias("choice", "cell")
        )
        num_cells = layer_size

    neighbours = _search_probed_cells(
        probes, probes, k + 1, _num_salt_buckets(sites, num_sites, num_cells, beam)
    )
    matched = salted_join(
        points,
        sites.join(neighbours, "site").select("vector", "nearest"),
        ["vector"],
        salt_by="id",
    )
    without_self = F.filter("nearest", lambda match: match.id != col("id"))
    return matched.select("id", F.slice(without_self, 1, k).alias("nearest"))


def _layer_sizes(num_sites: int, fan_out: int) -> list[int]:
    """Return the pivot layer sizes from top to bottom. The top layer is small enough for a brute-force search."""
    sizes = [num_sites]
    while sizes[0] > 4 * fan_out:
        sizes.insert(0, sizes[0] // fan_out)
    return sizes[:-1]


def _num_salt_buckets(
    sites: DataFrame, num_sites: int, num_cells: int, beam: int
) -> int:
    """Return the number of salt buckets per cell needed to keep query groups small and all tasks busy."""
    return math.ceil(
        max(num_sites * min(beam, num_cells) / QUERIES_PER_GROUP, slice_count(sites))
        / num_cells
    )


def _search_probed_cells(
    probes: DataFrame, targets: DataFrame, keep: int, num_buckets: int
) -> DataFrame:
    """Return the `keep` nearest targets for each site, searching only the cells that it probes."""
    queries = probes.selectExpr(
        "cell", f"pmod(hash(site), {num_buckets}) as share", "site", "vector"
    )
    replicated_targets = targets.filter("choice = 0").selectExpr(
        "cell as home",
        f"explode(sequence(0, {num_buckets - 1})) as copy",
        "ids as target_ids",
        "vector as target",
    )
    search_cell = pickle_by_value(_nearest_in_cell)
    groups = queries.groupBy("cell", "share").cogroup(
        replicated_targets.groupBy("home", "copy")
    )
    matches = groups.applyInArrow(
        lambda query_table, target_table: search_cell(query_table, target_table, keep),
        "site bigint, squared_distance array<double>, id array<bigint>",
    )
    candidates = flatten(collect_list(arrays_zip("squared_distance", "id")))
    return matches.groupBy("site").agg(
        F.slice(sort_array(candidates), 1, keep).alias("nearest")
    )


def _nearest_in_cell(seekers: pa.Table, targets: pa.Table, keep: int) -> pa.Table:
    schema = pa.schema(
        {
            "site": pa.int64(),
            "squared_distance": pa.list_(pa.float64()),
            "id": pa.list_(pa.int64()),
        }
    )
    if not len(seekers) or not len(targets):
        return schema.empty_table()
    id_lists = targets["target_ids"].combine_chunks()
    ids = id_lists.flatten().to_numpy()
    id_order = np.argsort(ids)
    ids, vectors = (
        ids[id_order],
        _to_matrix(targets["target"])[
            id_lists.value_parent_indices().to_numpy()[id_order]
        ],
    )
    queries = _to_matrix(seekers["vector"])
    squared_norms = (vectors**2).sum(1)
    blocks = np.array_split(
        queries, math.ceil(len(queries) * len(vectors) / DISTANCES_PER_BLOCK)
    )
    indices = np.concatenate(
        [
            _smallest_k_indices(squared_norms - 2 * block @ vectors.T, keep)
            for block in blocks
        ]
    )
    distances = ((queries[:, None, :] - vectors[indices]) ** 2).sum(2)
    offsets = np.arange(0, indices.size + 1, indices.shape[1], dtype=np.int32)
    list_columns = [
        pa.ListArray.from_arrays(offsets, values.ravel())
        for values in (distances, ids[indices])
    ]
    return pa.table([seekers["site"], *list_columns], schema=schema)


def _smallest_k_indices(scores: np.ndarray, keep: int) -> np.ndarray:
    """Return the indices of each row's `keep` smallest scores, breaking ties by lowest index. Mutates `scores`."""
    indices = np.empty((len(scores), min(keep, scores.shape[1])), int)
    for column in indices.T:
        column[:] = scores.argmin(1)
        scores[np.arange(len(scores)), column] = np.inf
    return indices


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values = vectors.combine_chunks().flatten().to_numpy()
    return values.reshape(len(vectors), len(values) // len(vectors))
