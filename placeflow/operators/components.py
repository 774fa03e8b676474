"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond". The number of iterations is roughly logarithmic in
the size of the largest component. A node's neighbours are only aggregated to their minimum, never collected, so there
is no limit on node degree.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    least,
    posexplode,
)

from placeflow.functions.workers import pickle_by_value
from placeflow.operators.reuse import materialize
from placeflow.operators.skew import salted_join

EDGES_PER_CHUNK = 1_000_000


def connected_components(edges: DataFrame, edge_count: int | None = None) -> DataFrame:
    """Return (`node`, `root`) rows that map each node to the smallest node in its component.

    `edges` must have two bigint columns. Root nodes have no row of their own. If `edge_count` is given, the edges are
    coalesced to one full chunk per partition, which reduces the number of iterations.
    """
    num_partitions = None if edge_count is None else edge_count // EDGES_PER_CHUNK + 1
    directed_edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    directed_edges = _compress_local_paths(
        directed_edges.filter("node != root"), num_partitions
    )
    while num_partitions != 1 and not _has_converged(directed_edges):
        directed_edges = _compress_local_paths(
            _small_star(_large_star(directed_edges)), num_partitions
        )
    return directed_edges


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. each non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    return (
        endpoints.groupBy("end")
        .agg(expr("max(points) = 1 and count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("lowest")
    )
    joined = salted_join(
        edges.withColumnRenamed("root", "via"),
        min_neighbours,
        ["via"],
        "left",
        salt_by="node",
    )
    return joined.select("node", coalesce("lowest", "via").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours (at most one per chunk) to the smallest of them."""
    with_min_root = edges.withColumn(
        "lowest", F.min("root").over(Window.partitionBy("node"))
    )
    return with_min_root.selectExpr(
        "if(root = lowest, node, root) as node", "lowest as root"
    )


def _compress_local_paths(edges: DataFrame, num_partitions: int | None) -> DataFrame:
    """Apply path compression within each partition to reduce the number of iterations."""
    edges = (
        edges.distinct().coalesce(num_partitions)
        if num_partitions
        else edges.distinct()
    )
    return materialize(
        edges.mapInArrow(
            pickle_by_value(_compress_chunk_paths), "node bigint, root bigint"
        )
    )


def _compress_chunk_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= EDGES_PER_CHUNK:
            yield _find_local_components(pa.Table.from_batches(chunk))
            chunk = []
    if chunk:
        yield _find_local_components(pa.Table.from_batches(chunk))


def _find_local_components(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    src, dst = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    is_child = nodes != nodes[root]
    return pa.record_batch({"node": nodes[is_child], "root": nodes[root][is_child]})
