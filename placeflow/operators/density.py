"""Exact grid-based density clustering (DBSCAN), following Gan and Tao, "DBSCAN Revisited".

Cells are sized so that any two points in the same cell are neighbours. All points in a dense cell are therefore
connected core points, and the cell collapses to a single graph node without pairwise comparisons. Sparse cells hold
only a few points each, so finding the neighbours of those points takes time linear in the input.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    lit,
    when,
)

from placeflow.functions import geo
from placeflow.operators.components import connected_components
from placeflow.operators.grid import (
    SUBDIVISION_FACTOR,
    explode_to_nearby_cells,
    collect_top_n_per_key,
)
from placeflow.operators.reuse import materialize
from placeflow.operators.skew import salted_join


def dense_areas(
    points: DataFrame, metres: float, min_points: int, list_size: int = 32
) -> DataFrame:
    """Cluster (`id`, `at`) points and return (`id`, `kind`, `area_id`), where `kind` is 'core', 'border' or 'alone'.

    `area_id` is the smallest core point id in the area. A border point takes the smallest adjacent `area_id`.
    `list_size` trades the number of iterations against work per iteration and does not affect the result.
    """
    radius = geo.chord_length(metres)
    cell_size = radius / math.sqrt(3) * (1 - 1e-6)
    points = materialize(
        _with_node_ids(
            points.withColumn("cell", geo.cell(col("at"), cell_size)), min_points
        )
    )
    sparse_points = materialize(_classify_sparse_points(points, radius, min_points))

    neighbours = sparse_points.select("id", "core", explode("touches").alias("node"))
    neighbours = neighbours.join(
        sparse_points.filter("not core").select(col("id").alias("node")), "node", "anti"
    )
    edges = _find_connected_cells(
        points.filter("dense").select("node", "id", "at", "cell"),
        cell_size,
        radius,
        list_size,
    )
    areas = connected_components(
        edges.union(neighbours.filter("core").select("id", "node"))
    )

    area_id = coalesce("root", "node")
    near_core = (
        neighbours.join(areas, "node", "left")
        .groupBy("id", "core")
        .agg(F.min(area_id).alias("area_id"))
    )
    kind = when(col("core"), "core").when(~col("core"), "border").otherwise("alone")
    sparse_labels = (
        sparse_points.select("id")
        .join(near_core, "id", "left")
        .select("id", kind.alias("kind"), "area_id")
    )
    dense_labels = salted_join(
        points.filter("dense"), areas, ["node"], "left", salt_by="id"
    )
    return sparse_labels.union(dense_labels.select("id", lit("core"), area_id))


def _with_node_ids(points: DataFrame, min_points: int) -> DataFrame:
    """Add a `dense` flag and a `node` id: the cell's smallest id if it is dense, otherwise the point's own id."""
    cells = points.groupBy("cell").agg(
        F.min("id").alias("node"), count("*").alias("size")
    )
    joined = salted_join(
        points, cells.filter(col("size") >= min_points), ["cell"], "left", salt_by="id"
    )
    return joined.selectExpr(
        "id", "at", "cell", "node is not null as dense", "coalesce(node, id) as node"
    )


def _classify_sparse_points(
    points: DataFrame, radius: float, min_points: int
) -> DataFrame:
    """Return a `core` flag and the bounded set of adjacent nodes (`touches`) for each point in a sparse cell."""
    sparse_points = points.filter("not dense").selectExpr(
        "id as loose_id", "at as loose_at"
    )
    all_points = points.withColumn("block", geo.cell(col("at"), 2 * radius))
    pairs = salted_join(
        all_points,
        explode_to_nearby_cells(sparse_points, "loose_at", radius, "block"),
        ["block"],
        salt_by="id",
    )
    neighbours = pairs.filter(
        geo.within_distance(col("at"), col("loose_at"), radius)
    ).groupBy(col("loose_id").alias("id"))
    return neighbours.agg(
        (count("*") >= min_points).alias("core"), collect_set("node").alias("touches")
    )


def _find_connected_cells(
    points: DataFrame, cell_size: float, radius: float, list_size: int
) -> DataFrame:
    """Return the node id pairs of dense cells that have points within `radius` of each other.

    Cells are compared using at most `list_size` points each. If there is no match and either list was truncated, both
    cells are subdivided and their subcells are compared in the same way.
    """
    cells = collect_top_n_per_key(points, ["node", "cell"], ["id"], ["at"], list_size)
    cells = cells.withColumn("centre", geo.cell_centre(col("cell"), cell_size))
    other_cells = _with_other_prefix(cells).withColumn(
        "block", geo.cell(col("other_centre"), 4 * radius)
    )
    pairs = (
        explode_to_nearby_cells(cells, "centre", 2 * radius, "block")
        .join(other_cells, "block")
        .filter("node < other_node")
    )
    is_connected = exists(
        "members",
        lambda a: exists(
            "other_members", lambda b: geo.within_distance(a.at, b.at, radius)
        ),
    )
    edge_columns = ["node", "other_node"]
    edge_dfs = []
    while True:
        pairs = pairs.filter(
            geo.cells_within_distance(col("cell"), col("other_cell"), cell_size, radius)
        )
        is_truncated = expr("crowded or other_crowded as partial")
        compared = materialize(
            pairs.select(
                *edge_columns,
                "cell",
                "other_cell",
                is_connected.alias("touch"),
                is_truncated,
            )
        )
        edge_dfs.append(compared.filter("touch").select(*edge_columns).distinct())
        unresolved = compared.filter("partial and not touch").join(
            edge_dfs[-1], edge_columns, "anti"
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, edge_dfs)

        cell_size /= SUBDIVISION_FACTOR
        points = _subdivide_cells(
            points,
            unresolved.select(explode(array("cell", "other_cell")).alias("cell")),
            cell_size,
        )
        subcells = collect_top_n_per_key(
            points, ["node", "whole", "cell"], ["id"], ["at"], list_size
        )
        parent_pairs = unresolved.selectExpr(
            "cell as whole", "other_cell as other_whole"
        )
        pairs = parent_pairs.join(subcells, "whole").join(
            _with_other_prefix(subcells), "other_whole"
        )


def _subdivide_cells(
    points: DataFrame, cells: DataFrame, cell_size: float
) -> DataFrame:
    """Assign each distinct position in `cells` to a finer `cell`, keeping the parent cell in `whole`."""
    matched = salted_join(points, cells.distinct(), ["cell"], "semi", salt_by="id")
    positions = matched.groupBy("node", col("cell").alias("whole"), "at").agg(
        F.min("id").alias("id")
    )
    return materialize(positions.withColumn("cell", geo.cell(col("at"), cell_size)))


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))
