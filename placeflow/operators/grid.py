"""Grid indexing with bounded per-cell member lists, used by the exact spatial searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
)

from placeflow.functions import geo
from placeflow.operators.dedupe import top_n_per_key

# Number of subcells per axis when a cell is subdivided. A power of two keeps subcells nested within their parent.
SUBDIVISION_FACTOR = 4


def collect_top_n_per_key(
    df: DataFrame, keys: list[str], order_by: list[str], fields: list[str], n: int
) -> DataFrame:
    """Collect the first `n` rows per key into the sorted struct array `members`; `crowded` flags truncated lists."""
    grouped = top_n_per_key(df, keys, order_by, n + 1).groupBy(*keys)
    members = sort_array(collect_list(struct(*order_by, *fields)))
    return grouped.agg(
        F.slice(members, 1, n).alias("members"), (count("*") > n).alias("crowded")
    )


def explode_to_nearby_cells(
    df: DataFrame, point_column: str, radius: float, cell_column: str
) -> DataFrame:
    """Replicate each row to every cell of side `2 * radius` within `radius` of its point (at most eight)."""
    corners = df.withColumn("_corner", explode(sequence(lit(0), lit(7))))
    cells = corners.withColumn(
        cell_column, geo.corner_cell(col(point_column), 2 * radius, col("_corner"))
    )
    return cells.filter(
        geo.cell_within_distance(
            col(point_column), col(cell_column), 2 * radius, radius
        )
    ).drop("_corner")
