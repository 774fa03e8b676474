"""Exact top-N search within a radius, without an all-pairs join in each neighbourhood.

Each grid cell lists its top candidates (`offers`), and each query (a row of `seekers`) scans the lists of nearby cells.
If a list is truncated, every omitted candidate ranks after its last entry. A query descends into the cell's
subpartitions, split by both location and load, only if an omitted candidate could still improve its result. The work
per query therefore scales with the list size rather than the density of the area.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_repeat,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    explode,
    expr,
    flatten,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from placeflow.functions import geo
from placeflow.functions.values import floor_div
from placeflow.operators.dedupe import top_n_per_key
from placeflow.operators.grid import (
    SUBDIVISION_FACTOR,
    explode_to_nearby_cells,
    collect_top_n_per_key,
)
from placeflow.operators.reuse import materialize
from placeflow.operators.skew import salted_join

_MIN_LOAD_SENTINEL = -(1 << 62)


def best_within(
    seekers: DataFrame,
    offers: DataFrame,
    metres: float,
    wanted: int,
    list_size: int = 128,
) -> DataFrame:
    """For each row of `seekers`, find the top `wanted` offers within `metres` with the same `kind` and a lower `load`.

    Both inputs have `id`, `kind`, `at` (a point) and an integer `load`; offers are ranked by `cost`, then `id`.
    Returns the columns of `seekers` plus `best`, an array of structs of `cost`, `id`, `load` and `at`.
    `list_size` trades the number of iterations against work per iteration and does not affect the result.
    """
    radius = geo.chord_length(metres)
    cell_size, bucket_width = 2 * radius, None
    # Candidates are listed per `part`. Queries join on the parent key `asked` to get the lists of all its subpartitions.
    root_key = _partition_key(geo.cell(col("at"), cell_size), lit(_MIN_LOAD_SENTINEL))
    offers = offers.withColumns({"asked": root_key, "part": root_key})
    probes = explode_to_nearby_cells(seekers, "at", radius, "cell")
    probes = probes.withColumns(
        {"asked": _partition_key(col("cell"), lit(_MIN_LOAD_SENTINEL)), "best": array()}
    )
    result_dfs = []
    while True:
        candidate_lists = collect_top_n_per_key(
            offers,
            ["asked", "part"],
            ["cost", "id"],
            ["load", "at"],
            max(list_size, wanted),
        )
        state = materialize(
            _scan_candidate_lists(
                salted_join(probes, candidate_lists, ["asked"], salt_by="id"),
                cell_size,
                radius,
                wanted,
            )
        )
        result_dfs.append(state.filter(size("open") == 0).drop("open"))
        probes = state.withColumn("asked", explode("open")).drop("open")
        if probes.isEmpty():
            return reduce(DataFrame.unionByName, result_dfs)

        offers = _prune_candidates(
            offers.withColumn("asked", col("part")), probes, wanted
        )
        cell_size = cell_size / SUBDIVISION_FACTOR
        bucket_width = max(
            1, (bucket_width or _load_span(offers)) // SUBDIVISION_FACTOR
        )
        min_load = floor_div(col("load").cast("bigint"), bucket_width) * bucket_width
        offers = offers.withColumn(
            "part", _partition_key(geo.cell(col("at"), cell_size), min_load)
        )


def _partition_key(cell: Column, min_load: Column) -> Column:
    return struct("kind", cell.alias("cell"), min_load.alias("least_load"))


def _scan_candidate_lists(
    probed_lists: DataFrame, cell_size: float, radius: float, wanted: int
) -> DataFrame:
    """Return each query's `best` matches so far and the `open` partitions whose omitted candidates may improve them."""

    def append_if_eligible(acc: Column, offer: Column) -> Column:
        is_eligible = (
            (size(acc) < wanted)
            & (offer.load < col("load"))
            & geo.within_distance(offer.at, col("at"), radius)
        )
        return when(is_eligible, array_append(acc, offer)).otherwise(acc)

    may_match = expr("part.least_load < load") & geo.cell_within_distance(
        col("at"), col("part.cell"), cell_size, radius
    )
    top_matches = aggregate(
        "members", array_repeat(get("members", 0), 0), append_if_eligible
    )
    last = element_at("members", -1)
    cursor = when(
        may_match & col("crowded"),
        struct("part", struct(last.cost, last.id).alias("after")),
    )
    matches = when(may_match, concat("best", top_matches)).otherwise(col("best"))
    scanned = probed_lists.withColumns({"found": matches, "unread": cursor})
    queries = scanned.groupBy("id", "kind", "at", "load").agg(
        F.slice(
            sort_array(array_distinct(flatten(collect_set("found")))), 1, wanted
        ).alias("best"),
        collect_list("unread").alias("open"),
    )
    cutoff = get("best", wanted - 1)
    open_cursors = F.filter(
        "open",
        lambda entry: cutoff.isNull() | (entry.after < struct(cutoff.cost, cutoff.id)),
    )
    return queries.withColumn("open", open_cursors["part"])


def _prune_candidates(offers: DataFrame, probes: DataFrame, wanted: int) -> DataFrame:
    """Keep the candidates in probed partitions, limited to the top `wanted` per kind, location and load.

    Subdivision cannot separate candidates that share all three, and only the top `wanted` of them can be selected.
    """
    probed_offers = salted_join(
        offers, probes.select("asked").distinct(), ["asked"], "semi", salt_by="id"
    )
    return materialize(
        top_n_per_key(probed_offers, ["kind", "at", "load"], ["cost", "id"], wanted)
    )


def _load_span(offers: DataFrame) -> int:
    """Return the smallest power of `SUBDIVISION_FACTOR` greater than the range of `load`."""
    min_load, max_load = offers.agg(F.min("load"), F.max("load")).first()
    span = 1
    while span <= max_load - min_load:
        span *= SUBDIVISION_FACTOR
    return span
