"""Statistics, rankings and map views of the published places."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    grouping_id,
    least,
    max_by,
    posexplode,
    struct,
    when,
)

from placeflow.functions import geo
from placeflow.functions.scores import STRATEGIES
from placeflow.functions.values import mean_of
from placeflow.operators.dedupe import top_n_per_key
from placeflow.operators.density import dense_areas
from placeflow.operators.proximity import best_within
from placeflow.operators.sequence import Sequence, descending
from placeflow.operators.skew import salted_join

FILTER_LEVELS = ["region", "city", "category"]
ZOOM_LEVELS = (0, 1, 2)


def region_stats(app_places: DataFrame) -> DataFrame:
    """Roll up counts and averages by region, city and category. `depth` is the number of grouping columns in a row."""
    rating = when(col("rating") > 0, col("rating"))
    avg_rating = mean_of(F.sum(rating), count(rating))
    return _aggregate_with_subtotals(
        app_places, places=count("*"), avg_waiting=avg("waiting"), avg_rating=avg_rating
    )


def compute_search_stats(searches: DataFrame, app_places: DataFrame) -> DataFrame:
    """Roll up searches, distinct users and distinct places by region, city and category, as in `region_stats`.

    Each `search_id` counts once. Searches with no place, or a place missing from the app, are grouped under null.
    """
    # Pre-aggregation reduces a popular place to one row per user; the salted join handles the remaining skew.
    search_counts = searches.groupBy("restaurant_id", "user_id").agg(
        count_distinct("search_id").alias("count")
    )
    places = app_places.select("restaurant_id", *FILTER_LEVELS)
    enriched = salted_join(
        search_counts,
        places,
        ["restaurant_id"],
        "left",
        salt_by="user_id",
        like=searches,
    )
    return _aggregate_with_subtotals(
        enriched,
        searches=F.sum("count"),
        users=count_distinct("user_id"),
        places=count_distinct("restaurant_id"),
    )


def _aggregate_with_subtotals(rows: DataFrame, **metrics: Column) -> DataFrame:
    depth = (len(FILTER_LEVELS) - bit_count(grouping_id())).alias("depth")
    aggregated = rows.rollup(*FILTER_LEVELS).agg(
        depth, *(metric.alias(name) for name, metric in metrics.items())
    )
    return aggregated.select("depth", *FILTER_LEVELS, *metrics)


def top_places(app_places: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the highest-scoring places for each city and strategy."""
    group_keys = ["region", "city", "strategy"]
    scored = _unpivot_strategy_scores(app_places).filter("score is not null")
    top = top_n_per_key(
        scored, group_keys, [desc("score"), "restaurant_id"], top_n, "place_no"
    )
    return top.select(
        *group_keys, "place_no", "restaurant_id", "name", "score", "waiting"
    )


def strategy_ranks(app_places: DataFrame) -> DataFrame:
    """Rank fully scored places nationwide under each strategy, and compute the spread of each place's ranks."""
    scored = _unpivot_strategy_scores(
        app_places.filter(
            " and ".join(f"rec_{strategy} is not null" for strategy in STRATEGIES)
        )
    )
    unscaled_score = (col("score") * 10 ** scored.schema["score"].dataType.scale).cast(
        "bigint"
    )
    ranked = (
        Sequence.of(scored, ["strategy"], [descending(unscaled_score)])
        .rank("rank", "restaurant_id")
        .rows
    )
    aliases = {strategy: f"{strategy}_rank" for strategy in STRATEGIES}
    ranks = ranked.groupBy("restaurant_id").agg(
        *(
            F.max(when(col("strategy") == strategy, col("rank"))).alias(name)
            for strategy, name in aliases.items()
        )
    )
    return ranks.withColumn(
        "rank_spread", greatest(*aliases.values()) - least(*aliases.values())
    )


def _unpivot_strategy_scores(app_places: DataFrame) -> DataFrame:
    stack_args = ", ".join(f"'{strategy}', rec_{strategy}" for strategy in STRATEGIES)
    return app_places.selectExpr(
        "*", f"stack({len(STRATEGIES)}, {stack_args}) as (strategy, score)"
    )


def build_map_tiles(app_places: DataFrame) -> DataFrame:
    """Aggregate places into grid tiles of 1, 0.1 and 0.01 degrees."""
    tile_exprs = (
        f"struct({zoom} as zoom, int(floor(x * {10**zoom})) as tile_x, int(floor(y * {10**zoom})) as tile_y)"
        for zoom in ZOOM_LEVELS
    )
    tiled = _get_geolocated_places(app_places).selectExpr(
        "*", f"inline(array({', '.join(tile_exprs)}))"
    )
    return tiled.groupBy("zoom", "tile_x", "tile_y").agg(
        count("*").alias("places"),
        mean_of(F.sum("x"), count("*")).alias("center_x"),
        mean_of(F.sum("y"), count("*")).alias("center_y"),
        avg("waiting").alias("avg_waiting"),
        max_by(
            "restaurant_id", struct("rec_balanced", descending("restaurant_id"))
        ).alias("best_id"),
    )


def nearby_alternatives(
    app_places: DataFrame, radius_m: float = 500.0, top_n: int = 3
) -> DataFrame:
    """For each place with a queue, find nearby places in its cluster with shorter queues, ranked by convenience."""
    places = _get_geolocated_places(app_places).filter(
        "cluster is not null and waiting is not null"
    )
    places = places.selectExpr(
        "restaurant_id as id",
        "cluster as kind",
        "at",
        "waiting as load",
        "-rec_convenience as cost",
    )
    matches = best_within(
        places.filter("load > 0").drop("cost"),
        places.filter("cost is not null"),
        radius_m,
        top_n,
    )
    return matches.select(
        "id", "at", posexplode("best").alias("position", "choice")
    ).select(
        col("id").alias("restaurant_id"),
        (col("position") + 1).alias("choice_no"),
        col("choice.id").alias("alternative_id"),
        col("choice.load").alias("alternative_waiting"),
        F.round(geo.great_circle_distance(col("at"), col("choice.at")))
        .cast("int")
        .alias("distance_m"),
    )


def find_dining_areas(
    app_places: DataFrame, radius_m: float = 100.0, min_places: int = 5
) -> DataFrame:
    """Cluster places by spatial density to find candidate search districts."""
    points = _get_geolocated_places(app_places).selectExpr("restaurant_id as id", "at")
    return dense_areas(points, radius_m, min_places).withColumnRenamed(
        "id", "restaurant_id"
    )


def _get_geolocated_places(app_places: DataFrame) -> DataFrame:
    x, y = col("x"), col("y")
    return app_places.filter(geo.has_valid_coordinates(x, y)).withColumn(
        "at", geo.point(x, y)
    )
