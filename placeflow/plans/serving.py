"""Build the serving rows for the map, and the dashboard tables derived from the same sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    isnull,
    lit,
    size,
    split_part,
    struct,
    when,
)

from placeflow.functions.text import address_word, leaf_category, raw_leaf_category
from placeflow.models.clusters import ClusterModel
from placeflow.plans.crawls import current_places
from placeflow.plans.features import (
    get_latest_measures,
    hour_column_exprs,
    with_visit_levels,
)
from placeflow.plans.waiting import get_latest_readings
from placeflow.schemas import APP_SCORE_TYPE, HOUR_COLUMNS, MAP_SCHEMA, SCORE_COLUMNS

# Size limits, in bytes, of the serving database's text columns.
MAX_TEXT_LENGTHS = {
    "name": 50,
    "region": 50,
    "city": 50,
    "category": 50,
    "phone": 50,
    "image_url": 500,
    "address": 300,
}


def get_clustered_places(place_raw: DataFrame, model: ClusterModel) -> DataFrame:
    """Return each place's current row with its `cluster`, avoiding a join with the feature table."""
    return model.label(get_latest_measures(place_raw))


def get_latest_scores(readings: DataFrame) -> DataFrame:
    """Return each place's latest reading, with scores cast to the app's type. Scores that do not fit become null."""
    latest = get_latest_readings(readings, ["waiting", *SCORE_COLUMNS])
    return latest.withColumns(
        {name: col(name).try_cast(APP_SCORE_TYPE) for name in SCORE_COLUMNS}
    )


def get_scored_places(place_raw: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the current rows of the places that have been scored."""
    return current_places(place_raw).join(readings.select("id").distinct(), "id")


def build_map_rows(places: DataFrame, scores: DataFrame) -> DataFrame:
    """Build serving rows for places with scores. Both inputs must be unique by id; `places` must include the cluster."""
    return _join_scores(with_map_text_fields(places), scores)


def with_map_text_fields(places: DataFrame) -> DataFrame:
    """Add the map's text fields to crawled rows."""
    return places.withColumns(_map_text_columns())


def build_dashboard_rows(places: DataFrame, scores: DataFrame) -> DataFrame:
    """Like `build_map_rows`, but missing address parts are empty strings and the category is taken verbatim."""
    overrides = {
        "region": split_part("address_name", lit(" "), lit(1)),
        "city": split_part("address_name", lit(" "), lit(2)),
        "category": raw_leaf_category("category_name"),
    }
    return _join_scores(places.withColumns(_map_text_columns() | overrides), scores)


def _map_text_columns() -> dict[str, Column]:
    return {
        "name": col("place_name"),
        "region": address_word("address_name", 0),
        "city": address_word("address_name", 1),
        "category": leaf_category("category_name"),
        "image_url": col("img_url"),
        "address": col("address_name"),
    }


def _join_scores(places: DataFrame, scores: DataFrame) -> DataFrame:
    return places.join(scores.select("id", "waiting", *SCORE_COLUMNS), "id").select(
        "id", *MAP_SCHEMA
    )


def find_oversized_text_fields(places: DataFrame) -> DataFrame:
    """Find map text fields that exceed the serving database's size limits."""
    size_exprs = (
        f"struct('{name}' as column_name, octet_length({name}) as byte_count, length({name}) as char_count, "
        f"{limit} as size_limit)"
        for name, limit in MAX_TEXT_LENGTHS.items()
    )
    field_sizes = with_map_text_fields(places).selectExpr(
        "id", f"inline(array({', '.join(size_exprs)}))"
    )
    return field_sizes.filter("byte_count > size_limit")


def build_app_extract(serving: DataFrame) -> DataFrame:
    """Return the serving rows keyed and sorted by the app's `restaurant_id`."""
    return serving.select(col("id").alias("restaurant_id"), *MAP_SCHEMA).orderBy(
        "restaurant_id"
    )


def publish_diff(serving: DataFrame, app_places: DataFrame) -> DataFrame:
    """Diff the serving rows against the app's rows: 'insert', 'update' (with changed columns), 'same' or 'stale'."""
    new = serving.select(
        col("id").alias("restaurant_id"), struct(*MAP_SCHEMA).alias("new")
    )
    old = app_places.select("restaurant_id", struct(*MAP_SCHEMA).alias("old"))
    column_diffs = array(
        *(
            expr(f"if(new.{name} <=> old.{name}, null, '{name}')")
            for name in sorted(MAP_SCHEMA)
        )
    )
    changed_columns = when(expr("new is null or old is null"), array()).otherwise(
        array_compact(column_diffs)
    )
    action = (
        when(isnull("old"), "insert")
        .when(isnull("new"), "stale")
        .when(size("changed_columns") > 0, "update")
        .otherwise("same")
    )
    joined = new.join(old, "restaurant_id", "full").withColumn(
        "changed_columns", changed_columns
    )
    return joined.select("restaurant_id", action.alias("action"), "changed_columns")


def visitors_by_category(places: DataFrame) -> DataFrame:
    """Return each place's 24 hourly visit levels and its leaf category."""
    categorised = with_visit_levels(places).withColumn(
        "category", raw_leaf_category("category_name")
    )
    return categorised.selectExpr("id", *hour_column_exprs(), "category")


def compute_category_hour_curve(visitors: DataFrame) -> DataFrame:
    """Compute the mean visit level per category and hour. Aggregate first, so that only the totals are exploded."""
    hourly_totals = array(*(F.sum(name) for name in HOUR_COLUMNS))
    by_category = visitors.groupBy("category").agg(
        count("*").alias("places"), hourly_totals.alias("totals")
    )
    return by_category.selectExpr(
        "*", "posexplode(totals) as (local_hour, total)"
    ).selectExpr(
        "category",
        "local_hour",
        "places",
        "total / places as avg_level",
        "local_hour + 1 = array_position(totals, array_max(totals)) as is_peak",
    )
