"""Track changes to places across crawls.

After deduplication, a place has at most one row per crawl date. Window partitions are therefore bounded by the number
of crawl dates, regardless of how many raw rows a place has.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    lag,
    lead,
    row_number,
    struct,
    when,
    xxhash64,
)

from placeflow.functions.values import typed_lit, surrogate_key
from placeflow.operators.dedupe import first_per_key, top_n_per_key
from placeflow.operators.reuse import collect_distinct_days

VERSIONED_COLUMNS = ["place_name", "category_name", "address_name", "phone", "rating"]


def with_record_ids(df: DataFrame) -> DataFrame:
    """Add a row hash as a deterministic tiebreaker for duplicate ids, since parallel loads have no record order."""
    return df.withColumn("record_id", xxhash64(*df.columns))


def deduplicate_crawls(place_raw: DataFrame) -> DataFrame:
    """Keep the first record, by `record_id`, for each place and crawl date."""
    return first_per_key(place_raw, ["id", "update_time"], ["record_id"])


def current_places(place_raw: DataFrame) -> DataFrame:
    """Return one row per place, from its latest crawl."""
    return first_per_key(place_raw, ["id"], [desc("update_time"), "record_id"])


def crawl_window() -> WindowSpec:
    """Return a window partitioned by place and ordered by crawl date. Requires deduplicated crawls."""
    return Window.partitionBy("id").orderBy("update_time")


def is_rated(rating: Column) -> Column:
    """Check that a rating is in (0, 5]. Zero means unrated, and out-of-range values are invalid."""
    return (rating > 0) & (rating <= 5)


def rating_history(place_raw: DataFrame) -> DataFrame:
    """Return the rating, previous rating and difference per place and crawl, including unchanged ratings."""
    return _build_change_history(place_raw, "rating", "rating").withColumn(
        "rating_diff", expr("new_rating - prev_rating")
    )


def name_history(place_raw: DataFrame) -> DataFrame:
    """Return the name and previous name per place and crawl, including unchanged names."""
    return _build_change_history(place_raw, "place_name", "name")


def _build_change_history(place_raw: DataFrame, column: str, label: str) -> DataFrame:
    return deduplicate_crawls(place_raw).select(
        surrogate_key(col("id"), col(column), col("update_time")).alias(
            f"{label}_history_id"
        ),
        col("id").alias("restaurant_id"),
        lag(column).over(crawl_window()).alias(f"prev_{label}"),
        col(column).alias(f"new_{label}"),
        col("update_time").alias("changed_at"),
    )


def find_top_rating_changes(history: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the largest increases and decreases between valid ratings for each crawl."""
    diff = col("rating_diff")
    changes = history.filter(
        is_rated(col("prev_rating")) & is_rated(col("new_rating")) & (diff != 0)
    )
    changes = changes.withColumn("direction", when(diff > 0, "up").otherwise("down"))
    group_keys = ["changed_at", "direction"]
    top = top_n_per_key(
        changes, group_keys, [F.abs(diff).desc(), "restaurant_id"], top_n, "place_no"
    )
    return top.select(
        *group_keys,
        "place_no",
        "restaurant_id",
        "prev_rating",
        "new_rating",
        "rating_diff",
    )


def place_versions(place_raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of a place's crawls with unchanged `VERSIONED_COLUMNS`."""
    window = crawl_window()
    attributes = struct(*VERSIONED_COLUMNS)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    crawls = deduplicate_crawls(place_raw).withColumns(
        {
            "unchanged": attributes.eqNullSafe(lag(attributes).over(window)),
            "crawls_left": count("*").over(full_window) - row_number().over(window) + 1,
        }
    )
    return crawls.filter("not unchanged").select(
        "id",
        row_number().over(window).alias("version_no"),
        *VERSIONED_COLUMNS,
        col("update_time").alias("valid_from"),
        lead("update_time").over(window).alias("valid_to"),
        (col("crawls_left") - lead("crawls_left", default=0).over(window)).alias(
            "crawls"
        ),
    )


def crawl_churn(place_raw: DataFrame) -> DataFrame:
    """Count new, returning, removed and changed places in each crawl relative to the previous crawl."""
    days = typed_lit(collect_distinct_days(place_raw, "update_time"), "array<date>")
    crawls = deduplicate_crawls(place_raw).withColumn(
        "crawl_no", array_position(days, col("update_time")).cast("int")
    )
    crawls = crawls.withColumn(
        "before", lag(struct("crawl_no", "place_name", "rating")).over(crawl_window())
    )
    is_retained = expr("before.crawl_no = crawl_no - 1")
    counts = crawls.groupBy("crawl_no").agg(
        count("*").alias("places"),
        expr("count_if(before is null) as new_places"),
        count_if(~is_retained).alias("returned_places"),
        count_if(is_retained).alias("stayed"),
        count_if(
            is_retained & expr("place_name is distinct from before.place_name")
        ).alias("renamed"),
        count_if(is_retained & expr("rating is distinct from before.rating")).alias(
            "rerated"
        ),
    )
    # Emit each crawl's counts twice: for the crawl itself and for the next one, which needs the previous total.
    exploded = counts.selectExpr("struct(*) as counts", "explode(array(0, 1)) as ahead")
    paired = exploded.groupBy(
        get(days, expr("counts.crawl_no + ahead - 1")).alias("update_time")
    ).agg(
        expr("max(if(ahead = 0, counts, null)) as own"),
        expr("sum(counts.places * ahead) as earlier_places"),
    )
    return paired.filter("own is not null").selectExpr(
        "update_time",
        "own.places",
        "own.new_places",
        "own.returned_places",
        "earlier_places - own.stayed as gone_places",
        "own.renamed",
        "own.rerated",
    )
