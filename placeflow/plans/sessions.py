"""Sessionize the map's search log. The data may be heavily skewed toward a single user, such as a bot."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    max_by,
    struct,
    unix_micros,
    when,
)

from placeflow.functions.clock import to_micros
from placeflow.operators.sequence import Sequence


def sessionize_searches(
    searches: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return one row per signed-in user and session. A gap longer than `max_gap` starts a new session.

    Each `search_id` counts once. `new_places` counts the places the user did not search for in any earlier session.
    """
    ts_micros = unix_micros("searched_at")
    sequence = Sequence.of(
        searches.filter("user_id is not null"),
        ["user_id"],
        [ts_micros, col("search_id")],
        chained=True,
    )
    sequence = sequence.without_ties(col("restaurant_id")).previous(before=ts_micros)
    is_same_session = (ts_micros - col("before") <= to_micros(max_gap)).eqNullSafe(True)
    sessionized = sequence.running_sum(session_no=(~is_same_session).cast("int")).rows
    session_places = sessionized.groupBy("user_id", "session_no", "restaurant_id").agg(
        count("*").alias("searches"),
        F.min("searched_at").alias("first"),
        F.max(struct("searched_at", "search_id")).alias("last"),
    )
    # This window is safe from skew: a partition has one row per session, bounded by the time range divided by `max_gap`.
    is_new = col("session_no") == F.min("session_no").over(
        Window.partitionBy("user_id", "restaurant_id")
    )
    has_restaurant = col("restaurant_id").isNotNull()
    sessions = session_places.withColumn("is_new", is_new).groupBy(
        "user_id", expr("int(session_no) as session_no")
    )
    return sessions.agg(
        F.min("first").alias("started_at"),
        F.max("last.searched_at").alias("ended_at"),
        F.sum("searches").alias("searches"),
        count("restaurant_id").alias("places"),
        count_if(has_restaurant & col("is_new")).alias("new_places"),
        max_by("restaurant_id", when(has_restaurant, col("last"))).alias(
            "last_restaurant_id"
        ),
    )
