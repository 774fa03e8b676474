"""Merge streaming updates into a single current row per place."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, desc, expr, struct, when

from placeflow.operators.dedupe import first_per_key
from placeflow.schemas import SCORE_COLUMNS

RESCORED_COLUMNS = ["scored_at", "reading_id", "waiting", *SCORE_COLUMNS]


def make_union_resolver(
    reducer: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a resolver that applies `reducer` to the union of existing rows and updates."""
    return lambda existing, updates: reducer(
        existing.union(updates.select(*existing.columns))
    )


def newest_lines(lines: DataFrame) -> DataFrame:
    """Return each place's first line from the latest day file that contains the place."""
    return first_per_key(lines, ["id"], [desc("file_date"), "file_name", "line_no"])


def summed_sightings(entries: DataFrame) -> DataFrame:
    """Aggregate partial registry entries into one entry per place."""
    places = entries.groupBy("id").agg(
        F.sum("sightings").alias("sightings"),
        F.min(struct("first_seen", "first_request", "first_query")).alias("first"),
        F.max("last_seen").alias("last_seen"),
        bool_and("is_new").alias("is_new"),
    )
    return places.select("id", "sightings", "first.*", "last_seen", "is_new")


def rescored(places: DataFrame, scores: DataFrame) -> DataFrame:
    """Update each app place with its latest scores if they are newer than the stored ones. Never inserts places."""
    latest_scores = scores.groupBy("restaurant_id").agg(
        F.max(struct(*RESCORED_COLUMNS)).alias("new")
    )
    is_newer = expr("(new.scored_at, new.reading_id) > (scored_at, reading_id)")
    updates = {
        name: when(is_newer, col("new")[name]).otherwise(col(name))
        for name in RESCORED_COLUMNS
    }
    return places.join(latest_scores, "restaurant_id", "left").withColumns(updates)
