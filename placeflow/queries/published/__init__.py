"""Analytics queries over the app's published places and user searches."""

from pyspark.sql import DataFrame, SparkSession

from placeflow.plans import published
from placeflow.plans.sessions import sessionize_searches
from placeflow.queries.setting import write_and_read_table
from placeflow.sources.inputs import read_input, read_inputs
from placeflow.sources.tables import SEARCH_HISTORY


def region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute place count, mean queue length and mean rating by region, city and category, with subtotals."""
    return published.region_stats(read_input(spark, data_dir, "app_places"))


def user_search_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count map searches, users and searched places by region, city and category, with subtotals."""
    searches, app_places = read_inputs(spark, data_dir, "map_searches", "app_places")
    return published.compute_search_stats(searches, app_places)


def user_search_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's searches and count the places they searched for the first time."""
    return write_and_read_table(
        SEARCH_HISTORY, sessionize_searches(read_input(spark, data_dir, "map_searches"))
    )


def top_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten places per city and recommendation strategy."""
    return published.top_places(read_input(spark, data_dir, "app_places"))


def strategy_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank places nationwide under the three strategies to show where the rankings differ."""
    return published.strategy_ranks(read_input(spark, data_dir, "app_places"))


def map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build map tiles with markers and queue heatmap values at three zoom levels."""
    return published.build_map_tiles(read_input(spark, data_dir, "app_places"))


def nearby_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each place with a queue, find up to three similar places within 500 m that have a shorter queue."""
    return published.nearby_alternatives(read_input(spark, data_dir, "app_places"))


def dining_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each place to its high-density dining area, if any."""
    return published.find_dining_areas(read_input(spark, data_dir, "app_places"))
