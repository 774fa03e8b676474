"""Entity resolution and similarity search for places."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from placeflow.functions.text import digits, normalize_name
from placeflow.models.clusters import Scaler
from placeflow.operators.components import connected_components
from placeflow.operators.neighbours import find_nearest_neighbours
from placeflow.operators.reuse import materialize
from placeflow.operators.skew import salted_join
from placeflow.plans.crawls import current_places
from placeflow.plans.features import get_latest_measures


def find_duplicate_listings(place_raw: DataFrame) -> DataFrame:
    """Group ids that match, directly or transitively, on phone number or on name and address.

    Each listing is linked only to the smallest id with the same match key, so the edge count stays linear rather than
    quadratic, even for a chain with a million branches sharing one phone number.
    """
    normalized = current_places(place_raw).select(
        "id",
        digits("phone").alias("phone"),
        normalize_name("place_name").alias("name"),
        normalize_name("address_name").alias("address"),
    )
    listings = materialize(normalized)
    # Normalized values contain no spaces, so the name-address key is unambiguous and never equals a phone number.
    match_keys = (
        "array(nullif(phone, ''), nullif(name, '') || ' ' || nullif(address, ''))"
    )
    id_keys = listings.selectExpr("id", f"explode({match_keys}) as trait").filter(
        "trait is not null"
    )
    shared_keys = (
        id_keys.groupBy("trait")
        .agg(F.min("id").alias("first"), count("*").alias("size"))
        .filter("size > 1")
    )
    edges = salted_join(id_keys, shared_keys, ["trait"], salt_by="id").select(
        "id", "first"
    )

    non_roots = connected_components(edges).toDF("id", "group_id")
    group_sizes = non_roots.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    members = salted_join(non_roots, group_sizes, ["group_id"], salt_by="id")
    members = members.unionByName(group_sizes.withColumn("id", col("group_id")))
    return listings.join(members, "id", "left").selectExpr(
        "id",
        "coalesce(group_id, id) as group_id",
        "coalesce(group_size, 1) as group_size",
    )


def find_similar_places(
    place_raw: DataFrame, scaler: Scaler, top_n: int = 5
) -> DataFrame:
    """Find approximate nearest neighbours in the cluster model's feature space for places with complete features."""
    points = (
        get_latest_measures(place_raw)
        .filter(scaler.is_complete())
        .select("id", scaler.vector().alias("vector"))
    )
    neighbours = find_nearest_neighbours(materialize(points), top_n)
    matches = neighbours.selectExpr("id", "posexplode(nearest) as (position, other)")
    return matches.selectExpr(
        "id",
        "position + 1 as match_no",
        "other.id as similar_id",
        "other.squared_distance",
    )
