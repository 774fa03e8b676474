"""Feature engineering and cluster assignment for crawled places."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    lag,
    lit,
    posexplode,
    struct,
)

from placeflow.functions.scores import popularity_score
from placeflow.functions.text import main_category
from placeflow.functions.values import typed_lit, mean_of
from placeflow.functions.visits import (
    DAY_PARTS,
    day_part_sums,
    fits_smallint,
    parse_profile,
    visit_levels,
)
from placeflow.models.clusters import ClusterModel, Scaler
from placeflow.plans.crawls import crawl_window, current_places, deduplicate_crawls
from placeflow.schemas import HOUR_COLUMNS, PLACE_FEATURES_SCHEMA


def with_visit_levels(places: DataFrame) -> DataFrame:
    """Add the parsed `profile` and its 24 integer `levels`."""
    parsed = places.withColumn("profile", parse_profile("hourly_visit"))
    return parsed.withColumn("levels", visit_levels(col("profile")))


def hour_column_exprs() -> list[str]:
    """Return SQL expressions that expand `levels` into columns time0 to time23."""
    return [f"get(levels, {hour}) as {name}" for hour, name in enumerate(HOUR_COLUMNS)]


def with_measures(places: DataFrame) -> DataFrame:
    """Add the cluster model's inputs at full precision: `category`, popularity, quality and day part sums."""
    measures = with_visit_levels(places).withColumns(
        {
            "category": main_category("category_name"),
            "base_population": popularity_score(col("review_count"), col("blog_count")),
            **day_part_sums("levels"),
        }
    )
    return measures.withColumn(
        "quality_score", col("base_population") * col("rating").cast("double")
    )


def get_latest_measures(place_raw: DataFrame) -> DataFrame:
    """Compute measures for each place's latest crawl. Older crawls are dropped before profiles are parsed."""
    return with_measures(current_places(place_raw))


def build_place_features(
    place_raw: DataFrame, model: ClusterModel | None = None
) -> DataFrame:
    """Build one feature row per place from its latest crawl."""
    return build_crawl_features(current_places(place_raw), model)


def build_crawl_features(
    crawls: DataFrame, model: ClusterModel | None = None
) -> DataFrame:
    """Build features for each row, keeping `update_time` and `record_id`. `cluster` is null if no model is given."""
    measures = with_measures(crawls)
    labelled = (
        model.label(measures)
        if model
        else measures.withColumn("cluster", lit(None).cast("int"))
    )
    decimal_columns = ("base_population", "quality_score", "rating")
    return labelled.selectExpr(
        "id",
        "update_time",
        "category",
        *(
            f"try_cast({name} as {PLACE_FEATURES_SCHEMA[name]}) as {name}"
            for name in decimal_columns
        ),
        *hour_column_exprs(),
        "cluster",
        "record_id",
    )


def day_parts(place_raw: DataFrame) -> DataFrame:
    """Return the day part sums per place and crawl. All sums are 0 unless `hours_valid` is true."""
    crawls = with_measures(deduplicate_crawls(place_raw))
    return crawls.select(
        "id",
        "update_time",
        fits_smallint(col("profile")).alias("hours_valid"),
        *DAY_PARTS,
    )


def model_inputs(place_raw: DataFrame, scaler: Scaler) -> DataFrame:
    """Return each place's scaled `features` vector, in the model's column order."""
    return get_latest_measures(place_raw).select(
        "id", scaler.vector().alias("features")
    )


def compute_feature_drift(place_raw: DataFrame, scaler: Scaler) -> DataFrame:
    """Compute each scaled feature's mean and RMS per crawl. Data matching the training distribution gives 0 and 1."""
    crawls = with_measures(deduplicate_crawls(place_raw))
    feature_values = crawls.select(
        "update_time", posexplode(scaler.vector()).alias("position", "value")
    )
    stats = feature_values.groupBy("update_time", "position").agg(
        count("value").alias("known_values"),
        expr("count_if(value is null) as null_values"),
        avg("value").alias("scaled_mean"),
        expr("sqrt(avg(value * value)) as scaled_rms"),
    )
    feature_name = typed_lit(scaler.columns, "array<string>")[col("position")]
    return stats.withColumn("position", feature_name).withColumnRenamed(
        "position", "column_name"
    )


def build_cluster_profiles(features: DataFrame) -> DataFrame:
    """Compute each cluster's size, average scores, average hourly levels and top category in a single pass."""
    score_columns = ["base_population", "quality_score"]
    category_totals = features.groupBy("cluster", "category").agg(
        count("*").alias("members"),
        *(expr(f"sum({name}) as {name}") for name in [*score_columns, *HOUR_COLUMNS]),
        *(count(name).alias(f"known_{name}") for name in score_columns),
    )
    return category_totals.groupBy("cluster").agg(
        F.sum("members").alias("places"),
        mean_of(F.sum("base_population"), F.sum("known_base_population")).alias(
            "avg_population"
        ),
        mean_of(F.sum("quality_score"), F.sum("known_quality_score")).alias(
            "avg_quality"
        ),
        array(*(expr(f"sum({name}) / sum(members)") for name in HOUR_COLUMNS)).alias(
            "avg_levels"
        ),
        expr(
            "min_by(category, (-members, category)) filter (where category is not null) as top_category"
        ),
    )


def count_cluster_transitions(place_raw: DataFrame, model: ClusterModel) -> DataFrame:
    """Count places per crawl by previous and current cluster, comparing each place's consecutive crawls."""
    labelled = model.label(with_measures(deduplicate_crawls(place_raw)))
    pairs = labelled.withColumn(
        "before", lag(struct("cluster")).over(crawl_window())
    ).filter("before is not null")
    transitions = pairs.selectExpr(
        "update_time", "before.cluster as from_cluster", "cluster as to_cluster"
    )
    counts = transitions.groupBy(*transitions.columns).agg(count("*").alias("places"))
    from_cluster_total = F.sum("places").over(
        Window.partitionBy("update_time", "from_cluster")
    )
    return counts.withColumn("share", col("places") / from_cluster_total)
