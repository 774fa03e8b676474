"""Predict a place's category from its name and hourly visit profile.

Naive Bayes needs a single aggregation over the training rows, and feature hashing keeps the model size fixed
regardless of the number of distinct names.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    ceil,
    col,
    concat,
    concat_ws,
    get,
    lit,
    regexp_extract_all,
    transform,
    when,
)

from placeflow.functions.values import typed_lit
from placeflow.functions.visits import parse_profile, visit_levels
from placeflow.operators.reuse import collect_bounded
from placeflow.sources.files import Location

# Terms are hashed into this many features. The model, one weight per feature and category, must fit in memory.
NUM_HASH_FEATURES = 1 << 14
MAX_WEIGHTS = 1 << 24
SMOOTHING = 0.05
# Hourly visit levels are discretized into this many bins between zero and the place's own peak.
LEVEL_STEPS = 6


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes model for place categories. `classifier` is None if there are fewer than two categories."""

    categories: list[str]
    classifier: NaiveBayesModel | None

    @classmethod
    def train(cls, places: DataFrame, num_features: int = NUM_HASH_FEATURES) -> Self:
        """Train on rows with `category`, `place_name` and `hourly_visit`. Raise if the model would be too large."""
        description = f"for a model of {num_features:,} hashes, the list of categories"
        category_rows = collect_bounded(
            places.select("category").distinct(),
            MAX_WEIGHTS // num_features,
            description,
        )
        categories = sorted(category for (category,) in category_rows)
        if len(categories) < 2:
            return cls(categories, None)
        label = (
            array_position(typed_lit(categories, "array<string>"), col("category")) - 1
        )
        train_df = _with_features(places, num_features).withColumn("label", label)
        return cls(
            categories,
            NaiveBayes(smoothing=SMOOTHING, probabilityCol="", rawPredictionCol="").fit(
                train_df
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        categories = Location(spark, f"{folder}/categories.json").read_record()[
            "categories"
        ]
        return cls(
            categories,
            (
                NaiveBayesModel.load(f"{folder}/classifier")
                if len(categories) > 1
                else None
            ),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        Location(spark, f"{folder}/categories.json").create_record(
            {"categories": self.categories}
        )
        if self.classifier:
            self.classifier.save(f"{folder}/classifier")

    def predict(self, places: DataFrame) -> DataFrame:
        """Add the `predicted` category, which is null only if the model has no categories."""
        if self.classifier:
            predictions = self.classifier.transform(
                _with_features(places, self.classifier.numFeatures)
            )
        else:
            predictions = places.withColumn("prediction", lit(0))
        predicted = get(
            typed_lit(self.categories, "array<string>"), col("prediction").cast("int")
        )
        return predictions.select(*places.columns, predicted.alias("predicted"))


def _with_features(places: DataFrame, num_features: int) -> DataFrame:
    """Add hashed `features`: character bigrams and trigrams of the name, and each hour's binned relative level."""
    name = concat_ws("", lit(" "), "place_name", lit(" "))
    char_ngrams = [
        regexp_extract_all(name, lit(f"(?s)(?=(.{{{length}}})).")) for length in (2, 3)
    ]
    binned_levels = transform(
        "levels",
        lambda level, hour: concat_ws(
            " at ", ceil(level / col("peak") * LEVEL_STEPS), hour
        ),
    )
    hourly_terms = when(col("peak") > 0, binned_levels).otherwise(array())
    df = places.withColumn("profile", parse_profile("hourly_visit"))
    df = df.withColumn("levels", visit_levels(col("profile")))
    df = df.withColumn("peak", array_max("levels")).withColumn(
        "clues", concat(*char_ngrams, hourly_terms)
    )
    return HashingTF(
        numFeatures=num_features, inputCol="clues", outputCol="features"
    ).transform(df)
