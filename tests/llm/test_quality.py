import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from placeflow.llm.frames import read_table
from placeflow.llm.quality import (
    STATISTICS,
    document_statistics,
    fit_quality_model,
    quality_score,
    score_statistics,
)
from placeflow.llm.queries import quality_scores
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_test_data_dir, collect_rows

# The low-quality texts are deliberately corrupted, but only slightly, so that scores do not all saturate at 0 or 1.
ROWS = [
    (doc_id, generate_text(doc_id, 20 + doc_id) + " !!" * (doc_id % 2) * (doc_id % 5))
    for doc_id in range(80)
] + make_edge_case_rows()


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_statistics_match_hand_computed_values(spark):
    (row,) = collect_rows(
        document_statistics(documents(spark, [(1, "Go go 42!\nstop. #go")]))
    )
    byte_ratios = np.array([1, 2, 1, 1, 1, 1]) / (19 + 24)
    word_ratios = np.array([4, 1, 1, 1]) / (5 + 4)
    assert row["statistics"] == pytest.approx(
        [*np.log1p([5, 3]), *np.arcsin(np.sqrt([*byte_ratios, *word_ratios]))]
    )


def test_scores_match_regularized_discriminant_analysis_formula(spark):
    docs_df = documents(spark, ROWS)
    statistics_df = document_statistics(docs_df).cache()
    label_rows = [(doc_id, 1 - doc_id % 2) for doc_id in range(80)]
    edge_case_labels = [*label_rows[:9], (1, 1), (9000, None), (None, 1)]
    model = fit_quality_model(
        statistics_df,
        labels(spark, label_rows + edge_case_labels),
        pooling=0.25,
        shrinkage=0.05,
    )

    features_by_id = {
        doc_id: np.array(row["statistics"])
        for doc_id, row in collect_by_id(statistics_df, ROWS).items()
    }
    class_samples = [
        np.array(
            [
                features_by_id[doc_id]
                for doc_id, label in label_rows
                if label == class_label
            ]
        )
        for class_label in (0, 1)
    ]
    class_covs = [np.cov(samples.T, bias=True) for samples in class_samples]
    variances = np.maximum(np.vstack(class_samples).var(axis=0), 1e-4)

    def log_density(features, label):
        blended_cov = (
            0.75 * class_covs[label] + 0.25 * (class_covs[0] + class_covs[1]) / 2
        )
        covariance = 0.95 * blended_cov + 0.05 * np.mean(
            np.diag(blended_cov) / variances
        ) * np.diag(variances)
        deviation = features - class_samples[label].mean(axis=0)
        return (
            -(
                deviation @ np.linalg.inv(covariance) @ deviation
                + np.linalg.slogdet(covariance)[1]
            )
            / 2
        )

    direct_scores_df = docs_df.dropna(subset="doc_id").select(
        "doc_id", quality_score(col("text"), model).alias("score")
    )
    for scores in (
        collect_rows(score_statistics(statistics_df, model)),
        collect_rows(direct_scores_df),
    ):
        assert len(scores) == len(ROWS) - 1
        for row in scores:
            log_odds = log_density(features_by_id[row["doc_id"]], 1) - log_density(
                features_by_id[row["doc_id"]], 0
            )
            assert row["score"] == pytest.approx(
                (1 + np.tanh(log_odds / 2)) / 2, abs=1e-7
            )
    assert (
        list(features_by_id[9000])
        == list(features_by_id[9001])
        == [0] * len(STATISTICS)
    )


@pytest.mark.parametrize("given, expected", [([], 1 / 2), ([(0, 1), (2, 1)], 3 / 4)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, given, expected):
    statistics_df = document_statistics(documents(spark, ROWS))
    scores_df = score_statistics(
        statistics_df, fit_quality_model(statistics_df, labels(spark, given))
    )
    assert [row["score"] for row in collect_rows(scores_df)] == pytest.approx(
        [expected] * (len(ROWS) - 1)
    )


def test_held_out_recall_meets_threshold_for_both_classes(spark):
    data_dir = get_test_data_dir("sf0.01")
    predictions_df = (
        quality_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    recall = dict(
        predictions_df.groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert recall[0] >= 0.9 and recall[1] >= 0.97
