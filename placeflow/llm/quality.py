"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989) over document statistics.

Each class is modelled as a Gaussian over 12 features computed from the full text. Spark aggregates all labelled
documents into the first two moments of each class, so fitting requires no sampling and the model has a fixed size.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from placeflow.llm.batches import (
    Batches,
    sizes_to_offsets,
    list_array_to_matrix,
    pickle_by_value,
    map_batches,
    matrix_to_list_array,
    offsets_to_group_ids,
    run_starts,
    text_batches,
)
from placeflow.llm.frames import select_texts
from placeflow.llm.words import split_words

THRESHOLD = 0.7
BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
}
WORD_RATIOS = ("short_words", "stutters", "repeated_words", "commonest_word")
STATISTICS = ("words", "word_length", *BYTE_CLASSES, *WORD_RATIOS)
# Pseudocounts added to the ratio denominators so that very short texts do not produce extreme values.
PRIOR_WORDS, PRIOR_BYTES = 4, 24

_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, class_bytes in enumerate(BYTE_CLASSES.values(), 1)
            if byte in class_bytes
        ),
        0,
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class ClassDensity:
    """A class-conditional Gaussian and its prior. The covariance is stored as a precomputed Cholesky factor."""

    log_prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to an additive constant shared by all classes."""
        whitened = (features - self.mean).T.copy()
        for row, factors in enumerate(self.cholesky):
            whitened[row] = (whitened[row] - factors[:row] @ whitened[:row]) / factors[
                row
            ]
        return (
            self.log_prior
            - np.log(np.diag(self.cholesky)).sum()
            - np.square(whitened).sum(axis=0) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    poor: ClassDensity
    good: ClassDensity

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> Self:
        """Build a model from `moments`, where `moments[label]` sums the outer products of (1, statistics) for a class.

        Each class covariance is shrunk towards the pooled covariance by `pooling`, and then by `shrinkage` towards a
        diagonal matrix with the same trace in standardised units.
        """
        counts = moments[:, 0, 0]
        log_priors = np.log((counts + 1) / (counts.sum() + 2))
        if not counts.all():
            standard_normal = np.zeros(len(STATISTICS)), np.eye(len(STATISTICS))
            return cls(*(ClassDensity(prior, *standard_normal) for prior in log_priors))
        means, covariances = zip(*map(_mean_and_covariance, moments))
        pooled_cov = np.average(covariances, axis=0, weights=counts)
        variances = np.maximum(
            np.diag(_mean_and_covariance(moments.sum(axis=0))[1]), 1e-4
        )
        factors = []
        for class_cov in covariances:
            blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
            ridge = max(shrinkage * np.mean(np.diag(blended_cov) / variances), 1e-6)
            factors.append(
                np.linalg.cholesky(
                    (1 - shrinkage) * blended_cov + np.diag(ridge * variances)
                )
            )
        return cls(*map(ClassDensity, log_priors, means, factors))

    @property
    def discriminates(self) -> bool:
        """Whether the score depends on the input text."""
        return not np.array_equal(self.poor.mean, self.good.mean)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each feature vector."""
        return np.exp(
            -np.logaddexp(
                0, self.poor.log_density(features) - self.good.log_density(features)
            )
        )


def document_statistics(documents: DataFrame) -> DataFrame:
    """Return (`doc_id`, `statistics`), with log-scaled sizes and arcsine-square-root ratios in STATISTICS order.

    Each row is processed independently, including duplicates. Long text is not truncated, and null or empty text
    yields zeros. Rows with a null id and extra columns are ignored. Empty input returns no rows.
    """
    return map_batches(
        select_texts(documents),
        _compute_batch_statistics,
        "doc_id bigint, statistics array<double>",
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    pooling: float = 0.25,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit a model on all documents whose `quality` in `labels` is 0 or 1. Other labels, including null, are ignored.

    Labels are deduplicated per document, and conflicts resolve to 0. If either class is missing, every text scores
    the prior probability of label 1 with add-one smoothing.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
    )
    partial_sums = map_batches(
        statistics.join(valid_labels, "doc_id"), _sum_moments, "cell int, total double"
    )
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for flat_index, total in partial_sums.groupBy("cell").sum("total").collect():
        moments.flat[flat_index] = total
    return QualityModel.from_moments(moments, pooling, shrinkage)


def score_statistics(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return (`doc_id`, `score`), with scores in [0, 1]. Empty text is scored as an all-zero feature vector."""
    return map_batches(statistics, _score, "doc_id bigint, score double", model=model)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score a text column directly, so a DataFrame can be filtered by quality without a shuffle."""

    def score_texts(texts: pa.Array) -> pa.Array:
        batches = text_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        model.probabilities(_compute_statistics(batch["text"]))
                        for batch in batches
                    ),
                ]
            )
        )

    return arrow_udf(pickle_by_value(score_texts), "double")(
        coalesce(text.cast("binary"), lit(b""))
    )


def _compute_batch_statistics(batches: Batches) -> Batches:
    for batch in text_batches(batches):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "statistics": matrix_to_list_array(_compute_statistics(batch["text"])),
            }
        )


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    doc_indices = offsets_to_group_ids(words.bounds)
    counts = np.diff(words.bounds)
    doc_term_keys = np.sort(
        (doc_indices.astype(np.uint64) << np.uint64(40))
        | (words.hashes >> np.uint64(24))
    )
    term_starts = run_starts(doc_term_keys)
    term_doc_indices = doc_indices[term_starts]
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(
        max_repeats,
        term_doc_indices,
        np.diff(term_starts, append=len(doc_term_keys)) - 1,
    )
    word_counts = [
        np.bincount(doc_indices[words.sizes <= 3], minlength=len(texts)),
        counts
        - np.bincount(
            doc_indices[run_starts(doc_indices, words.hashes)], minlength=len(texts)
        ),
        counts - np.bincount(term_doc_indices, minlength=len(texts)),
        max_repeats,
    ]
    mean_word_length = np.diff(
        sizes_to_offsets(words.sizes)[words.bounds]
    ) / np.maximum(counts, 1)
    ratios = np.column_stack(
        [
            _byte_class_ratios(texts),
            *(count / (counts + PRIOR_WORDS) for count in word_counts),
        ]
    )
    return np.column_stack(
        [np.log1p(counts), np.log1p(mean_word_length), np.arcsin(np.sqrt(ratios))]
    )


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    raw_texts = texts.to_pylist()
    num_classes = len(BYTE_CLASSES)
    sizes = np.array([len(text) for text in raw_texts])
    classes = np.frombuffer(b"".join(raw_texts).translate(_CLASS_OF_BYTE), np.uint8)
    positions = np.flatnonzero(classes != 0)
    flat_indices = (
        offsets_to_group_ids(np.searchsorted(positions, sizes_to_offsets(sizes)))
        * num_classes
        + classes[positions]
        - 1
    )
    return np.bincount(flat_indices, minlength=len(raw_texts) * num_classes).reshape(
        -1, num_classes
    ) / (sizes[:, None] + PRIOR_BYTES)


def _sum_moments(batches: Batches) -> Batches:
    for batch in batches:
        features = np.insert(
            list_array_to_matrix(batch["statistics"], len(STATISTICS)), 0, 1, axis=1
        )
        features_by_class = [
            features[batch["label"].to_numpy() == label] for label in (0, 1)
        ]
        totals = np.ravel(
            [class_features.T @ class_features for class_features in features_by_class]
        )
        yield pa.record_batch(
            {"cell": np.arange(len(totals), dtype=np.int32), "total": totals}
        )


def _score(batches: Batches, model: QualityModel) -> Batches:
    for batch in batches:
        scores = model.probabilities(
            list_array_to_matrix(batch["statistics"], len(STATISTICS))
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
