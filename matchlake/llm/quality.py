"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989) on document statistics.

Each class is modelled as a Gaussian over the transformed statistics, with its own covariance. High-quality text
clusters tightly while low-quality text varies in many directions, which a linear boundary can't capture. Spark
aggregates the class moments over all labelled documents, so nothing is sampled and only two small matrices are
collected to the driver.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.arrays import distinct_counts, sizes_to_parent_indices
from matchlake.llm.batches import (
    ColumnBatch,
    chunked_udf,
    select_id_and_text,
    map_chunks,
)
from matchlake.llm.words import CharClass, Words

STATISTICS = (
    "log_words",
    "shortness",
    "log_word_length",
    *(f"{char_class.name.lower()}_share" for char_class in CharClass),
    "repeated_word_share",
    "top_word_share",
    "repeated_pair_share",
    "repeated_shingle_share",
)

# Added to every variance to keep the covariance matrix invertible when a feature is constant.
_VARIANCE_FLOOR = 1e-6


class Gaussian(NamedTuple):
    """The distribution of one class. `whitener` is the covariance's inverse Cholesky factor, computed at fit time."""

    log_prior: float
    mean: np.ndarray
    whitener: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), omitting the constant term shared by all classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitener.T).sum(
            axis=1
        )
        return (
            self.log_prior
            + np.log(np.diag(self.whitener)).sum()
            - squared_mahalanobis / 2
        )


class QualityModel(NamedTuple):
    """Fitted class distributions keyed by label: 1 is high quality and 0 is low quality."""

    classes: dict[int, Gaussian]

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. A single-class model returns its label, and an empty model returns 0.5."""
        if len(self.classes) < 2:
            return np.full(len(features), float(next(iter(self.classes), 0.5)))
        log_odds = self.classes[1].log_density(features) - self.classes[0].log_density(
            features
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, statistics: Column | str = "statistics") -> Column:
        """Return a column that applies `probability` to the output of `document_statistics`."""
        return chunked_udf(
            lambda chunk: pa.array(self.probability(_as_matrix(chunk))), "double"
        )(statistics)


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `statistics` (see STATISTICS) for every row, including those with null or duplicate ids.

    Counts are log-transformed and proportions are arcsine-square-root-transformed to stabilise their variances.
    All values are finite, even for empty or null text.
    """
    return select_id_and_text(docs).select(
        "doc_id",
        chunked_udf(_compute_statistics, "array<double>")("text").alias("statistics"),
    )


def fit_quality(
    statistics: DataFrame,
    labels: DataFrame,
    pooling: float = 0.02,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit the model on the documents labelled 0 or 1 in `labels` (`doc_id`, `label`).

    Each class covariance is blended with the pooled covariance by `pooling`, then shrunk towards the pooled variances
    by `shrinkage`. Null ids and other label values are ignored, and label rows are deduplicated.
    """
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter(F.col("label").isin(0, 1))
        .distinct()
    )
    partial_moments = map_chunks(
        statistics.select("doc_id", "statistics").join(valid_labels, "doc_id"),
        _compute_moments,
        _MOMENT_SCHEMA,
    )
    moments = np.zeros((2, (len(STATISTICS) + 1) ** 2))
    for label, cell, total in (
        partial_moments.groupBy("label", "cell").agg(F.sum("total")).collect()
    ):
        moments[label, cell] = total
    return _fit_from_moments(
        moments.reshape(2, len(STATISTICS) + 1, -1), pooling, shrinkage
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and a `score` between 0 and 1 for every row, regardless of its id or other columns.

    The score depends only on the full text. Null text is treated as empty, and empty input produces empty output.
    """
    return document_statistics(docs).select("doc_id", model.score().alias("score"))


_MOMENT_SCHEMA = "label int, cell int, total double"


def _compute_moments(chunk: pa.RecordBatch) -> ColumnBatch:
    """Return the entries of the sum of (1, x)(1, x)' per label: the count, feature sums and cross-product sums."""
    design_matrix = np.column_stack(
        [np.ones(len(chunk)), _as_matrix(chunk["statistics"])]
    )
    class_samples = (
        design_matrix[chunk["label"].to_numpy() == label] for label in (0, 1)
    )
    totals = np.stack([(samples.T @ samples).ravel() for samples in class_samples])
    label, cell = np.indices(totals.shape)
    return {"label": label.ravel(), "cell": cell.ravel(), "total": totals.ravel()}


def _fit_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    counts = moments[:, 0, 0]
    scaled = moments / np.maximum(counts, 1)[:, None, None]
    means = scaled[:, 0, 1:]
    covariances = scaled[:, 1:, 1:] - means[:, :, None] * means[:, None, :]
    priors = counts / max(counts.sum(), 1)
    pooled_cov = np.tensordot(priors, covariances, 1)
    classes = {}
    for label in np.flatnonzero(counts).tolist():
        blended_cov = (1 - pooling) * covariances[label] + pooling * pooled_cov
        shrunk_cov = (1 - shrinkage) * blended_cov + np.diag(
            shrinkage * np.diag(pooled_cov) + _VARIANCE_FLOOR
        )
        classes[label] = Gaussian(
            np.log(priors[label]),
            means[label],
            np.linalg.inv(np.linalg.cholesky(shrunk_cov)),
        )
    return QualityModel(classes)


def _as_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words, n_rows = Words(texts), len(texts)
    text_lengths = np.diff(words.text_starts)
    word_counts = words.counts
    char_class_counts = np.bincount(
        sizes_to_parent_indices(text_lengths) * len(CharClass) + words.kinds,
        minlength=n_rows * len(CharClass),
    ).reshape(n_rows, -1)
    distinct_indices, frequencies = distinct_counts(words.owners, words.hashes)
    top_word_counts = np.zeros(n_rows, np.int64)
    np.maximum.at(top_word_counts, words.owners[distinct_indices], frequencies)
    repeated_word_counts = word_counts - np.bincount(
        words.owners[distinct_indices], minlength=n_rows
    )
    repeat_counts = np.column_stack(
        [
            repeated_word_counts,
            top_word_counts,
            _count_repeated_ngrams(words, 2),
            _count_repeated_ngrams(words, 5),
        ]
    )
    proportions = np.column_stack(
        [
            char_class_counts / text_lengths[:, None],
            repeat_counts / np.maximum(word_counts, 1)[:, None],
        ]
    )
    mean_word_length = char_class_counts[:, CharClass.DIGIT :].sum(axis=1) / np.maximum(
        word_counts, 1
    )
    features = np.column_stack(
        [
            np.log1p(word_counts),
            (1 + word_counts) ** -0.5,
            np.log1p(mean_word_length),
            np.arcsin(np.sqrt(proportions)),
        ]
    )
    return pa.FixedSizeListArray.from_arrays(features.ravel(), len(STATISTICS))


def _count_repeated_ngrams(words: Words, n: int) -> np.ndarray:
    """Count the word n-grams in each text that duplicate an earlier n-gram in the same text."""
    shingles = words.shingles(n)
    distinct_indices, frequencies = distinct_counts(shingles.owners, shingles.hashes)
    return np.bincount(
        shingles.owners[distinct_indices], frequencies - 1, len(words.counts)
    )
