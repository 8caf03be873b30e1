"""Score document quality with regularised quadratic discriminant analysis over text statistics.

Good and bad documents are each modelled as a Gaussian with its own covariance. Good texts cluster
together while bad ones are outliers in every direction, so the classes are not linearly separable.
Covariances are shrunk as in Friedman, "Regularized Discriminant Analysis" (1989).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pilotlight.llm.arrays import counts_to_row_indices, row_sums
from pilotlight.llm.batches import (
    Columns,
    from_matrix,
    map_batches,
    to_numpy_columns,
    map_texts,
    to_matrix,
)
from pilotlight.llm.texts import Bags, Characters, Spans, Texts

CHARACTER_KINDS = (
    "lower_case",
    "upper_case",
    "digit",
    "space",
    "punctuation",
    "symbol",
)
RATIO_STATISTICS = (
    *CHARACTER_KINDS,
    "short_words",
    "words_ending_in_a_sign",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "distinct_lines",
)
SIZE_STATISTICS = ("words", "bytes_per_word", "words_per_line")
STATISTICS = (*RATIO_STATISTICS, *SIZE_STATISTICS)

SHORT_WORD_BYTES = 3

_IS_ASCII_NON_ALNUM = np.array(
    [byte < 128 and not chr(byte).isalnum() for byte in range(256)]
)
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class Gaussian:
    """The distribution of one class, with the inverse Cholesky factor of its covariance precomputed."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)``, up to a constant shared by all classes."""
        squared_mahalanobis = np.square(
            (features - self.mean) @ self.inverse_factor.T
        ).sum(axis=1)
        return self.log_scale - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """The fitted classifier returned by :func:`fit_quality`."""

    bad: Gaussian
    good: Gaussian

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each row of ``features``."""
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def text_statistics(text: Column) -> Column:
    """Compute the ``STATISTICS`` of a whole text as an array; all are 0 for null or empty text.

    Ratios get an arcsine square root transform and sizes a log transform, which brings both
    closer to a Gaussian.
    """
    return map_texts(
        text, lambda texts: from_matrix(_compute_statistics(texts)), "array<double>"
    )


def fit_quality(
    labelled: DataFrame, pooling: float = 0.05, shrinkage: float = 0.2
) -> QualityModel:
    """Fit a model on all rows that have ``statistics`` and a ``quality`` of 0 (bad) or 1 (good).

    Each covariance is shrunk by ``pooling`` towards the pooled one, and then by ``shrinkage`` towards
    the diagonal of overall variances, which keeps it invertible. Duplicate rows count separately.
    If either class is missing, every text scores the Laplace-smoothed fraction of good rows.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    moments = _compute_class_moments(labelled)
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        num_features = len(STATISTICS)
        return QualityModel(
            *(
                Gaussian.of(np.zeros(num_features), np.eye(num_features), prior)
                for prior in priors
            )
        )

    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled = np.average(covariances, axis=0, weights=counts)
    variances = np.diag(_mean_and_covariance(moments.sum(axis=0))[1])
    diagonal = np.diag(np.maximum(variances, _MIN_VARIANCE))
    blended = [(1 - pooling) * cov + pooling * pooled for cov in covariances]
    shrunk = [(1 - shrinkage) * cov + shrinkage * diagonal for cov in blended]
    return QualityModel(*map(Gaussian.of, means, shrunk, priors))


def quality_score(statistics: Column, model: QualityModel) -> Column:
    """Return the probability, from 0 to 1, that a text with these :func:`text_statistics` is good."""

    def scores(features: pa.Array) -> pa.Array:
        return pa.array(model.scores(to_matrix(features)))

    return F.arrow_udf(scores, "double")(statistics)


def _compute_class_moments(labelled: DataFrame) -> np.ndarray:
    """Sum the outer products ``x x^T`` per class, where ``x`` is 1 followed by a row's statistics."""
    dim = len(STATISTICS) + 1

    def compute_partial_sums(batch: pa.RecordBatch) -> Iterator[Columns]:
        (quality,) = to_numpy_columns(batch, "quality")
        features = np.insert(to_matrix(batch["statistics"]), 0, 1, axis=1)
        sums = np.ravel(
            [x.T @ x for x in (features[quality == 0], features[quality == 1])]
        )
        yield {"cell": np.arange(len(sums)), "total": sums}

    valid_rows = labelled.select("statistics", "quality").dropna()
    totals = (
        map_batches(valid_rows, compute_partial_sums, "cell int, total double")
        .groupBy("cell")
        .sum("total")
    )
    moments = np.zeros(2 * dim * dim)
    for index, total in totals.collect():
        moments[index] = total
    return moments.reshape(2, dim, dim)


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)


def _compute_statistics(column: pa.Array) -> np.ndarray:
    texts = Texts.of(column)
    words = texts.words()
    lines = texts.runs(texts.data != ord("\n"))
    word_count = np.diff(words.offsets)
    line_count = np.diff(lines.offsets)
    word_hashes = texts.names(words.starts, words.lengths)
    repeats_previous = np.zeros(len(word_hashes) + 1, bool)
    repeats_previous[1:-1] = word_hashes[1:] == word_hashes[:-1]
    repeats_previous[words.offsets] = False
    distinct_words, top_word_count = _count_distinct_and_most_common(word_hashes, words)
    distinct_lines, _ = _count_distinct_and_most_common(
        texts.names(lines.starts, lines.lengths), lines
    )

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return _safe_divide(row_sums(values, words.offsets), word_count)

    ratios = [
        *_compute_character_ratios(column).T,
        mean_per_word(words.lengths <= SHORT_WORD_BYTES),
        mean_per_word(
            _IS_ASCII_NON_ALNUM[texts.data[words.starts + words.lengths - 1]]
        ),
        _safe_divide(distinct_words, word_count),
        _safe_divide(top_word_count, word_count),
        mean_per_word(repeats_previous[:-1]),
        _safe_divide(distinct_lines, line_count),
    ]
    sizes = [
        word_count,
        mean_per_word(words.lengths),
        _safe_divide(word_count, line_count),
    ]
    return np.vstack([np.arcsin(np.sqrt(ratios)), np.log1p(sizes)]).T


def _compute_character_ratios(column: pa.Array) -> np.ndarray:
    characters = Characters.of(column.to_pylist())
    lengths = np.diff(characters.offsets)
    num_kinds = len(CHARACTER_KINDS)
    flat_indices = counts_to_row_indices(lengths) * num_kinds + characters.mapped(
        _classify_character, np.uint8
    )
    counts = np.bincount(flat_indices, minlength=len(column) * num_kinds).reshape(
        -1, num_kinds
    )
    return _safe_divide(counts, lengths[:, None])


def _classify_character(character: str) -> int:
    """Return the character's index in ``CHARACTER_KINDS``. Caseless letters count as lowercase."""
    return (
        character.isalpha() and not character.isupper(),
        character.isupper(),
        character.isdigit(),
        character.isspace(),
        character in ".,;:?'\"()-",
        True,
    ).index(True)


def _count_distinct_and_most_common(
    hashes: np.ndarray, spans: Spans
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct spans and the count of its most frequent span."""
    bags = Bags.of(hashes, np.diff(spans.offsets))
    max_counts = np.zeros(len(bags.offsets) - 1, np.int64)
    np.maximum.at(
        max_counts, counts_to_row_indices(np.diff(bags.offsets)), bags.weights
    )
    return np.diff(bags.offsets), max_counts


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
