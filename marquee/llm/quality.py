"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Good and bad documents are each modelled as a Gaussian over a few text statistics. Good text falls in a narrow
range, while low-quality text deviates from it in many directions, so the classes are not linearly separable.
The statistics need no word list, so they work in any language with space-delimited words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_run_starts,
    mix64,
)
from marquee.llm.fitting import sum_batch_matrices
from marquee.llm.texts import NON_WHITESPACE, TextBuffer, apply_text_kernel, byte_class
from marquee.operators.blocks import to_lists, to_matrix

STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "short_words",
    "words_without_letters",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "repeated_words",
    "doubled_words",
    "repeated_triples",
)

_LETTERS = byte_class(rb"[A-Za-z\x80-\xFF]")
_LINE_FEEDS = byte_class(rb"\n")
_COUNTED_BYTES = {
    "capitals": byte_class(rb"[A-Z]"),
    "digits": byte_class(rb"[0-9]"),
    "punctuation": byte_class(rb"[.,;:?'\"()-]"),
    "symbols": byte_class(rb"[^A-Za-z0-9\x80-\xFF\s.,;:?'\"()-]"),
}
_SHORT_WORD_BYTES = (2, 3)

# Prevents a statistic that is constant in training from dominating the score when it varies at inference time.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class _Gaussian:
    """A per-class Gaussian: mean, inverse Cholesky factor of the covariance, and constant term of the log density."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @staticmethod
    def of(mean: np.ndarray, covariance: np.ndarray, prior: float) -> "_Gaussian":
        cholesky = np.linalg.cholesky(covariance)
        return _Gaussian(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(cholesky.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        return (
            self.log_weight
            - (((features - self.mean) @ self.whitening.T) ** 2).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class Discriminant:
    """A binary quality classifier with one prior-weighted Gaussian per class."""

    bad: _Gaussian
    good: _Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of statistics."""
        return np.exp(
            -np.logaddexp(
                0, self.bad.log_density(features) - self.good.log_density(features)
            )
        )


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``statistics`` column with the values in ``STATISTICS``, computed independently from each full ``text``.

    Sizes are log-transformed and ratios are square-root-transformed to bring them closer to a normal distribution.
    Null text is treated as empty. All rows are preserved, and any existing ``statistics`` column is replaced.
    """
    schema = "statistics array<double>"
    return apply_text_kernel(
        docs,
        lambda column: {
            "statistics": to_lists(_compute_statistics(TextBuffer(column)))
        },
        schema,
    )


def fit(
    labelled_df: DataFrame, pooling: float = 0.1, shrinkage: float = 0.1
) -> Discriminant:
    """Fit the classifier from the moments of all ``(statistics, label)`` rows, where 1 is good and 0 is bad.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the overall variances
    by ``shrinkage``. Rows with a null or any other label are ignored. With no training rows, every score is 0.5.
    An empty class uses the other class's distribution, so scores depend only on the priors.
    """
    dim = len(STATISTICS) + 1

    def compute_moments(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        design_matrix = np.column_stack(
            [np.ones(len(batch)), to_matrix(batch["statistics"])]
        )
        class_matrices = (
            design_matrix[batch["label"].to_numpy() == label] for label in (0, 1)
        )
        yield np.vstack([matrix.T @ matrix for matrix in class_matrices])

    train_df = labelled_df.filter(F.col("label").isin(0, 1)).select(
        "statistics", "label"
    )
    class_moments = sum_batch_matrices(
        train_df, compute_moments, (2 * dim, dim)
    ).reshape(2, dim, dim)
    total_moments = class_moments.sum(axis=0)
    counts = class_moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    means, covariances = zip(
        *(
            _mean_and_covariance(sums if sums[0, 0] else total_moments)
            for sums in class_moments
        )
    )
    pooled_covariance = np.average(covariances, axis=0, weights=priors)
    variances = np.diag(_mean_and_covariance(total_moments)[1].diagonal())

    def regularise(covariance: np.ndarray) -> np.ndarray:
        blended = (1 - pooling) * covariance + pooling * pooled_covariance
        return (
            (1 - shrinkage) * blended
            + shrinkage * variances
            + _MIN_VARIANCE * np.eye(len(covariance))
        )

    return Discriminant(*map(_Gaussian.of, means, map(regularise, covariances), priors))


def score(stats_df: DataFrame, model: Discriminant) -> DataFrame:
    """Add a ``quality_score`` in [0, 1] to the output of ``with_text_statistics``. Identical texts score the same."""

    def predict_proba(statistics: pa.Array) -> pa.Array:
        return pa.array(model.probability(to_matrix(statistics)))

    return stats_df.withColumn(
        "quality_score", F.arrow_udf(predict_proba, "double")("statistics")
    )


def _mean_and_covariance(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    moments = sums / max(sums[0, 0], 1)
    return moments[0, 1:], moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])


def _compute_statistics(texts: TextBuffer) -> np.ndarray:
    words = texts.words(NON_WHITESPACE)
    doc_indices = lengths_to_parent_indices(words.counts)
    lengths = words.ends - words.starts
    n_words = np.maximum(words.counts, 1)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[words.offsets]) / n_words

    def count_bytes(byte_table: bytes) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(texts.flags(byte_table)), texts.offsets)
        )

    def compute_duplicate_ratio(hashes: np.ndarray) -> np.ndarray:
        keys = np.sort(doc_indices << 40 | (hashes >> 24).view(np.int64))
        return (
            words.counts
            - np.diff(np.searchsorted(find_run_starts(keys), words.offsets))
        ) / n_words

    # Hash each word using only its first and last eight bytes.
    octets = texts.octets()
    excess_bits = (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
    prefixes = octets[words.starts] << excess_bits
    suffixes = octets[np.maximum(words.ends - 8, words.starts)] << excess_bits
    hashes = mix64(mix64(prefixes) + suffixes)

    def lag(values: np.ndarray) -> np.ndarray:
        lagged = np.roll(values, 1)
        lagged[find_run_starts(doc_indices)] = 0
        return lagged

    prev_hashes = lag(hashes)
    is_letter = texts.flags(_LETTERS)
    n_lines = count_bytes(_LINE_FEEDS)
    sizes = {
        "words": words.counts,
        "word_length": average_over_words(lengths),
        "line_length": words.counts / n_lines,
    }
    ratios = {
        name: count_bytes(byte_table) / np.diff(texts.offsets)
        for name, byte_table in _COUNTED_BYTES.items()
    } | {
        "short_words": average_over_words(np.isin(lengths, _SHORT_WORD_BYTES)),
        "words_without_letters": average_over_words(
            ~(is_letter[words.starts] | is_letter[words.starts + lengths // 2])
        ),
        "repeated_words": compute_duplicate_ratio(hashes),
        "doubled_words": average_over_words(hashes == prev_hashes),
        "repeated_triples": compute_duplicate_ratio(
            (lag(prev_hashes) * GOLDEN_RATIO_64 + prev_hashes) * GOLDEN_RATIO_64
            + hashes
        ),
    }
    return np.column_stack(
        [
            np.log1p(sizes[name]) if name in sizes else np.sqrt(ratios[name])
            for name in STATISTICS
        ]
    )
