"""Shared training utilities: bounded sampling, corpus-wide aggregation and gradient updates."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import valid_utf8_text

_OVERSAMPLING_FACTOR = 2


def sample_rows(
    df: DataFrame, n_rows: int, weight: Column | None = None, **column_overrides: Column
) -> pa.Table:
    """Collect a sample of at most ``n_rows`` rows, weighted by ``weight``, with ``column_overrides`` applied.

    Sampling uses a hash of all columns, so it is independent of partitioning. Tasks pre-filter to the required
    fraction, with oversampling, so the amount of data collected does not grow with the table.
    """
    weight = F.lit(1.0) if weight is None else weight
    threshold = _OVERSAMPLING_FACTOR * n_rows / (df.agg(F.sum(weight)).first()[0] or 1)
    with_sample_key = df.withColumn(
        "_draw", F.pmod(F.xxhash64(*df.columns), F.lit(2**53)) / 2**53 / weight
    )
    candidates = with_sample_key.filter(F.col("_draw") < threshold).withColumns(
        column_overrides
    )
    return candidates.orderBy("_draw").limit(n_rows).drop("_draw").toArrow()


def sample_passages(
    docs: DataFrame, n_rows: int, n_chars: int, weight: Column | None = None
) -> pa.Table:
    """Sample rows, trim each ``text`` to ``n_chars`` characters at a pseudorandom offset, and drop empty passages.

    Include an id column so that duplicate texts are sampled independently and cannot crowd out other rows.
    """
    docs = docs.withColumn("text", valid_utf8_text())
    offset = F.pmod(
        F.xxhash64("text"), F.greatest(F.length("text") - n_chars + 1, F.lit(1))
    )
    passages = sample_rows(
        docs, n_rows, weight, text=F.substring("text", offset + 1, n_chars)
    )
    return passages.filter(pc.not_equal(passages["text"], ""))


def sum_batch_matrices(
    df: DataFrame,
    compute_matrices: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the matrices produced by ``compute_matrices`` over all record batches of ``df``.

    Each task computes a partial sum, and a shuffle combines them by matrix row, so the driver collects one matrix.
    """
    column_names = [f"column_{i}" for i in range(shape[1])]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            (matrix for batch in batches for matrix in compute_matrices(batch)),
            np.zeros(shape),
        )
        nonzero_rows = np.flatnonzero(partial_sum.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *partial_sum[nonzero_rows].T], ["line", *column_names]
        )

    partial_sums = df.mapInArrow(
        sum_partition,
        ", ".join(["line bigint", *(f"{name} double" for name in column_names)]),
    )
    sums = (
        partial_sums.groupBy("line")
        .agg(*(F.sum(name).alias(name) for name in column_names))
        .toArrow()
    )
    total = np.zeros(shape)
    total[sums["line"].to_numpy()] = np.column_stack(
        [sums[name].to_numpy() for name in column_names]
    )
    return total


class Adagrad:
    """In-place gradient ascent on ``weights``. Per-weight learning rates decay as squared gradients accumulate."""

    def __init__(self, weights: np.ndarray, rate: float, penalty: float = 0.0):
        self._weights = weights
        self._rate = rate
        self._penalty = penalty
        self._squares = np.ones_like(weights)

    def step(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        """Apply one L2-regularized gradient ascent update to the given rows."""
        gradient = gradient - self._penalty * self._weights[rows]
        self._squares[rows] += gradient**2
        self._weights[rows] += self._rate * gradient / np.sqrt(self._squares[rows])


def sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the rows of the matrix ``values`` by group."""
    return np.column_stack(
        [np.bincount(groups, column, n_groups) for column in values.T]
    )
