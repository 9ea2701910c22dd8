"""Top-k and threshold dot product search between two blocks of vectors within a single task."""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marquee.functions.numbers import SCORE_DECIMALS
from marquee.operators.blocks import iter_row_slices

# Strict upper bound on how much rounding can narrow the gap between two scores.
ROUNDING_TOLERANCE = 2 * 10.0**-SCORE_DECIMALS

ENTRY_SCHEMA = "query bigint, mid bigint, score double"

# When k is at most this fraction of the columns, products are computed in tiles that fit the CPU cache.
TILED_SHARE = 1 / 1_024

# Within a tile, only the maximum product in each run of this many consecutive columns is kept.
_RUN_LENGTH = 32

# Rows and runs per tile: large enough that BLAS spends its time multiplying rather than copying.
_TILE_ROWS = 256
_RUNS_PER_TILE = 16

_CACHE_LINE_BYTES = 64

_TYPICAL_NORM_RATIO = 30


class Entries(NamedTuple):
    """Sparse entries of a score matrix in coordinate (COO) format, with rounded scores."""

    rows: np.ndarray
    columns: np.ndarray
    scores: np.ndarray

    def only(self, selection: np.ndarray) -> "Entries":
        return Entries(*(values[selection] for values in self))

    def best(self, k: int | np.ndarray) -> "Entries":
        """Return the top ``k`` entries per row, breaking ties by lowest column.

        ``k`` may be given per entry if the entries are sorted by ascending row.
        """
        ordered = self.only(np.lexsort((self.columns, -self.scores, self.rows)))
        return ordered.only(
            np.arange(len(ordered.rows)) - ordered.rows.searchsorted(ordered.rows) < k
        )

    def to_batch(self, row_ids: np.ndarray, column_ids: np.ndarray) -> pa.RecordBatch:
        """Convert the entries to a record batch with ``ENTRY_SCHEMA``."""
        return pa.record_batch(
            {
                "query": row_ids[self.rows],
                "mid": column_ids[self.columns],
                "score": self.scores,
            }
        )

    def to_recs(self, row_slice: slice, column_ids: np.ndarray) -> pa.ListArray:
        """Return one list of ``(mid, score)`` for each row in ``row_slice``. The entries must be sorted by row."""
        entries = pa.StructArray.from_arrays(
            [column_ids[self.columns], self.scores], ["mid", "score"]
        )
        offsets = self.rows.searchsorted(np.arange(row_slice.start, row_slice.stop + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)


def find_top_dot_products(
    left: np.ndarray,
    right: np.ndarray,
    above: float,
    k: int | None = None,
    excluded: pa.ListArray | None = None,
) -> Iterator[tuple[slice, Entries]]:
    """For each row slice, yield the entries of ``left @ right.T`` that exceed ``above``, at most ``k`` per row if given.

    ``excluded`` lists the columns to skip for each row. Candidates are selected in single precision, which is twice
    as fast, with a margin wider than its rounding error, and then rescored in double precision. The margin scales
    with the largest norm, so a block with an outlier norm uses double precision for both steps.
    """
    left_norms = np.maximum(np.linalg.norm(left, axis=1, keepdims=True), 1e-15)
    right_norms = np.linalg.norm(right, axis=1)
    max_right_norm = max(right_norms.max(), 1e-15)
    dtype = (
        np.float32
        if max_right_norm < _TYPICAL_NORM_RATIO * np.median(right_norms)
        else np.float64
    )
    scaled_left = (left / left_norms).astype(dtype)
    scaled_right = (right / max_right_norm).astype(dtype)
    scales = left_norms * max_right_norm
    margin = (left.shape[1] + 4) * np.finfo(dtype).eps
    # Skip zero vectors: they tie on every column, so every column would be rescored.
    should_skip = ~left.any(axis=1, keepdims=True) & (above >= 0)

    def compute_thresholds(row_slice: slice, approx_scores: np.ndarray) -> np.ndarray:
        top_k_bound = (
            top_k_lower_bound(approx_scores, k) - ROUNDING_TOLERANCE / scales[row_slice]
        )
        return np.where(
            should_skip[row_slice],
            np.inf,
            np.maximum(above / scales[row_slice], top_k_bound) - margin,
        ).astype(dtype)

    candidate_filter = _CandidateFilter(
        scaled_left, scaled_right, excluded, compute_thresholds
    )
    for row_slice, rows, columns in (
        candidate_filter.in_tiles()
        if k and k <= TILED_SHARE * len(right)
        else candidate_filter.in_strips()
    ):
        candidates = Entries(rows + row_slice.start, columns, np.empty(len(rows)))
        for chunk in iter_row_slices(len(rows), left.shape[1]):
            exact_scores = np.einsum(
                "ij,ij->i", left[candidates.rows[chunk]], right[columns[chunk]]
            )
            candidates.scores[chunk] = exact_scores.round(SCORE_DECIMALS)
        candidates = candidates.only(candidates.scores > above)
        yield row_slice, (candidates if k is None else candidates.best(k))


class _CandidateFilter(NamedTuple):
    """Finds, per row slice, the row and column indices of the dot products that meet their row's threshold.

    ``floors`` computes the thresholds from a subset of the products.
    """

    left: np.ndarray
    right: np.ndarray
    excluded: pa.ListArray | None
    floors: Callable[[slice, np.ndarray], np.ndarray]

    def in_strips(
        self, row_range: slice | None = None
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        row_range = row_range or slice(0, len(self.left))
        for chunk in iter_row_slices(
            row_range.stop - row_range.start, len(self.right), 2**23
        ):
            row_slice = slice(
                row_range.start + chunk.start, row_range.start + chunk.stop
            )
            yield row_slice, *self._whole(row_slice)

    def in_tiles(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Find candidates using cache-sized tiles.

        Row slices of a large block have few rows, which makes multiplying them memory-bound. Tiling avoids this.
        Columns are reordered once: a tile holds the first column of each of its runs, then the second, and so on.
        """
        tile_width = _RUNS_PER_TILE * _RUN_LENGTH
        n_dims = self.right.shape[1]
        n_tiles = len(self.right) // tile_width
        runs = self.right[: n_tiles * tile_width].reshape(-1, _RUN_LENGTH, n_dims)
        tiles = (
            runs.reshape(n_tiles, _RUNS_PER_TILE, _RUN_LENGTH, n_dims)
            .swapaxes(1, 2)
            .reshape(n_tiles, tile_width, n_dims)
        )
        for row_range in iter_row_slices(len(self.left), 1, _TILE_ROWS):
            queries = _allocate_aligned(
                (n_dims, row_range.stop - row_range.start), runs.dtype
            )
            queries[:] = self.left[row_range].T
            approx_scores, maxima = (
                _allocate_aligned((n, _RUNS_PER_TILE, queries.shape[1]), runs.dtype)
                for n in (_RUN_LENGTH, n_tiles)
            )
            for tile, tile_maxima in zip(tiles, maxima):
                np.matmul(tile, queries, out=approx_scores.reshape(tile_width, -1))
                approx_scores.max(axis=0, out=tile_maxima)
            yield from self._within_runs(
                row_range, runs, maxima.reshape(len(runs), queries.shape[1])
            )

    def _whole(self, row_slice: slice) -> tuple[np.ndarray, np.ndarray]:
        approx_scores = self.left[row_slice] @ self.right.T
        approx_scores[self._left_out(row_slice)] = -np.inf
        return np.divmod(
            np.flatnonzero(approx_scores >= self.floors(row_slice, approx_scores)),
            len(self.right),
        )

    def _within_runs(
        self, row_range: slice, runs: np.ndarray, maxima: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Rescore the few runs that meet the threshold. Runs with an excluded column do not affect the threshold."""
        (excluded_rows, excluded_columns), n_columns, queries = (
            self._left_out(row_range),
            len(self.right),
            self.left[row_range],
        )
        is_in_run = excluded_columns < len(runs) * _RUN_LENGTH
        masked_indices = (
            excluded_columns[is_in_run] // _RUN_LENGTH,
            excluded_rows[is_in_run],
        )
        saved_maxima, maxima[masked_indices] = maxima[masked_indices], -np.inf
        thresholds = self.floors(row_range, maxima.T)
        maxima[masked_indices] = saved_maxima
        candidate_runs, rows = np.divmod(
            np.flatnonzero(maxima >= thresholds.T), len(queries)
        )
        if len(rows) > len(runs) + maxima.size // 16:
            yield from self.in_strips(row_range)
            return
        approx_scores = np.empty((len(rows), _RUN_LENGTH, 1), runs.dtype)
        for chunk in iter_row_slices(len(rows), _RUN_LENGTH * runs.shape[2], 2**16):
            np.matmul(
                runs[candidate_runs[chunk]],
                queries[rows[chunk], :, None],
                out=approx_scores[chunk],
            )
        match_indices, run_offsets = np.divmod(
            np.flatnonzero(approx_scores[..., 0] >= thresholds[rows]), _RUN_LENGTH
        )
        tail_rows, tail_columns = np.nonzero(
            queries @ self.right[len(runs) * _RUN_LENGTH :].T >= thresholds
        )
        flat_indices = np.append(
            (rows * n_columns + candidate_runs * _RUN_LENGTH)[match_indices]
            + run_offsets,
            tail_rows * n_columns + len(runs) * _RUN_LENGTH + tail_columns,
        )
        excluded_indices = np.sort(excluded_rows * n_columns + excluded_columns)
        yield row_range, *np.divmod(
            flat_indices[
                excluded_indices.searchsorted(flat_indices)
                == excluded_indices.searchsorted(flat_indices, "right")
            ],
            n_columns,
        )

    def _left_out(self, row_slice: slice) -> tuple[np.ndarray, np.ndarray]:
        exclusions = (
            pa.array([], pa.list_(pa.int64()))
            if self.excluded is None
            else self.excluded[row_slice]
        )
        return (
            pc.list_parent_indices(exclusions).to_numpy(),
            exclusions.flatten().to_numpy(),
        )


def _allocate_aligned(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array so that SIMD accesses do not span two cache lines."""
    n_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.empty(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:n_bytes]
        .view(dtype)
        .reshape(shape)
    )


def top_k_lower_bound(scores: np.ndarray, k: int | None) -> np.ndarray | float:
    """Return a lower bound on each row's k-th highest score: the k-th largest of the maxima of a few column groups.

    The groups are interleaved because a row's top-scoring columns are often close together.
    """
    n_rows, n_columns = scores.shape
    if not k or k >= n_columns:
        return -np.inf
    n_groups = min(max(4 * k, 512), n_columns)
    maxima = (
        scores[:, : n_columns - n_columns % n_groups]
        .reshape(n_rows, -1, n_groups)
        .max(axis=1)
    )
    return np.partition(maxima, -k)[:, [-k]]
