"""The least-squares step of matrix factorization, for one block of users or movies.

Given an id's ratings ``r`` and the fixed factor vectors ``v`` of its partners (a user's movies or a movie's
users), find the ``x`` that minimizes ``sum((r - x . v)^2) + reg * n_ratings * |x|^2``. A rating matrix cell
aggregates ``n`` ratings of one pair with mean ``score``, and contributes one equation scaled by ``sqrt(n)``.

Multiple models can be solved in one pass by concatenating their vectors in ``features``.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marquee.operators.blocks import (
    from_bytes,
    iter_row_slices,
    to_bytes,
    to_lists,
    to_matrix,
    unpack_block,
)


class Hyperparameters(NamedTuple):
    """A model's number of latent factors and per-rating regularization strength."""

    factors: int = 200
    reg: float = 0.1


def spans(settings: Sequence[Hyperparameters]) -> list[slice]:
    """Return the slice of ``features`` that holds each model's vector."""
    ends = np.cumsum([params.factors for params in settings]).tolist()
    return [slice(end - params.factors, end) for params, end in zip(settings, ends)]


class HalfStep(NamedTuple):
    """Configuration for one ALS half-step: hyperparameters and ``precision`` ('float' or 'double').

    ``is_draft`` marks intermediate output that only the next half-step reads, so ``features`` are serialized
    as raw bytes and squared errors are omitted.
    """

    settings: Sequence[Hyperparameters]
    precision: str
    is_draft: bool

    @property
    def schema(self) -> str:
        """The output schema. A row has either features and squared errors, or partial moments for a split id."""
        features_type = "binary" if self.is_draft else f"array<{self.precision}>"
        return (
            f"id bigint, n_ratings bigint, readers array<int>, features {features_type}, "
            "squared_errors array<double>, moments array<double>"
        )

    @property
    def dtype(self) -> type:
        return np.float32 if self.precision == "float" else np.float64

    def read(self, features: pa.ChunkedArray) -> np.ndarray:
        return (
            to_matrix(features)
            if pa.types.is_list(features.type)
            else from_bytes(features, self.dtype)
        )

    def write(self, vectors: np.ndarray) -> pa.Array:
        vectors = vectors.astype(self.dtype, copy=False)
        return to_bytes(vectors) if self.is_draft else to_lists(vectors)


class _Block:
    """Rating cells ``(id, partner, n, score, reader)`` grouped by id, with their partners' factor vectors."""

    def __init__(self, cells: pa.Table, partners: pa.Table, step: HalfStep):
        cells = cells.sort_by([("id", "ascending"), ("partner", "ascending")])
        self.vectors = step.read(partners["features"])
        self.vector_rows = pc.index_in(
            cells["partner"], partners["owner"].combine_chunks()
        ).to_numpy()
        self.ids, self.starts, self.sizes = np.unique(
            cells["id"].to_numpy(), return_index=True, return_counts=True
        )
        self.n_ratings = np.add.reduceat(cells["n"].to_numpy(), self.starts)
        self.scales = np.sqrt(cells["n"].to_numpy()).astype(self.vectors.dtype)
        self.targets = (
            cells["score"].to_numpy().astype(self.vectors.dtype) * self.scales
        )
        readers = (
            cells.group_by("id", use_threads=False)
            .aggregate([("reader", "distinct")])
            .sort_by("id")
        )
        self.readers = readers["reader_distinct"].combine_chunks()

    def equations(
        self, cell_indices: np.ndarray, factor_slice: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weighted design matrix (partner vectors) and targets (scores) for the given cells."""
        vectors = self.vectors[self.vector_rows[cell_indices], factor_slice]
        scales = self.scales[cell_indices]
        weighted_indices = np.nonzero(scales > 1)
        vectors[weighted_indices] *= scales[weighted_indices][:, None]
        return vectors, self.targets[cell_indices][..., None]

    def rows(
        self,
        id_slice: slice,
        features: pa.Array,
        errors: np.ndarray,
        moments: np.ndarray,
    ) -> pa.RecordBatch:
        """Build a record batch matching ``HalfStep.schema`` for a slice of the ids."""
        id_columns = {
            "id": self.ids[id_slice],
            "n_ratings": self.n_ratings[id_slice],
            "readers": self.readers[id_slice],
        }
        result_columns = {
            "features": features,
            "squared_errors": to_lists(errors),
            "moments": to_lists(moments),
        }
        return pa.record_batch(id_columns | result_columns)


def solve_block(
    packed_cells: pa.Table, partners: pa.Table, step: HalfStep
) -> Iterator[pa.RecordBatch]:
    """Yield solutions for ids contained in this block, and partial ``moments`` for ids split across blocks."""
    cells = unpack_block(packed_cells)
    if (unsplit_cells := cells.filter(pc.invert(cells["is_split"]))).num_rows:
        yield _solve_block(_Block(unsplit_cells, partners, step), step)
    if (split_cells := cells.filter(cells["is_split"])).num_rows:
        yield from _compute_partial_moments(_Block(split_cells, partners, step), step)


def solve_from_moments(
    batches: Iterator[pa.RecordBatch], step: HalfStep
) -> pa.RecordBatch:
    """Sum the partial ``moments`` of one id and solve the resulting normal equations."""
    moments, n_ratings, readers = 0.0, 0, set()
    for batch in batches:
        moments += to_matrix(batch["moments"]).sum(axis=0)
        n_ratings += pc.sum(batch["n_ratings"]).as_py()
        readers.update(pc.unique(batch["readers"].flatten()).to_pylist())
    vectors, errors = [], []
    for n_factors, reg in step.settings:
        gram, moments = np.split(moments, [(n_factors + 1) ** 2])
        gram = gram.reshape(n_factors + 1, n_factors + 1)
        x = _solve_regularized(
            gram[None, :-1, :-1].copy(),
            gram[None, :-1, -1:],
            np.array([reg * n_ratings]),
        ).ravel()
        vectors.append(x)
        errors.append(np.append(x, -1) @ gram @ np.append(x, -1))
    features = step.write(np.concatenate(vectors)[None])[0].as_py()
    solution = [batch["id"][0], n_ratings, sorted(readers), features, errors, []]
    return pa.record_batch([[value] for value in solution], batch.schema)


def _solve_block(block: _Block, step: HalfStep) -> pa.RecordBatch:
    """Solve for every id in the block, batching ids that have the same number of cells."""
    features = np.empty((len(block.ids), block.vectors.shape[1]), block.vectors.dtype)
    errors = np.empty((len(block.ids), 0 if step.is_draft else len(step.settings)))
    for model_index, (params, factor_slice) in enumerate(
        zip(step.settings, spans(step.settings))
    ):
        for n_cells in np.unique(block.sizes):
            same_size_rows = np.flatnonzero(block.sizes == n_cells)
            for row_slice in iter_row_slices(
                len(same_size_rows), n_cells * params.factors, 2**17
            ):
                batch_rows = same_size_rows[row_slice]
                a, y = block.equations(
                    block.starts[batch_rows, None] + np.arange(n_cells), factor_slice
                )
                x = _solve_ridge(a, y, params.reg * block.n_ratings[batch_rows])
                features[batch_rows, factor_slice] = x[..., 0]
                if not step.is_draft:
                    errors[batch_rows, model_index] = np.square(a @ x - y).sum(
                        axis=(1, 2)
                    )
    return block.rows(
        slice(None), step.write(features), errors, np.empty((len(block.ids), 0))
    )


def _compute_partial_moments(block: _Block, step: HalfStep) -> Iterator[pa.RecordBatch]:
    """Yield each id's partial Gram matrix ``[A y]' [A y]``, to be summed across blocks."""
    for row, (start, n_cells) in enumerate(zip(block.starts, block.sizes)):
        cell_indices = np.arange(start, start + n_cells)
        augmented_matrices = (
            np.hstack(block.equations(cell_indices, factor_slice), dtype=np.float64)
            for factor_slice in spans(step.settings)
        )
        moments = np.concatenate(
            [(matrix.T @ matrix).ravel() for matrix in augmented_matrices]
        )
        yield block.rows(
            slice(row, row + 1),
            step.write(np.empty((1, 0))),
            np.empty((1, 0)),
            moments[None],
        )


def _solve_ridge(a: np.ndarray, y: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Solve a batch of ridge regressions in dual or primal form, whichever gives the smaller system.

    Most users have far fewer ratings than the model has factors, so the dual form saves most of the work.
    Falls back to double precision if the batch's matrix products overflow single precision.
    """
    a_t = a.transpose(0, 2, 1)
    use_dual = a.shape[1] < a.shape[2]
    with np.errstate(over="ignore", invalid="ignore"):
        grams, rhs = (a @ a_t, y) if use_dual else (a_t @ a, a_t @ y)
        has_overflow = not np.isfinite(np.einsum("ijj", grams).sum() + rhs.sum())
    if has_overflow and a.dtype != np.float64:
        return _solve_ridge(a.astype(np.float64), y.astype(np.float64), penalties)
    solutions = _solve_regularized(grams, rhs, penalties)
    return a_t @ solutions if use_dual else solutions


def _solve_regularized(
    grams: np.ndarray, rhs: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Solve ``(gram + penalty * I) x = rhs``. For extreme scores, raise the penalty so it is not lost to rounding."""
    diagonals = np.einsum("ijj->ij", grams)
    diagonals += np.maximum(
        penalties[:, None], 16 * np.finfo(grams.dtype).eps * diagonals
    )
    return np.linalg.solve(grams, rhs)
