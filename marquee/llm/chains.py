"""Batched forward-backward algorithm for Markov chains.

Disproportionately long sequences are split into chunks that are processed in parallel. Each chunk's matrix product
propagates the weights exactly from one boundary to the other, so the results match those of the unsplit sequence.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from marquee.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

CHUNK_STEPS = 1_024

# Approximate fixed overhead of one time step, measured in weight updates, regardless of batch size.
_STEP_COST = 2_048


class Lockstep:
    """Time-major layout of a batch of sequences: all first elements, then all second elements, and so on.

    Each sequence is assigned a lane, longest first, so each time step is a contiguous slice of rows that continues
    the leading lanes of the previous step. For each row, ``sequence`` holds its sequence index and ``element``
    holds its position in the concatenated sequences.

    A sequence longer than its ``chunk_steps`` is split into chunks, one per lane. ``handovers`` lists the
    ``(lane, next_lane)`` pairs of consecutive chunks, in sequence order.
    """

    def __init__(self, lengths: np.ndarray, chunk_steps: np.ndarray | None = None):
        chunk_steps = np.maximum(lengths if chunk_steps is None else chunk_steps, 1)
        n_chunks = -(-lengths // chunk_steps)
        sequence_ids = lengths_to_parent_indices(n_chunks)
        chunk_indices = concat_ranges(0, n_chunks)
        chunk_lengths = np.minimum(
            lengths[sequence_ids] - chunk_indices * chunk_steps[sequence_ids],
            chunk_steps[sequence_ids],
        )
        lane_to_chunk = np.argsort(-chunk_lengths, kind="stable")
        self.lane_lengths = chunk_lengths[lane_to_chunk]
        self.n_started = len(chunk_lengths)
        self.handovers = np.argsort(lane_to_chunk)[
            np.flatnonzero(chunk_indices)[:, None] + [-1, 0]
        ]

        self.widths = len(chunk_lengths) - np.cumsum(np.bincount(chunk_lengths))[:-1]
        self.bounds = lengths_to_offsets(self.widths)
        self.steps = [
            slice(start, end) for start, end in pairwise(self.bounds.tolist())
        ]
        row_to_chunk = lane_to_chunk[concat_ranges(0, self.widths)]
        self.sequence, self.element = sequence_ids[row_to_chunk], lengths_to_offsets(
            chunk_lengths
        )[row_to_chunk] + lengths_to_parent_indices(self.widths)

    @staticmethod
    def for_chain(lengths: np.ndarray, n_states: int) -> "Lockstep":
        """Build a layout, chunking sequences whose step overhead exceeds the cost of matrix products for all elements."""
        should_split = lengths * _STEP_COST > lengths.sum() * n_states**2
        return Lockstep(lengths, np.where(should_split, CHUNK_STEPS, lengths))

    def predecessors(self) -> np.ndarray:
        """Return the previous row in the same lane for each row after the first time step."""
        return concat_ranges(self.bounds[:-2], self.widths[1:])

    def last_rows(self, lanes: np.ndarray) -> np.ndarray:
        return self.bounds[self.lane_lengths[lanes] - 1] + lanes


@dataclass(frozen=True)
class Posterior:
    """Posterior state probabilities per row, with expected initial-state and transition counts."""

    states: np.ndarray
    first_states: np.ndarray
    transitions: np.ndarray


@dataclass(frozen=True)
class MarkovChain:
    """Initial-state and transition weights, which must be positive but need not be normalized."""

    initial: np.ndarray
    transitions: np.ndarray

    def forward(
        self, emissions: np.ndarray, layout: Lockstep
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's normalized forward weights and scale. A sequence's weight is the product of its scales."""
        return self._forward(emissions, layout, self._leg_products(emissions, layout))

    def forward_backward(self, emissions: np.ndarray, layout: Lockstep) -> Posterior:
        """Compute state posteriors and expected counts, conditioned on each full sequence."""
        transfer_matrices = self._leg_products(emissions, layout)
        alpha, scales = self._forward(emissions, layout, transfer_matrices)
        transitions_t = np.ascontiguousarray(self.transitions.T, emissions.dtype)
        beta = np.ones_like(emissions)
        backward_weights = emissions / scales[:, None]
        for lanes in layout.handovers[::-1]:
            last_row, next_last_row = layout.last_rows(lanes)
            weights = self.transitions @ (
                transfer_matrices[lanes[1]] @ beta[next_last_row]
            )
            beta[last_row] = weights / (alpha[last_row] @ weights)
        for step, prev_step in pairwise(reversed(layout.steps)):
            weights = backward_weights[step]
            weights *= beta[step]
            np.dot(
                weights,
                transitions_t,
                out=beta[prev_step.start : prev_step.start + len(weights)],
            )

        prev_lanes, next_lanes = layout.handovers.T
        pair_weights = (
            alpha.take(layout.predecessors(), axis=0).T
            @ backward_weights[layout.n_started :]
        )
        pair_weights += alpha[layout.last_rows(prev_lanes)].T @ (
            backward_weights[next_lanes] * beta[next_lanes]
        )
        alpha *= beta
        initial_counts = np.delete(alpha[: layout.n_started], next_lanes, axis=0).sum(
            axis=0
        )
        return Posterior(alpha, initial_counts, self.transitions * pair_weights)

    def _forward(
        self,
        emissions: np.ndarray,
        layout: Lockstep,
        transfer_matrices: dict[int, np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        predicted = np.tile(self.initial, (layout.n_started, 1))
        for lane, next_lane in layout.handovers:
            weights = predicted[lane] @ transfer_matrices[lane]
            predicted[next_lane] = weights @ self.transitions / weights.sum()

        transitions = self.transitions.astype(emissions.dtype)
        ones = np.ones((len(transitions), 1), emissions.dtype)
        alpha = emissions.copy()
        scales = np.empty((len(emissions), 1), emissions.dtype)
        for step in layout.steps:
            weights = alpha[step]
            weights *= predicted[: len(weights)]
            weights /= np.dot(weights, ones, out=scales[step])
            predicted = np.dot(weights, transitions)
        return alpha, scales[:, 0]

    def _leg_products(
        self, emissions: np.ndarray, layout: Lockstep
    ) -> dict[int, np.ndarray]:
        """Return the transfer matrix for each chunk of a split sequence, keyed by lane.

        Entry ``(i, j)`` is the total weight of all paths from first state ``i`` to last state ``j``, up to scale.
        """
        lanes = np.unique(layout.handovers)
        n_states = len(self.initial)
        transfer_matrices = emissions[lanes, None] * np.eye(n_states)
        ones = np.ones(n_states**2)
        active_counts = np.trim_zeros(np.searchsorted(lanes, layout.widths[1:]))
        for step, n in zip(layout.steps[1:], active_counts):
            active_matrices = transfer_matrices[:n]
            scaled_emissions = (
                emissions[step.start + lanes[:n]]
                / (active_matrices.reshape(n, -1) @ ones)[:, None]
            )
            propagated = active_matrices.reshape(-1, n_states) @ self.transitions
            np.multiply(
                propagated.reshape(active_matrices.shape),
                scaled_emissions[:, None],
                out=active_matrices,
            )
        return dict(zip(lanes.tolist(), transfer_matrices))
