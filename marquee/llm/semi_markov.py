"""Viterbi and forward-backward algorithms for a semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A token sequence is split into labelled segments of bounded length. A segmentation's score is the sum of its segment
scores and label transition scores. Label 0, ``OUTSIDE_LABEL``, is also the start and end state of every sequence.

Scores are indexed by ``Lockstep`` row: ``scores[row, length - 1, label]`` scores the segment ending at that row.
"""

from collections.abc import Callable, Iterator

import numpy as np

from marquee.llm.arrays import batch_slices_by_size
from marquee.llm.chains import Lockstep

OUTSIDE_LABEL = 0
LOG_ZERO = -1e9

# Approximate number of rows whose scores are held in memory at once.
ROWS_PER_BATCH = 2**13

# Reduces an array along axis 1. Returns the result and the trace (argmax or softmax) needed by the backward pass.
_Reduction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def viterbi_decode(
    score_fn: Callable[[slice], np.ndarray], transitions: np.ndarray, layout: Lockstep
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the last row, length and label of every non-outside segment in each sequence's best segmentation."""

    def iter_step_scores() -> Iterator[np.ndarray]:
        for steps in batch_slices_by_size(layout.widths, ROWS_PER_BATCH):
            bounds = layout.bounds[steps.start : steps.stop + 1]
            yield from np.split(
                score_fn(slice(bounds[0], bounds[-1])), bounds[1:-1] - bounds[0]
            )

    best_length, best_label = np.empty(
        (2, len(layout.element), len(transitions)), np.int8
    )
    for step, (lengths, labels) in zip(
        layout.steps, _forward(iter_step_scores(), transitions, _max_and_argmax)
    ):
        best_length[step], best_label[step] = lengths + 1, labels

    lanes = np.arange(layout.n_started)
    remaining, labels = layout.lane_lengths, np.full(len(lanes), OUTSIDE_LABEL)
    segments = [np.empty((3, 0), np.int64)]
    while len(lanes):
        rows = layout.bounds[remaining - 1] + lanes
        labels = best_label[rows, labels]
        lengths = best_length[rows, labels]
        segments.append(np.stack([rows, lengths, labels])[:, labels != OUTSIDE_LABEL])
        lanes, labels, remaining = (
            array[remaining > lengths] for array in (lanes, labels, remaining - lengths)
        )
    return tuple(np.concatenate(segments, axis=1))


def could_win(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return a mask of the segments that could appear in an optimal segmentation.

    ``scores`` has one row per segment, covering labels 1 and up. A segment can be pruned if labelling its tokens as
    outside, at a score of 0 each, scores higher regardless of the adjacent labels.
    """
    max_incoming_gain = (transitions - transitions[:, [OUTSIDE_LABEL]]).max(axis=0)
    max_outgoing_gain = (transitions - transitions[OUTSIDE_LABEL]).max(axis=1)
    return (scores + (max_incoming_gain + max_outgoing_gain)[1:]).max(axis=1) >= (
        lengths - 1
    ) * transitions[OUTSIDE_LABEL, OUTSIDE_LABEL]


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, layout: Lockstep
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's marginal probability, shaped like ``scores``, and the expected transition counts."""
    traces = list(
        _forward(
            (scores[step] for step in layout.steps), transitions, _logsumexp_and_softmax
        )
    )
    marginals = np.empty_like(scores)
    transition_counts = np.zeros_like(transitions)

    # start_probs[lane, k, label] is the probability that a segment with that label starts just after the row k steps back.
    start_probs = np.zeros((layout.n_started, *scores.shape[1:]), scores.dtype)
    start_probs[:, 0, OUTSIDE_LABEL] = 1
    for step, (length_probs, label_probs) in zip(
        reversed(layout.steps), reversed(traces)
    ):
        active_probs = start_probs[: len(length_probs)]
        pair_marginals = label_probs * active_probs[:, :1]
        transition_counts += pair_marginals.sum(axis=0)
        marginals[step] = length_probs * pair_marginals.sum(axis=2)[:, None]
        active_probs[:, :-1], active_probs[:, -1] = active_probs[:, 1:], 0
        active_probs += marginals[step]
    transition_counts[OUTSIDE_LABEL] += start_probs[:, 0].sum(axis=0)
    return marginals, transition_counts


def _forward(
    scores_by_step: Iterator[np.ndarray], transitions: np.ndarray, reduce_fn: _Reduction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each step's traces from reducing over the last segment's length, then its label given the next label."""
    incoming_scores = None
    for scores in scores_by_step:
        if incoming_scores is None:
            incoming_scores = np.full_like(scores, LOG_ZERO)
            incoming_scores[:, 0] = transitions[OUTSIDE_LABEL]
        end_scores, length_trace = reduce_fn(incoming_scores[: len(scores)] + scores)
        next_scores, label_trace = reduce_fn(end_scores[:, :, None] + transitions)
        incoming_scores = np.concatenate(
            [next_scores[:, None], incoming_scores[: len(scores), :-1]], axis=1
        )
        yield length_trace, label_trace


def _max_and_argmax(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return values.max(axis=1), values.argmax(axis=1)


def _logsumexp_and_softmax(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    max_values = values.max(axis=1, keepdims=True)
    weights = np.exp(np.maximum(values - max_values, -30))
    total = weights.sum(axis=1, keepdims=True)
    return (max_values + np.log(total))[:, 0], weights / total
