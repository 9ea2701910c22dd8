"""Semi-Markov conditional random field (CRF) that jointly predicts entity boundaries and kinds."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from marquee.llm import semi_markov
from marquee.llm.arrays import (
    merge_ranges_by_group,
    lengths_to_parent_indices,
    batch_slices_by_size,
    concat_ranges,
)
from marquee.llm.chains import Lockstep
from marquee.llm.fitting import Adagrad, sum_by_group
from marquee.llm.pii.rules import RULES
from marquee.llm.pii.spans import MAX_ENTITY_TOKENS, N_FEATURES, Candidates, Tokens
from marquee.llm.semi_markov import LOG_ZERO, OUTSIDE_LABEL
from marquee.llm.texts import TextBuffer
from marquee.operators.blocks import iter_row_slices

# The CRF label of each entity kind is its index in this tuple plus one.
KINDS = (*RULES, "national_id", "secret", "person", "street_address")

_EXAMPLES_PER_STEP = 100


@dataclass(frozen=True)
class Example:
    """A UTF-8 training text with every entity as ``(start, end, kind)`` in byte offsets. Entities must not overlap."""

    text: bytes
    entities: Sequence[tuple[int, int, str]]


@dataclass(frozen=True)
class SpanModel:
    """A trained CRF, holding feature weights for each entity kind and label transition weights."""

    weights: np.ndarray
    transitions: np.ndarray

    def entities(self, texts: TextBuffer) -> np.ndarray:
        """Return the entities on the Viterbi path as three rows: start offsets, end offsets and ``KINDS`` indices."""
        tokens = Tokens(texts)
        starts, lengths = self._contested(tokens)
        by_length = np.argsort(lengths)
        batches = (
            by_length[rows]
            for rows in batch_slices_by_size(
                lengths[by_length], semi_markov.ROWS_PER_BATCH
            )
        )
        decoded = [
            self._decode(_Lattice(tokens, starts[batch], lengths[batch]))
            for batch in batches
        ]
        return np.concatenate([np.empty((3, 0), np.int64), *decoded], axis=1)

    def scores(self, candidates: Candidates, n_rows: int) -> np.ndarray:
        """Score every segment. Only single tokens can take the outside label, and only candidates can be entities."""
        scores = np.full((n_rows, MAX_ENTITY_TOKENS, len(KINDS) + 1), LOG_ZERO)
        scores[:, 0, OUTSIDE_LABEL] = 0
        scores[candidates.rows, candidates.reaches, 1:] = self._by_kind(candidates)
        return scores

    def _by_kind(self, candidates: Candidates) -> np.ndarray:
        return sum(
            self.weights.take(feature_ids, axis=0)
            for feature_ids in candidates.features.T
        )

    def _contested(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Prune sequences to the candidates that could be on the Viterbi path. Other tokens take the outside label.

        Pruning is vectorised across tokens, so a table of numbers on one long line does not cause a straggler task.
        """
        starts, lengths = tokens.stretches()
        last_tokens = concat_ranges(starts, lengths)
        positions = concat_ranges(0, lengths)
        sequence_ids = lengths_to_parent_indices(lengths)
        viable_spans = [np.empty((3, 0), np.int64)]
        for batch in iter_row_slices(len(last_tokens), 1, semi_markov.ROWS_PER_BATCH):
            candidates = tokens.candidates(last_tokens[batch], positions[batch])
            is_viable = semi_markov.could_win(
                self._by_kind(candidates), candidates.reaches + 1, self.transitions
            )
            rows = batch.start + candidates.rows[is_viable]
            lookbacks = candidates.reaches[is_viable]
            viable_spans.append(
                np.stack(
                    [
                        sequence_ids[rows],
                        last_tokens[rows] - lookbacks,
                        last_tokens[rows] + 1,
                    ]
                )
            )
        _, starts, stops = merge_ranges_by_group(*np.concatenate(viable_spans, axis=1))
        return starts, stops - starts

    def _decode(self, lattice: "_Lattice") -> np.ndarray:
        def score_rows(rows: slice) -> np.ndarray:
            return self.scores(lattice.candidates(rows), rows.stop - rows.start)

        rows, lengths, labels = semi_markov.viterbi_decode(
            score_rows, self.transitions, lattice.layout
        )
        last_tokens = lattice.row_tokens[rows]
        return np.stack(
            [
                lattice.tokens.starts[last_tokens - lengths + 1],
                lattice.tokens.ends[last_tokens],
                labels - 1,
            ]
        )


def fit(examples: Sequence[Example], epochs: int = 2) -> SpanModel:
    """Train the CRF by maximising conditional likelihood. With no examples, the model predicts no entities."""
    model = SpanModel(
        np.zeros((N_FEATURES, len(KINDS)), np.float32), np.zeros((len(KINDS) + 1,) * 2)
    )
    chunks = (
        examples[start : start + _EXAMPLES_PER_STEP]
        for start in range(0, len(examples), _EXAMPLES_PER_STEP)
    )
    batches = [_Minibatch(chunk) for chunk in chunks]
    weight_opt = Adagrad(model.weights, rate=0.7, penalty=0.01)
    transition_opt = Adagrad(model.transitions, rate=0.3)
    for batch in batches * epochs:
        scores = model.scores(batch.candidates, len(batch.layout.element))
        marginals, expected_transitions = semi_markov.compute_marginals(
            scores, model.transitions, batch.layout
        )
        weight_opt.step(
            batch.by_feature(batch.segments - batch.of_candidates(marginals)),
            batch.rows,
        )
        transition_opt.step(batch.n_transitions - expected_transitions)
    return model


class _Lattice:
    """A batch of token sequences laid out for Viterbi decoding and the forward-backward algorithm."""

    def __init__(self, tokens: Tokens, starts: np.ndarray, lengths: np.ndarray):
        self.tokens = tokens
        self.layout = Lockstep(lengths)
        self.row_tokens = concat_ranges(starts, lengths)[self.layout.element]
        self._places = self.row_tokens - starts[self.layout.sequence]

    def candidates(self, rows: slice) -> Candidates:
        return self.tokens.candidates(self.row_tokens[rows], self._places[rows])


class _Minibatch:
    """A batch of examples with the weight-independent inputs to a gradient step precomputed.

    Entities are expanded to token boundaries. Any that still match no candidate span take the outside label.
    """

    def __init__(self, examples: Sequence[Example]):
        texts = TextBuffer(
            pa.array([example.text for example in examples], pa.binary())
        )
        tokens = Tokens(texts)
        lattice = _Lattice(tokens, *tokens.stretches())
        self.layout = lattice.layout
        self.candidates = lattice.candidates(slice(None))
        self.rows, self._row_of_feature = np.unique(
            self.candidates.features.ravel(), return_inverse=True
        )

        gold_labels, gold_lookbacks = np.zeros((2, len(tokens.starts)), np.int64)
        for text_offset, example in zip(texts.starts, examples):
            for start, end, kind in example.entities:
                first, last = np.searchsorted(
                    tokens.ends, [text_offset + start + 1, text_offset + end]
                )
                gold_labels[last], gold_lookbacks[last] = (
                    KINDS.index(kind) + 1,
                    last - first,
                )
        rows = self.candidates.rows
        lookbacks = self.candidates.reaches
        last_tokens = lattice.row_tokens[rows]
        labels = np.where(
            gold_lookbacks[last_tokens] == lookbacks,
            gold_labels[last_tokens],
            OUTSIDE_LABEL,
        )
        self.segments = np.eye(len(KINDS) + 1)[labels, 1:]
        self.n_transitions = _count_transitions(
            lattice, last_tokens[labels > 0], lookbacks[labels > 0], labels[labels > 0]
        )

    def of_candidates(self, segment_values: np.ndarray) -> np.ndarray:
        """Gather per-segment values into a matrix with one row per candidate and one column per entity kind."""
        return segment_values[self.candidates.rows, self.candidates.reaches, 1:]

    def by_feature(self, per_candidate: np.ndarray) -> np.ndarray:
        """Sum per-candidate values by feature, aligned with the weight indices in ``rows``."""
        per_feature = np.repeat(
            per_candidate, self.candidates.features.shape[1], axis=0
        )
        return sum_by_group(self._row_of_feature, per_feature, len(self.rows))


def _count_transitions(
    lattice: _Lattice,
    last_tokens: np.ndarray,
    lookbacks: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Count label transitions, given each entity's last token, lookback (length minus one) and label."""
    token_labels = np.full(len(lattice.tokens.starts), OUTSIDE_LABEL)
    token_labels[last_tokens] = labels
    segment_ends = np.setdiff1d(
        lattice.row_tokens, concat_ranges(last_tokens - lookbacks, lookbacks)
    )
    sequence_starts = np.searchsorted(
        segment_ends, lattice.row_tokens[: lattice.layout.n_started]
    )
    path = np.append(
        np.insert(token_labels[segment_ends], sequence_starts, OUTSIDE_LABEL),
        OUTSIDE_LABEL,
    )
    counts = np.zeros((len(KINDS) + 1,) * 2)
    np.add.at(counts, (path[:-1], path[1:]), 1)
    return counts
