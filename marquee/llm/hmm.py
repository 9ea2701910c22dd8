"""A hidden Markov model of documents, trained with Baum-Welch over the full corpus (Rabiner, 1989).

States emit word classes, so model size is independent of vocabulary size. A word's class is a hash of its first
two bytes, last three bytes and length. Short function words therefore get their own classes, while longer words
share a class with similarly inflected words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marquee.llm.arrays import GOLDEN_RATIO_64
from marquee.llm.chains import MarkovChain, Lockstep
from marquee.llm.fitting import sample_passages, sum_batch_matrices, sum_by_group
from marquee.llm.texts import (
    NON_WHITESPACE,
    TextBuffer,
    WordSpans,
    slices_by_length,
    repartition_if_small,
    valid_utf8_text,
)

_CLASS_BITS = 15

# Class id of the end-of-text token.
END_CLASS = 2**_CLASS_BITS
N_CLASSES = END_CLASS + 1

_PSEUDO_COUNT = 0.01

# Interpolation weight of the corpus-wide distribution in each state's emissions, so no class has zero probability.
_SHARED_EMISSIONS = 0.01

_SEED_PASSAGE_CHARS = 400
_SEED_ITERATIONS = 20


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A Markov chain over hidden states, and emission probabilities indexed by ``[class, state]``."""

    chain: MarkovChain
    emissions: np.ndarray

    @property
    def n_states(self) -> int:
        return self.emissions.shape[1]

    @staticmethod
    def from_counts(counts: np.ndarray) -> "HiddenMarkovModel":
        """Run the M-step. ``counts`` has one row per class, then one per previous state, then one for initial states."""
        emissions, transitions = np.split(counts + _PSEUDO_COUNT, [N_CLASSES])
        transitions /= transitions.sum(axis=1, keepdims=True)
        background_probs = emissions.sum(axis=1, keepdims=True) / emissions.sum()
        emissions = (1 - _SHARED_EMISSIONS) / emissions.sum(
            axis=0
        ) * emissions + _SHARED_EMISSIONS * background_probs
        return HiddenMarkovModel(
            MarkovChain(transitions[-1], transitions[:-1]), emissions
        )

    def expected_counts(self, classes: np.ndarray, layout: Lockstep) -> np.ndarray:
        """Run the E-step and return counts in the format ``from_counts`` expects. Counts are additive across corpora."""
        posterior = self.chain.forward_backward(
            self.emissions.astype(np.float32).take(classes, axis=0), layout
        )
        return np.vstack(
            [
                sum_by_group(classes, posterior.states, N_CLASSES),
                posterior.transitions,
                posterior.first_states,
            ]
        )

    def log10_likelihoods(self, classes: np.ndarray, layout: Lockstep) -> np.ndarray:
        """Return the log10 likelihood of each class sequence, marginalized over all state paths."""
        _, scales = self.chain.forward(self.emissions.take(classes, axis=0), layout)
        return np.bincount(layout.sequence, np.log10(scales))


def build_class_sequences(
    texts: TextBuffer, words: WordSpans, n_states: int
) -> tuple[np.ndarray, Lockstep]:
    """Return each text's word classes plus ``END_CLASS`` in time-major order, and the layout chosen for ``n_states``."""
    layout = Lockstep.for_chain(words.counts + 1, n_states)
    return (
        np.insert(
            compute_word_classes(texts, words.starts, words.ends),
            words.offsets[1:],
            END_CLASS,
        )[layout.element],
        layout,
    )


def compute_word_classes(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the word class of each byte range. Empty ranges map to ``END_CLASS``."""
    signature = np.minimum(ends - starts, 6)
    for position in (
        starts,
        np.minimum(starts + 1, ends),
        *(np.maximum(ends - offset, starts) for offset in (3, 2, 1)),
    ):
        signature = signature << 8 | texts.data[position]
    return np.where(
        ends > starts,
        (signature.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - _CLASS_BITS)).view(
            np.int64
        ),
        END_CLASS,
    )


def tokenize_lowercase(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[TextBuffer, WordSpans]:
    """Lowercase A-Z and split on ASCII whitespace, returning the texts and their word spans."""
    texts = TextBuffer(pc.ascii_lower(column))
    return texts, texts.words(NON_WHITESPACE)


def train(
    docs: DataFrame,
    n_states: int = 8,
    passes: int = 3,
    seed_documents: int = 1_000,
    seed: int = 0,
) -> HiddenMarkovModel:
    """Run ``passes`` Baum-Welch iterations over the full texts in ``(doc_id, text)``. Null text is treated as empty.

    Each pass sums the expected counts across partitions. Randomly initialized states need many passes to break
    symmetry, so the model is warm-started on short passages from at most ``seed_documents`` documents.
    """
    shape = (N_CLASSES + n_states + 1, n_states)
    counts = np.random.default_rng(seed).exponential(size=shape)
    counts[N_CLASSES:-1] += 4 * n_states * np.eye(n_states)
    model = HiddenMarkovModel.from_counts(counts)

    passages = sample_passages(
        docs.select("doc_id", "text"), seed_documents, _SEED_PASSAGE_CHARS
    )
    sample = build_class_sequences(*tokenize_lowercase(passages["text"]), n_states)
    for _ in range(_SEED_ITERATIONS):
        model = HiddenMarkovModel.from_counts(model.expected_counts(*sample))

    texts = repartition_if_small(docs.select(valid_utf8_text()))
    for _ in range(passes):
        model = _run_baum_welch_pass(texts, model, shape)
    return model


def _run_baum_welch_pass(
    texts: DataFrame, model: HiddenMarkovModel, shape: tuple[int, int]
) -> HiddenMarkovModel:
    def compute_batch_counts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for row_indices in slices_by_length(batch["text"]):
            yield model.expected_counts(
                *build_class_sequences(
                    *tokenize_lowercase(batch["text"].take(row_indices)), model.n_states
                )
            )

    return HiddenMarkovModel.from_counts(
        sum_batch_matrices(texts, compute_batch_counts, shape)
    )
