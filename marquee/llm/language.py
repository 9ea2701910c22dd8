"""Word-level language identification with a linear-chain conditional random field (CRF).

Emission scores come from a word's affixes, byte n-grams and lexicon entry. Learned transitions favor the same
language for adjacent words unless there is strong evidence of a switch (Lafferty, McCallum and Pereira, 2001). Only
document-level labels exist, so the CRF is trained on code-switched sequences spliced from labelled documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    batch_slices_by_size,
    concat_ranges,
    find_run_starts,
)
from marquee.llm.chains import MarkovChain, Lockstep, Posterior
from marquee.llm.fitting import Adagrad, sample_passages, sum_by_group
from marquee.llm.texts import (
    SLICE_BYTES,
    Columns,
    TextBuffer,
    WordSpans,
    apply_text_kernel,
    byte_class,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_WORD_BYTES = byte_class(rb"[A-Za-z\x80-\xFF]")
_HASH_BITS = 17
_NGRAM_SIZES = (2, 3, 4)
_AFFIX_BYTES = 5
_MIN_LEXICON_COUNT = 3

# Inference memory scales with words times languages, so the slice size shrinks above this many languages.
_LANGUAGES_PER_FULL_SLICE = 4

_MEAN_WORDS_PER_SPLICE = 40
_WORDS_PER_SEQUENCE = 48
_WORDS_PER_STEP = 4_000
_EPOCHS = 3

_RESULT_SCHEMA = "lang_pred string, lang_score double, lang_spans array<struct<lang: string, start: int, end: int>>"


@dataclass(frozen=True)
class _Features:
    """Feature ids for a batch of words. Word ``i`` has ``ids[offsets[i]:offsets[i + 1]]``, which is never empty."""

    ids: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class LanguageCRF:
    """A trained CRF with feature, initial-state and transition log weights, each with one column per language.

    ``alphabet`` holds the characters seen in the training words.
    """

    languages: list[str]
    alphabet: str
    lexicon: pa.Array
    weights: np.ndarray
    initial: np.ndarray
    transitions: np.ndarray

    def posterior(
        self, features: _Features, word_ids: np.ndarray, layout: Lockstep
    ) -> Posterior:
        """Run forward-backward over sequences of ``word_ids``, which index the words in ``features``."""
        scores = np.stack(
            [
                np.add.reduceat(column.take(features.ids), features.offsets[:-1])
                for column in self.weights.T
            ]
        )
        potentials = np.exp(scores - scores.max(axis=0), dtype=np.float64).T
        chain = MarkovChain(np.exp(self.initial), np.exp(self.transitions))
        return chain.forward_backward(
            potentials.take(word_ids[layout.element], axis=0), layout
        )


def fit(
    labelled: DataFrame,
    sample_documents: int = 3_000,
    passage_chars: int = 600,
    seed: int = 0,
) -> LanguageCRF:
    """Train on one passage per document, sampling at most ``sample_documents`` rows of ``(doc_id, text, lang)``.

    Languages are sampled in proportion to the square root of their row count, so rare ones are represented. Rows
    with no language or no text are ignored. If there are no usable rows, the model has no languages.
    """
    labelled = labelled.select("doc_id", "text", F.col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    n_docs = (
        F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values())))[
            F.col("lang")
        ]
        if counts
        else F.lit(1)
    )
    sample = sample_passages(
        labelled, sample_documents, passage_chars, weight=1 / F.sqrt(n_docs)
    )

    words, vocabulary, word_ids = _extract_words_with_letters(
        TextBuffer(sample["text"])
    )
    languages, labels = np.unique(
        sample["lang"].to_numpy()[words.counts > 0], return_inverse=True
    )
    lexicon = vocabulary.filter(
        np.bincount(word_ids, minlength=len(vocabulary)) >= _MIN_LEXICON_COUNT
    ).unique()
    n = len(languages)
    weights = np.zeros((2**_HASH_BITS + 1 + len(lexicon), n), np.float32)
    alphabet = "".join(sorted(set().union(*vocabulary.to_pylist())))
    model = LanguageCRF(
        languages.tolist(), alphabet, lexicon, weights, np.zeros(n), np.zeros((n, n))
    )
    if n > 1:
        _train(
            model,
            vocabulary,
            word_ids,
            np.repeat(labels, words.counts[words.counts > 0]),
            seed,
        )
    return model


def predict_languages(docs: DataFrame, model: LanguageCRF) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_spans`` to ``docs``, using only each row's full ``text``.

    The prediction is the language with the highest expected fraction of words, and the score is that fraction. Ties
    go to the name that sorts first. Words with no character in the model's alphabet count toward no language, so
    text in an unseen script scores 0. Spans are runs of words with the same language or 'und', in code points.

    Null texts and texts without letters get 'und', a score of 0 and no spans, as do all texts if the model has no
    languages. All rows are preserved, including duplicates. Existing columns with these names are overwritten.
    """
    slice_bytes = (
        SLICE_BYTES
        * _LANGUAGES_PER_FULL_SLICE
        // max(len(model.languages), _LANGUAGES_PER_FULL_SLICE)
    )
    return apply_text_kernel(
        docs,
        lambda column: _predict_batch(model, TextBuffer(column)),
        _RESULT_SCHEMA,
        slice_bytes=slice_bytes,
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageCRF, min_score: float = 0.5
) -> DataFrame:
    """Return the unmodified rows of ``docs`` where one language accounts for at least ``min_score`` of the words."""
    scored = predict_languages(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= min_score)
    ).select("row.*")


def _predict_batch(model: LanguageCRF, texts: TextBuffer) -> Columns:
    words, vocabulary, word_ids = _extract_words_with_letters(texts)
    if not model.languages or not len(word_ids):
        n = len(texts)
        return {
            "lang_pred": pa.repeat(UNDETERMINED, n),
            "lang_score": np.zeros(n),
            "lang_spans": pa.array([[]] * n),
        }
    layout = Lockstep.for_chain(words.counts, len(model.languages))
    marginals = model.posterior(
        _features(vocabulary, model.lexicon), word_ids, layout
    ).states
    has_known_char = pc.match_substring_regex(
        vocabulary, f"[{model.alphabet}]"
    ).to_numpy(zero_copy_only=False)[word_ids]
    marginals[~has_known_char[layout.element]] = 0
    fractions = (
        sum_by_group(layout.sequence, marginals, len(texts))
        / np.maximum(words.counts, 1)[:, None]
    )

    names = pa.array([*model.languages, UNDETERMINED])
    labels = np.empty(len(word_ids), np.int64)
    labels[layout.element] = marginals.argmax(axis=1)
    labels[~has_known_char] = len(model.languages)
    run_starts = find_run_starts(
        lengths_to_parent_indices(words.counts) * len(names) + labels
    )
    run_ends = np.append(run_starts[1:], len(labels)) - 1
    return {
        "lang_pred": names.take(
            np.where(words.counts > 0, fractions.argmax(axis=1), len(model.languages))
        ),
        "lang_score": np.minimum(fractions.max(axis=1), 1.0),
        "lang_spans": texts.spans(
            words.starts[run_starts],
            words.ends[run_ends],
            lang=names.take(labels[run_starts]),
        ),
    }


def _extract_words_with_letters(
    texts: TextBuffer,
) -> tuple[WordSpans, pa.Array, np.ndarray]:
    """Return the spans of words containing a letter, the lowercased vocabulary, and each word's vocabulary index."""
    words = texts.words(_WORD_BYTES)
    encoded = texts.cut(words.starts, words.ends).dictionary_encode()
    vocabulary = pc.utf8_lower(encoded.dictionary.cast(pa.large_string()))
    word_ids = encoded.indices.to_numpy()
    has_letter = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    valid = np.flatnonzero(has_letter[word_ids])
    return (
        WordSpans(
            words.starts[valid],
            words.ends[valid],
            np.searchsorted(valid, words.offsets),
        ),
        vocabulary,
        word_ids[valid],
    )


def _features(vocabulary: pa.Array, lexicon: pa.Array) -> _Features:
    """Extract each word's features: its lexicon or out-of-vocabulary id, and hashed prefixes, suffixes and n-grams."""
    words = TextBuffer(vocabulary)
    octets = words.octets().copy()
    lengths = words.ends - words.starts
    ngram_counts = [np.maximum(lengths - size + 1, 0) for size in _NGRAM_SIZES]
    offsets = lengths_to_offsets(1 + 2 * _AFFIX_BYTES + sum(ngram_counts))
    ids = np.empty(offsets[-1], np.int64)
    write_offsets = offsets[:-1].copy()

    def hash_ngrams(
        namespace: int, positions: np.ndarray, sizes: np.ndarray | int
    ) -> np.ndarray:
        ngrams = octets[positions] << np.uint64(64 - 8 * sizes) >> 8
        return ((ngrams ^ (ngrams >> 29)) + namespace) * GOLDEN_RATIO_64 >> (
            64 - _HASH_BITS
        )

    ids[write_offsets] = (
        2**_HASH_BITS + 1 + pc.index_in(vocabulary, lexicon).fill_null(-1).to_numpy()
    )
    for size in range(1, _AFFIX_BYTES + 1):
        sizes = np.minimum(lengths, size)
        ids[write_offsets + size] = hash_ngrams(1, words.starts, sizes)
        ids[write_offsets + size + _AFFIX_BYTES] = hash_ngrams(
            2, words.ends - sizes, sizes
        )
    write_offsets += 1 + 2 * _AFFIX_BYTES
    for size, counts in zip(_NGRAM_SIZES, ngram_counts):
        ids[concat_ranges(write_offsets, counts)] = hash_ngrams(
            3, concat_ranges(words.starts, counts), size
        )
        write_offsets += counts
    return _Features(ids, offsets)


class _Minibatch:
    """Labelled words split into sequences, with the weight-independent inputs of a gradient step precomputed."""

    def __init__(
        self,
        model: LanguageCRF,
        vocabulary: pa.Array,
        word_ids: np.ndarray,
        labels: np.ndarray,
    ):
        unique_ids, self.codes = np.unique(word_ids, return_inverse=True)
        self.features = _features(vocabulary.take(unique_ids), model.lexicon)
        self.rows, self._row_of_feature = np.unique(
            self.features.ids, return_inverse=True
        )
        self.layout = Lockstep(
            np.bincount(np.arange(len(word_ids)) // _WORDS_PER_SEQUENCE)
        )
        states = np.eye(len(model.languages))[labels[self.layout.element]]
        initial, successors = np.split(states, [self.layout.n_started])
        self.observed = Posterior(
            states,
            initial.sum(axis=0),
            states[self.layout.predecessors()].T @ successors,
        )

    def by_feature(self, per_word: np.ndarray) -> np.ndarray:
        """Sum per-word values, given in layout order, by feature. The result aligns with the weight ``rows``."""
        per_unique_word = sum_by_group(
            self.codes[self.layout.element], per_word, len(self.features.offsets) - 1
        )
        per_feature = np.repeat(per_unique_word, np.diff(self.features.offsets), axis=0)
        return sum_by_group(self._row_of_feature, per_feature, len(self.rows))


def _train(
    model: LanguageCRF,
    vocabulary: pa.Array,
    word_ids: np.ndarray,
    labels: np.ndarray,
    seed: int,
) -> None:
    """Shuffle random-length runs of words, then maximize the conditional likelihood of their labels with Adagrad."""
    rng = np.random.default_rng(seed)
    splice_ids = np.cumsum(rng.random(len(word_ids)) < 1 / _MEAN_WORDS_PER_SPLICE)
    order = np.argsort(rng.permutation(splice_ids[-1] + 1)[splice_ids], kind="stable")
    batch_indices = [
        order[rows]
        for rows in batch_slices_by_size(np.ones(len(order), int), _WORDS_PER_STEP)
    ]
    batches = [
        _Minibatch(model, vocabulary, word_ids[indices], labels[indices])
        for indices in batch_indices
    ]

    weights_opt = Adagrad(model.weights, rate=0.15, penalty=0.02)
    initial_opt = Adagrad(model.initial, rate=0.1)
    transitions_opt = Adagrad(model.transitions, rate=0.2)
    for batch in batches * _EPOCHS:
        expected = model.posterior(batch.features, batch.codes, batch.layout)
        weights_opt.step(
            batch.by_feature(batch.observed.states - expected.states), batch.rows
        )
        initial_opt.step(batch.observed.first_states - expected.first_states)
        transitions_opt.step(batch.observed.transitions - expected.transitions)
