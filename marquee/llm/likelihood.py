"""Document likelihood scoring with a class-based language model trained on the corpus.

A hidden Markov model gives the probability of the word class sequence, and smoothed counts give each word's
probability within its class. Each class reserves one extra pseudocount for out-of-vocabulary words.

Counts for the full vocabulary stay in a DataFrame. Only the most frequent words are sent to every task. The rest are
looked up with a join, which avoids skew because the hot keys have already been removed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import hmm
from marquee.llm.arrays import (
    group_into_lists,
    lengths_to_parent_indices,
    batch_slices_by_size,
)
from marquee.llm.fitting import sum_batch_matrices, sum_by_group
from marquee.llm.texts import (
    SLICE_BYTES,
    Columns,
    TextBuffer,
    apply_text_kernel,
    byte_lengths,
    repartition_if_small,
    valid_utf8_text,
)
from marquee.operators.joins import join_dimension
from marquee.session import materialize, run_concurrently

SMOOTHING = 0.1

# Limits on the number and byte length of the frequent words sent to every task. Neither affects scores.
FREQUENT_WORDS = 2**18
_FREQUENT_WORD_BYTES = 32

# Words are never empty, so the empty string is a safe sentinel for the end-of-text token.
_END_TOKEN = b""

_PARTIAL_SCORES_SCHEMA = (
    "n_tokens bigint, class_score double, count_score double, other_words array<binary>"
)


@dataclass(frozen=True)
class LanguageModel:
    """The word class HMM, the ``(word, count)`` table, and the token and distinct word counts per class."""

    classes: hmm.HiddenMarkovModel
    word_counts: DataFrame
    class_tokens: np.ndarray
    class_words: np.ndarray

    @property
    def n_tokens(self) -> int:
        return int(self.class_tokens.sum())


def train(docs: DataFrame, n_states: int = 8, passes: int = 3) -> LanguageModel:
    """Train on every full text in ``(doc_id, text)``, including duplicates. Empty input gives a uniform model.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended to each text.
    """
    partial_counts = repartition_if_small(docs.select(valid_utf8_text())).mapInArrow(
        _count_words, "word binary, count bigint"
    )
    word_counts, class_model = run_concurrently(
        docs.sparkSession,
        lambda: materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        ),
        lambda: hmm.train(docs, n_states, passes),
    )
    return LanguageModel(
        class_model,
        word_counts,
        *sum_batch_matrices(word_counts, _compute_class_totals, (hmm.N_CLASSES, 2)).T
    )


def score(
    docs: DataFrame, model: LanguageModel, frequent_words: int = FREQUENT_WORDS
) -> DataFrame:
    """Score each row's full ``text`` and return ``(doc_id, n_tokens, n_known, unigram_score, score)``.

    ``score`` is the text's log10 probability under the model, while ``unigram_score`` uses only the smoothed counts.
    ``n_known`` counts the tokens seen in training. Null text is treated as empty and has only an end token. Every
    row is scored, including duplicates and rows with a null id. Other columns are ignored.
    """
    class_masses = model.class_tokens + SMOOTHING * np.append(
        model.class_words[: hmm.END_CLASS] + 1, 1
    )
    scorer = _Scorer(
        model.classes,
        np.log10(class_masses),
        _get_most_frequent_words(model.word_counts, frequent_words),
    )
    partial_scores = apply_text_kernel(
        docs.select("doc_id", "text"), scorer.score, _PARTIAL_SCORES_SCHEMA
    ).drop("text")
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )

    rare_words = partial_scores.select("row", F.explode("other_words").alias("word"))
    rare_word_scores = (
        join_dimension(rare_words, model.word_counts, ["word"], "left")
        .groupBy("row")
        .agg(
            F.count_if(F.col("count").isNull()).alias("n_unknown"),
            F.sum(F.log10(F.zeroifnull("count") + SMOOTHING)).alias("other_score"),
        )
    )
    count_score = F.col("count_score") + F.zeroifnull("other_score")
    total_mass = model.n_tokens + SMOOTHING * (model.class_words.sum() + 1)
    n_unknown_ends = int(model.class_tokens[hmm.END_CLASS] == 0)
    return (
        partial_scores.drop("other_words")
        .join(rare_word_scores, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - F.zeroifnull("n_unknown") - n_unknown_ends).alias(
                "n_known"
            ),
            (count_score - F.col("n_tokens") * math.log10(total_mass)).alias(
                "unigram_score"
            ),
            (count_score + F.col("class_score")).alias("score"),
        )
    )


@dataclass(frozen=True)
class _Scorer:
    """Computes the map-side partial scores, from the word classes and the counts of frequent words."""

    classes: hmm.HiddenMarkovModel
    log10_class_masses: np.ndarray
    frequent: pa.Table

    def score(self, column: pa.Array) -> Columns:
        texts, words = hmm.tokenize_lowercase(column)
        classes, layout = hmm.build_class_sequences(texts, words, self.classes.n_states)
        log10_masses = np.bincount(layout.sequence, self.log10_class_masses[classes])

        tokens = texts.cut(words.starts, words.ends)
        doc_indices = lengths_to_parent_indices(words.counts)
        word_ids = (
            pc.index_in(tokens, self.frequent["word"].cast(tokens.type))
            .fill_null(-1)
            .to_numpy()
        )
        log10_counts = np.append(
            np.log10(self.frequent["count"].to_numpy() + SMOOTHING), 0
        )
        rare_indices = np.flatnonzero(word_ids < 0)
        return {
            "n_tokens": words.counts + 1,
            "class_score": self.classes.log10_likelihoods(classes, layout)
            - log10_masses,
            "count_score": np.bincount(doc_indices, log10_counts[word_ids], len(texts))
            + self.log10_class_masses[hmm.END_CLASS],
            "other_words": group_into_lists(
                tokens.take(rare_indices), doc_indices[rare_indices], len(texts)
            ),
        }


def _get_most_frequent_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent short words, using a small log-scale histogram to find the cutoff."""
    short_words = word_counts.filter(F.octet_length("word") <= _FREQUENT_WORD_BYTES)
    level = F.floor(8 * F.log2("count")).alias("level")
    histogram = sorted(short_words.groupBy(level).count().collect(), reverse=True)
    running_totals = accumulate(n_words for _, n_words in histogram)
    min_level = min(
        (row.level for row, total in zip(histogram, running_totals) if total <= limit),
        default=math.inf,
    )
    return short_words.filter(level >= min_level).toArrow().combine_chunks()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch["text"]
        slices = (
            hmm.tokenize_lowercase(column[rows])
            for rows in batch_slices_by_size(byte_lengths(column), SLICE_BYTES)
        )
        counts = pa.chunked_array(
            [texts.cut(words.starts, words.ends) for texts, words in slices]
        ).value_counts()
        yield pa.record_batch(
            {
                "word": counts.field("values").cast(pa.binary()),
                "count": counts.field("counts"),
            }
        )
        yield pa.record_batch({"word": [_END_TOKEN], "count": [len(batch)]})


def _compute_class_totals(word_counts: pa.RecordBatch) -> Iterator[np.ndarray]:
    words = TextBuffer(word_counts["word"])
    tokens_and_words = np.column_stack([word_counts["count"], np.ones(len(words))])
    yield sum_by_group(
        hmm.compute_word_classes(words, words.starts, words.ends),
        tokens_and_words,
        hmm.N_CLASSES,
    )
