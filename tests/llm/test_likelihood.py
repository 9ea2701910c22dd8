"""Test language model scores against in-memory token counts and an unscaled forward algorithm."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import hmm, likelihood, queries
from marquee.llm.texts import TextBuffer
from tests.llm.samples import collect_by_id, create_documents_df, read_table_rows


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def compute_expected_unigram_stats(
    text: str | None, counts: Counter, total_tokens: int
) -> tuple:
    token_counts = np.array([counts[token] for token in tokenize(text)])
    probabilities = (token_counts + 0.1) / (total_tokens + 0.1 * (len(counts) + 1))
    return (
        len(token_counts),
        np.count_nonzero(token_counts),
        pytest.approx(np.log10(probabilities).sum()),
    )


def get_word_classes(tokens: list[bytes]) -> np.ndarray:
    words = TextBuffer(pa.array(tokens, pa.binary()))
    return hmm.compute_word_classes(words, words.starts, words.ends)


def test_report_has_exact_counts_and_hmm_beats_unigram_on_held_out_text(
    spark, larger_sample_dir
):
    rows = read_table_rows(larger_sample_dir, "documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token
        for doc_id, text in rows
        if doc_id not in held_out_ids
        for token in tokenize(text)
    )
    actual = collect_by_id(queries.document_likelihoods(spark, larger_sample_dir))
    total_tokens = counts.total()
    for doc_id, text in rows:
        n_tokens, n_known, unigram_score = compute_expected_unigram_stats(
            text, counts, total_tokens
        )
        assert actual[doc_id][:5] == (
            doc_id in held_out_ids,
            n_tokens,
            n_known,
            total_tokens,
            unigram_score,
        )
    assert (
        0
        > sum(actual[doc_id][5] for doc_id in held_out_ids)
        > 0.96 * sum(actual[doc_id][4] for doc_id in held_out_ids)
    )


@pytest.mark.parametrize("frequent_words", [3, 10**6])
def test_edge_case_scores_match_reference_forward_algorithm(
    spark, odd_rows, frequent_words
):
    training_rows = [*odd_rows[::2], odd_rows[4], (None, "no id")]
    model = likelihood.train(
        create_documents_df(spark, training_rows), n_states=3, passes=1
    )
    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    class_totals = np.bincount(
        get_word_classes(list(counts)), np.array(list(counts.values())) + 0.1
    )
    class_totals[: hmm.END_CLASS] += 0.1

    texts = dict(odd_rows) | {None: "unseen words"}
    rows = likelihood.score(
        create_documents_df(spark, [*texts.items(), odd_rows[7]]), model, frequent_words
    ).collect()
    assert len(rows) == len(texts) + 1
    for doc_id, *unigram_stats, score in rows:
        tokens = tokenize(texts[doc_id])
        chain = model.classes.chain
        log_prior = np.log(chain.initial)
        for token, word_class in zip(tokens, get_word_classes(tokens)):
            log_alpha = log_prior + np.log(
                model.classes.emissions[word_class]
                * (counts[token] + 0.1)
                / class_totals[word_class]
            )
            log_prior = np.logaddexp.reduce(
                log_alpha[:, None] + np.log(chain.transitions)
            )
        assert tuple(unigram_stats) == compute_expected_unigram_stats(
            texts[doc_id], counts, counts.total()
        )
        assert score == pytest.approx(np.logaddexp.reduce(log_alpha) / np.log(10))


def test_distributed_em_step_matches_local_step_and_increases_likelihood(
    spark, odd_rows
):
    docs_df = create_documents_df(spark, odd_rows)
    sequences = hmm.build_class_sequences(
        *hmm.tokenize_lowercase(pa.array([text for _, text in odd_rows])), n_states=3
    )
    before = hmm.train(docs_df, n_states=3, passes=0)
    after = hmm.train(docs_df, n_states=3, passes=1)
    expected = hmm.HiddenMarkovModel.from_counts(before.expected_counts(*sequences))
    assert np.allclose(after.emissions, expected.emissions, rtol=1e-3)
    assert np.allclose(after.chain.transitions, expected.chain.transitions, rtol=1e-3)
    assert after.emissions.sum(axis=0) == pytest.approx(np.ones(3))
    assert (
        after.log10_likelihoods(*sequences).sum()
        > before.log10_likelihoods(*sequences).sum()
    )


def test_handles_empty_tables(spark, no_documents):
    model = likelihood.train(no_documents, passes=1)
    assert likelihood.score(no_documents, model).isEmpty()
    row = likelihood.score(
        create_documents_df(spark, [(1, "two words")]), model
    ).first()
    assert (row.n_tokens, row.n_known, row.unigram_score) == (
        3,
        0,
        pytest.approx(0),
    ) and row.score < 0
