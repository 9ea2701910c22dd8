"""Test forward-backward against path enumeration, and language identification on held-out and mixed text."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import language, queries
from marquee.llm.arrays import lengths_to_offsets
from marquee.llm.chains import CHUNK_STEPS, MarkovChain, Lockstep
from tests.llm.samples import (
    SYLLABLES,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_table_rows,
)


@pytest.fixture(scope="module")
def field(spark):
    rng = Random(2)
    rows = [
        (doc_id, generate_text(rng, 90, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 80)
    ]
    rows += [
        (-1, None, "north"),
        (-2, generate_text(rng, 50), None),
        (None, "skorva", "north"),
        (-3, "42", "digits"),
    ]
    return language.fit(
        spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    )


@pytest.mark.parametrize("leg_steps", [1, 2, 4, 5])
def test_forward_backward_matches_sum_over_all_paths(leg_steps):
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 5])
    chain = MarkovChain(rng.random(3), rng.random((3, 3)))
    emissions = rng.random((lengths.sum(), 3))
    states = np.zeros_like(emissions)
    transitions = np.zeros((3, 3))
    likelihoods = []
    for start, end in pairwise(lengths_to_offsets(lengths[lengths > 0])):
        paths = np.array(list(product(range(3), repeat=end - start)))
        rows = np.arange(start, end)
        transition_weights = chain.transitions[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        weights = (
            chain.initial[paths[:, 0]]
            * transition_weights
            * emissions[rows, paths].prod(axis=1)
        )
        np.add.at(states, (rows, paths), (weights / weights.sum())[:, None])
        np.add.at(
            transitions,
            (paths[:, :-1], paths[:, 1:]),
            (weights / weights.sum())[:, None],
        )
        likelihoods.append(weights.sum())

    layout = Lockstep(lengths, np.full(len(lengths), leg_steps))
    posterior = chain.forward_backward(emissions[layout.element], layout)
    _, scales = chain.forward(emissions[layout.element], layout)
    assert posterior.states == pytest.approx(states[layout.element])
    assert posterior.first_states == pytest.approx(
        states[lengths_to_offsets(lengths[lengths > 0])[:-1]].sum(axis=0)
    )
    assert posterior.transitions == pytest.approx(transitions)
    assert np.bincount(layout.sequence, np.log(scales))[lengths > 0] == pytest.approx(
        np.log(likelihoods)
    )


def test_chunking_long_sequence_limits_steps_and_preserves_posteriors():
    """Rare state changes and weak evidence make every chunk depend on distant chunks."""
    rng = np.random.default_rng(1)
    lengths = np.array([40, 20 * CHUNK_STEPS + 7, 0, 3])
    chain = MarkovChain(rng.random(4), np.eye(4) + 1e-6 * rng.random((4, 4)))
    emissions = 1e-5 * rng.uniform(0.99, 1.01, (lengths.sum(), 4))
    chunked = Lockstep.for_chain(lengths, n_states=4)
    unchunked = Lockstep(lengths)
    actual, expected = (
        chain.forward_backward(emissions[layout.element], layout)
        for layout in (chunked, unchunked)
    )
    assert len(chunked.steps) == CHUNK_STEPS
    assert np.allclose(
        actual.states[np.argsort(chunked.element)],
        expected.states[np.argsort(unchunked.element)],
        rtol=1e-9,
    )
    assert actual.transitions == pytest.approx(expected.transitions)


def test_predicts_language_of_held_out_documents(spark, larger_sample_dir):
    expected = dict(read_table_rows(larger_sample_dir, "documents", "doc_id", "lang"))
    actual = collect_by_id(queries.document_languages(spark, larger_sample_dir))
    assert actual.keys() == expected.keys() and all(
        0 <= score <= 1 for _, _, score in actual.values()
    )
    assert (
        np.mean(
            [
                lang == expected[doc_id]
                for doc_id, (held_out, lang, _) in actual.items()
                if held_out
            ]
        )
        > 0.97
    )


def test_finds_language_boundaries_in_mixed_text(spark, field):
    rng = Random(3)
    segments = [
        generate_text(rng, 30, "east"),
        generate_text(rng, 60, "south"),
        generate_text(rng, 10, "north"),
    ]
    row = language.predict_languages(
        create_documents_df(spark, [(1, " ".join(segments))]), field
    ).first()
    assert [
        (span.lang, row.text[span.start : span.end]) for span in row.lang_spans
    ] == [
        (lang, segment.rstrip("."))
        for lang, segment in zip(("east", "south", "north"), segments)
    ]
    assert (row.lang_pred, row.lang_score) == ("south", pytest.approx(0.6, abs=0.02))
    assert (
        field.transitions.diagonal().min()
        > field.transitions[~np.eye(3, dtype=bool)].max()
    )


def test_only_texts_without_letters_are_undetermined(spark, field, odd_rows):
    docs_df = create_documents_df(
        spark, [*odd_rows, odd_rows[7], (None, "skorva")]
    ).withColumn("lang_pred", F.lit(0))
    rows = language.predict_languages(docs_df, field).collect()
    assert len(rows) == len(odd_rows) + 2 and field.languages == [
        "east",
        "north",
        "south",
    ]
    for row in rows:
        assert (row.lang_pred != "und") == any(map(str.isalpha, row.text or ""))
        assert (row.lang_score > 0) == any(
            letter in field.alphabet for letter in (row.text or "").lower()
        )
        assert row.score == row["a.b"] == "mine"


def test_filter_keeps_rows_with_dominant_language_unchanged(spark, field):
    rng = Random(4)
    mixed_text = " ".join(generate_text(rng, 20, lang) for lang in SYLLABLES)
    docs_df = create_documents_df(
        spark,
        [
            (1, generate_text(rng, 20)),
            (2, mixed_text),
            (3, None),
            (4, "12 34"),
            (5, "οδός 中文 skorva"),
        ],
    )
    assert (
        language.filter_by_language_score(docs_df, field).collect()
        == docs_df.filter("doc_id = 1").collect()
    )


def test_classifies_many_languages_across_multiple_slices(spark, monkeypatch):
    rng = Random(5)

    def generate_script_text(script_id: int) -> str:
        letters = [chr(0x4E00 + 8 * script_id + offset) for offset in range(8)]
        return " ".join("".join(rng.choices(letters, k=3)) for _ in range(60))

    rows = [
        (doc_id, generate_script_text(doc_id % 40), f"script {doc_id % 40}")
        for doc_id in range(240)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    monkeypatch.setattr(language, "SLICE_BYTES", 20_000)
    held_out_df = language.predict_languages(
        docs_df.filter("doc_id >= 200"), language.fit(docs_df.filter("doc_id < 200"))
    )
    assert held_out_df.filter("lang_pred = lang").count() == 40


def test_handles_empty_table_in_prediction_and_training(spark, field, no_documents):
    assert language.predict_languages(no_documents, field).isEmpty()
    assert (
        language.predict_languages(
            create_documents_df(spark, [(1, "word")]), language.fit(no_documents)
        )
        .first()
        .lang_pred
        == "und"
    )
