"""Test PII detection: rules against reference regexes, semi-Markov inference against brute force, and the model.

Every address, number and key in this file is synthetic.
"""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import pii, queries, semi_markov
from marquee.llm.chains import Lockstep
from marquee.llm.pii.rules import find_rule_matches
from marquee.llm.texts import TextBuffer
from tests.llm.samples import (
    collect_by_id,
    create_documents_df,
    generate_text,
    read_table_rows,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in reversed(re.sub("[^0-9]", "", match))]
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    if kind == "card":
        return (
            12 <= len(digits) <= 19
            and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10
            == 0
        )
    return kind == "email" or 9 <= len(digits) <= 15


def find_regex_matches(text: str) -> list[tuple[int, int, str]]:
    candidates = (
        (match, kind)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (*match.span(), kind)
        for match, kind in candidates
        if is_valid_match(kind, match[0])
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(8)
    return create_documents_df(
        spark,
        [(doc_id, generate_text(rng, 80)) for doc_id in range(50)] + [(None, None)],
    )


@pytest.fixture(scope="module")
def model(corpus):
    return pii.fit(pii.weak_examples(corpus))


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.+- (",
                "b.c",
                "1.",
                "0255",
                "256",
                "1.2.3",
                "000000",
                "4242 4242",
                "x@y.z",
            ]
        )
    )
)
def test_rules_match_reference_regexes(parts):
    assert list(find_rule_matches("".join(parts).encode())) == find_regex_matches(
        "".join(parts)
    )


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([4, 1, 5])
    layout = Lockstep(lengths)
    transitions = rng.normal(size=(3, 3))
    scores = rng.normal(size=(10, 3, 3))

    def enumerate_segmentations(rows: np.ndarray) -> list[list[tuple]]:
        last_segments = [
            (rows[-1], length_idx, label)
            for length_idx in range(min(3, len(rows)))
            for label in range(3)
        ]
        return [
            [*prefix, last]
            for last in last_segments
            for prefix in enumerate_segmentations(rows[: -last[1] - 1])
        ] or [[]]

    segment_marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    best_segments = set()
    for sequence in range(len(lengths)):
        segmentations = enumerate_segmentations(
            np.flatnonzero(layout.sequence == sequence)
        )
        paths = [
            [0, *(label for _, _, label in segments), 0] for segments in segmentations
        ]
        path_scores = [
            sum(map(scores.item, segments)) + transitions[p[:-1], p[1:]].sum()
            for segments, p in zip(segmentations, paths)
        ]
        best_segments |= {
            (row, length_idx + 1, label)
            for row, length_idx, label in segmentations[np.argmax(path_scores)]
            if label
        }
        for segments, path, probability in zip(
            segmentations, paths, np.exp(path_scores) / np.exp(path_scores).sum()
        ):
            np.add.at(segment_marginals, tuple(zip(*segments)), probability)
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)

    assert (
        set(zip(*semi_markov.viterbi_decode(scores.__getitem__, transitions, layout)))
        == best_segments
    )
    actual = semi_markov.compute_marginals(scores, transitions, layout)
    assert actual == (
        pytest.approx(segment_marginals, abs=1e-9),
        pytest.approx(transition_counts),
    )


def test_report_includes_all_rule_matches(spark, larger_sample_dir):
    actual = collect_by_id(queries.personal_data(spark, larger_sample_dir))
    n_secrets = 0
    for doc_id, text in read_table_rows(
        larger_sample_dir, "documents", "doc_id", "text"
    ):
        rule_spans = [
            f"{kind}:{start}:{end}"
            for start, end, kind in sorted(
                find_regex_matches(text), key=lambda span: span[0]
            )
        ]
        *counts, digest, spans = actual[doc_id]
        assert counts == [
            sum(span.startswith(kind) for span in rule_spans) for kind in PATTERNS
        ]
        assert digest == sha256(",".join(rule_spans).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in rule_spans] == rule_spans
        assert not spans or re.search("@|[0-9].*[0-9].*[0-9]", text)
        n_secrets += spans.count("secret")
    assert n_secrets > 0


def test_predicts_entity_boundaries_and_types_on_held_out_examples(corpus, model):
    examples = pii.weak_examples(corpus, n_generated=1_500, seed=99)
    texts = TextBuffer(pa.array([example.text for example in examples]))
    entities_with_offsets = (
        (offset, entity)
        for offset, example in zip(texts.starts, examples)
        for entity in example.entities
    )
    expected = {
        (offset + start, offset + end, pii.KINDS.index(kind))
        for offset, (start, end, kind) in entities_with_offsets
    }
    predicted = set(zip(*model.entities(texts)))
    assert len(predicted & expected) > 0.93 * max(len(predicted), len(expected))


def test_candidate_pruning_does_not_change_entities(corpus, model, monkeypatch):
    lines = [
        example.text for example in pii.weak_examples(corpus, n_generated=600, seed=7)
    ]
    texts = TextBuffer(
        pa.array([*lines, b" ".join(lines[:100]), b"12 " * 500 + b"to ann@example.org"])
    )
    entities_with_pruning = set(zip(*model.entities(texts)))
    monkeypatch.setattr(
        semi_markov, "could_win", lambda scores, *_: np.ones(len(scores), bool)
    )
    assert (
        entities_with_pruning == set(zip(*model.entities(texts)))
        and len(entities_with_pruning) > 300
    )


def test_pruning_keeps_all_viterbi_segments():
    rng = np.random.default_rng(2)
    layout = Lockstep(np.full(200, 12))
    transitions = rng.normal(size=(3, 3))
    scores = rng.normal(-3, 3, size=(len(layout.element), 4, 3))
    scores[:, :, semi_markov.OUTSIDE_LABEL] = [0, *[semi_markov.LOG_ZERO] * 3]
    rows, lengths, _ = semi_markov.viterbi_decode(
        scores.__getitem__, transitions, layout
    )
    assert (
        len(rows) > 100
        and semi_markov.could_win(
            scores[rows, lengths - 1, 1:], lengths, transitions
        ).all()
    )
    assert not semi_markov.could_win(scores[:, 0, 1:], 1, transitions).all()


def test_model_redacts_pii_missed_by_rules_and_ignores_hard_negatives(spark, model):
    cases = {
        "Écrivez à ann.lee@mail.example.org, merci": "Écrivez à [EMAIL], merci",
        "write to ann [at] mail [dot] org soon": "write to [EMAIL] soon",
        "please ring (415) 555-0134 today": "please ring [PHONE] today",
        "both +1 (415) 555-0134 203.0.113.77 here": "both [PHONE] [IP] here",
        "paid with 4242.4242.4242.4242 and 4242 4242 4242 4242.": "paid with [CARD] and [CARD].",
        'set token = "00ff11ee22dd33cc44bb55aa66ff77ee" now': 'set token = "[SECRET]" now',
        "the ssn 900-12-3456 was lost": "the ssn [NATIONAL_ID] was lost",
    }
    cases |= {
        text: text
        for text in (
            "version 2.0. came on 2021-03-04 at 12:30:45",
            "it is 4242424242424241 units",
        )
    }
    redacted_df = pii.redact(
        create_documents_df(spark, list(enumerate(cases))), model
    ).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == list(cases.values())


def test_fully_redacts_titled_names_and_street_addresses(spark, model):
    cases = {
        "we met Dr. Ann Lee at noon": "we met [PERSON] at noon",
        "ask Mrs Okafor, or write": "ask [PERSON], or write",
        "it was sent to 48 Old Mill Road last week": "it was sent to [STREET_ADDRESS] last week",
        "Prof. Noor Haddad, 310 Juniper Avenue.": "[PERSON], [STREET_ADDRESS].",
    }
    cases |= {
        text: text
        for text in (
            "in 2019 New York grew",
            "chapter 12 The Return",
            "a Dr is in",
            "3 road trips",
        )
    }
    redacted_df = pii.redact(
        create_documents_df(spark, list(enumerate(cases))), model
    ).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == list(cases.values())


def test_numeric_measurements_are_not_detected_as_pii(model):
    rng = Random(9)
    cell_factories = (
        lambda: f"{rng.uniform(0, 100):.2f}",
        lambda: str(rng.randrange(10, 100)),
        lambda: "12",
    )
    rows = [
        sep.join(make_cell() for _ in range(n))
        for make_cell in cell_factories
        for sep in (" ", ",", "\t")
        for n in (4, 5, 8, 2_000)
    ]
    assert model.entities(TextBuffer(pa.array(rows))).size == 0


def test_handles_edge_case_rows_and_long_repetitive_text(spark, model, odd_rows):
    adversarial_rows = [
        (1, "a" * 300_000 + "@"),
        (2, "7" * 300_000 + ".1.1.1"),
        (3, "1, " * 10_000),
    ]
    docs_df = create_documents_df(
        spark, [*odd_rows, *adversarial_rows, *[(None, "🎬 é 192.0.2.1")] * 2]
    )
    rows = pii.find_personal_data(docs_df, model).collect()
    assert len(rows) == docs_df.count() and all(row.start == "mine" for row in rows)
    assert all(
        row.redacted_text == row.text and not row.pii_spans
        for row in rows
        if row[:2] in odd_rows
    )
    assert not any(
        span.by_rule
        for row in rows
        if row[:2] in adversarial_rows
        for span in row.pii_spans
    )
    assert [row.pii_spans for row in rows if row.doc_id is None] == [
        [("ip", True, 4, 13)]
    ] * 2


def test_handles_empty_table(no_documents):
    assert pii.redact(
        no_documents, pii.fit(pii.weak_examples(no_documents, n_generated=100))
    ).isEmpty()
