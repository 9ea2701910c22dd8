"""Test benchmark decontamination against a brute-force n-gram search."""

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import decontamination, queries
from marquee.llm.automaton import SuffixAutomaton
from marquee.llm.corpus import BENCHMARK
from tests.llm.samples import (
    collect_by_id,
    create_documents_df,
    generate_text,
    read_table_rows,
)


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def compute_expected_overlaps(
    rows: list[tuple], items: list[tuple], window: int = 13
) -> dict[int, tuple]:
    """Return ``(n_words, n_hit, item_ids, contaminated)`` keyed by document ID."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    result = {}
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[words[start : start + size]]
        result[doc_id] = (
            len(words),
            len(hit_positions),
            sorted(map(str, matched_ids - {None})),
            0 < len(words) <= 20 * len(hit_positions),
        )
    return result


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=9), max_size=5),
    st.lists(st.integers(-1, 2), max_size=30),
)
def test_automaton_finds_all_ngrams_and_longest_match(items, tokens):
    items = [*items, [0, 1, 2, 2, 1]]
    automaton = SuffixAutomaton(
        np.array(sum(items, [])), np.array(list(map(len, items))), 3, window=4
    )
    actual = automaton.find(np.array(tokens, int), np.arange(len(tokens)) == 0)
    item_indices, counts = automaton.items_of(actual.states)

    def is_sublist(ngram: list[int], item: list[int]) -> bool:
        return any(
            item[start : start + len(ngram)] == ngram for start in range(len(item))
        )

    ngrams = [
        (last, tokens[first : last + 1])
        for last in range(len(tokens))
        for first in range(last + 1)
    ]
    matches = {
        (last, len(ngram), i)
        for last, ngram in ngrams
        for i, item in enumerate(items)
        if is_sublist(ngram, item)
    }
    expected = {
        (last, size, i) for last, size, i in matches if size == min(4, len(items[i]))
    }
    assert (
        set(
            zip(
                np.repeat(actual.lasts, counts),
                np.repeat(actual.sizes, counts),
                item_indices,
            )
        )
        == expected
    )
    assert actual.longest.tolist() == [
        max(size for end, size, _ in matches if end == last) for last in actual.lasts
    ]


def test_report_matches_brute_force_search(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    items = read_table_rows(sample_dir, "benchmark", "item_id", "text")
    expected = {
        doc_id: (
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, (
            n_words,
            n_hit,
            item_ids,
            contaminated,
        ) in compute_expected_overlaps(rows, items).items()
    }
    assert any(row[-1] for row in expected.values())
    assert collect_by_id(queries.benchmark_overlap(spark, sample_dir)) == expected


@pytest.mark.parametrize("automaton_bytes", [2**20, 300])
def test_handles_edge_case_rows_with_one_or_multiple_automata(
    spark, odd_rows, automaton_bytes
):
    article = odd_rows[7][1]
    items = [
        (10, article[100:400].upper()),
        (9, article[250:500]),
        (9, "two, words"),
        (None, "X"),
    ]
    items += [
        (2, None),
        (3, "?!"),
        (4, "ab ab"),
        (4, "ab ab"),
        (5, odd_rows[-1][1][-200:]),
        (6, "x two"),
    ]
    benchmark_df = spark.createDataFrame(items, BENCHMARK.schema)
    result_df = decontamination.find_contamination(
        create_documents_df(spark, odd_rows),
        benchmark_df,
        automaton_bytes=automaton_bytes,
    )
    assert collect_by_id(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    ) == compute_expected_overlaps(odd_rows, items)


def test_drops_document_at_five_percent_overlap_and_removes_spans_below_threshold(
    spark,
):
    filler = generate_text(Random(5), 39, "east")
    rows = [
        (1, f"{filler} Secret-answer!"),
        (2, f"{filler.partition(' ')[2]} secret answer"),
        (3, None),
        (None, "ok"),
    ]
    docs_df = create_documents_df(spark, [*rows, rows[0]])
    benchmark_df = spark.createDataFrame([(1, "secret answer")], BENCHMARK.schema)
    clean_df = decontamination.decontaminate(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert [row[:2] for row in clean_df.orderBy("doc_id").collect()] == [
        (None, "ok"),
        *[(1, f"{filler} !")] * 2,
        (3, None),
    ]
    [(start, end)] = (
        decontamination.find_contamination(docs_df.filter("doc_id = 1"), benchmark_df)
        .first()
        .hit_spans
    )
    assert rows[0][1][start:end] == "Secret-answer"


def test_handles_empty_tables(spark, no_documents):
    benchmark_df = spark.createDataFrame([(1, "word")], BENCHMARK.schema)
    assert decontamination.decontaminate(no_documents, benchmark_df).isEmpty()
    assert (
        decontamination.decontaminate(
            create_documents_df(spark, [(1, "word")]), benchmark_df.limit(0)
        )
        .first()
        .text
        == "word"
    )
