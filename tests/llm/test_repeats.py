"""Test passage deduplication against brute force, and the Burrows-Wheeler transform against a naive suffix sort."""

import os
import re
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import bwt, queries, repeats
from marquee.llm.arrays import lengths_to_offsets
from marquee.llm.fragments import split_into_fragments
from marquee.llm.task_files import SharedFolder
from marquee.llm.texts import TextBuffer
from tests.llm.samples import (
    collect_by_id,
    create_documents_df,
    generate_text,
    read_table_rows,
)


def remove_repeated_spans(rows: list[tuple], window: int = 50) -> list[tuple]:
    """Remove windows seen under a lower document ID and return sorted ``(doc_id, n_bytes, removed spans, kept)``."""
    first_doc_ids, result = {}, []
    for doc_id, data in sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if first_doc_ids.setdefault(data[start : start + window], doc_id) < doc_id:
                removed_mask[start : start + window] = b"x" * window
        kept_bytes = bytes(
            value for value, is_removed in zip(data, removed_mask) if not is_removed
        )
        result.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", removed_mask)],
                kept_bytes,
            )
        )
    return sorted(result)


@pytest.mark.parametrize("rows_per_read", [3, 16, 1_000])
def test_bwt_matches_naive_suffix_sort(tmp_path, monkeypatch, rows_per_read):
    monkeypatch.setattr(bwt, "ROWS_PER_READ", rows_per_read)
    rng = Random(rows_per_read)
    for _ in range(25):
        strings = [
            bytes(rng.choices(b"\x00aab\xfe", k=rng.randint(0, 9)))
            for _ in range(rng.randint(1, 12))
        ]
        data = np.frombuffer(b"".join(strings), np.uint8)
        offsets = lengths_to_offsets(list(map(len, strings)))
        with bwt.ColumnwiseTransform(
            data, offsets, SharedFolder(str(tmp_path))
        ) as transform:
            while transform.advance():
                pass
            rows = np.concatenate([chunk for _, chunk in transform.scan()])
        strings.sort(key=len, reverse=True)
        suffixes = sorted(
            (text[pos:], i, pos)
            for i, text in enumerate(strings)
            for pos in range(len(text) + 1)
        )
        assert rows["symbol"].tolist() == [
            strings[i][pos - 1] if pos else bwt.NO_SYMBOL for _, i, pos in suffixes
        ]
        lcp_lengths = [
            len(os.path.commonprefix([prev[0], curr[0]]))
            for prev, curr in zip(suffixes, suffixes[1:])
        ]
        assert rows["prefix"].tolist() == [0, *lcp_lengths]
    assert not list(tmp_path.iterdir())


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab", max_size=120), min_size=1, max_size=5),
    st.integers(8, 60),
    st.integers(32_400, 32_768),
)
def test_each_window_is_in_one_fragment_and_equal_windows_share_anchor(
    strings, window, n_empty
):
    texts = TextBuffer(
        pa.array([*strings, *[""] * n_empty, *(f"a{text}" for text in strings)])
    )
    fragments = split_into_fragments(texts, window)
    anchor_by_window = {}
    starts = []
    for fragment_start, fragment_end, anchor in zip(
        fragments.starts, fragments.ends, fragments.anchors
    ):
        starts += (window_starts := range(fragment_start, fragment_end - window + 1))
        assert all(
            anchor_by_window.setdefault(texts.raw[start : start + window], anchor)
            == anchor
            for start in window_starts
        )
    assert starts == [
        match.start() for match in re.finditer(b"(?=[ab]{%d})" % window, texts.raw)
    ]


def test_report_matches_brute_force_deduplication(spark, sample_dir):
    expected = {
        doc_id: (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in remove_repeated_spans(
            read_table_rows(sample_dir, "documents", "doc_id", "text")
        )
    }
    assert collect_by_id(queries.repeated_passages(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "window, block_bytes, crowded",
    [(50, 2**20, 10**6), (50, 30_000, 2), (8, 2**20, 20), (99, 2**20, 3)],
)
def test_handles_edge_case_rows_and_heavily_duplicated_passage(
    spark, odd_rows, monkeypatch, window, block_bytes, crowded
):
    monkeypatch.setattr(repeats, "_PARTS_PER_TASK", 2)
    rng = Random(6)
    common_passage = generate_text(rng, 25, "south")
    duplicate_text = generate_text(rng, 30)
    rows = [
        (doc_id, f"{generate_text(rng, 9)} {common_passage} {generate_text(rng, 9)}")
        for doc_id in range(1, 60)
    ]
    rows += [
        *odd_rows,
        (77, duplicate_text),
        (77, duplicate_text),
        (77, duplicate_text + common_passage),
        (78, duplicate_text[:50]),
        (None, common_passage),
    ]
    result_df = repeats.remove_duplicate_passages(
        create_documents_df(spark, rows), window, block_bytes, crowded
    )
    assert sorted(map(tuple, result_df.collect())) == remove_repeated_spans(
        rows, window
    )


def test_documents_are_shuffled_once(spark, sample_dir):
    result_df = queries.repeated_passages(spark, sample_dir)
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1 and final_plan.count("ReusedExchange") == 2


def test_handles_empty_table(no_documents):
    assert repeats.remove_duplicate_passages(no_documents).collect() == []
