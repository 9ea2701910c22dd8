"""Test packed sequences and token files against the token IDs from encoding each full text directly."""

import os
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from marquee.llm import packing, queries
from marquee.llm.corpus import load_export_encoder, load_packing_encoder
from marquee.llm.token_files import TokenFiles, write_token_files
from marquee.llm.tokenization import Encoder
from tests.llm.samples import collect_by_id, create_documents_df, read_table_rows
from tests.support import get_executed_plan, collect_sorted_rows, session_settings

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_ENDS = "word_bpe_49k.json"


@cache
def tools(name: str) -> tuple[Tokenizer, Encoder, int]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return (
        (tokenizer, load_packing_encoder(), 0)
        if name == BYTE_LEVEL
        else (tokenizer, load_export_encoder(), 1)
    )


def encode_full_text(name: str, text: str | None) -> list[int]:
    tokenizer, _, end_id = tools(name)
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


def compute_checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_ENDS])
@settings(deadline=None, max_examples=25)
@given(
    st.lists(st.text("  \n\t\r\x1c\x85     　́aeΣé's1.中", max_size=24), min_size=20)
)
def test_splitting_texts_preserves_token_ids(name, texts):
    [encoded] = tools(name)[1].encode(
        iter([pa.record_batch({"doc_id": range(len(texts)), "text": texts})])
    )
    assert tools(name)[1].cuts_texts
    assert [ids.tolist() for ids in np.split(encoded.ids, encoded.offsets[1:-1])] == [
        encode_full_text(name, x) for x in texts
    ]


def test_texts_are_not_split_when_tokenizer_merges_across_spaces(tmp_path):
    vocabulary = {"w": 0, " ": 1, "w ": 70_000}
    Tokenizer(models.BPE(vocabulary, [("w", " ")])).save(str(tmp_path / "wide.json"))
    encoder = Encoder(str(tmp_path / "wide.json"), end_id=2)
    [encoded] = encoder.encode(
        iter([pa.record_batch({"doc_id": [1], "text": ["w w"]})])
    )
    assert encoded.ids.tolist() == [70_000, 0, 2]


def test_each_token_is_packed_into_one_power_of_two_length_sequence(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = {doc_id: encode_full_text(BYTE_LEVEL, text) for doc_id, text in rows}
    sequences = (
        queries.packed_sequences(spark, sample_dir).orderBy("doc_id", "start").collect()
    )
    token_counts = defaultdict(int)
    for seq in sequences:
        ids = expected[seq.doc_id]
        assert (seq.start, seq.doc_tokens, seq.offset) == (
            token_counts[seq.doc_id],
            len(ids),
            0,
        )
        assert seq.length == min(1024, 2 ** ((len(ids) - seq.start).bit_length() - 1))
        assert seq.ids_crc32 == compute_checksum(
            ids[seq.start : seq.start + seq.length]
        )
        token_counts[seq.doc_id] += seq.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert [
        seq.sequence_id for seq in sorted(sequences, key=lambda seq: -seq.length)
    ] == list(range(len(sequences)))


def test_packing_round_trips_edge_case_rows(spark, odd_rows, tmp_path):
    encoder = tools(BYTE_LEVEL)[1]
    rows = [*odd_rows, (None, "no id"), (5, "x"), (5, "x")]
    packing.write_buckets(
        packing.decompose_into_sequences(create_documents_df(spark, rows), encoder, 64),
        str(tmp_path / "buckets"),
    )
    sequences = (
        spark.read.parquet(str(tmp_path / "buckets")).orderBy("sequence_id").collect()
    )
    restored = defaultdict(list)
    for seq in sequences:
        restored[seq.doc_id] += np.frombuffer(seq.ids, encoder.dtype).tolist()
    assert restored == {
        doc_id: encode_full_text(BYTE_LEVEL, text) * (2 if doc_id == 5 else 1)
        for doc_id, text in rows
    }
    assert [seq.sequence_id for seq in sequences] == list(range(len(sequences)))


def test_sequence_ids_are_stable_with_multiple_bands_and_no_broadcast(
    spark, sample_dir, monkeypatch
):
    expected = collect_sorted_rows(queries.packed_sequences(spark, sample_dir))
    monkeypatch.setattr(packing, "RUNS_PER_BAND", 3)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sequences_df = queries.packed_sequences(spark, sample_dir)
        assert collect_sorted_rows(
            sequences_df
        ) == expected and "Broadcast" not in get_executed_plan(sequences_df)


def test_token_files_round_trip_all_documents(spark, sample_dir):
    rows = sorted(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    encoded = [encode_full_text(WORD_ENDS, text) for _, text in rows]
    starts = accumulate(map(len, encoded), initial=0)
    expected = {
        doc_id: (start, len(ids), compute_checksum(ids))
        for (doc_id, _), ids, start in zip(rows, encoded, starts)
    }
    assert collect_by_id(queries.token_file_round_trip(spark, sample_dir)) == expected


@pytest.mark.parametrize("keys_per_index", [1, 1_000])
def test_key_lookup_returns_only_stored_documents(
    spark, odd_rows, tmp_path, keys_per_index
):
    rows = [*odd_rows, (2**63 - 1, "last"), (-(2**63), "first"), (5, "a copy")]
    docs = create_documents_df(
        spark, [*rows, (5, "a copy"), (5, "later in the alphabet"), (None, "no id")]
    )
    write_token_files(docs, tools(WORD_ENDS)[1], str(tmp_path), keys_per_index)
    files = TokenFiles.open(str(tmp_path))
    expected = {
        doc_id: encode_full_text(WORD_ENDS, text) for doc_id, text in sorted(rows)
    }

    payload = b"".join(map(Path.read_bytes, sorted(tmp_path.glob("shard-*.ids"))))
    assert np.frombuffer(payload, files.dtype).tolist() == sum(expected.values(), [])
    assert sum(files.index_keys) == len(expected)
    assert {doc_id: files.get(doc_id).tolist() for doc_id in expected} == expected
    assert all(files.get(doc_id) is None for doc_id in range(6, 200))
    fetched = files.fetch(
        spark.createDataFrame([(5,), (5,), (6,), (None,), (-(2**63),)], "doc_id bigint")
    ).collect()
    assert sorted(
        (row.doc_id, np.frombuffer(row.ids, files.dtype).tolist()) for row in fetched
    ) == [(doc_id, expected[doc_id]) for doc_id in (-(2**63), 5)]
    with pytest.raises(FileExistsError):
        write_token_files(docs, tools(WORD_ENDS)[1], str(tmp_path))


def test_empty_tables(spark, no_documents, tmp_path):
    assert packing.decompose_into_sequences(
        no_documents, tools(BYTE_LEVEL)[1]
    ).isEmpty()
    files = write_token_files(no_documents, tools(WORD_ENDS)[1], str(tmp_path / "new"))
    assert files.get(1) is None and files.fetch(files.keys(spark)).isEmpty()
