"""Test that every text operator reads invalid UTF-8 bytes as U+FFFD. The corrupted texts are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from marquee.llm import queries
from marquee.llm.corpus import BENCHMARK, LABELS
from tests.llm.samples import generate_text
from tests.support import assert_rows_equal, collect_sorted_rows

_random = Random(12)
UTF8_CORRUPTIONS = (b"\xff", b"\xc3", b"\x80\x80", b"\xe2\x82", b"")
TEXTS = [
    generate_text(_random, 30, ("north", "south")[i % 2]).encode()
    + corruption
    + b" the very same words ann@mail.example" * 2
    for i, corruption in enumerate(UTF8_CORRUPTIONS * 4)
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> list[str]:
    """Write the corrupted corpus and a copy with invalid bytes replaced, and return both directories."""
    corpus_dirs = []
    for texts in (TEXTS, [text.decode(errors="replace").encode() for text in TEXTS]):
        corpus_dirs.append(corpus_dir := str(tmp_path_factory.mktemp("corpus")))
        rows = [
            (doc_id, text, ("north", "south")[doc_id % 2])
            for doc_id, text in enumerate(texts)
        ]
        docs_df = spark.createDataFrame(rows, "doc_id bigint, text binary, lang string")
        docs_df.withColumn("text", F.col("text").cast("string")).write.parquet(
            f"{corpus_dir}/documents.parquet"
        )
        spark.createDataFrame([(1, "the very same")], BENCHMARK.schema).write.parquet(
            f"{corpus_dir}/benchmark.parquet"
        )
        labels = [(doc_id, doc_id % 2, 0) for doc_id in range(len(texts))]
        spark.createDataFrame(labels, LABELS.schema).write.parquet(
            f"{corpus_dir}/labels.parquet"
        )
    return corpus_dirs


@pytest.mark.parametrize(
    "report",
    [
        queries.document_languages,
        queries.benchmark_overlap,
        queries.repeated_passages,
        queries.packed_sequences,
        queries.personal_data,
        queries.quality_scores,
        queries.document_likelihoods,
        queries.token_file_round_trip,
        queries.near_duplicate_groups,
    ],
)
def test_invalid_utf8_is_read_as_replacement_characters(spark, folders, report):
    corrupted_dir, sanitized_dir = folders
    assert_rows_equal(
        report(spark, corrupted_dir), collect_sorted_rows(report(spark, sanitized_dir))
    )
