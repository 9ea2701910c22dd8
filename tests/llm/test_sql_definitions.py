"""Test the corpus reports against their SQL definitions."""

import pytest

from marquee.llm import queries, queries_sql
from marquee.llm.corpus import BENCHMARK, DOCUMENTS, EMBEDDINGS
from tests.support import assert_matches_sql, write_tables

SQL_DEFINITIONS = {
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
}


@pytest.fixture(scope="module")
def odd_dir(odd_rows, tmp_path_factory) -> str:
    items = [
        (item_id, text and text[:200]) for item_id, (_, text) in enumerate(odd_rows)
    ]
    vectors = [
        [0.5, -0.01],
        [0.5, -0.01],
        [],
        [1.0],
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf")],
        [0.0] * 3,
    ]
    tables = {
        DOCUMENTS: [(*row, None, None, None) for row in odd_rows],
        BENCHMARK: [*items, items[4], (None, "ab ab"), (100, "WORDS")],
        EMBEDDINGS: [(10 * i - 20, vector) for i, vector in enumerate(vectors)],
    }
    return write_tables(tmp_path_factory.mktemp("odd"), tables)


@pytest.mark.parametrize("report", SQL_DEFINITIONS)
def test_report_matches_sql_definition(spark, sample_dir, odd_dir, report):
    for data_dir in (sample_dir, odd_dir):
        assert_matches_sql(report(spark, data_dir), data_dir, SQL_DEFINITIONS[report])
