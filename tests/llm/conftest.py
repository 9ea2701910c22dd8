"""Small corpus fixtures for the corpus operator tests."""

import pytest

from marquee.llm.corpus import DOCUMENTS
from tests.llm.samples import make_edge_case_texts


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple[int, str | None]]:
    """Return edge-case ``(doc_id, text)`` rows with sparse, unsorted IDs, both positive and negative."""
    return [
        ((index * 7919 % 101 - 50) * 2**40, text)
        for index, text in enumerate(make_edge_case_texts())
    ]


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS.schema)
