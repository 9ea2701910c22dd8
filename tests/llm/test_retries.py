"""Test that tasks that write files or assign row numbers are idempotent when retried after a partial failure."""

import subprocess
import sys
from pathlib import Path

from pyspark import TaskContext

from marquee.llm import packing
from marquee.llm.corpus import load_export_encoder
from marquee.llm.token_files import write_token_files
from marquee.session import build_session
from tests.llm.samples import create_documents_df, make_edge_case_texts


class FailOnceEncoder:
    """Encoder wrapper that fails each task's first attempt after yielding a batch of token IDs."""

    def __init__(self, encoder):
        self._encoder, self.dtype = encoder, encoder.dtype

    def encode(self, batches):
        for encoded in self._encoder.encode(batches):
            yield encoded
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("simulated loss of a task")


def assert_retried_run_matches_baseline(output_dir: str) -> None:
    spark = build_session(
        "retries", {"spark.master": "local[2,2]", "spark.sql.shuffle.partitions": "2"}
    )
    docs_df = create_documents_df(spark, list(enumerate(make_edge_case_texts())))
    results = []
    for name, encoder in {
        "steady": load_export_encoder(),
        "failing": FailOnceEncoder(load_export_encoder()),
    }.items():
        token_files = write_token_files(docs_df, encoder, f"{output_dir}/{name}")
        results.append(
            [
                sorted(df.collect())
                for df in (
                    token_files.fetch(docs_df),
                    packing.decompose_into_sequences(docs_df, encoder),
                )
            ]
        )
    assert results[0] == results[1] and all(results[0])


def test_task_retries_do_not_lose_or_duplicate_rows(tmp_path):
    """Run in a subprocess because enabling retries requires a separate Spark session."""
    subprocess.run(
        [sys.executable, "-m", __name__, tmp_path],
        cwd=Path(__file__).parents[2],
        check=True,
        timeout=300,
    )


if __name__ == "__main__":
    assert_retried_run_matches_baseline(sys.argv[1])
