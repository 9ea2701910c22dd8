"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Its output is
checkpointed to Parquet and read back, so an executor failure recomputes at most part of one stage, and an
interrupted job can resume from the last completed stage.

Every stage handles empty input and nulls in any column. All but the last pass through every column, including
unknown ones, and update ``n_chars`` for rows whose text they modify.
"""

import argparse
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, language, packing, pii, simhash
from marquee.llm.corpus import BENCHMARK, DOCUMENTS, load_packing_encoder
from marquee.llm.texts import temp_column_name
from marquee.session import build_session, new_scratch_dir
from marquee.sources.files import FileSystemClient
from marquee.sources.folders import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters, or in which no language accounts for half of the words.

    The model is trained on the documents' own ``lang`` labels. If no document is labeled, only documents without
    letters are dropped.
    """
    model = language.fit(docs)
    return (
        language.filter_by_language_score(docs, model)
        if model.languages
        else docs.filter(F.col("text").rlike(r"\p{L}"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster SimHash fingerprints linked within Hamming distance 3 and keep the lowest ``doc_id`` per cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose benchmark overlap reaches 5%, and remove the overlapping passages from the rest."""
    benchmark_df = read_table(spark, sf_dir, BENCHMARK)
    return _rewrite_and_update_lengths(
        docs, lambda df: decontamination.decontaminate(df, benchmark_df)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace every PII type in ``pii.KINDS`` with a placeholder. No documents are dropped."""
    model = pii.fit(pii.weak_examples(docs))
    return _rewrite_and_update_lengths(docs, lambda df: pii.redact(df, model))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token ids into sequences whose lengths are powers of two, up to 1024."""
    encoder = load_packing_encoder()
    return packing.to_document_pieces(
        packing.decompose_into_sequences(docs, encoder), encoder
    )


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training sequences."""
    return run_with_checkpoints(spark, sf_dir, new_scratch_dir(spark))


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Run the pipeline with checkpoints in ``work_dir``, skipping stages that an earlier run completed there.

    A stage is complete once its manifest, ``<stage>.json``, exists. The manifest records the output directory and
    the input and output row counts. Each attempt writes to its own directory, so nothing is overwritten. The input
    tables must not change during or between attempts.
    """
    fs = FileSystemClient(spark, work_dir)
    source_dir = sf_dir.rstrip("/")
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        manifest_path = f"{work_dir}/{name}.json"
        if not fs.exists(manifest_path):
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{attempt_dir}")
            row_counts = {
                "rows_in": docs.count(),
                "rows_out": spark.read.parquet(f"{work_dir}/{attempt_dir}").count(),
            }
            fs.create_text(
                manifest_path,
                json.dumps({"source": source_dir, "result": attempt_dir} | row_counts),
            )
        manifest = json.loads(fs.read_text(manifest_path))
        if manifest["source"] != source_dir:
            raise ValueError(f"{work_dir} holds a run over {manifest['source']}.")
        docs = spark.read.parquet(f"{work_dir}/{manifest['result']}")
    return docs


def _rewrite_and_update_lengths(
    docs: DataFrame, rewrite: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    old_hash_col = temp_column_name()
    rewritten_df = rewrite(docs.withColumn(old_hash_col, F.xxhash64("text")))
    n_chars = F.when(
        F.col(old_hash_col) == F.xxhash64("text"), F.col("n_chars")
    ).otherwise(F.length("text"))
    return rewritten_df.withColumn("n_chars", n_chars).drop(old_hash_col)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="a new folder for the sequences, which gets a subfolder for each length",
    )
    parser.add_argument(
        "--work",
        help="a folder for the stages' results; name it again to resume a stopped run",
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    packing.write_buckets(
        run_with_checkpoints(spark, args.tables, args.work or new_scratch_dir(spark)),
        args.output,
    )


if __name__ == "__main__":
    main()
