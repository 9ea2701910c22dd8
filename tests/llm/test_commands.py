"""Test that CLI output matches the reports and that saved models predict the same as freshly trained ones."""

import os

import numpy as np
import pytest

from marquee.llm import cli, language, pii, queries
from marquee.llm.model_files import has_model, load_model, save_model
from marquee.llm.token_files import TokenFiles
from tests.llm.samples import collect_by_id, read_table_rows


@pytest.fixture
def run(spark, sample_dir, tmp_path_factory):
    def run_job(
        job: str, *options: str, input_path: str = f"{sample_dir}/documents.parquet"
    ):
        output_path = f"{tmp_path_factory.mktemp(job)}/result"
        cli.main([job, input_path, output_path, *options])
        return (
            TokenFiles.open(output_path)
            if job == "token-files"
            else spark.read.parquet(output_path)
        )

    return run_job


@pytest.mark.parametrize(
    ("job", "column"),
    [
        ("languages", "lang_score"),
        ("redact", "text"),
        ("quality", "quality_score"),
        ("likelihood", "score"),
    ],
)
def test_later_batch_reuses_saved_model(spark, run, sample_dir, tmp_path, job, column):
    model_option = f"--model={tmp_path}/model"
    batch_path = f"{tmp_path}/delivery"
    label_options = (
        [f"--labels={sample_dir}/labels.parquet"] if job == "quality" else []
    )
    spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    ).limit(9).write.parquet(batch_path)
    initial_results = dict(
        run(job, model_option, *label_options).select("doc_id", column).collect()
    )
    batch_results = dict(
        run(job, model_option, input_path=batch_path).select("doc_id", column).collect()
    )
    assert len(batch_results) == 9 and batch_results == pytest.approx(
        {doc_id: initial_results[doc_id] for doc_id in batch_results}
    )


def test_saved_model_round_trips_and_is_never_overwritten(spark, sample_dir, tmp_path):
    model = language.fit(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    model_dir = str(tmp_path)
    assert not has_model(spark, model_dir)
    save_model(spark, model, model_dir)
    loaded = load_model(spark, language.LanguageCRF, model_dir)
    assert all(
        np.array_equal(value, getattr(loaded, name))
        for name, value in vars(model).items()
    )
    with pytest.raises(FileExistsError):
        save_model(spark, model, model_dir)
    with pytest.raises(ValueError, match="holds a LanguageField"):
        load_model(spark, pii.SpanModel, model_dir)


def test_quality_requires_labels_or_model(run):
    with pytest.raises(SystemExit, match="--labels"):
        run("quality")


def test_cleaning_commands_match_reports(spark, run, sample_dir):
    representatives_df = queries.near_duplicate_groups(spark, sample_dir).filter(
        "doc_id = component_id"
    )
    assert (
        collect_by_id(run("near-duplicates")).keys()
        == collect_by_id(representatives_df).keys()
    )
    clean_df = queries.benchmark_overlap(spark, sample_dir).filter("NOT contaminated")
    assert (
        collect_by_id(
            run("decontaminate", f"--benchmark={sample_dir}/benchmark.parquet")
        ).keys()
        == collect_by_id(clean_df).keys()
    )
    digests_df = queries.repeated_passages(spark, sample_dir).select(
        "doc_id", "kept_sha256"
    )
    assert collect_by_id(
        run("repeats").selectExpr("doc_id", "sha2(kept, 256)")
    ) == collect_by_id(digests_df)


def test_packed_sequences_and_token_files_contain_same_token_ids(run, sample_dir):
    encoder_options = [
        f"--tokenizer={os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json",
        "--end-id=7",
    ]
    token_files = run("token-files", *encoder_options)
    sequences_df = run("pack", *encoder_options, "--max-length=64").orderBy(
        "doc_id", "start"
    )
    stored_tokens = (
        token_files.get(doc_id).tobytes()
        for (doc_id,) in sorted(read_table_rows(sample_dir, "documents", "doc_id"))
    )
    assert b"".join(row.ids for row in sequences_df.collect()) == b"".join(
        stored_tokens
    )


def test_nearest_finds_neighbors_for_query_table(spark, run, sample_dir, tmp_path):
    embeddings_path = f"{sample_dir}/embeddings.parquet"
    spark.read.parquet(embeddings_path).filter("vec_id % 20 = 0").write.parquet(
        f"{tmp_path}/queries"
    )
    neighbors_df = run(
        "nearest", f"--queries={tmp_path}/queries", input_path=embeddings_path
    )
    assert sorted(neighbors_df.collect()) == sorted(
        queries.nearest_embeddings(spark, sample_dir).collect()
    )
