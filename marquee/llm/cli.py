"""CLI for the corpus operators. Each command reads a Parquet table and writes its result to a new directory."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import (
    decontamination,
    language,
    likelihood,
    packing,
    pii,
    quality,
    repeats,
    simhash,
    vector_search,
)
from marquee.llm.model_files import has_model, load_model, save_model
from marquee.llm.token_files import write_token_files
from marquee.llm.tokenization import Encoder
from marquee.session import build_session, materialize


def _identify_languages(docs: DataFrame, args: Namespace) -> None:
    """Add each document's predicted language, its score and per-language word spans."""
    model = _load_or_train_model(
        docs, args.model, language.LanguageCRF, lambda: language.fit(docs)
    )
    language.predict_languages(docs, model).write.parquet(args.output)


def _drop_near_duplicates(docs: DataFrame, args: Namespace) -> None:
    """Keep one document from each cluster of near duplicates."""
    simhash.drop_near_duplicates(docs, distance=args.distance).write.parquet(
        args.output
    )


def _remove_duplicate_passages(docs: DataFrame, args: Namespace) -> None:
    """Remove passages that also appear in a document with a smaller id."""
    repeats.remove_duplicate_passages(docs, args.window).write.parquet(args.output)


def _decontaminate(docs: DataFrame, args: Namespace) -> None:
    """Drop documents contaminated by a benchmark and remove matching passages from the rest."""
    decontamination.decontaminate(
        docs, docs.sparkSession.read.parquet(args.benchmark)
    ).write.parquet(args.output)


def _redact(docs: DataFrame, args: Namespace) -> None:
    """Replace personal data with placeholders."""
    model = _load_or_train_model(
        docs, args.model, pii.SpanModel, lambda: pii.fit(pii.weak_examples(docs))
    )
    pii.redact(docs, model).write.parquet(args.output)


def _score_quality(docs: DataFrame, args: Namespace) -> None:
    """Compute each document's text statistics and its probability of being high quality."""
    spark = docs.sparkSession
    if not args.labels and not (args.model and has_model(spark, args.model)):
        raise SystemExit("Name --labels to learn from, or a saved --model.")
    features = materialize(
        quality.with_text_statistics(docs.select("doc_id", "text")).drop("text")
    )

    def train() -> quality.Discriminant:
        labels = (
            spark.read.parquet(args.labels)
            .select("doc_id", F.col("quality").alias("label"))
            .distinct()
        )
        return quality.fit(features.join(labels, "doc_id"))

    quality.score(
        features, _load_or_train_model(docs, args.model, quality.Discriminant, train)
    ).write.parquet(args.output)


def _score_likelihood(docs: DataFrame, args: Namespace) -> None:
    """Compute each document's log10 probability under a language model."""
    model = _load_or_train_model(
        docs, args.model, likelihood.LanguageModel, lambda: likelihood.train(docs)
    )
    likelihood.score(docs, model).write.parquet(args.output)


def _pack(docs: DataFrame, args: Namespace) -> None:
    """Write training sequences, with one subdirectory per sequence length."""
    packing.write_buckets(
        packing.decompose_into_sequences(
            docs, Encoder(args.tokenizer, args.end_id), args.max_length
        ),
        args.output,
    )


def _export_token_files(docs: DataFrame, args: Namespace) -> None:
    """Write token ids as binary shards with an index."""
    write_token_files(docs, Encoder(args.tokenizer, args.end_id), args.output)


def _find_nearest_neighbors(embeddings: DataFrame, args: Namespace) -> None:
    """Find the top-k embeddings by inner product for each query."""
    vector = vector_search.quantize(F.col("embedding"), args.scale).alias("vector")
    queries = embeddings.sparkSession.read.parquet(args.queries).select(
        "vec_id", vector
    )
    vector_search.top_inner_products(
        queries, embeddings.select("vec_id", vector), args.k
    ).write.parquet(args.output)


def _load_or_train_model[Model](
    docs: DataFrame,
    model_dir: str | None,
    model_cls: type[Model],
    train: Callable[[], Model],
) -> Model:
    if model_dir is None:
        return train()
    if not has_model(docs.sparkSession, model_dir):
        save_model(docs.sparkSession, train(), model_dir)
    return load_model(docs.sparkSession, model_cls, model_dir)


_OPTIONS = {
    "model": {
        "help": "a folder with a saved model; if it is new, the model is trained on the input and saved there"
    },
    "distance": {
        "type": int,
        "default": simhash.MAX_DISTANCE,
        "help": "the bits in which near duplicates may differ",
    },
    "window": {
        "type": int,
        "default": repeats.WINDOW_BYTES,
        "help": "the bytes of the shortest passage that is cut",
    },
    "benchmark": {"required": True, "help": "a table of (item_id, text)"},
    "labels": {"help": "a table of (doc_id, quality), with 1 for good and 0 for bad"},
    "tokenizer": {
        "required": True,
        "help": "a vocabulary file of the tokenizers library",
    },
    "end-id": {
        "type": int,
        "required": True,
        "help": "the id that closes every document",
    },
    "max-length": {
        "type": int,
        "default": packing.MAX_LENGTH,
        "help": "the longest sequence, a power of two",
    },
    "queries": {
        "required": True,
        "help": "a table of (vec_id, embedding), like the input",
    },
    "scale": {
        "type": float,
        "default": 64,
        "help": "components are multiplied by this and rounded down",
    },
    "k": {"type": int, "default": 20, "help": "the number of matches for each query"},
}

_JOBS = {
    "languages": (_identify_languages, ["model"]),
    "near-duplicates": (_drop_near_duplicates, ["distance"]),
    "repeats": (_remove_duplicate_passages, ["window"]),
    "decontaminate": (_decontaminate, ["benchmark"]),
    "redact": (_redact, ["model"]),
    "quality": (_score_quality, ["labels", "model"]),
    "likelihood": (_score_likelihood, ["model"]),
    "pack": (_pack, ["tokenizer", "end-id", "max-length"]),
    "token-files": (_export_token_files, ["tokenizer", "end-id"]),
    "nearest": (_find_nearest_neighbors, ["queries", "scale", "k"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m marquee.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("input", help="a Parquet file or folder")
        subparser.add_argument("output", help="a new folder for the result")
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session("marquee-llm").read.parquet(args.input), args)
