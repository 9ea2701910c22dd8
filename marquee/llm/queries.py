"""Report queries that run each corpus operator on a directory of tables, replacing texts and id lists with hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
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
from marquee.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    load_export_encoder,
    load_packing_encoder,
)
from marquee.llm.token_files import TokenFiles, write_token_files
from marquee.session import new_scratch_dir, materialize
from marquee.sources.folders import read_table, read_tables


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and the fraction of its words in it. One fifth of documents are held out."""
    docs = read_table(spark, data_dir, DOCUMENTS).withColumn(
        "held_out", _in_fold(0, of=5)
    )
    predictions_df = language.predict_languages(
        docs.select("doc_id", "held_out", "text"),
        language.fit(docs.filter("NOT held_out")),
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, matched items and a contamination flag."""
    docs, benchmark_df = read_tables(spark, data_dir, DOCUMENTS, BENCHMARK)
    return decontamination.find_contamination(
        docs.select("doc_id", "text"), benchmark_df
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in an earlier document, reporting the amount removed and a hash of the rest."""
    return repeats.remove_duplicate_passages(
        read_table(spark, data_dir, DOCUMENTS)
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for every 20th id, after quantising to steps of 1/64."""
    embeddings = read_table(spark, data_dir, EMBEDDINGS)
    vectors = embeddings.select(
        "vec_id", vector_search.quantize(F.col("embedding"), 64).alias("vector")
    )
    return vector_search.top_inner_products(
        vectors.filter("vec_id % 20 = 0"), vectors, k=20
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's chunks with a checksum of their token ids. Each chunk fills exactly one sequence."""
    encoder = load_packing_encoder()
    return packing.to_document_pieces(
        packing.decompose_into_sequences(
            read_table(spark, data_dir, DOCUMENTS), encoder
        ),
        encoder,
    ).drop("ids")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: rule match counts by kind, a hash of those matches, and all rule and model spans."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    pii_df = pii.find_personal_data(docs, pii.fit(pii.weak_examples(docs)))
    rule_spans = F.filter("pii_spans", lambda span: span.by_rule)

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = F.sha2(format_spans(rule_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_matches, pii.RULES),
        digest,
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good quality. Labels for one third of documents are held out."""
    docs, labels = read_tables(spark, data_dir, DOCUMENTS, LABELS)
    held_out = _in_fold(1, of=3)
    stats_df = materialize(
        quality.with_text_statistics(docs.select("doc_id", "text")).drop("text")
    )
    train_labels = (
        labels.filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
        .distinct()
    )
    scored_df = quality.score(
        stats_df, quality.fit(stats_df.join(train_labels, "doc_id"))
    )
    predicted = (F.col("quality_score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        predicted,
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the unigram and full models. One tenth are held out."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    held_out = _in_fold(0, of=10)
    model = likelihood.train(docs.filter(~held_out))
    return likelihood.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back through the index, and report each document's offset, length and checksum."""
    write_result = write_token_files(
        read_table(spark, data_dir, DOCUMENTS),
        load_export_encoder(),
        new_scratch_dir(spark),
    )
    token_files = TokenFiles.open(write_result.folder)
    tokens_df = token_files.fetch(token_files.keys(spark), dtype="<u4")
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component at Hamming distance <= 3."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, DOCUMENTS))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in the given fold of a deterministic split. A null ``doc_id`` is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
