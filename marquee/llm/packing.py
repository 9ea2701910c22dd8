"""Build training sequences by power-of-two decomposition, without padding or mixing documents.

Each document is split into as many maximum-length sequences as fit, plus one sequence per set bit of the remaining
length. Sequences are bucketed by length, so a trainer can draw each batch from one bucket (Pouransari et al.,
"Dataset decomposition: faster LLM training with variable sequence length curriculum", 2024).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from marquee.llm.tokenization import (
    EncodedBatch,
    Encoder,
    ids_checksum,
    partition_by_id_range,
)
from marquee.operators.joins import join_dimension
from marquee.session import materialize

MAX_LENGTH = 1024

# Number of partitions (runs) per group (band) in the two-level prefix sum.
RUNS_PER_BAND = 2**10

_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, place bigint, ids binary"


def decompose_into_sequences(
    docs: DataFrame, encoder: Encoder, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` and split it into ``(sequence_id, length, doc_id, start, doc_tokens, ids)`` rows.

    Each token belongs to exactly one sequence. ``ids`` holds raw ``encoder.dtype`` values, and ``start`` is their
    token offset in the document. Sequence ids are consecutive from 0, ordered by descending length, then ``doc_id``
    and ``start``, so each bucket is a contiguous id range regardless of partitioning.

    Null or empty text produces one sequence containing only the end token. Every row is packed, including duplicates
    and rows with a null id. Null ids sort first. Other columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("The greatest length must be a power of two.")
    sorted_docs = partition_by_id_range(docs).sortWithinPartitions("doc_id", "text")
    pieces = sorted_docs.mapInArrow(
        lambda batches: _pieces(encoder.encode(batches), max_length), _PIECES_SCHEMA
    )
    pieces = materialize(pieces.withColumn("run", F.spark_partition_id()))

    # With one row per length and partition, the offsets can be broadcast for terabytes of text. Larger inputs shuffle.
    with_offsets = join_dimension(
        pieces, materialize(_compute_sequence_id_offsets(pieces)), ["length", "run"]
    )
    sequence_id = (F.col("first_id") + F.col("place")).alias("sequence_id")
    return with_offsets.select(
        sequence_id, "length", "doc_id", "start", "doc_tokens", "ids"
    )


def to_document_pieces(sequences: DataFrame, encoder: Encoder) -> DataFrame:
    """Convert ``decompose_into_sequences`` output to document pieces with a token checksum and sequence position."""
    checksum = ids_checksum("ids", encoder.dtype).alias("ids_crc32")
    offset = F.lit(0).cast("bigint").alias("offset")
    return sequences.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        "ids",
    )


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Write ``decompose_into_sequences`` output to a new folder, with one ``length=N`` partition per bucket."""
    sequences.write.partitionBy("length").parquet(folder)


def _compute_sequence_id_offsets(pieces: DataFrame) -> DataFrame:
    """Return ``(length, run, first_id)``, the first id per length and partition, using a two-level prefix sum."""
    size = F.col("size")
    run_counts = pieces.groupBy("length", "run").agg(F.count("*").alias("size"))
    run_counts = run_counts.withColumn("band", F.floor(F.col("run") / RUNS_PER_BAND))
    bands = run_counts.groupBy("length", "band").agg(F.sum(size).alias("size"))
    bands = bands.withColumn(
        "before", F.sum(size).over(Window.orderBy(F.desc("length"), "band")) - size
    ).drop("size")
    first_id = (
        F.col("before")
        + F.sum(size).over(Window.partitionBy("length", "band").orderBy("run"))
        - size
    )
    return run_counts.join(bands, ["length", "band"]).select(
        "length", "run", first_id.alias("first_id")
    )


def _pieces(
    batches: Iterator[EncodedBatch], max_length: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition's documents into pieces. ``place`` is the index among its pieces of the same length."""
    lengths = max_length >> np.arange(max_length.bit_length())
    n_emitted = np.zeros_like(lengths)
    for batch in batches:
        doc_tokens = np.diff(batch.offsets)
        counts = doc_tokens[:, None] // lengths
        counts[:, 1:] %= 2
        doc_indices, buckets = np.divmod(
            lengths_to_parent_indices(counts.ravel()), len(lengths)
        )
        offsets = lengths_to_offsets(lengths[buckets])
        yield pa.record_batch(
            {
                "doc_id": batch.doc_ids.take(doc_indices),
                "start": offsets[:-1] - batch.offsets[doc_indices],
                "length": lengths[buckets],
                "doc_tokens": doc_tokens[doc_indices],
                "place": concat_ranges(
                    (n_emitted + counts.cumsum(axis=0) - counts).ravel(), counts.ravel()
                ),
                "ids": to_binary_array(batch.ids, offsets * batch.ids.itemsize).cast(
                    pa.binary()
                ),
            }
        )
        n_emitted += counts.sum(axis=0)
