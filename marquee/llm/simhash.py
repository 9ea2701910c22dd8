"""Near-duplicate detection with SimHash: similar texts get fingerprints that differ in few bits (Charikar, 2002)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marquee.llm.arrays import (
    from_binary_array,
    lengths_to_parent_indices,
    concat_ranges,
)
from marquee.llm.hamming import CELL_ROWS, find_spanning_edges
from marquee.llm.texts import NON_WHITESPACE, TextBuffer, apply_text_kernel
from marquee.operators.graph import find_component_roots
from marquee.operators.joins import join_dimension
from marquee.operators.ranking import top_k
from marquee.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a ``fingerprint`` column with the bits set in more than half of a document's XXH64 shingle hashes.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` consecutive
    words joined by spaces, or all words of a shorter text. Null texts and texts without words get fingerprint 0.
    """
    return apply_text_kernel(
        docs,
        lambda column: {"fingerprint": _compute_fingerprints(column, shingle_words)},
        "fingerprint bigint",
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_DISTANCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every ``(doc_id, text)`` row.

    Rows are connected if the Hamming distance between their fingerprints is at most ``distance``. ``component_id``
    is the minimum ``doc_id`` in the row's connected component, and is null only if all of its ids are null. Each row
    is fingerprinted from its own text, even if its id is duplicated. Other columns are ignored.

    Fingerprints are deduplicated before the search, so a group of exact duplicates costs the same as one document.
    """
    fingerprinted = materialize(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = find_component_roots(
        find_spanning_edges(
            distinct_fingerprints.select("fingerprint"), distance, cell_rows
        )
    )
    connected = materialize(
        distinct_fingerprints.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    min_id_by_root = connected.groupBy("leader").agg(
        F.min("first_id").alias("least_id")
    )
    min_id_by_fingerprint = join_dimension(
        connected, min_id_by_root, ["leader"]
    ).select("fingerprint", "least_id")
    component_id = F.coalesce("least_id", "first_id").alias("component_id")
    components = distinct_fingerprints.join(
        min_id_by_fingerprint, "fingerprint", "left"
    ).select("fingerprint", component_id)
    return join_dimension(fingerprinted, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each ``find_near_duplicates`` component, preserving all columns.

    Rows with a null id are dropped. If several rows share an id, the one whose text sorts first is kept.
    """
    components = find_near_duplicates(docs, shingle_words, distance)
    canonical_ids = materialize(
        components.filter("doc_id = component_id").select("doc_id")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row")).repartition("doc_id")
    return top_k(
        rows.join(canonical_ids, "doc_id", "left_semi"), ["doc_id"], ["row.text"], 1
    ).select("row.*")


def _compute_fingerprints(column: pa.Array, shingle_words: int) -> np.ndarray:
    texts = TextBuffer(pc.ascii_lower(column))
    words = texts.words(NON_WHITESPACE)
    word_bytes, offsets = from_binary_array(texts.cut(words.starts, words.ends))
    joined_words = np.insert(word_bytes, offsets[1:], ord(" ")).tobytes()
    word_starts = offsets + np.arange(len(offsets))

    shingle_sizes = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    shingle_starts = concat_ranges(words.offsets[:-1], n_shingles)
    text_indices = lengths_to_parent_indices(n_shingles)
    bounds = zip(
        word_starts[shingle_starts].tolist(),
        (word_starts[shingle_starts + shingle_sizes[text_indices]] - 1).tolist(),
    )
    hashes = np.fromiter(
        (xxh64_intdigest(joined_words[start:end], _HASH_SEED) for start, end in bounds),
        "<u8",
        len(shingle_starts),
    )

    # Deriving bit counts from per-byte histograms takes 8 passes over the hashes instead of 64.
    bin_offsets = text_indices * 256
    histograms = (
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256)
        for byte in hashes.view("u1").reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return np.packbits(
        2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
    ).view("<i8")[:, 0]
