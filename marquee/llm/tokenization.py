"""Tokenize text into token ids using a ``tokenizers`` vocabulary file.

Most tokenizers never merge across the whitespace before a word. Texts are therefore split into pieces there, and each
task encodes every distinct piece once, which is several times faster than encoding every occurrence.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    batch_slices_by_size,
    find_run_starts,
)
from marquee.llm.texts import byte_lengths, valid_utf8_text
from marquee.session import estimate_size_bytes, parallelism

# Bytes of text per piece deduplication batch, and per tokenizer call.
_BATCH_BYTES = 2**23
_CALL_BYTES = 2**12

# A task clears its cache of pieces and token ids when the cache exceeds this size.
_CACHE_BYTES = 2**25

# Target stored size of the documents in one partition. Larger partitions have a higher cache hit rate.
_PARTITION_BYTES = 2**26

# Size estimates are only reliable for stored tables. This keeps an overestimate from creating tiny partitions.
_MIN_PARTITION_DOCUMENTS = 500

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

_PROBE_TEXTS = [
    "It's a  test,\n\n of 12 345\tpieces: déjà vu   中文 (end). \n",
    " new york\r\nof the  ",
    "a\n b.\n",
]


@dataclass(frozen=True)
class EncodedBatch:
    """Concatenated token ids for a batch of documents. Document ``i`` has ``ids[offsets[i]:offsets[i + 1]]``."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


class Encoder:
    """A tokenizer that appends ``end_id`` to every document. It is serialized with tasks, so executors need no file.

    No special tokens are added. Those appearing in the text map to their ids, unless ``special_as_text`` is set.
    """

    def __init__(self, tokenizer_file: str, end_id: int, special_as_text: bool = False):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._end_id = end_id
        self._special_as_text = special_as_text
        tokenizer = self._load()
        self.dtype = np.dtype(
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
        )
        probe_texts = pa.array(_PROBE_TEXTS)
        self.cuts_texts = _CachingPieceEncoder(tokenizer, self.dtype).encode(
            probe_texts
        ) == self._encode_whole(tokenizer, probe_texts)

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        """Encode a task's ``(doc_id, text)`` rows, preserving their order. Null text is treated as empty.

        Unused memory is released explicitly because Arrow's pool would retain it, even while the worker is idle.
        """
        tokenizer = self._load()
        piece_encoder = _CachingPieceEncoder(tokenizer, self.dtype)
        for batch in batches:
            for row_slice in batch_slices_by_size(
                byte_lengths(batch["text"]), _BATCH_BYTES
            ):
                texts = batch["text"][row_slice]
                id_lists = (
                    piece_encoder.encode(texts)
                    if self.cuts_texts
                    else self._encode_whole(tokenizer, texts)
                )
                offsets = id_lists.offsets.to_numpy()
                token_ids = np.insert(
                    id_lists.values.to_numpy(), offsets[1:], self._end_id
                )
                pa.default_memory_pool().release_unused()
                yield EncodedBatch(
                    batch["doc_id"][row_slice],
                    token_ids,
                    offsets + np.arange(len(offsets)),
                )
        del tokenizer, piece_encoder
        pa.default_memory_pool().release_unused()

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        return tokenizer

    def _encode_whole(self, tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
        token_ids = [
            tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(token_ids, pa.list_(pa.from_numpy_dtype(self.dtype)))


class _CachingPieceEncoder:
    """Encodes texts piece by piece, with a size-bounded cache of pieces and their token ids."""

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        self._tokenizer, self._dtype = tokenizer, dtype
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._pieces.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        data, text_offsets = from_binary_array(texts)
        is_boundary = _whitespace_start_mask(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._learn(pieces.dictionary)
        ids_per_piece = self._ids.take(cache_indices).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids_per_piece.offsets.take(np.searchsorted(boundaries, text_offsets)),
            ids_per_piece.values,
        )

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct ``pieces``, adding any misses. Hashes only the input, not the cache."""
        matches = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_pieces = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(new_pieces)
        )
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._ids = pa.concat_arrays([self._ids, self._encode_new(new_pieces)])
        return cache_indices

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_binary())
        self._ids = self._encode_new(self._pieces)

    def _encode_new(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces, batching those whose boundaries survive concatenation, then split the tokens by offset."""
        data, offsets = from_binary_array(pieces)
        char_offsets = lengths_to_offsets(
            pc.utf8_length(pieces.cast(pa.large_string())).to_numpy()
        )
        batch_ids = (
            np.cumsum(~_whitespace_start_mask(data)[offsets]) + offsets // _CALL_BYTES
        )
        token_ids = [np.empty(0, self._dtype)]
        token_starts = [np.empty(0, np.int64)]
        for start, end in pairwise(find_run_starts(batch_ids)):
            text = data[offsets[start] : offsets[end]].tobytes().decode()
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            token_ids.append(np.array(encoding.ids, self._dtype))
            token_starts.append(
                char_offsets[start]
                + np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
            )
        id_offsets = np.searchsorted(np.concatenate(token_starts), char_offsets)
        return pa.ListArray.from_arrays(
            id_offsets.astype(np.int32), np.concatenate(token_ids)
        )


def partition_by_id_range(docs: DataFrame) -> DataFrame:
    """Range-partition ``(doc_id, text)`` by id, sizing partitions to encode efficiently and use all cores."""
    spark = docs.sparkSession
    target_partitions = (
        min(
            estimate_size_bytes(docs) // _PARTITION_BYTES,
            docs.count() // _MIN_PARTITION_DOCUMENTS,
        )
        + 1
    )
    n_partitions = math.ceil(target_partitions / parallelism(spark)) * parallelism(
        spark
    )
    cleaned_docs = docs.select(F.col("doc_id").cast("bigint"), valid_utf8_text())
    return cleaned_docs.repartitionByRange(n_partitions, "doc_id")


def ids_checksum(token_ids: Column | str, dtype: np.dtype) -> Column:
    """Compute the CRC-32 of binary token ids of type ``dtype``, after casting them to little-endian uint32."""

    def checksums(column: pa.Array) -> pa.Array:
        uint32_ids = (
            np.frombuffer(raw, dtype).astype("<u4")
            for raw in column.to_numpy(zero_copy_only=False)
        )
        return pa.array(map(zlib.crc32, uint32_ids), pa.int64())

    return F.arrow_udf(checksums, "bigint")(token_ids)


def _whitespace_start_mask(data: np.ndarray) -> np.ndarray:
    """Flag the byte offsets where a whitespace run starts with a space or line feed. The mask covers the end offset."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _WIDE_SPACE_BYTES)]
    ] = False
    return is_boundary
