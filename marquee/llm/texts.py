"""A contiguous UTF-8 buffer for batches of texts, and helpers for running vectorized kernels over a corpus."""

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from marquee.llm.arrays import (
    to_binary_array,
    from_binary_array,
    group_into_lists,
    batch_slices_by_size,
    to_struct_array,
)
from marquee.operators.joins import repartition_across_cores
from marquee.session import estimate_size_bytes, parallelism

# Approximate amount of text per kernel call. A single longer text may exceed it.
SLICE_BYTES = 2**22

Columns = dict[str, np.ndarray | pa.Array]


def byte_class(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table that flags the byte values matching a regular expression."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NON_WHITESPACE = byte_class(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of words in a ``TextBuffer``. Text ``i`` has the ranges ``offsets[i]`` to ``offsets[i + 1] - 1``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


class TextBuffer:
    """Concatenated texts, each terminated by a newline so that no word or line crosses a text boundary.

    Positions are byte offsets from the start of the buffer. Null text is treated as empty.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        data, offsets = from_binary_array(column)
        self.raw = np.insert(data, offsets[1:], ord("\n")).tobytes()
        self.data = np.frombuffer(self.raw, np.uint8)
        self.offsets = offsets + np.arange(len(offsets))
        self.starts, self.ends = self.offsets[:-1], self.offsets[1:] - 1

    def __len__(self) -> int:
        return len(self.starts)

    def flags(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.raw.translate(lookup_table), bool)

    def words(self, lookup_table: bytes) -> WordSpans:
        """Find the maximal runs of bytes in a ``byte_class``, which must not include the newline."""
        boundaries = np.flatnonzero(np.diff(self.flags(lookup_table), prepend=False))
        return WordSpans(
            boundaries[0::2],
            boundaries[1::2],
            np.searchsorted(boundaries, self.offsets) // 2,
        )

    def octets(self, beyond: int = 0) -> np.ndarray:
        """Return the little-endian uint64 at every byte position, plus ``beyond`` zero-padded positions past the end."""
        return np.ndarray(
            len(self.raw) + beyond, "<u8", self.raw + bytes(beyond + 8), strides=(1,)
        )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
        """Extract the bytes of sorted, non-overlapping ranges."""
        boundaries = np.append(np.column_stack([starts, ends]), len(self.raw))
        return to_binary_array(self.raw, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.starts, positions, side="right") - 1

    def spans(
        self, starts: np.ndarray, ends: np.ndarray, **labels: pa.Array
    ) -> pa.ListArray:
        """Convert sorted byte ranges to a list of ``(*labels, start, end)`` per text, in code points from its start."""
        text_indices = self.owners(starts)
        text_starts = self._code_points(self.starts[text_indices])
        entries = to_struct_array(
            **labels,
            start=self._code_points(starts) - text_starts,
            end=self._code_points(ends) - text_starts,
        )
        return group_into_lists(entries, text_indices, len(self))

    def spliced(
        self, starts: np.ndarray, ends: np.ndarray, replacements: pa.Array
    ) -> pa.LargeBinaryArray:
        """Return every text with ``replacements`` substituted for the given sorted, non-overlapping ranges."""
        retained = self.cut(
            np.sort(np.append(self.starts, ends)), np.sort(np.append(self.ends, starts))
        )
        preceding_indices = np.arange(len(starts)) + self.owners(starts)
        order = np.insert(
            np.arange(len(retained)),
            preceding_indices + 1,
            len(retained) + np.arange(len(starts)),
        )
        data, offsets = from_binary_array(
            pa.concat_arrays([retained, replacements.cast(retained.type)]).take(order)
        )
        return to_binary_array(
            data,
            offsets[
                np.arange(len(self) + 1) + 2 * np.searchsorted(starts, self.offsets)
            ],
        )

    def rewritten(
        self, starts: np.ndarray, ends: np.ndarray, replacements: pa.Array
    ) -> pa.LargeBinaryArray:
        """Like ``spliced``, but return null for unchanged texts to avoid serializing them back to Spark."""
        is_unchanged = np.diff(np.searchsorted(starts, self.offsets)) == 0
        return self.spliced(starts, ends, replacements).take(
            pa.array(np.arange(len(self)), mask=is_unchanged)
        )

    def _code_points(self, positions: np.ndarray) -> np.ndarray:
        return positions - np.searchsorted(self._continuation_bytes, positions)

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 == 0x80)


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8, which Spark strings may contain, replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def byte_lengths(column: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for nulls."""
    return pc.binary_length(column).fill_null(0).to_numpy()


def slices_by_length(
    column: pa.Array, slice_bytes: int = SLICE_BYTES
) -> list[np.ndarray]:
    """Split row indices into size-bounded slices of similar-length texts, so recurrences over a slice finish together."""
    sizes = byte_lengths(column)
    order = np.argsort(sizes, kind="stable")
    return [
        order[batch_slice]
        for batch_slice in batch_slices_by_size(sizes[order], slice_bytes)
    ]


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a corpus across all cores if it is too small to use them all. Return a larger one unchanged."""
    is_small = estimate_size_bytes(docs) < parallelism(docs.sparkSession) * SLICE_BYTES
    return repartition_across_cores(docs) if is_small else docs


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def apply_text_kernel(
    docs: DataFrame,
    kernel: Callable[..., Columns],
    schema: str,
    *extra_columns: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` to ``docs`` by applying ``kernel`` to slices of ``text`` and ``extra_columns``.

    Output columns replace existing columns of the same name. Only the kernel's input columns leave the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def run(*columns: pa.Array) -> pa.Array:
        slices = slices_by_length(columns[0], slice_bytes)
        results = [
            to_struct_array(**kernel(*(column.take(rows) for column in columns))).cast(
                arrow_type
            )
            for rows in slices
        ]
        # Arrow's memory pool would otherwise retain memory freed by the kernel, even while the worker is idle.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(slices)))

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for every filter on its result.
    kernel_udf = F.arrow_udf(run, output_schema).asNondeterministic()
    result_column = temp_column_name()
    annotated = repartition_if_small(docs).withColumn(
        result_column, kernel_udf(valid_utf8_text(), *extra_columns)
    )
    return (
        annotated.drop(*output_schema.names)
        .select("*", f"{result_column}.*")
        .drop(result_column)
    )
