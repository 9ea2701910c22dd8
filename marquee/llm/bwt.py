"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Columns are processed from right to left. Each iteration prepends one symbol to every string's current suffix and
inserts the result into the sorted suffix list. The list is stored on disk, and each iteration reads it sequentially
while writing the next file (Bauer, Cox and Rosone, "Lightweight algorithms for constructing and inverting the BWT of
string collections", 2013; LCP extension by Cox, Garofalo, Rosone and Sciortino, 2016). A shorter string is added only
when the current column reaches its end, which keeps the list small for as long as possible.
"""

from collections.abc import Iterator

import numpy as np

from marquee.llm.arrays import lengths_to_offsets
from marquee.llm.task_files import SharedFolder

# Sentinel that precedes the first byte of a string. This byte never occurs in UTF-8.
NO_SYMBOL = 255

# LCP values are capped at this length.
MAX_PREFIX = 255

# One row per suffix: its preceding byte (the BWT symbol) and its LCP with the previous row.
ROW_DTYPE = np.dtype([("symbol", np.uint8), ("prefix", np.uint8)])
_PACKED_ROW_DTYPE = np.dtype("<u2")

ROWS_PER_READ = 2**17

_ALPHABET_SIZE = 256


class ColumnwiseTransform:
    """Incremental BWT of the strings delimited by ``offsets`` in ``data``. Equal suffixes sort longer string first.

    ``strings`` holds the ids of the strings that reach the current ``column``, and ``rows`` holds the ascending row
    indices of their suffixes starting at that column. Use as a context manager to discard the last file on exit.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, folder: SharedFolder):
        self._data = data
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)
        self._folder, self._file = folder, folder.draft()
        self.column = int(self._lengths.max(initial=0))
        self.strings = np.flatnonzero(self._lengths == self.column)
        self.rows = np.arange(len(self.strings))
        symbols = self._symbols_before()
        self._symbol_counts = np.bincount(symbols, minlength=_ALPHABET_SIZE)
        with self._file.write() as stream:
            stream.write(symbols.astype(_PACKED_ROW_DTYPE))

    def __enter__(self) -> "ColumnwiseTransform":
        return self

    def __exit__(self, *_) -> None:
        self._file.discard()

    def advance(self) -> bool:
        """Move one column to the left. Return False if no columns remain."""
        if self.column == 0:
            return False
        self.column -= 1
        new_string_ids = np.flatnonzero(self._lengths == self.column)
        empty_suffix_rows = len(self.strings) + np.arange(len(new_string_ids))
        positions, lcps, string_ids = self._last_to_first(
            len(self.strings) + len(new_string_ids)
        )
        extended = np.flatnonzero(string_ids >= 0)
        self.rows, self.strings = np.append(
            empty_suffix_rows, positions[extended]
        ), np.append(new_string_ids, string_ids[extended])
        symbols = self._symbols_before()
        self._symbol_counts += np.bincount(symbols, minlength=_ALPHABET_SIZE)
        self._merge(symbols, positions, lcps)
        return True

    def scan(self) -> Iterator[tuple[int, np.ndarray]]:
        """Read the rows in order, yielding ``(first row index, chunk)`` pairs."""
        with self._file.read() as stream:
            chunk_start = 0
            while chunk := stream.read(ROWS_PER_READ * ROW_DTYPE.itemsize):
                yield chunk_start, np.frombuffer(chunk, ROW_DTYPE)
                chunk_start += len(chunk) // ROW_DTYPE.itemsize

    def _symbols_before(self) -> np.ndarray:
        if self.column == 0:
            return np.full(len(self.strings), NO_SYMBOL, np.uint8)
        return self._data.take(self._starts + self.column - 1, mode="clip")[
            self.strings
        ]

    def _last_to_first(self, n_empty_suffixes: int) -> tuple[np.ndarray, ...]:
        """Apply the LF mapping, returning positions and LCPs of new rows and their successors, and new rows' string ids.

        Prepending a symbol to the ``n``-th row with that symbol gives the ``n``-th suffix starting with it in the next
        list. Its LCP with the previous suffix is one plus the minimum LCP since the symbol's previous occurrence.
        """
        next_position = n_empty_suffixes + lengths_to_offsets(self._symbol_counts)[:-1]
        running_min_lcps = np.full(_ALPHABET_SIZE, -1)
        updates = []
        for chunk_start, chunk in self.scan():
            packed = chunk.view(_PACKED_ROW_DTYPE)
            symbols = packed.astype(np.uint8)
            lcps = np.append((packed >> 8).astype(np.uint8), np.uint8(MAX_PREFIX))
            order = np.argsort(symbols, kind="stable")
            bounds = np.searchsorted(
                symbols, np.arange(_ALPHABET_SIZE, dtype=np.uint8), sorter=order
            )
            order = order[: bounds[NO_SYMBOL]]
            present_symbols = np.flatnonzero(np.diff(bounds))

            in_chunk = slice(
                *np.searchsorted(self.rows, [chunk_start, chunk_start + len(chunk)])
            )
            string_ids = np.full(len(chunk), -1, np.int32)
            string_ids[self.rows[in_chunk] - chunk_start] = self.strings[in_chunk]
            needs_update = (string_ids >= 0).take(order)
            needs_update[1:] |= needs_update[:-1]
            needs_update[bounds[present_symbols]] = True

            ranks = np.flatnonzero(needs_update)
            source_rows = order[ranks]
            range_starts = order[ranks - 1] + 1
            bucket_starts = np.searchsorted(ranks, bounds[present_symbols])
            range_starts[bucket_starts] = 0
            min_lcps = _range_minima(lcps, range_starts, source_rows + 1).astype(
                np.int16
            )
            min_lcps[bucket_starts] = np.minimum(
                min_lcps[bucket_starts], running_min_lcps[present_symbols]
            )
            positions = ranks + np.repeat(
                (next_position - bounds)[present_symbols],
                np.diff(bucket_starts, append=len(ranks)),
            )
            updates.append(
                (
                    symbols[source_rows],
                    positions,
                    np.minimum(min_lcps + 1, MAX_PREFIX),
                    string_ids[source_rows],
                )
            )

            next_position[:-1] += np.diff(bounds)
            running_min_lcps = np.minimum(running_min_lcps, lcps.min())
            running_min_lcps[present_symbols] = _suffix_minima(
                lcps, order[bounds[present_symbols + 1] - 1] + 1
            )
        symbols, *columns = map(np.concatenate, zip(*updates))
        position_order = np.argsort(symbols, kind="stable")
        return tuple(column[position_order] for column in columns)

    def _merge(
        self, new_symbols: np.ndarray, positions: np.ndarray, lcps: np.ndarray
    ) -> None:
        """Merge the new and existing rows into the next file, setting the LCP values at ``positions`` to ``lcps``."""
        insertion_points = self.rows - np.arange(len(self.rows))
        next_file = self._folder.draft()
        with next_file.write() as stream:
            for chunk_start, chunk in self.scan():
                inserts = slice(
                    *np.searchsorted(
                        insertion_points,
                        [chunk_start, chunk_start + len(chunk)],
                        side="right",
                    )
                )
                merged = np.insert(
                    chunk.view(_PACKED_ROW_DTYPE),
                    insertion_points[inserts] - chunk_start,
                    new_symbols[inserts],
                )
                chunk_start += inserts.start
                updates = slice(
                    *np.searchsorted(
                        positions, [chunk_start, chunk_start + len(merged)]
                    )
                )
                merged.view(ROW_DTYPE)["prefix"][positions[updates] - chunk_start] = (
                    lcps[updates]
                )
                stream.write(merged)
        self._file.discard()
        self._file = next_file


def assign_window_ids(
    data: np.ndarray, offsets: np.ndarray, window: int, folder: SharedFolder
) -> np.ndarray:
    """Assign an id to every sliding window of ``window`` bytes. Two windows share an id if and only if they are equal.

    The result is ordered by string, then by offset within the string. Suffixes that start with the same window are
    adjacent in sorted order, and each after the first has an LCP of at least ``window`` with its predecessor.
    """
    n_windows = np.maximum(np.diff(offsets) - window + 1, 0)
    window_offsets = lengths_to_offsets(n_windows)
    rows = window_indices = np.empty(0, np.int64)
    with ColumnwiseTransform(data, offsets, folder) as transform:
        while transform.advance():
            if transform.column < n_windows.max():
                insertion_points = np.searchsorted(
                    rows, transform.rows - np.arange(len(transform.rows))
                )
                row_shifts = np.cumsum(
                    np.bincount(insertion_points, minlength=len(rows) + 1)
                )[:-1]
                full_windows = np.flatnonzero(
                    n_windows[transform.strings] > transform.column
                )
                rows = np.insert(
                    rows + row_shifts,
                    insertion_points[full_windows],
                    transform.rows[full_windows],
                )
                window_indices = np.insert(
                    window_indices,
                    insertion_points[full_windows],
                    window_offsets[transform.strings[full_windows]] + transform.column,
                )
        is_group_start = np.empty(len(rows), bool)
        for chunk_start, chunk in transform.scan():
            in_chunk = slice(
                *np.searchsorted(rows, [chunk_start, chunk_start + len(chunk)])
            )
            is_group_start[in_chunk] = (
                chunk["prefix"][rows[in_chunk] - chunk_start] < window
            )
    window_ids = np.empty(len(rows), np.int32)
    window_ids[window_indices] = np.cumsum(is_group_start) - 1
    return window_ids


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each half-open range.

    The ranges are mostly ascending, so they are processed in reverse to stop ``reduceat`` from also reducing the gaps.
    """
    return np.minimum.reduceat(values, np.column_stack([starts, ends])[::-1].ravel())[
        ::2
    ][::-1]


def _suffix_minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the minimum of ``values[start:]`` for each start. The starts must be distinct."""
    sorted_starts = np.sort(starts)
    minima = np.minimum.accumulate(np.minimum.reduceat(values, sorted_starts)[::-1])[
        ::-1
    ]
    return minima[np.searchsorted(sorted_starts, starts)]
