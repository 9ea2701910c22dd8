"""Split texts into overlapping fragments so that identical byte windows can be grouped by key.

Each window selects a seed, a substring slightly over half its length, from the position of its minimum short hash
(Groot Koerkamp and Pibiri, "The mod-minimizer", 2024). The seed's hash is the window's anchor. Identical windows
have the same anchor, and consecutive windows usually do too. A run of windows sharing an anchor forms a fragment,
and every window belongs to exactly one fragment.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from marquee.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    mix64,
)
from marquee.llm.texts import TextBuffer

MIN_WINDOW = 8

_SHORT_HASH_BYTES = 5

# Positions hashed per chunk. Small enough to fit in the CPU cache and to index with 16 bits.
_CHUNK_SIZE = 2**15


@dataclass(frozen=True)
class Fragments:
    """Byte ranges in a ``TextBuffer``. Every window in a fragment has the fragment's anchor, wherever it occurs."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "Fragments":
        return Fragments(self.starts[index], self.ends[index], self.anchors[index])

    def content(self, texts: TextBuffer) -> pa.LargeBinaryArray:
        lengths = self.ends - self.starts
        width = int(lengths.max(initial=1))
        rows = sliding_window_view(np.pad(texts.data, (0, width)), width)[self.starts]
        return to_binary_array(
            rows[np.tri(width + 1, width, -1, bool)[lengths]],
            lengths_to_offsets(lengths),
        )

    def single_windows(self, texts: TextBuffer, window: int) -> "Fragments":
        """Return one fragment per window, using the hash of the full window as its anchor."""
        starts = concat_ranges(self.starts, self.ends - self.starts - window + 1)
        return Fragments(
            starts, starts + window, _hash_substrings(texts.octets(), starts, window)
        )


def split_into_fragments(texts: TextBuffer, window: int) -> Fragments:
    """Split all texts into fragments, in order. Texts shorter than ``window`` produce no fragments."""
    n_seeds = min((window - _SHORT_HASH_BYTES + 1) // 2, window - MIN_WINDOW + 1)
    window_start_limits = np.maximum(texts.ends - window + 1, texts.starts)
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[texts.offsets] = is_boundary[window_start_limits] = True

    octets, anchors = texts.octets(beyond=window), []
    for offset in range(0, len(texts.data), _CHUNK_SIZE):
        size = min(_CHUNK_SIZE, len(texts.data) - offset)
        chunk = octets[offset : offset + size + window].copy()
        seed_starts = _find_seed_starts(chunk, n_seeds)[: size + 1]
        seed_changes = find_run_starts(seed_starts)
        hashes = _hash_substrings(
            chunk, seed_starts[seed_changes], window - n_seeds + 1
        )
        is_boundary[offset + seed_changes[find_run_starts(hashes)[1:]]] = True
        anchors.append(
            hashes[
                np.searchsorted(
                    seed_changes,
                    np.flatnonzero(is_boundary[offset : offset + size]),
                    side="right",
                )
                - 1
            ]
        )

    boundaries = np.flatnonzero(is_boundary)
    first_runs = np.searchsorted(boundaries, texts.starts)
    runs = concat_ranges(
        first_runs, np.searchsorted(boundaries, window_start_limits) - first_runs
    )

    # An anchor spans more than n_seeds windows only in periodic text. Split those runs to bound fragment length.
    n_fragments = -((boundaries[runs] - boundaries[runs + 1]) // n_seeds)
    runs = np.repeat(runs, n_fragments)
    starts = boundaries[runs] + n_seeds * concat_ranges(0, n_fragments)
    ends = np.minimum(starts + n_seeds, boundaries[runs + 1]) + window - 1
    return Fragments(starts, ends, np.concatenate(anchors)[runs])


def _find_seed_starts(octets: np.ndarray, n_seeds: int) -> np.ndarray:
    """Return each window's seed start. Its offset is the argmin of ``2 * n_seeds`` short hashes, modulo ``n_seeds``."""
    positions = np.arange(len(octets), dtype=np.uint32)
    hashes = (octets << (64 - 8 * _SHORT_HASH_BYTES)) * GOLDEN_RATIO_64 >> 48
    minimizers = hashes.astype(np.uint32) << 16 | positions
    span = 1
    while span < 2 * n_seeds:
        step = min(span, 2 * n_seeds - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span += step
    minimizers &= 0xFFFF
    return minimizers - (
        minimizers >= positions[: len(minimizers)] + n_seeds
    ) * np.uint32(n_seeds)


def _hash_substrings(octets: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each start position, reading eight bytes at a time."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = mix64(hashes ^ octets[starts + offset])
    return hashes
