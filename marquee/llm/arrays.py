"""NumPy and Arrow helpers for ragged arrays, ranges and hashing, shared by the task kernels."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier whose bits are well mixed: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of every element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def batch_slices_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Slice consecutive items into batches totaling about ``target_size``. Only a batch's last item can overshoot."""
    batch_starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // target_size)
    return [
        slice(start, end)
        for start, end in pairwise([*batch_starts.tolist(), len(sizes)])
    ]


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def merge_ranges_by_group(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge ranges within each group and return sorted ``(groups, starts, ends)``. Bounds must be below ``2**32``."""
    starts, ends = merge_ranges((groups << 32) + starts, (groups << 32) + ends)
    return starts >> 32, starts % 2**32, ends % 2**32


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with a bijective (collision-free) 64-bit mixing function."""
    return _xorshift_multiply(values, GOLDEN_RATIO_64)


def unmix64(hashes: np.ndarray) -> np.ndarray:
    """Invert ``mix64``, returning the original values as signed integers."""
    return _xorshift_multiply(hashes, _GOLDEN_RATIO_64_INVERSE).view(np.int64)


def _xorshift_multiply(values: np.ndarray, multiplier: np.uint64) -> np.ndarray:
    mixed = values.astype(np.uint64)
    for _ in range(2):
        mixed ^= mixed >> 32
        mixed *= multiplier
    return mixed ^ (mixed >> 32)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_into_lists(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group values into one list per parent index from 0 to ``n_lists - 1``. Values must be sorted by parent index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten numeric lists into a single NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def to_binary_array(
    data: np.ndarray | bytes, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from a byte buffer and offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``to_binary_array``, returning the bytes and offsets. Also accepts strings, and treats nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
