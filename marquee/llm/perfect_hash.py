"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Maps ``n`` distinct 64-bit hashes to slots 0 to ``n - 1`` without collisions. Hashes are grouped into buckets of about
two, and each bucket's pilot (displacement value) determines their slots. Unknown hashes also map to a slot, so
callers store a fingerprint there to check membership.
"""

import numpy as np

from marquee.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, mix64

PILOT_DTYPE = np.dtype("<i4")


def n_buckets(n_slots: int) -> int:
    return n_slots // 2 + 1


def compute_buckets(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    return (mix64(hashes) % n_buckets(n_slots)).astype(np.int64)


def compute_slots(hashes: np.ndarray, pilots: np.ndarray, n_slots: int) -> np.ndarray:
    """Compute each hash's slot from its bucket's pilot. A negative pilot is the bitwise complement of the slot."""
    displaced = mix64(hashes + pilots.astype(np.uint64) * GOLDEN_RATIO_64) % n_slots
    return np.where(pilots < 0, ~pilots, displaced.astype(np.int64))


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find a pilot for each bucket such that no two hashes share a slot.

    The largest buckets are placed first, while the table is empty. Buckets of equal size try each pilot together
    and accept it if their slots are free and do not collide. Singleton buckets fill the remaining slots.
    """
    n_slots = len(hashes)
    if (np.diff(np.sort(hashes)) == 0).any():
        raise ValueError("The keys of a perfect hash function must be distinct.")
    buckets = compute_buckets(hashes, n_slots)
    sizes = np.bincount(buckets, minlength=n_buckets(n_slots))
    hashes = hashes[np.argsort(buckets)]
    offsets = lengths_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    is_occupied = np.zeros(n_slots, bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        while len(pending):
            pilots[pending] += 1
            slots = compute_slots(
                hashes[offsets[pending, None] + np.arange(size)],
                pilots[pending, None],
                n_slots,
            )
            candidates = np.flatnonzero(~is_occupied[slots].any(axis=1))
            _, inverse, slot_counts = np.unique(
                slots[candidates], return_inverse=True, return_counts=True
            )
            placed = candidates[
                (slot_counts[inverse] == 1).reshape(-1, size).all(axis=1)
            ]
            is_occupied[slots[placed]] = True
            pending = np.delete(pending, placed)
    pilots[sizes == 1] = ~np.flatnonzero(~is_occupied)
    return pilots
