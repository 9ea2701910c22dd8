"""Query planning for Hamming distance search over 64-bit fingerprints, using the generalised pigeonhole principle.

The bits are split into ``m`` parts, with thresholds of at least -1 that sum to ``distance - m + 1``. Any two
fingerprints within ``distance`` are then within the threshold on at least one part. Thresholds are chosen per
fingerprint, so it can skip parts that would produce too many candidates (Qin et al., "GPH: similarity search in
Hamming space", 2018). The partitioning and estimates affect only the cost of a search, never its result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np

FINGERPRINT_BITS = 64

# For histograms, each part is split into segments of at most this many bits.
SEGMENT_BITS = 16

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 50


@dataclass(frozen=True)
class Partitioning:
    """The bit positions of each part, for searches up to a Hamming distance of ``distance``."""

    parts: list[np.ndarray]
    distance: int

    @staticmethod
    def choose(
        sample: np.ndarray, n_fingerprints: int, distance: int
    ) -> "Partitioning":
        """Group correlated bits, choosing the part count with the lowest cost. More fingerprints need wider parts."""
        correlations = _compute_bit_correlations(sample)
        options = [
            Partitioning(_group_bits(correlations, m), distance)
            for m in range(1, min(distance + 1, FINGERPRINT_BITS) + 1)
        ]
        return min(
            options,
            key=lambda option: option._cost_of_even_thresholds(sample, n_fingerprints),
        )

    @property
    def masks(self) -> list[np.uint64]:
        return [np.uint64(sum(1 << int(bit) for bit in part)) for part in self.parts]

    @property
    def segments(self) -> list[tuple[int, np.ndarray]]:
        """The part index and bit positions of each segment."""
        part_segments = (
            np.array_split(part, math.ceil(len(part) / SEGMENT_BITS))
            for part in self.parts
        )
        return [
            (part_index, bits)
            for part_index, segments in enumerate(part_segments)
            for bits in segments
        ]

    def histograms(self, fingerprints: np.ndarray) -> np.ndarray:
        """Count fingerprints by segment value, with one row per value and one column per segment."""
        segment_values = (_gather_bits(fingerprints, bits) for _, bits in self.segments)
        return np.column_stack(
            [
                np.bincount(values, minlength=2**SEGMENT_BITS)
                for values in segment_values
            ]
        )

    def _cost_of_even_thresholds(
        self, sample: np.ndarray, n_fingerprints: int
    ) -> float:
        allocations = np.array_split(np.arange(self.distance + 1), len(self.parts))
        cost = 0.0
        for part, mask, allocation in zip(self.parts, self.masks, allocations):
            counts = np.unique(sample & mask, return_counts=True)[1]
            collision_rate = max(
                (counts * (counts - 1)).sum() / max(len(sample), 1) ** 2,
                2.0 ** -len(part),
            )
            cost += _n_probes(len(part), len(allocation) - 1) * (
                _PROBE_COST + n_fingerprints * collision_rate
            )
        return cost


class ProbePlanner:
    """Chooses each fingerprint's thresholds and probes using the ``histograms`` of all fingerprints."""

    def __init__(self, partitioning: Partitioning, histograms: np.ndarray):
        self._partitioning = partitioning
        self._total = max(histograms[:, 0].sum(), 1)
        self._shares = [
            _counts_by_hamming_distance(
                histogram[: 2 ** len(bits)] / self._total, partitioning.distance
            )
            for (_, bits), histogram in zip(partitioning.segments, histograms.T)
        ]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the minimum-cost thresholds, with one row per part and one column per fingerprint."""
        return allocate_min_cost(self._costs(fingerprints)) - 1

    def probes(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield batches of (part index, fingerprints, probe keys). Each key is a value of that part to look up."""
        partitioning = self._partitioning
        for part_index, thresholds in enumerate(self.thresholds(fingerprints)):
            for n_flips in range(thresholds.max(initial=-1) + 1):
                queries = fingerprints[thresholds >= n_flips]
                bit_combinations = combinations(
                    partitioning.parts[part_index].tolist(), n_flips
                )
                flip_masks = np.array(
                    [sum(1 << bit for bit in bits) for bits in bit_combinations],
                    np.uint64,
                )
                for batch in np.array_split(
                    queries, math.ceil(len(queries) * max(len(flip_masks), 1) / 2**20)
                ):
                    probe_keys = (batch & partitioning.masks[part_index])[
                        :, None
                    ] ^ flip_masks
                    yield part_index, np.repeat(
                        batch, len(flip_masks)
                    ), probe_keys.ravel()

    def _costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate probe plus candidate cost by ``[part, threshold + 1, fingerprint]``. Assumes independent segments."""
        parts = self._partitioning.parts
        n_distances = self._partitioning.distance + 1
        probs = np.zeros((len(parts), n_distances, len(fingerprints)))
        probs[:, 0] = 1
        for (part_index, bits), table in zip(self._partitioning.segments, self._shares):
            segment_probs = table[:, _gather_bits(fingerprints, bits)]
            prev_probs = probs[part_index].copy()
            for distance in range(n_distances):
                probs[part_index, distance] = (
                    prev_probs[: distance + 1] * segment_probs[distance::-1]
                ).sum(axis=0)
        n_probes = np.array(
            [
                [_n_probes(len(part), threshold) for threshold in range(n_distances)]
                for part in parts
            ]
        )
        costs = self._total * probs.cumsum(axis=1) + _PROBE_COST * n_probes[:, :, None]
        return np.pad(costs, ((0, 0), (1, 0), (0, 0)))


def allocate_min_cost(costs: np.ndarray) -> np.ndarray:
    """For each case, allocate units across parts to minimize the sum of ``costs[part, units, case]``.

    The total allocated is the maximum a single part can take. Returns one row per part and one column per case.
    """
    n_parts, n_amounts, n_cases = costs.shape
    min_costs, backpointers = costs[0], []
    for part_costs in costs[1:]:
        splits = [
            min_costs[total::-1] + part_costs[: total + 1] for total in range(n_amounts)
        ]
        min_costs = np.array([split.min(axis=0) for split in splits])
        backpointers.append(np.array([split.argmin(axis=0) for split in splits]))
    units = np.full((n_parts, n_cases), n_amounts - 1)
    for part_index in range(n_parts - 1, 0, -1):
        units[part_index] = backpointers[part_index - 1][units[0], np.arange(n_cases)]
        units[0] -= units[part_index]
    return units


def _n_probes(n_bits: int, threshold: int) -> int:
    return sum(math.comb(n_bits, n_flips) for n_flips in range(threshold + 1))


def _gather_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return sum(
        (fingerprints >> int(bit) & 1).astype(np.int64) << position
        for position, bit in enumerate(bits)
    )


def _counts_by_hamming_distance(histogram: np.ndarray, distance: int) -> np.ndarray:
    """Return a table where ``[d, v]`` is the histogram total over values at Hamming distance ``d`` from ``v``."""
    table = np.zeros((distance + 1, len(histogram)), np.float32)
    values = np.arange(len(histogram))
    table[0] = histogram
    for bit in range(len(histogram).bit_length() - 1):
        table[1:] += table[:-1].take(values ^ (1 << bit), axis=1)
    return table


def _compute_bit_correlations(sample: np.ndarray) -> np.ndarray:
    """Return the absolute Pearson correlation, from 0 to 1, for each pair of bits."""
    bits = (sample[:, None] >> np.arange(FINGERPRINT_BITS, dtype=np.uint64) & 1).astype(
        np.float64
    )
    centered = bits - bits.sum(axis=0) / max(len(sample), 1)
    scaled = centered / np.maximum(np.linalg.norm(centered, axis=0), 1e-9)
    return np.abs(scaled.T @ scaled)


def _group_bits(correlations: np.ndarray, n_parts: int) -> list[np.ndarray]:
    """Build evenly sized parts by greedily adding the unassigned bit most correlated with the current part."""
    unassigned = list(range(FINGERPRINT_BITS))
    parts = []
    for slots in np.array_split(np.arange(FINGERPRINT_BITS), n_parts):
        part: list[int] = []
        while len(part) < len(slots):
            part.append(
                unassigned.pop(
                    int(
                        correlations[np.ix_(unassigned, part or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        parts.append(np.array(part))
    return parts
