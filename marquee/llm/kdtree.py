"""A KD-tree over integer vectors for best-first maximum inner product search."""

import math

import numpy as np

from marquee.llm.arrays import concat_ranges, find_run_starts

LEAF_SIZE = 256
NO_SCORE = np.iinfo(np.int64).min

# Upper bounds are padded by this fraction of the squared norms so they stay valid under floating-point rounding.
_TOLERANCE = 1e-9


class TopKMatches:
    """The running top ``k`` matches per query, and the minimum score a new candidate must reach."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floors = min_scores.copy()
        self.scores = np.full((len(min_scores), k), NO_SCORE)
        self.ids = np.zeros((len(min_scores), k), np.int64)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge in candidates, which must be sorted by ascending query index. Ties go to the smaller id."""
        updated_queries = query_indices[find_run_starts(query_indices)]
        k = self.scores.shape[1]
        query_indices = np.append(np.repeat(updated_queries, k), query_indices)
        ids = np.append(self.ids[updated_queries], ids)
        scores = np.append(self.scores[updated_queries], scores)
        order = np.lexsort((ids, ~scores, query_indices))
        top_k = order[
            concat_ranges(
                find_run_starts(query_indices[order]), np.full(len(updated_queries), k)
            )
        ].reshape(-1, k)
        self.ids[updated_queries], self.scores[updated_queries] = (
            ids[top_k],
            scores[top_k],
        )
        self.floors[updated_queries] = np.maximum(
            self.floors[updated_queries], self.scores[updated_queries, -1]
        )


class KdTree:
    """A KD-tree that splits at the median of the widest dimension and stores a tight bounding box per node.

    The children of node ``i`` are ``2 * i + 1`` and ``2 * i + 2``.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ):
        self._ids = ids
        self._vectors = vectors
        self._points = vectors.astype(np.float64)
        self._first_leaf = (
            2 ** max(math.ceil(math.log2(len(ids) / max(leaf_size, 2))), 0) - 1
        )
        squared_norms = (self._points**2).sum(axis=1)
        self._members, boxes = [np.arange(len(ids))], []
        for node, rows in enumerate(self._members):
            points = self._points[rows]
            low, high = points.min(axis=0), points.max(axis=0)
            boxes.append((low, high, squared_norms[rows].max()))
            if node < self._first_leaf:
                mid = len(rows) // 2
                self._members += np.split(
                    rows[np.argpartition(points[:, np.argmax(high - low)], mid)], [mid]
                )
        self._low, self._high, self._longest = map(np.array, zip(*boxes))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, top_k: TopKMatches
    ) -> int:
        """Update ``top_k`` with all qualifying matches, excluding self-matches, and return the number of leaf visits.

        In each iteration, every query expands its node with the highest upper bound. A query stops when no
        remaining node can reach its minimum score.
        """
        points = queries.astype(np.float64)
        active = np.arange(len(queries))
        frontier = np.full((len(queries), len(self._members)), -np.inf)
        frontier[:, 0] = self._bounds(points, np.zeros_like(active))
        n_visits = 0
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            meets_threshold = frontier[active, nodes] >= top_k.floors[active]
            active = active[meets_threshold]
            nodes = nodes[meets_threshold]
            frontier[active, nodes] = -np.inf
            is_leaf = nodes >= self._first_leaf
            for child_offset in (1, 2):
                query_indices = active[~is_leaf]
                children = 2 * nodes[~is_leaf] + child_offset
                frontier[query_indices, children] = self._bounds(
                    points[query_indices], children
                )
            if is_leaf.any():
                self._scan(active[is_leaf], nodes[is_leaf], query_ids, queries, top_k)
                n_visits += int(is_leaf.sum())
        return n_visits

    def _bounds(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score in its node: the tighter of the box's corner and distance bounds."""
        low, high = self._low[nodes], self._high[nodes]
        corner_bound = np.maximum(queries * low, queries * high).sum(axis=1)
        squared_norm_sums = (queries**2).sum(axis=1) + self._longest[nodes]
        distance_bound = (
            squared_norm_sums
            - ((queries - np.clip(queries, low, high)) ** 2).sum(axis=1)
        ) / 2
        return np.minimum(corner_bound, distance_bound) + _TOLERANCE * squared_norm_sums

    def _scan(
        self,
        query_indices: np.ndarray,
        leaves: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        top_k: TopKMatches,
    ) -> None:
        candidates = []
        for leaf in np.unique(leaves):
            leaf_queries = query_indices[leaves == leaf]
            rows = self._members[leaf]
            scores = self._products(queries[leaf_queries], leaf)
            query_pos, vector_pos = np.nonzero(
                scores >= top_k.floors[leaf_queries, None]
            )
            candidates.append(
                (
                    leaf_queries[query_pos],
                    self._ids[rows[vector_pos]],
                    scores[query_pos, vector_pos],
                )
            )
        candidate_queries, ids, scores = map(np.concatenate, zip(*candidates))
        non_self_matches = np.flatnonzero(ids != query_ids[candidate_queries])
        non_self_matches = non_self_matches[
            np.argsort(candidate_queries[non_self_matches], kind="stable")
        ]
        top_k.offer(
            candidate_queries[non_self_matches],
            ids[non_self_matches],
            scores[non_self_matches],
        )

    def _products(self, queries: np.ndarray, leaf: int) -> np.ndarray:
        """Compute exact inner products, using float64 when safe: it is much faster, and exact below ``2**53``."""
        points = queries.astype(np.float64)
        rows = self._members[leaf]
        if np.vdot(points, points) * self._longest[leaf] < 2.0**104:
            return (points @ self._points[rows].T).astype(np.int64)
        return queries @ self._vectors[rows].T
