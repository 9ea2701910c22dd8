"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1987).

It accepts every contiguous word sequence in every item. When scanning a text word by word, it tracks the
longest match ending at each position.
"""

from dataclasses import dataclass

import numpy as np

from marquee.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

_ROOT = 0
_NONE = -1


@dataclass(frozen=True)
class WindowMatches:
    """Matched windows as parallel arrays: last word position, size, state and longest match length at that position."""

    lasts: np.ndarray
    sizes: np.ndarray
    states: np.ndarray
    longest: np.ndarray


class SuffixAutomaton:
    """Array-backed suffix automaton, built from the items' concatenated word ids, each below ``n_words``.

    An item's windows are its n-grams of ``window`` words. A shorter item is one window, and an empty item has none.
    """

    def __init__(
        self, words: np.ndarray, item_lengths: np.ndarray, n_words: int, window: int
    ):
        builder = _AutomatonBuilder()
        positions = concat_ranges(0, item_lengths)
        prefix_states = np.array(
            builder.add_items(words.tolist(), positions.tolist()), np.int64
        )
        self._n_words, self._window = n_words, window
        self._shortest_window = int(item_lengths[item_lengths > 0].min(initial=window))
        self._link = np.array(builder.link, np.int32)
        self._length = np.array(builder.length, np.int32)
        self._edge_keys, self._edge_targets = builder.sorted_edges(n_words)
        self._after_root = self._follow(np.full(n_words, _ROOT), np.arange(n_words))

        item_ids = lengths_to_parent_indices(item_lengths)
        is_window_end = positions + 1 >= window
        is_item_end = positions + 1 == item_lengths[item_ids]
        is_short_item = np.zeros(len(self._link), bool)
        is_short_item[prefix_states[is_item_end & ~is_window_end]] = True
        self._short_item = self._nearest_suffix(is_short_item)
        self._last_window = self._nearest_suffix(self._length[self._link] < window)

        state_item_pairs = np.column_stack(
            [self._last_window[prefix_states], item_ids]
        )[is_window_end | is_item_end]
        states, self._items = np.unique(state_item_pairs, axis=0).T
        self._item_offsets = lengths_to_offsets(
            np.bincount(states, minlength=len(self._link))
        )

    def find(self, words: np.ndarray, is_text_start: np.ndarray) -> WindowMatches:
        """Find all windows in a stream of word ids (-1 if unknown). ``is_text_start`` marks each text's first word."""
        positions, states, match_lengths = self._longest_matches(words, is_text_start)
        candidates = [
            np.stack(
                [
                    positions,
                    np.full_like(match_lengths, self._window),
                    self._last_window[states],
                    match_lengths,
                ]
            )
        ]
        while len(states):
            states = self._short_item[states]
            candidates.append(
                np.stack([positions, self._length[states], states, match_lengths])[
                    :, states != _ROOT
                ]
            )
            positions, _, states, match_lengths = candidates[-1]
            states = self._link[states]
        last_positions, sizes, states, longest = np.concatenate(candidates, axis=1)
        is_full_match = sizes <= longest
        return WindowMatches(
            last_positions[is_full_match],
            sizes[is_full_match],
            states[is_full_match],
            longest[is_full_match],
        )

    def items_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of the items containing each state's window, and the item count per state."""
        counts = self._item_offsets[states + 1] - self._item_offsets[states]
        return self._items[concat_ranges(self._item_offsets[states], counts)], counts

    def _longest_matches(
        self, words: np.ndarray, is_text_start: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return stream positions with the state and length of the longest match ending at each.

        A match cannot span a bigram that occurs in no item, so the stream splits into independent segments there.
        All segments long enough to contain a window are traversed in lockstep, one edge or suffix link per iteration.
        """
        bigram_starts = np.flatnonzero(
            (words[:-1] >= 0) & (words[1:] >= 0) & ~is_text_start[1:]
        )
        is_segment_start = np.ones(len(words) + 1, bool)
        is_segment_start[bigram_starts + 1] = (
            self._follow(
                self._after_root[words[bigram_starts]], words[bigram_starts + 1]
            )
            == _NONE
        )
        boundaries = np.flatnonzero(is_segment_start)
        segments = np.flatnonzero(
            (np.diff(boundaries) >= self._shortest_window)
            & (words[boundaries[:-1]] >= 0)
        )
        cursors, ends = boundaries[segments], boundaries[segments + 1]

        positions = concat_ranges(cursors, ends - cursors)
        state_at, match_length_at = np.zeros((2, len(words)), np.int64)
        states, match_lengths = np.zeros((2, len(cursors)), np.int64)
        while len(cursors):
            targets = self._follow(states, words[cursors])
            has_edge = targets != _NONE
            states = np.where(has_edge, targets, self._link[states])
            match_lengths = np.where(has_edge, match_lengths + 1, self._length[states])
            state_at[cursors], match_length_at[cursors] = states, match_lengths
            cursors = cursors + has_edge
            cursors, ends, states, match_lengths = (
                arr[cursors < ends] for arr in (cursors, ends, states, match_lengths)
            )
        return positions, state_at[positions], match_length_at[positions]

    def _follow(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        keys = states.astype(np.int64) * self._n_words + words
        edge_indices = np.minimum(
            np.searchsorted(self._edge_keys, keys), len(self._edge_keys) - 1
        )
        return np.where(
            self._edge_keys[edge_indices] == keys,
            self._edge_targets[edge_indices],
            _NONE,
        )

    def _nearest_suffix(self, is_marked: np.ndarray) -> np.ndarray:
        """Return each state's nearest marked suffix-link ancestor (including itself), or the root if there is none."""
        nearest = np.where(
            is_marked, np.arange(len(is_marked), dtype=np.int32), self._link
        )
        while ((ancestors := nearest[nearest]) != nearest).any():
            nearest = ancestors
        return nearest


class _AutomatonBuilder:
    """Online suffix automaton builder. Each state has outgoing edges, a suffix link and a maximum match length."""

    def __init__(self):
        self.edges: list[dict[int, int]] = [{}]
        self.link, self.length = [_ROOT], [0]

    def add_items(self, words: list[int], positions: list[int]) -> list[int]:
        """Add words, given their positions within their items, and return the state reached after each."""
        prefix_states = []
        for word, position in zip(words, positions):
            prefix_states.append(
                self._extend(prefix_states[-1] if position else _ROOT, word)
            )
        return prefix_states

    def sorted_edges(self, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the edge keys (``state * n_words + word``) in ascending order, and their target states."""
        keys = np.fromiter(
            (
                state * n_words + word
                for state, out_edges in enumerate(self.edges)
                for word in out_edges
            ),
            np.int64,
        )
        targets = np.fromiter(
            (target for out_edges in self.edges for target in out_edges.values()),
            np.int32,
        )
        order = np.argsort(keys)
        return keys[order], targets[order]

    def _extend(self, state: int, word: int) -> int:
        if word in self.edges[state]:
            return self._exact_target(state, word)
        new_state = self._add_state({}, _ROOT, self.length[state] + 1)
        while word not in self.edges[state]:
            self.edges[state][word] = new_state
            state = self.link[state]
        if self.edges[state][word] != new_state:
            self.link[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: int) -> int:
        """Return an edge's target state, cloning it first if it also represents longer sequences than this edge reaches."""
        target = self.edges[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            dict(self.edges[target]), self.link[target], self.length[state] + 1
        )
        self.link[target] = clone
        while self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.link[state]
        return clone

    def _add_state(self, edges: dict[int, int], link: int, length: int) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1
