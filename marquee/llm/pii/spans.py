"""Tokenisation, candidate span generation and span-level feature extraction for PII detection."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marquee.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, concat_ranges, mix64
from marquee.llm.pii.rules import LUHN_DOUBLES
from marquee.llm.texts import TextBuffer, byte_class

MAX_ENTITY_TOKENS = 16
N_FEATURES = 2**18

# Words that appear in or just before an entity, grouped by meaning.
CUE_WORDS = {
    "at": ("at",),
    "dot": ("dot",),
    "domain": ("com", "org", "net", "edu", "gov", "info", "io", "example"),
    "phone": ("tel", "phone", "call", "fax", "mobile", "telefon"),
    "secret": ("token", "key", "secret", "password", "passwd", "bearer", "apikey"),
    "national_id": ("ssn", "social", "taxpayer"),
    "title": ("mr", "mrs", "ms", "mx", "dr", "prof"),
    "street": ("street", "avenue", "road", "lane", "boulevard"),
    "harmless": (
        "version",
        "order",
        "isbn",
        "commit",
        "invoice",
        "checksum",
        "page",
        "serial",
    ),
}

# Every entity contains a trigger: a digit, an at sign, the word 'at' in brackets, or a title before a capital letter.
TITLES = "|".join(map(str.capitalize, CUE_WORDS["title"]))
_TRIGGER_BYTES = byte_class(rb"[0-9@]")
_TRIGGER_PATTERNS = (
    re.compile(rb"\[at\]"),
    re.compile(rb"\(at\)"),
    re.compile(rf"(?:{TITLES})\.? [A-Z]".encode()),
)

_ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
_SYMBOLS = byte_class(rb"[!-/:-@\[-`{-~\n]")
_DIGITS = byte_class(rb"[0-9]")
_CAPITALS = byte_class(rb"[A-Z]")

# Base shape ids for numeric, mixed alphanumeric and word tokens. A symbol's shape id is its byte value.
_NUMBER, _MIXED, _WORD = 128, 160, 176
_MIXED_LENGTHS = (5, 12, 20)
_CUE_WINDOW = 4


def find_triggers(texts: TextBuffer) -> np.ndarray:
    """Return the byte offsets of all triggers, unsorted. A line without a trigger contains no entity."""
    pattern_offsets = [
        match.start()
        for pattern in _TRIGGER_PATTERNS
        for match in pattern.finditer(texts.raw)
    ]
    return np.append(
        np.flatnonzero(texts.flags(_TRIGGER_BYTES)), np.array(pattern_offsets, np.int64)
    )


@dataclass(frozen=True)
class Candidates:
    """Candidate entity spans.

    For each span, ``rows`` indexes its last token among the requested tokens, ``reaches`` is its lookback (length
    minus one), and ``features`` holds a row of feature ids.
    """

    rows: np.ndarray
    reaches: np.ndarray
    features: np.ndarray


class Tokens:
    """A batch of texts tokenised into alphanumeric runs, single symbols and newlines.

    An entity contains a trigger, no newline, and consecutive words only if both start with A-Z. The tokens therefore
    split into short sequences (``stretches``) that are labelled independently. Other tokens take the outside label.
    """

    def __init__(self, texts: TextBuffer):
        runs = texts.words(_ALPHANUMERIC)
        symbols = np.flatnonzero(texts.flags(_SYMBOLS))
        self.starts = np.sort(np.append(runs.starts, symbols))
        self.ends = np.sort(np.append(runs.ends, symbols + 1))
        lengths = self.ends - self.starts
        boundaries = np.append(self.starts, len(texts.raw))
        digit_positions = np.flatnonzero(texts.flags(_DIGITS))
        self._digits_before = np.searchsorted(digit_positions, boundaries)
        self._marks_before = np.searchsorted(np.sort(find_triggers(texts)), boundaries)
        self._luhn_sums = _luhn_sums(texts.data[digit_positions] - ord("0"))

        n_digits = np.diff(self._digits_before)
        cues = _lookup_cue_groups(texts.cut(self.starts, self.ends))
        self._shapes = np.select(
            [texts.flags(_SYMBOLS)[self.starts], n_digits == lengths, n_digits > 0],
            [
                texts.data[self.starts],
                _NUMBER + np.minimum(lengths, 20),
                _MIXED + np.digitize(lengths, _MIXED_LENGTHS),
            ],
            _WORD + cues,
        )
        self._is_spaced = self.starts != np.roll(self.ends, 1)
        self._is_capital = texts.flags(_CAPITALS)[self.starts] & (self._shapes >= _WORD)
        self._capitals_before = lengths_to_offsets(self._is_capital)
        prefixes = texts.octets()[self.starts].byteswap() >> 40
        exceeds_255 = (n_digits == lengths) & (
            (lengths > 3) | (lengths == 3) & (prefixes > int.from_bytes(b"255"))
        )
        self._large_before = lengths_to_offsets(exceeds_255)
        self._has_leading_zero = (texts.data[self.starts] == ord("0")) & (lengths > 1)

        indices = np.arange(len(cues))
        latest_cue = np.maximum.accumulate(
            np.where((cues > 0) | (self._shapes == ord("\n")), indices, -1)
        )
        self._cue_before = np.roll(
            np.where(indices - latest_cue < _CUE_WINDOW, cues[latest_cue], 0), 1
        )

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first token index and the length of each sequence that contains a trigger."""
        is_word = self._shapes >= _WORD
        is_newline = self._shapes == ord("\n")
        is_boundary = np.ones(len(self._shapes) + 1, bool)
        both_capitalised = self._is_capital[1:] & self._is_capital[:-1]
        is_boundary[1:-1] = (
            is_word[1:] & is_word[:-1] & ~both_capitalised
            | is_newline[1:]
            | is_newline[:-1]
        )
        boundaries = np.flatnonzero(is_boundary)
        has_trigger = np.diff(self._marks_before[boundaries]) > 0
        return boundaries[:-1][has_trigger], np.diff(boundaries)[has_trigger]

    def candidates(self, last_tokens: np.ndarray, positions: np.ndarray) -> Candidates:
        """Generate the candidate spans ending at ``last_tokens``, given their ``positions`` within their sequences."""
        n_spans = np.where(
            self._shapes[last_tokens] >= _NUMBER,
            np.minimum(positions + 1, MAX_ENTITY_TOKENS),
            0,
        )
        rows = np.repeat(np.arange(len(last_tokens)), n_spans)
        lookbacks = concat_ranges(0, n_spans)
        last = last_tokens[rows]
        first_shape = self._shapes[last - lookbacks]
        is_valid_start = (
            (first_shape >= _NUMBER)
            | (first_shape == ord("+"))
            | (first_shape == ord("("))
        )
        valid = np.flatnonzero(
            is_valid_start
            & (self._marks_before[last + 1] > self._marks_before[last - lookbacks])
        )
        return Candidates(
            rows[valid],
            lookbacks[valid],
            self._features(last[valid] - lookbacks[valid], last[valid]),
        )

    def _features(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        shape_hash, symbol_mask, n_spaces, n_words, n_spaced_words = self._insides(
            last, last - first
        )
        digit_start = self._digits_before[first]
        digit_end = self._digits_before[last + 1]
        n_digits = np.minimum(digit_end - digit_start, 24)
        parity = digit_end % 2
        passes_luhn = (
            self._luhn_sums[parity, digit_end] - self._luhn_sums[parity, digit_start]
        ) % 10 == 0
        has_card_length = (n_digits >= 12) & (n_digits <= 19)
        has_large_number = self._large_before[last + 1] > self._large_before[first]

        first_shape = self._shapes[first]
        last_shape = self._shapes[last]
        cue = self._cue_before[first]
        prev_shape = 2 * self._shapes[first - 1] + self._is_spaced[first]
        next_shape = self._looks(last + 1)
        prev_shape = np.where(self._shapes[first - 1] == ord("\n"), 0, prev_shape)
        prev2_shape = np.where(
            prev_shape == 0, 0, self._shapes.take(first - 2, mode="wrap")
        )
        next2_shape = np.where(next_shape // 2 == ord("\n"), 0, self._looks(last + 2))
        n_capitals = self._capitals_before[last + 1] - self._capitals_before[first + 1]
        next_is_capitalised = self._is_capital.take(last + 1, mode="clip")
        templates = [
            (last - first,),
            (first_shape, shape_hash),
            (first_shape, shape_hash, cue),
            (first_shape, symbol_mask, self._has_leading_zero[first]),
            (symbol_mask, n_spaces, n_words),
            (symbol_mask, n_spaced_words),
            (symbol_mask, last - first, has_large_number),
            (n_digits, n_words > 0),
            (has_card_length, has_card_length & passes_luhn),
            (first_shape, self._looks(first + 1) * (last > first)),
            (last_shape, symbol_mask),
            (last_shape, cue),
            (prev_shape,),
            (prev_shape, prev2_shape),
            (next_shape,),
            (next_shape, next2_shape),
            (first_shape, last_shape, n_capitals > 0, n_capitals == n_words),
            (first_shape, self._is_capital[last], next_is_capitalised),
        ]
        return np.column_stack(
            [
                _hash_features(template_id, values)
                for template_id, values in enumerate(templates)
            ]
        )

    def _insides(self, last: np.ndarray, lookbacks: np.ndarray) -> list[np.ndarray]:
        """Aggregate features over each span's tokens, excluding the first.

        Return the shape hash, the symbol bitmask, and counts of spaces, words and non-cue words preceded by whitespace.
        Spans that end at the same token share cumulative aggregates, computed backwards from that token.
        """
        unique_ends, rows = np.unique(last, return_inverse=True)
        offsets = np.arange(MAX_ENTITY_TOKENS - 1)
        shape_codes = self._looks(unique_ends[:, None] - offsets)
        running_totals = [
            mix64(shape_codes * MAX_ENTITY_TOKENS + offsets).cumsum(axis=1),
            np.bitwise_or.accumulate(
                np.where(shape_codes < 2 * _NUMBER, 1 << (shape_codes // 2 % 63), 0),
                axis=1,
            ),
            *(
                flags.cumsum(axis=1)
                for flags in (
                    shape_codes % 2,
                    shape_codes >= 2 * _WORD,
                    shape_codes == 2 * _WORD + 1,
                )
            ),
        ]
        return [
            np.where(lookbacks > 0, totals[rows, lookbacks - 1], 0)
            for totals in running_totals
        ]

    def _looks(self, token_indices: np.ndarray) -> np.ndarray:
        """Encode each token's shape id together with a low bit that is set if whitespace precedes the token."""
        return 2 * self._shapes.take(token_indices, mode="clip") + self._is_spaced.take(
            token_indices, mode="clip"
        )


def _hash_features(template_id: int, values: tuple[np.ndarray, ...]) -> np.ndarray:
    hashes = np.full(len(values[0]), template_id, np.uint64)
    for value in values:
        hashes = hashes * GOLDEN_RATIO_64 + value.astype(np.uint64)
    return (mix64(hashes) % N_FEATURES).astype(np.int64)


def _lookup_cue_groups(tokens: pa.Array) -> np.ndarray:
    """Return each token's 1-based group id in ``CUE_WORDS``, or 0 if it is not a cue word."""
    groups = {
        word: group_id
        for group_id, words in enumerate(CUE_WORDS.values(), 1)
        for word in words
    }
    indices = pc.index_in(
        pc.ascii_lower(tokens.view(pa.large_string())),
        pa.array(list(groups), pa.large_string()),
    )
    return np.array([*groups.values(), 0])[indices.fill_null(-1).to_numpy()]


def _luhn_sums(digits: np.ndarray) -> np.ndarray:
    """Compute Luhn prefix sums. Row ``p`` applies to digit ranges whose exclusive end index has parity ``p``."""
    doubles = np.array(LUHN_DOUBLES)[digits]
    parities = np.arange(len(digits)) % 2
    return np.stack(
        [
            lengths_to_offsets(np.where(parities == parity, doubles, digits))
            for parity in (0, 1)
        ]
    )
