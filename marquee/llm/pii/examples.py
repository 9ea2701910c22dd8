"""Weakly supervised training examples for an unlabelled corpus.

Corpus passages provide realistic context and are labelled by the rules where possible. Synthetic entities cover
formats that the rules miss, and synthetic hard negatives train the model to avoid false positives.
"""

import re
import string
from random import Random

from pyspark.sql import DataFrame

from marquee.llm.fitting import sample_passages
from marquee.llm.pii.model import Example
from marquee.llm.pii.rules import luhn_checksum, find_rule_matches
from marquee.llm.pii.spans import CUE_WORDS, TITLES

# Templates per entity kind. '#' is a digit, 'N' a digit from 2 to 9, 'L' a valid Luhn check digit, 'F' an invalid one,
# 'W' a word, 'D' a top-level domain, 'O' an octet (0-255), 'H' four hex digits, 'K' a long random key,
# 'C' a capitalized word, 'T' a title and 'S' a street suffix.
_FORMATS = {
    "email": (
        "W@W.D",
        "W.W@W.W.D",
        "W.##@W#.W.D",
        "W_W##@W-W.D",
        "W [at] W [dot] D",
        "W.W [at] W.D",
        "W(at)W(dot)D",
        "W (at) W (dot) D",
        "W[at]W.D",
        "W @ W.D",
    ),
    "ip": ("O.O.O.O", "O.O.O.O", "O[.]O[.]O[.]O", "H:H:H:H:H:H:H:H", "H:H::H:H"),
    "card": (
        "N##############L",
        "N### #### #### ###L",
        "N###-####-####-###L",
        "N###.####.####.###L",
        "N### ###### ####L",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+## ### #######",
        "+###########",
        "(N##) ###-####",
        "N##-###-####",
        "N##.###.####",
        "0# ## ## ## ##",
    ),
    "national_id": ("###-##-####",),
    "secret": ("K",),
    "person": ("T C", "T. C", "T C C", "T. C C", "T. C C-C"),
    "street_address": ("N C S", "N# C S", "N## C S", "#### C S", "N# C C S"),
}
_HARD_NEGATIVE_FORMATS = (
    "#",
    "##",
    "####",
    "#.#",
    "#.#.#",
    "#.##.N###.#",
    "##%",
    "$#,###.##",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##:##",
    "####-####",
    "## ### #",
    "(####)",
    "##########",
    "###-#-###-#####-F",
    "N##############F",
    "N##############F",
    "N### #### #### ###F",
    "N# C",
    "N## C C",
    "#### C C",
    "W#",
    "W-##",
    "@W",
    "K",
)
_HARD_NEGATIVE_FRACTION = 0.4

# Table cell templates and separators. Consecutive cells can be mistaken for a single phone or card number.
_CELL_FORMATS = (
    "#",
    "N#",
    "1#",
    "O",
    "N##",
    "N###",
    "N####",
    "#.#",
    "#.##",
    "N#.#",
    "N#.##",
    "O.###",
    "-#.##",
    "N#%",
)
_CELL_SEPARATORS = (" ", " ", " ", ",", ", ", ";", " | ")
_TABLE_ROW_FRACTION = 0.1

_CUE_DELIMITERS = (
    (" ", ""),
    (": ", ""),
    ("=", ""),
    (' = "', '"'),
    ('": "', '"'),
    (" = '", "'"),
)
_VALUE_SUFFIXES = ("", "", "", "", ".", ",", ";", "!", "!!", ")", "\n", "***", " |")
_CONTEXT_WORDS = 2
_TRIGGER_PATTERN = rf"[0-9@]|\b(?:{TITLES})\b"


def weak_examples(
    docs: DataFrame,
    sample_documents: int = 1_000,
    passage_chars: int = 500,
    n_generated: int = 5_000,
    seed: int = 0,
) -> list[Example]:
    """Build examples from one passage per document, sampling at most ``sample_documents`` rows of ``(doc_id, text)``.

    Rule matches are extracted with their context, and ``n_generated`` synthetic examples use passage words as
    context. Null and empty texts are skipped. Empty input produces only the synthetic examples.
    """
    passages = sample_passages(
        docs.select("doc_id", "text"), sample_documents, passage_chars
    )["text"].to_pylist()
    rng = Random(seed)
    words = [
        word
        for passage in passages
        for word in passage.split()
        if not re.search(_TRIGGER_PATTERN, word)
    ]
    generator = _ExampleGenerator(rng, words or ["text"])
    examples = [
        example
        for passage in passages
        for example in _label_with_rules(passage.encode())
    ]
    examples += (generator.example() for _ in range(n_generated))
    rng.shuffle(examples)
    return examples


def _label_with_rules(passage: bytes) -> list[Example]:
    """Return an example for each untruncated rule match, with its context trimmed to exclude other entities."""
    examples = []
    trigger = re.compile(_TRIGGER_PATTERN.encode())
    for start, end, kind in find_rule_matches(passage):
        before = trigger.split(passage[:start])[-1][-30:]
        after = trigger.split(passage[end:])[0][:30]
        if b" " in before and b" " in after:
            text = before + passage[start:end] + after
            examples.append(
                Example(text, [(len(before), len(text) - len(after), kind)])
            )
    return examples


class _ExampleGenerator:
    def __init__(self, rng: Random, words: list[str]):
        self._random, self._words = rng, words
        self._plain_words = [word for word in words if word.isalpha()] or ["name"]
        self._names = [
            word.capitalize() for word in self._plain_words if word[0].isascii()
        ] or ["Name"]

    def example(self) -> Example:
        """Generate one value, or occasionally two consecutive values or a table row, surrounded by corpus words."""
        if self._random.random() < _TABLE_ROW_FRACTION:
            return Example(
                f"{self._context()}{self._table_row()} {self._context()}".rstrip(
                    " "
                ).encode(),
                [],
            )
        text, entities = self._context(), []
        for _ in range(1 if self._random.random() < 0.85 else 2):
            kind, prefix, value, suffix = self._value()
            start = len(f"{text}{prefix}".encode())
            entities += [(start, start + len(value.encode()), kind)] if kind else []
            text += f"{prefix}{value}{suffix}{self._random.choice(_VALUE_SUFFIXES)} "
        return Example((text + self._context()).rstrip(" ").encode(), entities)

    def _value(self) -> tuple[str | None, str, str, str]:
        """Generate ``(kind, prefix, value, suffix)``. ``kind`` is None for hard negatives. Secrets need a cue word."""
        rng = self._random
        kind = (
            None
            if rng.random() < _HARD_NEGATIVE_FRACTION
            else rng.choice([*_FORMATS, "email", "phone"])
        )
        value = self._filled(
            rng.choice(_FORMATS[kind] if kind else _HARD_NEGATIVE_FORMATS)
        )
        cues = CUE_WORDS.get(kind or "harmless")
        if cues and (kind == "secret" or rng.random() < 0.3):
            opening, closing = rng.choice(_CUE_DELIMITERS)
            return kind, rng.choice(cues) + opening, value, closing
        return kind, "", value, ""

    def _table_row(self) -> str:
        rng = self._random
        cell_formats = rng.choices(
            rng.sample(_CELL_FORMATS, rng.randint(1, 3)), k=rng.randint(3, 9)
        )
        return rng.choice(_CELL_SEPARATORS).join(map(self._filled, cell_formats))

    def _filled(self, template: str) -> str:
        value = ""
        for symbol in template:
            value += self._expand(symbol, value)
        return value

    def _expand(self, symbol: str, prefix: str) -> str:
        rng = self._random
        match symbol:
            case "#" | "N":
                return str(rng.randint(0 if symbol == "#" else 2, 9))
            case "L" | "F":
                error = 0 if symbol == "L" else rng.randint(1, 9)
                return str(
                    (error - luhn_checksum(re.sub("[^0-9]", "", f"{prefix}0").encode()))
                    % 10
                )
            case "W":
                return rng.choice(self._plain_words)
            case "C":
                return rng.choice(self._names)
            case "T" | "S":
                return rng.choice(
                    CUE_WORDS["title" if symbol == "T" else "street"]
                ).capitalize()
            case "D":
                return rng.choice([*CUE_WORDS["domain"], "de", "fr"])
            case "O":
                return str(rng.randrange(rng.choice((10, 256, 256))))
            case "H":
                return f"{rng.randrange(2**16):04x}"
            case "K":
                alphabet = rng.choice(
                    (string.hexdigits[:16], string.ascii_letters + string.digits)
                )
                return "".join(rng.choices(alphabet, k=rng.randint(20, 48)))
        return symbol

    def _context(self) -> str:
        start = self._random.randrange(len(self._words))
        return "".join(
            f"{word} "
            for word in self._words[
                start : start + self._random.randint(0, _CONTEXT_WORDS)
            ]
        )
