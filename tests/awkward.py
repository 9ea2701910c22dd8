"""A small test dataset dominated by edge cases. All data is synthetic, including the malformed lines.

Values are sampled from short lists, so duplicates, ties and collisions are frequent. The data is skewed: one user
and one movie each account for about a third of all activity.
"""

import math
import random

from marquee import tables
from marquee.operators.catalog import DEFAULT_GENRES

HOT_MOVIE_ID = 7
CATALOG_IDS = [HOT_MOVIE_ID, 0, -5, 2**62, -(2**63), *range(100, 165)]
UNKNOWN_IDS = [9001, 2**63 - 1]

# 'Aa', 'BB' and 'C#' share a hash, and so do their concatenations.
EXISTING_USERNAMES = [
    "guest",
    "ann",
    "Ann",
    " ann",
    "",
    "🍿",
    "AaAa",
    "BBBB",
    "polygenelubricants",
    *"bcdefghijk",
]
NEW_USERNAMES = ["Aa", "BB", "C#", "AaBB", "zoë", "🎬 fan", "late"]

WORDS = "the the the and and of night Night city star STAR war dark river café straße мир 電影 o'neil 42 ½ x".split()
GENRES = [
    *DEFAULT_GENRES[:5],
    "Drama",
    "Drama",
    "drama ",
    "Sci-Fi",
    "Film-Noir",
    "Postwar",
    "Science Fiction",
]
GENRES += ["Drâma", ""]
TAGS = [
    None,
    "",
    " ",
    "twist",
    "Twist",
    " twist\t",
    "dark city",
    "a|b",
    "a,b",
    "🍿",
    "～",
    "night night",
    '"star"',
]
ISSUE_DATES = [
    None,
    "",
    "May 4, 2011",
    "MAY 04, 2011",
    "February 29, 2024",
    "February 29, 2023",
]
ISSUE_DATES += ["Sept. 3, 1990", "2025-04-12"]
ISSUE_DATES += [
    "May 4, 2031 ",
    "May 4, 2031\n",
    "december 31, 2099",
    "June 0, 2020",
    "March 1, 0000",
    "October 10, 1582",
]
SCORES = [step / 2 for step in range(1, 11)] * 2 + [
    0.0,
    0.25,
    3.75,
    -0.5,
    5.25,
    7.0,
    math.nan,
    math.inf,
    -math.inf,
]

# The Unix epoch, both sides of two month boundaries, and a few later timestamps.
EPOCH_SECONDS = [
    0,
    1580515199,
    1580515200,
    1704067199,
    1704067200,
    *range(1706000000, 1706000012),
]


def name_hash(name: str) -> int:
    encoded = name.encode("utf-16-be")
    total = sum(
        int.from_bytes(encoded[i : i + 2]) * 31 ** ((len(encoded) - i) // 2 - 1)
        for i in range(0, len(encoded), 2)
    )
    return (total + 2**31) % 2**32 - 2**31


USER_IDS = [
    *map(name_hash, EXISTING_USERNAMES),
    2**63 - 1,
    -(2**63),
    2**40,
    name_hash("Aa"),
]
