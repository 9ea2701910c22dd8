"""Test small examples against hand-computed results."""

import math

import pytest
from pyspark.sql import functions as F

from marquee import tables
from marquee.functions.text import genre_terms
from marquee.operators import catalog, vectors
from marquee.queries.content import genre_term_buckets, hashed_genre_neighbors
from marquee.sources.store import Store
from tests.support import assert_rows_equal, create_df, write_tables

TITLES_AND_GENRES = [
    ("Star Fleet", "Action|Sci-Fi"),
    ("Star Fleet Returns", "Sci-Fi|ACTION"),
    ("Dark Star", "Action|Adventure|Sci-Fi"),
    ("Office Party", "Comedy"),
    ("Summer Party", "Comedy|Romance"),
    ("Dark Alley", "Crime|Film-Noir"),
]
MOVIES = [
    (mid, name, *[""] * 5, genres, "", "")
    for mid, (name, genres) in enumerate(TITLES_AND_GENRES, 1)
]

# Hash bucket of each default genre, in the same order as the default genre list.
GENRE_BUCKETS = [
    40,
    19,
    43,
    11,
    49,
    9,
    17,
    27,
    42,
    13,
    26,
    10,
    18,
    4,
    28,
    46,
    36,
    12,
    48,
]


@pytest.fixture
def store(spark, tmp_path):
    return Store.scratch(
        spark, write_tables(tmp_path, {tables.MOVIES: MOVIES, tables.MOVIE_TAGS: []})
    )


def round_scores(df):
    return df.withColumn("score", F.round("score", 6))


def test_cosine_similarity_threshold_is_exclusive(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [3.0, 4.0]),
        (3, [0.0, 0.0]),
        (4, [1e200, 0.0]),
        (5, [math.nan, 1.0]),
    ]
    similar_pairs = vectors.find_similar_pairs(
        vectors.filter_valid_vectors(
            create_df(spark, tables.MOVIE_FACTORS, rows), size=2
        )
    )
    assert_rows_equal(similar_pairs, [(1, 4, 1.0), (4, 1, 1.0)])


def test_latest_releases_sort_by_parsed_date_or_raw_text(spark):
    movies = create_df(
        spark,
        "mid bigint, issue string",
        [(1, "September 3, 1990"), (2, "May 4, 2016"), (3, None)],
    )
    assert_rows_equal(
        catalog.get_latest_releases(movies, 3).select("rank", "mid"),
        [(1, 2), (2, 1), (3, 3)],
    )
    assert_rows_equal(
        catalog.get_latest_releases(movies, 3, by_text=True).select("rank", "mid"),
        [(1, 1), (2, 2), (3, 3)],
    )
