"""Test reports on small datasets against hand-computed results covering ties, limits and nulls."""

import math

from marquee import tables
from marquee.queries import content, statistics
from tests.support import assert_rows_equal, write_tables


def make_movie(mid, name=None, genres=None, actors=None, directors=None):
    return mid, name, *[None] * 5, genres, actors, directors


def test_hot_movies_include_earlier_months_and_preserve_rank_gaps(spark, tmp_path):
    february = 31 * 86400
    ratings = [
        (1, 2, None, february),
        (1, 1, 4.0, february),
        (1, 3, 1.0, february),
        (2, 3, math.nan, february),
    ]
    ratings += [
        (1, 1, 1.0, 0),
        (1, 1, 1.0, 0),
        *((1, mid, 5.0, february - 1) for mid in range(10, 200)),
    ]
    movies = [make_movie(mid, f"m{mid}") for mid in (1, 2, 105, 106)]
    data_dir = write_tables(tmp_path, {tables.MOVIES: movies, tables.RATINGS: ratings})
    expected = [
        (2, 1, 197002, 1, "m1", 2.0),
        (3, 2, 197002, 1, "m2", 0.0),
        (100, 105, 197001, 1, "m105", 5.0),
    ]
    assert_rows_equal(statistics.hot_movies(spark, data_dir), expected)


def test_histograms_round_half_up_and_skip_out_of_range_scores(spark, tmp_path):
    scores = [0.24, 0.25, 3.74, 3.75, 3.75, 5.24, 5.25, None, math.nan, math.inf]
    accounts = [
        ("a", 1, True, 0, None),
        ("b", 1, True, 0, None),
        ("c", 2, True, 0, None),
    ]
    ratings = [(1, 1, score, 0) for score in scores] + [(3, 1, 4.0, 0)]
    data_dir = write_tables(
        tmp_path, {tables.ACCOUNTS: accounts, tables.RATINGS: ratings}
    )
    counts = {(1, 0.5): 1, (1, 3.5): 1, (1, 4.0): 2, (1, 5.0): 1}
    expected = [
        (uid, step / 2, counts.get((uid, step / 2), 0))
        for uid in (1, 2)
        for step in range(1, 11)
    ]
    assert_rows_equal(statistics.rating_histograms(spark, data_dir), expected)


def test_credit_neighbors_distinguish_feature_types_and_keep_top_20(spark, tmp_path):
    movies = [make_movie(mid, actors=("Ada", " ADA |")[mid % 2]) for mid in range(22)]
    movies += [make_movie(30, directors="Ada"), make_movie(31)]
    data_dir = write_tables(
        tmp_path,
        {
            tables.MOVIES: movies,
            tables.MOVIE_TAGS: [(1, 31, "ada", 0), (1, 30, None, 0)],
        },
    )
    neighbors = {
        src_mid: [mid for mid in range(22) if mid != src_mid][:20]
        for src_mid in range(22)
    }
    expected = [
        (src_mid, rank, mid, 1.0)
        for src_mid in neighbors
        for rank, mid in enumerate(neighbors[src_mid], 1)
    ]
    assert_rows_equal(content.credit_and_tag_neighbors(spark, data_dir), expected)
