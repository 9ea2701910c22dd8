"""Test that exact top-k recommendations are computed in waves (batches of blocks) and match brute force."""

import re

import numpy as np
import pytest

from marquee.operators import blocks, vectors
from tests.support import assert_rows_equal, create_df
from tests.test_products import get_expected_top_k_entries
from tests.test_training_disk import list_shuffle_files


@pytest.mark.parametrize("has_seen", [False, True])
def test_shuffle_files_are_cleaned_up_between_waves(spark, monkeypatch, has_seen):
    rng = np.random.default_rng(0)
    original_map_blocks = vectors.map_blocks
    initial_shuffle_files = list_shuffle_files(spark)
    calls = []
    user_factors, movie_factors = (rng.integers(-4, 5, (n, 2)) / 2 for n in (100, 20))
    is_seen = (rng.random((100, 20)) < 0.4) & has_seen
    users = create_df(
        spark, "uid bigint, features array<double>", list(enumerate(user_factors))
    )
    movies = create_df(
        spark, "mid bigint, features array<double>", list(enumerate(movie_factors))
    )
    seen_df = create_df(
        spark,
        "uid int, mid bigint",
        list(map(tuple, np.argwhere(is_seen).tolist())) * 2,
    )
    monkeypatch.setattr(blocks, "BLOCK_VALUES", 20)
    monkeypatch.setattr(blocks, "WAVE_VALUES", 100)

    def spy_map_blocks(*args):
        calls.append((args[2], list_shuffle_files(spark) - initial_shuffle_files))
        return original_map_blocks(*args)

    monkeypatch.setattr(vectors, "map_blocks", spy_map_blocks)
    result_df = vectors.recommend_top_movies(
        users, movies, 3, seen=seen_df if has_seen else None
    )
    assert_rows_equal(
        result_df.drop("rank"),
        get_expected_top_k_entries(
            np.where(is_seen, -np.inf, user_factors @ movie_factors.T), 3, 0.0
        ),
    )
    wave_sizes, shuffle_files = zip(*calls)
    assert wave_sizes == (12, 8) and shuffle_files[1] <= shuffle_files[0]


def test_seen_movies_are_deduplicated_without_extra_shuffle(spark, capsys):
    users = spark.range(2).selectExpr("id AS uid", "array(1d) AS features")
    movies = spark.range(1, 5).selectExpr("id AS mid", "array(id + 0d) AS features")
    result_df = vectors.recommend_top_movies(
        users,
        movies,
        1,
        seen=spark.range(40).selectExpr("id % 2 AS uid", "4 - id % 2 AS mid"),
    )
    result_df.explain()
    assert not re.search(
        r"hashpartitioning\((uid#\w+, mid|mid#\w+, uid)#", capsys.readouterr().out
    )
    assert_rows_equal(result_df, [(0, 1, 3, 3.0), (1, 1, 4, 4.0)])
