"""Test that ALS training matches a direct solution of the normal equations and predicts held-out ratings."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee import tables
from marquee.operators import als, evaluation, ratings
from marquee.operators.ridge import Hyperparameters
from marquee.plans import model
from marquee.queries import shared_sql
from marquee.sources.folders import read_table
from tests.support import create_df, collect_sorted_rows, query_sorted_rows

SCORED_RATINGS_SQL = f"SELECT uid, mid, score FROM {shared_sql.SCORED_RATINGS}"


def solve(triples, fixed_factors, reg=0.1):
    """Solve the normal equations for each entity's factor vector, given ``(entity_id, fixed_id, score)`` triples."""
    grouped = defaultdict(list)
    for entity_id, fixed_id, score in triples:
        grouped[entity_id].append([*fixed_factors[fixed_id], score])
    systems = {
        entity_id: np.hsplit(np.array(rows), [-1])
        for entity_id, rows in grouped.items()
    }
    return {
        entity_id: np.linalg.solve(
            a.T @ a + reg * len(a) * np.eye(a.shape[1]), a.T @ y[:, 0]
        )
        for entity_id, (a, y) in systems.items()
    }


def key_by_movie(triples):
    return [(mid, uid, score) for uid, mid, score in triples]


def collect_vectors(df):
    return {row[0]: np.array(row[-1]) for row in collect_sorted_rows(df)}


def compute_rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


def compute_expected_warm_start(folder):
    movies = dict(query_sorted_rows(folder, f"FROM {shared_sql.MOVIE_VECTORS}"))
    triples = [
        row for row in query_sorted_rows(folder, SCORED_RATINGS_SQL) if row[1] in movies
    ]
    metrics = []
    for iteration in range(1, 6):
        users = solve(triples, movies)
        movies = solve(key_by_movie(triples), users)
        errors = np.array(
            [score - users[uid] @ movies[mid] for uid, mid, score in triples]
        )
        penalty = sum(
            users[uid] @ users[uid] + movies[mid] @ movies[mid]
            for uid, mid, _ in triples
        )
        metrics.append(
            (
                iteration,
                len(triples),
                float(errors @ errors + 0.1 * penalty),
                compute_rmse(errors),
            )
        )
    return metrics, movies


def test_skewed_user_ratings_are_balanced_across_blocks(spark):
    triples = spark.range(120_000).selectExpr(
        "if(id % 3 = 0, -1, id div 30) AS uid", "id AS mid", "3d AS score"
    )
    matrix = als.RatingMatrix(triples, factors=2)
    block_sizes = [
        n for _, n in collect_sorted_rows(matrix.cells.groupBy("uid_block").count())
    ]
    assert len(block_sizes) == matrix.n_blocks > 1 and max(
        block_sizes
    ) < 1.25 * np.mean(block_sizes)


def test_train_test_split_is_deterministic_per_seed(spark):
    pairs = spark.range(400).selectExpr("id div 20 AS uid", "id % 20 AS mid")
    held_out = collect_sorted_rows(pairs.filter(evaluation.is_test_pair(1)))
    assert (
        collect_sorted_rows(
            pairs.repartition(7)
            .orderBy(F.desc("mid"))
            .filter(evaluation.is_test_pair(1))
        )
        == held_out
    )
    assert collect_sorted_rows(pairs.filter(evaluation.is_test_pair(2))) != held_out


@pytest.mark.parametrize("absurd", [1e9, 1e18])
def test_extreme_scores_produce_finite_factors(spark, absurd):
    rows = (
        [(uid, 1, absurd, 0) for uid in (1, 2)]
        + [(uid, 2, absurd, 0) for uid in range(3, 900)]
        + [(3, 3, 4.0, 0)]
    )
    trained_model = als.train(
        create_df(spark, tables.RATINGS, rows), Hyperparameters(4), iterations=2
    )
    assert all(
        np.isfinite(vector).all()
        for factors_df in trained_model
        for vector in collect_vectors(factors_df).values()
    )


def test_training_rejects_zero_iterations(spark):
    with pytest.raises(ValueError):
        als.train(create_df(spark, tables.RATINGS, []), iterations=0)


def test_double_precision_doubles_block_count(spark, monkeypatch):
    monkeypatch.setattr(als, "TASK_VALUES", 1_000)
    triples = spark.range(800).selectExpr("id AS uid", "id AS mid", "3d AS score")
    assert [
        als.RatingMatrix(triples, 10, precision).n_blocks
        for precision in ("float", "double")
    ] == [8, 16]
