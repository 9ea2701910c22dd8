"""Test that training cleans up checkpoints and shuffle files it no longer needs."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from marquee.operators import als, blocks, evaluation, vectors
from marquee.operators.ridge import Hyperparameters
from marquee.session import CheckpointManager, get_shared_dir
from tests.support import assert_rows_equal, create_df
from tests.test_training import collect_vectors


@pytest.fixture
def triples(spark):
    return spark.range(600).selectExpr(
        "id div 5 AS uid", "id * 7 % 97 AS mid", "id % 5 + 1d AS score"
    )


def list_checkpoints(spark):
    get_shared_dir(spark)
    return set(Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*"))


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_fit_retains_only_final_factors_on_disk(spark, triples):
    matrix = als.RatingMatrix(triples, 3)
    matrix.fit([Hyperparameters(3)], iterations=1, seed=0)
    initial_checkpoints = list_checkpoints(spark)
    initial_shuffle_files = list_shuffle_files(spark)
    users, movies = matrix.fit([Hyperparameters(3)], iterations=2, seed=0)
    assert (
        len(list_checkpoints(spark) - initial_checkpoints) == 2
        and not list_shuffle_files(spark) - initial_shuffle_files
    )
    assert (users.count(), movies.count()) == (120, 97)


def test_multi_wave_fit_matches_single_wave_fit(triples, monkeypatch):
    monkeypatch.setattr(als, "TASK_VALUES", 250)
    matrix = als.RatingMatrix(triples, 3)
    original_map_blocks = blocks.map_blocks
    wave_sizes = []
    expected = collect_vectors(
        matrix.fit([Hyperparameters(3)], iterations=1, seed=0).movies
    )
    monkeypatch.setattr(blocks, "WAVE_VALUES", 100)
    monkeypatch.setattr(
        blocks,
        "map_blocks",
        lambda *args: wave_sizes.append(args[2]) or original_map_blocks(*args),
    )
    np.testing.assert_equal(
        collect_vectors(matrix.fit([Hyperparameters(3)], iterations=1, seed=0).movies),
        expected,
    )
    assert max(wave_sizes) < matrix.n_blocks and sum(wave_sizes) == 2 * matrix.n_blocks


def test_tuning_deletes_model_checkpoints_after_evaluation(spark, triples, monkeypatch):
    original_fit = als.RatingMatrix.fit
    model_checkpoints = set()
    models = []

    def spy_fit(matrix, *args):
        for id_col in ("uid", "mid"):
            matrix._packed_cells(id_col)
        initial_checkpoints = list_checkpoints(spark)
        models.append(original_fit(matrix, *args))
        model_checkpoints.update(list_checkpoints(spark) - initial_checkpoints)
        return models[-1]

    monkeypatch.setattr(als.RatingMatrix, "fit", spy_fit)
    results = evaluation.compare_settings(
        triples, triples, [Hyperparameters(3)], iterations=1
    )
    assert model_checkpoints and not model_checkpoints & list_checkpoints(spark)
    assert results.first().n_scored == 600


def test_training_cleans_up_rating_checkpoints(spark, triples):
    initial_checkpoints = list_checkpoints(spark)
    users, movies = als.train(triples, Hyperparameters(3), iterations=1)
    assert len(list_checkpoints(spark) - initial_checkpoints) == 2
    assert (users.count(), movies.count()) == (120, 97)


def test_large_backtest_joins_events_to_factors_in_waves(spark, monkeypatch):
    users = spark.range(8).selectExpr("id AS uid", "array(id + 0d, 1d) AS features")
    movies = spark.range(4).selectExpr("id AS mid", "array(10d, id + 0d) AS features")
    pairs = [(uid, mid) for uid in (None, *range(9)) for mid in range(5)] * 2
    original_with_vectors = vectors.with_vectors
    wave_sizes = []
    monkeypatch.setattr(blocks, "WAVE_VALUES", 300)
    monkeypatch.setattr(
        vectors,
        "with_vectors",
        lambda df, *args: wave_sizes.append(df.count())
        or original_with_vectors(df, *args),
    )
    result_df = evaluation.backtest(
        create_df(spark, "uid int, mid bigint", pairs), als.Model(users, movies)
    )

    def get_expected_outcome(uid, mid):
        if uid not in range(8):
            return "new_user", None
        return ("scored", 10.0 * uid + mid) if mid < 4 else ("new_movie", None)

    assert_rows_equal(
        result_df, [(*pair, *get_expected_outcome(*pair)) for pair in pairs]
    )
    assert max(wave_sizes) < sum(wave_sizes) == len(pairs)


def test_wave_size_is_not_rounded_up_beyond_budget(spark, monkeypatch):
    blocks_df = spark.range(10).selectExpr("id AS block")
    wave_sizes = []
    monkeypatch.setattr(
        blocks,
        "map_blocks",
        lambda df, _, n_blocks, *args: wave_sizes.append(n_blocks) or df,
    )
    result_df = blocks.map_blocks_in_waves(
        blocks_df, blocks_df, 10, None, "", blocks.WAVE_VALUES, CheckpointManager()
    )
    assert wave_sizes == [4, 4, 2] and result_df.count() == 10


def test_wave_size_does_not_grow_with_ratings_per_user(spark, monkeypatch):
    class FirstWaveStarted(Exception):
        pass

    def abort_on_first_wave(left, right, n_blocks, *args):
        raise FirstWaveStarted(n_blocks)

    monkeypatch.setattr(als, "MAX_BLOCK_CELLS", 20)
    monkeypatch.setattr(blocks, "WAVE_VALUES", 100)
    monkeypatch.setattr(blocks, "map_blocks", abort_on_first_wave)
    matrix = als.RatingMatrix(
        spark.range(1_600).selectExpr(
            "id div 40 AS uid", "id % 40 AS mid", "3d AS score"
        ),
        3,
    )
    with pytest.raises(FirstWaveStarted) as exc_info:
        matrix.solve(
            "uid",
            matrix.random_movies([Hyperparameters(3)], seed=0),
            [Hyperparameters(3)],
        )
    assert (matrix.n_blocks, *exc_info.value.args) == (80, 4)
