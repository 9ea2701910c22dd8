"""Test that holding out the latest ratings does not duplicate the rating history on disk."""

from marquee import tables
from marquee.operators import als
from marquee.operators.ridge import Hyperparameters
from tests.test_training_disk import list_checkpoints


def test_final_als_half_step_retains_only_user_and_input_cell_checkpoints(
    spark, monkeypatch
):
    ratings_df = spark.range(600).selectExpr(
        "id div 5 AS uid", "id * 7 % 97 AS mid", "id % 5 + 1d AS score"
    )
    initial_checkpoints = list_checkpoints(spark)
    original_solve = als.RatingMatrix.solve
    checkpoints_per_solve = []

    def spy_solve(*args, **kwargs):
        checkpoints_per_solve.append(list_checkpoints(spark) - initial_checkpoints)
        return original_solve(*args, **kwargs)

    monkeypatch.setattr(als.RatingMatrix, "solve", spy_solve)
    users, movies = als.train(ratings_df, Hyperparameters(3), iterations=1)
    assert len(checkpoints_per_solve[-1]) == 2 and (users.count(), movies.count()) == (
        120,
        97,
    )
