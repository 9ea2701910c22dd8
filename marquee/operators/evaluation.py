"""Holdout splits and evaluation metrics for rating predictions and recommendation lists."""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import accumulate, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import epoch_seconds_to_date
from marquee.functions.numbers import root_mean_square
from marquee.operators import als
from marquee.operators.blocks import map_blocks_in_waves, iter_row_slices, to_matrix
from marquee.operators.ranking import top_n
from marquee.operators.ratings import PAIR, get_latest_ratings, get_latest_events
from marquee.operators.ridge import Hyperparameters, spans
from marquee.operators.vectors import USER_LIST_LENGTH, derive_from_vectors, dot
from marquee.session import CheckpointManager, checkpoint, parallelism, materialize

TEST_SHARE = 0.2
TUNING_GRID = tuple(
    Hyperparameters(factors, reg)
    for factors in (50, 100, 200, 300)
    for reg in (0.01, 0.1, 1.0)
)

# A score above this means that the user liked the movie.
LIKE_THRESHOLD = 3.0


def is_test_pair(seed: int = 0, test_fraction: float = TEST_SHARE) -> Column:
    """Return whether a row's user-movie pair is in the test set.

    The split depends only on the pair and the seed, so no pair leaks between the training and test sets.
    """
    return (
        F.pmod(F.xxhash64(F.lit("holdout"), F.lit(seed), *PAIR), F.lit(2**32))
        < test_fraction * 2**32
    )


def mark_latest_as_holdout(ratings: DataFrame) -> DataFrame:
    """Deduplicate by pair and set ``is_held_out`` on the latest rating of each user who rated multiple movies."""
    latest_ratings = get_latest_ratings(ratings)
    holdout_pairs = latest_ratings.groupBy("uid").agg(
        F.expr("if(count(*) > 1, max(struct(ts, mid)).mid, NULL) AS mid")
    )
    flagged = latest_ratings.join(
        holdout_pairs.withColumn("is_held_out", F.lit(True)), PAIR, "left"
    )
    return flagged.fillna({"is_held_out": False})


def error_metrics() -> list[Column]:
    """Return the ``n_scored`` and ``rmse`` aggregates for rows with a ``score`` and a nullable ``prediction``."""
    error = F.col("prediction") - F.col("score")
    return [
        F.count("prediction").alias("n_scored"),
        root_mean_square(error).alias("rmse"),
    ]


def aggregate_daily_errors(predictions: DataFrame) -> DataFrame:
    """Return ``(day, n_events, n_scored, squared_error)`` per UTC day of ``ts``. Metrics are additive across batches."""
    return predictions.groupBy(epoch_seconds_to_date(F.col("ts")).alias("day")).agg(
        F.count("*").alias("n_events"),
        F.count("prediction").alias("n_scored"),
        F.expr("sum(pow(prediction - score, 2)) AS squared_error"),
    )


def backtest(events: DataFrame, model: als.Model) -> DataFrame:
    """Add ``status`` ('new_user', 'new_movie' or 'scored') and the model's ``prediction`` to ``events``."""
    status = (
        F.when(F.isnull("user_vector"), "new_user")
        .when(F.isnull("movie_vector"), "new_movie")
        .otherwise("scored")
    )
    prediction = dot("user_vector", "movie_vector")
    return derive_from_vectors(
        events, *model, status.alias("status"), prediction.alias("prediction")
    )


def compare_settings(
    training: DataFrame,
    test: DataFrame,
    grid: Sequence[Hyperparameters] = TUNING_GRID,
    iterations: int = als.ITERATIONS,
    seed: int = 0,
) -> DataFrame:
    """Run a grid search and return one row per hyperparameter combination with its holdout ``rmse``.

    ``baseline_rmse`` is the error of always predicting the training mean. ``is_best`` marks the lowest ``rmse``.
    """
    n_train, mean = training.agg(F.count("*"), F.avg("score")).first()
    model_checkpoints = CheckpointManager()
    results = []
    for batch in als.train_each(training, grid, iterations, seed, model_checkpoints):
        results.append(checkpoint(_compute_test_errors(test, *batch, mean)))
        model_checkpoints.discard()
    ranked = top_n(
        reduce(DataFrame.union, results),
        [F.asc_nulls_last("rmse"), "factors", "reg"],
        len(grid),
    )
    return ranked.withColumns(
        {"n_train": F.lit(n_train), "is_best": F.col("rank") == 1}
    ).drop("rank")


def _compute_test_errors(
    test: DataFrame,
    grid: Sequence[Hyperparameters],
    model: als.Model,
    mean: float | None,
) -> DataFrame:
    def build_result_struct(index: int, params: Hyperparameters) -> Column:
        rmse = F.get("rmses", index).alias("rmse")
        return F.struct(
            F.lit(params.factors).alias("factors"),
            F.lit(float(params.reg)).alias("reg"),
            rmse,
        )

    errors = compute_model_errors(
        test, *model, spans(grid), mean or 0.0
    ).withColumnRenamed("n_ratings", "n_test")
    return errors.select(
        "*", F.inline(F.array(*starmap(build_result_struct, enumerate(grid))))
    ).drop("rmses")


def compute_model_errors(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    models: Sequence[slice] = (slice(None),),
    mean: float = 0.0,
) -> DataFrame:
    """Compute the RMSE of each model and of a baseline that always predicts ``mean``.

    Returns one row with ``n_ratings``, ``n_scored`` (ratings that have both vectors), ``rmses`` and ``baseline_rmse``.

    ``models`` gives each model's slice of the vectors. Ratings are aggregated to one row per user and movie, then
    partitioned into bounded blocks, which may split a user. Each block receives the vectors it needs once and
    returns only partial sums.
    """
    aggregates = [
        F.count("*").alias("n"),
        F.avg("score").alias("score"),
        F.var_pop("score").alias("variance"),
    ]
    cells, spark = ratings.groupBy(PAIR).agg(*aggregates), ratings.sparkSession
    n_dims = movies.agg(F.max(F.size("features"))).first()[0] or 1
    n_values = 2 * ratings.count() * n_dims
    vector_checkpoints = CheckpointManager()
    n_blocks = max(math.ceil(n_values / als.TASK_VALUES), parallelism(spark))
    cells = materialize(
        cells.repartitionByRange(n_blocks, *PAIR).withColumn(
            "block", F.spark_partition_id()
        )
    )

    def replicate_to_blocks(vectors: DataFrame, id_column: str) -> DataFrame:
        routing_table = cells.groupBy(id_column).agg(
            F.collect_set("block").alias("blocks")
        )
        fields = [
            f"'{id_column}' AS side",
            f"{id_column} AS owner",
            "features",
            "explode(blocks) AS block",
        ]
        return vector_checkpoints.add(
            vectors.join(routing_table, id_column)
        ).selectExpr(*fields)

    block_vectors = replicate_to_blocks(users, "uid").union(
        replicate_to_blocks(movies, "mid")
    )
    kernel = partial(_sum_squared_errors, models=models, mean=mean)
    schema = "n_scored bigint, squares array<double>"
    partial_sums = map_blocks_in_waves(
        cells, block_vectors, n_blocks, kernel, schema, n_values, CheckpointManager()
    )
    vector_checkpoints.discard()
    baseline, *rmses = (
        F.sqrt(F.sum(F.get("squares", index)) / F.sum("n_scored"))
        for index in range(len(models) + 1)
    )
    n_scored = F.zeroifnull(F.sum("n_scored"))
    errors = partial_sums.agg(
        n_scored.alias("n_scored"),
        baseline.alias("baseline_rmse"),
        F.array(*rmses).alias("rmses"),
    )
    return errors.withColumn("n_ratings", cells.agg(F.zeroifnull(F.sum("n"))).scalar())


def _sum_squared_errors(
    cells: pa.Table, vectors: pa.Table, models: Sequence[slice], mean: float
) -> Iterator[pa.RecordBatch]:
    for id_column in PAIR:
        vector_ids = pc.if_else(
            pc.equal(vectors["side"], id_column), vectors["owner"], None
        ).combine_chunks()
        cells = cells.append_column(
            f"{id_column}_row",
            pc.index_in(cells[id_column], vector_ids, skip_nulls=True),
        )
    if not (cells := cells.drop_null()).num_rows:
        return
    columns = ("uid_row", "mid_row", "n", "score", "variance")
    user_rows, movie_rows, counts, scores, variances = (
        cells[name].to_numpy() for name in columns
    )
    matrix = to_matrix(vectors["features"])
    predictions = np.full((len(models) + 1, len(counts)), mean)
    for row_slice in iter_row_slices(len(counts), matrix.shape[1], 2**18):
        users = matrix[user_rows[row_slice]]
        movies = matrix[movie_rows[row_slice]]
        for model_index, factor_slice in enumerate(models, 1):
            predictions[model_index, row_slice] = np.einsum(
                "ij,ij->i",
                users[:, factor_slice],
                movies[:, factor_slice],
                dtype=np.float64,
            )
    yield pa.record_batch(
        {
            "n_scored": [counts.sum()],
            "squares": [((predictions - scores) ** 2 + variances) @ counts],
        }
    )


def get_liked_pairs(events: DataFrame) -> DataFrame:
    """Return the ``(uid, mid)`` pairs whose latest event has a score above ``LIKE_THRESHOLD``."""
    return (
        get_latest_events(events).filter(F.col("score") > LIKE_THRESHOLD).select(PAIR)
    )


def compute_ranking_metrics(
    recommendations: DataFrame, liked_pairs: DataFrame, k: int = USER_LIST_LENGTH
) -> DataFrame:
    """Compute recall and NDCG of ``recommendations (uid, rank, mid)`` for each user with at least one liked movie."""
    joined = liked_pairs.withColumn("is_liked", F.lit(True)).join(
        recommendations, PAIR, "full"
    )
    user_stats = joined.groupBy("uid").agg(
        F.count("is_liked").alias("n_liked"),
        F.count("rank").alias("n_listed"),
        F.expr("count(rank) FILTER (WHERE is_liked) AS n_hits"),
        F.expr("coalesce(sum(1 / log2(rank + 1)) FILTER (WHERE is_liked), 0) AS gain"),
    )
    ideal_dcg_by_length = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    ideal_dcg = F.element_at(
        ideal_dcg_by_length, F.least("n_liked", F.lit(k)).cast("int")
    )
    metrics = {
        "recall": F.col("n_hits") / F.col("n_liked"),
        "ndcg": F.least(F.col("gain") / ideal_dcg, F.lit(1.0)),
    }
    return user_stats.filter("n_liked > 0").withColumns(metrics).drop("gain")


def compute_exposure(
    recommendations: DataFrame, movies: DataFrame, rating_counts: DataFrame
) -> DataFrame:
    """Return each catalog movie's recommendation counts and mean rank, along with its ``n_ratings``."""
    exposure = recommendations.groupBy("mid").agg(
        F.count("*").alias("n_lists"),
        F.expr("count_if(rank = 1) AS n_first"),
        F.avg("rank").alias("mean_rank"),
    )
    joined = (
        movies.select("mid")
        .join(exposure, "mid", "left")
        .join(rating_counts, "mid", "left")
    )
    return joined.fillna(0, ["n_lists", "n_first", "n_ratings"])
