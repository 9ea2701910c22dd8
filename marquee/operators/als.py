"""Alternating least squares with regularization scaled by rating counts (Zhou et al., 2008).

This is the same model as ``pyspark.ml.recommendation.ALS``, which these jobs cannot use: it only supports 32-bit
ids, cannot warm-start from existing vectors, and sends all of a user's ratings to one task.

Ratings are first aggregated to one matrix cell per user and movie. Each half-step is then one shuffle, which sends
every fixed vector once to each block that needs it. A hot key with too many cells for one block is salted across
several, and only its small partial normal equations are summed.

The replicated vectors are far larger than the ratings. Large shuffles therefore run in waves, each released as soon
as its blocks are solved, and a half-step's vectors are discarded once the next half-step has read them.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.numbers import squared_norm
from marquee.operators import ridge
from marquee.operators.blocks import hash_bucket, map_blocks_in_waves, pack_blocks
from marquee.operators.joins import MAX_BROADCAST_KEYS, join_dimension
from marquee.operators.ridge import Hyperparameters
from marquee.session import CheckpointManager, parallelism

ITERATIONS = 5

# Maximum vector components per task in single precision, or half as many in double precision (256 MB).
TASK_VALUES = 2**26

# Bounds on the number of cells per block. The minimum avoids over-partitioning small inputs.
MIN_BLOCK_CELLS = 10_000
MAX_BLOCK_CELLS = 500_000

_OPPOSITE_SIDE = {"uid": "mid", "mid": "uid"}


class Model(NamedTuple):
    """Factor tables ``(uid, n_ratings, features)`` and ``(mid, n_ratings, features)``."""

    users: DataFrame
    movies: DataFrame


class RatingMatrix:
    """Ratings with finite scores, partitioned into blocks for solving either side, 'uid' or 'mid'.

    Blocks are sized for vectors of dimension ``factors``. ``capacity`` is the largest dimension they support.
    ``precision`` is the vector element type: 'float', which halves shuffle size, or 'double', as in stored vectors.
    """

    def __init__(self, ratings: DataFrame, factors: int, precision: str = "float"):
        cell_aggs = [
            F.count("*").alias("n"),
            F.avg("score").alias("score"),
            F.var_pop("score").alias("variance"),
        ]
        self._rows = CheckpointManager()
        self._layouts = {side: CheckpointManager() for side in _OPPOSITE_SIDE}
        cells = self._rows.add(ratings.groupBy("uid", "mid").agg(*cell_aggs))
        unpivoted_ids = cells.selectExpr(
            "stack(2, 'uid', uid, 'mid', mid) AS (side, id)"
        )
        id_counts = self._rows.add(
            unpivoted_ids.groupBy("side", "id").agg(F.count("*").alias("n_cells"))
        )
        side_aggs = [
            F.count("*").alias("n_ids"),
            F.sum("n_cells").alias("n_cells"),
            F.max("n_cells").alias("most"),
        ]
        side_stats = id_counts.groupBy("side").agg(*side_aggs).collect()
        self._precision = precision
        n_cells, n_ids = (
            max((row[name] for row in side_stats), default=1)
            for name in ("n_cells", "n_ids")
        )
        size_multiplier = 2 if precision == "double" else 1
        block_size = _cells_per_block(
            n_cells, n_ids, size_multiplier * factors, parallelism(ratings.sparkSession)
        )
        self.n_blocks = math.ceil(n_cells / block_size)
        self.capacity = TASK_VALUES // (size_multiplier * min(block_size, n_ids))
        self._most_copies = self.n_blocks * min(block_size, n_ids)
        self._copies_per_id = self._most_copies // n_ids

        hot_keys = id_counts.withColumn(
            "parts", F.ceil(F.col("n_cells") * 4 / block_size)
        ).filter("parts > 1")
        self._split_sides = {
            row.side for row in side_stats if row.most * 4 > block_size
        }
        for side in _OPPOSITE_SIDE:
            cells = self._with_blocks(cells, side, hot_keys)
        self.cells = cells
        self._packed: dict[str, DataFrame] = {}

    def _with_blocks(
        self, cells: DataFrame, side: str, hot_keys: DataFrame
    ) -> DataFrame:
        """Assign each cell a block for one side, salting hot keys across ``parts`` consecutive blocks."""
        if side in self._split_sides:
            side_hot_keys = hot_keys.filter(F.col("side") == side).selectExpr(
                f"id AS {side}", "parts"
            )
            # Each hot key fills over a quarter of a block, so there are fewer than 4 * n_blocks of them.
            can_broadcast = 4 * self.n_blocks <= MAX_BROADCAST_KEYS
            cells = join_dimension(
                cells,
                F.broadcast(side_hot_keys) if can_broadcast else side_hot_keys,
                [side],
                "left",
            ).fillna({"parts": 1})
        else:
            cells = cells.withColumn("parts", F.lit(1))
        block = (
            hash_bucket(self.n_blocks, side) + F.expr("pmod(xxhash64(uid, mid), parts)")
        ) % self.n_blocks
        block_columns = {
            f"{side}_block": block.cast("int"),
            f"{side}_split": F.col("parts") > 1,
        }
        return cells.withColumns(block_columns).drop("parts")

    def _packed_cells(self, side: str) -> DataFrame:
        """Return one side's blocks packed with thousands of cells per row, so each half-step shuffles few rows."""
        if side not in self._packed:
            other_side = _OPPOSITE_SIDE[side]
            key_exprs = [
                f"{side} AS id",
                f"{other_side} AS partner",
                f"{other_side}_block AS reader",
            ]
            side_cells = self.cells.selectExpr(
                f"{side}_block AS block",
                *key_exprs,
                f"{side}_split AS is_split",
                "n",
                "score",
            )
            self._packed[side] = self._layouts[side].add(
                pack_blocks(side_cells, self.n_blocks)
            )
        return self._packed[side]

    def _rated_movies(self) -> DataFrame:
        """Return ``(mid, readers)``, listing the user blocks that need each movie's vector."""
        movie_block_pairs = (
            self.cells.select("mid", "uid_block")
            .distinct()
            .repartition(self.n_blocks, "mid")
        )
        return movie_block_pairs.groupBy("mid").agg(
            F.collect_list("uid_block").alias("readers")
        )

    def given_movies(self, movies: DataFrame) -> DataFrame:
        """Initialize vectors for ``solve`` from a factor table, which must cover every rated movie."""
        return self._rated_movies().join(movies.select("mid", "features"), "mid")

    def random_movies(
        self, param_sets: Sequence[Hyperparameters], seed: int
    ) -> DataFrame:
        """Initialize random vectors of roughly unit norm for ``solve``. They depend only on the seed and the id."""

        def uniform_vector(factors: int) -> Column:
            scale = math.sqrt(3 / factors) / 2**63
            hashes = F.array_repeat(F.xxhash64(F.lit(seed), "mid"), factors)
            return F.transform(
                hashes,
                lambda id_hash, i: (F.xxhash64(id_hash, i) * scale).cast(
                    self._precision
                ),
            )

        vectors = [uniform_vector(params.factors) for params in param_sets]
        return self._rated_movies().withColumn("features", F.concat(*vectors))

    def solve(
        self,
        side: str,
        fixed_vectors: DataFrame,
        param_sets: Sequence[Hyperparameters],
        is_draft: bool = False,
        kept: CheckpointManager | None = None,
    ) -> DataFrame:
        """Solve for one side's vectors given the other side's, in the same precision, and checkpoint them in ``kept``.

        The vectors for all ``param_sets`` are concatenated in ``features``. The result also has ``n_ratings``,
        ``squared_errors`` per parameter set, and the ``readers`` needed to pass it as the next ``fixed_vectors``.
        With ``is_draft``, the result is cheaper to shuffle but only usable as input to the next call.
        """
        precision = (
            "double"
            if ("features", "array<double>") in fixed_vectors.dtypes
            else self._precision
        )
        step = ridge.HalfStep(param_sets, precision, is_draft)
        replicated_vectors = fixed_vectors.selectExpr(
            f"{_OPPOSITE_SIDE[side]} AS owner", "features", "explode(readers) AS block"
        )
        kernel = partial(ridge.solve_block, step=step)
        cells = self._packed_cells(side)
        kept = kept or CheckpointManager()
        n_values = self._most_copies * sum(params.factors for params in param_sets)
        solved = map_blocks_in_waves(
            cells,
            replicated_vectors,
            self.n_blocks,
            kernel,
            step.schema,
            n_values,
            kept,
            self._copies_per_id,
        )

        def merge_and_solve(
            partial_moments: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield ridge.solve_from_moments(partial_moments, step)

        if side in self._split_sides:
            hot_key_vectors = (
                solved.filter("size(moments) > 0")
                .groupBy("id")
                .applyInArrow(merge_and_solve, step.schema)
            )
            solved = solved.filter("size(moments) = 0").union(kept.add(hot_key_vectors))
        return solved.drop("moments").withColumnRenamed("id", side)

    def iterate(
        self,
        movies: DataFrame,
        param_sets: Sequence[Hyperparameters],
        is_draft: bool = False,
        kept: CheckpointManager | None = None,
    ) -> Model:
        """Run one ALS iteration: solve for users given movies, then for movies given those users."""
        users = self.solve("uid", movies, param_sets, is_draft, kept)
        return Model(users, self.solve("mid", users, param_sets, is_draft, kept))

    def fit(
        self,
        param_sets: Sequence[Hyperparameters],
        iterations: int,
        seed: int,
        kept: CheckpointManager | None = None,
    ) -> Model:
        """Fit from a random initialization. Only the final vectors stay on disk, checkpointed in ``kept``."""
        init_checkpoints = CheckpointManager()
        users = self._last_users(
            init_checkpoints.add(self.random_movies(param_sets, seed)),
            init_checkpoints,
            param_sets,
            iterations,
            kept,
        )
        return _build_model(users, self.solve("mid", users, param_sets, kept=kept))

    def fit_once(
        self, param_sets: Sequence[Hyperparameters], iterations: int, seed: int
    ) -> Model:
        """Like ``fit``, but discard each ratings checkpoint after its last use. The matrix cannot be reused."""
        init_checkpoints = CheckpointManager()
        fixed_vectors = init_checkpoints.add(self.random_movies(param_sets, seed))
        for side in _OPPOSITE_SIDE:
            self._packed_cells(side)
        self._rows.discard()
        users = self._last_users(
            fixed_vectors, init_checkpoints, param_sets, iterations, None
        )
        self._layouts["uid"].discard()
        movies = self.solve("mid", users, param_sets)
        self._layouts["mid"].discard()
        return _build_model(users, movies)

    def _last_users(
        self,
        fixed_vectors: DataFrame,
        prev_checkpoints: CheckpointManager,
        param_sets: Sequence[Hyperparameters],
        iterations: int,
        kept: CheckpointManager | None,
    ) -> DataFrame:
        """Run ALS and return the final user vectors, discarding all earlier vectors.

        ``fixed_vectors`` holds the initial movie vectors, checkpointed in ``prev_checkpoints``.
        """
        if iterations < 1:
            raise ValueError("Training needs at least one iteration.")
        next_checkpoints = CheckpointManager()
        for side in ("uid", "mid") * (iterations - 1):
            fixed_vectors = self.solve(
                side, fixed_vectors, param_sets, is_draft=True, kept=next_checkpoints
            )
            prev_checkpoints.discard()
            prev_checkpoints, next_checkpoints = next_checkpoints, prev_checkpoints
        users = self.solve("uid", fixed_vectors, param_sets, kept=kept)
        prev_checkpoints.discard()
        return users

    def fit_quality(self, model: Model, reg: float) -> DataFrame:
        """Return ``(n_ratings, loss, rmse)`` after ``iterate`` with one parameter set. Empty if there are no ratings.

        Reuses the errors computed while solving for the movies, so no rating is scored twice.
        """
        penalty = (F.col("n_ratings") * squared_norm("features") * reg).alias("penalty")
        error = F.get("squared_errors", 0).alias("error")
        loss_terms = (
            self.cells.selectExpr("n", "n * variance AS error")
            .unionByName(model.movies.select(error, penalty), allowMissingColumns=True)
            .unionByName(model.users.select(penalty), allowMissingColumns=True)
        )
        metric_exprs = [
            "sum(n) AS n_ratings",
            "sum(error) + sum(penalty) AS loss",
            "sqrt(sum(error) / sum(n)) AS rmse",
        ]
        return loss_terms.selectExpr(*metric_exprs).filter("n_ratings > 0")


def _build_model(users: DataFrame, movies: DataFrame) -> Model:
    return Model(
        users.select("uid", "n_ratings", "features"),
        movies.select("mid", "n_ratings", "features"),
    )


def _cells_per_block(n_cells: int, n_ids: int, factors: int, n_cores: int) -> int:
    """Choose a block size that balances load across cores. A block needs at most one vector per cell and per id."""
    max_cells = (
        MAX_BLOCK_CELLS
        if n_ids * factors <= TASK_VALUES
        else min(MAX_BLOCK_CELLS, TASK_VALUES // factors)
    )
    n_blocks = n_cores * math.ceil(n_cells / (n_cores * max_cells))
    return min(max_cells, max(MIN_BLOCK_CELLS, math.ceil(n_cells / n_blocks)))


def train(
    ratings: DataFrame,
    params: Hyperparameters = Hyperparameters(),
    iterations: int = ITERATIONS,
    seed: int = 0,
    precision: str = "float",
) -> Model:
    """Fit user and movie vectors to ratings with finite scores. Duplicate rows count as separate ratings."""
    return RatingMatrix(ratings, params.factors, precision).fit_once(
        [params], iterations, seed
    )


def train_each(
    ratings: DataFrame,
    grid: Sequence[Hyperparameters],
    iterations: int = ITERATIONS,
    seed: int = 0,
    kept: CheckpointManager | None = None,
) -> Iterator[tuple[list[Hyperparameters], Model]]:
    """Fit every parameter set in ``grid`` on one rating matrix, batching as many as its block capacity allows.

    Models are fitted lazily and checkpointed in ``kept``, so a caller can discard one before fitting the next.
    """
    matrix = RatingMatrix(ratings, max(params.factors for params in grid))
    batches: list[list[Hyperparameters]] = [[]]
    for params in grid:
        if (
            sum(other.factors for other in batches[-1]) + params.factors
            > matrix.capacity
        ):
            batches.append([])
        batches[-1].append(params)
    return ((batch, matrix.fit(batch, iterations, seed, kept)) for batch in batches)


def filter_ratings_with_movie_vectors(
    ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the ratings of movies that have a vector."""
    return join_dimension(ratings, movies.select("mid"), ["mid"], "left_semi")


def fold_in(
    ratings: DataFrame, movies: DataFrame, params: Hyperparameters
) -> DataFrame:
    """Solve for user vectors ``(uid, n_ratings, features)`` given fixed movie vectors, without retraining."""
    matrix = RatingMatrix(
        filter_ratings_with_movie_vectors(ratings, movies), params.factors, "double"
    )
    return matrix.solve("uid", matrix.given_movies(movies), [params]).select(
        "uid", "n_ratings", "features"
    )
