"""Exact scoring with dense model vectors: predictions, top-k movies per user, and movie similarity.

A vector table has an id column followed by ``features``. When every movie is a candidate, users and movies
are hash-partitioned into bounded blocks, and each task multiplies one pair of blocks. The top scores are
selected inside the task, so the full cross product is never materialized as rows.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.numbers import SCORE_DECIMALS, is_finite_vector, l2_normalize
from marquee.operators import blocks
from marquee.operators.blocks import (
    Kernel,
    estimate_block_count,
    hash_bucket,
    ids_and_matrix,
    map_blocks,
    empty_if_null,
    sorted_ids_and_matrix,
    iter_row_slices,
    to_lists,
    to_matrix,
    estimate_wave_count,
)
from marquee.operators.joins import join_dimension, spread
from marquee.operators.products import ENTRY_SCHEMA, find_top_dot_products
from marquee.operators.ranking import merge_lists, unpack_lists
from marquee.session import (
    CheckpointManager,
    get_broadcast_threshold,
    estimate_size_bytes,
    parallelism,
    run_concurrently,
)
from marquee.tables import MOVIE_LISTS, USER_LISTS

DEPLOYED_FACTORS = 48
USER_LIST_LENGTH = 20
SIMILARITY_THRESHOLD = 0.6
BROADCAST_BLOCKS = 2

_SCORE_SCALE = 10.0**SCORE_DECIMALS

# A joined vector may be in double precision and be stored on disk twice: as shuffle output and as sort spill.
_JOIN_COPIES = 4

# Each wave of a grid has capacity for at least this many tasks per core, to limit idle time.
_MIN_ROUNDS = 3


def filter_valid_vectors(vectors: DataFrame, size: int = DEPLOYED_FACTORS) -> DataFrame:
    """Return the vectors that have exactly ``size`` values, all finite."""
    return vectors.filter(is_finite_vector("features", size))


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """L2-normalize each vector so that dot products equal cosine similarities. Zero vectors are dropped."""
    nonzero = vectors.filter(F.exists("features", lambda value: value != 0))
    return nonzero.withColumn("features", l2_normalize("features"))


def dot(left: str, right: str) -> Column:
    """Return the double-precision dot product of two vector columns, or null if either is null.

    Uses an Arrow UDF because Spark interprets array functions element by element, which is slow for long vectors.
    """

    @F.arrow_udf("double")
    def compute_dot_products(
        left_vectors: pa.Array, right_vectors: pa.Array
    ) -> pa.Array:
        has_both = (left_vectors.value_lengths().to_numpy() > 0) & (
            right_vectors.value_lengths().to_numpy() > 0
        )
        result = np.zeros(len(left_vectors))
        if has_both.any():
            a = to_matrix(left_vectors.filter(has_both))
            b = to_matrix(right_vectors.filter(has_both))
            result[has_both] = np.einsum("ij,ij->i", a, b, dtype=np.float64)
        return pa.array(result, mask=~has_both)

    return compute_dot_products(empty_if_null(left), empty_if_null(right))


def broadcast_if_small(movies: DataFrame) -> DataFrame:
    """Add a broadcast hint to the movie vectors if a count shows that they fit in ``BROADCAST_BLOCKS`` blocks.

    This is well above Spark's broadcast threshold, but worthwhile because it avoids shuffling a vector per row.
    """
    if (
        estimate_size_bytes(movies) <= get_broadcast_threshold(movies.sparkSession)
        or estimate_block_count(movies) > BROADCAST_BLOCKS
    ):
        return movies
    return F.broadcast(movies)


def with_vectors(
    pairs: DataFrame, users: DataFrame, movies: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``user_vector`` and ``movie_vector`` onto ``pairs``.

    A left join leaves missing vectors null; an inner join drops those pairs.
    """
    with_user = join_dimension(
        spread(pairs, "uid", "mid"),
        users.selectExpr("uid", "features AS user_vector"),
        ["uid"],
        how,
    )
    return join_dimension(
        with_user,
        broadcast_if_small(movies).selectExpr("mid", "features AS movie_vector"),
        ["mid"],
        how,
    )


def derive_from_vectors(
    pairs: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    *derived: Column,
    how: str = "left",
) -> DataFrame:
    """Add the ``derived`` columns to ``pairs``, evaluating them on the output of ``with_vectors``.

    The joins shuffle a vector per row, so large inputs are processed in waves, bucketed by user. Only the
    narrow result of each completed wave stays on disk.
    """

    def join_and_project(pairs: DataFrame, users: DataFrame) -> DataFrame:
        return with_vectors(pairs, users, movies, how).select(*pairs.columns, *derived)

    n_users, vector_size = users.agg(F.count("*"), F.max(F.size("features"))).first()
    n_waves = estimate_wave_count(
        _JOIN_COPIES * (pairs.count() + n_users) * (vector_size or 0)
    )
    if n_waves <= 1:
        return join_and_project(pairs, users)
    input_checkpoints = CheckpointManager()
    result_checkpoints = CheckpointManager()
    pairs, wave_id = input_checkpoints.add(pairs), hash_bucket(
        n_waves, F.col("uid").cast("bigint")
    )
    results = [
        result_checkpoints.add(
            join_and_project(pairs.filter(wave_id == i), users.filter(wave_id == i))
        )
        for i in range(n_waves)
    ]
    input_checkpoints.discard()
    return reduce(DataFrame.union, results)


def predict(
    pairs: DataFrame, users: DataFrame, movies: DataFrame, how: str = "left"
) -> DataFrame:
    """Add an unclipped ``prediction`` column to ``pairs``. See ``with_vectors`` for ``how``."""
    return derive_from_vectors(
        pairs,
        users,
        movies,
        dot("user_vector", "movie_vector").alias("prediction"),
        how=how,
    )


def compute_top_k_lists(
    users: DataFrame,
    movies: DataFrame,
    k: int = USER_LIST_LENGTH,
    above: float = 0.0,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Return ``(uid, recs)`` with each user's top ``k`` dot products that exceed ``above``, in descending order.

    The ``(uid, mid)`` pairs in ``seen`` are excluded before top-k selection. Each is sent only to the task that
    would score it, so even a user who has seen every movie adds at most one block of ids to any task.

    Block replication grows with users times movies, so a large grid is processed in waves of grid rows.
    Only the merged lists of each completed wave stay on disk.
    """
    grid = _Grid.fitting(users, movies)
    users, movies = users.select("uid", "features"), movies.select("mid", "features")
    if seen is not None:
        scorable = join_dimension(
            seen.select("uid", "mid"), movies.select("mid"), ["mid"], "left_semi"
        )
        per_column = scorable.groupBy(
            "uid", hash_bucket(grid.n_columns, "mid").alias("column")
        )
        seen = per_column.agg(F.collect_set("mid").alias("seen"))
    wave_sizes = grid.waves(parallelism(users.sparkSession))
    if len(wave_sizes) == 1:
        return _compute_lists_on_grid(grid, users, movies, k, above, seen)

    input_checkpoints = CheckpointManager()
    result_checkpoints = CheckpointManager()
    seen = None if seen is None else input_checkpoints.add(seen)
    grid_row = hash_bucket(grid.n_rows, F.lit("wave"), F.col("uid").cast("string"))

    def run_wave(n_rows: int, end: int) -> DataFrame:
        in_wave = grid_row.between(end - n_rows, end - 1)
        wave_seen = None if seen is None else seen.filter(in_wave)
        return result_checkpoints.add(
            _compute_lists_on_grid(
                _Grid(n_rows, grid.n_columns),
                users.filter(in_wave),
                movies,
                k,
                above,
                wave_seen,
            )
        )

    top_k_lists = reduce(
        DataFrame.union, map(run_wave, wave_sizes, accumulate(wave_sizes))
    )
    input_checkpoints.discard()
    return top_k_lists


def _compute_lists_on_grid(
    grid: "_Grid",
    users: DataFrame,
    movies: DataFrame,
    k: int,
    above: float,
    seen: DataFrame | None,
) -> DataFrame:
    """Compute the top-k lists in one shuffle. ``seen`` holds a list of movie ids per ``uid`` and ``column``."""
    replicated_users = grid.per_column(users)
    if seen is not None:
        replicated_users = replicated_users.join(seen, ["uid", "column"], "left")

    def kernel(user_block: pa.Table, movie_block: pa.Table) -> Iterator[pa.RecordBatch]:
        mids, movie_matrix = sorted_ids_and_matrix(movie_block)
        uids, user_matrix = ids_and_matrix(user_block)
        excluded = None
        if "seen" in user_block.column_names:
            seen_lists = user_block["seen"]
            excluded = to_lists(
                mids.searchsorted(pc.list_flatten(seen_lists)),
                pc.list_value_length(seen_lists).to_numpy(),
            )
        for row_slice, entries in find_top_dot_products(
            user_matrix, movie_matrix, above, k, excluded
        ):
            yield pa.record_batch(
                {"uid": uids[row_slice], "recs": entries.to_recs(row_slice, mids)}
            )

    per_block = grid.map(replicated_users, movies, kernel, USER_LISTS.schema)
    return per_block if grid.n_columns == 1 else merge_lists(per_block, "uid", k)


def recommend_top_movies(
    users: DataFrame,
    movies: DataFrame,
    k: int = USER_LIST_LENGTH,
    above: float = 0.0,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Return the output of ``compute_top_k_lists`` exploded into ``(uid, rank, mid, score)`` rows."""
    return unpack_lists(compute_top_k_lists(users, movies, k, above, seen))


def find_similar_pairs(
    movies: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return ``(src_mid, mid, score)`` for all pairs of distinct movies with cosine similarity above ``threshold``.

    Each pair appears in both directions. Similarity is symmetric, so only block pairs with ``i <= j`` are
    compared, in task ``j * (j + 1) / 2 + i``.
    """
    normalized = normalize_vectors(movies.select("mid", "features"))
    n = max(
        estimate_block_count(movies),
        math.ceil(math.sqrt(2 * parallelism(movies.sparkSession))) - 1,
    )
    block_expr = "j * (j + 1L) div 2 + i AS block"
    left = normalized.withColumn("i", hash_bucket(n, "mid")).withColumn(
        "j", F.expr(f"explode(sequence(i, {n - 1}))")
    )
    right = normalized.withColumn("j", hash_bucket(n, "mid")).withColumn(
        "i", F.expr("explode(sequence(0, j))")
    )
    left, right = (
        copies.selectExpr("mid", "features", block_expr) for copies in (left, right)
    )

    def kernel(left_block: pa.Table, right_block: pa.Table) -> Iterator[pa.RecordBatch]:
        left_ids, left_matrix = ids_and_matrix(left_block)
        right_ids, right_matrix = ids_and_matrix(right_block)
        is_diagonal_block = left_ids.min() == right_ids.min()
        for _, entries in find_top_dot_products(left_matrix, right_matrix, threshold):
            pairs = entries.to_batch(left_ids, right_ids)
            yield (
                pairs.filter(pc.less(pairs["query"], pairs["mid"]))
                if is_diagonal_block
                else pairs
            )

    return to_bidirectional_edges(
        map_blocks(left, right, n * (n + 1) // 2, kernel, ENTRY_SCHEMA)
    )


def to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    """Expand unordered pairs ``(query, mid, score)`` into edges ``(src_mid, mid, score)`` in both directions."""
    return pairs.selectExpr(
        "stack(2, query, mid, mid, query) AS (src_mid, mid)", "score"
    )


def build_neighbor_segments(
    sources: DataFrame, movies: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return ``(src_mid, mids, billionths)`` with all ``find_similar_pairs`` neighbors of the movies in ``sources``.

    With freshly trained vectors nearly every pair qualifies, so each list is stored as one segment per movie
    block, sorted by descending score. This avoids both shuffling the pairs and building catalog-sized rows.
    Rounded similarities are stored as integer billionths, which Parquet delta-encodes compactly.
    """

    def kernel(
        source_block: pa.Table, movie_block: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        mids, movie_matrix = sorted_ids_and_matrix(movie_block)
        source_ids, source_matrix = ids_and_matrix(source_block.sort_by("src_mid"))
        for row_slice in iter_row_slices(len(source_ids), len(mids), 2**19):
            billionths = np.rint(
                source_matrix[row_slice] @ movie_matrix.T * _SCORE_SCALE
            )
            is_neighbor = (billionths / _SCORE_SCALE > threshold) & (
                source_ids[row_slice, None] != mids
            )
            # Pack the score and column index into one integer, which sorts much faster than two separate keys.
            sort_keys = np.where(is_neighbor, -billionths, 2 * _SCORE_SCALE).astype(
                np.int64
            ) << 32 | np.arange(len(mids))
            lengths = is_neighbor.sum(axis=1)
            neighbor_keys = np.sort(sort_keys)[np.arange(len(mids)) < lengths[:, None]]
            columns = (
                mids[neighbor_keys & 0xFFFFFFFF],
                -(neighbor_keys >> 32).astype(np.int32),
            )
            lists = [to_lists(values, lengths) for values in columns]
            yield pa.record_batch(
                [source_ids[row_slice], *lists], ["src_mid", "mids", "billionths"]
            )

    grid = _Grid.fitting(sources, movies)
    sources = sources.selectExpr("mid AS src_mid", "features")
    segments = grid.map(
        grid.per_column(normalize_vectors(sources)),
        normalize_vectors(movies),
        kernel,
        MOVIE_LISTS.schema,
    )
    zero_vectors = sources.filter(F.forall("features", lambda value: value == 0))
    return segments.unionByName(
        zero_vectors.selectExpr("src_mid", "array() AS mids", "array() AS billionths")
    )


def segments_to_edges(segments: DataFrame) -> DataFrame:
    """Explode the output of ``build_neighbor_segments`` into ``(src_mid, mid, score)`` rows."""
    entries = segments.selectExpr(
        "src_mid", "inline(arrays_zip(mids, billionths)) AS (mid, score)"
    )
    return entries.withColumn("score", F.col("score") / _SCORE_SCALE)


class _Grid(NamedTuple):
    """A 2D task grid with one row per block of the left table and one column per block of movies."""

    n_rows: int
    n_columns: int

    @classmethod
    def fitting(cls, left: DataFrame, movies: DataFrame) -> "_Grid":
        """Size a grid so that blocks are bounded and every core has a task, including in the final round."""
        spark = left.sparkSession
        cores = parallelism(left.sparkSession)
        n_rows, n_columns = run_concurrently(
            spark,
            lambda: estimate_block_count(left),
            lambda: estimate_block_count(movies),
        )
        n_tasks = cores * math.ceil(n_rows * n_columns / cores)
        return cls(max(n_tasks // n_columns, math.ceil(cores / n_columns)), n_columns)

    def waves(self, cores: int) -> list[int]:
        """Return the number of grid rows in each wave.

        Waves are sized to use all cores, assuming two double-precision blocks per task.
        """
        n_tasks = cores * max(
            blocks.WAVE_VALUES // (4 * blocks.BLOCK_VALUES * cores), _MIN_ROUNDS
        )
        rows_per_wave = max(n_tasks // self.n_columns, 1)
        return [
            min(rows_per_wave, self.n_rows - start)
            for start in range(0, self.n_rows, rows_per_wave)
        ]

    def per_column(self, left: DataFrame) -> DataFrame:
        """Replicate each row of ``left`` once per grid ``column``."""
        return left.withColumn(
            "column", F.expr(f"explode(sequence(0, {self.n_columns - 1}))")
        )

    def map(
        self, copies: DataFrame, movies: DataFrame, kernel: Kernel, schema: str
    ) -> DataFrame:
        """Run ``kernel`` in each task. ``copies`` must come from ``per_column`` and have its id column first."""
        block_id = (F.col("row") * self.n_columns + F.col("column")).alias("block")
        left = copies.withColumn("row", hash_bucket(self.n_rows, copies.columns[0]))
        right = movies.selectExpr(
            "mid", "features", f"explode(sequence(0, {self.n_rows - 1})) AS row"
        )
        right = right.withColumn("column", hash_bucket(self.n_columns, "mid"))
        left, right = (
            side.select("*", block_id).drop("row", "column") for side in (left, right)
        )
        return map_blocks(left, right, self.n_rows * self.n_columns, kernel, schema)
