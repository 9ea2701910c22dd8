"""Approximate vector search with an inverted file (IVF) index, for catalogs too large to score every pair.

K-means clusters the movies into cells, and a query is scored only against the cells whose centroids score highest.
The number of probes required depends on the vectors, so it is calibrated: a sample of queries is searched exactly,
and the search probes enough cells to reach the target recall against that ground truth.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.numbers import SCORE_DECIMALS
from marquee.operators import blocks, vectors
from marquee.operators.blocks import (
    ids_and_matrix,
    map_blocks,
    sorted_ids_and_matrix,
    iter_row_slices,
    to_lists,
    to_matrix,
)
from marquee.operators.joins import spread
from marquee.operators.products import ENTRY_SCHEMA, ROUNDING_TOLERANCE, Entries
from marquee.operators.ranking import top_k
from marquee.session import checkpoint, parallelism, run_concurrently

# Caps the number of centroids, which are broadcast to every task.
MAX_CELLS = 16_384
K_MEANS_STEPS = 2
CALIBRATION_QUERIES = 1_000

# Target number of (query, cell) probes per task, and the number of new candidates a task buffers before pruning.
PROBES_PER_TASK = 2**21
CANDIDATES_PER_BATCH = 2**20

# Target recall for pairs above each cosine similarity. The most similar pairs matter most.
PAIR_RECALL = {-1.0: 0.96, 0.8: 0.997}
LIST_RECALL = 0.96


def approximate_top_movies(
    users: DataFrame,
    movies: DataFrame,
    k: int = vectors.USER_LIST_LENGTH,
    recall: float = LIST_RECALL,
    seed: int = 0,
) -> DataFrame:
    """Approximate ``vectors.recommend_top_movies`` at roughly the target ``recall``.

    Returns ``(uid, mid, score, rank)`` with exact scores.
    """
    queries, movies = users.selectExpr("uid AS query", "features"), checkpoint(
        spread(movies, "mid")
    )
    sample = _sample(queries, CALIBRATION_QUERIES, seed)
    index, ground_truth = run_concurrently(
        users.sparkSession,
        lambda: _IVFIndex(movies, sample, seed),
        lambda: checkpoint(
            vectors.recommend_top_movies(
                sample.toDF("uid", "features"), movies, k
            ).drop("rank")
        ),
    )
    candidates = index.search(
        queries,
        index.probes_needed(sample, ground_truth, {-math.inf: recall}),
        above=0.0,
        k=k,
    )
    return top_k(
        candidates.withColumnRenamed("query", "uid"),
        ["uid"],
        [F.desc("score"), "mid"],
        k,
    )


def approximate_similar_pairs(
    movies: DataFrame,
    threshold: float = vectors.SIMILARITY_THRESHOLD,
    recall: dict[float, float] = PAIR_RECALL,
    seed: int = 0,
) -> DataFrame:
    """Approximate ``vectors.find_similar_pairs`` with no false positives.

    A pair is included if the search for either movie retrieves the other.
    """
    unit_vectors = checkpoint(
        vectors.normalize_vectors(spread(movies.select("mid", "features"), "mid"))
    )
    queries = unit_vectors.toDF("query", "features")
    sample = _sample(queries, CALIBRATION_QUERIES, seed)
    index, ground_truth = run_concurrently(
        movies.sparkSession,
        lambda: _IVFIndex(unit_vectors, sample, seed),
        lambda: checkpoint(
            vectors.build_neighbor_segments(
                sample.toDF("mid", "features"), unit_vectors, threshold
            )
        ),
    )
    matches = index.search(
        queries,
        index.probes_needed(sample, vectors.segments_to_edges(ground_truth), recall),
        threshold,
    )
    pair_key = [
        F.least("query", "mid").alias("query"),
        F.greatest("query", "mid").alias("mid"),
    ]
    return vectors.to_bidirectional_edges(
        matches.filter("query != mid")
        .groupBy(*pair_key)
        .agg(F.max("score").alias("score"))
    )


def _sample(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample ``n`` rows deterministically, based only on the seed and the ids in the first column."""
    return checkpoint(df.orderBy(F.xxhash64(F.lit(seed), df.columns[0])).limit(n))


def _collect_matrix(sample: DataFrame) -> np.ndarray:
    rows = sample.toArrow().sort_by(sample.columns[0])
    return ids_and_matrix(rows)[1] if rows.num_rows else np.zeros((0, 0))


def _top_score_indices(
    spark: SparkSession, n: int, matrix: np.ndarray, penalties: np.ndarray | float = 0.0
) -> Column:
    """Return the indices of the ``n`` highest values of ``features @ matrix - penalties``."""
    broadcast_matrix = spark.sparkContext.broadcast(matrix)

    @F.arrow_udf("array<int>")
    def find_top_indices(features: pa.Array) -> pa.Array:
        rows = to_matrix(features)
        costs = (
            penalties - rows[row_slice] @ broadcast_matrix.value
            for row_slice in iter_row_slices(len(rows), broadcast_matrix.value.shape[1])
        )
        return to_lists(
            np.vstack(
                [np.argpartition(cost, n - 1)[:, :n].astype(np.int32) for cost in costs]
            )
        )

    return find_top_indices("features")


class _IVFIndex:
    """Inverted file index that assigns each movie vector to the nearest of about ``2 * sqrt(n)`` centroids.

    Two vectors are close if the sampled queries give them similar scores. This concentrates the cells along the
    directions that affect query scores (Guo et al., "Quantization based fast inner product search", 2016).
    """

    def __init__(self, movies: DataFrame, sample: DataFrame, seed: int):
        self.spark = movies.sparkSession
        self.n_movies = movies.count()
        queries = _collect_matrix(sample)
        self.centers = _collect_matrix(
            _sample(movies, min(2 * math.isqrt(self.n_movies), MAX_CELLS), seed + 1)
        )
        self.is_empty = not (len(queries) and len(self.centers))
        if self.is_empty:
            return
        self.metric = queries.T @ queries
        for _ in range(K_MEANS_STEPS):
            components = movies.select(self._nearest_cell(), "features").select(
                "cell", F.posexplode("features")
            )
            means = (
                components.groupBy("cell", "pos")
                .agg(F.avg("col").cast("float").alias("mean"))
                .toArrow()
            )
            sorted_means = means.sort_by([("cell", "ascending"), ("pos", "ascending")])[
                "mean"
            ]
            self.centers = (
                sorted_means.to_numpy().astype(np.float64).reshape(-1, len(self.metric))
            )
        self.members = checkpoint(
            movies.select("mid", "features", self._nearest_cell())
        )

    def _nearest_cell(self) -> Column:
        weighted_centers = self.metric @ self.centers.T
        return _top_score_indices(
            self.spark,
            1,
            weighted_centers,
            (self.centers.T * weighted_centers).sum(axis=0) / 2,
        )[0].alias("cell")

    def probes_needed(
        self, sample: DataFrame, ground_truth: DataFrame, recall: dict[float, float]
    ) -> int:
        """Return the minimum number of probes that meets every recall target on the sample.

        ``recall`` maps a score threshold to the target recall for the ``ground_truth`` rows above it.
        """
        if self.is_empty:
            return 0
        centers = self.spark.sparkContext.broadcast(self.centers)

        @F.arrow_udf("array<int>")
        def rank_cells(features: pa.Array) -> pa.Array:
            costs = -to_matrix(features) @ centers.value.T
            return to_lists(
                np.array(
                    [np.sort(cost).searchsorted(cost, "right") for cost in costs],
                    np.int32,
                )
            )

        probe_order = sample.select(
            "query", F.posexplode(rank_cells("features")).alias("cell", "depth")
        )
        neighbor_cells = ground_truth.toDF("query", "mid", "score").join(
            self.members.select("mid", "cell"), "mid"
        )
        percentiles = [
            F.percentile(F.when(F.col("score") > threshold, F.col("depth")), target)
            for threshold, target in recall.items()
        ]
        required_depths = (
            neighbor_cells.join(probe_order, ["query", "cell"])
            .agg(*percentiles)
            .first()
        )
        return math.ceil(
            max(filter(None, required_depths), default=math.sqrt(len(self.centers)))
        )

    def search(
        self, queries: DataFrame, n_probes: int, above: float, k: int | None = None
    ) -> DataFrame:
        """Search each query's top ``n_probes`` cells for scores greater than ``above``.

        Returns ``(query, mid, score)``, with at most ``k`` rows per query and task if ``k`` is given.

        Cells are bucketed into groups of about one block. A query is sent once to each group it probes, with only
        that group's cells. Queries that probe many cells, or keep many results, get smaller blocks.
        """
        if self.is_empty:
            return self.spark.createDataFrame([], ENTRY_SCHEMA)
        block_rows = max(blocks.BLOCK_VALUES // self.centers.shape[1], 1)
        n_groups = min(math.ceil(self.n_movies / block_rows), len(self.centers))
        assign_groups = partial(
            _assign_probe_groups,
            self.spark.sparkContext.broadcast(self.centers.T),
            n_probes,
            n_groups,
        )
        probe_schema = queries.selectExpr(
            "query", "features", "array(int(NULL)) AS cells", "0 AS group"
        ).schema
        probes = checkpoint(
            spread(queries.select("query", "features"), "query").mapInArrow(
                assign_groups, probe_schema
            )
        )
        members = self.members.withColumn("group", F.col("cell") % n_groups)
        grids = checkpoint(
            _plan_block_grids(
                probes,
                members,
                block_rows,
                math.ceil(parallelism(self.spark) / n_groups),
                k or 0,
            )
        )

        def assign_blocks(df: DataFrame, row_expr: str, column_expr: str) -> DataFrame:
            with_position = df.join(F.broadcast(grids), "group").selectExpr(
                "*", f"{row_expr} AS row", f"{column_expr} AS column"
            )
            return with_position.selectExpr(
                *df.columns[:-1], "first_block + row * n_columns + column AS block"
            )

        return map_blocks(
            assign_blocks(
                probes,
                "pmod(xxhash64(query), n_rows)",
                "explode(sequence(0, n_columns - 1))",
            ),
            assign_blocks(
                members,
                "explode(sequence(0, n_rows - 1))",
                "pmod(xxhash64(mid), n_columns)",
            ),
            grids.selectExpr("coalesce(sum(n_rows * n_columns), 1)").first()[0],
            partial(_search_block, above=above, k=k),
            ENTRY_SCHEMA,
        )


def _assign_probe_groups(
    centers: Broadcast, n_probes: int, n_groups: int, queries: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and probed ``group``, listing the ``cells`` to probe in that group.

    The number of probes per query grows with the catalog, so queries are processed in slices to bound memory.
    """
    for batch in (
        query_batch[row_slice]
        for query_batch in queries
        for row_slice in iter_row_slices(
            len(query_batch), centers.value.shape[1], 2**19
        )
    ):
        cells = np.argpartition(
            -to_matrix(batch["features"]) @ centers.value, n_probes - 1
        )[:, :n_probes]
        cells = cells.astype(np.int32)
        groups = cells % n_groups
        for group in np.flatnonzero(np.bincount(groups.ravel())):
            is_in_group = groups == group
            counts = is_in_group.sum(axis=1)
            probes = batch.append_column("cells", to_lists(cells[is_in_group], counts))
            yield probes.append_column(
                "group", pa.array(np.full(len(batch), group, np.int32))
            ).filter(counts > 0)


def _plan_block_grids(
    probes: DataFrame, members: DataFrame, block_rows: int, min_grid_rows: int, k: int
) -> DataFrame:
    """Plan a grid of blocks for each of at most ``MAX_CELLS`` groups, so that large or hot cells are split."""
    row_bounds_sql = f"count(*) / {block_rows}, sum(size(cells) + {2 * k}L) / {PROBES_PER_TASK}, {min_grid_rows}"
    grid_rows = probes.groupBy("group").agg(
        F.expr(f"ceil(greatest({row_bounds_sql})) AS n_rows")
    )
    grid_columns = members.groupBy("group").agg(
        F.expr(f"ceil(count(*) / {block_rows}) AS n_columns")
    )
    n_blocks = F.col("n_rows") * F.col("n_columns")
    return grid_rows.join(grid_columns, "group").withColumn(
        "first_block", F.sum(n_blocks).over(Window.orderBy("group")) - n_blocks
    )


def _search_block(
    queries: pa.Table, movies: pa.Table, above: float, k: int | None
) -> Iterator[pa.RecordBatch]:
    """Score each cell's movies against the queries that probe it, keeping a running top ``k`` per query if given."""
    query_ids, query_matrix = ids_and_matrix(queries)
    mids, movie_matrix = sorted_ids_and_matrix(movies)
    movie_cells = movies.select(["mid", "cell"]).sort_by("mid")["cell"].to_numpy()
    top_scores, candidates, n_new = (
        np.full((len(query_ids), k or 1), float(above)),
        [],
        0,
    )

    def prune_candidates() -> Entries:
        eligible = (
            matches.only(
                matches.scores >= top_scores[matches.rows, 0] - ROUNDING_TOLERANCE
            )
            for matches in candidates
        )
        return Entries(*map(np.concatenate, zip(*eligible))).best(k)

    for query_rows, movie_rows in _iter_cell_batches(queries["cells"], movie_cells):
        scores = query_matrix[query_rows] @ movie_matrix[movie_rows].T
        if k:
            top_scores[query_rows] = np.partition(
                np.hstack([top_scores[query_rows], scores]), -k
            )[:, -k:]
        rows, columns = np.nonzero(
            scores >= top_scores[query_rows, :1] - ROUNDING_TOLERANCE
        )
        matches = Entries(
            query_rows[rows],
            movie_rows[columns],
            scores[rows, columns].round(SCORE_DECIMALS),
        )
        matches = matches.only(matches.scores > above)
        if k:
            candidates.append(
                matches.best(k) if len(rows) > 2 * k * len(query_rows) else matches
            )
            if (n_new := n_new + len(candidates[-1].rows)) > CANDIDATES_PER_BATCH:
                candidates, n_new = [prune_candidates()], 0
        else:
            yield matches.to_batch(query_ids, mids)
    if candidates:
        yield prune_candidates().to_batch(query_ids, mids)


def _iter_cell_batches(
    probes: pa.ChunkedArray, movie_cells: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each cell, yield the row indices of the queries that probe it, in slices, along with those of its movies."""
    probed_cells = pc.list_flatten(probes).to_numpy()
    end_offsets = np.cumsum(pc.list_value_length(probes).to_numpy())
    for cell, probe_indices in enumerate(
        np.split(
            np.argsort(probed_cells, kind="stable"),
            np.cumsum(np.bincount(probed_cells)),
        )
    ):
        if len(probe_indices) and len(
            movie_rows := np.flatnonzero(movie_cells == cell)
        ):
            query_rows = end_offsets.searchsorted(probe_indices, "right")
            yield from (
                (query_rows[row_slice], movie_rows)
                for row_slice in iter_row_slices(
                    len(query_rows), len(movie_rows), 2**18
                )
            )
