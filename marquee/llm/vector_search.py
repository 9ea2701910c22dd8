"""Exact maximum inner product search over shards that each build their own KD-trees.

Queries are grouped into blocks, and each block first searches one shard. A query's k-th score there is a lower bound
on its final k-th score. All other shards use that bound to prune tree nodes and drop weak matches before the shuffle.

Every shard is replicated to every block, so both grow with the input tables, up to a task's memory limit.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrays import flatten_lists
from marquee.llm.kdtree import NO_SCORE, TopKMatches, KdTree
from marquee.operators.blocks import hash_bucket, map_blocks, iter_row_slices
from marquee.operators.ranking import top_k
from marquee.session import parallelism, materialize, materialize_all

# Approximate limits on the number of vectors and vector components per shard or block.
MAX_SIDE_VECTORS = 2**16
MAX_SIDE_VALUES = 2**22

# Queries per batch and vectors per KD-tree. Within a task, each batch searches the trees sequentially.
QUERY_BATCH_SIZE = 2**12
TREE_VECTORS = 2**14


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is null, non-finite or overflows 64 bits."""
    scaled = F.transform(vector, lambda component: component.cast("double") * scale)
    return F.transform(
        scaled, lambda component: F.when(F.abs(component) < 2.0**63, F.floor(component))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_size: int | None = None,
    block_size: int | None = None,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` candidates, or all if there are fewer.

    Both inputs are ``(vec_id, vector)`` with integer components; other columns are ignored. A query never
    matches its own id, and ties are broken by the smaller id. Shorter vectors are zero-padded.
    Rows with a null id, vector or component are dropped, as are vectors whose norm could make a score overflow 64
    bits. Rows are deduplicated by id, keeping the lexicographically smallest vector.

    ``shard_size`` (candidates per shard) and ``block_size`` (queries per block) only affect performance.
    By default they are derived from the input sizes.
    """
    queries, candidates = materialize_all(
        queries.sparkSession,
        partial(_filter_and_deduplicate_vectors, queries),
        partial(_filter_and_deduplicate_vectors, candidates),
    )
    n_dims = queries.union(candidates).agg(F.max(F.size("vector"))).first()[0] or 1
    n_shards = _choose_partition_count(candidates, n_dims, TREE_VECTORS, shard_size)
    n_blocks = _choose_partition_count(
        queries, max(n_dims, k), QUERY_BATCH_SIZE, block_size
    )
    queries = queries.toDF("query_id", "query").withColumn(
        "query_block", hash_bucket(n_blocks, "query_id")
    )

    # Rotate the shard order for each block so that the first pass is also balanced across shards.
    candidates = candidates.withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    candidates = candidates.withColumn(
        "turn", F.pmod(hash_bucket(n_shards, "vec_id") - F.col("query_block"), n_shards)
    )

    def search(queries_with_bounds: DataFrame, shard_offsets: range) -> DataFrame:
        partition_id = (
            F.col("query_block") * len(shard_offsets) + F.col("turn") - shard_offsets[0]
        )
        replicated_queries = queries_with_bounds.withColumn(
            "turn",
            F.explode(F.sequence(F.lit(shard_offsets[0]), F.lit(shard_offsets[-1]))),
        )
        shard_candidates = candidates.filter(
            F.col("turn").between(shard_offsets[0], shard_offsets[-1])
        )
        return map_blocks(
            replicated_queries.select(
                "query_id", "query", "floor", partition_id.alias("block")
            ),
            shard_candidates.select("vec_id", "vector", partition_id.alias("block")),
            n_blocks * len(shard_offsets),
            partial(
                _search_shard,
                k=k,
                strip_queries=QUERY_BATCH_SIZE,
                tree_vectors=TREE_VECTORS,
            ),
            "query_id bigint, vec_id bigint, score bigint",
        )

    matches = materialize(
        search(queries.withColumn("floor", F.lit(None).cast("bigint")), range(1))
    )
    if n_shards > 1:
        lower_bounds = matches.groupBy("query_id").agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor")
        )
        matches = matches.union(
            search(queries.join(lower_bounds, "query_id", "left"), range(1, n_shards))
        )
    return top_k(matches, ["query_id"], [F.desc("score"), "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_and_deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & (squared_norm < 2.0**62)
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _choose_partition_count(
    vectors: DataFrame, row_width: int, min_size: int, partition_size: int | None
) -> int:
    """Return the partition count for ``partition_size``, or else just enough to bound task memory and use all cores."""
    n_vectors = vectors.count()
    target_partitions = 2 * math.isqrt(parallelism(vectors.sparkSession))
    max_size = min(MAX_SIDE_VECTORS, math.ceil(MAX_SIDE_VALUES / row_width))
    partition_size = partition_size or min(
        max(math.ceil(n_vectors / target_partitions), min_size), max_size
    )
    return max(math.ceil(n_vectors / partition_size), 1)


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, strip_queries: int, tree_vectors: int
) -> Iterator[pa.RecordBatch]:
    """Yield a query block's top matches in a shard. Each query's lower bound carries over from tree to tree."""
    vectors = pa.chunked_array(
        block["query"].chunks + shard["vector"].cast(block["query"].type).chunks
    )
    lengths = pc.list_value_length(vectors).to_numpy()
    padded = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = flatten_lists(vectors)
    queries, candidates = np.split(padded, [len(block)])

    query_ids = block["query_id"].to_numpy()
    lower_bounds = block["floor"].fill_null(NO_SCORE).to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    trees = [
        KdTree(vec_ids[rows], candidates[rows])
        for rows in iter_row_slices(len(vec_ids), 1, tree_vectors)
    ]
    for query_slice in iter_row_slices(len(queries), 1, strip_queries):
        top_matches = TopKMatches(lower_bounds[query_slice], k)
        for tree in trees:
            tree.search(query_ids[query_slice], queries[query_slice], top_matches)
        row_idx, col_idx = np.nonzero(top_matches.scores != NO_SCORE)
        columns = [
            query_ids[query_slice][row_idx],
            top_matches.ids[row_idx, col_idx],
            top_matches.scores[row_idx, col_idx],
        ]
        yield pa.record_batch(columns, ["query_id", "vec_id", "score"])
