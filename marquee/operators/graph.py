"""Connected components and graph operations on movie neighbor lists."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import join_dimension
from marquee.session import materialize

# Once contraction leaves at most this many edges, the remaining graph is labeled in a single task.
MAX_LOCAL_EDGES = 20_000


def connected_components(
    nodes: DataFrame, edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return ``(mid, component, size)`` for each ``mid`` in ``nodes`` and both endpoints of ``edges (src_mid, mid)``.

    A component is identified by its smallest id.
    """
    labels = find_component_roots(
        edges.selectExpr("src_mid AS a", "mid AS b"), max_local_edges
    )
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    connected_nodes = join_dimension(labels, components, ["leader"]).selectExpr(
        "node AS mid", "component", "size"
    )
    candidate_nodes = (
        nodes.select("mid")
        .union(edges.filter("src_mid = mid").select("mid"))
        .distinct()
    )
    isolated_nodes = candidate_nodes.join(
        labels.selectExpr("node AS mid"), "mid", "left_anti"
    )
    return connected_nodes.unionByName(
        isolated_nodes.selectExpr("mid", "mid AS component", "1L AS size")
    )


def find_component_roots(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return ``(node, leader)`` for every node that ``edges (a, b)`` connect to another. Connected nodes share a leader.

    Each round contracts every node into its minimum-hash neighbor. This shrinks even a long chain by a constant
    factor, so the number of rounds is logarithmic (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020).
    """
    edges = materialize(_deduplicate_edges(edges))
    leaders_by_round = []
    while edges.count() > max_local_edges:
        leaders = materialize(
            _find_min_hash_neighbors(edges, seed=len(leaders_by_round))
        )
        for endpoint in ("a", "b"):
            edges = (
                join_dimension(edges, leaders.toDF(endpoint, "leader"), [endpoint])
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        edges = materialize(_deduplicate_edges(edges))
        leaders_by_round.append(leaders)

    labels = materialize(
        edges.repartition(1).mapInArrow(
            _label_small_graph, "node bigint, leader bigint"
        )
    )
    for leaders in reversed(leaders_by_round):
        propagated = join_dimension(
            leaders, labels.toDF("leader", "label"), ["leader"], "left"
        )
        labels = materialize(
            propagated.select("node", F.coalesce("label", "leader").alias("leader"))
        )
    return labels


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each node's root after a vectorized union-find over the edges from ``a`` to ``b``.

    The larger root is attached to the smaller one until the endpoints of every edge share a root.
    """
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((compressed := roots[roots]) != roots).any():
            roots = compressed
    return roots


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_hash_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, leader)``, where the leader has the smallest hash among the node and its neighbors."""
    min_hash_endpoint = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS end"
    candidates = edges.selectExpr("explode(array(a, b)) AS node", min_hash_endpoint)
    return candidates.groupBy("node").agg(
        F.min_by("end", F.xxhash64(F.lit(seed), "end")).alias("leader")
    )


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [np.column_stack([batch["a"], batch["b"]]) for batch in batches]:
        nodes, edges = np.unique(np.concatenate(endpoints), return_inverse=True)
        roots = merge_roots(np.arange(len(nodes)), *edges.reshape(-1, 2).T)
        yield pa.record_batch({"node": nodes, "leader": nodes[roots]})


def compute_list_drift(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Compare each movie's neighbor list across two edge tables, returning ``(mid, n_old, n_new, n_both, jaccard)``."""
    edges = old_edges.selectExpr("src_mid", "mid", "true AS is_old").union(
        new_edges.selectExpr("src_mid", "mid", "false")
    )
    presence = edges.groupBy("src_mid", "mid").agg(
        F.expr("any(is_old) AS in_old"), F.expr("any(NOT is_old) AS in_new")
    )
    return presence.groupBy(F.col("src_mid").alias("mid")).agg(
        F.expr("count_if(in_old) AS n_old"),
        F.expr("count_if(in_new) AS n_new"),
        F.expr("count_if(in_old AND in_new) AS n_both"),
        F.expr("count_if(in_old AND in_new) / count(*) AS jaccard"),
    )
