"""Test that skew-aware operators split hot keys and match the results of their naive equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators import graph, joins, ranking
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    collect_sorted_rows,
    session_settings,
)


@pytest.fixture
def skewed(spark):
    df = spark.range(30_000, numPartitions=8)
    return df.selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key", "id * 7919 % 30011 AS value"
    )


def get_max_task_fraction(df):
    partition_sizes = [
        n for _, n in collect_sorted_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(("n_keys", "is_broadcast"), [(1_000, True), (100_000, False)])
def test_exploded_table_is_broadcast_based_on_actual_size(
    spark, skewed, n_keys, is_broadcast
):
    exploded_df = spark.range(1).selectExpr(
        f"explode(sequence(id, id + {n_keys})) AS key"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        joined_df = joins.join_dimension(skewed, exploded_df, ["key"], "left_semi")
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast
        assert joined_df.count() == skewed.count()


def test_join_partition_count_scales_with_output_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "PAIRS_PER_TASK", 10_000)
    left = spark.range(400).selectExpr("id", "if(id < 300, 0, id) AS key")
    right = left.toDF("other", "key")
    joined_df = joins.output_sized_join(left, right, "key", "id")
    assert (
        joined_df.rdd.getNumPartitions() == 10
        and get_max_task_fraction(joined_df) < 0.3
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left.join(right, "key")
    )


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_executed_plan(
        ranking.top_k(skewed, ["key"], ["value"], 3)
    )


def test_top_n_returns_all_rows_when_limit_exceeds_row_count(skewed):
    expected = skewed.withColumn("rank", F.row_number().over(Window.orderBy("value")))
    assert collect_sorted_rows(
        ranking.top_n(skewed, ["value"], 10**9)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("final_links", [0, 200])
def test_connected_components_on_long_chain_and_star_graphs(spark, final_links):
    chain = random.Random(0).sample(range(600), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (3000, 3000),
    ]
    nodes = create_df(spark, "mid bigint", [(5,), (4000,)])
    components = graph.connected_components(
        nodes, create_df(spark, "src_mid bigint, mid bigint", edges), final_links
    )
    expected = [(mid, 0, 600) for mid in chain] + [
        (mid, 1000, 301) for mid in [*range(1000, 1300), 2000]
    ]
    assert_rows_equal(components, [*expected, (3000, 3000, 1), (4000, 4000, 1)])
