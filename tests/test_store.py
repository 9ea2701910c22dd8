"""Test that store updates commit atomically and table layouts enable data skipping on lookups."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee import session, tables
from marquee.plans import maintenance
from marquee.sources import folders
from marquee.sources import store as store_module
from marquee.sources.store import Store
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    session_settings,
    write_tables,
)

LOG = tables.Table("log", "n bigint")
PRICES = tables.Table(
    "prices", "item bigint, price double", key=("item",), layouts=(("item",),)
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_changes_are_not_visible_before_commit(spark, store):
    with store.update() as update:
        update.replace(LOG, create_df(spark, LOG, [(1,)]))
        update.note("done", True)
        assert collect_sorted_rows(update.read(LOG)) == [(1,)]
        assert not store.has(LOG) and store.note("done") is None
    reopened = Store(spark, store.root)
    assert collect_sorted_rows(reopened.read(LOG)) == [(1,)] and reopened.note("done")


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    with store.update() as update:
        update.replace(LOG, create_df(spark, LOG, [(1,)]))
    with pytest.raises(Exception, match="simulated failure"), store.update() as update:
        update.append(LOG, create_df(spark, LOG, [(2,)]))
        update.replace(
            PRICES,
            spark.range(1).selectExpr(
                "id AS item", "raise_error('simulated failure') AS price"
            ),
        )
    assert collect_sorted_rows(store.read(LOG)) == [(1,)] and not store.has(PRICES)


def test_reader_keeps_snapshot_and_unused_paths_are_listed_but_not_deleted(
    spark, store
):
    with store.update() as update:
        update.replace(LOG, create_df(spark, LOG, [(1,)]))
    snapshot_df = store.read(LOG)
    assert store.unused_paths() == []
    with store.update() as update:
        update.replace(LOG, snapshot_df.withColumn("n", F.col("n") + 1))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(store.read(LOG))) == (
        [(1,)],
        [(2,)],
    )
    old_version, old_folder = store.unused_paths()
    assert collect_sorted_rows(spark.read.parquet(old_folder)) == [(1,)]
    Path(old_version.removeprefix("file:")).unlink()
    assert collect_sorted_rows(Store(spark, store.root).read(LOG)) == [(2,)]


def test_compacting_incremental_writes_preserves_table_contents(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "INCREMENTS_PER_FOLD", 2)
    prices = {item: -1.0 for item in range(8)}
    with store.update() as update:
        update.replace(PRICES, create_df(spark, PRICES, list(prices.items())))
    for n in range(6):
        prices[n % 4] = float(n)
        prices.pop(n % 4 + 1, None)
        with store.update() as update:
            update.append(LOG, create_df(spark, LOG, [(n,)]))
            update.merge(
                PRICES,
                create_df(spark, PRICES, [(n % 4, float(n))]),
                create_df(spark, "item bigint", [(n % 4 + 1,)]),
            )
        assert dict(collect_sorted_rows(store.read(PRICES))) == prices
    assert collect_sorted_rows(Store(spark, store.root).read(LOG)) == [
        (n,) for n in range(6)
    ]
    assert len({Path(file).parent for file in store.read(LOG).inputFiles()}) == 2


def test_concurrent_updates_conflict_only_on_same_table(spark, store):
    def append_with_concurrent_write(table, rows):
        with store.update() as update:
            update.append(LOG, create_df(spark, LOG, [(1,)]))
            with Store(spark, store.root).update() as concurrent_update:
                concurrent_update.replace(table, create_df(spark, table, rows))

    append_with_concurrent_write(PRICES, [(1, 2.5)])
    assert (
        collect_sorted_rows(store.read(LOG)),
        collect_sorted_rows(store.read(PRICES)),
    ) == ([(1,)], [(1, 2.5)])
    with pytest.raises(store_module.ConcurrentUpdateError):
        append_with_concurrent_write(LOG, [(9,)])
    assert collect_sorted_rows(store.read(LOG)) == [(9,)]


def test_rewrite_does_not_lose_concurrent_appends(spark, store):
    with store.update() as update:
        update.replace(LOG, create_df(spark, LOG, [(1,)]))
    with pytest.raises(store_module.ConcurrentUpdateError), store.update() as update:
        update.rewrite(LOG, lambda df: df)
        with store.update() as concurrent_update:
            concurrent_update.append(LOG, create_df(spark, LOG, [(2,)]))
    assert collect_sorted_rows(store.read(LOG)) == [(1,), (2,)]


def test_base_tables_are_read_only(spark, tmp_path):
    base_dir = write_tables(tmp_path / "base", {LOG: [(1,)]})
    store = Store.scratch(spark, base_dir)
    with store.update() as update:
        update.append(LOG, create_df(spark, LOG, [(2,)]))
    assert (
        collect_sorted_rows(store.read(LOG))
        == collect_sorted_rows(Store(spark, store.root).read(LOG))
        == [(1,), (2,)]
    )
    assert collect_sorted_rows(folders.read_table(spark, base_dir, LOG)) == [(1,)]


def test_missing_table_and_invalid_write_modes_raise(spark, store):
    assert store.read_or_empty(PRICES).dtypes == [
        ("item", "bigint"),
        ("price", "double"),
    ]
    with pytest.raises(LookupError):
        store.read(PRICES)
    with pytest.raises(ValueError, match="merge"), store.update() as update:
        update.append(PRICES, create_df(spark, PRICES, []))
    with pytest.raises(ValueError, match="append"), store.update() as update:
        update.merge(LOG, create_df(spark, LOG, []))


def test_sparse_key_lookup_skips_most_rows_of_sorted_table(spark, store):
    table = tables.Table("visits", "uid bigint, mid bigint", layouts=(("uid",),))
    with store.update() as update:
        update.replace(
            table, spark.range(2_000_000).selectExpr("id div 20 AS uid", "id AS mid")
        )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = maintenance.read_rows_by_key(
            store, table, spark.range(7, 100_000, 5_000).toDF("uid"), "uid"
        )
        assert len(result_df.collect()) == 400
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 2_000_000 / 4


def test_thousand_key_lookup_scans_small_fraction_of_large_state_table(spark, store):
    small_page_settings = {
        "parquet.page.row.count.limit": "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    spark.conf.set("parquet.page.row.count.limit", "20000")
    with session_settings(spark, small_page_settings):
        with store.update() as update:
            update.replace(
                tables.SEEN_MOVIES,
                spark.range(2_000_000).selectExpr("id div 20 AS uid", "id AS mid"),
            )
        result_df = maintenance.read_rows_by_key(
            store, tables.SEEN_MOVIES, spark.range(7, 100_000, 100).toDF("uid"), "uid"
        )
        assert len(result_df.collect()) == 20_000
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 2_000_000 / 10


def test_external_collection_round_trips_through_connector(spark, tmp_path):
    options = {"path": str(tmp_path / "collection")}
    folders.write_collection(
        create_df(spark, PRICES, [(1, 2.5), (2, None)]), "orc", options
    )
    assert_rows_equal(
        folders.read_collection(spark, PRICES, "orc", options), [(1, 2.5), (2, None)]
    )


def test_scratch_dir_uses_configured_checkpoint_dir():
    def make_fake_cluster_session(settings):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda folder: None,
        )
        return SimpleNamespace(conf=settings, sparkContext=context)

    configured_session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert session.new_scratch_dir(configured_session).startswith(
        "hdfs:///shared/marquee-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_dir(make_fake_cluster_session({}))
