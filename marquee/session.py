"""Spark session configuration and shared storage for checkpoints and scratch tables."""

import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_ROCKSDB_STATE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Matches logical plan operators that can emit any number of rows per input row.
_ROW_EXPANDING_OPERATOR = re.compile(
    r"^[ :+-]*(Generate|MapIn\w+|FlatMap\w+) ", re.MULTILINE
)

# Maximum number of keys in a pushed-down IN filter.
KEYS_PER_FILTER = 200

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Use AQE to split skewed join partitions, and preserve parallelism for small but expensive stages.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Aggregate lists and sketches for a few thousand groups before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Parquet pushes down individual keys only for IN lists up to this size. Longer lists use a min/max range filter.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(KEYS_PER_FILTER),
    # Iterative and streaming jobs rerun the same plans: cache their generated code and clean up unused checkpoints.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The log filter's deduplication state holds every message sequence number, so store it on disk.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE,
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "marquee", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Job results do not depend on any of the settings."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_DEFAULTS | (settings or {}))
        .getOrCreate()
    )


def parallelism(spark: SparkSession) -> int:
    """Return the minimum number of tasks that a CPU-intensive stage should use."""
    return spark.sparkContext.defaultParallelism


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="marquee-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/marquee-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


class CheckpointManager:
    """Manages an iterative job's checkpoints, whose files would otherwise accumulate until garbage collection."""

    def __init__(self):
        self._made: list[DataFrame] = []

    def add(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``, clean up its upstream shuffle files and track the result."""
        checkpointed = checkpoint(df)
        df.rdd.cleanShuffleDependencies(blocking=True)
        self._made.append(checkpointed)
        return checkpointed

    def discard(self) -> None:
        """Delete all checkpoint files written by ``add``. The checkpointed DataFrames must not be read afterwards."""
        while self._made:
            checkpointed = self._made.pop()
            spark = checkpointed.sparkSession
            rdd = checkpointed._jdf.queryExecution().logical().rdd()
            checkpoint_path = spark._jvm.org.apache.hadoop.fs.Path(
                rdd.getCheckpointFile().get()
            )
            checkpoint_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                checkpoint_path, True
            )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating its lineage and giving the optimizer its actual size.

    A checkpoint inherits its plan's size estimate, and those estimates multiply without bound in iterative joins.
    """
    path = new_scratch_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def checkpoint_all(
    spark: SparkSession, *builders: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Build and checkpoint independent DataFrames concurrently."""
    return run_concurrently(
        spark, *(lambda build=build: checkpoint(build()) for build in builders)
    )


def materialize_all(
    spark: SparkSession, *builders: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Build and materialize independent DataFrames concurrently."""
    return run_concurrently(
        spark, *(lambda build=build: materialize(build()) for build in builders)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def may_underestimate_size(df: DataFrame) -> bool:
    """Check the plan for an explode or Python operator, whose output Spark estimates to be the size of its input."""
    return (
        _ROW_EXPANDING_OPERATOR.search(
            df._jdf.queryExecution().optimizedPlan().toString()
        )
        is not None
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the automatic broadcast join threshold in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
