"""Process size-bounded blocks of vectors with NumPy, one block per task.

Spark co-partitions and shuffles the rows. Each task only multiplies the two small tables it receives.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import CheckpointManager, parallelism

# Target number of vector components on each side of a block (64 MB of doubles).
BLOCK_VALUES = 2**23

# Blocks run in waves when their total input exceeds this many vector components (2 GB in single precision).
WAVE_VALUES = 2**29

# Every wave scans both inputs, so this limit is exceeded only if each wave shuffles as many vectors as it scans.
MAX_WAVES = 8

Kernel = Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]]


def map_blocks(
    left: DataFrame, right: DataFrame, n_blocks: int, kernel: Kernel, schema: str
) -> DataFrame:
    """Run ``kernel`` on the left and right rows of each ``block``, a column from 0 to ``n_blocks - 1``.

    Unlike a cogroup, this needs no sort and gives every block its own task. The sides are separated batch by
    batch, so a task never holds two copies of its block, and an idle worker retains none of it.
    """
    left_columns, right_columns = (
        [name for name in df.columns if name != "block"] for df in (left, right)
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        left_batches, right_batches = [], []
        for batch in batches:
            left_batches.append(batch.select(left_columns).filter(batch["is_left"]))
            right_batches.append(
                batch.select(right_columns).filter(pc.invert(batch["is_left"]))
            )
        if any(map(len, left_batches)) and any(map(len, right_batches)):
            yield from kernel(
                *(
                    pa.Table.from_batches(filter(len, side))
                    for side in (left_batches, right_batches)
                )
            )
        del left_batches, right_batches
        pa.default_memory_pool().release_unused()

    combined = left.withColumn("is_left", F.lit(True))
    combined = combined.unionByName(
        right.withColumn("is_left", F.lit(False)), allowMissingColumns=True
    )
    partitioned = combined.repartitionById(n_blocks, F.col("block").cast("int")).drop(
        "block"
    )
    array_columns = {
        name: empty_if_null(name)
        for name, dtype in partitioned.dtypes
        if dtype.startswith("array")
    }
    return partitioned.withColumns(array_columns).mapInArrow(process_partition, schema)


def map_blocks_in_waves(
    left: DataFrame,
    right: DataFrame,
    n_blocks: int,
    kernel: Kernel,
    schema: str,
    n_values: int,
    kept: CheckpointManager,
    replication_factor: int = 1,
) -> DataFrame:
    """Run ``map_blocks`` in waves over about ``n_values`` total vector components, checkpointing results in ``kept``.

    Only one wave's shuffle data is on disk at a time. Both inputs should be cheap to rescan.
    A wave exceeds its budget only to give each core one block. See ``estimate_wave_count`` for ``replication_factor``.
    """
    n_cores = parallelism(left.sparkSession)
    n_waves = estimate_wave_count(n_values, replication_factor)
    blocks_per_wave = n_cores * max(n_blocks // (n_cores * n_waves), 1)

    def run_wave(first_block: int) -> DataFrame:
        wave_size = min(blocks_per_wave, n_blocks - first_block)
        block_offset = F.col("block") - first_block
        sides = (
            df.filter(block_offset.between(0, wave_size - 1)).withColumn(
                "block", block_offset
            )
            for df in (left, right)
        )
        return kept.add(map_blocks(*sides, wave_size, kernel, schema))

    return reduce(DataFrame.union, map(run_wave, range(0, n_blocks, blocks_per_wave)))


def estimate_wave_count(n_values: int, replication_factor: int = 1) -> int:
    """Estimate the number of waves needed to shuffle ``n_values`` vector components.

    ``replication_factor`` is the approximate number of copies of each vector included in ``n_values``.
    """
    return min(n_values // WAVE_VALUES + 1, max(MAX_WAVES, replication_factor))


def pack_blocks(df: DataFrame, n_blocks: int) -> DataFrame:
    """Pack each ``block`` into a few rows, collecting the other columns into arrays. ``unpack_block`` reverses this."""
    columns = [(name, dtype) for name, dtype in df.dtypes if name != "block"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = {
                name: pa.ListArray.from_arrays([0, batch.num_rows], batch[name])
                for name, _ in columns
            }
            yield pa.record_batch({"block": batch["block"][:1]} | arrays)

    schema = ", ".join(
        ["block int", *(f"{name} array<{dtype}>" for name, dtype in columns)]
    )
    return df.repartitionById(n_blocks, "block").mapInArrow(pack, schema)


def unpack_block(packed: pa.Table) -> pa.Table:
    """Flatten a block packed by ``pack_blocks`` back into its original rows."""
    return pa.table(
        {name: pc.list_flatten(packed[name]) for name in packed.column_names}
    )


def empty_if_null(array_column: str) -> Column:
    """Replace null arrays with empty ones. Spark's Arrow writer takes quadratic time on consecutive null arrays."""
    return F.expr(f"coalesce({array_column}, array())")


def hash_bucket(n_buckets: int, *columns: Column | str) -> Column:
    """Hash the column values to a deterministic bucket from 0 to ``n_buckets - 1``."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_buckets)).cast("int")


def estimate_block_count(vectors: DataFrame) -> int:
    """Estimate the number of blocks needed to hold a table's ``features``."""
    n_values = vectors.agg(F.sum(F.size("features"))).first()[0] or 1
    return math.ceil(n_values / BLOCK_VALUES)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def ids_and_matrix(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's ids (its first column) and its ``features`` as a float64 matrix."""
    return block.column(0).to_numpy(), to_matrix(block["features"]).astype(
        np.float64, copy=False
    )


def sorted_ids_and_matrix(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Like ``ids_and_matrix``, but sorted by id. Rows are written chunk by chunk, so the block is copied only once."""
    ids = block.column(0).to_numpy()
    sorted_positions = np.argsort(np.argsort(ids, kind="stable"))
    matrix = np.empty((len(ids), len(block["features"][0])))
    for chunk in filter(len, block["features"].chunks):
        chunk_positions, sorted_positions = np.split(sorted_positions, [len(chunk)])
        matrix[chunk_positions] = to_matrix(chunk)
    return np.sort(ids), matrix


def to_lists(values: np.ndarray, lengths: np.ndarray | None = None) -> pa.ListArray:
    """Convert matrix rows to lists, or split flat ``values`` into lists of the given lengths."""
    if lengths is None:
        lengths = np.full(len(values), values.shape[1])
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values.ravel()
    )


def to_bytes(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize matrix rows to raw bytes. Spark copies binary values in bulk but converts arrays element by element."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix[:1].nbytes
    return pa.Array.from_buffers(
        pa.binary(),
        len(matrix),
        [None, pa.py_buffer(offsets), pa.py_buffer(matrix.ravel())],
    )


def from_bytes(rows: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize rows produced by ``to_bytes`` into a matrix."""
    return np.frombuffer(pa.concat_arrays(rows.chunks).buffers()[2], dtype).reshape(
        len(rows), -1
    )


def iter_row_slices(
    n_rows: int, row_width: int, max_values: int = 2**21
) -> Iterator[slice]:
    """Split ``n_rows`` rows into slices that limit a working array to about ``max_values`` elements."""
    step = max(max_values // max(row_width, 1), 1)
    return (slice(start, min(start + step, n_rows)) for start in range(0, n_rows, step))
