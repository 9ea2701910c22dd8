"""Connect fingerprints within a Hamming distance threshold without materializing every matching pair.

Each fingerprint is indexed by its value in each bit partition and probes the values listed in its probe plan.
Tasks match probes to index entries, verify the distance, and emit only a spanning forest of the matches.
Skewed keys are salted into a grid of cells to bound how much of any one key a task receives.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrays import batch_slices_by_size, concat_ranges
from marquee.llm.fitting import sample_rows, sum_batch_matrices
from marquee.llm.pigeonhole import SEGMENT_BITS, Partitioning, ProbePlanner
from marquee.operators.blocks import hash_bucket
from marquee.operators.graph import merge_roots
from marquee.operators.joins import join_dimension
from marquee.session import parallelism, materialize

# Number of fingerprints sampled to choose the bit partitioning.
SAMPLE_FINGERPRINTS = 4_096

# Approximate maximum number of index entries per cell. The same limit applies to probes.
CELL_ROWS = 2_048

_ROWS_PER_TASK = 2**20
_PAIRS_PER_BATCH = 2**21


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have a single ``fingerprint`` column of distinct values. It is scanned several times.
    """
    n_fingerprints = fingerprints.count()
    sample = sample_rows(fingerprints, SAMPLE_FINGERPRINTS)
    partitioning = Partitioning.choose(
        _fingerprints_as_uint64(sample), n_fingerprints, max_distance
    )
    shape = (2**SEGMENT_BITS, len(partitioning.segments))
    histograms = sum_batch_matrices(
        fingerprints,
        lambda batch: [partitioning.histograms(_fingerprints_as_uint64(batch))],
        shape,
    )
    planner = ProbePlanner(partitioning, histograms)

    def generate_entries_and_probes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for hashes in map(_fingerprints_as_uint64, batches):
            yield from (
                _rows(part, hashes, hashes & mask, False)
                for part, mask in enumerate(partitioning.masks)
            )
            yield from (_rows(*probes, True) for probes in planner.probes(hashes))

    rows = fingerprints.mapInArrow(
        generate_entries_and_probes,
        "part int, fingerprint bigint, value bigint, is_probe boolean",
    )
    rows = materialize(
        rows.select(F.xxhash64("part", "value").alias("key"), "fingerprint", "is_probe")
    )
    n_tasks = max(
        math.ceil(rows.count() / _ROWS_PER_TASK), parallelism(fingerprints.sparkSession)
    )
    cells = _assign_grid_cells(rows, cell_rows).withColumn(
        "task", hash_bucket(n_tasks, "cell")
    )
    tasks = cells.repartitionById(n_tasks, "task").groupBy("task")
    return tasks.applyInArrow(
        lambda task_rows: _verify_candidates(task_rows, max_distance),
        "a bigint, b bigint",
    )


def _assign_grid_cells(rows: DataFrame, cell_rows: int) -> DataFrame:
    """Return ``(cell, fingerprint, is_probe)``, salting skewed keys across a grid of cells.

    Each probe is replicated across one grid row, and each index entry across one grid column.
    """
    is_probe = F.col("is_probe")
    sides = {"n_rows": is_probe, "n_columns": ~is_probe}
    grid_sizes = rows.groupBy("key").agg(
        *(
            F.ceil(F.count_if(side) / cell_rows).alias(name)
            for name, side in sides.items()
        )
    )
    skewed_keys = materialize(grid_sizes.filter("n_rows > 1 OR n_columns > 1"))
    with_grid_size = (
        join_dimension(rows, skewed_keys, ["key"], "left")
        .fillna(1, list(sides))
        .filter("n_rows > 0 AND n_columns > 0")
    )

    def explode_salts(size_col: str) -> Column:
        salt = F.array(F.pmod(F.xxhash64("fingerprint"), size_col))
        return F.explode(
            F.when(sides[size_col], salt).otherwise(
                F.sequence(F.lit(0), F.col(size_col) - 1)
            )
        )

    salted = with_grid_size.withColumn("row", explode_salts("n_rows")).withColumn(
        "column", explode_salts("n_columns")
    )
    return salted.select(
        F.xxhash64("key", "row", "column").alias("cell"), "fingerprint", "is_probe"
    )


def _verify_candidates(rows: pa.Table, max_distance: int) -> pa.Table:
    """Compare each probe with the index entries in its cell and link each match to its union-find root."""
    rows = rows.sort_by("cell")
    cells = rows["cell"].to_numpy()
    is_probe = rows["is_probe"].to_numpy()
    fingerprints, nodes = np.unique(_fingerprints_as_uint64(rows), return_inverse=True)
    probes = nodes[is_probe]
    entries = nodes[~is_probe]
    starts, ends = (
        np.searchsorted(cells[~is_probe], cells[is_probe], side)
        for side in ("left", "right")
    )

    roots = np.arange(len(fingerprints))
    n_candidates = ends - starts
    for batch in batch_slices_by_size(n_candidates, _PAIRS_PER_BATCH):
        a = np.repeat(probes[batch], n_candidates[batch])
        b = entries[concat_ranges(starts[batch], n_candidates[batch])]
        is_new_edge = (
            np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
        ) & (roots[a] != roots[b])
        roots = merge_roots(roots, a[is_new_edge], b[is_new_edge])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    signed = fingerprints.view(np.int64)
    return pa.table({"a": signed[non_roots], "b": signed[roots[non_roots]]})


def _fingerprints_as_uint64(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _rows(
    part: int, fingerprints: np.ndarray, values: np.ndarray, is_probe: bool
) -> pa.RecordBatch:
    n = len(values)
    columns = [
        np.full(n, part, np.int32),
        fingerprints.view(np.int64),
        values.view(np.int64),
        np.full(n, is_probe),
    ]
    return pa.record_batch(columns, ["part", "fingerprint", "value", "is_probe"])
