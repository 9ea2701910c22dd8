"""Test that the working memory of the cell search does not grow with the number of probes."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from marquee.operators import blocks, cells


def test_probe_assignment_uses_bounded_memory():
    rng = np.random.default_rng(0)
    centroids = SimpleNamespace(value=rng.normal(size=(4, 2_000)))
    queries = pa.record_batch(
        {
            "query": np.arange(10_000),
            "features": blocks.to_lists(rng.normal(size=(10_000, 4))),
        }
    )
    tracemalloc.start()
    n_probes = sum(
        len(batch["cells"].flatten())
        for batch in cells._assign_probe_groups(centroids, 1_000, 3, [queries])
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_probes == 10_000_000 and peak_bytes < 2 * n_probes


def test_multi_batch_block_is_sorted_by_id():
    batches = [
        pa.table({"mid": mids, "features": [[mid, -mid] for mid in mids]})
        for mids in ([5, 1], [3], [4, 2])
    ]
    mids, matrix = blocks.sorted_ids_and_matrix(pa.concat_tables(batches))
    assert mids.tolist() == [1, 2, 3, 4, 5] and matrix.tolist() == [
        [mid, -mid] for mid in range(1, 6)
    ]
