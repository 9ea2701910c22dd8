"""Test SimHash groups against all-pairs Hamming distances, and probe plans against the pigeonhole principle."""

from itertools import product
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from marquee.llm import hamming, pigeonhole, queries, simhash
from tests.llm.samples import collect_by_id, create_documents_df, read_table_rows


def compute_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    n_shingles = max(len(words) - 2, 1) if words else 0
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in range(n_shingles)
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def find_near_duplicate_pairs(
    fingerprints: dict[int, int], max_distance: int = 3
) -> list[tuple[int, int]]:
    pairs = product(fingerprints.items(), repeat=2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]


def compute_expected_groups(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    fingerprints = {doc_id: compute_fingerprint(text) for doc_id, text in rows}
    component_ids = find_connected_components(
        list(fingerprints), find_near_duplicate_pairs(fingerprints)
    )
    return {
        doc_id: (fingerprint, component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    }


def make_clustered_fingerprints() -> np.ndarray:
    """Generate chains of near-duplicate fingerprints and a large cluster that shares its upper 32 bits."""
    rng = Random(9)
    fingerprints = [rng.getrandbits(64) for _ in range(40)] + [
        rng.getrandbits(32) for _ in range(400)
    ]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(1, 5))
        fingerprints.append(
            rng.choice(fingerprints[-30:]) ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.unique(np.array(fingerprints, np.uint64))


def test_report_matches_all_pairs_comparison(spark, sample_dir):
    expected = compute_expected_groups(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    actual = collect_by_id(queries.near_duplicate_groups(spark, sample_dir))
    assert actual == {
        doc_id: (f"{fingerprint:016x}", component_id)
        for doc_id, (fingerprint, component_id) in expected.items()
    }


@pytest.mark.parametrize(
    "distance, cell_rows", [(0, 1_000), (3, 1_000), (3, 10), (5, 50)]
)
def test_spanning_edges_preserve_connected_components(spark, distance, cell_rows):
    fingerprints = make_clustered_fingerprints().view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = list(
        map(
            tuple,
            hamming.find_spanning_edges(fingerprints_df, distance, cell_rows).collect(),
        )
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints,
        find_near_duplicate_pairs(dict(zip(fingerprints, fingerprints)), distance),
    )


@pytest.mark.parametrize("n_parts", [2, 3, 4])
def test_probe_plans_cover_all_near_duplicates_and_avoid_hot_buckets(n_parts):
    fingerprints = make_clustered_fingerprints()
    partitioning = pigeonhole.Partitioning(
        np.array_split(np.arange(64), n_parts), distance=3
    )
    planner = pigeonhole.ProbePlanner(
        partitioning, partitioning.histograms(fingerprints) * 10_000.0
    )
    probes = {
        (part, int(fingerprint), int(key))
        for part, *columns in planner.probes(fingerprints)
        for fingerprint, key in zip(*columns)
    }
    for a, b in find_near_duplicate_pairs(
        dict(zip(fingerprints.tolist(), fingerprints.tolist()))
    ):
        assert any(
            (part, a, b & int(mask)) in probes
            for part, mask in enumerate(partitioning.masks)
        )
    thresholds = planner.thresholds(fingerprints)
    assert (thresholds.sum(axis=0) == 3 - n_parts + 1).all()
    assert (thresholds[-1, fingerprints < 2**32] == -1).mean() > 0.9


def test_allocation_minimizes_cost():
    costs = np.random.default_rng(3).random((3, 5, 40))
    allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    expected = [
        min(allocations, key=lambda allocation: costs[range(3), allocation, case].sum())
        for case in range(40)
    ]
    assert list(map(tuple, pigeonhole.allocate_min_cost(costs).T)) == expected


def test_partitioning_groups_correlated_bits_and_widens_parts_for_larger_corpora():
    sample = np.random.default_rng(4).integers(0, 2**63, 2_000, np.uint64)
    sample |= (sample & 1) << 63
    small, large = (
        pigeonhole.Partitioning.choose(sample, corpus_size, 3)
        for corpus_size in (10**5, 10**11)
    )
    assert any({0, 63} <= set(part) for part in small.parts)
    assert (len(small.parts), len(large.parts)) == (4, 2)


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = [
        (3, "the same text"),
        (2, "The  same text"),
        (2, "The  same text"),
        (None, "no id"),
        (5, None),
        (6, ""),
    ]
    docs_df = create_documents_df(spark, rows)
    assert sorted(simhash.drop_near_duplicates(docs_df).collect()) == sorted(
        set(docs_df.filter("doc_id IN (2, 5)").collect())
    )
    groups = simhash.find_near_duplicates(docs_df).orderBy("doc_id").collect()
    assert [row.component_id for row in groups] == [None, 2, 2, 2, 5, 5]


def test_handles_empty_table(no_documents):
    assert simhash.drop_near_duplicates(no_documents).isEmpty()
