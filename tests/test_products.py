"""Test that tiled dot product filtering returns exactly the same entries as a full matrix multiplication."""

import numpy as np
import pytest

from marquee.operators import blocks, products, vectors


def get_actual_entries(*args):
    return [
        entry
        for _, matches in products.find_top_dot_products(*args)
        for entry in zip(*matches)
    ]


def get_expected_top_k_entries(scores, k, above):
    top_k_indices = np.argsort(-scores, kind="stable")[:, :k]
    entries = [
        (row, column, scores[row, column])
        for (row, _), column in np.ndenumerate(top_k_indices)
    ]
    return [entry for entry in entries if entry[2] > above]


def test_small_k_on_large_block_avoids_full_row_scoring(monkeypatch):
    monkeypatch.setattr(
        products._CandidateFilter, "_whole", lambda *_: pytest.fail("made whole rows")
    )
    left, right = (
        np.random.default_rng(n).integers(-999, 999, (n, 6)) / 8 for n in (600, 4_103)
    )
    assert get_actual_entries(left, right, 0.0, 3) == get_expected_top_k_entries(
        left @ right.T, 3, 0.0
    )


@pytest.mark.parametrize("spread", [2, 999])
def test_tiling_handles_ties_exclusions_and_trailing_columns(spread):
    rng = np.random.default_rng(0)
    left, right = (rng.integers(-spread, spread, (n, 6)) / 8 for n in (12, 5_127))
    left[0], right[-1], right[-2] = 0, 3 * left[1], 3 * left[2]
    scores = left @ right.T
    is_excluded = (scores >= np.sort(scores)[:, [-3]]) & (np.arange(12)[:, None] >= 2)
    excluded = blocks.to_lists(np.nonzero(is_excluded)[1], is_excluded.sum(axis=1))
    assert get_actual_entries(
        left, right, 0.0, 5, excluded
    ) == get_expected_top_k_entries(np.where(is_excluded, -np.inf, scores), 5, 0.0)


def test_zero_vectors_avoid_full_row_scoring(monkeypatch):
    monkeypatch.setattr(
        products._CandidateFilter, "_whole", lambda *_: pytest.fail("made whole rows")
    )
    left, right = (
        np.random.default_rng(n).integers(-999, 999, (n, 6)) / 8 for n in (130, 6_200)
    )
    left[::2] = 0
    assert get_actual_entries(left, right, 0.0, 3) == get_expected_top_k_entries(
        left @ right.T, 3, 0.0
    )


@pytest.mark.parametrize(
    "n_columns, above", [(1_030, 0.0), (2_048, -1.0), (6_200, -np.inf)]
)
def test_tiling_handles_any_column_count_and_threshold(n_columns, above):
    left, right = (
        np.random.default_rng(n).integers(-999, 999, (n, 6)) / 8
        for n in (65, n_columns)
    )
    left[:9] = 0
    assert get_actual_entries(left, right, above, 1) == get_expected_top_k_entries(
        left @ right.T, 1, above
    )


def test_task_count_is_rounded_up_to_use_all_cores(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_VALUES", 10)
    users, movies = (
        spark.range(n).selectExpr("id", "array(1d) AS features") for n in (50, 10)
    )
    assert vectors._Grid.fitting(users, movies) == (8, 1)


def test_tile_matmul_is_large_enough_to_amortize_operand_copies(monkeypatch):
    original_matmul, tile_dims = np.matmul, []
    left, right = (
        np.random.default_rng(n).integers(-999, 999, (n, 6)) / 8 for n in (512, 4_103)
    )

    def spy_matmul(a, b, out):
        if b.ndim == 2:
            tile_dims.extend(out.shape[-2:])
        return original_matmul(a, b, out=out)

    monkeypatch.setattr(np, "matmul", spy_matmul)
    assert get_actual_entries(left, right, 0.0, 3) == get_expected_top_k_entries(
        left @ right.T, 3, 0.0
    )
    assert min(tile_dims) >= 256
