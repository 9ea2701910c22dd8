"""Test that responses served from the stored lists, statistics and index match a full recomputation."""

from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from marquee import tables
from marquee.plans import model
from marquee.queries import shared_sql
from marquee.sources.store import Store
from tests.support import (
    assert_rows_equal,
    create_df,
    query_sorted_rows,
    query_arrow_table,
)


def rank_by_score(scores, above):
    ranked = sorted(
        (-round(float(score), 9), mid)
        for mid, score in scores.items()
        if round(score, 9) > above
    )
    return [(mid, -score) for score, mid in ranked]


def compute_expected_responses(folder, users, movies):
    unit_vectors = {
        mid: vector / np.linalg.norm(vector)
        for mid, vector in movies.items()
        if vector.any()
    }
    accounts = {
        username: (uid, genres)
        for username, uid, _, _, genres in query_sorted_rows(folder, "FROM accounts")
    }
    details = {
        mid: rest
        for mid, *rest in query_sorted_rows(
            folder, f"FROM {shared_sql.with_movie_details('(SELECT mid FROM movies)')}"
        )
    }
    counts_sql = f"SELECT mid, count(*)::DOUBLE AS n, {shared_sql.YEARMONTH} FROM ratings GROUP BY ALL"
    popular_movies = [
        (row["mid"], row["n"])
        for row in query_arrow_table(
            folder, f"{counts_sql} ORDER BY 3 DESC, 2 DESC, 1"
        ).to_pylist()
    ]
    scores_by_genre = defaultdict(dict)
    for genre, mid, score, _ in query_sorted_rows(
        folder, f"FROM {shared_sql.GENRE_SCORES}"
    ):
        scores_by_genre[genre][mid] = score

    def get_ranked_candidates(route, username, mid):
        uid, genres = accounts.get(username, (None, None))
        if route == "same" and mid in unit_vectors:
            return "neighbors", rank_by_score(
                {
                    other: unit_vectors[mid] @ unit_vectors[other]
                    for other in unit_vectors.keys() - {mid}
                },
                0.6,
            )
        if route != "wish":
            return "chart", popular_movies if route == "hot" else []
        if personalized := uid in users and rank_by_score(
            {other: users[uid] @ movies[other] for other in movies}, 0
        ):
            return "model", personalized[:20]
        genre = (genres[uid % len(genres)] or "").split(" ")[0] if genres else None
        return "genre", rank_by_score(scores_by_genre[genre], -np.inf)[:10]

    for request_id, _, route, username, _, mid, _, num, _ in query_sorted_rows(
        folder, "FROM api_requests WHERE num >= 1"
    ):
        (source, candidates), served_mids = (
            get_ranked_candidates(route, username, mid),
            set(),
        )
        for rank, (candidate_mid, score) in enumerate(candidates[:num], 1):
            if candidate_mid in details and candidate_mid not in served_mids:
                served_mids.add(candidate_mid)
                yield request_id, route, rank, candidate_mid, source, score, *details[
                    candidate_mid
                ]


def test_stores_all_neighbor_lists_for_large_catalog(spark):
    store = Store.scratch(spark)
    vectors = np.random.default_rng(0).normal(size=(10_500, 16))
    with store.update() as update:
        model.write_movie_lists(
            update, create_df(spark, tables.MOVIE_FACTORS, list(enumerate(vectors)))
        )
    stored_df = store.read(tables.MOVIE_LISTS)
    assert (
        stored_df.filter("size(mids) > 0").select("src_mid").distinct().count()
        == stored_df.count()
        == len(vectors)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    sample_mids = range(0, len(vectors), 1_000)
    pairs = [
        (a, b, float(score))
        for a in sample_mids
        for b, score in enumerate(unit_vectors @ unit_vectors[a])
        if a != b and score > 0.6
    ]
    assert_rows_equal(
        model.read_movie_lists(
            store, create_df(spark, "mid bigint", [(mid,) for mid in sample_mids])
        ),
        pairs,
    )


def test_dense_neighbor_lists_are_stored_compactly(spark):
    store = Store.scratch(spark)
    vectors = np.random.default_rng(0).normal(3, size=(1_500, 16))
    with store.update() as update:
        model.write_movie_lists(
            update, create_df(spark, tables.MOVIE_FACTORS, list(enumerate(vectors)))
        )
    stored_df = store.read(tables.MOVIE_LISTS)
    n_bytes = sum(
        Path(urlparse(path).path).stat().st_size for path in stored_df.inputFiles()
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    n_pairs = (unit_vectors @ unit_vectors.T > 0.6).sum() - len(unit_vectors)
    assert (
        stored_df.selectExpr("sum(size(mids))").first()[0] == n_pairs
        and n_bytes < 5 * n_pairs
    )
