"""Test that write requests are applied to the stored tables exactly once."""

import pytest

from marquee import tables
from marquee.operators import ratings
from marquee.plans import changes
from marquee.sources.store import Store
from tests.support import (
    assert_rows_equal,
    create_df,
    make_request,
    collect_sorted_rows,
    write_tables,
)

JOBS = {
    changes.apply_ratings: (
        "rate",
        [tables.RATINGS, tables.RATING_LOG, changes.SUBMITTED_RECENT],
    ),
    changes.apply_tags: ("newtag", [tables.MOVIE_TAGS, tables.SEARCH_DOCUMENTS]),
    changes.apply_signups: ("register", [tables.ACCOUNTS]),
    changes.apply_choices: ("pref", [tables.ACCOUNTS]),
}


@pytest.fixture
def small_store(spark, tmp_path):
    rows_by_table = {
        tables.ACCOUNTS: [("ann", 7, True, 0, None)],
        tables.RATINGS: [(7, 1, 2.0, 100), (7, 2, 1.0, 100), (7, 2, 1.0, 100)],
        tables.MOVIES: [(1, "Star Fleet", *[None] * 8)],
        tables.MOVIE_TAGS: [
            (7, 1, "twist", 100),
            (7, 1, "twist", 101),
            (7, 1, "Twist", 102),
        ],
    }
    return Store.scratch(spark, write_tables(tmp_path, rows_by_table))


def journal(spark, *requests):
    return create_df(spark, tables.API_REQUESTS, requests)


def test_rating_after_delete_ignores_previous_scores(spark, small_store):
    changes.apply_ratings(
        small_store,
        journal(spark, make_request(1, 200_000, "rate", "ann", mid=1, score=9.0)),
    )
    changes.apply_removals(
        small_store,
        journal(spark, make_request(2, 250_000, "remove_rating", uid=7, mid=1)),
    )
    changes.apply_ratings(
        small_store,
        journal(spark, make_request(3, 300_000, "rate", "ann", mid=1, score=2.0)),
    )
    assert_rows_equal(
        small_store.read(tables.RATINGS, by="mid").filter("mid = 1"), [(7, 1, 1.0, 300)]
    )


def test_deletes_count_all_matching_rows_and_do_not_cascade(spark, small_store):
    requests = journal(
        spark,
        make_request(1, 0, "remove_movie", mid=1),
        make_request(2, 0, "remove_user", "ann"),
        make_request(3, 0, "remove_rating", uid=7, mid=2),
        make_request(4, 0, "remove_tag", uid=7, mid=1, arg="twist"),
    )
    assert changes.apply_removals(small_store, requests) == {
        "movies": 1,
        "ratings": 2,
        "movie_tags": 2,
        "accounts": 1,
    }
    assert not any(changes.apply_removals(small_store, requests).values())
    assert_rows_equal(small_store.read(tables.RATINGS), [(7, 1, 2.0, 100)])
    assert_rows_equal(small_store.read(tables.MOVIE_TAGS), [(7, 1, "Twist", 102)])


def test_recent_ratings_include_late_events_only_if_recent_enough(spark):
    def create_events_df(timestamps):
        return ratings.messages_to_events(
            create_df(
                spark, tables.RATING_EVENTS, [(ts, 7, 1, 4.0, ts) for ts in timestamps]
            )
        )

    existing_df = ratings.recent_ratings(create_events_df(range(0, 82, 2)))
    merged_df = ratings.recent_ratings(create_events_df([1, 79, 80]), existing_df)
    assert collect_sorted_rows(merged_df.select("recent.ts")) == [
        ([80, 79, *range(78, 2, -2)],)
    ]
