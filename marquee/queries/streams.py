"""Queries that run a streaming job over all messages in the data directory and return its stored output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee import tables
from marquee.operators.ranking import unpack_lists
from marquee.plans.content import read_search_index
from marquee.session import new_scratch_dir
from marquee.sources.store import Store
from marquee.sources.streams import stream_table
from marquee.streaming import log, monitoring, ratings, requests
from marquee.streaming.runner import UNTIL_DRAINED


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    source: tables.Table,
    start_query: Callable[..., StreamingQuery],
) -> Store:
    store = Store.scratch(spark, data_dir)
    start_query(
        stream_table(spark, data_dir, source), store, interval=UNTIL_DRAINED
    ).awaitTermination()
    return store


def forwarded_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating payloads forwarded by the log filter."""
    scratch_dir = new_scratch_dir(spark)
    lines = stream_table(spark, data_dir, tables.SERVER_LOG)
    log.forward_payloads(
        lines, f"{scratch_dir}/payloads", f"{scratch_dir}/progress", UNTIL_DRAINED
    ).awaitTermination()
    return spark.read.schema(tables.RATING_PAYLOADS.schema).parquet(
        f"{scratch_dir}/payloads"
    )


def logged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rating events parsed from the server log."""
    return _run_stream_to_completion(
        spark, data_dir, tables.SERVER_LOG, log.store_logged_events
    ).read_or_empty(log.LOGGED_EVENTS)


def recent_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 40 most recent live ratings."""
    store = _run_stream_to_completion(
        spark, data_dir, tables.RATING_EVENTS, ratings.track_recent_ratings
    )
    recent = unpack_lists(store.read_or_empty(ratings.TRACKED_RECENT), "recent")
    return recent.selectExpr("uid", "rank AS position", "seq", "mid", "score", "ts")


def upserted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rating for each user-movie pair after upserting the live ratings."""
    return _run_stream_to_completion(
        spark, data_dir, tables.RATING_EVENTS, ratings.upsert_ratings
    ).read(tables.RATINGS)


def monthly_hot_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most-rated movies per month, including live ratings."""
    store = _run_stream_to_completion(
        spark, data_dir, tables.RATING_EVENTS, ratings.track_monthly_lists
    )
    return unpack_lists(store.read(tables.MONTHLY_LISTS), "entries")


def live_genre_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest-rated movies per genre, including live ratings."""
    store = _run_stream_to_completion(
        spark, data_dir, tables.RATING_EVENTS, ratings.track_genre_lists
    )
    top_movies = unpack_lists(store.read(tables.GENRE_LISTS)).join(
        store.read(tables.SCORE_TOTALS), "mid"
    )
    return top_movies.selectExpr(
        "genre", "rank", "mid", "score", "n_scores AS n_ratings"
    )


def prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's daily coverage and RMSE on live ratings."""
    store = _run_stream_to_completion(
        spark, data_dir, tables.RATING_EVENTS, monitoring.track_prediction_error
    )
    return monitoring.read_prediction_error(store)


def trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies with the most live ratings, with approximate counts."""
    store = _run_stream_to_completion(
        spark, data_dir, tables.RATING_EVENTS, monitoring.track_trending_movies
    )
    return store.read_or_empty(tables.TRENDING_MOVIES)


def tag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search index entries for the ``tags`` field, including submitted tags."""
    index = read_search_index(
        _run_stream_to_completion(
            spark, data_dir, tables.API_REQUESTS, requests.index_submitted_tags
        )
    )
    return index.with_statistics(index.entries.filter("field = 'tags'")).select(
        "term", "mid", "tf", "dl", "df"
    )


def maintained_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts after applying all sign-ups and genre preference updates."""
    accounts = _run_stream_to_completion(
        spark, data_dir, tables.API_REQUESTS, requests.maintain_accounts
    ).read(tables.ACCOUNTS)
    return accounts.withColumn("pref_genres", F.coalesce("pref_genres", F.array()))
