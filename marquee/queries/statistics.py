"""Rating statistics and movie rankings."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marquee import tables
from marquee.operators import catalog, statistics
from marquee.operators.ranking import unpack_lists
from marquee.plans.statistics import refresh_statistics, update_score_totals
from marquee.session import checkpoint
from marquee.sources.folders import read_tables
from marquee.sources.store import Store

CHART_LENGTH = 100


def rating_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four statistics tables and return their union."""
    store = Store.scratch(spark, data_dir)
    refresh_statistics(store)
    return union_statistics(store)


def union_statistics(store: Store) -> DataFrame:
    """Union the four stored statistics tables into ``(stat, bucket, mid, value, rank)`` rows."""
    stat_dfs = [
        store.read(tables.RATING_COUNTS).selectExpr(
            "'count'", "'all'", "mid", "double(n_ratings)", "int(NULL)"
        ),
        store.read(tables.MONTHLY_COUNTS).selectExpr(
            "'monthly'", "string(yearmonth)", "mid", "n_ratings", "NULL"
        ),
        store.read(tables.AVERAGES).selectExpr(
            "'average'", "'all'", "mid", "avg_score", "NULL"
        ),
        unpack_lists(store.read(tables.GENRE_LISTS)).selectExpr(
            "'genre_top'", "genre", "mid", "score", "rank"
        ),
    ]
    return reduce(DataFrame.union, stat_dfs).toDF(
        "stat", "bucket", "mid", "value", "rank"
    )


def incremental_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the live events into the stored totals as one batch and return per-movie counts and averages."""
    store = Store.scratch(spark, data_dir)
    update_score_totals(store, store.read(tables.RATING_EVENTS))
    metric_exprs = [
        "n_scores AS n_ratings",
        "score_sum / n_scores AS avg_score",
        "n_inserted",
        "n_updated",
    ]
    return store.read(tables.SCORE_TOTALS).selectExpr("mid", *metric_exprs)


def genre_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies in each listed genre."""
    return catalog.match_movies_to_genres(
        *read_tables(spark, data_dir, tables.MOVIES, tables.GENRE_LIST)
    )


def genre_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest-rated movies per genre, with their titles."""
    movies, ratings = read_tables(spark, data_dir, tables.MOVIES, tables.RATINGS)
    top_movies = statistics.rank_movies_by_genre(
        genre_members(spark, data_dir), statistics.compute_average_scores(ratings)
    )
    return top_movies.join(movies, "mid").select(
        "genre", "rank", "mid", "name", "score", "n_scores"
    )


def hot_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most-rated movies of the latest month, filling any remaining ranks from earlier months."""
    movies, ratings = read_tables(spark, data_dir, tables.MOVIES, tables.RATINGS)
    monthly_totals = checkpoint(statistics.compute_monthly_totals(ratings))
    top_movies = statistics.rank_hot_movies(monthly_totals, CHART_LENGTH).select(
        "rank", "mid", "yearmonth", "n_ratings"
    )
    return catalog.with_movie_details(
        top_movies,
        movies,
        statistics.compute_averages_from_totals(
            statistics.compute_movie_totals(monthly_totals)
        ),
    )


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies with the most ratings of all time."""
    movies, ratings = read_tables(spark, data_dir, tables.MOVIES, tables.RATINGS)
    totals = checkpoint(statistics.compute_rating_totals(ratings))
    top_movies = statistics.rank_most_rated(totals, CHART_LENGTH).select(
        "rank", "mid", "n_ratings"
    )
    return catalog.with_movie_details(
        top_movies, movies, statistics.compute_averages_from_totals(totals)
    )


def newest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently released movies."""
    movies, ratings = read_tables(spark, data_dir, tables.MOVIES, tables.RATINGS)
    latest_releases = catalog.get_latest_releases(movies, CHART_LENGTH).select(
        "rank", "mid", "issue_date"
    )
    return catalog.with_movie_details(
        latest_releases,
        movies,
        statistics.compute_average_scores(
            ratings.join(latest_releases, "mid", "left_semi")
        ),
    )


def rating_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each registered user's ratings in 10 half-star buckets."""
    return statistics.compute_rating_histograms(
        *read_tables(spark, data_dir, tables.RATINGS, tables.ACCOUNTS)
    )


def genre_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each genre's distinct rater count per month, per year and overall."""
    (ratings,) = read_tables(spark, data_dir, tables.RATINGS)
    return statistics.estimate_genre_audiences(ratings, genre_members(spark, data_dir))
