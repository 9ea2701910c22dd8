"""Queries that resolve logged API lookup requests against the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import catalog, lookups, statistics
from marquee.operators.joins import join_dimension
from marquee.operators.submissions import filter_by_route
from marquee.sources.folders import read_tables
from marquee.tables import (
    ACCOUNTS,
    API_REQUESTS,
    MOVIE_NEIGHBORS,
    MOVIE_TAGS,
    MOVIES,
    RATINGS,
)


def movie_info_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the details and average score of each requested movie."""
    requests, movies, ratings = read_tables(
        spark, data_dir, API_REQUESTS, MOVIES, RATINGS
    )
    request_counts = (
        filter_by_route(requests, "info")
        .filter("mid IS NOT NULL")
        .groupBy("mid")
        .agg(F.count("*").alias("n_requests"))
    )
    return lookups.find_movies(
        request_counts, movies, statistics.compute_average_scores(ratings)
    )


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie's top ``num`` deployed neighbors for each request, with their details."""
    requests, neighbors, movies, ratings = read_tables(
        spark, data_dir, API_REQUESTS, MOVIE_NEIGHBORS, MOVIES, RATINGS
    )
    similarity_requests = filter_by_route(requests, "same").selectExpr(
        "request_id", "mid AS src_mid", "num"
    )
    top_neighbors = lookups.similar_movies(similarity_requests, neighbors).select(
        "request_id", "src_mid", "rank", "mid", "score"
    )
    return catalog.with_movie_details(
        top_neighbors, movies, statistics.compute_average_scores(ratings)
    )


def rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that each requesting user has rated."""
    requests, accounts, ratings, movies = read_tables(
        spark, data_dir, API_REQUESTS, ACCOUNTS, RATINGS, MOVIES
    )
    return lookups.rated_movies(
        lookups.named_accounts(filter_by_route(requests, "myrate"), accounts),
        ratings,
        movies,
    )


def rating_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the user's rating of the movie for each request, flagging whether one exists."""
    requests, ratings = read_tables(spark, data_dir, API_REQUESTS, RATINGS)
    return lookups.find_ratings(
        filter_by_route(requests, "rating").select("request_id", "uid", "mid"), ratings
    )


def tag_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag rows for each requested movie and each requested user-movie pair."""
    requests, accounts, tags = read_tables(
        spark, data_dir, API_REQUESTS, ACCOUNTS, MOVIE_TAGS
    )
    movie_requests = (
        filter_by_route(requests, "tag")
        .selectExpr("route", "string(NULL) AS username", "mid")
        .distinct()
    )
    user_requests = (
        filter_by_route(requests, "mytag").select("route", "username", "mid").distinct()
    )
    user_requests = join_dimension(
        user_requests, accounts.select("username", "uid"), ["username"]
    )
    matched_tags = lookups.find_tags(movie_requests, tags).unionByName(
        lookups.find_tags(user_requests, tags)
    )
    return matched_tags.select("route", "username", "mid", "uid", "tag", "ts")


def account_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the account for each request by username or user ID."""
    requests, accounts = read_tables(spark, data_dir, API_REQUESTS, ACCOUNTS)
    return lookups.find_accounts(filter_by_route(requests, "user"), accounts)
