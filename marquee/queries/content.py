"""Content-based movie similarity by genre, or by cast, directors and tags."""

from pyspark.sql import DataFrame, SparkSession

from marquee import tables
from marquee.operators import content
from marquee.plans.content import refresh_content_lists
from marquee.session import checkpoint
from marquee.sources.folders import read_table, read_tables
from marquee.sources.store import Store


def genre_term_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's genre term counts, hashed into 50 buckets."""
    return content.with_buckets(
        content.genre_term_counts(read_table(spark, data_dir, tables.MOVIES))
    )


def genre_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF weights of each movie's genre terms."""
    movies = read_table(spark, data_dir, tables.MOVIES)
    return content.with_tfidf(content.genre_term_counts(movies), movies)


def content_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every movie's full list of movies with similar genres, and return a summary of each list."""
    store = Store.scratch(spark, data_dir)
    refresh_content_lists(store)
    return content.content_list_summaries(
        store.read(tables.GENRE_PROFILES), store.read(tables.SIMILAR_PROFILES)
    )


def content_top_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's 20 nearest neighbors by genre."""
    movie_profiles = checkpoint(
        content.genre_profiles(read_table(spark, data_dir, tables.MOVIES))
    )
    return content.top_content_neighbors(
        movie_profiles, content.profile_matches(movie_profiles)
    )


def hashed_genre_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``content_top_neighbors`` with feature hashing, where colliding terms count as one feature."""
    movie_profiles = checkpoint(
        content.genre_profiles(
            read_table(spark, data_dir, tables.MOVIES), content.HASH_BUCKETS
        )
    )
    return content.top_content_neighbors(
        movie_profiles, content.profile_matches(movie_profiles)
    )


def credit_and_tag_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's 20 nearest neighbors by cast, directors and user tags."""
    movies, tags = read_tables(spark, data_dir, tables.MOVIES, tables.MOVIE_TAGS)
    return content.tfidf_neighbors(content.credit_and_tag_counts(movies, tags), movies)
