"""Movie catalog transformations: tags, genres and the details shown with a recommendation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import written_date
from marquee.operators.joins import join_dimension
from marquee.operators.ranking import top_k, top_n

# Genres to build top-N lists for, unless a store specifies its own.
DEFAULT_GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Children",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Film-Noir",
    "Fantasy",
    "Horror",
    "IMAX",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
)

TAG_SEPARATOR = "|"


def deduplicate_movie_lines(movie_lines: DataFrame) -> DataFrame:
    """Deduplicate movies by id, keeping the last input line for each."""
    return top_k(movie_lines, ["mid"], [F.desc("line_id")], 1).drop("line_id", "rank")


def get_distinct_tags(tags: DataFrame) -> DataFrame:
    """Return distinct ``(mid, tag)`` pairs, excluding null tags. Tags are case- and whitespace-sensitive."""
    return tags.filter("tag IS NOT NULL").select("mid", "tag").distinct()


def collect_tag_sets(tags: DataFrame) -> DataFrame:
    """Return ``(mid, tags)`` with each tagged movie's distinct tags as an array sorted by code point."""
    return (
        get_distinct_tags(tags)
        .groupBy("mid")
        .agg(F.sort_array(F.collect_list("tag")).alias("tags"))
    )


def with_tags(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Add each movie's distinct ``tags`` as a delimited string (null if untagged), and their count as ``n_tags``."""
    return movies.join(collect_tag_sets(tags), "mid", "left").select(
        *movies.columns,
        F.array_join("tags", TAG_SEPARATOR).alias("tags"),
        F.coalesce(F.array_size("tags"), F.lit(0)).cast("bigint").alias("n_tags"),
    )


def match_movies_to_genres(movies: DataFrame, genre_list: DataFrame) -> DataFrame:
    """Return ``(genre, mid)`` pairs by case-insensitive substring match on each movie's ``genres``.

    The genre list is inherently small, so it is sent to every task as a single array.
    """
    genres = genre_list.agg(F.collect_list("genre")).scalar()
    movie_genres = movies.filter("genres != ''").select(
        "mid", F.lower("genres").alias("text"), genres.alias("listed")
    )
    return movie_genres.selectExpr(
        "explode(filter(listed, genre -> contains(text, lower(genre)))) AS genre", "mid"
    )


def get_latest_releases(movies: DataFrame, n: int, by_text: bool = False) -> DataFrame:
    """Return ``(mid, issue_date, rank)`` for the ``n`` latest releases. Unparseable dates sort last.

    ``by_text`` sorts the raw date strings lexicographically, which ranks September 1990 above May 2016.
    """
    release_dates = movies.select(
        "mid", "issue", written_date("issue").alias("issue_date")
    )
    return top_n(
        release_dates,
        [F.desc_nulls_last("issue" if by_text else "issue_date"), "mid"],
        n,
    ).drop("issue")


def with_movie_details(
    recs: DataFrame, movies: DataFrame, avg_scores: DataFrame
) -> DataFrame:
    """Enrich ``recs`` with each movie's ``name`` and ``avg_score`` (0 if unrated). Unknown movies are dropped."""
    with_names = join_dimension(recs, movies.select("mid", "name"), ["mid"])
    enriched = join_dimension(
        with_names, avg_scores.select("mid", "avg_score"), ["mid"], "left"
    )
    return enriched.select(
        *recs.columns, "name", F.coalesce("avg_score", F.lit(0.0)).alias("avg_score")
    )
