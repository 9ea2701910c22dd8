"""Checks on stored tables: orphans, repeats, off-scale scores, and whether a copy equals its source."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import lookup
from marquee.operators.ratings import PAIR
from marquee.operators.statistics import HALF_STARS

CHECKS_BY_TABLE = {
    "ratings": [
        "rating_unknown_movie",
        "rating_without_account",
        "rating_bad_score",
        "rating_repeated_pair",
    ],
    "movie_tags": ["tag_unknown_movie"],
    "accounts": ["account_shared_uid"],
    "movies": ["movie_unrated", "movie_without_neighbors"],
}


def integrity_failures(
    ratings: DataFrame,
    tags: DataFrame,
    movies: DataFrame,
    accounts: DataFrame,
    neighbors: DataFrame,
) -> DataFrame:
    """The rows that fail each check, with ``check_name``. One entry stands for ``n_rows`` equal rows.

    ``label`` holds a row's text: the tag, the username or the movie's name.
    """
    catalog = movies.selectExpr("mid", "name AS label")
    holders = accounts.groupBy("uid").agg(F.count("*").alias("n_holders"))
    names = accounts.selectExpr("uid", "ts", "username AS label")
    failures = {
        "rating_repeated_pair": _later_rows_of_pairs(ratings),
        "tag_unknown_movie": lookup(
            tags.withColumnRenamed("tag", "label"),
            movies.select("mid"),
            ["mid"],
            "left_anti",
        ),
        "account_shared_uid": lookup(
            names, holders.filter("n_holders > 1"), ["uid"], "left_semi"
        ),
        "movie_unrated": catalog.join(
            ratings.select("mid").distinct(), "mid", "left_anti"
        ),
        "movie_without_neighbors": catalog.join(
            neighbors.selectExpr("src_mid AS mid").distinct(), "mid", "left_anti"
        ),
    }
    named = [
        rows.withColumn("check_name", F.lit(name)) for name, rows in failures.items()
    ]
    named.append(_faulty_ratings(ratings, movies, holders))
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), named
    ).fillna({"n_rows": 1})


def _faulty_ratings(
    ratings: DataFrame, movies: DataFrame, holders: DataFrame
) -> DataFrame:
    """The three checks on single ratings, in one pass over them."""
    with_movie = lookup(
        ratings, movies.selectExpr("mid", "true AS is_listed"), ["mid"], "left"
    )
    failed = F.array(
        F.when(F.isnull("is_listed"), "rating_unknown_movie"),
        F.when(F.isnull("n_holders"), "rating_without_account"),
        F.when(
            F.isnull("score") | ~F.col("score").isin(HALF_STARS), "rating_bad_score"
        ),
    )
    checked = lookup(with_movie, holders, ["uid"], "left")
    return checked.select(
        *ratings.columns, F.explode(failed).alias("check_name")
    ).filter("check_name IS NOT NULL")


def _later_rows_of_pairs(ratings: DataFrame) -> DataFrame:
    """All rows of a user and movie but the earliest. Equal rows are counted, so no task numbers them."""
    row = F.struct("ts", "score")
    repeated = (
        ratings.groupBy(PAIR)
        .agg(F.count("*").alias("n"), F.min(row).alias("earliest"))
        .filter("n > 1")
    )
    counted = (
        lookup(ratings, repeated, PAIR)
        .groupBy(*PAIR, row.alias("row"), "earliest")
        .count()
    )
    return counted.selectExpr(
        *PAIR, "row.*", "count - int(row <=> earliest) AS n_rows"
    ).filter("n_rows > 0")


def integrity_summary(failures: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``(check_name, n_checked, n_failed)`` for every check, given the checked tables by name."""
    checked = [
        tables[name]
        .groupBy()
        .count()
        .select(F.explode(F.lit(checks)).alias("check_name"), "count")
        for name, checks in CHECKS_BY_TABLE.items()
    ]
    failed = failures.groupBy("check_name").agg(F.sum("n_rows").alias("n_failed"))
    summary = reduce(DataFrame.unionByName, checked).join(failed, "check_name", "left")
    return summary.selectExpr(
        "check_name", "count AS n_checked", "coalesce(n_failed, 0) AS n_failed"
    )


def differing_rows(source: DataFrame, copy: DataFrame) -> DataFrame:
    """The rows that two tables hold a different number of times, with the source's ``surplus``."""
    signed = source.withColumn("surplus", F.lit(1)).unionByName(
        copy.withColumn("surplus", F.lit(-1))
    )
    return (
        signed.groupBy(source.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
    )


def column_profile(table: DataFrame) -> DataFrame:
    """``(column_name, n_rows, n_null, n_distinct)`` for each column, with exact counts."""
    figures = [
        f"struct('{name}' AS column_name, count(*) AS n_rows, count_if(`{name}` IS NULL) AS n_null, "
        f"count(DISTINCT `{name}`) AS n_distinct)"
        for name in table.columns
    ]
    return table.selectExpr(f"array({', '.join(figures)}) AS columns").select(
        F.inline("columns")
    )
