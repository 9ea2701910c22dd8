"""Validate and apply requests from the web service's journal that change ratings and tags, or delete rows.

Validated requests have a ``reason`` column with the rejection reason, or null if they were accepted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import millis_to_seconds
from marquee.functions.numbers import finite_or_null
from marquee.operators.catalog import TAG_SEPARATOR
from marquee.operators.joins import join_dimension, prune_by_keys
from marquee.operators.ranking import collect_sorted_list

# Requests are applied in event-time order, regardless of arrival order.
REQUEST_ORDER = ("ts_ms", "request_id")


def filter_by_route(requests: DataFrame, *routes: str) -> DataFrame:
    """Keep the requests to the given routes."""
    return requests.filter(F.col("route").isin(*routes))


def filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NULL").drop("reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NOT NULL")


def rejection_reason() -> Column:
    """Return a request's rejection reason, given its ``uid``. Score range and movie existence are not checked."""
    return (
        F.when(F.isnull("uid"), "unknown_user")
        .when(F.expr("route IN ('rate', 'newtag') AND mid IS NULL"), "no_movie")
        .when(F.expr("route IN ('newtag', 'pref') AND arg IS NULL"), "no_text")
        .when(
            (F.col("route") == "rate") & F.isnull(finite_or_null("score")), "bad_score"
        )
    )


def validate_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Validate rating, tag or genre preference requests, resolving ``uid`` by exact username match."""
    uid_lookup = prune_by_keys(accounts.select("username", "uid"), requests, "username")
    with_uid = join_dimension(requests.drop("uid"), uid_lookup, ["username"], "left")
    return with_uid.withColumn("reason", rejection_reason())


def score_to_stars() -> Column:
    """Convert a submitted ten-point ``score`` to stars, rounded half away from zero to two decimals."""
    return F.round(F.col("score") / 2, 2)


def requests_to_events(rating_requests: DataFrame) -> DataFrame:
    """Convert accepted ten-point rating requests to events."""
    return rating_requests.select(
        F.col("request_id").alias("seq"),
        "uid",
        "mid",
        score_to_stars().alias("score"),
        millis_to_seconds(F.col("ts_ms")).alias("ts"),
        F.expr("int(pmod(ts_ms, 1000)) AS millis"),
    )


def requests_to_tags(tag_requests: DataFrame) -> DataFrame:
    """Convert accepted tag requests to rows of the tag table."""
    return tag_requests.select(
        "uid",
        "mid",
        F.col("arg").alias("tag"),
        millis_to_seconds(F.col("ts_ms")).alias("ts"),
    )


def append_document_tags(
    documents: DataFrame, tag_requests: DataFrame, previous_requests: DataFrame
) -> DataFrame:
    """Append accepted tags to search documents, keeping duplicates, and return the affected documents.

    If a document's text still ends with the tags from ``previous_requests``, old and new tags are merged in
    request order.
    """
    requests = tag_requests.withColumn("is_new", F.lit(True)).unionByName(
        previous_requests.withColumn("is_new", F.lit(False))
    )
    tags_by_movie = requests.groupBy("mid").agg(
        collect_sorted_list(F.struct("arg", "is_new"), *REQUEST_ORDER).alias("added")
    )
    new_tags = F.expr("filter(added, tag -> tag.is_new).arg")
    old_tags = F.expr("filter(added, tag -> NOT tag.is_new).arg")
    suffix = F.array_join(old_tags, TAG_SEPARATOR)
    prefix = F.left(F.col("tags"), F.length("tags") - F.length(suffix))
    reordered = F.concat(prefix, F.array_join("added.arg", TAG_SEPARATOR))
    updated_tags = F.when(
        (F.size(old_tags) > 0) & F.col("tags").endswith(suffix), reordered
    )
    updated_tags = updated_tags.otherwise(F.concat_ws(TAG_SEPARATOR, "tags", new_tags))
    return (
        documents.join(tags_by_movie, "mid")
        .withColumn("tags", updated_tags)
        .drop("added")
    )


def without_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``table`` against ``keys`` on all columns of ``keys``. Null keys never match."""
    return join_dimension(
        table, keys.dropna().distinct(), keys.columns, "left_anti"
    ).select(table.columns)
