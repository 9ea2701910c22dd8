"""Rating statistics and the rankings derived from them.

Counts include every row. Averages skip null, NaN and infinite scores, and apply no smoothing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import yearmonth
from marquee.functions.numbers import finite_or_null, is_finite
from marquee.operators.joins import join_dimension
from marquee.operators.ranking import recommendation_order, top_k, top_n

GENRE_LIST_LENGTH = 10
HALF_STARS = [step / 2 for step in range(1, 11)]

# 2^13 HyperLogLog registers estimate a distinct count with a standard error of about 1.2%.
_SKETCH_BITS = 13


def count_ratings(ratings: DataFrame) -> DataFrame:
    """Return all-time rating counts as ``(mid, n_ratings)``."""
    return ratings.groupBy("mid").agg(F.count("*").alias("n_ratings"))


def compute_average_scores(ratings: DataFrame) -> DataFrame:
    """Return ``(mid, avg_score, n_scores)`` for movies with at least one finite score."""
    valid_ratings = ratings.filter(is_finite("score"))
    return valid_ratings.groupBy("mid").agg(
        F.avg("score").alias("avg_score"), F.count("*").alias("n_scores")
    )


def compute_rating_totals(ratings: DataFrame, *period_cols: Column) -> DataFrame:
    """Return ``(mid, n_ratings, n_scores, score_sum)``, grouped by movie and any ``period_cols``."""
    score = finite_or_null("score")
    return ratings.groupBy(*period_cols, "mid").agg(
        F.count("*").alias("n_ratings"),
        F.count(score).alias("n_scores"),
        F.sum(score).alias("score_sum"),
    )


def compute_monthly_totals(ratings: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Compute rating totals per movie and ``yearmonth``. All other statistics can be rolled up from these."""
    return compute_rating_totals(
        ratings, yearmonth(F.col("ts"), time_zone).alias("yearmonth")
    )


def compute_decimal_totals(
    ratings: DataFrame, retractions: DataFrame | None = None
) -> DataFrame:
    """Compute monthly totals of ``ratings`` minus ``retractions``. Sums are decimal, so retractions cancel exactly."""
    signed_ratings = ratings.withColumn("sign", F.lit(1))
    if retractions is not None:
        signed_ratings = signed_ratings.unionByName(
            retractions.withColumn("sign", F.lit(-1))
        )
    signed_score = (finite_or_null("score") * F.col("sign")).try_cast("decimal(32,12)")
    return signed_ratings.groupBy(yearmonth(F.col("ts")).alias("yearmonth"), "mid").agg(
        F.sum("sign").alias("n_ratings"),
        F.sum(F.when(signed_score.isNull(), 0).otherwise(F.col("sign"))).alias(
            "n_scores"
        ),
        F.sum(signed_score).alias("score_sum"),
    )


def compute_movie_totals(monthly_totals: DataFrame) -> DataFrame:
    """Roll up monthly totals to all-time ``(mid, n_ratings, n_scores, score_sum)``."""
    return monthly_totals.groupBy("mid").agg(
        *(F.sum(name).alias(name) for name in ("n_ratings", "n_scores", "score_sum"))
    )


def compute_averages_from_totals(totals: DataFrame) -> DataFrame:
    """Derive the result of ``compute_average_scores`` from per-movie ``n_scores`` and ``score_sum``."""
    return totals.filter("n_scores > 0").selectExpr(
        "mid", "double(score_sum) / n_scores AS avg_score", "n_scores"
    )


def rank_movies_by_genre(
    movie_genres: DataFrame, averages: DataFrame, k: int = GENRE_LIST_LENGTH
) -> DataFrame:
    """Return ``(genre, mid, score, n_scores, rank)`` for each genre's top ``k`` movies by average score."""
    scored = movie_genres.join(averages, "mid").selectExpr(
        "genre", "mid", "avg_score AS score", "n_scores"
    )
    return top_k(scored, ["genre"], recommendation_order(), k)


def rank_most_rated(counts: DataFrame, n: int) -> DataFrame:
    """Return ``(mid, n_ratings, rank)`` for the ``n`` movies with the most ratings."""
    return top_n(counts.select("mid", "n_ratings"), [F.desc("n_ratings"), "mid"], n)


def rank_hot_movies(monthly_counts: DataFrame, n: int) -> DataFrame:
    """Take the top ``n`` monthly counts, latest month first, then deduplicate by movie, keeping its best rank."""
    order_by = [F.desc("yearmonth"), F.desc("n_ratings"), "mid"]
    ranked = top_n(monthly_counts.select("mid", "yearmonth", "n_ratings"), order_by, n)
    return top_k(ranked, ["mid"], ["rank"], 1, "_repeat").drop("_repeat")


def round_to_half_star(score_col: str) -> Column:
    """Round to the nearest half star, with ties rounded up. Return null if the result is outside 0.5 to 5."""
    half_stars = F.col(score_col) * 2 + 0.5
    return F.when((half_stars >= 1) & (half_stars < 11), F.floor(half_stars) / 2)


def compute_rating_histograms(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``(uid, stars, n_ratings)`` with ten buckets per distinct uid in ``users``, including empty buckets."""
    count_exprs = [F.expr(f"count_if(stars = {stars})") for stars in HALF_STARS]
    counts = (
        ratings.withColumn("stars", round_to_half_star("score"))
        .groupBy("uid")
        .agg(F.array(*count_exprs).alias("counts"))
    )
    counts_or_zeros = F.coalesce(
        "counts", F.array_repeat(F.lit(0).cast("bigint"), len(HALF_STARS))
    )
    buckets = users.select("uid").distinct().join(counts, "uid", "left")
    buckets = buckets.select(
        "uid", F.posexplode(counts_or_zeros).alias("step", "n_ratings")
    )
    return buckets.select("uid", ((F.col("step") + 1) / 2).alias("stars"), "n_ratings")


def estimate_genre_audiences(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Return ``(genre, period, n_ratings, n_raters)`` per month, per year and for 'all'; ``n_raters`` is approximate.

    A single scan of the ratings builds one HyperLogLog sketch per genre and month. These are merged for longer periods.
    """
    genre_ratings = join_dimension(
        ratings.select("mid", "uid", yearmonth(F.col("ts")).alias("month")),
        movie_genres,
        ["mid"],
    )
    monthly_sketches = genre_ratings.groupBy("genre", "month").agg(
        F.count("*").alias("n_ratings"),
        F.hll_sketch_agg("uid", _SKETCH_BITS).alias("raters"),
    )
    periods = F.expr("explode(array(string(month), string(month div 100), 'all'))")
    return (
        monthly_sketches.withColumn("period", periods)
        .groupBy("genre", "period")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("n_raters"),
        )
    )


def update_heavy_hitters(
    events: DataFrame, counters: DataFrame, capacity: int
) -> DataFrame:
    """Add events to a Misra-Gries summary ``(mid, est_count)`` of at most ``capacity`` counters.

    All counters are decremented by the largest evicted count. Regardless of batching, counts are underestimated
    by at most ``n_events / (capacity + 1)`` (Agarwal et al., "Mergeable summaries", 2012).
    """
    grouped = (
        events.selectExpr("mid", "1L AS est_count").unionByName(counters).groupBy("mid")
    )
    top_counters = top_n(
        grouped.agg(F.sum("est_count").alias("total")),
        [F.desc("total"), "mid"],
        capacity + 1,
    )
    decrement = f"max(if(rank > {capacity}, total, 0)) OVER ()"
    return top_counters.selectExpr("mid", f"total - {decrement} AS est_count").filter(
        "est_count > 0"
    )
