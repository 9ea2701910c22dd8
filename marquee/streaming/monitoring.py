"""Monitor the rating event stream for the deployed model's daily prediction error and for trending movies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee import tables
from marquee.operators import evaluation, ratings, statistics, vectors
from marquee.operators.joins import prune_by_keys
from marquee.plans.model import read_deployed_model
from marquee.session import checkpoint
from marquee.sources.store import Store, Update
from marquee.streaming.runner import DEFAULT_INTERVAL, first_deliveries, start_batches

# A movie is trending if it accounts for at least 1 / TRENDING_INVERSE_SUPPORT of all events.
TRENDING_INVERSE_SUPPORT = 1_000

_MEASURED_EVENTS = tables.Table("measured_events", "seq bigint", layouts=(("seq",),))


def track_prediction_error(
    events: DataFrame, store: Store, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Track the deployed model's coverage and error per UTC day. Late events always count toward their event date."""

    def process_batch(batch: DataFrame, update: Update) -> None:
        new_events = checkpoint(first_deliveries(batch, store, _MEASURED_EVENTS))
        update.append(_MEASURED_EVENTS, new_events)
        user_factors, movie_factors = read_deployed_model(store)
        predictions = vectors.predict(
            new_events,
            prune_by_keys(user_factors, new_events, "uid"),
            prune_by_keys(movie_factors, new_events, "mid"),
        )
        daily_errors = checkpoint(evaluation.aggregate_daily_errors(predictions))
        update.merge(
            tables.DAILY_ERRORS,
            ratings.add_deltas(
                store.read_or_empty(tables.DAILY_ERRORS), daily_errors, ["day"]
            ),
        )

    return start_batches(
        ratings.filter_finite_scores(events),
        store,
        "prediction_error",
        process_batch,
        interval,
    )


def read_prediction_error(store: Store) -> DataFrame:
    """Return ``(day, n_events, n_scored, rmse)`` as of the last batch."""
    rmse_expr = "sqrt(try_divide(squared_error, n_scored)) AS rmse"
    return store.read_or_empty(tables.DAILY_ERRORS).selectExpr(
        "day", "n_events", "n_scored", rmse_expr
    )


def track_trending_movies(
    events: DataFrame,
    store: Store,
    one_in: int = TRENDING_INVERSE_SUPPORT,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Track the movies with the most events, using a fixed-size heavy-hitters sketch.

    Estimates never exceed the true count and undercount by less than 25% of the threshold. There are therefore
    no false positives, and every movie at least 25% above the threshold is listed.
    """

    def process_batch(batch: DataFrame, update: Update) -> None:
        n_total = store.note("trending_total", 0) + batch.count()
        previous_counters = store.read_or_empty(tables.TRENDING_COUNTERS)
        counters = checkpoint(
            statistics.update_heavy_hitters(
                batch, previous_counters, capacity=4 * one_in
            )
        )
        trending = counters.filter(F.col("est_count") * one_in >= n_total).withColumn(
            "n_total", F.lit(n_total)
        )
        update.replace(tables.TRENDING_COUNTERS, counters)
        update.replace(tables.TRENDING_MOVIES, trending)
        update.note("trending_total", n_total)

    return start_batches(
        events.select("mid"), store, "trending", process_batch, interval
    )
