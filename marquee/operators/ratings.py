"""Resolve current ratings from stored rows and live events, and compute incremental updates per batch.

An event is ``(seq, uid, mid, score, ts, millis)``. A user's events are ordered by ``EVENT_ORDER``, never
by arrival time, so results do not depend on batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import yearmonth
from marquee.functions.numbers import is_finite
from marquee.operators.joins import join_dimension, prune_by_keys, semi_join
from marquee.operators.ranking import top_k

PAIR = ["uid", "mid"]
EVENT_ORDER = ("ts", "millis", "seq")
MAX_RECENT_RATINGS = 40


def filter_finite_scores(ratings: DataFrame) -> DataFrame:
    """Keep the ratings or events that have a finite score."""
    return ratings.filter(is_finite("score"))


def messages_to_events(messages: DataFrame) -> DataFrame:
    """Convert rating messages to events. Their timestamps have second precision, so ``millis`` is 0."""
    return messages.select("seq", "uid", "mid", "score", "ts", F.lit(0).alias("millis"))


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate by user and movie, keeping the row with the greatest ``(ts, score)``."""
    latest = ratings.groupBy(PAIR).agg(F.max(F.struct("ts", "score")).alias("latest"))
    return latest.select(*PAIR, "latest.score", "latest.ts")


def get_current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest score and the earliest timestamp for each user and movie."""
    return ratings.groupBy(PAIR).agg(
        F.max(F.struct("ts", "score"))["score"].alias("score"), F.min("ts").alias("ts")
    )


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event's ``score`` and sort key (``newest``) and the earliest ``ts`` per user and movie."""
    sort_key = F.struct(*EVENT_ORDER)
    return events.groupBy(PAIR).agg(
        F.max_by("score", sort_key).alias("score"),
        F.min("ts").alias("ts"),
        F.max(sort_key).alias("newest"),
    )


def compute_pair_changes(
    events: DataFrame, ratings: DataFrame, live_pairs: DataFrame, in_place: bool = False
) -> DataFrame:
    """Return the new state of each user-movie pair in a batch of events, with its ``old_score`` and ``old_ts``.

    ``live_pairs`` holds this function's previous results; pairs missing from it fall back to ``ratings``.
    The latest event sets the score, even if the stored row is newer. Stored pairs keep their timestamp, and
    new pairs take that of their earliest event. ``is_first_event`` flags pairs with no previous events.

    Set ``in_place`` if the previous results were merged into ``ratings``. State that no longer matches
    ``ratings``, after a delete or a reload, is then ignored.
    """
    batch = get_latest_events(events).select(
        *PAIR, F.struct("score", "ts", "newest").alias("batch")
    )
    batch_keys = batch.select(PAIR)
    stored = get_current_ratings(
        join_dimension(
            prune_by_keys(ratings, events, "uid"), batch_keys, PAIR, "left_semi"
        )
    )
    stored = stored.select(*PAIR, F.struct("score", "ts").alias("stored"))
    live = prune_by_keys(live_pairs, events, "uid").join(batch_keys, PAIR, "left_semi")
    live = live.select(
        *PAIR, F.struct("score", "ts", "was_stored", "newest").alias("live")
    )
    joined = batch.join(stored, PAIR, "left").join(live, PAIR, "left")
    if in_place:
        joined = joined.withColumn(
            "live",
            F.expr("if(live.score = stored.score AND live.ts = stored.ts, live, NULL)"),
        )
    was_stored = "coalesce(live.was_stored, stored IS NOT NULL)"
    return joined.selectExpr(
        *PAIR,
        "if(live.newest >= batch.newest, live.score, batch.score) AS score",
        f"if({was_stored}, coalesce(live.ts, stored.ts), least(live.ts, batch.ts)) AS ts",
        f"{was_stored} AS was_stored",
        "greatest(live.newest, batch.newest) AS newest",
        "coalesce(live.score, stored.score) AS old_score",
        "coalesce(live.ts, stored.ts) AS old_ts",
        "live IS NULL AS is_first_event",
    )


def apply_rating_upserts(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert ``events`` by user and movie. The latest event sets the score; stored pairs keep their timestamp."""
    stored = get_current_ratings(filter_finite_scores(ratings)).toDF(
        *PAIR, "stored_score", "stored_ts"
    )
    joined = stored.join(get_latest_events(events), PAIR, "full")
    return joined.selectExpr(
        *PAIR, "coalesce(score, stored_score) AS score", "coalesce(stored_ts, ts) AS ts"
    )


def merge_scores(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``(uid, mid, score)`` for every pair after applying all events to the stored ratings."""
    stored = ratings.selectExpr(
        *PAIR, "struct(false AS is_live, ts, 0 AS millis, 0L AS seq, score) AS entry"
    )
    live = events.selectExpr(
        *PAIR, "struct(true AS is_live, ts, millis, seq, score) AS entry"
    )
    return (
        stored.unionByName(live)
        .groupBy(PAIR)
        .agg(F.max("entry")["score"].alias("score"))
    )


def compute_score_totals(ratings: DataFrame) -> DataFrame:
    """Compute the count and sum of current scores per movie, before any events are applied."""
    agg_exprs = [F.count("*").alias("n_scores"), F.sum("score").alias("score_sum")]
    return (
        get_current_ratings(ratings)
        .groupBy("mid")
        .agg(*agg_exprs)
        .selectExpr("*", "0L AS n_inserted", "0L AS n_updated")
    )


def compute_score_total_deltas(changes: DataFrame) -> DataFrame:
    """Convert pair changes to deltas for ``compute_score_totals``. A re-rating changes the sum but not the count."""
    return changes.groupBy("mid").agg(
        F.expr("count_if(old_ts IS NULL) AS n_scores"),
        F.expr("sum(score - coalesce(old_score, 0)) AS score_sum"),
        F.expr("count_if(is_first_event AND NOT was_stored) AS n_inserted"),
        F.expr("count_if(is_first_event AND was_stored) AS n_updated"),
    )


def compute_first_rated_counts(ratings: DataFrame) -> DataFrame:
    """Return ``(yearmonth, mid, n_ratings)``, counting each pair once, in the month of its first rating."""
    first_rated = ratings.groupBy(PAIR).agg(yearmonth(F.min("ts")).alias("yearmonth"))
    return first_rated.groupBy("yearmonth", "mid").agg(F.count("*").alias("n_ratings"))


def compute_first_rated_deltas(changes: DataFrame) -> DataFrame:
    """Convert pair changes to first-rated count deltas. A late event can move a pair to an earlier month."""
    adjustments = changes.selectExpr(
        "mid", "stack(2, ts, 1, old_ts, -1) AS (ts, step)"
    ).filter("ts IS NOT NULL")
    deltas = adjustments.groupBy(yearmonth(F.col("ts")).alias("yearmonth"), "mid").agg(
        F.sum("step").alias("n_ratings")
    )
    return deltas.filter("n_ratings != 0")


def add_deltas(totals: DataFrame, deltas: DataFrame, keys: list[str]) -> DataFrame:
    """Return updated totals for the keys in ``deltas``. Every non-key column is a running sum."""
    sum_exprs = [F.sum(name).alias(name) for name in deltas.columns if name not in keys]
    affected_totals = prune_by_keys(totals, deltas, keys[-1]).join(
        deltas.select(keys), keys, "left_semi"
    )
    return affected_totals.unionByName(deltas).groupBy(keys).agg(*sum_exprs)


def recent_ratings(
    events: DataFrame,
    previous_state: DataFrame | None = None,
    limit: int = MAX_RECENT_RATINGS,
) -> DataFrame:
    """Return ``(uid, recent)`` with each user's latest ``limit`` events as an array, newest first.

    ``previous_state`` holds the lists from previous batches; only users in ``events`` are returned.
    Late events are merged in event order, and duplicates are dropped.
    """
    fields = [*EVENT_ORDER, "mid", "score"]
    all_events = events.select("uid", *fields)
    if previous_state is not None:
        all_events = all_events.unionByName(
            semi_join(previous_state, events, "uid").select("uid", F.inline("recent"))
        )
    latest = top_k(
        all_events.distinct(), ["uid"], [F.desc(name) for name in EVENT_ORDER], limit
    )
    return latest.groupBy("uid").agg(
        F.sort_array(F.collect_list(F.struct(*fields)), asc=False).alias("recent")
    )
