"""A single streaming job that atomically updates the base tables, statistics and live lists in each batch.

Requests and rating events are applied in event-time order. A late sign-up or removal can change a rating or tag
from accepted to rejected, or vice versa, and all derived data is corrected accordingly. Each batch is committed
as one version of the store and preserves changes made by other jobs.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee import tables
from marquee.functions.dates import millis_to_seconds
from marquee.operators import ratings, submissions
from marquee.operators.joins import join_dimension, semi_join
from marquee.operators.ratings import PAIR
from marquee.operators.submissions import filter_accepted, filter_by_route
from marquee.plans import changes, statistics
from marquee.plans.accounts import ACCOUNT_ROUTES, AccountManager
from marquee.plans.ledger import Ledger
from marquee.session import materialize, materialize_all, run_concurrently
from marquee.sources.store import Store, Update
from marquee.streaming import recommender
from marquee.streaming.runner import DEFAULT_INTERVAL, first_deliveries, start_batches

_JOB = "service"

# Rating events are treated as requests with this route, using ``seq`` as the request ID.
_EVENT = "event"
_SUBMISSION_ROUTES = ("rate", "newtag")
_WRITE_ROUTES = (
    *ACCOUNT_ROUTES,
    *_SUBMISSION_ROUTES,
    "remove_rating",
    "remove_tag",
    "remove_movie",
)

_OUTCOMES = tables.Table(
    "request_outcomes",
    f"{tables.REFUSED_REQUESTS.schema}, epoch bigint",
    key=("request_id",),
    layouts=(("username",),),
)
_PROCESSED_EVENTS = tables.Table("service_events", "seq bigint", layouts=(("seq",),))
_RECENT_RATINGS = tables.RECENT_RATINGS.owned_by(_JOB)


def maintain_store(
    requests: DataFrame,
    events: DataFrame,
    store: Store,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain movies, ratings, tags, accounts, the four statistics tables and the live lists from two streams.

    The stored ratings are first deduplicated by user and movie. Events are ordered before requests in the same
    millisecond, and duplicate events count once.
    """
    changes.deduplicate_ratings(store)
    run_concurrently(
        store.spark,
        lambda: statistics.catch_up(store),
        lambda: recommender.prepare(store),
    )
    event_exprs = [
        "seq AS request_id",
        "ts * 1000 AS ts_ms",
        f"'{_EVENT}' AS route",
        *PAIR,
        "score",
    ]
    writes = filter_by_route(requests, *_WRITE_ROUTES)
    writes = writes.unionByName(
        ratings.filter_finite_scores(events).selectExpr(*event_exprs),
        allowMissingColumns=True,
    )
    return start_batches(writes, store, _JOB, partial(_process_batch, store), interval)


def get_refused_requests(store: Store) -> DataFrame:
    """Return the rejected requests as of the last batch, each with its ``reason``."""
    return submissions.filter_rejected(store.read_or_empty(_OUTCOMES))


def _process_batch(store: Store, batch: DataFrame, update: Update) -> None:
    batch = materialize(batch)
    events = first_deliveries(
        filter_by_route(batch, _EVENT).withColumn("seq", F.col("request_id")),
        store,
        _PROCESSED_EVENTS,
    )
    update.append(_PROCESSED_EVENTS, events)
    deleted_movies = filter_by_route(batch, "remove_movie").dropna(subset="mid")
    update.merge(
        tables.MOVIES, store.read(tables.MOVIES).limit(0), deleted_keys=deleted_movies
    )

    accepted, retracted = _apply_accounts_and_validate_writes(
        store, update, filter_by_route(batch, *ACCOUNT_ROUTES, *_SUBMISSION_ROUTES)
    )
    deletes = filter_by_route(batch, "remove_rating", "remove_tag").dropna(subset=PAIR)
    new_writes = materialize(
        accepted.unionByName(deletes).unionByName(events.drop("seq"))
    )
    rating_writes = filter_by_route(new_writes, "rate", _EVENT, "remove_rating")
    tag_writes = filter_by_route(new_writes, "newtag", "remove_tag")
    run_concurrently(
        store.spark,
        lambda: _apply_ratings(
            store, update, rating_writes, filter_by_route(retracted, "rate")
        ),
        lambda: _apply_tags(
            store, update, tag_writes, filter_by_route(retracted, "newtag")
        ),
    )


def _apply_accounts_and_validate_writes(
    store: Store, update: Update, requests: DataFrame
) -> list[DataFrame]:
    """Apply account writes and return the newly accepted and the retracted rating and tag requests."""
    account_manager = AccountManager(store, _JOB)
    replay, affected_users = run_concurrently(
        store.spark,
        lambda: account_manager.open(update, requests),
        lambda: account_manager.with_rivals(
            filter_by_route(requests, "register", "remove_user")
        ),
    )
    # Requests validated before another job modified their account keep their original outcome.
    previous_outcomes = semi_join(
        filter_by_route(store.read_or_empty(_OUTCOMES), *_SUBMISSION_ROUTES),
        affected_users,
        "username",
    )
    previous_outcomes = materialize(
        join_dimension(previous_outcomes, replay.keys, replay.keys.columns, "left_semi")
    )
    journal = account_manager.close(
        update, replay, requests.union(previous_outcomes.select(requests.columns))
    )
    outcomes = journal.sent.drop("opened").unionByName(journal.signups())
    update.merge(_OUTCOMES, join_dimension(outcomes, replay.keys, ["username"], "left"))
    accepted_before, accepted_after = (
        df.select(requests.columns)
        for df in (
            filter_accepted(previous_outcomes),
            journal.served(*_SUBMISSION_ROUTES),
        )
    )
    return materialize_all(
        store.spark,
        lambda: accepted_after.subtract(accepted_before),
        lambda: accepted_before.subtract(accepted_after),
    )


def _apply_tags(
    store: Store, update: Update, new_writes: DataFrame, retracted: DataFrame
) -> None:
    ledger = Ledger(store, _JOB, tables.MOVIE_TAGS)
    key_columns = [*PAIR, "tag"]
    replay = ledger.open(
        update, _get_affected_pairs(new_writes, retracted), new_writes, retracted
    )
    retained, inserts = _apply_deletes(
        replay.opening,
        replay.writes.withColumn("tag", F.col("arg")),
        "remove_tag",
        key_columns,
    )
    ledger.close(
        update, replay, retained.unionByName(submissions.requests_to_tags(inserts))
    )


def _apply_ratings(
    store: Store, update: Update, new_writes: DataFrame, retracted: DataFrame
) -> None:
    """Apply rating writes. Rebuild statistics and live lists if another job changed ratings since the last batch."""
    ledger = Ledger(store, _JOB, tables.RATINGS)
    is_current = statistics.is_current(store)
    replay = ledger.open(
        update, _get_affected_pairs(new_writes, retracted), new_writes, retracted
    )
    retained, upserts = _apply_deletes(
        replay.opening, replay.writes, "remove_rating", PAIR
    )
    updated_ratings = ledger.close(
        update,
        replay,
        ratings.apply_rating_upserts(retained, _to_rating_events(upserts)),
    )

    def refresh_live_lists() -> None:
        events = _to_rating_events(update.read(ledger.writes))
        previous_recent = store.read_or_empty(_RECENT_RATINGS)
        affected_users = (
            replay.keys
            if is_current
            else replay.keys.select("uid").union(previous_recent.select("uid"))
        ).select("uid")
        retained_recent = semi_join(previous_recent, affected_users, "uid").join(
            retracted, "uid", "left_anti"
        )
        candidate_events = retained_recent.select(
            "uid", F.inline("recent")
        ).unionByName(_to_rating_events(new_writes))
        recent = materialize(
            ratings.recent_ratings(
                candidate_events.unionByName(semi_join(events, retracted, "uid"))
            )
        )
        update.merge(_RECENT_RATINGS, recent, deleted_keys=retracted)
        rated_pairs = (
            update.read(tables.RATINGS).select(PAIR).union(events.select(PAIR))
        )
        recommender.write_lists(
            store, update, recent, rated_pairs, dropped_users=retracted
        )

    run_concurrently(
        store.spark,
        lambda: statistics.write_rating_changes(
            store, update, replay.stored, updated_ratings
        ),
        refresh_live_lists,
    )


def _apply_deletes(
    df: DataFrame, writes: DataFrame, delete_route: str, key_columns: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of ``df`` with no matching delete, and the non-delete ``writes`` not superseded by a delete."""
    latest_deletes = (
        filter_by_route(writes, delete_route)
        .groupBy(key_columns)
        .agg(F.max(_write_order_key()).alias("removed_at"))
    )
    additions = join_dimension(
        writes.filter(F.col("route") != delete_route),
        latest_deletes,
        key_columns,
        "left",
    )
    is_retained = F.isnull("removed_at") | (_write_order_key() > F.col("removed_at"))
    return join_dimension(
        df, latest_deletes, key_columns, "left_anti"
    ), additions.filter(is_retained)


def _write_order_key() -> Column:
    return F.struct(
        "ts_ms", (F.col("route") != _EVENT).alias("is_request"), "request_id"
    )


def _to_rating_events(writes: DataFrame) -> DataFrame:
    """Convert accepted ratings to events, preserving their order.

    ``millis`` is in half-milliseconds. Requests take the second half, so they sort after simultaneous events.
    """
    is_request = F.col("route") != _EVENT
    return filter_by_route(writes, "rate", _EVENT).select(
        F.col("request_id").alias("seq"),
        *PAIR,
        F.when(is_request, submissions.score_to_stars())
        .otherwise(F.col("score"))
        .alias("score"),
        millis_to_seconds(F.col("ts_ms")).alias("ts"),
        (2 * F.pmod("ts_ms", F.lit(1000)) + is_request.cast("int"))
        .cast("int")
        .alias("millis"),
    )


def _get_affected_pairs(new_writes: DataFrame, retracted: DataFrame) -> DataFrame:
    return materialize(new_writes.select(PAIR).union(retracted.select(PAIR)).distinct())
