"""Maintain tables from the rating event stream ``(seq, uid, mid, score, ts)``.

Applying an event is idempotent, so these jobs do not need to track which messages they have processed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee import tables
from marquee.operators import ratings
from marquee.operators.joins import semi_join
from marquee.operators.ranking import collect_sorted_list, top_k
from marquee.plans import changes, statistics
from marquee.session import checkpoint
from marquee.sources.store import Store, Update
from marquee.streaming.runner import DEFAULT_INTERVAL, start_batches

MONTHLY_LIST_LENGTH = 100

TRACKED_RECENT = tables.RECENT_RATINGS.owned_by("tracked")
_MONTHLY_COUNTS = tables.MONTHLY_COUNTS.owned_by("hot")
_MONTHLY_PAIRS = tables.LIVE_PAIRS.owned_by("hot")
_MONTHLY_HISTORY = tables.RATINGS.owned_by("hot")


def track_recent_ratings(
    events: DataFrame, store: Store, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Maintain each user's latest events in ``TRACKED_RECENT``. Each batch rewrites only the affected users."""

    def process_batch(batch: DataFrame, update: Update) -> None:
        update.merge(
            TRACKED_RECENT,
            ratings.recent_ratings(batch, store.read_or_empty(TRACKED_RECENT)),
        )

    return start_batches(
        ratings.filter_finite_scores(ratings.messages_to_events(events)),
        store,
        "recent_ratings",
        process_batch,
        interval,
    )


def upsert_ratings(
    events: DataFrame, store: Store, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Deduplicate the stored ratings by user and movie, then upsert each batch into them."""

    def process_batch(batch: DataFrame, update: Update) -> None:
        changes.merge_ratings(store, update, batch)

    changes.deduplicate_ratings(store)
    return start_batches(
        ratings.filter_finite_scores(ratings.messages_to_events(events)),
        store,
        "rating_upsert",
        process_batch,
        interval,
    )


def track_genre_lists(
    events: DataFrame, store: Store, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Maintain each genre's top-rated movies, ranked from per-movie totals rather than individual ratings."""

    def process_batch(batch: DataFrame, update: Update) -> None:
        statistics.write_score_changes(store, update, batch)
        statistics.write_genre_lists(store, update, update.read(tables.SCORE_TOTALS))

    statistics.prepare_score_totals(store)
    if not store.has(tables.GENRE_LISTS):
        with store.update() as update:
            statistics.write_genre_lists(store, update, store.read(tables.SCORE_TOTALS))
    return start_batches(
        ratings.messages_to_events(events),
        store,
        "genre_lists",
        process_batch,
        interval,
    )


def track_monthly_lists(
    events: DataFrame,
    store: Store,
    k: int = MONTHLY_LIST_LENGTH,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain each month's ``k`` most-rated movies. Each user-movie pair counts once, in the month first rated."""

    def build_monthly_lists(counts: DataFrame) -> DataFrame:
        top_movies = top_k(counts, ["yearmonth"], [F.desc("n_ratings"), "mid"], k)
        entries = F.filter(
            collect_sorted_list(F.struct("mid", "n_ratings"), "rank"),
            lambda entry: entry["n_ratings"] > 0,
        )
        return top_movies.groupBy("yearmonth").agg(entries.alias("entries"))

    def process_batch(batch: DataFrame, update: Update) -> None:
        changed_pairs = statistics.track_pairs(
            store, update, _MONTHLY_PAIRS, batch, store.read(_MONTHLY_HISTORY)
        )
        deltas = checkpoint(ratings.compute_first_rated_deltas(changed_pairs))
        update.merge(
            _MONTHLY_COUNTS,
            ratings.add_deltas(
                store.read(_MONTHLY_COUNTS), deltas, ["yearmonth", "mid"]
            ),
        )
        affected_month_counts = semi_join(
            update.read(_MONTHLY_COUNTS), deltas, "yearmonth"
        )
        update.merge(tables.MONTHLY_LISTS, build_monthly_lists(affected_month_counts))

    if not store.has(_MONTHLY_COUNTS):
        with store.update() as update:
            update.snapshot(tables.RATINGS, _MONTHLY_HISTORY)
            counts = checkpoint(
                ratings.compute_first_rated_counts(update.read(_MONTHLY_HISTORY))
            )
            update.replace(_MONTHLY_COUNTS, counts)
            update.replace(tables.MONTHLY_LISTS, build_monthly_lists(counts))
    return start_batches(
        ratings.messages_to_events(events),
        store,
        "monthly_lists",
        process_batch,
        interval,
    )
