"""Apply the journal's write requests to the stored tables.

Each job commits its changes together with the requests it applied or rejected, and skips requests that are
already recorded. Jobs are therefore idempotent: rerunning on the same or an extended journal creates no duplicates.
A late-arriving request is applied in event-time order, unless another job has since modified its row.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import tables
from marquee.functions.text import name_hash
from marquee.operators import accounts, catalog, joins, ratings, submissions
from marquee.operators.parsing import rating_log_line
from marquee.operators.ratings import PAIR
from marquee.operators.submissions import filter_by_route
from marquee.plans import content
from marquee.session import checkpoint, run_concurrently
from marquee.sources.store import Store, Update

SUBMITTED_RECENT = tables.RECENT_RATINGS.owned_by("submitted")
EXPORTED_LOG = tables.RATING_LOG.owned_by("export")
UNEXPORTED_REQUESTS = tables.REFUSED_REQUESTS.owned_by("export")

_DEDUPLICATED_VERSION_KEY = "reduced_ratings_stamp"

# Maps each table to its delete route and the request fields that form the delete key.
_REMOVALS = {
    tables.MOVIES: ("remove_movie", ["mid"]),
    tables.RATINGS: ("remove_rating", ["uid", "mid"]),
    tables.MOVIE_TAGS: ("remove_tag", ["uid", "mid", "arg AS tag"]),
    tables.ACCOUNTS: ("remove_user", ["username"]),
}


def apply_ratings(store: Store, requests: DataFrame) -> None:
    """Upsert submitted ratings, update each user's recent ratings, and append to the rating log."""
    deduplicate_ratings(store)
    validated = submissions.validate_requests(
        _get_unprocessed_requests(store, requests, "rate"), store.read(tables.ACCOUNTS)
    )
    with store.update() as update:
        events = submissions.requests_to_events(_record_outcomes(update, validated))
        update.append(tables.RATING_LOG, events.select(rating_log_line().alias("line")))
        update.merge(
            SUBMITTED_RECENT,
            ratings.recent_ratings(events, store.read_or_empty(SUBMITTED_RECENT)),
        )
        merge_ratings(store, update, events)


def deduplicate_ratings(store: Store) -> None:
    """Keep one row with a finite score per user and movie. Skipped if the table has had only merges since the last run."""
    if store.note(_DEDUPLICATED_VERSION_KEY) != store.stamp(
        tables.RATINGS, with_increments=False
    ):
        with store.update() as update:
            update.rewrite(
                tables.RATINGS,
                lambda df: ratings.get_current_ratings(
                    ratings.filter_finite_scores(df)
                ),
            )
            update.note(_DEDUPLICATED_VERSION_KEY, update.stamp(tables.RATINGS))


def merge_ratings(store: Store, update: Update, events: DataFrame) -> None:
    """Upsert the ratings for the user-movie pairs in ``events`` without rewriting the rest of the table.

    ``LIVE_PAIRS`` tracks which event set each score, so a late-arriving event cannot overwrite a newer score.
    """
    history = ratings.filter_finite_scores(store.read(tables.RATINGS))
    pair_state = store.read_or_empty(tables.LIVE_PAIRS)
    changes = checkpoint(
        ratings.compute_pair_changes(events, history, pair_state, in_place=True)
    )
    update.merge(tables.LIVE_PAIRS, changes)
    update.merge(tables.RATINGS, changes)


def export_rating_log(store: Store, requests: DataFrame) -> DataFrame:
    """Export all of a journal's ratings as log lines without applying them, and return ``(request_id, line)``.

    Used to backfill the live recommender's input. Overwrites the previous export and its rejected requests.
    """
    validated = submissions.validate_requests(
        filter_by_route(requests, "rate"), store.read(tables.ACCOUNTS)
    )
    events = submissions.requests_to_events(submissions.filter_accepted(validated))
    lines = events.select(
        F.col("seq").alias("request_id"), rating_log_line().alias("line")
    )
    with store.update() as update:
        update.replace(EXPORTED_LOG, lines)
        update.replace(UNEXPORTED_REQUESTS, submissions.filter_rejected(validated))
    return lines


def apply_tags(store: Store, requests: DataFrame) -> None:
    """Append submitted tags to the tag table, the movies' search documents, and the search index if it exists."""
    if not store.has(tables.SEARCH_DOCUMENTS):
        with store.update() as update:
            documents = catalog.with_tags(
                store.read(tables.MOVIES), store.read(tables.MOVIE_TAGS)
            )
            update.replace(tables.SEARCH_DOCUMENTS, documents)
    validated = submissions.validate_requests(
        _get_unprocessed_requests(store, requests, "newtag"),
        store.read(tables.ACCOUNTS),
    )
    with store.update() as update:
        tag_requests = _record_outcomes(update, validated)
        existing_tags = joins.prune_by_keys(
            store.read(tables.MOVIE_TAGS), tag_requests, "uid"
        )
        matched_tags = joins.join_dimension(
            existing_tags, tag_requests.select(PAIR).distinct(), PAIR, "left_semi"
        )
        update.merge(
            tables.MOVIE_TAGS,
            matched_tags.unionByName(submissions.requests_to_tags(tag_requests)),
        )
        documents, applied_requests = store.read(
            tables.SEARCH_DOCUMENTS
        ), _get_applied_requests(store, "newtag", tag_requests, "mid")
        update.merge(
            tables.SEARCH_DOCUMENTS,
            submissions.append_document_tags(documents, tag_requests, applied_requests),
        )
        if store.has(tables.INDEX_ENTRIES):
            content.index_tags(store, update, tag_requests)


def apply_signups(store: Store, requests: DataFrame) -> None:
    """Create accounts from sign-ups, rejecting duplicate usernames and uid collisions."""
    signups = _get_unprocessed_requests(store, requests, "register")
    existing_accounts = store.read_or_empty(tables.ACCOUNTS)
    reverted_signups = None
    if store.has(tables.APPLIED_REQUESTS):
        applied_signups = _get_applied_requests(
            store, "register", signups.withColumn("uid", name_hash("username")), "uid"
        )
        reverted_signups = checkpoint(
            accounts.still_as_created(applied_signups, existing_accounts)
        )
        rejected_signups = filter_by_route(
            store.read(tables.REFUSED_REQUESTS), "register"
        ).drop("reason")
        signups = signups.unionByName(
            accounts.contest_since(reverted_signups, rejected_signups)
        )
        existing_accounts = existing_accounts.join(
            reverted_signups, "username", "left_anti"
        )
    validated = accounts.check_signups(signups, existing_accounts)
    with store.update() as update:
        update.merge(
            tables.ACCOUNTS,
            accounts.new_accounts(
                _record_outcomes(update, validated, reverted_signups)
            ),
            deleted_keys=reverted_signups,
        )


def apply_choices(store: Store, requests: DataFrame) -> None:
    """Append submitted genre preferences to their accounts."""
    existing_accounts = store.read(tables.ACCOUNTS)
    validated = submissions.validate_requests(
        _get_unprocessed_requests(store, requests, "pref"), existing_accounts
    )
    with store.update() as update:
        preferences = _record_outcomes(update, validated)
        affected_accounts = joins.semi_join(existing_accounts, preferences, "username")
        applied_requests = _get_applied_requests(store, "pref", preferences, "username")
        update.merge(
            tables.ACCOUNTS,
            accounts.with_late_choices(
                affected_accounts, preferences, applied_requests
            ),
        )


def apply_removals(store: Store, requests: DataFrame) -> dict[str, int]:
    """Apply delete requests to the four base tables and return the number of rows deleted per table.

    Deletes do not cascade: the ratings and tags of a deleted movie or user are retained. If the delete keys are
    small enough to broadcast, the table is filtered in its existing layout, without a shuffle.
    """

    def delete_rows(update: Update, table: tables.Table) -> tuple[str, int]:
        route, key_exprs = _REMOVALS[table]
        keys = filter_by_route(requests, route).selectExpr(*key_exprs)
        original_df = store.read(table)
        if keys.count() <= joins.MAX_BROADCAST_KEYS:
            update.filter(
                table, partial(submissions.without_keys, keys=F.broadcast(keys))
            )
        else:
            update.rewrite(table, partial(submissions.without_keys, keys=keys))
        return table.name, original_df.count() - update.read(table).count()

    with store.update() as update:
        n_deleted = dict(
            run_concurrently(
                store.spark,
                *(partial(delete_rows, update, table) for table in _REMOVALS)
            )
        )
        update.note("rows_deleted", n_deleted)
    return n_deleted


def _get_unprocessed_requests(
    store: Store, requests: DataFrame, route: str
) -> DataFrame:
    unprocessed = filter_by_route(requests, route)
    for outcome_table in (tables.APPLIED_REQUESTS, tables.REFUSED_REQUESTS):
        unprocessed = unprocessed.join(
            filter_by_route(store.read_or_empty(outcome_table), route).select(
                "request_id"
            ),
            "request_id",
            "left_anti",
        )
    return unprocessed


def _get_applied_requests(
    store: Store, route: str, df: DataFrame, key: str
) -> DataFrame:
    """Return the applied requests for ``route`` whose ``key`` occurs in ``df``."""
    return joins.semi_join(
        filter_by_route(store.read_or_empty(tables.APPLIED_REQUESTS), route), df, key
    )


def _record_outcomes(
    update: Update, validated: DataFrame, reverted: DataFrame | None = None
) -> DataFrame:
    """Record validated requests as applied or rejected, replacing any ``reverted`` ones. Return the accepted requests."""
    validated = checkpoint(validated)
    update.merge(tables.REFUSED_REQUESTS, submissions.filter_rejected(validated))
    update.merge(
        tables.APPLIED_REQUESTS,
        submissions.filter_accepted(validated),
        deleted_keys=reverted,
    )
    return submissions.filter_accepted(validated)
