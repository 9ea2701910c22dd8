"""Command-line interface: ``marquee --store FOLDER COMMAND ...`` runs one job against a store."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from marquee import tables
from marquee.operators import als, evaluation, fuzzy, search
from marquee.operators.feeds import FEED_LENGTH, BlendWeights
from marquee.operators.ridge import Hyperparameters
from marquee.operators.vectors import SIMILARITY_THRESHOLD
from marquee.plans import (
    changes,
    content,
    feeds,
    load,
    maintenance,
    model,
    refresh,
    replay,
    serving,
    statistics,
)
from marquee.session import build_session
from marquee.sources import streams
from marquee.sources.delivery import read_delivery
from marquee.sources.store import Store
from marquee.streaming import log, monitoring, ratings, recommender, requests, service
from marquee.streaming.runner import DEFAULT_INTERVAL, UNTIL_DRAINED

# Maps each streaming job name to its function and source table.
STREAM_JOBS = {
    "recommend": (recommender.recommend_from_events, tables.RATING_EVENTS),
    "recommend-from-payloads": (
        recommender.recommend_from_payloads,
        tables.RATING_PAYLOADS,
    ),
    "recommend-from-log": (recommender.recommend_from_log, tables.SERVER_LOG),
    "events-from-log": (log.store_logged_events, tables.SERVER_LOG),
    "recent-ratings": (ratings.track_recent_ratings, tables.RATING_EVENTS),
    "upsert-ratings": (ratings.upsert_ratings, tables.RATING_EVENTS),
    "genre-lists": (ratings.track_genre_lists, tables.RATING_EVENTS),
    "monthly-lists": (ratings.track_monthly_lists, tables.RATING_EVENTS),
    "prediction-error": (monitoring.track_prediction_error, tables.RATING_EVENTS),
    "trending": (monitoring.track_trending_movies, tables.RATING_EVENTS),
    "tag-index": (requests.index_submitted_tags, tables.API_REQUESTS),
    "accounts": (requests.maintain_accounts, tables.API_REQUESTS),
}

CHANGE_JOBS = {
    "signups": changes.apply_signups,
    "choices": changes.apply_choices,
    "ratings": changes.apply_ratings,
    "tags": changes.apply_tags,
    "removals": changes.apply_removals,
}

_BASE_TABLES = {table.name: table for table in maintenance.BASE_TABLES}

_OPTIONS = {
    "files": {"nargs": 3, "metavar": "FILE", "help": "the movie, rating and tag files"},
    "journal": {"help": "Parquet files with requests to the web service"},
    "events": {"help": "Parquet files with rating events"},
    "source": {
        "help": "a folder in which Parquet files arrive, or the topic if --kafka is given"
    },
    "target": {"help": "the folder to write to"},
    "origin": {"help": "the folder of an export"},
    "texts": {"nargs": "+", "metavar": "TEXT"},
    "mids": {"nargs": "+", "type": int, "metavar": "MID"},
    "table": {"choices": _BASE_TABLES},
    "kind": {"choices": CHANGE_JOBS},
    "job": {"choices": STREAM_JOBS},
    "--delivery": {
        "required": True,
        "help": "a name for the delivery; run again with it to resume",
    },
    "--strict": {"action": "store_true", "help": "fail if any line is rejected"},
    "--time-zone": {"default": "UTC", "help": "the zone in which months begin"},
    "--factors": {"type": int, "default": Hyperparameters().factors},
    "--reg": {"type": float, "default": Hyperparameters().reg},
    "--grid": {
        "nargs": "+",
        "metavar": "FACTORS:REG",
        "help": "the settings to compare",
    },
    "--iterations": {"type": int, "default": als.ITERATIONS},
    "--seed": {"type": int, "default": 0},
    "--warm": {"action": "store_true", "help": "take the result of warm-start instead"},
    "--threshold": {
        "type": float,
        "default": SIMILARITY_THRESHOLD,
        "help": "the cosine that a neighbor must exceed",
    },
    "--length": {"type": int, "default": FEED_LENGTH, "help": "entries per list"},
    "--weights": {
        "type": float,
        "nargs": 3,
        "default": BlendWeights(),
        "metavar": ("CF", "CONTENT", "STREAM"),
    },
    "--kafka": {
        "metavar": "SERVERS",
        "help": "read from a Kafka topic on these servers",
    },
    "--text": {"action": "store_true", "help": "the source holds plain log files"},
    "--interval": {"default": DEFAULT_INTERVAL, "help": "the time between batches"},
    "--drain": {
        "action": "store_const",
        "dest": "interval",
        "const": UNTIL_DRAINED,
        "help": "stop when caught up",
    },
    "--every": {
        "type": float,
        "default": recommender.RETRAIN_SECONDS,
        "help": "seconds between trainings",
    },
}

Handler = Callable[[Store, argparse.Namespace], object]
_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, options
        return handler

    return register


@_register_command("check", "files", "--strict")
def _validate_input_files(store, args):
    """Validate a delivery and list the lines that a load would reject."""
    return load.check_delivery(
        store, read_delivery(store.spark, *args.files), args.strict
    )


@_register_command("load", "files", "--strict")
def _load(store, args):
    """Replace the base tables with a delivery."""
    load.load_files(store.spark, *args.files, store.root, args.strict)


@_register_command("refresh", "files", "--delivery", "--factors", "--reg", "--seed")
def _refresh(store, args):
    """Load a delivery and rebuild every derived table."""
    lines = read_delivery(store.spark, *args.files)
    refresh.full_refresh(
        store, lines, args.delivery, Hyperparameters(args.factors, args.reg), args.seed
    )
    return refresh.stored_entries(store)


@_register_command("statistics", "--time-zone")
def _rebuild_statistics(store, args):
    """Rebuild counts, averages and genre lists."""
    statistics.refresh_statistics(store, args.time_zone)


@_register_command("update-totals", "events")
def _update_totals(store, args):
    """Merge a batch of rating events into the per-movie totals."""
    statistics.update_score_totals(
        store, _read_parquet(store, tables.RATING_EVENTS, args.events)
    )


@_register_command("train", "--factors", "--reg", "--iterations", "--seed")
def _train(store, args):
    """Train the rating model, and store it with its user recommendations and similar movies."""
    model.refresh_recommender(
        store, Hyperparameters(args.factors, args.reg), args.iterations, args.seed
    )


@_register_command("tune", "--grid", "--iterations", "--seed")
def _tune(store, args):
    """Grid-search hyperparameters by hold-out error, and print the best."""
    param_grid = [
        Hyperparameters(int(factors), float(reg))
        for factors, reg in (spec.split(":") for spec in args.grid or [])
    ]
    return model.tune_model(
        store, param_grid or evaluation.TUNING_GRID, args.iterations, args.seed
    ).asDict()


@_register_command("deploy", "--warm")
def _deploy(store, args):
    """Deploy the trained model for serving."""
    if args.warm:
        model.deploy_warm_model(store)
    else:
        model.deploy_trained_model(store)


@_register_command("warm-start", "--iterations")
def _warm_start(store, args):
    """Continue training from the deployed movie vectors."""
    model.warm_start(store, args.iterations)
    return store.read(tables.TRAINING_PROGRESS).orderBy("iteration")


@_register_command("fold-in", "events")
def _fold_in(store, args):
    """Store updated vectors for the users with events, without retraining."""
    model.fold_in_users(store, _read_parquet(store, tables.RATING_EVENTS, args.events))


@_register_command("user-lists")
def _build_user_recommendations(store, args):
    """Store the deployed model's top recommendations for every user."""
    model.refresh_user_lists(store)


@_register_command("neighbors", "--threshold")
def _build_neighbors(store, args):
    """Store the deployed model's similar movies, as pairs and as lists."""
    model.refresh_neighbors(store, args.threshold)
    model.pack_neighbor_lists(store)


@_register_command("deploy-neighbors")
def _deploy_neighbors(store, args):
    """Deploy the stored similar movies to the streaming recommender, whether or not it is running."""
    recommender.deploy_neighbor_lists(store)


@_register_command("content", "--threshold")
def _build_content_neighbors(store, args):
    """Store the movies with similar genres."""
    content.refresh_content_lists(store, args.threshold)


@_register_command("index")
def _index(store, args):
    """Rebuild the search index."""
    content.rebuild_search_index(store)


@_register_command("search", "texts", "--length")
def _search(store, args):
    """Search titles and summaries in the stored index."""
    return search.search(
        content.read_search_index(store), _build_queries_df(store, args), args.length
    ).orderBy("query", "rank")


@_register_command("search-genres", "texts", "--length")
def _search_genres(store, args):
    """Search genres in the stored index with fuzzy matching."""
    hits_df = fuzzy.search_index(
        content.read_search_index(store), _build_queries_df(store, args), args.length
    )
    return hits_df.orderBy("query", "rank")


@_register_command("like", "mids", "--length")
def _more_like_this(store, args):
    """Find movies similar to the given ones by text and tags."""
    seeds_df = store.spark.createDataFrame([(mid,) for mid in args.mids], "mid bigint")
    return search.more_like_this(
        content.read_document_index(store), args.length, seeds_df
    ).orderBy("src_mid", "rank")


@_register_command("prepare-serving", "--factors", "--reg", "--iterations", "--seed")
def _prepare_serving(store, args):
    """Rebuild the statistics, the model and its recommendation lists in one step."""
    serving.refresh_served_tables(
        store, Hyperparameters(args.factors, args.reg), args.iterations, args.seed
    )


@_register_command("serve", "journal")
def _serve(store, args):
    """Serve requests for similar movies, model feeds and the chart from the stored tables."""
    serving.answer_requests(
        store, _read_parquet(store, tables.API_REQUESTS, args.journal)
    )


@_register_command("feeds", "--length", "--weights")
def _build_feeds(store, args):
    """Store every account's hybrid feed and offline model feed."""
    feeds.refresh_hybrid_feeds(
        store, store.read(tables.ACCOUNTS), args.length, BlendWeights(*args.weights)
    )
    feeds.refresh_offline_feeds(store, store.read(tables.ACCOUNTS), args.length)


@_register_command("pages", "--length", "--weights")
def _build_pages(store, args):
    """Store every account's home page and every movie's detail page."""
    feeds.refresh_home_pages(store, args.length, BlendWeights(*args.weights))
    feeds.refresh_detail_pages(store, args.length)


@_register_command("apply", "kind", "journal")
def _apply_changes(store, args):
    """Apply one kind of write request from a journal."""
    return CHANGE_JOBS[args.kind](
        store, _read_parquet(store, tables.API_REQUESTS, args.journal)
    )


@_register_command("replay", "journal")
def _replay(store, args):
    """Replay a journal, serving each request as of its timestamp."""
    replay.replay_journal(
        store, _read_parquet(store, tables.API_REQUESTS, args.journal)
    )


@_register_command("audit")
def _audit(store, args):
    """Count orphaned, duplicate and out-of-range rows."""
    return maintenance.audit_store(store)


@_register_command("compact", "table")
def _compact(store, args):
    """Rewrite a base table in key order, and list the paths that are no longer used."""
    maintenance.compact(store, _BASE_TABLES[args.table])
    return "\n".join(store.unused_paths())


@_register_command("export", "target")
def _export(store, args):
    """Export the base tables as JSON documents."""
    maintenance.export_documents(store, Store(store.spark, args.target))


@_register_command("restore", "origin")
def _restore(store, args):
    """Replace the base tables with a JSON export."""
    maintenance.restore_documents(Store(store.spark, args.origin), store)


@_register_command(
    "stream", "job", "source", "--kafka", "--text", "--interval", "--drain"
)
def _stream(store, args):
    """Run a streaming job."""
    job, table = STREAM_JOBS[args.job]
    job(_follow(store, table, args), store, interval=args.interval).awaitTermination()


@_register_command("stream-all", "journal", "events", "--interval", "--drain")
def _stream_all(store, args):
    """Continuously update base tables, statistics and live recommendations from request and rating event streams."""
    journal_df = streams.stream_folder(store.spark, args.journal, tables.API_REQUESTS)
    events_df = streams.stream_folder(store.spark, args.events, tables.RATING_EVENTS)
    service.maintain_store(
        journal_df, events_df, store, args.interval
    ).awaitTermination()


@_register_command("stream-and-retrain", "source", "--every", "--interval", "--drain")
def _stream_and_retrain(store, args):
    """Run the streaming recommender, and switch it to a retrained model periodically."""
    events_df = streams.stream_folder(store.spark, args.source, tables.RATING_EVENTS)
    recommender.recommend_with_retraining(
        events_df, store, args.every, interval=args.interval
    )


@_register_command(
    "filter-log", "source", "target", "--kafka", "--text", "--interval", "--drain"
)
def _filter_log(store, args):
    """Forward the log's rating messages to a folder or, with --kafka, to a topic."""
    lines_df = _follow(store, tables.SERVER_LOG, args)
    checkpoint_dir = store.stream_folder("log_filter")
    if args.kafka:
        log.forward_payloads_to_topic(
            lines_df, args.kafka, args.target, checkpoint_dir, args.interval
        ).awaitTermination()
    else:
        log.forward_payloads(
            lines_df, args.target, checkpoint_dir, args.interval
        ).awaitTermination()


def _read_parquet(store: Store, table: tables.Table, path: str) -> DataFrame:
    return store.spark.read.schema(table.schema).parquet(path)


def _build_queries_df(store: Store, args: argparse.Namespace) -> DataFrame:
    return store.spark.createDataFrame([(text,) for text in args.texts], "query string")


def _follow(store: Store, table: tables.Table, args: argparse.Namespace) -> DataFrame:
    if args.text:
        if table != tables.SERVER_LOG:
            raise SystemExit(
                "Only jobs that read log lines can follow plain text files."
            )
        return streams.stream_log_files(store.spark, args.source)
    if not args.kafka:
        return streams.stream_folder(store.spark, args.source, table)
    if table not in (tables.SERVER_LOG, tables.RATING_PAYLOADS):
        raise SystemExit(
            "Only jobs that read log lines or payloads can follow a Kafka topic."
        )
    messages_df = streams.stream_topic(store.spark, args.kafka, args.source)
    return (
        messages_df
        if table == tables.SERVER_LOG
        else messages_df.withColumnRenamed("line", "payload")
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "marquee", description="The data jobs of a film rating service."
    )
    parser.add_argument("--store", required=True, help="the folder of the table store")
    parser.add_argument(
        "--base",
        help="a read-only folder of Parquet tables to use where the store has none",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    result = args.handler(Store(build_session(), args.store, args.base), args)
    if isinstance(result, DataFrame):
        result.show(100, truncate=80)
    elif result:
        print(result)
