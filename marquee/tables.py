"""Names, schemas and storage layouts of the tables that the jobs read or write."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    ``key`` is the merge key for upserts; tables without one grow only by appending.
    Each entry of ``layouts`` is a sort order in which a full copy is stored, so that a filter on its
    first column skips most files. ``options`` are passed to the DataFrame writer.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    layouts: tuple[tuple[str, ...], ...] = ()
    format: str = "parquet"
    options: tuple[tuple[str, str], ...] = ()

    def owned_by(self, job_name: str) -> "Table":
        """Return a copy of this definition with its name prefixed by ``job_name``, for that job's private state."""
        return replace(self, name=f"{job_name}_{self.name}")


MOVIE_TEXT_COLUMNS = (
    "name",
    "descri",
    "timelong",
    "issue",
    "shoot",
    "lang",
    "genres",
    "actors",
    "directors",
)

_MOVIE_SCHEMA = "mid bigint, " + ", ".join(
    f"{column} string" for column in MOVIE_TEXT_COLUMNS
)
_REQUEST_SCHEMA = (
    "request_id bigint, ts_ms bigint, route string, username string, uid bigint, mid bigint, "
    "score double, num int, arg string"
)
_EVENT_SCHEMA = "seq bigint, uid bigint, mid bigint, score double, ts bigint"
_RECS_SCHEMA = "recs array<struct<mid: bigint, score: double>>"
_DELTA_ENCODING_OPTIONS = (("parquet.writer.version", "v2"),)
_BY_MID = (("mid",),)
_BY_UID = (("uid",),)
_BY_SEQ = (("seq",),)
_BY_USER_AND_BY_MOVIE = (("uid", "mid"), ("mid", "uid"))

# Base tables
MOVIES = Table("movies", _MOVIE_SCHEMA, key=("mid",), layouts=_BY_MID)
RATINGS = Table(
    "ratings",
    "uid bigint, mid bigint, score double, ts bigint",
    key=("uid", "mid"),
    layouts=_BY_USER_AND_BY_MOVIE,
)
MOVIE_TAGS = Table(
    "movie_tags",
    "uid bigint, mid bigint, tag string, ts bigint",
    key=("uid", "mid"),
    layouts=_BY_USER_AND_BY_MOVIE,
)
ACCOUNTS = Table(
    "accounts",
    "username string, uid bigint, is_first boolean, ts bigint, pref_genres array<string>",
    key=("username",),
    layouts=(("username",),),
)
GENRE_LIST = Table("genre_list", "genre string")

# Raw imports, logs and journals
IMPORT_LINES = Table("import_lines", "line_id bigint, file_name string, line string")
SERVER_LOG = Table("server_log", "seq bigint, line string")
RATING_EVENTS = Table("rating_events", _EVENT_SCHEMA, layouts=_BY_SEQ)
API_REQUESTS = Table("api_requests", _REQUEST_SCHEMA)

# Deployed model
USER_FACTORS = Table("user_factors", "uid bigint, features array<double>")
MOVIE_FACTORS = Table("movie_factors", "mid bigint, features array<double>")
MOVIE_NEIGHBORS = Table(
    "movie_neighbors",
    "src_mid bigint, mid bigint, score double",
    layouts=(("src_mid", "mid"),),
)

# Ingestion
MOVIE_LINES = Table("movie_lines", f"line_id bigint, {_MOVIE_SCHEMA}")
REJECTED_LINES = Table(
    "rejected_lines",
    f"{IMPORT_LINES.schema}, n_fields int, reason string, bad_field int",
)
AUDIT_FAILURES = Table(
    "audit_failures",
    "check_name string, uid bigint, mid bigint, score double, ts bigint, label string, n_rows bigint",
)

# Statistics
RATING_COUNTS = Table("rating_counts", "mid bigint, n_ratings bigint", key=("mid",))
MONTHLY_COUNTS = Table(
    "monthly_counts",
    "yearmonth int, mid bigint, n_ratings bigint",
    key=("yearmonth", "mid"),
)
AVERAGES = Table(
    "averages", "mid bigint, avg_score double, n_scores bigint", key=("mid",)
)
MOVIE_TOTALS = Table(
    "movie_totals",
    "mid bigint, n_ratings bigint, n_scores bigint, score_sum decimal(38,12)",
    key=("mid",),
)
GENRE_LISTS = Table("genre_lists", f"genre string, {_RECS_SCHEMA}")
SCORE_TOTALS = Table(
    "score_totals",
    "mid bigint, n_scores bigint, score_sum double, n_inserted bigint, n_updated bigint",
    key=("mid",),
)

# Trained models and their recommendation lists
MODEL_USERS = Table(
    "model_users", "uid bigint, n_ratings bigint, features array<double>"
)
MODEL_MOVIES = Table(
    "model_movies", "mid bigint, n_ratings bigint, features array<double>"
)
FRESH_USER_FACTORS = Table("fresh_user_factors", USER_FACTORS.schema)
TRAINING_RATINGS = Table("training_ratings", RATINGS.schema)
TEST_RATINGS = Table("test_ratings", RATINGS.schema)
TUNING_RESULTS = Table(
    "tuning_results",
    "factors int, reg double, n_train bigint, n_test bigint, n_scored bigint, rmse double, "
    "baseline_rmse double, is_best boolean",
)
TRAINING_PROGRESS = Table(
    "training_progress", "iteration int, n_ratings bigint, loss double, rmse double"
)
USER_LISTS = Table("user_lists", f"uid bigint, {_RECS_SCHEMA}")
MOVIE_LISTS = Table(
    "movie_lists",
    "src_mid bigint, mids array<bigint>, billionths array<int>",
    options=_DELTA_ENCODING_OPTIONS,
)
NEIGHBOR_LISTS = Table("neighbor_lists", f"src_mid bigint, {_RECS_SCHEMA}")

# Genre similarity, stored once per distinct combination of genres
GENRE_PROFILES = Table("genre_profiles", "mid bigint, profile string", layouts=_BY_MID)
SIMILAR_PROFILES = Table(
    "similar_profiles", "src_profile string, profile string, score double"
)

# Search
SEARCH_DOCUMENTS = Table(
    "search_documents", f"{_MOVIE_SCHEMA}, tags string", key=("mid",), layouts=_BY_MID
)
INDEX_ENTRIES = Table(
    "index_entries",
    "field string, term string, mid bigint, tf bigint",
    key=("field", "mid", "term"),
    layouts=(("field", "term", "mid"),),
)
INDEX_LENGTHS = Table(
    "index_lengths", "field string, mid bigint, dl bigint", key=("field", "mid")
)
INDEX_TERMS = Table(
    "index_terms", "field string, term string, df bigint", key=("field", "term")
)
INDEX_FIELDS = Table(
    "index_fields", "field string, n_docs bigint, n_terms bigint", key=("field",)
)
INDEXED_REQUESTS = Table(
    "indexed_requests", "request_id bigint", layouts=(("request_id",),)
)

# Feeds and pages
_FEED_SCHEMA = "username string, rank int, mid bigint, source string, score double, name string, avg_score double"
HYBRID_FEEDS = Table("hybrid_feeds", _FEED_SCHEMA)
OFFLINE_FEEDS = Table("offline_feeds", _FEED_SCHEMA)
SERVED_LISTS = Table(
    "served_lists",
    "request_id bigint, route string, rank int, mid bigint, source string, score double, name string, avg_score double",
)
HOME_PAGES = Table(
    "home_pages",
    "username string, entries array<struct<shelf: string, rank: int, mid: bigint, name: string>>",
)
DETAIL_PAGES = Table(
    "detail_pages",
    "mid bigint, name string, avg_score double, n_ratings bigint, tags array<string>, similar_mids array<bigint>",
    layouts=_BY_MID,
)

# Requests that change the base tables
APPLIED_REQUESTS = Table("applied_requests", _REQUEST_SCHEMA, key=("request_id",))
REFUSED_REQUESTS = Table(
    "refused_requests", f"{_REQUEST_SCHEMA}, reason string", key=("request_id",)
)
RATING_LOG = Table("rating_log", "line string", format="text")

# Live ratings
LIVE_RATINGS = Table("live_ratings", _EVENT_SCHEMA, layouts=_BY_SEQ)
RATING_PAYLOADS = Table("rating_payloads", "seq bigint, payload string")
REJECTED_PAYLOADS = Table(
    "rejected_payloads",
    f"{RATING_PAYLOADS.schema}, n_fields int, reason string, bad_field int",
)
RECENT_RATINGS = Table(
    "recent_ratings",
    "uid bigint, recent array<struct<ts: bigint, millis: int, seq: bigint, mid: bigint, score: double>>",
    key=("uid",),
    layouts=_BY_UID,
)
SEEN_MOVIES = Table("seen_movies", "uid bigint, mid bigint", layouts=(("uid", "mid"),))
LIVE_LISTS = Table(
    "live_lists",
    f"uid bigint, trigger_mid bigint, {_RECS_SCHEMA}",
    key=("uid",),
    layouts=_BY_UID,
)
LIVE_PAIRS = Table(
    "live_pairs",
    f"{RATINGS.schema}, was_stored boolean, newest struct<ts: bigint, millis: int, seq: bigint>",
    key=("uid", "mid"),
    layouts=(("uid", "mid"),),
)
RANKED_NEIGHBORS = Table(
    "ranked_neighbors",
    f"{MOVIE_NEIGHBORS.schema}, rank bigint",
    layouts=(("src_mid", "rank"),),
)
MONTHLY_LISTS = Table(
    "monthly_lists",
    "yearmonth int, entries array<struct<mid: bigint, n_ratings: bigint>>",
    key=("yearmonth",),
)
DAILY_ERRORS = Table(
    "daily_errors",
    "day date, n_events bigint, n_scored bigint, squared_error double",
    key=("day",),
)
TRENDING_COUNTERS = Table("trending_counters", "mid bigint, est_count bigint")
TRENDING_MOVIES = Table(
    "trending_movies", "mid bigint, est_count bigint, n_total bigint"
)

# Journal replay
ACCOUNT_HISTORY = Table(
    "account_history", "username string, uid bigint, since bigint, until bigint"
)
RATING_HISTORY = Table(
    "rating_history", "uid bigint, mid bigint, score double, since bigint, until bigint"
)
TAG_HISTORY = Table(
    "tag_history", "uid bigint, mid bigint, tag string, since bigint, until bigint"
)
REPLAY_ITEMS = Table(
    "replay_items",
    "subject string, since bigint, until bigint, item_uid bigint, item_mid bigint, item_score double, "
    "field string, text string",
)
REPLAY_ANSWERS = Table(
    "replay_answers",
    "request_id bigint, step bigint, route string, status string, n_items bigint, mids array<bigint>, "
    "score double, histogram array<bigint>, subject string",
)
