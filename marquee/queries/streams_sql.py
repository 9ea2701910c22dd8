"""SQL definitions of the reports in ``streams``."""

from marquee.queries.changes_sql import CHOSEN_GENRES, VALIDATED_SIGNUPS
from marquee.queries.search_sql import build_index_sql
from marquee.queries.shared_sql import (
    DISTINCT_TAGS,
    GENRE_MEMBERSHIP,
    MERGED_RATINGS,
    MOVIE_VECTORS,
    SCORED_EVENTS,
    USER_VECTORS,
    YEARMONTH,
    best,
    dot,
    is_decimal,
    is_integer,
    trim,
)

FORWARDED_PAYLOADS = f"""
SELECT DISTINCT seq, {trim("string_split(line, 'MOVIE_RATING_PREFIX:')[2]")} AS payload
FROM server_log WHERE contains(line, 'MOVIE_RATING_PREFIX:')"""

LOGGED_EVENTS = f"""
SELECT seq, f[1]::BIGINT AS uid, f[2]::BIGINT AS mid, f[3]::DOUBLE AS score, f[4]::BIGINT AS ts
FROM (SELECT seq, list_transform(string_split(payload, '|'), lambda x: {trim("x")}) AS f FROM ({FORWARDED_PAYLOADS}))
WHERE {is_integer("f[1]")} AND {is_integer("f[2]")} AND {is_decimal("f[3]")} AND {is_integer("f[4]")}"""

RECENT_RATINGS = f"""
SELECT uid, (row_number() OVER (PARTITION BY uid ORDER BY ts DESC, seq DESC))::INTEGER AS position, seq, mid, score, ts
FROM {SCORED_EVENTS} QUALIFY position <= 40"""

UPSERTED_RATINGS = f"SELECT uid, mid, score, ts FROM {MERGED_RATINGS}"

MONTHLY_HOT_MOVIES = f"""
WITH pairs AS (
    SELECT uid, mid, first(ts ORDER BY is_live, ts) AS ts
    FROM (SELECT uid, mid, ts, false AS is_live FROM ratings UNION ALL SELECT uid, mid, ts, true FROM rating_events)
    GROUP BY ALL)
SELECT yearmonth, (row_number() OVER (PARTITION BY yearmonth ORDER BY n_ratings DESC, mid))::INTEGER AS rank,
       mid, n_ratings
FROM (SELECT {YEARMONTH} AS yearmonth, mid, count(*) AS n_ratings FROM pairs GROUP BY ALL) QUALIFY rank <= 100"""

LIVE_GENRE_TOP_MOVIES = f"""
WITH scores AS (
    SELECT genre, mid, avg(score) AS score, count(*) AS n_ratings
    FROM {MERGED_RATINGS} JOIN {GENRE_MEMBERSHIP} USING (mid) GROUP BY ALL)
SELECT genre, rank, mid, score, n_ratings FROM {best("scores", "genre", 10)}"""

PREDICTION_ERROR = f"""
SELECT make_timestamp(ts * 1000000)::DATE AS day, count(*) AS n_events, count(error) AS n_scored,
       sqrt(avg(error * error)) AS rmse
FROM (SELECT ts, {dot("u.features", "m.features")} - score AS error
      FROM {SCORED_EVENTS} LEFT JOIN {USER_VECTORS} u USING (uid) LEFT JOIN {MOVIE_VECTORS} m USING (mid))
GROUP BY ALL"""

TAG_INDEX = f"""
WITH texts AS (
    SELECT mid, 'tags' AS field, tag AS text FROM {DISTINCT_TAGS}
    UNION ALL SELECT mid, 'tags', arg
    FROM api_requests SEMI JOIN accounts USING (username) SEMI JOIN movies USING (mid) WHERE route = 'newtag')
SELECT term, mid, tf, dl, df FROM {build_index_sql("texts")}"""

MAINTAINED_ACCOUNTS = f"""
WITH everyone AS (
    SELECT *, NULL AS opened FROM accounts
    UNION ALL SELECT username, uid, true, ts_ms // 1000, [], (ts_ms, request_id)
    FROM {VALIDATED_SIGNUPS} WHERE outcome = 'created'),
choices AS (
    SELECT username, flatten(list({CHOSEN_GENRES} ORDER BY ts_ms, request_id)) AS chosen
    FROM api_requests JOIN everyone USING (username)
    WHERE route = 'pref' AND arg IS NOT NULL AND (opened IS NULL OR opened < (ts_ms, request_id)) GROUP BY username)
SELECT username, uid, is_first AND chosen IS NULL AS is_first, ts,
       coalesce(pref_genres, []) || coalesce(chosen, []) AS pref_genres
FROM everyone LEFT JOIN choices USING (username)"""
