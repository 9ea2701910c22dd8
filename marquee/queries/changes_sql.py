"""SQL definitions of the reports in ``changes``."""

from marquee.queries.shared_sql import DISTINCT_TAGS, SCORED_RATINGS

_ACCEPTED_RATINGS = """(
    SELECT request_id, ts_ms, a.uid, mid, round((score / 2)::VARCHAR::DECIMAL(38, 20), 2) AS stars, ts_ms // 1000 AS ts
    FROM api_requests JOIN accounts a USING (username) WHERE route = 'rate' AND mid IS NOT NULL AND isfinite(score))"""

_UTF16_UNITS = """flatten(list_transform(
    list_transform(generate_series(1, length(username)), lambda i: unicode(username[i])::BIGINT),
    lambda c: if(c < 65536, [c], [55296 + (c - 65536) // 1024, 56320 + c % 1024])))"""

NAME_HASH = f"""(
    list_reduce([0::BIGINT] || {_UTF16_UNITS}, lambda h, unit: (h * 31 + unit) % 4294967296) + 2147483648
    ) % 4294967296 - 2147483648"""

CHOSEN_GENRES = (
    "if(regexp_full_match(arg, ',+'), [], string_split(rtrim(arg, ','), ','))"
)

VALIDATED_SIGNUPS = f"""(
    WITH signups AS (
        SELECT request_id, ts_ms, username, {NAME_HASH} AS hashed FROM api_requests WHERE route = 'register'),
    winners AS (
        SELECT hashed, request_id AS winner, username AS winning_name FROM signups
        WHERE username NOT IN (SELECT username FROM accounts) AND hashed NOT IN (SELECT uid FROM accounts)
        QUALIFY row_number() OVER (PARTITION BY hashed ORDER BY ts_ms, request_id) = 1)
    SELECT request_id, ts_ms, username, hashed AS uid,
           CASE WHEN username IS NULL THEN 'invalid'
                WHEN request_id = winner THEN 'created'
                WHEN username = winning_name OR username IN (SELECT username FROM accounts) THEN 'taken'
                ELSE 'collision' END AS outcome
    FROM signups LEFT JOIN winners USING (hashed))"""

RATING_SUBMISSION = f"""
SELECT uid, mid, coalesce(n.score, s.score) AS score, coalesce(s.ts, n.ts) AS ts,
       CASE WHEN s.ts IS NULL THEN 'inserted' WHEN n.ts IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM (SELECT uid, mid, last(score ORDER BY ts, score) AS score, min(ts) AS ts FROM {SCORED_RATINGS} GROUP BY ALL) s
FULL JOIN (SELECT uid, mid, last(stars::DOUBLE ORDER BY ts_ms, request_id) AS score, min(ts) AS ts
           FROM {_ACCEPTED_RATINGS} GROUP BY ALL) n
USING (uid, mid)"""

RATING_LOG_EXPORT = f"""
SELECT request_id,
       'MOVIE_RATING_PREFIX:' || concat_ws('|', uid, mid, regexp_replace(stars::VARCHAR, '0$', ''), ts) AS line
FROM {_ACCEPTED_RATINGS}"""

TAG_SUBMISSION = f"""
WITH added AS (
    SELECT mid, arg AS tag, ts_ms, request_id FROM api_requests SEMI JOIN accounts USING (username)
    WHERE route = 'newtag' AND arg IS NOT NULL),
texts AS (
    SELECT mid, string_agg(tag, '|' ORDER BY ts_ms NULLS FIRST, request_id, tag) AS tags, count(request_id) AS n
    FROM (FROM added UNION ALL BY NAME FROM {DISTINCT_TAGS}) GROUP BY mid)
SELECT mid, tags, coalesce(n, 0) AS n_added,
       coalesce(n, 0) + (SELECT count(*) FROM movie_tags t WHERE t.mid = movies.mid) AS n_tag_rows
FROM movies LEFT JOIN texts USING (mid)"""

REGISTRATION = f"SELECT request_id, username, uid, outcome FROM {VALIDATED_SIGNUPS}"

PREFERENCE_UPDATE = f"""
SELECT username, uid, is_first AND n IS NULL AS is_first,
       coalesce(pref_genres, []) || coalesce(chosen, []) AS pref_genres,
       coalesce(n, 0) AS n_changes
FROM accounts
LEFT JOIN (SELECT username, flatten(list({CHOSEN_GENRES} ORDER BY ts_ms, request_id)) AS chosen, count(*) AS n
           FROM api_requests WHERE route = 'pref' AND arg IS NOT NULL GROUP BY username) USING (username)"""

REMOVAL = """
SELECT 'movies' AS table_name, NULL::BIGINT AS uid, mid, NULL::BIGINT AS ts, name AS label
FROM movies ANTI JOIN (FROM api_requests WHERE route = 'remove_movie') USING (mid)
UNION ALL SELECT 'ratings', uid, mid, ts, NULL
FROM ratings ANTI JOIN (FROM api_requests WHERE route = 'remove_rating') USING (uid, mid)
UNION ALL SELECT 'movie_tags', uid, mid, ts, tag
FROM movie_tags
ANTI JOIN (SELECT uid, mid, arg AS tag FROM api_requests WHERE route = 'remove_tag') USING (uid, mid, tag)
UNION ALL SELECT 'accounts', uid, NULL, ts, username
FROM accounts ANTI JOIN (FROM api_requests WHERE route = 'remove_user') USING (username)"""
