"""SQL definitions of the reports in ``lookups``."""

from marquee.queries.shared_sql import (
    AVERAGES,
    RANKED_NEIGHBORS,
    SCORED_RATINGS,
    TEXT_COLUMNS,
    with_movie_details,
)

_LATEST_RATINGS = f"(FROM {SCORED_RATINGS} QUALIFY row_number() OVER (PARTITION BY uid, mid ORDER BY ts DESC, score DESC) = 1)"

_REQUESTED_NEIGHBORS = f"""(
    SELECT request_id, src_mid, rank, n.mid, n.score
    FROM api_requests q JOIN {RANKED_NEIGHBORS} n ON src_mid = q.mid AND rank <= num WHERE route = 'same')"""

MOVIE_INFO_LOOKUP = f"""
SELECT q.mid, n_requests, m.mid IS NOT NULL AS found, {TEXT_COLUMNS}, if(found, coalesce(average, 0), NULL) AS avg_score
FROM (SELECT mid, count(*) AS n_requests FROM api_requests WHERE route = 'info' AND mid IS NOT NULL GROUP BY mid) q
LEFT JOIN movies m USING (mid) LEFT JOIN {AVERAGES} USING (mid)"""

SIMILAR_MOVIES = f"SELECT * FROM {with_movie_details(_REQUESTED_NEIGHBORS)}"

RATED_MOVIES = f"""
SELECT username, mid, name, genres, score, r.ts
FROM accounts JOIN {_LATEST_RATINGS} r USING (uid) JOIN movies USING (mid)
WHERE username IN (SELECT username FROM api_requests WHERE route = 'myrate')"""

RATING_LOOKUP = f"""
SELECT request_id, uid, mid, r.ts IS NOT NULL AS found, r.score, r.ts
FROM api_requests LEFT JOIN {_LATEST_RATINGS} r USING (uid, mid) WHERE route = 'rating'"""

TAG_LOOKUP = """
SELECT 'tag' AS route, NULL::VARCHAR AS username, mid, uid, tag, ts
FROM movie_tags WHERE mid IN (SELECT mid FROM api_requests WHERE route = 'tag')
UNION ALL SELECT 'mytag', username, mid, uid, tag, t.ts
FROM (SELECT DISTINCT username, mid FROM api_requests WHERE route = 'mytag')
JOIN accounts USING (username) JOIN movie_tags t USING (uid, mid)"""

ACCOUNT_LOOKUP = """
SELECT request_id, a.uid IS NOT NULL AS found, count(a.uid) OVER (PARTITION BY request_id) AS n_matches,
       a.username, a.uid, is_first, pref_genres
FROM (FROM api_requests WHERE route = 'user') q
LEFT JOIN accounts a ON if(q.username IS NULL, q.uid = a.uid, q.username = a.username)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts, a.username) = 1"""
