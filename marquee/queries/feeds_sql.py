"""SQL definitions of the reports in ``feeds``."""

from marquee.queries.live_sql import ONLINE_LISTS
from marquee.queries.search_sql import MORE_LIKE_THIS
from marquee.queries.shared_sql import (
    COUNTS,
    DISTINCT_TAGS,
    GENRE_SCORES,
    PREDICTIONS,
    RANKED_NEIGHBORS,
    best,
    with_movie_details,
)
from marquee.queries.statistics_sql import HOT_MOVIES, MOST_RATED_MOVIES, NEWEST_MOVIES

COLD_START_FEED = f"""
SELECT username, genre, rank, mid, score
FROM (SELECT username, len(pref_genres) AS n, split_part(pref_genres[(uid % n + n) % n + 1], ' ', 1) AS genre
      FROM accounts WHERE n > 0)
JOIN {best(GENRE_SCORES, "genre", 6)} USING (genre)"""

_HYBRID_LISTS = f"""(
    WITH seeds AS (
        SELECT uid, last(mid ORDER BY ts, mid) AS src_mid
        FROM (SELECT uid, mid, ts FROM ratings UNION ALL SELECT uid, mid, ts FROM rating_events) GROUP BY uid),
    weighted AS (
        SELECT uid, mid, 'cf' AS source, score * 0.3 AS score
        FROM seeds JOIN {RANKED_NEIGHBORS} USING (src_mid) WHERE rank <= 6
        UNION ALL SELECT uid, mid, 'content', score * 0.3 FROM seeds JOIN ({MORE_LIKE_THIS}) USING (src_mid)
        UNION ALL SELECT uid, mid, 'stream', score * 0.4 FROM ({ONLINE_LISTS}) WHERE rank <= 6)
    SELECT *, (row_number() OVER (PARTITION BY uid ORDER BY round(score, 9) DESC, mid, source))::INTEGER AS rank
    FROM weighted QUALIFY rank <= 6)"""

_MODEL_LISTS = f"(SELECT *, 'model' AS source FROM {best(PREDICTIONS, 'uid', 6)})"


def _build_feeds_sql(recommendations: str) -> str:
    """Build the SQL for each account's feed from per-uid ``recommendations``, falling back to the cold-start feed."""
    return f"""(
        WITH own AS (SELECT username, rank, mid, source, score FROM accounts JOIN {recommendations} USING (uid)),
        served AS (
            FROM own
            UNION ALL SELECT username, rank, mid, 'genre', score
            FROM ({COLD_START_FEED}) ANTI JOIN own USING (username))
        FROM {with_movie_details("served")} QUALIFY rank = min(rank) OVER (PARTITION BY username, mid))"""


HYBRID_FEED = f"""
SELECT * FROM {_build_feeds_sql(_HYBRID_LISTS)} WHERE username IN (SELECT username FROM api_requests WHERE route = 'guess')"""

OFFLINE_FEED = f"""
SELECT * FROM {_build_feeds_sql(_MODEL_LISTS)} WHERE username IN (SELECT username FROM api_requests WHERE route = 'wish')"""

HOME_PAGE_FEEDS = f"""
WITH charts AS (
    SELECT 'hot' AS shelf, rank, mid, name FROM ({HOT_MOVIES})
    UNION ALL SELECT 'most_rated', rank, mid, name FROM ({MOST_RATED_MOVIES})
    UNION ALL SELECT 'new', rank, mid, name FROM ({NEWEST_MOVIES}))
SELECT username, charts.* FROM accounts, charts WHERE rank <= 6
UNION ALL SELECT username, 'guess', rank, mid, name FROM {_build_feeds_sql(_HYBRID_LISTS)}
UNION ALL SELECT username, 'wish', rank, mid, name FROM {_build_feeds_sql(_MODEL_LISTS)}"""

MOVIE_DETAIL_PAGES = f"""
SELECT mid, name, avg_score, coalesce(n_ratings, 0) AS n_ratings, coalesce(tags, []) AS tags,
       coalesce(similar_mids, []) AS similar_mids
FROM {with_movie_details("(SELECT mid FROM movies)")} LEFT JOIN {COUNTS} USING (mid)
LEFT JOIN (SELECT mid, list(tag ORDER BY tag) AS tags FROM {DISTINCT_TAGS} GROUP BY mid) USING (mid)
LEFT JOIN (SELECT src_mid AS mid, list(n.mid ORDER BY rank) AS similar_mids
           FROM {RANKED_NEIGHBORS} n SEMI JOIN movies USING (mid) WHERE rank <= 6 GROUP BY src_mid) USING (mid)"""
