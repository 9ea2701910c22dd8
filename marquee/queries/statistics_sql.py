"""SQL definitions of the reports in ``statistics``."""

from marquee.queries.shared_sql import (
    AVERAGES,
    COUNTS,
    GENRE_SCORES,
    GENRE_MEMBERSHIP,
    MERGED_RATINGS,
    YEARMONTH,
    best,
    with_movie_details,
)

_MONTHLY = f"(SELECT mid, {YEARMONTH} AS yearmonth, count(*) AS n_ratings FROM ratings GROUP BY ALL)"

_RELEASES = """(
    SELECT mid, CASE WHEN regexp_full_match(issue, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') AND right(issue, 4) <> '0000'
                     THEN try_strptime(issue, '%B %d, %Y')::DATE END AS issue_date
    FROM movies)"""


def _top_100(relation: str, order_by: str) -> str:
    return f"(SELECT (row_number() OVER (ORDER BY {order_by}, mid))::INTEGER AS rank, * FROM {relation} QUALIFY rank <= 100)"


RATING_STATISTICS = f"""
SELECT 'count' AS stat, 'all' AS bucket, mid, n_ratings::DOUBLE AS value, NULL::INTEGER AS rank FROM {COUNTS}
UNION ALL SELECT 'monthly', yearmonth::VARCHAR, mid, n_ratings, NULL FROM {_MONTHLY}
UNION ALL SELECT 'average', 'all', mid, average, NULL FROM {AVERAGES}
UNION ALL SELECT 'genre_top', genre, mid, score, rank FROM {best(GENRE_SCORES, "genre", 10)}"""

INCREMENTAL_STATISTICS = f"""
SELECT mid, count(*) AS n_ratings, avg(score) AS avg_score, count(*) FILTER (NOT is_stored) AS n_inserted,
       count(*) FILTER (is_stored AND is_live) AS n_updated
FROM {MERGED_RATINGS} GROUP BY mid"""

GENRE_MEMBERS = f"SELECT * FROM {GENRE_MEMBERSHIP}"

GENRE_TOP_MOVIES = f"""
SELECT genre, rank, mid, name, score, n_scores FROM {best(GENRE_SCORES, "genre", 10)} JOIN movies USING (mid)"""

HOT_MOVIES = f"""
SELECT * FROM {with_movie_details(_top_100(_MONTHLY, "yearmonth DESC, n_ratings DESC"))}
QUALIFY rank = min(rank) OVER (PARTITION BY mid)"""

MOST_RATED_MOVIES = (
    f"SELECT * FROM {with_movie_details(_top_100(COUNTS, 'n_ratings DESC'))}"
)

NEWEST_MOVIES = f"SELECT * FROM {with_movie_details(_top_100(_RELEASES, 'issue_date DESC NULLS LAST'))}"

RATING_HISTOGRAMS = """
SELECT uid, stars, count(score) AS n_ratings
FROM (SELECT DISTINCT uid FROM accounts) CROSS JOIN (SELECT range / 2 AS stars FROM range(1, 11))
LEFT JOIN (SELECT uid, score, floor(2 * score + 0.5) / 2 AS stars FROM ratings WHERE isfinite(score)) USING (uid, stars)
GROUP BY ALL"""

# The exact counts that ``genre_audiences`` approximates.
EXACT_GENRE_AUDIENCES = f"""
SELECT genre, period, count(*) AS n_ratings, count(DISTINCT uid) AS n_raters
FROM (SELECT genre, uid, unnest([{YEARMONTH}::VARCHAR, ({YEARMONTH} // 100)::VARCHAR, 'all']) AS period
      FROM ratings JOIN {GENRE_MEMBERSHIP} USING (mid))
GROUP BY ALL"""
