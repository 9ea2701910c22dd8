"""Subqueries and expressions shared by the SQL definitions."""

from marquee.tables import MOVIE_TEXT_COLUMNS


def trim(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def tokenize(expr: str) -> str:
    return rf"unnest(regexp_extract_all(lower({expr}), '[\p{{L}}\p{{N}}]+'))"


def is_integer(expr: str) -> str:
    return f"regexp_full_match({expr}, '[+-]?[0-9]{{1,18}}')"


def is_decimal(expr: str) -> str:
    return rf"regexp_full_match({expr}, '[+-]?[0-9]{{1,18}}(\.[0-9]+)?')"


def best(relation: str, partition_by: str, k: int) -> str:
    """Build a subquery for the top ``k`` rows per partition by ``score``, adding ``rank``. Ties break on ``mid``."""
    return f"""(
        SELECT *, (row_number() OVER (PARTITION BY {partition_by} ORDER BY round(score, 9) DESC, mid))::INTEGER AS rank
        FROM {relation} QUALIFY rank <= {k})"""


def with_movie_details(relation: str) -> str:
    """Build a subquery that inner joins ``relation`` to the movie catalog, adding ``name`` and ``avg_score``."""
    return f"""(
        SELECT r.*, m.name, coalesce(a.average, 0) AS avg_score
        FROM {relation} r JOIN movies m USING (mid) LEFT JOIN {AVERAGES} a USING (mid))"""


def valid_vectors(table: str) -> str:
    return f"""(
        FROM (SELECT * REPLACE (list_filter(features, lambda x: isfinite(x)) AS features)
              FROM {table} WHERE len({table}.features) = 48)
        WHERE len(features) = 48)"""


def dot(left: str, right: str) -> str:
    return f"list_dot_product({left}, {right})"


TEXT_COLUMNS = ", ".join(MOVIE_TEXT_COLUMNS)
BM25 = "ln(1 + (n_docs - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))"

SCORED_RATINGS = "(SELECT * FROM ratings WHERE isfinite(score))"
SCORED_EVENTS = "(SELECT DISTINCT * FROM rating_events WHERE isfinite(score))"
SEEN = "(SELECT uid, mid FROM ratings UNION SELECT uid, mid FROM rating_events)"
COUNTS = "(SELECT mid, count(*) AS n_ratings FROM ratings GROUP BY mid)"
AVERAGES = f"(SELECT mid, avg(score) AS average, count(*) AS n_scores FROM {SCORED_RATINGS} GROUP BY mid)"
YEARMONTH = "strftime(make_timestamp(ts * 1000000), '%Y%m')::INTEGER"
DISTINCT_TAGS = "(SELECT DISTINCT mid, tag FROM movie_tags SEMI JOIN movies USING (mid) WHERE tag IS NOT NULL)"
USER_VECTORS = valid_vectors("user_factors")
MOVIE_VECTORS = valid_vectors("movie_factors")

GENRE_MEMBERSHIP = "(SELECT genre, mid FROM genre_list JOIN movies ON genres <> '' AND contains(lower(genres), lower(genre)))"
GENRE_SCORES = f"(SELECT genre, mid, average AS score, n_scores FROM {GENRE_MEMBERSHIP} JOIN {AVERAGES} USING (mid))"

RANKED_NEIGHBORS = """(
    SELECT *, (row_number() OVER (PARTITION BY src_mid ORDER BY score DESC, mid))::INTEGER AS rank
    FROM movie_neighbors)"""

MERGED_RATINGS = f"""(
    SELECT uid, mid, coalesce(e.score, s.score) AS score, coalesce(s.ts, e.ts) AS ts,
           s.ts IS NOT NULL AS is_stored, e.ts IS NOT NULL AS is_live
    FROM (SELECT uid, mid, last(score ORDER BY ts, score) AS score, min(ts) AS ts FROM {SCORED_RATINGS} GROUP BY ALL) s
    FULL JOIN (SELECT uid, mid, last(score ORDER BY ts, seq) AS score, min(ts) AS ts
               FROM {SCORED_EVENTS} GROUP BY ALL) e
    USING (uid, mid))"""

PREDICTIONS = f"""(
    SELECT uid, mid, round({dot("u.features", "m.features")}, 9) AS score
    FROM {USER_VECTORS} u, {MOVIE_VECTORS} m WHERE score > 0)"""
