"""SQL definitions of the reports in ``loading``."""

from marquee.queries.shared_sql import DISTINCT_TAGS, is_decimal, is_integer, trim
from marquee.tables import MOVIE_TEXT_COLUMNS

_VALIDATED_LINES = f"""(
    SELECT *, len(f) < if(file_name = 'movies.csv', 10, 4) AS is_short,
           CASE WHEN is_short THEN NULL
                WHEN NOT {is_integer("f[1]")} THEN 1
                WHEN file_name = 'movies.csv' THEN NULL
                WHEN NOT {is_integer("f[2]")} THEN 2
                WHEN file_name = 'ratings.csv' AND NOT {is_decimal("f[3]")} THEN 3
                WHEN NOT {is_integer("f[4]")} THEN 4 END AS bad_field
    FROM (SELECT *, list_transform(string_split(line, if(file_name = 'movies.csv', '^', ',')),
                                   lambda x: {trim("x")}) AS f
          FROM import_lines WHERE file_name IN ('movies.csv', 'ratings.csv', 'tags.csv')))"""

_VALID_LINES = f"{_VALIDATED_LINES} WHERE NOT is_short AND bad_field IS NULL"

MOVIE_FILE = f"""
SELECT line_id, f[1]::BIGINT AS mid, {", ".join(f"f[{i}] AS {name}" for i, name in enumerate(MOVIE_TEXT_COLUMNS, 2))}
FROM {_VALID_LINES} AND file_name = 'movies.csv'"""

RATING_FILE = f"""
SELECT line_id, f[1]::BIGINT AS uid, f[2]::BIGINT AS mid, f[3]::DOUBLE AS score, f[4]::BIGINT AS ts
FROM {_VALID_LINES} AND file_name = 'ratings.csv'"""

TAG_FILE = f"""
SELECT line_id, f[1]::BIGINT AS uid, f[2]::BIGINT AS mid, f[3] AS tag, f[4]::BIGINT AS ts
FROM {_VALID_LINES} AND file_name = 'tags.csv'"""

IMPORT_REJECTS = f"""
SELECT line_id, file_name, line, len(f)::INTEGER AS n_fields, if(is_short, 'short', 'bad_number') AS reason, bad_field
FROM {_VALIDATED_LINES} WHERE is_short OR bad_field IS NOT NULL"""

_LOADED = f"WITH m AS ({MOVIE_FILE}), r AS ({RATING_FILE}), t AS ({TAG_FILE})"

CATALOG_LOAD = f"""
{_LOADED}
SELECT mid, name, n_lines, coalesce(n_ratings, 0) AS n_ratings, coalesce(n_tags, 0) AS n_tags, tags
FROM (SELECT mid, arg_max(name, line_id) AS name, count(*) AS n_lines FROM m GROUP BY mid)
LEFT JOIN (SELECT mid, count(*) AS n_ratings FROM r GROUP BY mid) USING (mid)
LEFT JOIN (SELECT mid, count(*) AS n_tags, string_agg(DISTINCT tag, '|' ORDER BY tag) AS tags FROM t GROUP BY mid)
USING (mid)"""

# The Gregorian calendar repeats every 146,097 days, so the month can be derived for any epoch timestamp.
FULL_REFRESH = f"""
{_LOADED},
days AS (SELECT mid, (ts - (ts % 86400 + 86400) % 86400) // 86400 AS day,
                (day % 146097 + 146097) % 146097 AS in_cycle FROM r),
months AS (SELECT DISTINCT mid, day - in_cycle, date_trunc('month', DATE '1970-01-01' + in_cycle::INTEGER) FROM days),
rated AS (SELECT arg_max(genres, line_id) AS genres FROM m SEMI JOIN r USING (mid) GROUP BY mid)
SELECT 'movies' AS table_name, count(*) AS n_entries FROM m
UNION ALL SELECT 'ratings', count(*) FROM r
UNION ALL SELECT 'tags', count(*) FROM t
UNION ALL SELECT 'rejects', count(*) FROM ({IMPORT_REJECTS})
UNION ALL SELECT unnest(['search_documents', 'content_lists']), count(DISTINCT mid) FROM m
UNION ALL SELECT unnest(['rating_counts', 'averages', 'movie_lists']), count(DISTINCT mid) FROM r
UNION ALL SELECT 'monthly_counts', count(*) FROM months
UNION ALL SELECT 'genre_lists', count(DISTINCT genre)
FROM genre_list JOIN rated ON contains(lower(genres), lower(genre))
UNION ALL SELECT 'user_lists', count(DISTINCT uid) FROM r"""

TAGGED_CATALOG = f"""
SELECT movies.*, tags, coalesce(n_tags, 0) AS n_tags
FROM movies
LEFT JOIN (SELECT mid, string_agg(tag, '|' ORDER BY tag) AS tags, count(*) AS n_tags FROM {DISTINCT_TAGS} GROUP BY mid)
USING (mid)"""

_BASE_COLUMNS = {
    "movies": ("mid", *MOVIE_TEXT_COLUMNS),
    "ratings": ("uid", "mid", "score", "ts"),
    "movie_tags": ("uid", "mid", "tag", "ts"),
    "accounts": ("username", "uid", "is_first", "ts", "pref_genres"),
}

JSON_EXPORT_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct FROM {table}"""
    for table, columns in _BASE_COLUMNS.items()
    for column in columns
)

RATINGS_KEYED_STORE = " UNION ALL ".join(
    f"""SELECT '{key}' AS key_kind, {key} AS key_id, count(ts) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
        FROM (SELECT DISTINCT {key} FROM api_requests WHERE route = '{route}' AND {key} IS NOT NULL)
        LEFT JOIN ratings USING ({key}) GROUP BY {key}"""
    for key, route in (("uid", "rating"), ("mid", "info"))
)

STORE_INTEGRITY_AUDIT = """
SELECT 'rating_unknown_movie' AS check_name, count(*) AS n_checked,
       count(*) FILTER (mid NOT IN (SELECT mid FROM movies)) AS n_failed FROM ratings
UNION ALL SELECT 'rating_without_account', count(*),
       count(*) FILTER (uid NOT IN (SELECT uid FROM accounts)) FROM ratings
UNION ALL SELECT 'rating_bad_score', count(*),
       count(*) FILTER (score IS NULL OR score NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) FROM ratings
UNION ALL SELECT 'rating_repeated_pair', count(*), count(*) - count(DISTINCT (uid, mid)) FROM ratings
UNION ALL SELECT 'tag_unknown_movie', count(*), count(*) FILTER (mid NOT IN (SELECT mid FROM movies)) FROM movie_tags
UNION ALL SELECT 'account_shared_uid', count(*),
       count(*) FILTER (uid IN (SELECT uid FROM accounts GROUP BY uid HAVING count(*) > 1)) FROM accounts
UNION ALL SELECT 'movie_unrated', count(*), count(*) FILTER (mid NOT IN (SELECT mid FROM ratings)) FROM movies
UNION ALL SELECT 'movie_without_neighbors', count(*),
       count(*) FILTER (mid NOT IN (SELECT src_mid FROM movie_neighbors)) FROM movies"""
