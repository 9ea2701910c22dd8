"""SQL definitions of the reports in ``content``."""

from marquee.queries.shared_sql import best, trim

_GENRE_TERMS = r"(SELECT mid, unnest(string_split_regex(lower(genres), '[| \t\n\x0B\f\r]')) AS term FROM movies)"

_CREDIT_AND_TAG_TERMS = f"""(
    SELECT mid, kind || nullif({trim("lower(text)")}, '') AS term
    FROM (SELECT mid, 'actor ' AS kind, unnest(string_split(actors, '|')) AS text FROM movies
          UNION ALL SELECT mid, 'director ', unnest(string_split(directors, '|')) FROM movies
          UNION ALL SELECT mid, 'tag ', tag FROM movie_tags SEMI JOIN movies USING (mid)))"""


def _weights(terms: str) -> str:
    return f"""
        SELECT *, count(*) OVER (PARTITION BY term) AS df,
               tf * ln(((SELECT count(*) FROM movies) + 1) / (df + 1)) AS weight
        FROM (SELECT mid, term, count(*) AS tf FROM {terms} WHERE term <> '' GROUP BY ALL)"""


def _cosine_similarities(terms: str, above: float) -> str:
    return f"""(
        WITH units AS (
            SELECT mid, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY mid)) AS x
            FROM ({_weights(terms)}) WHERE weight > 0)
        SELECT a.mid AS src_mid, b.mid, round(sum(a.x * b.x), 9) AS score
        FROM units a JOIN units b ON a.term = b.term AND a.mid <> b.mid GROUP BY ALL HAVING score > {above})"""


GENRE_TFIDF = _weights(_GENRE_TERMS)

CONTENT_LIST_SUMMARIES = f"""
SELECT m.mid, count(score) AS n_similar, coalesce(sum(score), 0) AS score_sum,
       min((-score, c.mid))[2] AS best_mid, max(score) AS best_score,
       max((-score, c.mid))[2] AS last_mid, min(score) AS last_score
FROM movies m LEFT JOIN {_cosine_similarities(_GENRE_TERMS, 0.6)} c ON c.src_mid = m.mid GROUP BY m.mid"""

CONTENT_TOP_NEIGHBORS = f"SELECT src_mid, rank, mid, score FROM {best(_cosine_similarities(_GENRE_TERMS, 0.6), 'src_mid', 20)}"

CREDIT_AND_TAG_NEIGHBORS = f"""
SELECT src_mid, rank, mid, score FROM {best(_cosine_similarities(_CREDIT_AND_TAG_TERMS, 0), "src_mid", 20)}"""
