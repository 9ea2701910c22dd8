"""SQL definitions of the reports in ``search``."""

from marquee.queries.shared_sql import BM25, DISTINCT_TAGS, TEXT_COLUMNS, best, tokenize

_TEXTS = f"""(
    SELECT mid, field, text FROM movies UNPIVOT (text FOR field IN ({TEXT_COLUMNS}))
    UNION ALL SELECT mid, 'tags', tag FROM {DISTINCT_TAGS})"""


def build_index_sql(texts: str) -> str:
    """Build a subquery for the inverted index of ``(mid, field, text)`` rows, with BM25 statistics."""
    return f"""(
        SELECT *, (sum(tf) OVER (PARTITION BY field, mid))::BIGINT AS dl,
               count(*) OVER (PARTITION BY field, term) AS df,
               count(DISTINCT mid) OVER (PARTITION BY field) AS n_docs,
               sum(tf) OVER (PARTITION BY field) / n_docs AS avgdl
        FROM (SELECT field, term, mid, count(*) AS tf
              FROM (SELECT mid, field, {tokenize("text")} AS term FROM {texts}) GROUP BY ALL))"""


def _words(route: str) -> str:
    return f"(SELECT DISTINCT arg AS query, {tokenize('arg')} AS word FROM api_requests WHERE route = '{route}')"


SEARCH_INDEX = f"SELECT * FROM {build_index_sql(_TEXTS)}"

TEXT_SEARCH = f"""
WITH per_field AS (
    SELECT query, mid, field, sum({BM25}) AS score
    FROM {_words("search")} JOIN {build_index_sql(_TEXTS)} ON word = term AND field IN ('name', 'descri') GROUP BY ALL),
scores AS (SELECT query, mid, max(score) AS score FROM per_field GROUP BY ALL)
SELECT query, rank, mid, score FROM {best("scores", "query", 100)}"""

# DuckDB computes edit distance on bytes, so first map each character of a word-term pair to a single byte.
FUZZY_GENRE_SEARCH = f"""
WITH per_word AS (
    SELECT query, mid, word, max((1 - edits / greatest(length(word), length(term))) * {BM25}) AS score
    FROM (SELECT *, array_to_string(list_distinct(string_split(word || term, '')), '') AS letters,
                 array_to_string(list_transform(generate_series(1, length(letters)),
                                                lambda i: chr(i::INTEGER)), '') AS codes,
                 levenshtein(translate(word, letters, codes), translate(term, letters, codes)) AS edits
          FROM {_words("genres")}, (SELECT DISTINCT {tokenize("genres")} AS term FROM movies))
    JOIN {build_index_sql(_TEXTS)} USING (term)
    WHERE field = 'genres' AND edits <= CASE WHEN length(word) <= 2 THEN 0 WHEN length(word) <= 5 THEN 1 ELSE 2 END
    GROUP BY ALL),
scores AS (SELECT query, mid, sum(score) AS score FROM per_word GROUP BY ALL)
SELECT query, rank, mid, score FROM {best("scores", "query", 100)}"""


def _text_matches(texts: str) -> str:
    return f"""(
    WITH entries AS {build_index_sql(f"(SELECT mid, '' AS field, text FROM {texts})")},
    picked AS (
        SELECT mid AS src_mid, term, tf * ln(1 + (n_docs - df + 0.5) / (df + 0.5)) AS interest
        FROM entries WHERE tf >= 2 AND df >= 5
        QUALIFY row_number() OVER (PARTITION BY mid ORDER BY interest DESC, term) <= 25)
    SELECT src_mid, mid, sum({BM25}) AS score
    FROM (SELECT *, count(*) OVER (PARTITION BY src_mid) AS n_picked FROM picked) JOIN entries USING (term)
    WHERE mid <> src_mid GROUP BY src_mid, mid, n_picked HAVING count(*) >= greatest(1, floor(0.3 * n_picked)))"""


TEXT_MATCHES = _text_matches(_TEXTS)

MORE_LIKE_THIS = (
    f"SELECT src_mid, rank, mid, score FROM {best(TEXT_MATCHES, 'src_mid', 6)}"
)

_LIVE_TEXTS = f"""(
    FROM {_TEXTS} UNION ALL SELECT mid, 'tags', arg
    FROM api_requests SEMI JOIN accounts USING (username) SEMI JOIN movies USING (mid) WHERE route = 'newtag')"""

LIVE_SEARCH = f"""
SELECT 'search' AS kind, * FROM ({TEXT_SEARCH})
UNION ALL SELECT 'genres', * FROM ({FUZZY_GENRE_SEARCH})
UNION ALL SELECT 'like', src_mid::VARCHAR, rank, mid, score FROM {best(_text_matches(_LIVE_TEXTS), "src_mid", 6)}"""
