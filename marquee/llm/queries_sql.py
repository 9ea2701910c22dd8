"""Brute-force DuckDB SQL reference implementations of selected corpus reports."""

_WORDS_EXPR = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_EXPR} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, size, array_to_string(words[place : place + size - 1], ' ') AS spelling
    FROM items, unnest(range(1, len(words) - size + 2)) AS places(place) WHERE size > 0),
docs AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
doc_words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
passages AS (
    SELECT doc_id, place, size, string_agg(word, ' ') OVER ahead AS spelling
    FROM doc_words, (SELECT DISTINCT size FROM windows)
    WINDOW ahead AS (PARTITION BY doc_id, size ORDER BY place ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING)),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
    FROM passages JOIN windows USING (size, spelling)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_places, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_places, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

REPEATED_PASSAGES = """
WITH docs AS (SELECT doc_id, regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS octets FROM documents),
bytes AS (SELECT doc_id, unnest(octets) AS octet, generate_subscripts(octets, 1) AS place FROM docs),
windows AS (
    SELECT *, string_agg(octet, '') OVER ahead AS content FROM bytes
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (
    SELECT *, len(content) = 100 AND min(doc_id) OVER (PARTITION BY content) < doc_id AS is_repeat FROM windows),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes FROM judged),
runs AS (SELECT *, lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS last_went FROM covered)
SELECT doc_id, count(octet) AS n_bytes, count(*) FILTER (goes) AS n_removed,
    count(*) FILTER (goes AND NOT last_went) AS n_spans,
    sha256(unhex(coalesce(string_agg(octet, '' ORDER BY place) FILTER (NOT goes), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding IF isfinite(x)] AS vector
    FROM embeddings WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""
