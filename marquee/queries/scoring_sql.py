"""SQL definitions of the reports in ``scoring``."""

from marquee.queries.shared_sql import (
    COUNTS,
    MOVIE_VECTORS,
    PREDICTIONS,
    SCORED_EVENTS,
    SCORED_RATINGS,
    SEEN,
    USER_VECTORS,
    best,
    dot,
)

_PREDICTION = dot("u.features", "m.features")
_LISTS = best(PREDICTIONS, "uid", 20)

PREDICTED_RATINGS = f"""
SELECT uid, mid, round({_PREDICTION}, 9) AS prediction
FROM (SELECT DISTINCT uid, mid FROM rating_events)
JOIN {USER_VECTORS} u USING (uid) JOIN {MOVIE_VECTORS} m USING (mid)"""

STORED_MODEL_RMSE = f"""
SELECT count(*) AS n_ratings, count({_PREDICTION}) AS n_scored, sqrt(avg(pow({_PREDICTION} - score, 2))) AS rmse
FROM {SCORED_RATINGS} LEFT JOIN {USER_VECTORS} u USING (uid) LEFT JOIN {MOVIE_VECTORS} m USING (mid)"""

USER_TOP_RECOMMENDATIONS = f"SELECT uid, rank, mid, score FROM {_LISTS}"

REQUESTED_USER_LISTS = f"""
SELECT request_id, a.uid, l.rank, l.mid, l.score
FROM api_requests q JOIN accounts a USING (username)
JOIN {best(PREDICTIONS, "uid", 2**31 - 1)} l ON l.uid = a.uid AND l.rank <= q.num
WHERE route = 'wish'"""

UNSEEN_USER_RECOMMENDATIONS = f"""
SELECT uid, rank, mid, score FROM {best(f"{PREDICTIONS} ANTI JOIN {SEEN} USING (uid, mid)", "uid", 20)}"""

OFFLINE_RANKING_QUALITY = f"""
WITH lists AS {_LISTS},
liked AS (SELECT uid, mid FROM {SCORED_EVENTS} GROUP BY uid, mid HAVING last(score ORDER BY ts, seq) > 3),
hits AS (
    SELECT uid, count(*) AS n_liked, count(rank) AS n_hits, coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM liked LEFT JOIN lists USING (uid, mid) GROUP BY uid)
SELECT uid, n_liked, (SELECT count(*) FROM lists WHERE lists.uid = hits.uid) AS n_listed, n_hits,
       n_hits / n_liked AS recall,
       gain / list_sum(list_transform(generate_series(1, least(20, n_liked)), lambda r: 1 / log2(r + 1))) AS ndcg
FROM hits"""

RECOMMENDATION_EXPOSURE = f"""
SELECT mid, count(rank) AS n_lists, count(*) FILTER (rank = 1) AS n_first, avg(rank) AS mean_rank,
       coalesce(max(n_ratings), 0) AS n_ratings
FROM movies LEFT JOIN {_LISTS} USING (mid) LEFT JOIN {COUNTS} USING (mid) GROUP BY mid"""

FACTOR_SIMILARITY = f"""
WITH v AS (SELECT *, sqrt({dot("features", "features")}) AS norm FROM {MOVIE_VECTORS} WHERE norm > 0)
SELECT a.mid AS src_mid, b.mid, round({dot("a.features", "b.features")} / (a.norm * b.norm), 9) AS score
FROM v a, v b WHERE a.mid <> b.mid AND score > 0.6"""

NEIGHBOR_LIST_DRIFT = f"""
SELECT src_mid AS mid, count(o.score) AS n_old, count(n.score) AS n_new, count(o.score + n.score) AS n_both,
       n_both / (n_old + n_new - n_both) AS jaccard
FROM movie_neighbors o FULL JOIN ({FACTOR_SIMILARITY}) n USING (src_mid, mid) GROUP BY src_mid"""

PACKED_NEIGHBOR_LISTS = """
SELECT src_mid, count(*)::INTEGER AS n_recs, list({'mid': mid, 'score': score} ORDER BY score DESC, mid) AS recs
FROM movie_neighbors GROUP BY src_mid"""

NEIGHBOR_COMPONENTS = """
WITH RECURSIVE
links AS (SELECT src_mid AS a, mid AS b FROM movie_neighbors UNION SELECT mid, src_mid FROM movie_neighbors),
nodes AS (SELECT mid FROM movies UNION SELECT a FROM links),
reached(origin, mid) AS (
    SELECT mid, mid FROM nodes WHERE mid NOT IN (SELECT a FROM links WHERE b < a)
    UNION SELECT origin, b FROM reached JOIN links ON a = mid WHERE b > origin)
SELECT mid, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS size FROM reached GROUP BY mid"""
