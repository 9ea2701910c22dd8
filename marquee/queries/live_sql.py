"""SQL definitions of the reports in ``live``."""

from marquee.queries.shared_sql import SCORED_EVENTS, SEEN, best
from marquee.queries.streams_sql import LOGGED_EVENTS


def _build_online_list_ctes(events: str, event_filter: str) -> str:
    """Build the ``timeline`` CTE and the ``lists`` CTE of recommendations after each event matching ``event_filter``."""
    return f"""
    WITH timeline AS (
        SELECT *, row_number() OVER own AS turn, lead(mid) OVER own AS next_mid
        FROM {events} WINDOW own AS (PARTITION BY uid ORDER BY ts, seq)),
    candidates AS (
        SELECT e.seq, e.uid, e.turn, n.mid FROM timeline e JOIN movie_neighbors n ON n.src_mid = e.mid
        WHERE {event_filter}
          AND NOT EXISTS (FROM ratings r WHERE r.uid = e.uid AND r.mid = n.mid)
          AND NOT EXISTS (FROM timeline t WHERE t.uid = e.uid AND t.mid = n.mid AND t.turn <= e.turn)
        QUALIFY row_number() OVER (PARTITION BY e.seq ORDER BY n.score DESC, n.mid) <= 20),
    scores AS (
        SELECT c.seq, c.uid, c.mid, avg(n.score * r.score) + log10(greatest(count(*) FILTER (r.score > 3), 1))
               - log10(greatest(count(*) FILTER (r.score <= 3), 1)) AS score
        FROM candidates c JOIN movie_neighbors n ON n.src_mid = c.mid AND n.score > 0.7
        JOIN timeline r ON r.uid = c.uid AND r.mid = n.mid AND r.turn BETWEEN c.turn - 19 AND c.turn
        GROUP BY ALL),
    lists AS {best("scores", "seq", 20)}"""


ONLINE_LISTS = f"{_build_online_list_ctes(SCORED_EVENTS, 'next_mid IS NULL')} SELECT uid, mid, score, rank FROM lists"

LOG_TO_RECOMMENDATIONS = f"""
{_build_online_list_ctes(f"({LOGGED_EVENTS})", "next_mid IS NULL")}
SELECT uid, turn AS n_events, mid AS trigger_mid, coalesce(mids, []) AS mids, top_score
FROM timeline
LEFT JOIN (SELECT seq, list(mid ORDER BY rank) AS mids, arg_min(score, rank) AS top_score FROM lists GROUP BY seq)
USING (seq)
WHERE next_mid IS NULL"""

UNSEEN_NEIGHBORS = f"""
SELECT uid, src_mid, (row_number() OVER (PARTITION BY uid, src_mid ORDER BY score DESC, mid))::INTEGER AS rank,
       mid, score
FROM (SELECT DISTINCT uid, mid AS src_mid FROM rating_events) JOIN movie_neighbors USING (src_mid)
ANTI JOIN {SEEN} USING (uid, mid) QUALIFY rank <= 20"""

ONLINE_REPLAY_BACKTEST = f"""
{_build_online_list_ctes(SCORED_EVENTS, "true")}
SELECT seq, e.uid, count(rank)::INTEGER AS n_recs, arg_min(l.mid, rank) AS top_mid, arg_min(l.score, rank) AS top_score,
       next_mid, max(rank) FILTER (l.mid = next_mid) AS next_rank
FROM timeline e LEFT JOIN lists l USING (seq) GROUP BY seq, e.uid, next_mid"""
