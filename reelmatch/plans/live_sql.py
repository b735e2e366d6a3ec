"""DuckDB SQL for live scoring, expressed as batch queries over all events."""

from reelmatch.plans.factors_sql import SIMILAR_PAIRS
from reelmatch.plans.inputs_sql import NEIGHBOUR_ENTRIES, RATE_CALLS, TOPIC_EVENTS


def _scored_candidates_sql(
    events: str, trigger_predicate: str, edges: str = NEIGHBOUR_ENTRIES
) -> str:
    """Build CTEs ending in `scored`, the candidates for each event matching `trigger_predicate`."""
    return f"""
        edges AS {edges},
        timeline AS (
            SELECT *, row_number() OVER in_order AS step, lead(mid) OVER in_order AS next_mid
            FROM {events} WINDOW in_order AS (PARTITION BY uid ORDER BY ts, seq)
        ),
        candidates AS (
            SELECT t.uid, t.step, t.mid AS trigger_mid, e.mid, e.score AS similarity
            FROM timeline t JOIN edges e ON e.owner = t.mid
            ANTI JOIN ratings r ON r.uid = t.uid AND r.mid = e.mid
            ANTI JOIN timeline past ON past.uid = t.uid AND past.mid = e.mid AND past.step <= t.step
            WHERE {trigger_predicate}
            QUALIFY row_number() OVER (PARTITION BY t.uid, t.step ORDER BY e.pos) <= 20
        ),
        hits AS (
            SELECT c.uid, c.step, c.mid, avg(e.score * recent.score) AS mean,
                   count(*) FILTER (recent.score > 3) AS likes,
                   count(*) FILTER (recent.score <= 3) AS dislikes
            FROM candidates c
            JOIN (
                SELECT uid, mid, score, unnest(range(step, step + 20)) AS step FROM timeline
            ) recent USING (uid, step)
            JOIN edges e ON e.owner = c.mid AND e.mid = recent.mid AND e.score > 0.7
            GROUP BY ALL
        ),
        scored AS (
            SELECT *, coalesce(likes, 0) AS n_likes, coalesce(dislikes, 0) AS n_dislikes,
                   mean + log10(greatest(likes, 1)) - log10(greatest(dislikes, 1)) AS boosted,
                   round(mean::DECIMAL(38, 11), 6)::DOUBLE AS base_score,
                   round(boosted::DECIMAL(38, 11), 6)::DOUBLE AS score
            FROM candidates LEFT JOIN hits USING (uid, step, mid)
        )
    """


def live_lists_sql(events: str, edges: str = NEIGHBOUR_ENTRIES) -> str:
    """Build the query for each user's recommendations after their latest event."""
    return f"""
        WITH {_scored_candidates_sql(events, "t.next_mid IS NULL", edges)}
        SELECT uid, mid, row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid) AS pos, score
        FROM scored WHERE score IS NOT NULL
    """


COSINE_ENTRIES = f"""(
    SELECT mid AS owner, sim_mid AS mid, score,
           row_number() OVER (PARTITION BY p.mid ORDER BY score DESC, sim_mid) AS pos
    FROM ({SIMILAR_PAIRS}) p
)"""

FIRST_PUBLISHED_LISTS = f"""
    SELECT owner AS mid, pos, mid AS sim_mid, score, 1 AS model_version
    FROM {COSINE_ENTRIES}
"""

LISTS_FROM_TOPIC = live_lists_sql(TOPIC_EVENTS)

LISTS_FROM_CALLS = live_lists_sql(RATE_CALLS)

CANDIDATE_SCORES = f"""
    WITH {_scored_candidates_sql(TOPIC_EVENTS, "t.next_mid IS NULL")}
    SELECT uid, mid, trigger_mid, similarity, n_likes, n_dislikes, base_score, score FROM scored
"""

UPSERTED_LISTS = f"""
    SELECT uid, CASE WHEN new_mids IS NULL THEN 'kept' WHEN old_mids IS NULL THEN 'inserted'
                     ELSE 'replaced' END AS outcome,
           len(coalesce(new_mids, old_mids)) AS n_recs, coalesce(new_mids, old_mids) AS rec_mids
    FROM (
        SELECT uid, [item.mid FOR item IN stream_recs] AS old_mids
        FROM user_lists WHERE stream_recs IS NOT NULL
    ) FULL JOIN (
        SELECT uid, coalesce(list(mid ORDER BY mid) FILTER (mid IS NOT NULL), []) AS new_mids
        FROM (SELECT DISTINCT uid FROM {TOPIC_EVENTS}) LEFT JOIN ({LISTS_FROM_TOPIC}) USING (uid)
        GROUP BY uid
    ) USING (uid)
"""

REPLAY_HIT_RATE = f"""
    WITH {_scored_candidates_sql(TOPIC_EVENTS, "t.next_mid IS NOT NULL")},
    lists AS (SELECT uid, step, list(mid) AS mids FROM scored WHERE score IS NOT NULL GROUP BY ALL)
    SELECT uid, count(*) AS n_trials, count(mids) AS n_with_list,
           count(*) FILTER (list_contains(mids, next_mid)) AS n_found,
           n_found / n_trials AS hit_rate
    FROM timeline LEFT JOIN lists USING (uid, step) WHERE next_mid IS NOT NULL GROUP BY uid
"""
