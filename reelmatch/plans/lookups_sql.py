"""DuckDB SQL for the lookups that serve read requests."""

from reelmatch.plans.inputs_sql import MOVIE_SUMMARIES, CATALOGUE, NEIGHBOUR_ENTRIES

PAGE_VIEWS = """(
    SELECT DISTINCT username, a.uid, mid FROM service_calls JOIN accounts a USING (username)
    WHERE route = 'mytag'
)"""

MOVIE_LOOKUP_RESULTS = f"""
    SELECT seq, c.mid, m.mid IS NOT NULL AS found, m.* EXCLUDE (mid), avg_score
    FROM service_calls c
    LEFT JOIN {CATALOGUE} m ON m.mid = c.mid
    LEFT JOIN {MOVIE_SUMMARIES} card ON card.mid = c.mid
    WHERE route = 'info'
"""

RATING_LOOKUP_RESULTS = """
    SELECT seq, c.uid, c.mid, r.uid IS NOT NULL AS found, r.score, r.ts
    FROM service_calls c LEFT JOIN ratings r ON r.uid = c.uid AND r.mid = c.mid
    WHERE route = 'find_rating'
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY r.ts NULLS LAST, r.score NULLS LAST) = 1
"""

USER_LOOKUP_RESULTS = """
    SELECT seq, route, a.uid IS NOT NULL AS found, a.*
    FROM service_calls c LEFT JOIN accounts a ON a.username = c.username WHERE route = 'login'
    UNION ALL
    SELECT seq, route, a.uid IS NOT NULL, a.*
    FROM service_calls c LEFT JOIN accounts a ON a.uid = c.uid WHERE route = 'find_user'
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY a.created_ms, a.username) = 1
"""

REQUESTED_MOVIE_TAGS = """
    SELECT uid, mid, tag, ts FROM movie_tags
    WHERE mid IN (SELECT mid FROM service_calls WHERE route = 'tag')
"""

OWN_MOVIE_TAGS = f"""
    SELECT username, uid, mid, tag, ts FROM {PAGE_VIEWS} JOIN movie_tags USING (uid, mid)
"""

USER_RATED_MOVIES = f"""
    SELECT username, mid, name, genres, score AS own_score
    FROM accounts JOIN ratings USING (uid) JOIN {CATALOGUE} USING (mid)
    WHERE isfinite(score)
        AND username IN (SELECT username FROM service_calls WHERE route = 'myrate')
    QUALIFY row_number() OVER (
        PARTITION BY username, mid ORDER BY ts DESC NULLS LAST, score DESC
    ) = 1
"""

MOVIE_DETAIL_PAGES = f"""
    SELECT username, mid, name, avg_score,
        (SELECT count(*) FROM movie_tags t WHERE t.mid = v.mid) AS n_tag_rows,
        coalesce((
            SELECT list(tag ORDER BY tag) FROM movie_tags t
            WHERE t.mid = v.mid AND t.uid = v.uid AND tag IS NOT NULL
        ), []) AS own_tags,
        coalesce((
            SELECT list(e.mid ORDER BY pos) FROM {NEIGHBOUR_ENTRIES} e
            WHERE owner = v.mid AND pos <= 6 AND e.mid IN (SELECT mid FROM movies)
        ), []) AS similar_mids
    FROM {PAGE_VIEWS} v JOIN {MOVIE_SUMMARIES} USING (mid)
"""
