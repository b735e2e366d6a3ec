"""DuckDB reference queries for the jobs that apply write requests."""

from reelmatch.plans.feeds_sql import cold_start_sql
from reelmatch.plans.inputs_sql import CATALOGUE, RATE_CALLS, TAG_CALLS, split_sql
from reelmatch.plans.statistics_sql import TAG_ROLLUP


def merged_ratings_sql(events: str, order: str) -> str:
    """Build a query for the ratings table after upserting `events` in the given `order`."""
    return f"""
        WITH net AS (
            SELECT uid, mid, last(score ORDER BY {order}) AS new_score, min(ts) AS first_ts
            FROM {events} GROUP BY uid, mid
        )
        SELECT coalesce(r.uid, net.uid) AS uid, coalesce(r.mid, net.mid) AS mid,
               coalesce(new_score, score) AS score, if(r.uid IS NULL, first_ts, ts) AS ts,
               CASE WHEN r.uid IS NULL THEN 'inserted' WHEN net.uid IS NULL THEN 'kept'
                    ELSE 'updated' END AS outcome
        FROM ratings r FULL JOIN net ON net.uid = r.uid AND net.mid = r.mid
    """


RATINGS_AFTER_CALLS = merged_ratings_sql(RATE_CALLS, "called_ms, seq")

RATING_LOG_LINES = f"""
    SELECT seq, uid, mid, score, ts, 'MOVIE_RATING_PREFIX:'
           || concat_ws('|', uid, mid, regexp_replace(printf('%.2f', score), '0$', ''), ts) AS line
    FROM {RATE_CALLS}
"""

STATISTICS_AFTER_CHANGES = f"""
    WITH removals AS (SELECT * FROM service_calls WHERE route = 'remove_rating'),
    standing AS (
        SELECT uid, mid, last(score ORDER BY called_ms, seq) AS new_score FROM {RATE_CALLS} c
        WHERE NOT EXISTS (
            SELECT 1 FROM removals r
            WHERE r.uid = c.uid AND r.mid = c.mid AND (r.called_ms, r.seq) > (c.called_ms, c.seq)
        ) GROUP BY uid, mid
    ),
    both_states AS (
        SELECT mid, score, true AS is_old FROM ratings
        UNION ALL SELECT mid, coalesce(new_score, score), false
        FROM (SELECT * FROM ratings ANTI JOIN removals USING (uid, mid))
        FULL JOIN standing USING (uid, mid)
    )
    SELECT mid, count(*) FILTER (is_old) AS n_before, count(*) FILTER (NOT is_old) AS n_after,
           avg(score) FILTER (is_old AND isfinite(score)) AS avg_before,
           avg(score) FILTER (NOT is_old AND isfinite(score)) AS avg_after
    FROM both_states GROUP BY mid
"""

DOCUMENT_TAGS_AFTER_CALLS = f"""
    SELECT mid, coalesce(tags || '|' || added, tags, added) AS tags, coalesce(n, 0) AS n_added,
           coalesce(n, 0) + (SELECT count(*) FROM movie_tags t WHERE t.mid = m.mid) AS n_tag_rows
    FROM {CATALOGUE} m LEFT JOIN ({TAG_ROLLUP}) USING (mid) LEFT JOIN (
        SELECT mid, string_agg(tag, '|' ORDER BY called_ms, seq) AS added, count(*) AS n
        FROM {TAG_CALLS} GROUP BY mid
    ) USING (mid)
"""

NEW_ACCOUNTS = """(
    SELECT seq, called_ms, username,
           (list_reduce([0::BIGINT] || units, lambda h, c: (h * 31 + c) % 4294967296) + 2147483648)
           % 4294967296 - 2147483648 AS uid
    FROM (
        SELECT *, flatten([
            if(c < 65536, [c], [55296 + (c - 65536) // 1024, 56320 + (c - 65536) % 1024])
            FOR c IN [unicode(letter) FOR letter IN string_split(username, '') IF letter <> '']
        ]) AS units
        FROM service_calls ANTI JOIN accounts USING (username)
        WHERE route = 'register' AND username IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY username ORDER BY called_ms, seq) = 1
    )
)"""

SIGNUP_OUTCOMES = f"""
    WITH created AS {NEW_ACCOUNTS},
    owners AS (
        SELECT uid, count(*) AS n
        FROM (SELECT uid FROM accounts UNION ALL SELECT uid FROM created) GROUP BY uid
    )
    SELECT seq, c.username, created.uid IS NOT NULL AS accepted, created.uid, n > 1 AS uid_shared
    FROM service_calls c LEFT JOIN created USING (seq) LEFT JOIN owners ON owners.uid = created.uid
    WHERE route = 'register' AND c.username IS NOT NULL
"""

GENRE_CHOICES = f"""(
    SELECT seq, called_ms, username, {split_sql("arg", ",")} AS pieces
    FROM service_calls WHERE route = 'pref' AND arg IS NOT NULL
)"""

ACCOUNTS_AFTER_CHOICES = f"""
    SELECT username, uid, is_first AND n IS NULL AS is_first, created_ms,
           if(n IS NULL, pref_genres, coalesce(pref_genres, []) || chosen) AS pref_genres,
           coalesce(n, 0) AS n_calls
    FROM accounts LEFT JOIN (
        SELECT username, flatten(list(pieces ORDER BY called_ms, seq)) AS chosen, count(*) AS n
        FROM {GENRE_CHOICES} GROUP BY username
    ) USING (username)
"""

FIRST_FEEDS = f"""
    WITH onboarded AS (
        SELECT username, uid, flatten(list(pieces ORDER BY c.called_ms, c.seq)) AS pref_genres
        FROM {NEW_ACCOUNTS} a JOIN {GENRE_CHOICES} c USING (username)
        WHERE (c.called_ms, c.seq) > (a.called_ms, a.seq) GROUP BY username, uid
    )
    SELECT username, mid, uid, genre, pos, score, name
    FROM ({cold_start_sql("onboarded")})
    JOIN onboarded USING (username) JOIN {CATALOGUE} USING (mid)
"""

ROWS_AFTER_DELETES = """
    SELECT 'movies' AS table_name, NULL::BIGINT AS uid, mid, name AS label
    FROM movies ANTI JOIN (FROM service_calls WHERE route = 'remove_movie') USING (mid)
    UNION ALL SELECT 'ratings', uid, mid, NULL
    FROM ratings ANTI JOIN (FROM service_calls WHERE route = 'remove_rating') USING (uid, mid)
    UNION ALL SELECT 'movie_tags', uid, mid, tag
    FROM movie_tags ANTI JOIN (
        SELECT uid, mid, arg AS tag FROM service_calls WHERE route = 'remove_tag'
    ) USING (uid, mid, tag)
    UNION ALL SELECT 'accounts', uid, NULL, username
    FROM accounts ANTI JOIN (FROM service_calls WHERE route = 'remove_user') USING (username)
"""
