"""DuckDB SQL for the feeds."""

from reelmatch.plans.content_sql import NEAREST_BY_GENRE
from reelmatch.plans.inputs_sql import (
    MOVIE_SUMMARIES,
    CATALOGUE,
    NEIGHBOUR_ENTRIES,
    OFFLINE_ENTRIES,
    STREAM_ENTRIES,
)
from reelmatch.plans.search_sql import NEAREST_BY_TEXT
from reelmatch.plans.statistics_sql import (
    GENRE_TOP_MOVIES,
    MONTHLY_RATING_COUNTS,
    RATING_COUNTS,
)


def cold_start_sql(accounts_table: str) -> str:
    """Build the cold-start recommendation query for a table of accounts."""
    return f"""
        SELECT username, mid, genre, pos, score
        FROM (
            SELECT username, split_part(pref_genres[(uid % n + n) % n + 1], ' ', 1) AS genre
            FROM (SELECT *, nullif(len(pref_genres), 0) AS n FROM {accounts_table})
        ) JOIN ({GENRE_TOP_MOVIES}) USING (genre) WHERE pos <= 6
    """


def _hybrid_recs_sql(content_query: str) -> str:
    return f"""
        WITH seeds AS (
            SELECT uid, first(mid ORDER BY ts DESC NULLS LAST, mid) AS seed
            FROM ratings GROUP BY uid
        ),
        offers AS (
            SELECT uid, mid, 'similar' AS source, round(score * 0.3, 6) AS score
            FROM seeds JOIN {NEIGHBOUR_ENTRIES} ON owner = seed WHERE pos <= 6
            UNION ALL SELECT uid, sim_mid, 'content', round(score * 0.3, 6)
            FROM seeds JOIN ({content_query}) ON mid = seed WHERE pos <= 6
            UNION ALL SELECT owner, mid, 'stream', round(score * 0.4, 6)
            FROM {STREAM_ENTRIES} WHERE pos <= 6
        )
        SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid, source) AS pos,
               mid, source, score
        FROM offers QUALIFY pos <= 6
    """


def _feed_sql(recs_query: str) -> str:
    return f"""
        WITH own AS (
            SELECT username, mid, pos, source, score FROM accounts JOIN ({recs_query}) USING (uid)
        ),
        chosen AS (
            SELECT * FROM own
            UNION ALL SELECT username, mid, pos, 'genre', score
            FROM ({cold_start_sql("accounts")}) ANTI JOIN own USING (username)
        )
        SELECT username, mid, pos, source, score AS rec_score, name, avg_score
        FROM chosen JOIN {MOVIE_SUMMARIES} USING (mid)
        QUALIFY pos = min(pos) OVER (PARTITION BY username, mid)
    """


HOT_MOVIES = f"""
    SELECT mid, pos, yearmonth, n_ratings, name, avg_score
    FROM (
        SELECT *, row_number() OVER (ORDER BY yearmonth DESC, n_ratings DESC, mid) AS pos
        FROM ({MONTHLY_RATING_COUNTS})
    ) JOIN {MOVIE_SUMMARIES} USING (mid)
    WHERE pos <= 100 QUALIFY pos = min(pos) OVER (PARTITION BY mid)
"""

MOST_RATED = f"""
    SELECT mid, pos, n_ratings, name, avg_score
    FROM (SELECT *, row_number() OVER (ORDER BY n_ratings DESC, mid) AS pos FROM ({RATING_COUNTS}))
    JOIN {MOVIE_SUMMARIES} USING (mid) WHERE pos <= 100
"""

NEWEST_MOVIES = f"""
    SELECT mid, row_number() OVER (ORDER BY issue_date DESC NULLS LAST, mid) AS pos, name,
           issue_date, avg_score
    FROM (
        SELECT mid, if(
            regexp_full_match(issue, '[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}')
                AND issue NOT LIKE '%0000',
            try_strptime(issue, '%B %d, %Y')::DATE, NULL
        ) AS issue_date
        FROM {CATALOGUE}
    ) JOIN {MOVIE_SUMMARIES} USING (mid) QUALIFY pos <= 100
"""

SIMILAR_MOVIES = f"""
    SELECT owner AS mid, mid AS sim_mid, pos, score AS rec_score, name, avg_score
    FROM {NEIGHBOUR_ENTRIES} JOIN {MOVIE_SUMMARIES} USING (mid) WHERE pos <= 6
"""

COLD_START_RECS = cold_start_sql("accounts")

HYBRID_RECS = _hybrid_recs_sql(NEAREST_BY_GENRE)

GUESS_FEED = _feed_sql(_hybrid_recs_sql(NEAREST_BY_TEXT))

WISH_FEED = _feed_sql(f"""
    SELECT owner AS uid, mid, pos, 'offline' AS source, score FROM {OFFLINE_ENTRIES} WHERE pos <= 6
""")

HOME_PAGE_SHELVES = f"""
    WITH charts AS (
        SELECT 'hot' AS shelf, * FROM ({HOT_MOVIES})
        UNION ALL BY NAME SELECT 'most_rated' AS shelf, * FROM ({MOST_RATED})
        UNION ALL BY NAME SELECT 'newest' AS shelf, * FROM ({NEWEST_MOVIES})
    )
    SELECT username, shelf, pos, mid, name, avg_score
    FROM (
        SELECT 'guess' AS shelf, * FROM ({GUESS_FEED})
        UNION ALL BY NAME SELECT 'wish' AS shelf, * FROM ({WISH_FEED})
        UNION ALL BY NAME SELECT username, charts.* FROM accounts, charts WHERE pos <= 6
    ) WHERE username IN (SELECT username FROM service_calls WHERE route = 'login')
"""
