"""DuckDB SQL for the results of the storage plans."""

from reelmatch.plans.inputs_sql import AVERAGES, CATALOGUE, EPOCH_SECONDS
from reelmatch.plans.statistics_sql import (
    GENRE_TOP_MOVIES,
    MONTHLY_RATING_COUNTS,
    MOVIES_WITH_TAGS,
    RATING_COUNTS,
)

COLLECTION_AUDIT = """
    SELECT 'movies_repeated' AS check_name, count(*) AS n_rows,
           count(*) - count(DISTINCT mid) AS n_bad FROM movies
    UNION ALL SELECT 'ratings_repeated', count(*),
        count(*) - count(DISTINCT (uid, mid)) FROM ratings
    UNION ALL SELECT 'ratings_unknown_movie', count(*),
        count(*) FILTER (mid NOT IN (SELECT mid FROM movies)) FROM ratings
    UNION ALL SELECT 'tags_unknown_movie', count(*),
        count(*) FILTER (mid NOT IN (SELECT mid FROM movies)) FROM movie_tags
    UNION ALL SELECT 'ratings_unknown_user', count(*),
        count(*) FILTER (uid NOT IN (SELECT uid FROM accounts)) FROM ratings
    UNION ALL SELECT 'tags_unknown_user', count(*),
        count(*) FILTER (uid NOT IN (SELECT uid FROM accounts)) FROM movie_tags
    UNION ALL SELECT 'ratings_bad_score', count(*),
        count(*) - count(*) FILTER (score * 2 IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)) FROM ratings
    UNION ALL SELECT 'ratings_null_ts', count(*), count(*) - count(ts) FROM ratings
    UNION ALL SELECT 'ratings_millisecond_ts', count(*),
        count(*) FILTER (ts >= 100000000000) FROM ratings
    UNION ALL SELECT 'tags_empty', count(*), count(*) - count(nullif(tag, '')) FROM movie_tags
    UNION ALL SELECT 'accounts_shared_uid', count(*),
        count(*) FILTER (uid IN (SELECT uid FROM accounts GROUP BY uid HAVING count(*) > 1))
        FROM accounts
"""

COMPACTED_RATINGS = f"""
    SELECT uid, mid, first(score ORDER BY seconds DESC NULLS LAST, score DESC) AS score,
           min(seconds) AS ts, count(*) AS n_rows
    FROM (SELECT *, {EPOCH_SECONDS} AS seconds FROM ratings WHERE isfinite(score)) GROUP BY uid, mid
"""

KEY_PROFILES = """
    SELECT layout, key_id, count(*) AS n_rows, count(DISTINCT partner) AS n_partners,
           sum(score) FILTER (isfinite(score)) AS score_sum, min(ts) AS min_ts, max(ts) AS max_ts
    FROM (
        SELECT 'uid' AS layout, uid AS key_id, mid AS partner, score, ts FROM ratings
        UNION ALL SELECT 'mid', mid, uid, score, ts FROM ratings
    ) GROUP BY layout, key_id
"""

STORED_RATINGS = "SELECT uid, mid, score, ts FROM ratings"

ACCOUNT_DOCUMENTS = """
    SELECT username, uid, is_first, created_ms, pref_genres, offline_recs AS recs
    FROM accounts LEFT JOIN user_lists USING (uid)
"""

REQUESTED_USERS = """
    SELECT username, uid, is_first, created_ms FROM accounts
    WHERE uid IN (SELECT uid FROM service_calls WHERE route = 'find_user')
"""

SHANGHAI_MONTHLY_COUNTS = f"""
    SELECT strftime(to_timestamp({EPOCH_SECONDS}) AT TIME ZONE 'Asia/Shanghai', '%Y%m')::INT AS yearmonth,
           mid, count(*) AS n_ratings
    FROM ratings WHERE ts IS NOT NULL GROUP BY ALL
"""

SYNCED_DOCUMENTS = f"""
    WITH calls AS (SELECT route, username, uid, mid, arg AS tag FROM service_calls),
    m AS (FROM movies ANTI JOIN (FROM calls WHERE route = 'remove_movie') USING (mid)),
    r AS (FROM ratings ANTI JOIN (FROM calls WHERE route = 'remove_rating') USING (uid, mid)),
    t AS (FROM movie_tags ANTI JOIN (FROM calls WHERE route = 'remove_tag') USING (uid, mid, tag)),
    a AS (FROM accounts ANTI JOIN (FROM calls WHERE route = 'remove_user') USING (username))
    FROM (
        WITH movies AS (FROM m), ratings AS (FROM r), movie_tags AS (FROM t)
        SELECT 'Rating' AS collection, uid, mid, NULL::VARCHAR AS label, score AS amount,
               ts AS time_value, NULL::BIGINT[] AS rec_mids
        FROM r
        UNION ALL SELECT 'Tag', uid, mid, tag, NULL, ts, NULL FROM t
        UNION ALL SELECT 'User', uid, NULL, username, NULL, created_ms, NULL FROM a
        UNION ALL SELECT 'Movie', NULL, mid, name, NULL, NULL, NULL FROM {CATALOGUE}
        UNION ALL SELECT 'Search', NULL, mid, tags, NULL, NULL, NULL FROM ({MOVIES_WITH_TAGS})
        UNION ALL SELECT 'RateMoreMovies', NULL, mid, NULL, n_ratings, NULL, NULL
        FROM ({RATING_COUNTS})
        UNION ALL SELECT 'RateMoreRecentlyMovies', NULL, mid, NULL, n_ratings, yearmonth, NULL
        FROM ({MONTHLY_RATING_COUNTS})
        UNION ALL SELECT 'AverageMovies', NULL, mid, NULL, avg_score, NULL, NULL FROM {AVERAGES}
        UNION ALL SELECT 'GenresTopMovies', NULL, NULL, genre, NULL, NULL, list(mid ORDER BY pos)
        FROM ({GENRE_TOP_MOVIES}) GROUP BY genre
        UNION ALL SELECT collection, uid, mid, NULL, NULL, NULL, [item.mid FOR item IN recs]
        FROM (
            SELECT 'MovieRecs' AS collection, NULL AS uid, mid, recs FROM movie_neighbours
            UNION ALL SELECT 'UserRecs', uid, NULL, offline_recs FROM user_lists
            UNION ALL SELECT 'StreamRecs', uid, NULL, stream_recs FROM user_lists
        ) WHERE recs IS NOT NULL
    )
"""
