"""DuckDB SQL for the charts produced by the end-to-end workflows."""

from reelmatch.plans.feeds_sql import COLD_START_RECS
from reelmatch.plans.inputs_sql import GENRE_NAMES, EPOCH_SECONDS
from reelmatch.plans.loading_sql import LOADED_MOVIES, LOADED_RATINGS
from reelmatch.plans.statistics_sql import POPULARITY_TABLES
from reelmatch.plans.streams_sql import RATINGS_AFTER_EVENTS

GENRE_CHARTS_AFTER_LOAD = f"""
    WITH loaded AS MATERIALIZED ({LOADED_MOVIES}), rated AS MATERIALIZED ({LOADED_RATINGS})
    SELECT genre, mid, row_number() OVER (PARTITION BY genre ORDER BY score DESC, mid) AS pos,
           name, n_ratings, score
    FROM (
        SELECT DISTINCT genre, mid
        FROM loaded JOIN {GENRE_NAMES} ON contains(lower(genres), lower(genre))
    )
    JOIN (SELECT mid, min(name) AS name FROM loaded GROUP BY mid) USING (mid)
    JOIN (SELECT mid, count(*) AS n_ratings, round(avg(score), 6) AS score FROM rated GROUP BY mid)
        USING (mid)
    QUALIFY pos <= 10
"""

CHARTS_AFTER_EVENTS = f"""
    WITH merged AS ({RATINGS_AFTER_EVENTS})
    FROM (
        WITH ratings AS (
            SELECT uid, mid, score, if({EPOCH_SECONDS} BETWEEN epoch(DATE '1900-01-01')
                AND epoch(DATE '2101-01-01') - 1, ts, NULL) AS ts
            FROM merged
        )
        {POPULARITY_TABLES}
        UNION ALL SELECT 'cold_start', username, mid, NULL, score FROM ({COLD_START_RECS})
    )
"""
