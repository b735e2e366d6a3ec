"""DuckDB SQL for the popularity statistics and catalogue views."""

from reelmatch.plans.inputs_sql import (
    AVERAGES,
    CATALOGUE,
    DISTINCT_TAGS,
    GENRE_NAMES,
    UTC_MONTH,
)

RATING_COUNTS = "SELECT mid, count(*) AS n_ratings FROM ratings GROUP BY mid"

MONTHLY_RATING_COUNTS = f"""
    SELECT {UTC_MONTH} AS yearmonth, mid, count(*) AS n_ratings
    FROM ratings WHERE ts IS NOT NULL GROUP BY ALL
"""

AVERAGE_SCORES = f"SELECT * FROM {AVERAGES}"

DISTINCT_ENTITIES = """
    SELECT 'user' AS side, uid AS entity_id FROM ratings UNION SELECT 'movie', mid FROM ratings
"""

EXACT_ACTIVITY = f"""
    SELECT period, count(*) AS n_ratings, count(DISTINCT uid) AS n_users,
           count(DISTINCT mid) AS n_movies
    FROM (SELECT uid, mid, unnest([{UTC_MONTH}::VARCHAR, 'all']) AS period FROM ratings)
    WHERE period IS NOT NULL GROUP BY period
"""

GENRE_MEMBERSHIP = f"""
    SELECT genre, mid FROM {CATALOGUE} JOIN {GENRE_NAMES} ON contains(lower(genres), lower(genre))
"""

GENRE_TOP_MOVIES = f"""
    SELECT genre, mid,
           row_number() OVER (PARTITION BY genre ORDER BY round(avg_score, 6) DESC, mid) AS pos,
           round(avg_score, 6) AS score
    FROM ({GENRE_MEMBERSHIP}) JOIN {AVERAGES} USING (mid) QUALIFY pos <= 10
"""

POPULARITY_TABLES = f"""
    SELECT 'count' AS kind, 'all' AS grp, mid, n_ratings, NULL::DOUBLE AS avg_score
    FROM ({RATING_COUNTS})
    UNION ALL SELECT 'month', yearmonth::VARCHAR, mid, n_ratings, NULL
    FROM ({MONTHLY_RATING_COUNTS})
    UNION ALL SELECT 'average', 'all', mid, NULL, avg_score FROM {AVERAGES}
    UNION ALL SELECT 'genre', genre, mid, NULL, avg_score
    FROM ({GENRE_TOP_MOVIES}) JOIN {AVERAGES} USING (mid)
"""

RATING_HISTOGRAM = """
    SELECT username, bucket, bucket / 2 AS stars, coalesce(n_ratings, 0) AS n_ratings
    FROM (SELECT username, uid, unnest(range(1, 11)) AS bucket FROM accounts)
    LEFT JOIN (
        SELECT uid, least(10, greatest(1, round(score * 2)))::BIGINT AS bucket,
               count(*) AS n_ratings
        FROM ratings WHERE isfinite(score) GROUP BY ALL
    ) USING (uid, bucket)
"""

MOVIES_WITH_AVERAGE = f"""
    SELECT mid, name, genres, avg_score FROM {CATALOGUE} JOIN {AVERAGES} USING (mid)
"""

TAG_ROLLUP = f"""
    SELECT mid, string_agg(tag, '|' ORDER BY tag) AS tags, count(*) AS n_tags
    FROM {DISTINCT_TAGS} GROUP BY mid
"""

MOVIES_WITH_TAGS = f"""
    SELECT mid, name, genres, tags, coalesce(n_tags, 0) AS n_tags
    FROM {CATALOGUE} LEFT JOIN ({TAG_ROLLUP}) USING (mid)
"""
