"""DuckDB SQL for the final state of each streaming job after all input is processed."""

from reelmatch.plans.changes_sql import merged_ratings_sql
from reelmatch.plans.inputs_sql import (
    DISTINCT_TAGS,
    MESSAGES,
    TAG_CALLS,
    TOPIC_EVENTS,
    trimmed_sql,
)
from reelmatch.plans.search_sql import tokens_sql

LOGGED_PAYLOADS = f"""
    SELECT seq, {trimmed_sql("string_split(line, 'MOVIE_RATING_PREFIX:')[-1]")} AS payload
    FROM service_log WHERE contains(line, 'MOVIE_RATING_PREFIX:')
"""

PARSED_MESSAGES = f"""
    SELECT seq, status, uid, mid, score, ts
    FROM (SELECT seq, status FROM {MESSAGES}) LEFT JOIN {TOPIC_EVENTS} USING (seq)
"""

RECENT_RATINGS = f"""
    SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY ts DESC, seq DESC) AS pos,
           seq, mid, score, ts, pos <= 20 AS is_served
    FROM {TOPIC_EVENTS} QUALIFY pos <= 40
"""

RATINGS_AFTER_EVENTS = merged_ratings_sql(TOPIC_EVENTS, "ts, seq")

LIVE_MOVIE_STATISTICS = f"""
    SELECT mid, sum(n)::BIGINT AS n_events, count(*) AS n_raters, avg(score) AS avg_score
    FROM (
        SELECT uid, mid, count(*) AS n, last(score ORDER BY ts, seq) AS score
        FROM {TOPIC_EVENTS} GROUP BY uid, mid
    ) GROUP BY mid
"""

MONTHLY_HOT_MOVIES = f"""
    SELECT yearmonth, mid,
           row_number() OVER (PARTITION BY yearmonth ORDER BY n_events DESC, mid) AS pos, n_events
    FROM (
        SELECT strftime(make_timestamp(ts * 1000000), '%Y%m')::INT AS yearmonth, mid,
               count(*) AS n_events
        FROM {TOPIC_EVENTS} WHERE ts BETWEEN 0 AND 253402300799 GROUP BY ALL
    ) QUALIFY pos <= 100
"""

LIVE_TAG_POSTINGS = f"""
    SELECT term, mid, count(*) AS tf, sum(count(*)) OVER (PARTITION BY mid)::BIGINT AS doc_len,
           count(*) OVER (PARTITION BY term) AS df
    FROM (
        SELECT mid, {tokens_sql("tag")} AS term
        FROM (FROM {DISTINCT_TAGS} UNION ALL SELECT mid, tag FROM {TAG_CALLS})
        WHERE mid IN (SELECT mid FROM movies)
    ) GROUP BY term, mid
"""
