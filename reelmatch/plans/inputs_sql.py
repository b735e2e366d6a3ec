"""DuckDB SQL subqueries and expressions for the inputs shared across plans."""

from reelmatch.operators.catalogue import GENRES


def integer_sql(expr: str) -> str:
    """Build SQL that parses `expr` as a 64-bit integer without trimming, or null if invalid."""
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), try_cast({expr} AS BIGINT), NULL)"


def trimmed_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing characters up to U+0020 from `expr`."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def decimal_sql(expr: str) -> str:
    """Build SQL that parses `expr` as a finite decimal number, or null if invalid."""
    number = f"try_cast({trimmed_sql(expr)} AS DOUBLE)"
    pattern = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
    is_decimal = f"regexp_full_match({trimmed_sql(expr)}, {pattern})"
    return f"if({is_decimal} AND isfinite({number}), {number}, NULL)"


def split_sql(expr: str, separator: str) -> str:
    """Build SQL that splits `expr` on a regex and drops trailing empty strings."""
    stripped = f"regexp_replace({expr}, '{separator}+$', '')"
    return f"if({expr} <> '' AND {stripped} = '', [], regexp_split_to_array({stripped}, '{separator}'))"


def entries_sql(table: str, key_col: str, recs_col: str) -> str:
    """Build a subquery that unnests stored lists into valid `(owner, mid, score, pos)` rows."""
    return f"""(
        SELECT owner, item.mid AS mid, max(item.score) AS score,
               row_number() OVER (PARTITION BY owner ORDER BY max(item.score) DESC, item.mid) AS pos
        FROM (SELECT {key_col} AS owner, unnest({recs_col}) AS item FROM {table})
        WHERE item.mid IS NOT NULL AND isfinite(item.score)
        GROUP BY owner, item.mid
    )"""


EPOCH_SECONDS = "if(ts >= 100000000000, ts // 1000, ts)"
UTC_MONTH = f"strftime(make_timestamp({EPOCH_SECONDS} * 1000000), '%Y%m')::INT"

GENRE_NAMES = f"(SELECT unnest({list(GENRES)}) AS genre)"
CATALOGUE = "(SELECT DISTINCT * FROM movies)"
AVERAGES = "(SELECT mid, avg(score) AS avg_score FROM ratings WHERE isfinite(score) GROUP BY mid)"
MOVIE_SUMMARIES = f"""(
    SELECT mid, name, coalesce(avg_score, 0) AS avg_score
    FROM {CATALOGUE} LEFT JOIN {AVERAGES} USING (mid)
)"""

NEIGHBOUR_ENTRIES = entries_sql("movie_neighbours", "mid", "recs")
OFFLINE_ENTRIES = entries_sql("user_lists", "uid", "offline_recs")
STREAM_ENTRIES = entries_sql("user_lists", "uid", "stream_recs")

MESSAGES = f"""(
    SELECT *, CASE WHEN coalesce(len(f), 0) < 4 THEN 'too_few_fields'
                   WHEN uid IS NULL THEN 'bad_uid' WHEN mid IS NULL THEN 'bad_mid'
                   WHEN score IS NULL THEN 'bad_score' WHEN ts IS NULL THEN 'bad_ts'
                   ELSE 'ok' END AS status
    FROM (
        SELECT seq, f, {integer_sql("f[1]")} AS uid, {integer_sql("f[2]")} AS mid,
               {decimal_sql("f[3]")} AS score, {integer_sql("f[4]")} AS ts
        FROM (SELECT seq, string_split(payload, '|') AS f FROM rating_topic)
    )
)"""
TOPIC_EVENTS = f"(SELECT seq, uid, mid, score, ts FROM {MESSAGES} WHERE status = 'ok')"

RATE_CALLS = """(
    SELECT seq, a.uid, mid, round(score / 2, 2) + 0 AS score,
           floor(called_ms / 1000)::BIGINT AS ts, called_ms
    FROM service_calls JOIN accounts a USING (username)
    WHERE route = 'rate' AND mid IS NOT NULL AND isfinite(score)
)"""
TAG_CALLS = """(
    SELECT seq, called_ms, mid, arg AS tag
    FROM service_calls SEMI JOIN accounts USING (username)
    WHERE route = 'newtag' AND mid IS NOT NULL AND arg IS NOT NULL
)"""
DISTINCT_TAGS = "(SELECT DISTINCT mid, tag FROM movie_tags WHERE tag IS NOT NULL)"
