"""DuckDB SQL for the results of ingesting a batch of source files."""

from reelmatch.plans.inputs_sql import decimal_sql, integer_sql, trimmed_sql
from reelmatch.schemas import MOVIE_TEXT_COLUMNS

VALIDATED_LINES = rf"""(
    SELECT *, CASE
        WHEN len(f) < if(file_name = 'movies.csv', 10, 4) THEN 'too_few_fields'
        WHEN file_name = 'movies.csv' THEN if({integer_sql("f[1]")} IS NULL, 'bad_mid', NULL)
        WHEN {integer_sql("f[1]")} IS NULL THEN 'bad_uid'
        WHEN {integer_sql("f[2]")} IS NULL THEN 'bad_mid'
        WHEN file_name = 'ratings.csv' AND {decimal_sql("f[3]")} IS NULL THEN 'bad_score'
        WHEN {integer_sql("f[4]")} IS NULL THEN 'bad_ts'
    END AS reason
    FROM (
        SELECT *, string_split(line, if(file_name = 'tags.csv', ',', '^')) AS f
        FROM (SELECT file_name, regexp_replace(line, '\r$', '') AS line FROM import_lines)
        WHERE file_name IN ('movies.csv', 'ratings.csv', 'tags.csv')
    )
)"""

_TRIMMED_TEXT_COLUMNS = ", ".join(
    f"{trimmed_sql(f'f[{index}]')} AS {column}"
    for index, column in enumerate(MOVIE_TEXT_COLUMNS, 2)
)

LOADED_MOVIES = f"""
    SELECT f[1]::BIGINT AS mid, {_TRIMMED_TEXT_COLUMNS}
    FROM {VALIDATED_LINES} WHERE file_name = 'movies.csv' AND reason IS NULL
"""

LOADED_RATINGS = f"""
    SELECT f[1]::BIGINT AS uid, f[2]::BIGINT AS mid, {decimal_sql("f[3]")} AS score,
           f[4]::BIGINT AS ts
    FROM {VALIDATED_LINES} WHERE file_name = 'ratings.csv' AND reason IS NULL
"""

LOADED_TAGS = f"""
    SELECT f[1]::BIGINT AS uid, f[2]::BIGINT AS mid, {trimmed_sql("f[3]")} AS tag,
           f[4]::BIGINT AS ts
    FROM {VALIDATED_LINES} WHERE file_name = 'tags.csv' AND reason IS NULL
"""

REJECTED_LINES = f"""
    SELECT file_name, line, reason, count(*) AS n_lines
    FROM {VALIDATED_LINES} WHERE reason IS NOT NULL GROUP BY ALL
"""

LOAD_REPORT = f"""
    SELECT file_name, count(*) AS n_lines, count(*) - count(reason) AS n_loaded,
           count(reason) AS n_rejected,
           count(DISTINCT try_cast(f[if(file_name = 'movies.csv', 1, 2)] AS BIGINT))
               FILTER (reason IS NULL) AS n_movies,
           count(DISTINCT try_cast(f[1] AS BIGINT))
               FILTER (reason IS NULL AND file_name <> 'movies.csv') AS n_users
    FROM {VALIDATED_LINES} GROUP BY file_name
"""
