"""Expose the stored tables as temporary SQL views."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reelmatch.functions.dates import (
    MIN_MILLISECOND_TS,
    FIRST_SECOND_OF_YEAR_1,
    LAST_SECOND_OF_9999,
    SECONDS_PER_DAY,
)

# SQL UDFs are inlined into the query plan, so they add no overhead over built-in functions.
_SQL_FUNCTIONS = (
    f"""
    epoch_seconds(ts BIGINT) RETURNS BIGINT
    RETURN IF(ts >= {MIN_MILLISECOND_TS}, ts DIV 1000, ts)
    """,
    f"""
    local_date(ts BIGINT, time_zone STRING DEFAULT 'UTC') RETURNS DATE
    RETURN CASE WHEN epoch_seconds(ts) BETWEEN {FIRST_SECOND_OF_YEAR_1} AND {LAST_SECOND_OF_9999}
        THEN date_from_unix_date(CAST(floor(
            unix_seconds(from_utc_timestamp(timestamp_seconds(epoch_seconds(ts)), time_zone))
            / {SECONDS_PER_DAY}
        ) AS INT))
    END
    """,
    """
    year_month(ts BIGINT, time_zone STRING DEFAULT 'UTC') RETURNS INT
    RETURN year(local_date(ts, time_zone)) * 100 + month(local_date(ts, time_zone))
    """,
)


def query_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statement: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL statement against `tables`, binding `parameters` to its `:name` markers.

    The statement may call `epoch_seconds(ts)`, `local_date(ts, zone)` and `year_month(ts, zone)`
    on epoch timestamps in either seconds or milliseconds.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    for definition in _SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
    return spark.sql(statement, args=dict(parameters or {}))
