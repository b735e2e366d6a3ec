"""Epoch time, calendar month and release date helpers, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    lower,
    regexp_extract,
    timestamp_seconds,
    unix_seconds,
    when,
)

from reelmatch.functions.numeric import floor_div

# Loaded rows use epoch seconds, while rows written by the service use milliseconds.
# Timestamps at or above this threshold are treated as milliseconds.
MIN_MILLISECOND_TS = 100_000_000_000
FIRST_SECOND_OF_YEAR_1 = -62_135_596_800
FIRST_SECOND_OF_1900 = -2_208_988_800
LAST_SECOND_OF_2100 = 4_133_980_799
LAST_SECOND_OF_9999 = 253_402_300_799
SECONDS_PER_DAY = 86_400

_MONTHS = (
    "january february march april may june july august september october november december"
).split()
_DISPLAY_DATE_PATTERN = r"\A([A-Za-z]+) ([0-9]{1,2}), (?!0000)([0-9]{4})\z"


def whole_seconds(milliseconds: Column) -> Column:
    """Convert epoch milliseconds to seconds, rounding down."""
    return floor_div(milliseconds, 1000)


def epoch_seconds(ts: Column) -> Column:
    """Normalize an epoch timestamp in seconds or milliseconds to seconds."""
    return when(ts >= MIN_MILLISECOND_TS, whole_seconds(ts)).otherwise(ts)


def year_month(seconds: Column, time_zone: str = "UTC") -> Column:
    """Return the calendar month of a timestamp in `time_zone`, as year * 100 + month.

    Timestamps outside the years 1 to 9999 return null.
    """
    seconds = when(
        seconds.between(FIRST_SECOND_OF_YEAR_1, LAST_SECOND_OF_9999), seconds
    )
    if time_zone != "UTC":
        seconds = unix_seconds(
            from_utc_timestamp(timestamp_seconds(seconds), time_zone)
        )
    date = date_from_unix_date(floor_div(seconds, SECONDS_PER_DAY).cast("int"))
    return F.year(date) * 100 + F.month(date)


def release_date(issue: Column) -> Column:
    """Parse a date such as `March 3, 2001`. Return null for other formats and invalid dates."""
    month_name, day, year = (
        regexp_extract(issue, _DISPLAY_DATE_PATTERN, group) for group in (1, 2, 3)
    )
    month = array_position(lit(_MONTHS), lower(month_name))
    return concat_ws("-", year, month.cast("string"), day).try_cast("date")
