"""Transformations for the rating event pipeline, from request to application log to topic.

All functions support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    lit,
    struct,
    substring_index,
)

from reelmatch.functions.dates import whole_seconds
from reelmatch.functions.numeric import finite_or_null, format_score
from reelmatch.functions.text import trim_padding
from reelmatch.operators.calls import (
    CALL_ORDER,
    CheckedCalls,
    check_calls,
    filter_by_route,
)
from reelmatch.sources.delimited import RATING_FIELDS, LineFormat

# The marker that precedes a rating's payload in the application log, and that payload's format.
LOG_MARKER = "MOVIE_RATING_PREFIX:"
PAYLOAD_FORMAT = LineFormat("|", RATING_FIELDS)

# Sort key that determines the order in which events are applied, regardless of arrival time.
EVENT_ORDER = ("ts", "seq")


def prepare_ratings(
    calls: DataFrame, accounts: DataFrame, like: DataFrame | None = None
) -> CheckedCalls:
    """Convert valid `rate` calls to events, resolving `uid` and halving 10-point scores to stars."""
    validated = check_calls(
        filter_by_route(calls, "rate", *CALL_ORDER, "username", "mid", "score"),
        accounts,
        like,
        missing_mid=col("mid").isNull(),
        bad_score=finite_or_null(col("score")).isNull(),
    )
    stars = F.round(col("score") / 2, 2).alias("score")
    ts = whole_seconds(col("called_ms")).alias("ts")
    events = validated.accepted.select("seq", "uid", "mid", stars, ts, "called_ms")
    return replace(validated, accepted=events)


def emit_rating_events(events: DataFrame) -> DataFrame:
    """Add a `line` column with each event serialized as a log line prefixed by `LOG_MARKER`."""
    payload = concat_ws(
        PAYLOAD_FORMAT.separator, "uid", "mid", format_score(col("score")), "ts"
    )
    return events.withColumn("line", concat(lit(LOG_MARKER), payload))


def extract_rating_events(log_lines: DataFrame) -> DataFrame:
    """Extract the unvalidated `payload` after the last `LOG_MARKER` in each line containing one."""
    payload = trim_padding(substring_index("line", LOG_MARKER, -1))
    return log_lines.filter(col("line").contains(LOG_MARKER)).select(
        "seq", payload.alias("payload")
    )


def parse_rating_events(messages: DataFrame) -> DataFrame:
    """Parse well-formed topic messages into events with `seq`, `uid`, `mid`, `score` and `ts`."""
    parsed = PAYLOAD_FORMAT.parse(messages, "payload")
    return parsed.filter(col("reason").isNull()).select("seq", *PAYLOAD_FORMAT.fields)


def get_malformed_messages(messages: DataFrame) -> DataFrame:
    """Return the topic messages that fail to parse, each with the failure `reason`."""
    parsed = PAYLOAD_FORMAT.parse(messages, "payload")
    return parsed.filter(col("reason").isNotNull()).select("seq", "payload", "reason")


def aggregate_rating_events(
    events: DataFrame, order_by: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Aggregate events by `(uid, mid)` into the latest `score`, earliest `ts` and `n_events`."""
    return events.groupBy("uid", "mid").agg(
        F.max(struct(*order_by, "score"))["score"].alias("score"),
        F.min("ts").alias("ts"),
        count("*").alias("n_events"),
    )
