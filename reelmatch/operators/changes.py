"""Bulk upserts, appends and deletes for the stored ratings, tags and search documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    nvl2,
    struct,
    when,
)

from reelmatch.functions.dates import epoch_seconds, whole_seconds
from reelmatch.functions.lists import collect_in_order
from reelmatch.operators.calls import (
    CALL_ORDER,
    CheckedCalls,
    check_calls,
    filter_by_route,
)
from reelmatch.operators.events import aggregate_rating_events
from reelmatch.operators.skew import balanced_join, anti_join, semi_join
from reelmatch.operators.statistics import filter_scored
from reelmatch.sources.scratch import materialize

_RATING_KEYS = ["uid", "mid"]

# Maps each table to its delete route and the key columns to match on.
DELETE_ROUTES = {
    "movies": ("remove_movie", ["mid"]),
    "ratings": ("remove_rating", ["uid", "mid"]),
    "movie_tags": ("remove_tag", ["uid", "mid", "tag"]),
    "accounts": ("remove_user", ["username"]),
}


def upsert_ratings(ratings: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert `changes`, which hold one `score` and `ts` per `(uid, mid)`, into `ratings`.

    Matched rows get the new score and keep their timestamp; unmatched changes are inserted.
    `outcome` is `kept`, `updated` or `inserted`. Two one-sided joins replace a full outer join,
    which avoids shuffling the ratings as long as the changes are small enough to broadcast.
    """
    new_scores = changes.select(*_RATING_KEYS, col("score").alias("new_score"))
    outcome = when(col("new_score").isNull(), "kept").otherwise("updated")
    existing_rows = balanced_join(ratings, new_scores, _RATING_KEYS, "left").select(
        *_RATING_KEYS,
        coalesce("new_score", "score").alias("score"),
        "ts",
        outcome.alias("outcome"),
    )
    matched_keys = semi_join(
        ratings.select(_RATING_KEYS), changes, _RATING_KEYS
    ).distinct()
    inserts = changes.join(matched_keys, _RATING_KEYS, "anti")
    return existing_rows.union(
        inserts.select(*_RATING_KEYS, "score", "ts", lit("inserted"))
    )


def compact_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate the ratings that have a finite score by `(uid, mid)`.

    Each row has the latest score, the earliest timestamp in seconds and the row count `n_rows`.
    """
    normalized = filter_scored(ratings).withColumn("ts", epoch_seconds(col("ts")))
    return aggregate_rating_events(normalized, ["ts"]).withColumnRenamed(
        "n_events", "n_rows"
    )


def apply_rating_calls(
    ratings: DataFrame, rated: DataFrame, removed: DataFrame
) -> DataFrame:
    """Apply rating events (`rated`) and deletes (`removed`) to `ratings` in call order.

    A delete supersedes all earlier events for its key, so the history need not be replayed.
    """
    upserts = aggregate_rating_events(
        filter_after_last_removal(rated, removed, _RATING_KEYS), CALL_ORDER
    )
    upserts = materialize(upserts, "standing-ratings")
    return upsert_ratings(anti_join(ratings, removed, _RATING_KEYS), upserts).drop(
        "outcome"
    )


def filter_after_last_removal(
    calls: DataFrame, deletes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the calls made after the latest delete for their key, or whose key has no delete."""
    sort_key = struct(*CALL_ORDER)
    latest_deletes = deletes.groupBy(*keys).agg(F.max(sort_key).alias("removed_at"))
    is_active = col("removed_at").isNull() | (sort_key > col("removed_at"))
    return (
        balanced_join(calls, latest_deletes, keys, "left")
        .filter(is_active)
        .select(calls.columns)
    )


def prepare_tags(calls: DataFrame, accounts: DataFrame) -> CheckedCalls:
    """Validate `newtag` calls and convert them to tag rows, keeping the `CALL_ORDER` columns."""
    validated = check_calls(
        filter_by_route(calls, "newtag", *CALL_ORDER, "username", "mid", "arg"),
        accounts,
        missing_mid=col("mid").isNull(),
        missing_tag=col("arg").isNull(),
    )
    ts = whole_seconds(col("called_ms")).alias("ts")
    tags = validated.accepted.select(
        "uid", "mid", col("arg").alias("tag"), ts, *CALL_ORDER
    )
    return replace(validated, accepted=tags)


def append_tags(tags: DataFrame, new_tags: DataFrame) -> DataFrame:
    """Append `new_tags` to the tags table without deduplicating."""
    return tags.unionByName(new_tags.select(tags.columns))


def append_document_tags(documents: DataFrame, new_tags: DataFrame) -> DataFrame:
    """Append new tags to each document's `tags` in call order, and count them as `n_added`."""
    tags_by_movie = new_tags.groupBy("mid").agg(
        array_join(collect_in_order(col("tag"), *CALL_ORDER), "|").alias("added"),
        count("*").alias("n_added"),
    )
    tags = nvl2("added", concat_ws("|", "tags", "added"), "tags")
    updated = documents.join(tags_by_movie, "mid", "left").withColumn("tags", tags)
    return updated.drop("added").fillna({"n_added": 0})


def delete_by_keys(
    tables: Mapping[str, DataFrame], calls: DataFrame
) -> dict[str, DataFrame]:
    """Remove the rows matched by calls to each table's delete route. Deletes do not cascade."""
    calls = calls.withColumnRenamed("arg", "tag")
    return {
        name: anti_join(tables[name], filter_by_route(calls, route, *keys), keys)
        for name, (route, keys) in DELETE_ROUTES.items()
        if name in tables
    }
