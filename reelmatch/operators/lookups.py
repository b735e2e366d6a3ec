"""Batch versions of the service's point lookups, applied to DataFrames of requests.

Requests cluster on popular movies and active accounts, so joins treat them as the skewed side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    lit,
    sort_array,
)

from reelmatch.functions.lists import collect_in_order, or_empty
from reelmatch.operators.catalogue import (
    deduplicate_movies,
    hydrate_recs,
    build_movie_cards,
)
from reelmatch.operators.lists import top_recs
from reelmatch.operators.ranking import top_k
from reelmatch.operators.skew import balanced_join, semi_join
from reelmatch.operators.statistics import filter_scored
from reelmatch.schemas import ACCOUNT_COLUMNS, MOVIE_TEXT_COLUMNS


def lookup_movies(
    requests: DataFrame, movies: DataFrame, averages: DataFrame
) -> DataFrame:
    """Add `found`, the movie's text columns and its mean score to each `mid` request."""
    return _join_lookup_results(
        requests, build_movie_cards(movies, averages, MOVIE_TEXT_COLUMNS), ["mid"]
    )


def lookup_ratings(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add `found` and the earliest rating's `score` and `ts` to each `(uid, mid)` request."""
    join_keys = ["uid", "mid"]
    oldest_first = [asc_nulls_last("ts"), asc_nulls_last("score")]
    earliest_ratings = top_k(
        semi_join(ratings, requests, join_keys), join_keys, oldest_first, 1
    )
    return _join_lookup_results(requests, earliest_ratings.drop("pos"), join_keys)


def lookup_users(requests: DataFrame, accounts: DataFrame, key: str) -> DataFrame:
    """Replace the `key` column (`username` or `uid`) with `found` and all account columns.

    If several accounts share a uid, the oldest is returned.
    """
    if key == "uid":
        accounts = top_k(accounts, ["uid"], ["created_ms", "username"], 1)
    keyed_accounts = accounts.select(col(key).alias("_key"), *ACCOUNT_COLUMNS)
    return _join_lookup_results(
        requests.withColumnRenamed(key, "_key"), keyed_accounts, ["_key"]
    ).drop("_key")


def movie_tags(requests: DataFrame, tags: DataFrame) -> DataFrame:
    """Return all tag rows for the requested movies."""
    return semi_join(tags, requests, ["mid"])


def resolve_viewers(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Deduplicate `(username, mid)` requests and add `uid`, dropping unknown usernames."""
    distinct_requests = requests.select("username", "mid").distinct()
    return balanced_join(
        distinct_requests, accounts.select("username", "uid"), ["username"]
    )


def user_movie_tags(views: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the tag rows matching each `(uid, mid)` in the output of `resolve_viewers`."""
    user_tags = balanced_join(tags, views, ["uid", "mid"])
    return user_tags.select("username", "uid", "mid", "tag", "ts")


def user_rated_movies(
    accounts: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the catalogue movies each account has rated, with the latest score as `own_score`."""
    user_ratings = filter_scored(semi_join(ratings, accounts, ["uid"]))
    latest = top_k(
        user_ratings, ["uid", "mid"], [desc_nulls_last("ts"), desc("score")], 1
    )
    latest = latest.select("uid", "mid", col("score").alias("own_score"))
    hydrated = hydrate_recs(
        latest, deduplicate_movies(movies, "name", "genres"), like=ratings
    )
    return balanced_join(
        hydrated, accounts.select("username", "uid"), ["uid"], like=ratings
    ).select("username", "mid", "name", "genres", "own_score")


def build_movie_pages(
    views: DataFrame,
    cards: DataFrame,
    tags: DataFrame,
    neighbours: DataFrame,
    n_similar: int,
) -> DataFrame:
    """Return the movie card, tag count, user's tags and similar movies per `resolve_viewers` row.

    Fields that don't depend on the user are computed once per movie.
    """
    top_neighbours = top_recs(
        semi_join(neighbours, views, ["mid"]), "mid", n=n_similar, movie="sim_mid"
    )
    similar_movies = (
        hydrate_recs(top_neighbours, cards.select("mid"), "sim_mid")
        .groupBy("mid")
        .agg(collect_in_order(col("sim_mid"), "pos").alias("similar_mids"))
    )
    tag_counts = tags.groupBy("mid").agg(count("*").alias("n_tag_rows"))
    movie_details = cards.join(tag_counts, "mid", "left").join(
        similar_movies, "mid", "left"
    )
    user_tags = (
        semi_join(tags.select("uid", "mid", "tag"), views, ["uid", "mid"])
        .groupBy("uid", "mid")
        .agg(sort_array(collect_list("tag")).alias("own_tags"))
    )
    return hydrate_recs(
        views.join(user_tags, ["uid", "mid"], "left"), movie_details
    ).select(
        "username",
        *cards.columns,
        coalesce("n_tag_rows", lit(0)).alias("n_tag_rows"),
        or_empty(col("own_tags")).alias("own_tags"),
        or_empty(col("similar_mids")).alias("similar_mids"),
    )


def _join_lookup_results(
    requests: DataFrame, results: DataFrame, keys: Sequence[str]
) -> DataFrame:
    joined = balanced_join(
        requests, results.withColumn("found", lit(True)), keys, "left"
    )
    found = col("found").isNotNull().alias("found")
    return joined.select(*requests.columns, found, *results.drop(*keys).columns)
