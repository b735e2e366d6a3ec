"""Batch lookups for the service's read requests.

If a table is bucketed by key, as it is after loading, only the requested keys' buckets are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmatch.operators import lookups
from reelmatch.operators.calls import get_calling_accounts, filter_by_route
from reelmatch.operators.feeds import FEED_SIZE
from reelmatch.operators.neighbours import read_neighbours
from reelmatch.plans.inputs import read_averages, read_movie_summaries, read_ratings
from reelmatch.sources.layouts import read_keyed
from reelmatch.sources.store import Store


def movie_info_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the movie and its mean score for each movie detail request.

    Returns one row per `info` call. Unrated movies score 0.0; for unknown movies, `found` is false
    and the lookup columns are null.
    """
    source = Store(spark, data_dir)
    requests = filter_by_route(source.read("service_calls"), "info", "seq", "mid")
    lookup_keys = requests.select("mid")
    movies = read_keyed(source, "movies", lookup_keys)
    averages = read_averages(source, lookup_keys)
    return lookups.lookup_movies(requests, movies, averages)


def rating_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored rating for each requested user and movie.

    Returns one row per `find_rating` call, with a `found` flag. If a pair has duplicate rows, the
    oldest is used.
    """
    source = Store(spark, data_dir)
    requests = filter_by_route(
        source.read("service_calls"), "find_rating", "seq", "uid", "mid"
    )
    return lookups.lookup_ratings(
        requests, read_ratings(source, requests.select("uid"))
    )


def user_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each login name and each requested user id to its account.

    Returns one row per `login` or `find_user` call, with a `found` flag. Usernames must match
    exactly. If several accounts share a uid, the oldest is used.
    """
    source = Store(spark, data_dir)
    calls = source.read("service_calls")
    accounts = source.read("accounts")
    by_name, by_id = (
        lookups.lookup_users(
            filter_by_route(calls, route, "seq", "route", key), accounts, key
        )
        for route, key in [("login", "username"), ("find_user", "uid")]
    )
    return by_name.unionByName(by_id)


def movie_tag_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all tags of the requested movies.

    Each stored tag row is returned once, unchanged, even if several `tag` calls request its movie.
    """
    source = Store(spark, data_dir)
    requests = filter_by_route(source.read("service_calls"), "tag", "mid")
    return lookups.movie_tags(requests, read_keyed(source, "movie_tags", requests))


def user_movie_tag_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the tags that each requesting user added to the requested movie.

    Handles `mytag` calls from known accounts. Repeated calls are deduplicated.
    """
    source = Store(spark, data_dir)
    views = _read_page_views(source)
    return lookups.user_movie_tags(
        views, read_keyed(source, "movie_tags", views.select("uid"))
    )


def user_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the movies that each requesting user has rated, with that user's own score.

    Handles `myrate` calls. `own_score` is the latest valid score, and movies no longer in the
    catalogue are excluded.
    """
    source = Store(spark, data_dir)
    accounts = get_calling_accounts(
        source.read("service_calls"), "myrate", source.read("accounts")
    )
    ratings = read_ratings(source, accounts.select("uid"))
    return lookups.user_rated_movies(accounts, ratings, source.read("movies"))


def movie_detail_pages(
    spark: SparkSession, data_dir: str, n_similar: int = FEED_SIZE
) -> DataFrame:
    """Assemble each requested movie page: score, similar movies, tag count and the viewer's tags.

    Returns one row per known viewer and movie in the `mytag` calls. `own_tags` is sorted and
    `similar_mids` is ordered by descending similarity; both default to empty arrays.
    """
    source = Store(spark, data_dir)
    tags = source.read("movie_tags")
    neighbours = read_neighbours(source).first(n_similar)
    return lookups.build_movie_pages(
        _read_page_views(source),
        read_movie_summaries(source),
        tags,
        neighbours,
        n_similar,
    )


def _read_page_views(source: Store) -> DataFrame:
    requests = filter_by_route(source.read("service_calls"), "mytag", "username", "mid")
    return lookups.resolve_viewers(requests, source.read("accounts"))
