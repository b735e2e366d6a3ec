"""Input store readers shared across plans.

Statistics, the search index and recommendation lists are read from their jobs' output tables when
available. Otherwise they are computed on demand or read from the legacy stored lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelmatch.operators import statistics
from reelmatch.operators.catalogue import build_movie_cards
from reelmatch.operators.events import parse_rating_events
from reelmatch.operators.factors import STORED_RANK, FactorModel, filter_valid_vectors
from reelmatch.operators.lists import unpack_recs
from reelmatch.operators.search import (
    INDEXED_FIELDS,
    build_postings,
    with_field_statistics,
    with_tag_field,
)
from reelmatch.operators.skew import repartition_small_input
from reelmatch.sources.layouts import LAYOUTS, read_keyed
from reelmatch.sources.scratch import materialize
from reelmatch.sources.store import Store
from reelmatch.streaming.live_lists import LiveLists
from reelmatch.streaming.live_tables import LiveRatings, LiveTagIndex


def read_ratings(source: Store, lookup_keys: DataFrame | None = None) -> DataFrame:
    """Read the ratings table with all streaming changes applied.

    If `lookup_keys` (a single `uid` or `mid` column) is given, rows for other keys may be pruned.
    """
    layer = source.layer_of("ratings")
    base_ratings = (
        layer.read("ratings")
        if lookup_keys is None
        else read_keyed(layer, "ratings", lookup_keys)
    )
    live_ratings = LiveRatings(layer)
    return (
        live_ratings.applied_to(base_ratings, lookup_keys).drop("outcome")
        if live_ratings.has_changes()
        else base_ratings
    )


def read_current(source: Store, table_name: str) -> DataFrame:
    """Read the current state of any declared table."""
    return read_ratings(source) if table_name == "ratings" else source.read(table_name)


def read_collections(source: Store) -> dict[str, DataFrame]:
    """Read the movies, ratings, tags and accounts, keyed by table name."""
    return {table_name: read_current(source, table_name) for table_name in LAYOUTS}


def read_pending_calls(source: Store, *processed_tables: str) -> DataFrame:
    """Read calls not yet recorded in `processed_tables` or processed by `service_writes_job`."""
    calls = source.read("service_calls")
    for table_name in filter(source.has, [*processed_tables, "applied_write_calls"]):
        calls = calls.join(source.read(table_name), "seq", "anti")
    return calls


def read_rating_counts(source: Store) -> DataFrame:
    """Read the number of ratings per movie."""
    return source.read_or(
        "rating_counts", lambda: statistics.rating_counts(read_ratings(source))
    )


def read_monthly_counts(source: Store) -> DataFrame:
    """Read the number of ratings per month and movie."""
    return source.read_or(
        "monthly_rating_counts",
        lambda: statistics.monthly_rating_counts(read_ratings(source)),
    )


def read_averages(source: Store, lookup_keys: DataFrame | None = None) -> DataFrame:
    """Read the mean score of every movie, or at least of each `mid` in `lookup_keys`."""
    return source.read_or(
        "average_scores",
        lambda: statistics.average_scores(read_ratings(source, lookup_keys)),
    )


def read_movie_summaries(source: Store) -> DataFrame:
    """Read each movie's name and mean score."""
    return build_movie_cards(source.read("movies"), read_averages(source))


def read_genre_charts(source: Store, k: int = statistics.GENRE_CHART_SIZE) -> DataFrame:
    """Read the top `k` movies per genre, recomputing if stored charts are too short or stale."""
    layer = source.layer_of("genre_top_movies", "average_scores", "movies")
    if layer.has("genre_top_movies") and k <= statistics.GENRE_CHART_SIZE:
        charts = unpack_recs(layer.read("genre_top_movies"), "genre")
        return charts.filter(col("pos") <= k).select("genre", "mid", "pos", "score")
    return statistics.genre_top_movies(
        source.read("movies"), read_averages(source), k=k
    )


def read_postings(source: Store, fields: Sequence[str] = INDEXED_FIELDS) -> DataFrame:
    """Read the search postings for the given fields, including streaming tag updates."""

    def compute_postings() -> DataFrame:
        tags = source.read("movie_tags") if "tags" in fields else None
        return build_postings(
            source.read("movies"), tags, [f for f in fields if f != "tags"]
        )

    postings = source.read_or("search_postings", compute_postings)
    if "tags" in fields and (live_tags := LiveTagIndex(source)).exists():
        postings = with_tag_field(
            postings, materialize(live_tags.read(), "tag-postings")
        )
    return postings.filter(col("field_name").isin(*fields))


def read_ranking_postings(
    source: Store, fields: Sequence[str] = INDEXED_FIELDS
) -> DataFrame:
    """Read the search postings and add the stored field statistics if they are up to date."""
    postings = read_postings(source, fields)
    if index := get_current_index(source, "search_fields"):
        return with_field_statistics(postings, index.read("search_fields"))
    return postings


def get_current_index(source: Store, table_name: str) -> Store | None:
    """Return the index's store layer, or None if it lacks `table_name` or streamed tags exist."""
    layer = source.layer_of("search_postings")
    is_current = layer.has(table_name) and not LiveTagIndex(source).exists()
    return layer if is_current else None


def read_events(source: Store) -> DataFrame:
    """Read all well-formed events currently in the rating topic."""
    return parse_rating_events(
        repartition_small_input(source.read("rating_topic"), "seq")
    )


def read_offline_lists(source: Store) -> DataFrame:
    """Read the batch model's recommendations as `recs`, for users who have a list."""
    return source.read_or(
        "user_recs", lambda: _read_stored_lists(source, "offline_recs")
    )


def read_live_lists(source: Store) -> DataFrame:
    """Read the live scoring recommendations as `recs`, for users who have a list."""
    table = LiveLists(source).table
    if table.folder.exists():
        return table.read().select("uid", "recs")
    return _read_stored_lists(source, "stream_recs")


def read_rank(source: Store, rank: int | None = None) -> int:
    """Return the factor vector dimension: `rank` if given, else the rank recorded in training."""
    if rank is None and source.has("model_info"):
        rank = source.read("model_info").first().model_rank
    return rank or STORED_RANK


def read_movie_vectors(source: Store, rank: int | None = None) -> DataFrame:
    """Read the valid movie vectors of the stored factor model."""
    return filter_valid_vectors(source.read("movie_vectors"), read_rank(source, rank))


def read_model(source: Store, rank: int | None = None) -> FactorModel:
    """Read the valid user and movie vectors of the stored factor model."""
    rank = read_rank(source, rank)
    user_vectors = filter_valid_vectors(source.read("user_vectors"), rank)
    return FactorModel(user_vectors, read_movie_vectors(source, rank))


def _read_stored_lists(source: Store, recs_col: str) -> DataFrame:
    return source.read("user_lists").select("uid", col(recs_col).alias("recs")).dropna()
