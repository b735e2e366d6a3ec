"""Plans that transform, explain and evaluate the stored recommendation lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmatch.operators import lists, quality
from reelmatch.operators.factors import LIST_SIZE
from reelmatch.operators.feeds import FEED_SIZE
from reelmatch.operators.neighbours import read_neighbours
from reelmatch.plans.inputs import (
    read_events,
    read_live_lists,
    read_offline_lists,
    read_ratings,
)
from reelmatch.sources.store import Store


def unpack_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored similar-movie lists into an edge table with one row per entry.

    Entries are returned as stored, without cleaning or sorting; `pos` is the stored position.
    For a trained model, the full lists are returned, ranked by descending score.
    """
    return read_neighbours(Store(spark, data_dir)).entries()


def pack_reverse_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, collect the movies that recommend it into a sorted array.

    This shows which pages link to a movie. `recs` holds each referring movie with its edge score,
    in descending score order and without truncation.
    """
    return lists.reverse_neighbours(read_neighbours(Store(spark, data_dir)).edges())


def top_stream_recs(
    spark: SparkSession, data_dir: str, n: int = FEED_SIZE
) -> DataFrame:
    """Return the top `n` ranked entries of each user's stored live list."""
    return lists.top_recs(read_live_lists(Store(spark, data_dir)), "uid", n=n)


def exclude_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter already rated movies out of each user's stored offline list.

    The batch model does not exclude rated movies. Any rating row counts as seen, even one
    without a score, and `pos` is recomputed after filtering.
    """
    source = Store(spark, data_dir)
    unseen = lists.exclude_seen(
        _read_offline_recs(source).drop("pos"), read_ratings(source)
    )
    reranked = lists.unpack_recs(lists.pack_recs(unseen, "uid"), "uid")
    return reranked.select("uid", "mid", "pos", "score")


def neighbour_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each similarity edge with its reverse edge's score, or 0.0 if none is stored."""
    edges = read_neighbours(Store(spark, data_dir)).edges()
    return (
        lists.pair_similarity(edges.toDF("sim_mid", "mid", "score"), edges)
        .select("sim_mid", "mid", "score", "similarity")
        .toDF("mid", "sim_mid", "score", "reverse_score")
    )


def pair_similarity_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each offline recommendation by the most similar movie that the user has rated.

    `because_mid` and `similarity` supply the "because you rated ..." message. `n_links` counts
    the rated movies among the recommended movie's neighbours; if it is 0, there is no explanation.
    """
    source = Store(spark, data_dir)
    return read_neighbours(source).explain(
        _read_offline_recs(source), read_ratings(source)
    )


def offline_list_quality(
    spark: SparkSession, data_dir: str, n: int = LIST_SIZE
) -> DataFrame:
    """Evaluate the offline lists against the movies that users later liked in the live stream.

    A movie is liked if its latest live score is above three stars. Returns precision, recall and
    the position of the first hit for each user with both a list and a liked movie.
    """
    source = Store(spark, data_dir)
    return quality.compute_precision_recall(
        _read_offline_recs(source, n), read_events(source)
    )


def catalogue_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each movie's recommendations by list type, to find gaps in catalogue coverage.

    Returns one row per catalogue movie, with `n_ratings` for comparison. `never_listed` flags
    movies that appear in no offline, live or similar-movie list.
    """
    source = Store(spark, data_dir)
    return quality.catalogue_exposure(
        source.read("movies"),
        read_ratings(source),
        n_offline=lists.explode_listed_movies(read_offline_lists(source)),
        n_stream=lists.explode_listed_movies(read_live_lists(source)),
        n_similar=read_neighbours(source).edges().selectExpr("sim_mid AS mid"),
    )


def _read_offline_recs(source: Store, n: int | None = None) -> DataFrame:
    return lists.top_recs(read_offline_lists(source), "uid", n=n)
