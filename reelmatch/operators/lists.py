"""Operators to pack, explode, truncate and join recommendation lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    lit,
    min_by,
    posexplode,
    row_number,
    size,
)

from reelmatch.functions.lists import (
    collect_in_order,
    make_rec_entry,
    ranked_entries,
    filter_valid_entries,
)
from reelmatch.operators.ranking import explode_ranked
from reelmatch.operators.skew import (
    balanced_join,
    anti_join,
    large_keys,
    repartition_small_input,
    with_shards,
)

RATED_PER_PAGE = 2000


def pack_recs(df: DataFrame, key: str, movie: str = "mid") -> DataFrame:
    """Collect rows into one `recs` array per key, sorted by descending score, then movie ID."""
    recs = collect_in_order(make_rec_entry(col(movie), col("score")), -col("score"))
    return df.groupBy(key).agg(recs.alias("recs"))


def unpack_recs(packed: DataFrame, key: str, movie: str = "mid") -> DataFrame:
    """Explode `recs` into `(key, pos, movie, score)` rows without filtering or reordering."""
    exploded = packed.select(key, posexplode("recs").alias("at", "item"))
    return exploded.select(
        key, (col("at") + 1).alias("pos"), col("item.mid").alias(movie), "item.score"
    )


def rank_lists(
    packed: DataFrame, key: str, column: str = "recs", n: int | None = None
) -> DataFrame:
    """Return each key's top `n` valid entries as `recs`, deduplicated by movie, ranked by score."""
    non_null = repartition_small_input(packed.select(key, column).dropna(), key)
    return non_null.select(key, ranked_entries(col(column), n).alias("recs"))


def top_recs(
    packed: DataFrame,
    key: str,
    column: str = "recs",
    n: int | None = None,
    movie: str = "mid",
) -> DataFrame:
    """Return the top `n` entries of each key's list as `(key, pos, movie, score)` rows."""
    top_entries = ranked_entries(col(column), n)
    return explode_ranked(
        repartition_small_input(packed, key), [key], top_entries
    ).toDF(key, "pos", movie, "score")


def with_positions(edges: DataFrame) -> DataFrame:
    """Add `pos`, each edge's 1-based rank within its `mid` by descending score, then `sim_mid`."""
    rank_window = Window.partitionBy("mid").orderBy(desc("score"), "sim_mid")
    return edges.withColumn("pos", row_number().over(rank_window))


def reverse_neighbours(edges: DataFrame) -> DataFrame:
    """Build an inverted index from each movie to the movies that list it as a neighbour."""
    n_recs = size("recs").cast("bigint").alias("n_recs")
    return pack_recs(edges, "sim_mid").select(
        col("sim_mid").alias("mid"), n_recs, "recs"
    )


def explode_listed_movies(packed: DataFrame) -> DataFrame:
    """Return one row per distinct `mid` among the valid entries of each `recs` array."""
    mids = array_distinct(filter_valid_entries(col("recs"))["mid"])
    return repartition_small_input(packed).select(explode(mids).alias("mid"))


def exclude_seen(candidates: DataFrame, ratings: DataFrame) -> DataFrame:
    """Drop `(uid, mid)` candidates the user has already rated, even if the score is invalid."""
    return anti_join(candidates, ratings, ["uid", "mid"])


def pair_similarity(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `similarity`, the score of the directed edge from `mid` to `sim_mid` (0.0 if absent)."""
    edges = edges.select("mid", "sim_mid", col("score").alias("similarity"))
    return balanced_join(pairs, edges, ["mid", "sim_mid"], "left").fillna(
        {"similarity": 0.0}
    )


def explain_recs(
    recs: DataFrame,
    ratings: DataFrame,
    neighbours: DataFrame,
    page_size: int = RATED_PER_PAGE,
) -> DataFrame:
    """For each recommended `(uid, mid)`, find the most similar other movie the user has rated.

    Returns `because_mid`, its `similarity` and `n_links`, the number of rated movies in the
    recommended movie's neighbour list. That list is intersected with bounded-size pages of the
    user's rated movies, which avoids shuffling one row per recommendation and neighbour.
    """
    recs = recs.select("uid", "mid")
    rated = ratings.select("uid", "mid").distinct()
    rated = with_shards(rated, "uid", "mid", large_keys(ratings, "uid", page_size))
    pages = repartition_small_input(rated, "uid", "shard").groupBy("uid", "shard")
    pages = pages.agg(collect_list("mid").alias("rated"))
    non_self_entries = F.filter("recs", lambda item: item.mid != col("mid"))
    neighbour_lists = rank_lists(neighbours, "mid").select(
        "mid", non_self_entries.alias("similar")
    )
    joined = balanced_join(pages, recs, ["uid"], like=ratings)
    joined = balanced_join(joined, neighbour_lists, ["mid"], like=recs)

    # array_intersect preserves the order of its first argument, so the top match comes first.
    matches = joined.withColumn("links", array_intersect("similar.mid", "rated"))
    top_match_pos = array_position("similar.mid", get("links", 0)).cast("int")
    matches = matches.withColumn("place", top_match_pos).withColumn(
        "best", get("similar", col("place") - 1)
    )
    matches = matches.select(
        "uid", "mid", "place", "best", size("links").alias("n_links")
    )
    return (
        matches.unionByName(
            recs.withColumn("n_links", lit(0)), allowMissingColumns=True
        )
        .groupBy("uid", "mid")
        .agg(
            min_by("best.mid", "place").alias("because_mid"),
            coalesce(F.max("best.score"), lit(0.0)).alias("similarity"),
            F.sum("n_links").alias("n_links"),
        )
    )
