"""Factor model inference: rating predictions, user recommendations and item similarity."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    sqrt,
    stack,
    stddev_pop,
    when,
)

from reelmatch.functions.numeric import finite_or_null
from reelmatch.functions.vectors import (
    divide_by_norm,
    dot,
    is_valid_vector,
    multiply_by_norm,
    max_abs,
)
from reelmatch.operators.ranking import top_k
from reelmatch.operators.skew import lookup_join, repartition_small_input
from reelmatch.operators.vector_bars import (
    should_use_threshold_search,
    contenders,
    find_self_join_candidates,
)
from reelmatch.operators.vector_cells import approximate_matches
from reelmatch.operators.vector_copies import approximate_pairs
from reelmatch.operators.vector_favourites import with_sure_bars
from reelmatch.operators.vector_search import (
    exact_matches,
    exact_pairs,
    should_use_pair_search,
)
from reelmatch.sources.scratch import materialize, materialize_all

STORED_RANK = 32
LIST_SIZE = 20
MIN_SIMILARITY = 0.6

# How each similarity formula scales the candidate vector. The query vector is always normalized.
# `legacy` is cosine with the parentheses missing, dot / |a| * |b|, as used to serve older models.
FORMULAS = {"cosine": divide_by_norm, "legacy": multiply_by_norm}


@dataclass(frozen=True)
class FactorModel:
    """Latent factors `(uid, features)` and `(mid, features)`, whose dot products predict scores."""

    users: DataFrame
    movies: DataFrame


def filter_valid_vectors(vectors: DataFrame, rank: int = STORED_RANK) -> DataFrame:
    """Keep the rows whose `features` consist of exactly `rank` finite values."""
    return vectors.filter(is_valid_vector(col("features"), rank))


def item_factors(model: FactorModel) -> DataFrame:
    """Return the movie factors in the schema of the stored table."""
    return model.movies.select("mid", "features")


def with_vectors(pairs: DataFrame, model: FactorModel, how: str = "inner") -> DataFrame:
    """Join `user_vector` and `movie_vector` onto `(uid, mid)` pairs.

    Each row is shuffled once with its user vector attached, and is not sorted after it is added.
    """
    users = model.users.select("uid", col("features").alias("user_vector"))
    movies = model.movies.select("mid", col("features").alias("movie_vector"))
    with_users = lookup_join(pairs, users, ["uid"], how, like=pairs)
    return lookup_join(with_users, movies, ["mid"], how, like=pairs)


def predict_ratings(
    model: FactorModel, pairs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add an unclipped `prediction` column to `(uid, mid)` pairs.

    Rows that the model can't score are dropped, or get a null prediction with `how="left"`.
    """
    prediction = dot(col("user_vector"), col("movie_vector")).alias("prediction")
    return with_vectors(pairs, model, how).select(*pairs.columns, prediction)


def rmse(predictions: DataFrame) -> DataFrame:
    """Return a single row with the RMSE of `prediction` against `score`.

    Rows without a prediction or a finite score are counted in `n_skipped`. `baseline_rmse` is the
    RMSE of always predicting the mean of the scored rows.
    """
    score = when(col("prediction").isNotNull(), finite_or_null(col("score")))
    eval_df = predictions.select(score.alias("score"), "prediction")
    return eval_df.agg(
        count("score").alias("n_scored"),
        count_if(col("score").isNull()).alias("n_skipped"),
        sqrt(avg((col("score") - col("prediction")) ** 2)).alias("rmse"),
        stddev_pop("score").alias("baseline_rmse"),
    )


def user_recs(
    model: FactorModel, k: int = LIST_SIZE, seen: DataFrame | None = None
) -> DataFrame:
    """Return each user's top `k` positive predictions over all movies, excluding `seen` pairs."""
    exclusions = (
        None if seen is None else seen.select("uid", "mid").toDF("id", "banned_match")
    )
    users = _points(model.users, "uid")
    movies = _points(model.movies, "mid")
    users = with_sure_bars(users, movies, k, exclusions)
    return _as_user_recs(exact_matches(users, movies, 0.0, k, exclusions))


def approx_user_recs(
    model: FactorModel, k: int = LIST_SIZE, recall: float = 0.96, seed: int = 0
) -> DataFrame:
    """Approximate `user_recs` at the target `recall`, covering every user in the exact result."""
    users = _points(model.users, "uid")
    movies = _points(model.movies, "mid")
    return _as_user_recs(
        approximate_matches(users, movies, 0.0, k, recall, seed, answer_all=True)
    )


def item_similarity(
    vectors: DataFrame,
    threshold: float = MIN_SIMILARITY,
    k: int | None = None,
    formula: str = "cosine",
) -> DataFrame:
    """Return all `(mid, sim_mid, score)` above `threshold`, or each movie's top `k` with `pos`."""
    if formula not in FORMULAS:
        raise ValueError(f"formula must be one of {sorted(FORMULAS)}, not {formula!r}")
    if formula == "cosine" and k is None:
        return to_symmetric_edges(exact_pairs(unit_vectors(vectors), threshold))
    queries = unit_vectors(vectors)
    candidates = _scale_vectors(vectors, formula)
    if k is None or not should_use_threshold_search(vectors):
        matches = exact_matches(queries, candidates, threshold, _k_including_self(k))
    elif formula == "cosine":
        matches = find_self_join_candidates(
            materialize(queries, "unit-vectors"), threshold, _k_including_self(k)
        )
    else:
        queries, candidates = materialize_all(owners=queries, listed=candidates)
        matches = contenders(queries, candidates, threshold, _k_including_self(k))
    return other_movies(matches, k)


def approx_item_similarity(
    vectors: DataFrame,
    threshold: float = MIN_SIMILARITY,
    recall: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Approximate the cosine similarity pairs at the target `recall`, each in both directions.

    The recall target applies to distinct vectors; movies with identical vectors are always paired.
    """
    normalized = materialize(unit_vectors(vectors), "unit-vectors")
    return to_symmetric_edges(approximate_pairs(normalized, threshold, recall, seed))


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """Return L2-normalized movie vectors as `(id, features)`, so dot products are cosines."""
    return _scale_vectors(vectors, "cosine")


def nearest_by_cosine(normalized: DataFrame, threshold: float, k: int) -> DataFrame:
    """Return each movie's top `k` neighbours above `threshold`, with their rank as `pos`.

    `normalized` is the output of `unit_vectors`.
    """
    if should_use_threshold_search(normalized):
        matches = find_self_join_candidates(normalized, threshold, _k_including_self(k))
    elif should_use_pair_search(normalized, threshold, k):
        matches = to_symmetric_edges(exact_pairs(normalized, threshold)).toDF(
            "id", "match", "score"
        )
    else:
        matches = exact_matches(normalized, normalized, threshold, _k_including_self(k))
    return other_movies(matches, k)


def other_movies(matches: DataFrame, k: int | None) -> DataFrame:
    """Return `(mid, sim_mid, score)` without self-matches, re-ranked to the top `k` if given."""
    neighbours = matches.filter("id != match").select("id", "match", "score")
    neighbours = neighbours.toDF("mid", "sim_mid", "score")
    if k is None:
        return neighbours
    ranked = top_k(neighbours, ["mid"], [desc("score"), "sim_mid"], k)
    return ranked.select("mid", "sim_mid", "pos", "score")


def to_symmetric_edges(pairs: DataFrame) -> DataFrame:
    """Expand each `(id, match, score)` pair into two directed `(mid, sim_mid, score)` edges."""
    directions = stack(lit(2), "id", "match", "match", "id").alias("mid", "sim_mid")
    return pairs.select(directions, "score")


def _k_including_self(k: int | None) -> int | None:
    """Return the number of matches to fetch for `k` neighbours, allowing for a self-match."""
    return None if k is None else k + 1


def _points(vectors: DataFrame, key: str) -> DataFrame:
    """Return non-zero vectors as `(id, features)`; a zero vector has no direction to match on."""
    return vectors.filter(max_abs(col("features")) > 0).select(
        col(key).alias("id"), "features"
    )


def _scale_vectors(vectors: DataFrame, formula: str) -> DataFrame:
    nonzero_vectors = repartition_small_input(_points(vectors, "mid"), "id")
    return nonzero_vectors.withColumn("features", FORMULAS[formula](col("features")))


def _as_user_recs(matches: DataFrame) -> DataFrame:
    return matches.select("id", "match", "pos", "score").toDF(
        "uid", "mid", "pos", "score"
    )
