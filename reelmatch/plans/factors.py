"""Rating predictions, user recommendations and item similarity from the stored factor model."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelmatch.functions.numeric import round_score
from reelmatch.operators import factors
from reelmatch.operators.catalogue import deduplicate_movies, hydrate_recs
from reelmatch.operators.factors import LIST_SIZE, MIN_SIMILARITY, FactorModel
from reelmatch.plans.inputs import read_model, read_movie_vectors, read_ratings
from reelmatch.session import run_concurrently
from reelmatch.sources.scratch import materialize
from reelmatch.sources.store import Store


def predict_ratings(
    spark: SparkSession, data_dir: str, rank: int | None = None
) -> DataFrame:
    """Score every rated user-movie pair with the stored model.

    `prediction` is the dot product of the two vectors and may fall outside the rating scale. Pairs
    missing a valid vector are dropped.
    """
    source = Store(spark, data_dir)
    pairs = materialize(read_ratings(source).select("uid", "mid").distinct(), "pairs")
    predictions = factors.predict_ratings(read_model(source, rank), pairs)
    return predictions.withColumn("prediction", round_score(col("prediction")))


def model_rmse(
    spark: SparkSession, data_dir: str, rank: int | None = None
) -> DataFrame:
    """Compute the RMSE of the stored model and of a global-mean baseline on the observed ratings.

    Returns one row. A model is only worth serving if its `rmse` is below `baseline_rmse`.
    `n_skipped` counts the ratings that could not be evaluated.
    """
    source = Store(spark, data_dir)
    ratings = read_ratings(source).drop("ts")
    return factors.rmse(
        factors.predict_ratings(read_model(source, rank), ratings, "left")
    )


def user_recs_from_vectors(
    spark: SparkSession, data_dir: str, k: int = LIST_SIZE, rank: int | None = None
) -> DataFrame:
    """Return each user's top `k` movies by predicted rating, without retraining.

    Only positive predictions are returned. Already rated movies are included; use
    `unseen_user_recs` to exclude them.
    """
    return factors.user_recs(read_model(Store(spark, data_dir), rank), k)


def unseen_user_recs(
    spark: SparkSession, data_dir: str, k: int = LIST_SIZE, rank: int | None = None
) -> DataFrame:
    """Return each user's top `k` unrated catalogue movies by predicted rating.

    Rated movies are excluded before the top-k limit, so even the most active user gets `k` results.
    """
    source = Store(spark, data_dir)
    model = read_model(source, rank)
    movies = source.read("movies")
    catalogue_model = FactorModel(model.users, model.movies.join(movies, "mid", "semi"))
    recs = factors.user_recs(catalogue_model, k, seen=read_ratings(source))
    return hydrate_recs(
        materialize(recs, "user-recs"), deduplicate_movies(movies, "name")
    )


def approx_user_recs(
    spark: SparkSession,
    data_dir: str,
    k: int = LIST_SIZE,
    recall: float = 0.96,
    rank: int | None = None,
) -> DataFrame:
    """Return approximate recommendations, for when scoring every user-movie pair is too expensive.

    `recall` is the target fraction of the exact top `k` to retrieve. Scores are exact, and the
    remaining positions are filled with the next best movies.
    """
    return factors.approx_user_recs(read_model(Store(spark, data_dir), rank), k, recall)


def item_similarity(
    spark: SparkSession,
    data_dir: str,
    threshold: float = MIN_SIMILARITY,
    rank: int | None = None,
) -> DataFrame:
    """Return all movie pairs whose cosine similarity is above `threshold`.

    Each pair is returned in both directions with no top-k limit, so the result can be far larger
    than the catalogue.
    """
    return factors.item_similarity(
        read_movie_vectors(Store(spark, data_dir), rank), threshold
    )


def item_similarity_top_k(
    spark: SparkSession,
    data_dir: str,
    k: int = LIST_SIZE,
    threshold: float = MIN_SIMILARITY,
    rank: int | None = None,
) -> DataFrame:
    """Return each movie's `k` most similar movies by the cosine and legacy formulas for comparison.

    The `legacy` formula multiplies by the candidate vector's norm instead of dividing by it, so it
    favours vectors with large norms. Older similarity lists were built with it.
    """
    vectors = read_movie_vectors(Store(spark, data_dir), rank)

    def find_neighbours(formula: str) -> DataFrame:
        neighbours = factors.item_similarity(vectors, threshold, k, formula)
        return neighbours.select(lit(formula).alias("formula"), "*")

    jobs = (partial(find_neighbours, formula) for formula in factors.FORMULAS)
    return reduce(DataFrame.union, run_concurrently(spark, jobs))


def approx_item_similarity(
    spark: SparkSession,
    data_dir: str,
    threshold: float = MIN_SIMILARITY,
    recall: float = 0.95,
    rank: int | None = None,
) -> DataFrame:
    """Run an approximate similarity join, for catalogues too large for an all-pairs comparison.

    There are no false positives: each pair has its exact cosine similarity and is returned in both
    directions. `recall` is the target fraction of true pairs to retrieve.
    """
    vectors = read_movie_vectors(Store(spark, data_dir), rank)
    return factors.approx_item_similarity(vectors, threshold, recall)
