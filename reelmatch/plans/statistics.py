"""Popularity statistics, genre charts and catalogue views."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelmatch.operators import catalogue, statistics
from reelmatch.operators.lists import pack_recs, unpack_recs
from reelmatch.plans.inputs import read_ratings
from reelmatch.sources.scratch import materialize
from reelmatch.sources.store import Store, open_stores


def statistics_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    time_zone: str = "UTC",
) -> DataFrame:
    """Rebuild the four popularity tables and return their union, labelled by `kind`.

    The tables hold rating counts per movie (`count`) and per movie and month (`month`), mean scores
    (`average`) and each genre's top ten (`genre`); `grp` identifies the month or genre. The charts
    and the cold-start feed are served from these tables.
    """
    source, output = open_stores(spark, data_dir, output_dir)
    tables = rebuild_statistics(
        source.read("movies"), read_ratings(source), output, time_zone
    )
    return union_statistics_tables(tables)


def union_statistics_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the `rebuild_statistics` tables into rows of `kind, grp, mid, n_ratings, avg_score`."""
    averages = tables["average_scores"]
    top_movies = unpack_recs(tables["genre_top_movies"], "genre").join(averages, "mid")

    def select_metric(
        kind: str, df: DataFrame, group: Column, metric_col: str
    ) -> DataFrame:
        return df.select(lit(kind).alias("kind"), group.alias("grp"), "mid", metric_col)

    month = col("yearmonth").cast("string")
    metric_dfs = [
        select_metric("count", tables["rating_counts"], lit("all"), "n_ratings"),
        select_metric("month", tables["monthly_rating_counts"], month, "n_ratings"),
        select_metric("average", averages, lit("all"), "avg_score"),
        select_metric("genre", top_movies, col("genre"), "avg_score"),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)


def rebuild_statistics(
    movies: DataFrame, ratings: DataFrame, output: Store, time_zone: str = "UTC"
) -> dict[str, DataFrame]:
    """Overwrite the count, monthly count, mean score and genre tables, and read them back."""
    totals = materialize(
        statistics.monthly_totals(ratings, time_zone), "monthly-totals"
    )
    averages = statistics.merge_partial_averages(totals)
    return output.write_all(
        rating_counts=statistics.merge_partial_counts(totals),
        monthly_rating_counts=totals.select("yearmonth", "mid", "n_ratings").dropna(),
        average_scores=averages,
        genre_top_movies=pack_recs(
            statistics.genre_top_movies(movies, averages), "genre"
        ),
    )


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per movie."""
    return statistics.rating_counts(read_ratings(Store(spark, data_dir)))


def monthly_rating_counts(
    spark: SparkSession, data_dir: str, time_zone: str = "UTC"
) -> DataFrame:
    """Count ratings per movie and calendar month."""
    return statistics.monthly_rating_counts(
        read_ratings(Store(spark, data_dir)), time_zone
    )


def average_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score of each rated movie."""
    ratings = read_ratings(Store(spark, data_dir))
    return statistics.average_scores(ratings).select("mid", "avg_score")


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users and movies with ratings: the rating matrix's rows and columns."""
    ratings = read_ratings(Store(spark, data_dir))
    users, movies = (
        statistics.distinct_entities(ratings, key).select(lit(entity_type), key)
        for entity_type, key in [("user", "uid"), ("movie", "mid")]
    )
    return users.union(movies).toDF("side", "entity_id")


def approx_active_users_and_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many users and movies have ratings, per month and overall, to size the model.

    `period` is a UTC month such as `202402`, or `all`. `n_ratings` is exact, while `n_users` and
    `n_movies` come from sketches with a standard error below 1%.
    """
    return statistics.estimate_activity(read_ratings(Store(spark, data_dir)))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's ratings in ten half-star buckets for its profile histogram.

    Every account gets all ten rows, including empty buckets. Scores off the half-star scale are
    assigned to the nearest bucket.
    """
    source = Store(spark, data_dir)
    return statistics.rating_histogram(source.read("accounts"), read_ratings(source))


def genre_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each movie to the chart genres found in its genre string.

    Uses a case-insensitive substring match, so `Musical` matches `Music`, while `Sci-Fi`
    matches no genre.
    """
    return catalogue.genre_membership(Store(spark, data_dir).read("movies"))


def genre_top_movies(
    spark: SparkSession, data_dir: str, k: int = statistics.GENRE_CHART_SIZE
) -> DataFrame:
    """Rank the `k` highest-rated movies per genre; all cold-start feeds use this ranking.

    `score` is the unweighted mean, with no minimum rating count, and `pos` is the rank in the genre.
    """
    movies = Store(spark, data_dir).read("movies")
    return statistics.genre_top_movies(movies, average_scores(spark, data_dir), k=k)


def movies_with_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated catalogue movies with their mean scores."""
    movies = Store(spark, data_dir).read("movies")
    return catalogue.movies_with_average(
        movies, average_scores(spark, data_dir), "name", "genres"
    )


def tag_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each tagged movie's distinct tags into a pipe-delimited string."""
    return catalogue.aggregate_tags(Store(spark, data_dir).read("movie_tags"))


def movies_with_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue with each movie's distinct user tags in one column.

    `tags` is sorted and pipe-delimited, and null for an untagged movie. Tags that differ only in
    case or surrounding whitespace are treated as distinct.
    """
    source = Store(spark, data_dir)
    movies = source.read("movies")
    tags = source.read("movie_tags")
    return catalogue.movies_with_tags(movies, tags, "name", "genres")
