"""Popularity statistics and the rankings derived from them.

Every groupBy here uses built-in aggregates, which Spark partially aggregates before the shuffle.
Even a hot movie with a third of all ratings therefore shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from reelmatch.functions.dates import (
    FIRST_SECOND_OF_1900,
    LAST_SECOND_OF_2100,
    epoch_seconds,
    release_date,
    year_month,
)
from reelmatch.functions.numeric import finite_or_null, is_finite, round_score
from reelmatch.operators.catalogue import GENRES, deduplicate_movies, genre_membership
from reelmatch.operators.ranking import top_k, top_n
from reelmatch.operators.skew import balanced_join

GENRE_CHART_SIZE = 10
STAR_BUCKETS = 10

# 2^14 registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def filter_scored(ratings: DataFrame) -> DataFrame:
    """Return the ratings that have a finite score."""
    return ratings.filter(is_finite(col("score")))


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Count ratings per movie, including those without a valid score."""
    return ratings.groupBy("mid").agg(count("*").alias("n_ratings"))


def monthly_rating_counts(ratings: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Count ratings per calendar month and movie, dropping rows with a null month."""
    return (
        monthly_totals(ratings, time_zone)
        .select("yearmonth", "mid", "n_ratings")
        .dropna()
    )


def average_scores(ratings: DataFrame) -> DataFrame:
    """Return each movie's mean finite score, plus the count and sum for incremental updates."""
    return (
        filter_scored(ratings)
        .groupBy("mid")
        .agg(
            avg("score").alias("avg_score"),
            count("*").alias("n_scored"),
            F.sum("score").alias("score_sum"),
        )
    )


def monthly_totals(ratings: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Aggregate `n_ratings`, `n_scored` and `score_sum` per movie and month.

    All popularity tables can be rolled up from these totals, so the ratings are scanned only once.
    The month is null if the timestamp is missing or outside the years 1900 to 2100, which can
    happen with a corrupt streaming event.
    """
    seconds = epoch_seconds(col("ts"))
    valid_seconds = when(
        seconds.between(FIRST_SECOND_OF_1900, LAST_SECOND_OF_2100), seconds
    )
    month = year_month(valid_seconds, time_zone).alias("yearmonth")
    score = finite_or_null(col("score"))
    return ratings.groupBy(month, "mid").agg(
        count("*").alias("n_ratings"),
        count(score).alias("n_scored"),
        F.sum(score).alias("score_sum"),
    )


def merge_partial_counts(*partials: DataFrame) -> DataFrame:
    """Merge partial counts into the equivalent of `rating_counts`."""
    return _sum_partials(partials, ["n_ratings"])


def merge_partial_averages(*partials: DataFrame) -> DataFrame:
    """Merge partial counts and sums into the equivalent of `average_scores`."""
    totals = _sum_partials(partials, ["n_scored", "score_sum"]).filter("n_scored > 0")
    return totals.selectExpr(
        "mid", "score_sum / n_scored AS avg_score", "n_scored", "score_sum"
    )


def distinct_entities(ratings: DataFrame, column: str) -> DataFrame:
    """Return the distinct users or movies that have ratings."""
    return ratings.select(column).distinct()


def estimate_activity(ratings: DataFrame) -> DataFrame:
    """Count ratings and estimate distinct users and movies per UTC month and overall (`all`).

    The monthly HyperLogLog sketches are merged for the total, so raw ids are never shuffled.
    """
    month = year_month(epoch_seconds(col("ts"))).cast("string").alias("period")
    monthly_sketches = ratings.groupBy(month).agg(
        count("*").alias("n_ratings"),
        hll_sketch_agg("uid", _SKETCH_BITS).alias("users"),
        hll_sketch_agg("mid", _SKETCH_BITS).alias("movies"),
    )
    # A zero-count placeholder ensures the `all` row exists even when the input is empty.
    placeholder = ratings.sparkSession.range(1).select(col("id").alias("n_ratings"))
    return (
        monthly_sketches.unionByName(placeholder, allowMissingColumns=True)
        .withColumn("period", explode(array_compact(array("period", lit("all")))))
        .groupBy("period")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            hll_sketch_estimate(hll_union_agg("users", True)).alias("n_users"),
            hll_sketch_estimate(hll_union_agg("movies", True)).alias("n_movies"),
        )
    )


def key_profiles(ratings: DataFrame, key: str, partner_key: str) -> DataFrame:
    """Return row count, distinct partners, score sum and time range per user or movie `key_id`."""
    return ratings.groupBy(col(key).alias("key_id")).agg(
        count("*").alias("n_rows"),
        count_distinct(partner_key).alias("n_partners"),
        F.sum(finite_or_null(col("score"))).alias("score_sum"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


def rating_histogram(accounts: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count each account's ratings in ten half-star buckets, clamping out-of-range scores."""
    stars = least(greatest("score", lit(0.5)), lit(STAR_BUCKETS / 2))
    counts = array(*(count_if(col("bucket") == n + 1) for n in range(STAR_BUCKETS)))
    user_histograms = (
        filter_scored(ratings)
        .select("uid", floor(stars * 2 + 0.5).alias("bucket"))
        .groupBy("uid")
        .agg(counts.alias("counts"))
    )
    zeros = array_repeat(lit(0).cast("bigint"), STAR_BUCKETS)
    bucket = col("at") + 1
    return (
        balanced_join(
            accounts.select("username", "uid"), user_histograms, ["uid"], "left"
        )
        .select(
            "username", posexplode(coalesce("counts", zeros)).alias("at", "n_ratings")
        )
        .select(
            "username", bucket.alias("bucket"), (bucket / 2).alias("stars"), "n_ratings"
        )
    )


def genre_top_movies(
    movies: DataFrame,
    averages: DataFrame,
    genres: Sequence[str] = GENRES,
    k: int = GENRE_CHART_SIZE,
) -> DataFrame:
    """Return the top `k` movies per genre by mean score, with no minimum rating count."""
    scores = averages.select("mid", round_score(col("avg_score")).alias("score"))
    rated = genre_membership(movies, genres).join(scores, "mid")
    ranked = top_k(rated, ["genre"], [desc("score"), "mid"], k)
    return ranked.select("genre", "mid", "pos", "score")


def most_rated(counts: DataFrame, n: int) -> DataFrame:
    """Return the `n` movies with the most ratings."""
    return top_n(counts, [desc("n_ratings"), "mid"], n).select(
        "mid", "pos", "n_ratings"
    )


def trending_movies(monthly_counts: DataFrame, n: int) -> DataFrame:
    """Take the top `n` rows by latest month, then highest count; keep each movie's best rank."""
    ranked = top_n(monthly_counts, [desc("yearmonth"), desc("n_ratings"), "mid"], n)
    best_rank = F.min(struct("pos", "yearmonth", "n_ratings")).alias("first")
    return ranked.groupBy("mid").agg(best_rank).select("mid", "first.*")


def newest_movies(movies: DataFrame, n: int, order: str = "date") -> DataFrame:
    """Return the `n` latest releases, with null release dates last.

    `order="text"` sorts the raw date string in descending lexicographic order, matching a data
    store that has no date type.
    """
    if order not in ("date", "text"):
        raise ValueError(f"order must be 'date' or 'text', not {order!r}")
    dated = deduplicate_movies(movies, "issue").withColumn(
        "issue_date", release_date(col("issue"))
    )
    latest_first = [
        desc_nulls_last("issue_date" if order == "date" else "issue"),
        "mid",
    ]
    return top_n(dated, latest_first, n).select("mid", "pos", "issue_date")


def _sum_partials(partials: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    combined = reduce(DataFrame.union, (df.select("mid", *columns) for df in partials))
    return combined.groupBy("mid").agg(
        *(F.sum(column).alias(column) for column in columns)
    )
