"""Movie catalogue deduplication and enrichment with genres, tags and average scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    sort_array,
    struct,
    when,
)

from reelmatch.operators.skew import balanced_join

# Genres for which top-movie rankings are computed.
GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Family",
    "Fantasy",
    "Foreign",
    "History",
    "Horror",
    "Music",
    "Mystery",
    "Romance",
    "Science",
    "Tv",
    "Thriller",
    "War",
    "Western",
)


def deduplicate_movies(movies: DataFrame, *columns: str) -> DataFrame:
    """Return one row of `mid` and `columns` per movie. Stored rows sharing a mid are identical."""
    return movies.select("mid", *columns).dropDuplicates(["mid"])


def reconcile_movies(movies: DataFrame) -> DataFrame:
    """Resolve conflicting input rows for each mid by keeping the one whose values sort first."""
    attributes = struct(*(column for column in movies.columns if column != "mid"))
    return (
        movies.groupBy("mid")
        .agg(F.min(attributes).alias("texts"))
        .select("mid", "texts.*")
    )


def genre_membership(movies: DataFrame, genres: Sequence[str] = GENRES) -> DataFrame:
    """Return `(genre, mid)` pairs by case-insensitive substring match on the `genres` column."""
    text = col("text")
    matches = array(*(when(text.contains(genre.lower()), genre) for genre in genres))
    return (
        movies.select("mid", lower("genres").alias("text"))
        .select(explode(matches).alias("genre"), "mid")
        .dropna()
        .distinct()
    )


def distinct_tags(tags: DataFrame) -> DataFrame:
    """Return the distinct non-null `(mid, tag)` pairs. Tags are not normalized."""
    return tags.select("mid", "tag").dropna().distinct()


def aggregate_tags(tags: DataFrame) -> DataFrame:
    """Aggregate each tagged movie's distinct tags into a sorted pipe-delimited string and count."""
    joined_tags = array_join(sort_array(collect_list("tag")), "|")
    by_movie = distinct_tags(tags).groupBy("mid")
    return by_movie.agg(joined_tags.alias("tags"), count("*").alias("n_tags"))


def movies_with_tags(movies: DataFrame, tags: DataFrame, *columns: str) -> DataFrame:
    """Return every movie with `columns`, its aggregated `tags` (null if untagged) and `n_tags`."""
    catalogue = deduplicate_movies(movies, *columns)
    return catalogue.join(aggregate_tags(tags), "mid", "left").fillna({"n_tags": 0})


def movies_with_average(
    movies: DataFrame, averages: DataFrame, *columns: str
) -> DataFrame:
    """Return the rated movies with `columns` and `avg_score`."""
    return deduplicate_movies(movies, *columns).join(
        averages.select("mid", "avg_score"), "mid"
    )


def build_movie_cards(
    movies: DataFrame, averages: DataFrame, columns: Sequence[str] = ("name",)
) -> DataFrame:
    """Return each movie's display fields: `columns` and `avg_score` (0.0 if unrated)."""
    scores = averages.select("mid", "avg_score")
    return (
        deduplicate_movies(movies, *columns)
        .join(scores, "mid", "left")
        .withColumn("avg_score", coalesce("avg_score", lit(0.0)))
    )


def hydrate_recs(
    recs: DataFrame,
    cards: DataFrame,
    movie_col: str = "mid",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join movie cards onto recommendations. Unknown movies are dropped without re-ranking.

    `like` is a cheaper DataFrame with the same hot movie keys as `recs`, used to detect skew.
    """
    hydrated = balanced_join(
        recs, cards.withColumnRenamed("mid", movie_col), [movie_col], like=like
    )
    return hydrated.select(*recs.columns, *cards.drop("mid").columns)
