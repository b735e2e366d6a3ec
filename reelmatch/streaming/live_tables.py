"""Incrementally maintained ratings, movie statistics, monthly rankings and tag index.

Running totals are streaming aggregates, held in Spark's state store and partially aggregated
before the shuffle. Each micro-batch emits and writes only the keys that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, inline, lit, struct, xxhash64

from reelmatch.operators.changes import upsert_ratings
from reelmatch.operators.ranking import top_k
from reelmatch.operators.search import extend_tag_postings, tag_postings, with_df
from reelmatch.operators.skew import semi_join
from reelmatch.schemas import TABLE_SCHEMAS
from reelmatch.sources.layouts import LAYOUTS, write_keyed
from reelmatch.sources.store import Store
from reelmatch.streaming.upserts import UpsertTable

HOT_LIST_SIZE = 100

_NET_RATINGS_SCHEMA = f"{TABLE_SCHEMAS['ratings']}, n_events bigint"


class LiveRatings:
    """Streaming ratings table, stored as base rows plus the net change per (user, movie) pair.

    Uses merge-on-read, so the cost of a batch scales with its changes rather than the table size.
    """

    def __init__(self, output: Store) -> None:
        self._output = output
        self._changes = UpsertTable(
            output.folder("rating_changes"), _NET_RATINGS_SCHEMA, ["uid", "mid"]
        )

    def start_from(self, ratings: DataFrame) -> None:
        if not all(
            self._output.location(layout).is_complete() for layout in LAYOUTS["ratings"]
        ):
            write_keyed(self._output, "ratings", ratings)

    def merge(self, rating_updates: DataFrame, batch_id: int) -> None:
        self._changes.upsert(rating_updates, batch_id)

    def has_changes(self) -> bool:
        return self._changes.folder.exists()

    def applied_to(
        self, base_ratings: DataFrame, wanted: DataFrame | None = None
    ) -> DataFrame:
        """Merge all committed changes into `base_ratings` and add an `outcome` column.

        If `wanted` (a DataFrame with one key column) is given, only its keys are merged and returned.
        """
        changes = self._changes.read()
        if wanted is not None:
            base_ratings = semi_join(base_ratings, wanted, wanted.columns)
            changes = semi_join(changes, wanted, wanted.columns)
        return upsert_ratings(base_ratings, changes)


class LiveMovieStatistics:
    """Per-movie event count, rater count and average of each rater's latest score.

    State is a histogram of raters per movie and score, and a re-rating moves one rater from the
    old score to the new one. A batch therefore reads only the (user, movie) pairs it changes,
    however many raters a movie has. The counts are integers, so rounding errors don't accumulate.
    """

    def __init__(self, output: Store) -> None:
        stats_schema = "mid bigint, n_events bigint, n_raters bigint, avg_score double"
        counts_schema = "mid bigint, score double, n_raters bigint, n_events bigint"
        scores_schema = f"{_NET_RATINGS_SCHEMA}, pair bigint"
        self.table = UpsertTable(
            output.folder("movie_statistics"), stats_schema, ["mid"]
        )
        self._tallies = UpsertTable(
            output.folder("score_tallies"), counts_schema, ["mid", "score"]
        )
        self._scores = UpsertTable(
            output.folder("current_scores"), scores_schema, ["pair", "uid", "mid"]
        )

    def update(self, rating_updates: DataFrame, batch_id: int) -> None:
        """Retract the changed pairs' old scores, add the new ones and recompute the statistics."""
        keyed_updates = rating_updates.withColumn("pair", xxhash64("uid", "mid"))
        new_scores = self._scores.upsert(keyed_updates, batch_id)
        old_scores = self._scores.read(batch_id, wanted=new_scores).join(
            new_scores, ["uid", "mid"], "semi"
        )
        score_counts = (
            self._tallies.read(batch_id, wanted=new_scores)
            .unionByName(_to_count_deltas(new_scores, 1))
            .unionByName(_to_count_deltas(old_scores, -1))
            .groupBy("mid", "score")
            .agg(
                F.sum("n_raters").alias("n_raters"), F.sum("n_events").alias("n_events")
            )
        )
        by_movie = self._tallies.upsert(score_counts, batch_id).groupBy("mid")
        statistics = by_movie.agg(
            F.sum("n_events").alias("n_events"),
            F.sum("n_raters").alias("n_raters"),
            (F.sum(col("score") * col("n_raters")) / F.sum("n_raters")).alias(
                "avg_score"
            ),
        )
        self.table.upsert(statistics, batch_id)


class LiveHotLists:
    """Event counts per month and movie, and each month's most rated movies."""

    def __init__(self, output: Store, size: int = HOT_LIST_SIZE) -> None:
        chart_schema = (
            "yearmonth int, chart array<struct<mid:bigint,pos:int,n_events:bigint>>"
        )
        counts_schema = "yearmonth int, mid bigint, n_events bigint"
        self.counts = UpsertTable(
            output.folder("monthly_counts"), counts_schema, ["mid", "yearmonth"]
        )
        self._charts = UpsertTable(
            output.folder("hot_lists"), chart_schema, ["yearmonth"]
        )
        self._size = size

    def update(self, monthly_counts: DataFrame, batch_id: int) -> None:
        """Re-rank the previous top k and the updated movies, which suffices as counts only grow."""
        updated_counts = self.counts.upsert(monthly_counts, batch_id)
        previous_top = self._charts.read(batch_id, wanted=updated_counts).select(
            "yearmonth", inline("chart")
        )
        candidates = (
            updated_counts.unionByName(previous_top.drop("pos"))
            .groupBy("yearmonth", "mid")
            .agg(F.max("n_events").alias("n_events"))
        )
        top_movies = top_k(
            candidates, ["yearmonth"], [desc("n_events"), "mid"], self._size
        )
        chart = collect_list(struct("mid", "pos", "n_events")).alias("chart")
        self._charts.upsert(top_movies.groupBy("yearmonth").agg(chart), batch_id)

    def read(self) -> DataFrame:
        return self._charts.read().select("yearmonth", inline("chart"))


class LiveTagIndex:
    """Inverted index of the tags field. Each batch re-indexes only the movies with new tags."""

    def __init__(self, output: Store) -> None:
        schema = "term string, mid bigint, tf bigint, doc_len bigint"
        self._postings = UpsertTable(
            output.folder("tag_postings"), schema, ["mid", "term"]
        )

    def start_from(self, movies: DataFrame, tags: DataFrame) -> None:
        self._postings.start_from(lambda: tag_postings(movies, tags))

    def add(self, movies: DataFrame, new_tags: DataFrame, batch_id: int) -> None:
        existing_postings = self._postings.read(batch_id, wanted=new_tags)
        self._postings.upsert(
            extend_tag_postings(existing_postings, movies, new_tags), batch_id
        )

    def exists(self) -> bool:
        return self._postings.folder.exists()

    def read(self) -> DataFrame:
        return with_df(self._postings.read(), ["term"])


def _to_count_deltas(ratings: DataFrame, sign: int) -> DataFrame:
    n_raters = lit(sign).cast("bigint")
    n_events = sign * col("n_events")
    return ratings.select(
        "mid", "score", n_raters.alias("n_raters"), n_events.alias("n_events")
    )
