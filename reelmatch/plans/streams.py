"""Streaming jobs that publish rating events and incrementally update tables from them.

Each job resumes from the checkpoints in its `output_dir` and returns its resulting state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from reelmatch.functions.dates import LAST_SECOND_OF_9999, year_month
from reelmatch.operators import events
from reelmatch.operators.changes import prepare_tags
from reelmatch.operators.live import DEFAULT_SCORING_CONFIG
from reelmatch.operators.ranking import explode_ranked
from reelmatch.plans.inputs import read_ratings
from reelmatch.sources.layouts import read_keyed
from reelmatch.sources.store import Store, open_stores
from reelmatch.streaming.live_lists import RecentQueues
from reelmatch.streaming.live_tables import (
    LiveHotLists,
    LiveMovieStatistics,
    LiveRatings,
    LiveTagIndex,
)
from reelmatch.streaming.sinks import Streams
from reelmatch.streaming.sources import (
    DRAIN,
    StreamSettings,
    open_stream,
    rating_stream,
)


def stream_extract_rating_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DRAIN,
) -> DataFrame:
    """Extract rating payloads from the application log and publish them to the rating topic.

    A payload is the text after a line's last marker. Malformed payloads are also published, so
    downstream consumers can decide how to handle them.
    """
    source, output = open_stores(spark, data_dir, output_dir)
    log = open_stream(source, "service_log", settings)
    with Streams(output, settings.trigger) as streams:
        streams.append("rating_topic", events.extract_rating_events(log))
    return output.read("rating_topic")


def stream_parse_rating_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DRAIN,
) -> DataFrame:
    """Parse topic messages into a table of typed events and quarantine malformed messages.

    A malformed message never fails the stream. Returns every message with its `status`, which is
    `ok` or its first validation error.
    """
    source, output = open_stores(spark, data_dir, output_dir)
    topic = rating_stream(source, settings)
    valid = events.parse_rating_events(topic)
    malformed = events.get_malformed_messages(topic)
    with Streams(output, settings.trigger) as streams:
        streams.append("rating_events", valid)
        streams.append("quarantine/rating_topic", malformed)

    parsed = output.read("rating_events", valid.schema).withColumn("reason", lit("ok"))
    quarantined = output.read("quarantine/rating_topic", malformed.schema)
    return parsed.unionByName(quarantined, allowMissingColumns=True).select(
        "seq", col("reason").alias("status"), *events.PAYLOAD_FORMAT.fields
    )


def stream_recent_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DRAIN,
) -> DataFrame:
    """Maintain a queue of each user's most recent rating events for use in scoring.

    Each queue holds the latest 40 events by event time, including re-ratings. `pos` 1 is the
    newest, and `is_served` flags the latest 20, which are used for scoring.
    """
    source, output = open_stores(spark, data_dir, output_dir)
    queues = RecentQueues(output)
    rating_events = events.parse_rating_events(rating_stream(source, settings))
    with Streams(output, settings.trigger) as streams:
        streams.for_each_batch("recent_ratings", rating_events, queues.add)
    entries = explode_ranked(queues.table.read(), ["uid"], col("events"))
    return entries.withColumn(
        "is_served", col("pos") <= DEFAULT_SCORING_CONFIG.history_size
    )


def stream_rating_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DRAIN,
) -> DataFrame:
    """Upsert streaming rating events into the ratings table.

    The latest event for each (uid, mid) sets the score, and existing rows keep their timestamp.
    Any plan that includes the output in its data folders reads the merged table. Returns the full
    table with each row's `outcome`: `kept`, `updated` or `inserted`.
    """
    source, output = open_stores(spark, data_dir, output_dir)
    return merge_topic_into_ratings(source, output, settings).applied_to(
        output.read("ratings")
    )


def merge_topic_into_ratings(
    source: Store, output: Store, settings: StreamSettings
) -> LiveRatings:
    """Upsert the rating topic into the `output` ratings table, quarantining malformed messages."""
    ratings = LiveRatings(output)
    ratings.start_from(read_ratings(source))
    topic = rating_stream(source, settings)
    with Streams(output, settings.trigger) as streams:
        rating_updates = events.aggregate_rating_events(
            events.parse_rating_events(topic)
        )
        streams.for_each_batch("live_ratings", rating_updates, ratings.merge)
        streams.append("quarantine/rating_topic", events.get_malformed_messages(topic))
    return ratings


def stream_movie_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DRAIN,
) -> DataFrame:
    """Maintain each movie's rater count and mean score; a re-rating replaces the previous score.

    Only streamed events are counted, not stored ratings. An event that arrives after a newer one
    for the same (uid, mid) increments `n_events` but does not change the score.
    """
    source, output = open_stores(spark, data_dir, output_dir)
    statistics = LiveMovieStatistics(output)
    rating_updates = events.aggregate_rating_events(
        events.parse_rating_events(rating_stream(source, settings))
    )
    with Streams(output, settings.trigger) as streams:
        streams.for_each_batch("movie_statistics", rating_updates, statistics.update)
    return statistics.table.read()


def stream_monthly_hot_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DRAIN,
) -> DataFrame:
    """Maintain a ranking of the most-rated movies for each event-time month.

    There is no watermark, so late events still count towards the month they occurred in. Returns
    the 100 movies with the most events in each UTC month.
    """
    source, output = open_stores(spark, data_dir, output_dir)
    hot_lists = LiveHotLists(output)
    monthly_counts = (
        events.parse_rating_events(rating_stream(source, settings))
        .filter(col("ts").between(0, LAST_SECOND_OF_9999))
        .groupBy(year_month(col("ts")).alias("yearmonth"), "mid")
        .agg(count("*").alias("n_events"))
    )
    with Streams(output, settings.trigger) as streams:
        streams.for_each_batch("hot_lists", monthly_counts, hot_lists.update)
    return hot_lists.read()


def stream_tag_index_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DRAIN,
) -> DataFrame:
    """Add incoming tags to the search index, re-indexing only the affected movies.

    The index is initialized from the stored distinct tags. Every accepted `newtag` call adds to
    it, even if the movie already has that tag. Returns the postings for the tags field.
    """
    source, output = open_stores(spark, data_dir, output_dir)
    index = LiveTagIndex(output)
    index.start_from(source.read("movies"), source.read("movie_tags"))
    calls = open_stream(source, "service_calls", settings).filter("route = 'newtag'")

    def add_tags(batch: DataFrame, batch_id: int) -> None:
        accounts = read_keyed(source, "accounts", batch.select("username"))
        movies = read_keyed(source, "movies", batch.select("mid"))
        index.add(movies, prepare_tags(batch, accounts).accepted, batch_id)

    with Streams(output, settings.trigger) as streams:
        streams.for_each_batch("tag_index", calls, add_tags)
    return index.read()
