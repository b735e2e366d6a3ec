"""Recommendation quality metrics: exposure, precision and recall, and a live scoring backtest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    lit,
    sequence,
    size,
    try_divide,
    try_element_at,
    when,
)

from reelmatch.functions.lists import or_empty
from reelmatch.operators.catalogue import deduplicate_movies
from reelmatch.operators.events import EVENT_ORDER, aggregate_rating_events
from reelmatch.operators.live import (
    DEFAULT_SCORING_CONFIG,
    LiveScoringConfig,
    Similarity,
)
from reelmatch.operators.ranking import with_row_number
from reelmatch.operators.skew import (
    semi_join,
    with_hash_join_hint,
    salted_join,
    repartition_small_input,
)
from reelmatch.operators.statistics import rating_counts
from reelmatch.sources.scratch import materialize

EVENTS_PER_CHUNK = 1000

_TRIGGER_KEYS = ["uid", "trigger_mid"]


def catalogue_exposure(
    movies: DataFrame, ratings: DataFrame, **lists: DataFrame
) -> DataFrame:
    """Return each movie's `n_ratings`, occurrence count per list type and `never_listed` flag.

    Each keyword maps a count column name to a DataFrame with one `mid` per list occurrence.
    """
    occurrences = (
        df.select("mid", lit(kind).alias("kind")) for kind, df in lists.items()
    )
    counts = (
        reduce(DataFrame.union, occurrences)
        .groupBy("mid")
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in lists))
        .withColumn("never_listed", lit(False))
    )
    return (
        deduplicate_movies(movies)
        .join(rating_counts(ratings), "mid", "left")
        .join(counts, "mid", "left")
        .fillna({**dict.fromkeys(["n_ratings", *lists], 0), "never_listed": True})
    )


def compute_precision_recall(
    recs: DataFrame,
    events: DataFrame,
    like_threshold: float = DEFAULT_SCORING_CONFIG.like_above,
) -> DataFrame:
    """Compute precision and recall of each user's `(pos, mid)` list against their later likes."""
    liked = aggregate_rating_events(events).filter(col("score") > like_threshold)
    liked = liked.select("uid", "mid", lit(True).alias("liked"))
    hit_pos = when(col("liked"), col("pos"))
    n_listed = count("pos")
    n_liked = count("liked")
    n_found = count(hit_pos)
    return (
        recs.join(liked, ["uid", "mid"], "full")
        .groupBy("uid")
        .agg(
            n_listed.alias("n_listed"),
            n_liked.alias("n_liked"),
            n_found.alias("n_found"),
            try_divide(n_found, n_listed).alias("list_precision"),
            try_divide(n_found, n_liked).alias("list_recall"),
            F.min(hit_pos).alias("first_found_pos"),
        )
        .filter("n_listed > 0 AND n_liked > 0")
    )


def replay_hit_rate(
    events: DataFrame,
    similarity: Similarity,
    ratings: DataFrame,
    config: LiveScoringConfig = DEFAULT_SCORING_CONFIG,
    chunk_size: int = EVENTS_PER_CHUNK,
) -> DataFrame:
    """Compute how often each user's live list contained the next movie they rated.

    Each event after a user's first is a trial, evaluated against the list built from earlier
    events. Tracking the row at which each movie was first seen makes the trials independent, so
    events don't have to be replayed sequentially.
    """
    numbered_events = with_row_number(events.drop("score"), ["uid", *EVENT_ORDER])
    chunk_size = max(chunk_size, config.history_size)
    trials = materialize(
        _build_trials(numbered_events, config.history_size, chunk_size), "trials"
    )
    candidate_pools = _build_candidate_pools(
        numbered_events, ratings, similarity, config.n_candidates
    )

    already_seen = F.filter("seen", lambda item: item.seen_from < col("row_no"))["mid"]
    unseen = array_except("options", already_seen)
    shortlist = F.slice(unseen, 1, config.n_candidates).alias("shortlist")
    # Highly active users can have large candidate pools, so salt regardless of input size.
    shortlisted = salted_join(trials, candidate_pools, _TRIGGER_KEYS, "left").select(
        *trials.columns, shortlist
    )
    shortlisted = materialize(shortlisted, "shortlists")

    def evaluate_trials(df: DataFrame, candidate_mids: Column) -> DataFrame:
        candidates = repartition_small_input(
            df.withColumn("shortlist", candidate_mids), "row_no"
        ).select(
            "uid",
            "row_no",
            "next_mid",
            "history",
            explode_outer("shortlist").alias("mid"),
        )
        flagged = similarity.with_resemblance(candidates, config.min_similarity)
        return flagged.groupBy("uid", "row_no").agg(
            bool_or("resembles").alias("has_list"),
            bool_or(expr("resembles AND mid = next_mid")).alias("found"),
        )

    # Only `next_mid` can set `found`, and any one similar candidate sets `has_list`. Evaluate the
    # top candidate and `next_mid` first, then the remaining candidates only for unresolved trials.
    first_pass_mids = F.filter(
        "shortlist", lambda mid, idx: (idx == 0) | (mid == col("next_mid"))
    )
    first_pass = materialize(
        evaluate_trials(shortlisted, first_pass_mids), "first-answers"
    )
    unresolved = shortlisted.join(first_pass.filter("has_list"), "row_no", "anti")
    unresolved = materialize(unresolved.filter(size("shortlist") > 1), "open-trials")
    return (
        first_pass.union(
            evaluate_trials(unresolved, F.slice("shortlist", 2, config.n_candidates))
        )
        .groupBy("uid", "row_no")
        .agg(bool_or("has_list").alias("has_list"), bool_or("found").alias("found"))
        .groupBy("uid")
        .agg(
            count("*").alias("n_trials"),
            count_if("has_list").alias("n_with_list"),
            count_if("found").alias("n_found"),
        )
        .withColumn("hit_rate", col("n_found") / col("n_trials"))
    )


def _build_candidate_pools(
    numbered_events: DataFrame, ratings: DataFrame, similarity: Similarity, k: int
) -> DataFrame:
    """Build `options`, the pool of potential candidates for each user and rated movie.

    `seen` holds the candidates the user rates during the replay, each with its `seen_from` row.
    A pool is built once, even if the user rates the movie repeatedly. It excludes movies seen
    before the first event and is capped at `k` + size(`seen`), enough for any top-`k` shortlist.
    """
    prior_ratings = semi_join(ratings.select("uid", "mid"), numbered_events, ["uid"])
    seen = (
        numbered_events.select("uid", "mid", "row_no")
        .union(prior_ratings.withColumn("row_no", lit(-1)))
        .groupBy("uid", "mid")
        .agg(F.min("row_no").alias("seen_from"))
    )
    seen = materialize(seen, "seen")
    triggers = repartition_small_input(
        numbered_events.select("uid", "mid").toDF(*_TRIGGER_KEYS).distinct(),
        *_TRIGGER_KEYS,
    )
    pools = similarity.reachable_lists(triggers, seen, k)
    pools = pools.select(*_TRIGGER_KEYS, col("recs.mid").alias("options"))
    # Re-aggregate only the few seen neighbours, which also keeps the pools in their original order.
    seen_candidates = (
        pools.select(*_TRIGGER_KEYS, explode("options").alias("mid"))
        .join(with_hash_join_hint(seen), ["uid", "mid"])
        .groupBy(_TRIGGER_KEYS)
        .agg(
            collect_list(expr("if(seen_from < 0, mid, NULL)")).alias("seen_before"),
            collect_list(expr("if(seen_from < 0, NULL, struct(mid, seen_from))")).alias(
                "seen"
            ),
        )
    )
    eligible_mids = array_except("options", or_empty(col("seen_before")))
    return (
        pools.join(seen_candidates, _TRIGGER_KEYS, "left")
        .withColumn("seen", or_empty(col("seen")))
        .select(
            *_TRIGGER_KEYS,
            F.slice(eligible_mids, 1, k + size("seen")).alias("options"),
            "seen",
        )
    )


def _build_trials(
    numbered_events: DataFrame, history_size: int, chunk_size: int
) -> DataFrame:
    """Return each event after a user's first, with the preceding events' movies as `history`.

    The window is partitioned by chunk as well as user, spreading highly active users across tasks.
    Chunks overlap: the last events of each are replicated into the next to provide its history.
    """
    primary_chunk = expr(f"row_no DIV {chunk_size}")
    last_chunk = expr(f"(row_no + {history_size}) DIV {chunk_size}")
    history_window = (
        Window.partitionBy("chunk", "uid")
        .orderBy("row_no")
        .rowsBetween(-history_size, -1)
    )
    chunked = numbered_events.withColumn(
        "chunk", explode(sequence(primary_chunk, last_chunk))
    )
    return (
        repartition_small_input(chunked, "chunk")
        .withColumn("history", collect_list("mid").over(history_window))
        .filter((col("chunk") == primary_chunk) & (size("history") > 0))
        .select(
            "uid",
            "row_no",
            col("mid").alias("next_mid"),
            "history",
            try_element_at("history", lit(-1)).alias("trigger_mid"),
        )
    )
