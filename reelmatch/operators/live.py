"""Live recommendations: re-ranking the neighbours of a user's most recently rated movie.

These functions are shared by the batch backfill, the backtest and the streaming job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    arrays_zip,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log10,
    map_from_entries,
    posexplode,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from reelmatch.functions.lists import collect_in_order, make_rec_entry, or_empty
from reelmatch.functions.numeric import round_decimal_mean, round_score
from reelmatch.functions.vectors import dot
from reelmatch.operators.events import EVENT_ORDER
from reelmatch.operators.lists import pack_recs
from reelmatch.operators.neighbours import LearnedNeighbours
from reelmatch.operators.ranking import top_k
from reelmatch.operators.skew import balanced_join, repartition_small_input
from reelmatch.sources.scratch import materialize


@dataclass(frozen=True)
class LiveScoringConfig:
    """Parameters for live scoring."""

    queue_size: int = 40  # events retained per user
    history_size: int = 20  # most recent events used for scoring
    n_candidates: int = 20  # unseen neighbours of the latest movie to score
    min_similarity: float = (
        0.7  # an event affects a candidate's score only above this similarity
    )
    like_above: float = 3.0  # ratings above this are likes; all others are dislikes


DEFAULT_SCORING_CONFIG = LiveScoringConfig()


def recent_ratings(
    events: DataFrame,
    queue_size: int = DEFAULT_SCORING_CONFIG.queue_size,
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Collect each user's latest `queue_size` events into an `events` array, newest first."""
    latest_events = top_k(
        events, ["uid"], [desc(column) for column in order], queue_size
    )
    fields = dict.fromkeys(["seq", "mid", "score", "ts", *order])
    queue = collect_in_order(struct(*fields), "pos")
    return latest_events.groupBy("uid").agg(queue.alias("events"))


@dataclass(frozen=True)
class ListSimilarity:
    """Similarity backed by precomputed neighbour `lists`, as returned by `rank_lists`."""

    lists: DataFrame

    def reachable(self, triggers: DataFrame, seen: DataFrame, k: int) -> DataFrame:
        """Explode `reachable_lists` into one row per entry, with `mid` and `similarity`."""
        neighbours = inline("recs").alias("mid", "similarity")
        return self.reachable_lists(triggers, seen, k).select(
            "uid", "trigger_mid", neighbours
        )

    def reachable_lists(
        self, triggers: DataFrame, seen: DataFrame, k: int
    ) -> DataFrame:
        """Truncate `recs` per `(uid, trigger_mid)` to entries that could be in the top `k` unseen.

        If a user has seen n movies, at most n entries are filtered out, so the first `k` + n are
        enough. This avoids exploding a popular movie's full list for every user who rated it.
        """
        with_seen_counts = balanced_join(triggers, _count_seen(seen), ["uid"], "left")
        lists = self.lists.toDF("trigger_mid", "recs")
        joined = balanced_join(with_seen_counts, lists, ["trigger_mid"], like=triggers)
        slice_length = least(zeroifnull("n_seen") + k, size("recs")).cast("int")
        return joined.select(
            "uid", "trigger_mid", F.slice("recs", 1, slice_length).alias("recs")
        )

    def with_resemblance(self, candidates: DataFrame, threshold: float) -> DataFrame:
        """Add `resembles`: whether `mid`'s similarity to any `history` movie exceeds `threshold`."""
        joined = balanced_join(
            candidates, self._close_entries(threshold), ["mid"], "left"
        )
        return joined.withColumn("resembles", arrays_overlap("close.mid", "history"))

    def to_history(
        self, candidates: DataFrame, histories: DataFrame, threshold: float
    ) -> DataFrame:
        """Add `history` and the candidate's `similarities` to it, null unless above `threshold`."""
        similarity_maps = self._close_entries(threshold).withColumn(
            "close", map_from_entries("close")
        )
        joined = candidates.join(histories, "uid")
        joined = balanced_join(
            joined, similarity_maps, ["mid"], "left", like=candidates
        )
        similarities = transform(
            "history.mid", lambda mid: try_element_at("close", mid)
        )
        return joined.withColumn("similarities", similarities)

    def _close_entries(self, threshold: float) -> DataFrame:
        above_threshold = F.filter("recs", lambda item: item.score > threshold)
        return self.lists.select("mid", above_threshold.alias("close"))


@dataclass(frozen=True)
class FactorSimilarity:
    """Factor model equivalent of `ListSimilarity` that avoids building the full cosine lists."""

    model: LearnedNeighbours

    def reachable(self, triggers: DataFrame, seen: DataFrame, k: int) -> DataFrame:
        """Return cached neighbours, falling back to one search per movie if a user exhausts them."""
        cache = ListSimilarity(self.model.heads)
        cache_size = self.model.head_size
        search_depths = _count_seen(seen).select(
            "uid", (col("n_seen") + k).alias("reach")
        )
        possible_misses = balanced_join(
            triggers, search_depths.filter(col("reach") > cache_size), ["uid"]
        )
        lists_at_capacity = cache.lists.filter(size("recs") == cache_size).toDF(
            "trigger_mid", "recs"
        )
        cache_misses = (
            balanced_join(
                possible_misses, lists_at_capacity, ["trigger_mid"], like=triggers
            )
            .withColumn("mid", explode("recs.mid"))
            .join(seen.withColumn("is_seen", lit(True)), ["uid", "mid"], "left")
            .groupBy("uid", "trigger_mid", "reach")
            .agg(count_if(isnull("is_seen")).alias("n_unseen"))
            .filter(col("n_unseen") < k)
        )
        cache_misses = materialize(cache_misses, "used-up-heads")
        max_depth = cache_misses.agg(F.max("reach")).first()[0]
        if max_depth is None:
            return cache.reachable(triggers, seen, k)
        edges = self.model.nearest(
            max_depth, cache_misses.select(col("trigger_mid").alias("mid"))
        )
        edges = edges.toDF("trigger_mid", "mid", "pos", "similarity")
        search_results = balanced_join(cache_misses, edges, ["trigger_mid"]).filter(
            "pos <= reach"
        )
        cached_results = cache.reachable(
            triggers.join(cache_misses, ["uid", "trigger_mid"], "anti"), seen, k
        )
        return cached_results.unionByName(search_results.select(cached_results.columns))

    def reachable_lists(
        self, triggers: DataFrame, seen: DataFrame, k: int
    ) -> DataFrame:
        """Materialize the `reachable` neighbours as `recs` arrays, by descending similarity."""
        similarity = col("similarity")
        recs = collect_in_order(
            make_rec_entry(col("mid"), similarity), -similarity
        ).alias("recs")
        lists = (
            self.reachable(triggers, seen, k).groupBy("uid", "trigger_mid").agg(recs)
        )
        return materialize(lists, "reachable-lists")

    def with_resemblance(self, candidates: DataFrame, threshold: float) -> DataFrame:
        """Return each candidate with null `resembles`, plus a flag row per similar history movie."""
        pairs = candidates.withColumn("sim_mid", explode(array_distinct("history")))
        matches = self.model.similar_among(pairs).withColumn(
            "resembles", col("similarity") > threshold
        )
        return candidates.unionByName(matches, allowMissingColumns=True)

    def to_history(
        self, candidates: DataFrame, histories: DataFrame, threshold: float
    ) -> DataFrame:
        """Add `history` and `similarities` using vectors, as cached lists may omit recent movies."""
        vectors = self.model.units.toDF("mid", "features")
        events = histories.select("uid", posexplode("history.mid").alias("at", "mid"))
        ordered_vectors = collect_in_order(col("features"), "at").alias("vectors")
        history_vectors = (
            balanced_join(events, vectors, ["mid"], "left")
            .groupBy("uid")
            .agg(ordered_vectors)
        )
        candidate_vectors = repartition_small_input(
            balanced_join(candidates, vectors, ["mid"]), "uid"
        )
        cosines = transform("vectors", lambda vector: dot(vector, col("features")))
        rounded = transform(cosines, round_score)
        similarities = transform(
            rounded, lambda cosine: when(cosine > threshold, cosine)
        )
        with_history = candidate_vectors.join(
            histories.join(history_vectors, "uid"), "uid"
        )
        return with_history.withColumn("similarities", similarities)


Similarity = ListSimilarity | FactorSimilarity


def generate_candidates(
    queues: DataFrame,
    similarity: Similarity,
    seen: DataFrame,
    k: int = DEFAULT_SCORING_CONFIG.n_candidates,
) -> DataFrame:
    """Return the `k` movies most similar to each user's latest movie, excluding `seen` pairs."""
    triggers = queues.select("uid", col("events")[0].mid.alias("trigger_mid"))
    neighbours = similarity.reachable(
        repartition_small_input(triggers, "uid"), seen.select("uid", "mid"), k
    )
    unseen = neighbours.join(seen, ["uid", "mid"], "anti")
    return top_k(unseen, ["uid"], [desc("similarity"), "mid"], k).drop("pos")


def score_candidates(
    candidates: DataFrame,
    queues: DataFrame,
    similarity: Similarity,
    config: LiveScoringConfig = DEFAULT_SCORING_CONFIG,
) -> DataFrame:
    """Add `n_likes`, `n_dislikes`, `base_score` and `score` to each candidate.

    A hit is a recent event whose movie's similarity to the candidate exceeds `min_similarity`.
    `base_score` is the mean of similarity times rating over all hits. `score` adds log10 of their
    like count and subtracts log10 of their dislike count. Both are null if there are no hits.
    """
    recent_events = F.slice("events", 1, config.history_size)
    history = transform(
        recent_events, lambda event: make_rec_entry(event.mid, event.score)
    ).alias("history")
    with_similarities = similarity.to_history(
        repartition_small_input(candidates, "uid"),
        queues.select("uid", history),
        config.min_similarity,
    )
    events = arrays_zip(col("history.score").alias("score"), "similarities")
    hits = F.filter(events, lambda event: event.similarities.isNotNull())
    n_likes = size(F.filter("hits", lambda hit: hit.score > config.like_above)).cast(
        "bigint"
    )
    weighted_sum = dot(col("hits.similarities"), col("hits.score"))
    boost, penalty = (log10(greatest(n, lit(1))) for n in ("n_likes", "n_dislikes"))
    return (
        with_similarities.select(*candidates.columns, hits.alias("hits"))
        .withColumns(
            {"n_likes": n_likes, "mean": try_divide(weighted_sum, size("hits"))}
        )
        .withColumn("n_dislikes", size("hits") - col("n_likes"))
        .withColumn("base_score", round_decimal_mean(col("mean")))
        .withColumn("score", round_decimal_mean(col("mean") + boost - penalty))
        .drop("hits", "mean")
    )


def build_live_lists(
    queues: DataFrame,
    similarity: Similarity,
    seen: DataFrame,
    config: LiveScoringConfig = DEFAULT_SCORING_CONFIG,
) -> DataFrame:
    """Build `recs` for every user in `queues` from candidates with a hit, by descending score."""
    candidates = generate_candidates(queues, similarity, seen, config.n_candidates)
    return pack_live_lists(
        score_candidates(candidates, queues, similarity, config), queues
    )


def pack_live_lists(scores: DataFrame, queues: DataFrame) -> DataFrame:
    """Collect candidates with a non-null score into one `recs` array per user in `queues`.

    Users with no such candidates get an empty array, which must still overwrite their previous one.
    """
    scored_recs = F.filter("recs", lambda item: item.score.isNotNull())
    lists = queues.select("uid").join(pack_recs(scores, "uid"), "uid", "left")
    return lists.select("uid", or_empty(scored_recs).alias("recs"))


def _count_seen(seen: DataFrame) -> DataFrame:
    return seen.groupBy("uid").agg(count("*").alias("n_seen"))
