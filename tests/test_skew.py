"""Test that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, nullif, spark_partition_id, when

from reelmatch.operators import lists, quality, skew
from reelmatch.operators.live import ListSimilarity, LiveScoringConfig
from reelmatch.operators.ranking import with_row_number, top_k
from reelmatch.plans import lists_sql, live_sql, statistics
from reelmatch.plans.inputs import read_events, read_offline_lists
from reelmatch.sources.store import Store
from tests.comparison import (
    assert_same_rows,
    executed_plans,
    physical_plan,
    run_sql,
    sorted_rows,
)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 6,000 rows, a third of them duplicates with key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(nullif(col("id"), lit(1)))
    return spark.range(0, 6000, 1, 24).select(key.alias("key"))


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_balanced_join_matches_regular_join(spark, lopsided, how):
    right_df = spark.range(3000).select(
        (col("id") % 2000).cast("int").alias("key"), "id"
    )
    balanced_df = skew.balanced_join(lopsided, right_df, ["key"], how)
    assert_same_rows(
        balanced_df.toArrow(), lopsided.join(right_df, "key", how).toArrow()
    )


@pytest.mark.usefixtures("no_broadcast")
def test_balanced_join_distributes_duplicates_across_partitions(spark, lopsided):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = skew.balanced_join(lopsided, spark.range(6000).toDF("key"), ["key"])
        sizes = [
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(sizes) < 1.5 * sum(sizes) / len(sizes)


def test_sharding_limits_group_size(spark):
    df = spark.range(3000).withColumn("key", greatest(col("id") - 999, lit(0)))
    sharded_df = skew.with_shards(df, "key", "id", skew.large_keys(df, "key", 100))
    stats = (
        sharded_df.groupBy("key", "shard")
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    assert stats[0] < 150
    assert stats[1] == 3000
    assert skew.large_keys(df, "key", 1000) is None


def test_top_k_applies_partial_limit_before_shuffle(lopsided):
    ranked_df = top_k(
        lopsided.withColumn("score", F.hash("key")), ["key"], ["score"], 3
    )
    assert "row_number(), 3, Partial" in physical_plan(ranked_df)


def test_top_k_applies_per_task_limit_for_large_k(spark):
    df = spark.range(0, 9000, 1, 3).withColumn("key", col("id") % 2)
    ranked_df = top_k(df, ["key"], ["id"], 1200)
    assert sorted_rows(ranked_df) == [(n, n % 2, n // 2 + 1) for n in range(2400)]
    assert "_task" in physical_plan(ranked_df)


def test_row_numbers_are_consecutive_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        numbered_df = with_row_number(spark.range(999, -1, -1, 5), ["id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sorted_rows(numbered_df) == [(n, n) for n in range(1000)]


def test_recommendation_reasons_are_independent_of_page_size(spark, odd_dir):
    store = Store(spark, odd_dir)
    recs_df = lists.top_recs(read_offline_lists(store), "uid")
    paged_df = lists.explain_recs(
        recs_df, store.read("ratings"), store.read("movie_neighbours"), 3
    )
    assert_same_rows(
        paged_df.toArrow(), run_sql(lists_sql.RECOMMENDATION_REASONS, odd_dir)
    )


def test_backtest_is_independent_of_chunk_size(spark, odd_dir):
    store = Store(spark, odd_dir)
    similarity = ListSimilarity(lists.rank_lists(store.read("movie_neighbours"), "mid"))
    events_df = read_events(store)
    ratings_df = store.read("ratings")
    chunked_df = quality.replay_hit_rate(
        events_df, similarity, ratings_df, chunk_size=21
    )
    assert_same_rows(chunked_df.toArrow(), run_sql(live_sql.REPLAY_HIT_RATE, odd_dir))


def test_backtest_compares_all_candidates_only_when_nearest_fails(spark, monkeypatch):
    """Movies 1-3 have neighbours 10-29. Of those, 10 is similar to 1 and 29 is similar to 2."""
    rows = [(mid, [(10 + i, 0.9 - i / 100) for i in range(20)]) for mid in (1, 2, 3)]
    rows += [(10, [(1, 0.9)]), (29, [(2, 0.9)])]
    lists_df = spark.createDataFrame(
        rows, "mid long, recs array<struct<mid: long, score: double>>"
    )
    rated = {1: (1, 10), 2: (1, 15), 3: (2, 29), 4: (2, 99), 5: (3, 99)}
    rows = [
        (uid, mids[i], 4.0, i, 2 * uid + i)
        for uid, mids in rated.items()
        for i in (0, 1)
    ]
    events_df = spark.createDataFrame(
        rows, "uid long, mid long, score double, ts long, seq long"
    )
    candidate_counts = []
    original_with_resemblance = ListSimilarity.with_resemblance

    def spy_with_resemblance(similarity, candidates, threshold):
        candidate_counts.append(candidates.count())
        return original_with_resemblance(similarity, candidates, threshold)

    monkeypatch.setattr(ListSimilarity, "with_resemblance", spy_with_resemblance)
    report_df = quality.replay_hit_rate(
        events_df, ListSimilarity(lists_df), events_df.limit(0)
    )
    outcomes = sorted_rows(report_df.select("uid", "n_with_list", "n_found"))
    assert outcomes == [(1, 1, 1), (2, 1, 0), (3, 1, 1), (4, 1, 0), (5, 0, 0)]
    assert sum(candidate_counts) == 1 + 2 + 2 + 20 + 20


def test_backtest_does_not_sort_neighbours_again(spark):
    """User 1 has a stored rating for 10 and a live one for 12, so the candidate is 11, then 13."""
    rows = [(1, [(10 + i, 0.9 - i / 100) for i in range(5)])]
    rows += [(mid, [(1, 0.9)]) for mid in (11, 13)]
    lists_df = spark.createDataFrame(
        rows, "mid long, recs array<struct<mid: long, score: double>>"
    )
    rows = [(1, mid, 4.0, i, i) for i, mid in enumerate([12, 1, 11, 1, 13, 1, 14])]
    events_df = spark.createDataFrame(
        rows, "uid long, mid long, score double, ts long, seq long"
    )
    ratings_df = spark.createDataFrame([(1, 10)], "uid long, mid long")
    with executed_plans(spark) as plans:
        config = LiveScoringConfig(n_candidates=1)
        report_df = quality.replay_hit_rate(
            events_df, ListSimilarity(lists_df), ratings_df, config
        )
        assert sorted_rows(report_df.select("n_trials", "n_with_list", "n_found")) == [
            (6, 2, 2)
        ]
    assert not any("Window" in plan for plan in plans if "seen_from" in plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = physical_plan(statistics.genre_top_movies(spark, small_dir))
    assert "ReadSchema: struct<mid:bigint,score:double>" in plan
    assert "ReadSchema: struct<mid:bigint,genres:string>" in plan
    assert "GreaterThanOrEqual(score" in plan
