"""Test small examples against hand-calculated results."""

import datetime
import math

import pytest
from pyspark.sql.functions import col

from reelmatch.functions import dates, numeric, text
from reelmatch.functions.lists import ranked_entries
from reelmatch.operators import (
    catalogue,
    changes,
    factors,
    live,
    quality,
    statistics,
)
from reelmatch.operators.events import aggregate_rating_events
from reelmatch.operators.lists import pack_recs
from reelmatch.schemas import RECS_TYPE, TABLE_SCHEMAS
from tests.comparison import sorted_rows


def apply_column_function(spark, function, value_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"value {value_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


@pytest.mark.parametrize(
    ("function", "value_type", "expected"),
    [
        (text.name_hash, "string", {"abc": 96354, "Aa": 2112, "BB": 2112, "": 0}),
        (
            text.name_hash,
            "string",
            {"polygenelubricants": -(2**31), "😀": 0xD83D * 31 + 0xDE00},
        ),
        (text.trim_padding, "string", {"\t a b\r": "a b", "\xa0a": "\xa0a", " ": ""}),
        (
            text.search_tokens,
            "string",
            {"Don't R2_D2 x²": ["don", "t", "r2", "d2", "x"], "?": []},
        ),
        (
            text.genre_words,
            "string",
            {"|Sci-Fi||A b|": ["", "sci-fi", "", "a", "b"], "| ": []},
        ),
        (text.genre_words, "string", {"": [""], None: [""]}),
        (
            numeric.parse_integer,
            "string",
            {"+07": 7, "7\n": None, " 7": None, "7.0": None},
        ),
        (numeric.parse_integer, "string", {str(-(2**63)): -(2**63), str(2**63): None}),
        (numeric.parse_decimal, "string", {" 35e-1\t": 3.5, "3.5d": None}),
        (numeric.parse_decimal, "string", {"NaN": None, "1e999": None}),
        (
            numeric.format_score,
            "double",
            {5.0: "5.0", 3.5: "3.5", 3.63: "3.63", 1e7: "10000000.0"},
        ),
        (
            numeric.round_score,
            "double",
            {3.5078125: 3.507813, -3.5078125: -3.507813, 1e308: 1e308},
        ),
        (dates.whole_seconds, "bigint", {1999: 1, -1: -1, -1000: -1}),
        (
            dates.epoch_seconds,
            "bigint",
            {10**11: 10**8, 10**11 - 1: 10**11 - 1, None: None},
        ),
        (dates.year_month, "bigint", {1577835000: 201912, -1: 196912}),
        (
            lambda ts: dates.year_month(ts, "Asia/Shanghai"),
            "bigint",
            {1577835000: 202001},
        ),
        (
            dates.release_date,
            "string",
            {"mARCH 3, 2001": datetime.date(2001, 3, 3), "": None},
        ),
        (
            dates.release_date,
            "string",
            {"February 29, 2001": None, "Mar 3, 2001": None},
        ),
    ],
)
def test_column_functions(spark, function, value_type, expected):
    assert apply_column_function(spark, function, value_type, expected) == list(
        expected.values()
    )


def test_ranked_entries_drops_invalid_deduplicates_and_sorts(spark):
    entries = [
        (2, 0.5),
        None,
        (1, 0.9),
        (None, 1.0),
        (2, 0.9),
        (3, math.nan),
        (4, None),
        (5, 2.0),
    ]
    assert apply_column_function(
        spark, ranked_entries, RECS_TYPE, [entries, [], None]
    ) == [
        [(5, 2.0), (1, 0.9), (2, 0.9)],
        [],
        None,
    ]


def test_genres_match_by_substring(spark):
    rows = [(1, "Musical"), (2, "Science Fiction"), (3, "Sci-Fi"), (4, None)]
    movies_df = spark.createDataFrame(rows, "mid bigint, genres string")
    assert sorted_rows(catalogue.genre_membership(movies_df)) == [
        ("Music", 1),
        ("Science", 2),
    ]


def test_max_score_has_separate_histogram_bucket(spark):
    accounts_df = spark.createDataFrame([("ann", 1)], "username string, uid bigint")
    ratings_df = spark.createDataFrame(
        [(1, 1, s, 0) for s in (0.5, 2.5, 5.0, 5.0)], TABLE_SCHEMAS["ratings"]
    )
    counts = [
        row[-1]
        for row in sorted_rows(statistics.rating_histogram(accounts_df, ratings_df))
    ]
    assert counts == [1, 0, 0, 0, 1, 0, 0, 0, 0, 2]


@pytest.mark.parametrize(("order", "mids"), [("date", [2, 1, 3]), ("text", [1, 2, 3])])
def test_newest_movies(spark, order, mids):
    release_dates = [(1, "September 1, 1990"), (2, "April 1, 2010"), (3, "")]
    movies_df = spark.createDataFrame(release_dates, "mid bigint, issue string")
    ranked_df = statistics.newest_movies(movies_df, 5, order)
    assert [row.mid for row in ranked_df.orderBy("pos").collect()] == mids


def test_cosine_threshold_is_exclusive_and_scale_invariant(spark):
    rows = [(1, [1e-200, 0.0]), (2, [3.0, 4.0]), (3, [4e200, 3e200]), (4, [0.0, 0.0])]
    vectors_df = spark.createDataFrame(rows, TABLE_SCHEMAS["movie_vectors"])
    expected_pairs = [(1, 3, 0.8), (2, 3, 0.96), (3, 1, 0.8), (3, 2, 0.96)]
    assert sorted_rows(factors.item_similarity(vectors_df)) == expected_pairs
    legacy_df = factors.item_similarity(vectors_df.filter("mid <= 2"), formula="legacy")
    assert sorted_rows(legacy_df) == [(1, 2, 15.0)]


def test_rmse_skips_null_predictions(spark):
    df = spark.createDataFrame(
        [(4.0, 3.0), (2.0, 4.0), (5.0, None)], ["score", "prediction"]
    )
    assert tuple(factors.rmse(df).first()) == pytest.approx((2, 1, math.sqrt(2.5), 1.0))


def test_upsert_uses_latest_score_and_preserves_existing_timestamp(spark):
    existing_df = spark.createDataFrame([(1, 1, 2.0, 100)], TABLE_SCHEMAS["ratings"])
    events_df = spark.createDataFrame(
        [
            (uid, 1, score, ts)
            for uid in (1, 2)
            for score, ts in [(4.5, 300), (3.0, 200)]
        ],
        TABLE_SCHEMAS["ratings"],
    )
    merged_df = changes.upsert_ratings(
        existing_df, aggregate_rating_events(events_df, ["ts"])
    )
    assert sorted_rows(merged_df) == [
        (1, 1, 4.5, 100, "updated"),
        (2, 1, 4.5, 200, "inserted"),
    ]


def test_live_score(spark):
    history = [
        (4, 1, 10, 5.0, 4),
        (3, 1, 11, 4.0, 3),
        (2, 1, 12, 3.0, 2),
        (1, 1, 13, 1.0, 1),
    ]
    without_neighbours = [(5, 2, 99, 5.0, 1)]
    events_df = spark.createDataFrame(
        history + without_neighbours, f"seq long, {TABLE_SCHEMAS['ratings']}"
    )
    edges = [
        (11, 10, 0.95),
        (21, 10, 0.65),
        (22, 10, 0.8),
        (22, 12, 0.9),
        (22, 13, 0.8),
    ]
    edges += [(20, 10, 0.9), (20, 11, 0.8), (20, 12, 0.75), (20, 13, 0.7)]
    edges += [(b, a, score) for a, b, score in edges]
    lists_df = pack_recs(
        spark.createDataFrame(edges, ["mid", "sim_mid", "score"]), "mid", "sim_mid"
    )
    recs_df = live.build_live_lists(
        live.recent_ratings(events_df), live.ListSimilarity(lists_df), events_df
    )
    assert sorted_rows(recs_df) == [(1, [(20, 3.617697), (22, 2.19897)]), (2, [])]


def test_backtest_hit_rate_for_four_ratings(spark):
    rows = [
        (1, [(2, 0.9), (4, 0.8)]),
        (2, [(1, 0.9), (5, 0.8), (3, 0.7)]),
        (5, [(2, 0.8)]),
    ]
    similarity = live.ListSimilarity(
        spark.createDataFrame(rows, TABLE_SCHEMAS["movie_neighbours"])
    )
    events_df = spark.range(1, 5).selectExpr(
        "id seq", "7L uid", "id mid", "4D score", "id ts"
    )
    empty_ratings_df = events_df.select("uid", "mid").limit(0)
    # Recommendations are [2] after movie 1 (hit), [5] after movie 2 (miss) and none after movie 3.
    report_df = quality.replay_hit_rate(events_df, similarity, empty_ratings_df)
    assert sorted_rows(report_df) == [(7, 3, 2, 1, 1 / 3)]
