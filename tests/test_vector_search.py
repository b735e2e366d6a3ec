"""Test tiled and approximate vector search against brute-force results."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from reelmatch.operators import factors, vector_search
from reelmatch.operators.lists import pack_recs
from reelmatch.operators.live import (
    FactorSimilarity,
    ListSimilarity,
    LiveScoringConfig,
    build_live_lists,
    recent_ratings,
)
from reelmatch.operators.neighbours import LearnedNeighbours
from reelmatch.operators.tiles import TileGrid, select_top_matches
from reelmatch.plans import factors as plans
from reelmatch.plans import factors_sql
from reelmatch.plans.inputs import read_events, read_movie_vectors
from reelmatch.schemas import TABLE_SCHEMAS
from reelmatch.sources.scratch import materialize_all
from reelmatch.sources.store import Store
from tests.comparison import assert_same_rows, run_sql

SCORES_NEAR_BOUNDS = [
    -np.inf,
    -1,
    0,
    4e-7,
    6e-7,
    0.6,
    0.6000004,
    0.6000006,
    0.9,
    1,
    7e12,
]


def scores_by_pair(table: pa.Table) -> dict:
    left_ids, right_ids = (table[i].to_pylist() for i in (0, 1))
    scores = dict(zip(zip(left_ids, right_ids), table["score"].to_pylist()))
    assert len(scores) == table.num_rows
    return scores


@settings(deadline=None, max_examples=300, database=None)
@given(
    arrays(
        float,
        array_shapes(min_dims=2, max_dims=2, min_side=0, max_side=70),
        elements=st.sampled_from(SCORES_NEAR_BOUNDS),
    ),
    st.sampled_from([0.0, 0.6]),
    st.sampled_from([None, 1, 2, 20]),
)
def test_tile_top_k_matches_full_sort(matrix, threshold, k):
    ids = pa.array(range(len(matrix)), pa.int64())
    match_ids = np.arange(matrix.shape[1])
    actual = select_top_matches(
        ids, match_ids, lambda start, end: matrix[start:end], threshold, k
    )
    expected = {
        (row, col): -neg_score
        for row, scores in enumerate(matrix.round(6))
        for neg_score, col in sorted(
            (-s, col) for col, s in enumerate(scores) if s > threshold
        )[:k]
    }
    assert scores_by_pair(actual) == expected


@pytest.mark.parametrize(
    ("floor", "k", "scale", "n_copies"),
    [
        (0.0, 5, 1, 0),
        (0.0, 5, 1e3, 20),
        (0.0, 5, 1, 1000),
        (0.0, 5, 1e20, 0),
        (12.0, None, 1, 20),
    ],
    ids=["plain", "near-ties", "many-copies", "beyond-single-precision", "threshold"],
)
def test_single_precision_prefilter_drops_no_matches(spark, floor, k, scale, n_copies):
    rng = np.random.default_rng(7)
    queries = rng.normal(size=(300, 16)) * scale
    items = rng.normal(size=(3001, 16)) * scale
    # These items have large norms and differences too small to resolve in single precision.
    items[1 : 3 * n_copies : 3] = 3 * items[0] * (1 + 1e-9 * rng.random((n_copies, 16)))
    queries_df, items_df = (
        spark.createDataFrame(
            pa.table({"id": range(len(vectors)), "features": vectors.tolist()})
        )
        for vectors in (queries, items)
    )
    expected = {
        (row, col): scores[col]
        for row, scores in enumerate((queries @ items.T).round(6))
        for col in np.argsort(-scores, kind="stable")[:k]
        if scores[col] > floor
    }
    actual = scores_by_pair(
        vector_search.exact_matches(queries_df, items_df, floor, k).toArrow()
    )
    assert expected
    assert actual == pytest.approx(expected, rel=1e-12, abs=1.1e-6)


def test_large_job_reduces_item_replication_per_query():
    small, large = (
        vector_search.choose_tile_grid(n, 65536, 20, min_tiles=8)
        for n in (2**17, 2**27)
    )
    assert (small, large) == (TileGrid(16, 1), TileGrid(1024, 1))


def test_large_job_merges_item_blocks_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 8)
    monkeypatch.setattr(vector_search, "ITEMS_PER_BLOCK", 25)
    monkeypatch.setattr(vector_search, "best_per_query", lambda matches, k: matches)
    rng = np.random.default_rng(3)
    queries, items = (rng.integers(-2, 3, (n, 4)).astype(float) for n in (1100, 100))
    queries_df, items_df = (
        spark.createDataFrame(
            pa.table({"id": range(len(vectors)), "features": vectors.tolist()})
        )
        for vectors in (queries, items)
    )
    excluded_df = queries_df.selectExpr("id", "id % 100 AS banned_match")
    products = queries @ items.T
    products[np.arange(1100), np.arange(1100) % 100] = 0
    expected = {
        (row, col): scores[col]
        for row, scores in enumerate(products)
        for col in np.argsort(-scores, kind="stable")[:3]
        if scores[col] > 0
    }
    pre_shuffle_df = vector_search.exact_matches(
        queries_df, items_df, 0.0, 3, excluded_df
    )
    assert scores_by_pair(pre_shuffle_df.toArrow()) == expected


def test_tile_grid_respects_max_block_size_and_min_tiles():
    assert TileGrid.fit([1000, 250], [100, 100]) == TileGrid(10, 3)
    assert TileGrid.fit([10, 10], [100, 100], min_tiles=8, left_cost=20) == TileGrid(
        8, 1
    )
    assert TileGrid.fit([0, 0], [100, 100]) == TileGrid(1, 1)


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (plans.unseen_user_recs, factors_sql.UNSEEN_USER_RECS),
        (plans.item_similarity, factors_sql.SIMILAR_PAIRS),
        (plans.item_similarity_top_k, factors_sql.NEAREST_BY_FORMULA),
    ],
    ids=["unseen", "pairs", "nearest"],
)
def test_results_are_independent_of_block_size(
    spark, odd_dir, monkeypatch, plan, statement
):
    for limit_name in (
        "QUERIES_PER_BLOCK",
        "ITEMS_PER_BLOCK",
        "ITEMS_PER_UNCAPPED_BLOCK",
    ):
        monkeypatch.setattr(vector_search, limit_name, 3)
    assert_same_rows(plan(spark, odd_dir).toArrow(), run_sql(statement, odd_dir))


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir"])
def test_approx_pairs_are_correct_and_symmetric_with_high_recall(spark, request, data):
    data_dir = request.getfixturevalue(data)
    approx = scores_by_pair(plans.approx_item_similarity(spark, data_dir).toArrow())
    exact = scores_by_pair(run_sql(factors_sql.SIMILAR_PAIRS, data_dir))
    assert approx == pytest.approx({pair: exact[pair] for pair in approx}, abs=1.1e-6)
    assert all((b, a) in approx for a, b in approx)
    assert len(approx) >= 0.9 * len(exact)


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir"])
def test_approx_user_recs_have_correct_scores_and_high_recall(spark, request, data):
    data_dir = request.getfixturevalue(data)
    approx = scores_by_pair(plans.approx_user_recs(spark, data_dir).toArrow())
    exact = scores_by_pair(run_sql(factors_sql.USER_RECS, data_dir))
    scores = scores_by_pair(
        run_sql(f"FROM {factors_sql.ALL_PREDICTIONS} WHERE score > 0", data_dir)
    )
    assert approx == pytest.approx({pair: scores[pair] for pair in approx}, abs=1.1e-6)
    assert len(approx.keys() & exact.keys()) >= 0.9 * len(exact)
    recs_per_user = Counter(uid for uid, _ in approx)
    assert (
        recs_per_user.keys() == {uid for uid, _ in exact}
        and max(recs_per_user.values()) <= 20
    )


def test_recall_stays_high_on_random_vectors(spark):
    vectors = np.random.default_rng(3).normal(size=(3000, 16))
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), TABLE_SCHEMAS["movie_vectors"]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    n_exact_pairs = ((unit_vectors @ unit_vectors.T).round(6) > 0.6).sum() - len(
        vectors
    )
    assert (
        0.9 * n_exact_pairs
        <= factors.approx_item_similarity(df).count()
        <= n_exact_pairs
    )


def make_factor_model(spark, users, movies):
    factor_dfs = (
        spark.createDataFrame(
            pa.table({key: range(len(vectors)), "features": vectors.tolist()})
        )
        for key, vectors in [("uid", users), ("mid", movies)]
    )
    return factors.FactorModel(*factor_dfs)


def test_user_with_no_positive_shortlist_score_still_gets_recs(spark):
    rng = np.random.default_rng(1)
    users = 1 + rng.random((20_000, 4))
    movies = 1 + rng.random((3000, 4))
    # Only the last movie scores above zero for these users, and no cluster would shortlist it.
    users[:10], movies[-1] = -np.eye(4)[0] - users[:10] / 1000, [
        -0.01,
        0.02,
        0.02,
        0.02,
    ]
    recs = factors.approx_user_recs(
        make_factor_model(spark, users, movies), k=2
    ).toArrow()
    assert set(recs["uid"].to_pylist()) == set(range(len(users)))
    assert {mid for uid, mid in scores_by_pair(recs) if uid < 10} == {len(movies) - 1}


@pytest.mark.parametrize("every", [1, 3], ids=["all-equal", "a-third-equal"])
def test_recall_stays_high_with_skewed_vectors_and_split_regions(
    spark, monkeypatch, every
):
    for limit_name in (
        "QUERIES_PER_BLOCK",
        "ITEMS_PER_BLOCK",
        "ITEMS_PER_UNCAPPED_BLOCK",
    ):
        monkeypatch.setattr(vector_search, limit_name, 150)
    rng = np.random.default_rng(2)
    users = rng.normal(size=(3000, 8))
    movies = rng.normal(size=(600, 8))
    users[::every], movies[::every] = 2 * movies[0], movies[0]
    model = make_factor_model(spark, users, movies)
    for exact_df, approx_df in [
        (factors.user_recs(model), factors.approx_user_recs(model)),
        (
            factors.item_similarity(model.movies),
            factors.approx_item_similarity(model.movies),
        ),
    ]:
        exact = scores_by_pair(exact_df.toArrow())
        approx = scores_by_pair(approx_df.toArrow())
        assert len(approx.keys() & exact.keys()) >= 0.9 * len(exact) > 0


@pytest.mark.parametrize("n_times", [1, 2], ids=["one-group", "every-vector-repeated"])
def test_duplicates_do_not_reduce_recall_between_distinct_vectors(
    spark, no_broadcast, n_times
):
    movies = np.random.default_rng(2).normal(size=(2400, 16))
    movies[:500], movies[500:600] = movies[0], movies[0] + movies[500] / 2
    movies = np.vstack([movies, *[movies[600:]] * (n_times - 1)])
    unit_vectors = movies / np.linalg.norm(movies, axis=1, keepdims=True)
    cosines = (unit_vectors @ unit_vectors.T).round(6) * ~np.eye(
        len(movies), dtype=bool
    )
    approx = factors.approx_item_similarity(
        make_factor_model(spark, movies, movies).movies
    ).toArrow()
    pairs = approx["mid"].to_numpy(), approx["sim_mid"].to_numpy()
    is_retrieved = np.zeros(cosines.shape, bool)
    is_retrieved[pairs] = True
    assert is_retrieved.sum() == len(approx) and (is_retrieved == is_retrieved.T).all()
    assert np.abs(approx["score"].to_numpy() - cosines[pairs]).max() < 1.1e-6
    assert is_retrieved[cosines == 1].all() and not is_retrieved[cosines <= 0.6].any()
    is_distinct_match = (cosines > 0.6) & (cosines < 1)
    assert is_retrieved[is_distinct_match].mean() >= 0.9
    assert is_retrieved[600:, 600:][is_distinct_match[600:, 600:]].mean() >= 0.9


@pytest.mark.parametrize("n_rows", [0, 1, 2])
def test_approx_search_is_exact_for_tiny_models(spark, n_rows):
    vectors = np.array([[1.0, 0.0], [1.0, 0.5]])
    full_model = make_factor_model(spark, vectors, vectors)
    model = factors.FactorModel(
        full_model.users.limit(n_rows), full_model.movies.limit(n_rows)
    )
    assert factors.approx_user_recs(model).count() == n_rows**2
    assert factors.approx_item_similarity(model.movies).count() == n_rows * (n_rows - 1)


@pytest.mark.parametrize("head_size", [3, 7, 12])
def test_factor_and_full_list_similarity_give_same_live_recs(spark, odd_dir, head_size):
    store = Store(spark, odd_dir)
    vectors_df = read_movie_vectors(store, 32)
    events_df = read_events(store)
    neighbours = LearnedNeighbours.of(vectors_df, head_size)
    full_lists_df, top_k_df, recent_df = materialize_all(
        whole=pack_recs(factors.item_similarity(vectors_df), "mid", "sim_mid"),
        heads=neighbours.heads,
        queues=recent_ratings(events_df),
    )
    factor_similarity = FactorSimilarity(replace(neighbours, heads=top_k_df))
    actual, expected = (
        build_live_lists(
            recent_df, similarity, events_df, LiveScoringConfig(n_candidates=5)
        ).toArrow()
        for similarity in (factor_similarity, ListSimilarity(full_lists_df))
    )
    assert any(expected["recs"].to_pylist())
    assert_same_rows(actual, expected)
