"""Test that estimated score thresholds (bars) match brute force with fewer products and rows."""

import numpy as np
import pyarrow as pa
import pytest

from reelmatch.operators import factors, vector_bars, vector_search
from reelmatch.operators.lists import unpack_recs
from reelmatch.operators.neighbours import LearnedNeighbours
from tests.comparison import sorted_rows
from tests.test_large_tiles import expected_top_five, make_features_table


@pytest.fixture
def many_tiles(monkeypatch):
    monkeypatch.setattr(vector_bars, "MIN_ITEMS", 100)
    monkeypatch.setattr(vector_bars, "SAMPLE_SHARE", 1 / 2)
    monkeypatch.setattr(vector_search, "ITEMS_PER_BLOCK", 25)


@pytest.fixture
def uncut(monkeypatch):
    """Capture the candidate DataFrames passed to the per-movie top-k filter."""
    captured_dfs = []
    original_other_movies = factors.other_movies

    def spy_other_movies(df, k):
        captured_dfs.append(df)
        return original_other_movies(df, k)

    monkeypatch.setattr(factors, "other_movies", spy_other_movies)
    return captured_dfs


def build_movies_and_similarities(spark, formula="cosine"):
    """Return 600 movie vectors, 40 of them identical, and their similarity matrix."""
    vectors = np.random.default_rng(4).normal(size=(600, 6))
    vectors[100:140] = vectors[100]
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    item_vectors = vectors / norms if formula == "cosine" else vectors * norms
    scores = (vectors / norms @ item_vectors.T).round(6)
    np.fill_diagonal(scores, -np.inf)
    return (
        spark.createDataFrame(make_features_table(vectors)).toDF("mid", "features"),
        scores,
    )


def find_top_five_neighbors(movies_df, threshold, formula="cosine"):
    neighbours_df = factors.item_similarity(movies_df, threshold, 5, formula)
    return sorted_rows(neighbours_df.select("mid", "pos", "sim_mid", "score"))


@pytest.mark.parametrize("formula", factors.FORMULAS)
def test_top_k_candidates_do_not_grow_with_tile_count(
    spark, many_tiles, uncut, formula
):
    movies_df, scores = build_movies_and_similarities(spark, formula)
    assert find_top_five_neighbors(movies_df, 0.1, formula) == expected_top_five(
        scores, 0.1
    )
    assert uncut[0].count() < 20 * len(scores)


def test_learned_neighbour_candidates_do_not_grow_with_tile_count(
    spark, many_tiles, uncut
):
    movies_df, cosines = build_movies_and_similarities(spark)
    top_k_df = LearnedNeighbours.of(movies_df, 5, threshold=0.1).heads
    assert sorted_rows(unpack_recs(top_k_df, "mid", "sim_mid")) == expected_top_five(
        cosines, 0.1
    )
    assert uncut[0].count() < 20 * len(cosines)


def test_overestimated_or_missing_thresholds_drop_no_matches(
    spark, many_tiles, monkeypatch
):
    monkeypatch.setattr(vector_bars, "_CAUTION", -1)
    movies_df, scores = build_movies_and_similarities(spark)
    assert find_top_five_neighbors(movies_df, 0.85) == expected_top_five(scores, 0.85)


@pytest.mark.parametrize("n_passing", [1, 512], ids=["ranked-whole", "screened"])
@pytest.mark.parametrize(
    "scale", [1, 2.0**60], ids=["plain", "beyond-single-precision"]
)
@pytest.mark.parametrize("cut", [None, 400], ids=["diagonal", "off-diagonal"])
def test_tile_emits_each_match_once_per_direction(monkeypatch, n_passing, scale, cut):
    monkeypatch.setattr(vector_search, "_MAX_PASSING_ITEMS", n_passing)
    rng = np.random.default_rng(8)
    vectors = rng.integers(-3, 4, (700, 4)) * float(scale)
    thresholds = rng.choice([12, 16, 20, np.inf], 700) * scale**2
    table = make_features_table(vectors).append_column("bar", [thresholds])
    scores = vectors @ vectors.T
    matches = pa.concat_tables(vector_bars._score_pairs_once(table[:cut], table[cut:]))
    assert sorted(zip(*matches.to_pydict().values())) == [
        (a, b, scores[a, b])
        for a, b in np.argwhere(scores > thresholds[:, None])
        if cut is None or (a < cut) != (b < cut)
    ]


@pytest.mark.parametrize("scorer", ["_score_pairs_once", "_score_long_items"])
def test_thresholds_reduce_dot_products_per_tile(monkeypatch, scorer):
    product_counts = []
    original_products_above = vector_search.products_above

    def spy_products_above(left, right, *limits):
        product_counts.append(len(left) * len(right))
        return original_products_above(left, right, *limits)

    monkeypatch.setattr(vector_search, "products_above", spy_products_above)
    vectors = np.random.default_rng(9).normal(size=(3000, 8))
    table = make_features_table(vectors).append_column("bar", [np.full(3000, 9.0)])
    matches = pa.concat_tables(getattr(vector_bars, scorer)(table, table))
    assert len(matches) == ((vectors @ vectors.T).round(6) > 9).sum()
    assert sum(product_counts) < 0.6 * 3000**2
