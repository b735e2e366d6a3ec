"""Tests that large vector tiles limit replication, bound memory use and match brute force."""

import numpy as np
import pyarrow as pa
import pytest

from reelmatch.operators import vector_cells, vector_search
from reelmatch.operators.lists import unpack_recs
from reelmatch.operators.neighbours import LearnedNeighbours
from reelmatch.operators.tiles import Tiling
from tests.comparison import sorted_rows
from tests.test_vector_search import scores_by_pair


def make_features_table(vectors):
    return pa.table({"id": range(len(vectors)), "features": vectors.tolist()})


@pytest.fixture
def shuffled(monkeypatch):
    """Capture the left and right DataFrames passed to `Tiling.stream`."""
    captured_dfs, original_stream = [], Tiling.stream

    def recording_stream(tiling, left, right, scorer):
        captured_dfs.extend([left, right])
        return original_stream(tiling, left, right, scorer)

    monkeypatch.setattr(Tiling, "stream", recording_stream)
    return captured_dfs


@pytest.mark.parametrize(
    ("floor", "k"), [(0.0, 1), (0.0, 7), (0.0, 90), (3.0, 7), (3.0, None)]
)
@pytest.mark.parametrize("decimals", [0, 9], ids=["ties", "distinct"])
@pytest.mark.parametrize("n_passing", [2, 512], ids=["ranked-whole", "screened"])
def test_multi_block_tile_matches_brute_force(
    monkeypatch, floor, k, decimals, n_passing
):
    monkeypatch.setattr(vector_search, "_FIRST_ITEMS", 20)
    monkeypatch.setattr(vector_search, "_MAX_PASSING_ITEMS", n_passing)
    rng = np.random.default_rng(5)
    queries, items = (rng.normal(size=(n, 4)).round(decimals) for n in (300, 2500))
    dot_products = (queries @ items.T).round(6)
    query_ids = np.arange(len(queries))
    excluded_pairs = pa.table(
        {"id": query_ids, "banned_match": dot_products.argmax(axis=1)}
    )
    dot_products[query_ids, dot_products.argmax(axis=1)] = -np.inf
    left = pa.concat_tables(
        [excluded_pairs, make_features_table(queries)], promote_options="default"
    )
    right = make_features_table(items).take(rng.permutation(len(items)))
    actual = scores_by_pair(
        pa.concat_tables(vector_search.make_dot_product_scorer(floor, k)(left, right))
    )
    assert actual == {
        (query_id, item_id): scores[item_id]
        for query_id, scores in enumerate(dot_products)
        for item_id in np.argsort(-scores, kind="stable")[:k]
        if scores[item_id] > floor
    }


def test_tile_yields_pairs_in_bounded_batches():
    identical_vectors = make_features_table(np.ones((2000, 2)))
    sizes = [
        len(batch)
        for batch in vector_search.make_dot_product_scorer(0.0, None)(
            identical_vectors, identical_vectors
        )
    ]
    assert sum(sizes) == 2000**2 > 4 * max(sizes)


def test_high_dimensional_vectors_use_smaller_tiles():
    grid = vector_search.choose_tile_grid(2**22, 2**20, 20, min_tiles=8, rank=256)
    assert (grid.n_left, grid.n_right) == (2**7, 2**5)


def test_all_pairs_replication_does_not_scale_with_block_count(
    spark, monkeypatch, shuffled
):
    monkeypatch.setattr(vector_search, "ITEMS_PER_UNCAPPED_BLOCK", 10)
    vectors = np.random.default_rng(1).normal(size=(400, 4))
    pairs_df = vector_search.exact_pairs(
        spark.createDataFrame(make_features_table(vectors)), 2.0
    )
    assert pairs_df.count() == np.triu((vectors @ vectors.T).round(6) > 2, 1).sum()
    assert sum(df.count() for df in shuffled) <= 6 * len(vectors)


def test_region_spans_multiple_query_blocks(spark, shuffled):
    rng = np.random.default_rng(1)
    input_dfs = (
        spark.createDataFrame(make_features_table(rng.normal(size=(n, 3))))
        for n in (70_000, 500)
    )
    vector_cells.approximate_matches(*input_dfs, 0.0, 2)
    assert shuffled[0].select("region").distinct().count() == 4


def test_excluded_pairs_are_shuffled_without_null_features(spark, shuffled):
    vectors_df = spark.createDataFrame(make_features_table(np.array([[1.0], [2.0]])))
    excluded_df = vectors_df.selectExpr("id", "id AS banned_match")
    matches_df = vector_search.exact_matches(
        vectors_df, vectors_df, 0.0, 1, excluded_df
    )
    assert scores_by_pair(matches_df.toArrow()) == {(0, 1): 2.0, (1, 0): 2.0}
    assert shuffled[0].filter("features IS NULL").isEmpty()


def test_item_bitmask_uses_one_bit_per_cell_in_region():
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(100, 3))
    items = rng.normal(size=(50, 3))
    index = vector_cells._CellIndex(
        centroids, np.zeros(100), np.ones(100), 3, min_appeal=0.0
    )
    assignments = pa.Table.from_struct_array(index.visits(items).values)
    assignments = assignments.filter(assignments["region"].to_numpy() == 1)
    assert {len(mask) for mask in assignments["cells"].to_pylist()} == {5}
    region_cells = np.flatnonzero(index.region_of(np.arange(100)) == 1)
    cell_candidates = vector_cells._iter_cell_candidates(
        pa.table({"cell": region_cells}), assignments
    )
    for cell, (_, candidates) in zip(region_cells, cell_candidates, strict=True):
        assert np.array_equal(candidates, np.flatnonzero(items @ centroids[cell] >= 0))


@pytest.fixture
def catalogue(spark, monkeypatch):
    """Return movies spanning several blocks, twelve sharing a vector, and their cosine similarities."""
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 20)
    vectors = np.random.default_rng(2).normal(size=(400, 16))
    vectors[100:112] = vectors[100]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = (unit_vectors @ unit_vectors.T).round(6)
    np.fill_diagonal(similarities, -np.inf)
    return (
        spark.createDataFrame(make_features_table(vectors)).toDF("mid", "features"),
        similarities,
    )


def expected_top_five(similarities, threshold):
    return [
        (mid, rank, sim_mid, scores[sim_mid])
        for mid, scores in enumerate(similarities)
        for rank, sim_mid in enumerate(np.argsort(-scores, kind="stable")[:5], 1)
        if scores[sim_mid] > threshold
    ]


@pytest.mark.parametrize(("threshold", "scored_once"), [(0.6, True), (0.0, False)])
def test_top_k_scores_each_pair_once_when_few_exceed_threshold(
    catalogue, shuffled, threshold, scored_once
):
    movies_df, similarities = catalogue
    top_k_df = LearnedNeighbours.of(movies_df, 5, threshold=threshold).heads
    assert sorted_rows(unpack_recs(top_k_df, "mid", "sim_mid")) == expected_top_five(
        similarities, threshold
    )
    assert (sum(df.count() for df in shuffled) <= 3 * len(similarities)) == scored_once
