"""Exact top-k search over a many-tile catalogue, pruned with estimated per-query thresholds.

Scored independently, each tile returns k rows per query, so intermediate results grow quadratically
with the catalogue. Instead, an item sample gives each query a threshold (the `bar` column) somewhat
below its k-th best score, and the tiles return only the few matches above it. If there are at least
k, they include the top k. The remaining queries fall back to a search without that threshold, so a
bad estimate affects run time but never correctness.

Inputs are materialized `(id, features)` tables with one row per id. Outputs are
`(id, match, score)` candidates that include each query's top k and still need truncating to k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from reelmatch.functions.numeric import SCORE_SCALE, hash_uniform
from reelmatch.operators.skew import anti_join, semi_join
from reelmatch.operators.tiles import TileGrid, StreamingTileScorer, Tiling
from reelmatch.operators.vector_search import (
    as_matrix,
    best_per_query,
    find_pairs_above_thresholds,
    make_dot_product_scorer,
    max_rows_per_side,
    vector_rank,
)
from reelmatch.session import freeing_shuffles, run_concurrently
from reelmatch.sources.scratch import materialize
from reelmatch.sources.sizes import n_cores

# Up to this many items, the extra passes cost more than threshold pruning saves.
MIN_ITEMS = 2**18
SAMPLE_SHARE = 1 / 16

# Safety margin: standard deviations between a threshold and the estimated k-th best score.
_CAUTION = 2
_TILES_PER_CORE = 2
_SCORE_TOLERANCE = 1 / SCORE_SCALE


def should_use_threshold_search(items: DataFrame) -> bool:
    """Return whether there are enough `items` for threshold search to beat `exact_matches`."""
    return items.count() > MIN_ITEMS


def contenders(
    queries: DataFrame, items: DataFrame, min_score: float, k: int
) -> DataFrame:
    """Return a superset of each query's top `k` above `min_score`, pruning items by norm."""
    with freeing_shuffles(queries.sparkSession):
        thresholds = _estimate_thresholds(queries, items, min_score, k)
        candidates = _score_tiles(
            _with_thresholds(queries, thresholds, min_score), items, _score_long_items
        )
        return _backfill_matches(candidates, thresholds, queries, items, min_score, k)


def find_self_join_candidates(
    vectors: DataFrame, min_score: float, k: int
) -> DataFrame:
    """Compute `contenders` for a self-join, reusing each dot product for both directions."""
    # The upper triangle of an n-by-n grid costs as much as n^2 / 2 tiles.
    min_blocks = math.isqrt(2 * _TILES_PER_CORE * n_cores(vectors))
    n_blocks = max(
        math.ceil(vectors.count() / max_rows_per_side(vector_rank(vectors))), min_blocks
    )
    tiling = Tiling(TileGrid(n_blocks, n_blocks))
    with freeing_shuffles(vectors.sparkSession):
        thresholds = _estimate_thresholds(vectors, vectors, min_score, k)
        vectors_with_thresholds = _with_thresholds(vectors, thresholds, min_score)
        left = tiling.to_left_tiles(vectors_with_thresholds, triangle=True)
        right = tiling.to_right_tiles(vectors_with_thresholds, triangle=True)
        candidates = tiling.stream(left, right, _score_pairs_once)
        return _backfill_matches(candidates, thresholds, vectors, vectors, min_score, k)


def _estimate_thresholds(
    queries: DataFrame, items: DataFrame, min_score: float, k: int
) -> DataFrame:
    """Estimate a threshold (`bar`) for each query with enough sampled matches to need one.

    A tie in the sample may represent any number of duplicate items. Such a query gets an infinite
    threshold, which defers it to the fallback search.
    """
    expected = k * SAMPLE_SHARE
    sample_k = math.ceil(expected + _CAUTION * math.sqrt(expected)) + 1
    sample = items.filter(hash_uniform("id") < SAMPLE_SHARE)
    ranked = best_per_query(
        _score_tiles(queries, sample, make_dot_product_scorer(min_score, sample_k)),
        sample_k,
    )
    threshold = when(F.min("score") < F.max("score"), F.min("score")).otherwise(
        math.inf
    )
    last_two = ranked.filter(col("pos") >= sample_k - 1).groupBy("id")
    thresholds = (
        last_two.agg(threshold.alias("bar"), count("*").alias("n"))
        .filter("n = 2")
        .drop("n")
    )
    return materialize(thresholds, "bars")


def _with_thresholds(
    queries: DataFrame, thresholds: DataFrame, min_score: float
) -> DataFrame:
    return queries.join(thresholds, "id", "left").fillna({"bar": min_score})


def _backfill_matches(
    candidates: DataFrame,
    thresholds: DataFrame,
    queries: DataFrame,
    items: DataFrame,
    min_score: float,
    k: int,
) -> DataFrame:
    """Return `candidates`, searching again for queries whose threshold left fewer than `k`."""
    candidates = materialize(candidates, "contenders")
    complete_ids = candidates.groupBy("id").count().filter(col("count") >= k)
    retry_ids = materialize(
        thresholds.select("id").join(complete_ids, "id", "anti"), "unserved"
    )
    if retry_ids.isEmpty():
        return candidates
    fallback = _score_tiles(
        semi_join(queries, retry_ids, ["id"]),
        items,
        make_dot_product_scorer(min_score, k),
    )
    return anti_join(candidates, retry_ids, ["id"]).union(fallback)


def _score_tiles(
    queries: DataFrame, items: DataFrame, scorer: StreamingTileScorer
) -> DataFrame:
    n_rows = run_concurrently(queries.sparkSession, [queries.count, items.count])
    max_rows = max_rows_per_side(vector_rank(items))
    tiling = Tiling(
        TileGrid.fit(n_rows, [max_rows, max_rows], _TILES_PER_CORE * n_cores(queries))
    )
    return tiling.stream(
        tiling.to_left_tiles(queries), tiling.to_right_tiles(items), scorer
    )


def _score_long_items(left: pa.Table, right: pa.Table) -> Iterator[pa.Table]:
    """Score a tile, skipping items whose norm is too small to reach a query's threshold.

    By Cauchy-Schwarz, a dot product cannot exceed the product of the two norms.
    """
    if not left.num_rows or not right.num_rows:
        return
    with np.errstate(all="ignore"):
        query_norms, item_norms = (
            np.linalg.norm(as_matrix(t["features"]), axis=1) for t in (left, right)
        )
        min_norms = np.nan_to_num(
            (left["bar"].to_numpy() - _SCORE_TOLERANCE)
            * (1 - _SCORE_TOLERANCE)
            / query_norms
        )
    ids = left["id"].to_numpy()
    match_ids = right["id"].to_numpy()
    for rows, columns, scores in find_pairs_above_thresholds(
        left, right, min_norms, item_norms
    ):
        yield _build_match_table(ids[rows], match_ids[columns], scores)


def _score_pairs_once(left: pa.Table, right: pa.Table) -> Iterator[pa.Table]:
    """Score each self-join pair once, from the side with the lower threshold.

    A pair that fails the lower threshold cannot qualify in either direction.
    """
    if not left.num_rows or not right.num_rows:
        return
    sides = [left] if left["id"][0].as_py() in right["id"].to_numpy() else [left, right]
    ids, thresholds = (
        [side[name].to_numpy() for side in sides] for name in ("id", "bar")
    )
    threshold_order = np.lexsort([np.concatenate(ids), np.concatenate(thresholds)])
    ranks = np.split(np.argsort(threshold_order), [left.num_rows])
    for a, b in enumerate(reversed(range(len(sides)))):
        for rows, columns, scores in find_pairs_above_thresholds(
            sides[a], sides[b], ranks[a], ranks[b]
        ):
            query_ids = ids[a][rows]
            match_ids = ids[b][columns]
            is_mutual = (scores > thresholds[b][columns]) & (query_ids != match_ids)
            yield _build_match_table(query_ids, match_ids, scores)
            yield _build_match_table(
                match_ids[is_mutual], query_ids[is_mutual], scores[is_mutual]
            )


def _build_match_table(
    ids: np.ndarray, match_ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    return pa.table({"id": ids, "match": match_ids, "score": scores})
