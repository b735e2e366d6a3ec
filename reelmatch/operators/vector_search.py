"""Exact dot-product search over dense vectors.

Queries and items have the schema `(id, features)`; results have the schema `(id, match, score)`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc

from reelmatch.functions.cones import group_queries_by_cone
from reelmatch.functions.numeric import SCORE_SCALE, hash_uniform
from reelmatch.functions.ragged import (
    lengths_to_segment_ids,
    positions_in_runs,
    ragged_range,
)
from reelmatch.operators.ranking import top_k
from reelmatch.operators.skew import semi_join
from reelmatch.operators.tiles import (
    TileGrid,
    RowScorer,
    ScorePrefilter,
    StreamingTileScorer,
    Tiling,
    select_top_matches,
    products_above,
    round_scores,
)
from reelmatch.session import run_concurrently
from reelmatch.sources.sizes import n_cores

QUERIES_PER_BLOCK = 8192
ITEMS_PER_BLOCK = 65536
# Items are replicated once per query block, so large jobs grow the query blocks by up to this
# factor.
MAX_BLOCK_GROWTH = 16
# Without a top-k limit every pair may be returned, so fewer items are scored at a time.
ITEMS_PER_UNCAPPED_BLOCK = 8192
# Each tile shuffles its top k matches per query. To reduce shuffle volume, a tile scans up to this
# many item blocks and emits only the top k across them.
ITEM_BLOCKS_PER_TILE = 4
# Approximate cap on the vector elements in one side of a tile, regardless of dimension.
MAX_ELEMENTS_PER_SIDE = 2**23
# Approximate number of vectors sampled to estimate the fraction of pairs above a threshold.
DENSITY_SAMPLE_SIZE = 2048

_MIN_TILES_PER_CORE = 4
# Rows per matrix multiplication needed to amortize the cost of reading the items.
_QUERIES_PER_STEP = 128
# Query batch size for scanning a tile, and the number of items that set the initial thresholds.
_QUERIES_PER_SCAN = 256
_FIRST_ITEMS = 16384
# Fall back to ranking the full block if, on average, more items than this pass a query's threshold.
_MAX_PASSING_ITEMS = 512
_RESCORE_BATCH_SIZE = 1024
# Dot products of vectors up to this norm cannot overflow float32.
_MAX_PREFILTER_NORM = 1e15

TilePartitioner = Callable[
    [pa.Table, pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]
]
MatrixIndices = tuple[np.ndarray, np.ndarray]


def exact_matches(
    queries: DataFrame,
    items: DataFrame,
    min_score: float,
    k: int | None = None,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return each query's matches above `min_score`, or the top `k` of them with their `pos`.

    `excluded` holds `(id, banned_match)` pairs, which are removed before the top-k limit. Queries
    may have a `sure_bar` column, a strict lower bound on their top `k` scores, used to prune items.
    """
    size_jobs = [queries.count, items.count, partial(vector_rank, items)]
    n_queries, n_items, rank = run_concurrently(queries.sparkSession, size_jobs)
    if not n_queries:
        items, n_items = items.limit(0), 0
    tiling = Tiling(choose_tile_grid(n_queries, n_items, k, n_cores(queries), rank))
    left = tiling.to_left_tiles(queries)
    if excluded is not None:
        excluded = semi_join(
            excluded, items.withColumnRenamed("id", "banned_match"), ["banned_match"]
        )
        excluded = semi_join(excluded, queries, ["id"]).distinct()
        # Route each excluded pair, as an extra left row, to the single tile that scores it.
        tile = tiling.tile(tiling.left_block("id"), tiling.right_block("banned_match"))
        # Use empty arrays: Spark's Arrow conversion takes quadratic time on consecutive null lists.
        excluded = excluded.withColumns({"tile": tile, "features": array()})
        left = left.unionByName(excluded, allowMissingColumns=True)
    matches = tiling.stream(
        left, tiling.to_right_tiles(items), make_dot_product_scorer(min_score, k)
    )
    return best_per_query(matches, k)


def exact_pairs(vectors: DataFrame, min_score: float) -> DataFrame:
    """Return each unordered non-self pair above `min_score`, scoring only half the tile grid."""
    size_jobs = [vectors.count, partial(vector_rank, vectors)]
    n_rows, rank = run_concurrently(vectors.sparkSession, size_jobs)
    # Vectors are replicated per block, so use only as many blocks as task size and cores require.
    cores = n_cores(vectors)
    blocks_by_workload = math.ceil(n_rows / ITEMS_PER_UNCAPPED_BLOCK)
    blocks_for_balance = min(
        blocks_by_workload, math.isqrt(2 * _MIN_TILES_PER_CORE * cores)
    )
    n_blocks = max(
        math.ceil(n_rows / max_rows_per_side(rank)),
        blocks_for_balance,
        math.isqrt(2 * cores),
    )
    tiling = Tiling(TileGrid(n_blocks, n_blocks))
    left = tiling.to_left_tiles(vectors, triangle=True)
    right = tiling.to_right_tiles(vectors, triangle=True)
    off_diagonal = tiling.left_block("id") != tiling.right_block("match")
    matches = tiling.stream(left, right, make_dot_product_scorer(min_score, None))
    return matches.filter(off_diagonal | (col("id") < col("match")))


def should_use_pair_search(vectors: DataFrame, min_score: float, k: int) -> bool:
    """Estimate whether `exact_pairs` is cheaper than `exact_matches` for a top-k self-join.

    Pair search halves the arithmetic and replicates less data, but applies no top-k limit. It is
    preferred if it returns at most twice the rows that the top-k tiles could emit. The estimate
    uses a bounded sample; a wrong choice affects only runtime, not results.
    """
    if (n_rows := vectors.count()) <= QUERIES_PER_BLOCK:
        return False
    sampled = vectors.filter(hash_uniform("id") < DENSITY_SAMPLE_SIZE / n_rows).limit(
        2 * DENSITY_SAMPLE_SIZE
    )
    matrix = as_matrix(sampled.select("features").toArrow()["features"])
    if len(matrix) < 2:
        return False
    density = np.triu(matrix @ matrix.T > min_score, 1).sum() / math.comb(
        len(matrix), 2
    )
    return density * n_rows <= 2 * k * math.ceil(
        n_rows / max_rows_per_side(matrix.shape[1])
    )


def as_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length vectors to a matrix with one row per vector."""
    values = pc.list_flatten(features).to_numpy()
    return values.reshape(len(features), len(values) // max(1, len(features)))


def best_per_query(matches: DataFrame, k: int | None) -> DataFrame:
    """Return each query's top `k` matches with their `pos`, or `matches` as is if `k` is None."""
    return matches if k is None else top_k(matches, ["id"], [desc("score"), "match"], k)


def vector_rank(vectors: DataFrame) -> int:
    """Return the vector dimension, or 1 if there are no vectors."""
    return max(
        [1, *(size or 1 for (size,) in vectors.select(F.size("features")).take(1))]
    )


def max_rows_per_side(rank: int) -> int:
    """Return the maximum number of vectors of dimension `rank` in one side of a tile."""
    return min(
        ITEM_BLOCKS_PER_TILE * ITEMS_PER_BLOCK, math.ceil(MAX_ELEMENTS_PER_SIDE / rank)
    )


def choose_tile_grid(
    n_queries: int, n_items: int, k: int | None, min_tiles: int = 1, rank: int = 1
) -> TileGrid:
    """Choose the grid with the largest tiles that fit in a task and still keep all cores busy."""
    max_rows = max_rows_per_side(rank)
    tiles_per_core = (
        n_queries / QUERIES_PER_BLOCK * math.ceil(n_items / max_rows) / min_tiles
    )
    growth = max(1, int(min(tiles_per_core / _MIN_TILES_PER_CORE, MAX_BLOCK_GROWTH)))
    block_rows = [min(growth * QUERIES_PER_BLOCK, max_rows), max_rows]
    return TileGrid.fit([n_queries, n_items], block_rows, min_tiles, k or 1)


def make_dot_product_scorer(
    min_score: float, k: int | None, partitioner: TilePartitioner | None = None
) -> StreamingTileScorer:
    """Build a tile scorer that prefilters in float32 (twice as fast) and rescores in float64.

    With a `partitioner`, only the rows and columns it yields are paired, and exclusions are not
    supported.
    """

    def score_tile(left: pa.Table, right: pa.Table) -> Iterator[pa.Table]:
        has_exclusions = "banned_match" in left.column_names
        query_table = (
            left.filter(left["banned_match"].is_null()) if has_exclusions else left
        )
        if not query_table.num_rows or not right.num_rows:
            return
        queries = as_matrix(query_table["features"])
        ids = query_table["id"]
        items = _ItemBlock.of(right)
        item_table = right.drop_columns("features").take(items.rows)
        ids = ids.combine_chunks()
        excluded_rows, excluded_columns = _get_excluded_indices(
            left, ids, item_table["id"]
        )
        if "sure_bar" in query_table.column_names:
            thresholds = np.maximum(query_table["sure_bar"].to_numpy(), min_score)
            for batch, candidates, excluded in _prune_items(
                queries, thresholds, items, excluded_rows, excluded_columns
            ):
                results = _scan_item_blocks(
                    queries[batch],
                    candidates,
                    excluded,
                    min_score,
                    k,
                    thresholds[batch],
                )
                for idx, matches, scores in results:
                    yield pa.table(
                        {"id": ids.take(batch[idx]), "match": matches, "score": scores}
                    )
            return
        full_tile = [(np.arange(len(queries)), slice(None))]
        for rows, columns in (
            partitioner(query_table, item_table) if partitioner else full_tile
        ):
            candidates = items[columns]
            for start in range(0, len(rows), _QUERIES_PER_SCAN):
                batch = rows[start : start + _QUERIES_PER_SCAN]
                in_batch = slice(
                    *np.searchsorted(excluded_rows, [start, start + len(batch)])
                )
                excluded = excluded_rows[in_batch] - start, excluded_columns[in_batch]
                for idx, matches, scores in _scan_item_blocks(
                    queries[batch], candidates, excluded, min_score, k
                ):
                    yield pa.table(
                        {"id": ids.take(batch[idx]), "match": matches, "score": scores}
                    )

    return score_tile


def find_pairs_above_thresholds(
    left: pa.Table, right: pa.Table, min_values: np.ndarray, item_values: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield `(rows, columns, scores)` for the tile's pairs that score above their left row's `bar`.

    Left row `i` is paired with right row `j` only if `item_values[j] >= min_values[i]`.
    """
    queries = as_matrix(left["features"])
    thresholds = left["bar"].to_numpy()
    indexed_items = pa.table(
        {"id": np.arange(right.num_rows), "features": right["features"]}
    )
    items = _ItemBlock.of(indexed_items)[np.argsort(item_values)]
    no_exclusions = (np.empty(0, int), np.empty(0, int))
    sorted_values = item_values[items.ids]
    query_order = np.argsort(min_values)
    query_order = query_order[thresholds[query_order] < np.inf]
    for start in range(0, len(query_order), _QUERIES_PER_SCAN):
        batch = query_order[start : start + _QUERIES_PER_SCAN]
        for block_start in range(
            sorted_values.searchsorted(min_values[batch[0]]),
            len(item_values),
            ITEMS_PER_BLOCK,
        ):
            block = items[block_start : block_start + ITEMS_PER_BLOCK]
            results = [block.above(queries[batch], no_exclusions, thresholds[batch])]
            if results[0] is None:
                results = _scan_item_blocks(
                    queries[batch], block, no_exclusions, thresholds[batch].min(), None
                )
            for idx, columns, scores in results:
                mask = (scores > thresholds[batch[idx]]) & (
                    item_values[columns] >= min_values[batch[idx]]
                )
                yield batch[idx[mask]], columns[mask], scores[mask]


class _Matches(NamedTuple):
    """Parallel arrays of query row indices, item ids and scores."""

    rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class _ItemBlock:
    """A block of items sorted by ascending id.

    `rows` holds their indices into `vectors`, and `norm` is an upper bound on the vector norms.
    `rough` is a float32 copy of their vectors, in the same order as `ids`.
    """

    ids: np.ndarray
    rows: np.ndarray
    rough: np.ndarray
    vectors: np.ndarray
    norm: float

    @classmethod
    def of(cls, items: pa.Table) -> _ItemBlock:
        ids = items["id"].to_numpy()
        vectors = as_matrix(items["features"])
        rows = np.argsort(ids, kind="stable")
        with np.errstate(over="ignore"):
            vectors_f32 = vectors.astype(np.float32)[rows]
        return cls(ids[rows], rows, vectors_f32, vectors, _norms(vectors).max())

    def __getitem__(self, part: np.ndarray | slice) -> _ItemBlock:
        return replace(
            self, ids=self.ids[part], rows=self.rows[part], rough=self.rough[part]
        )

    def errors(self, queries: np.ndarray) -> np.ndarray | None:
        """Return each query's error bound for float32 dot products, or None if unbounded."""
        norms = _norms(queries)
        if not np.maximum(norms.max(), self.norm) < _MAX_PREFILTER_NORM:
            return None
        return norms * self.norm * (queries.shape[1] + 2) * np.finfo(np.float32).eps

    def best(
        self,
        queries: np.ndarray,
        excluded: MatrixIndices,
        min_score: float,
        k: int | None,
    ) -> _Matches:
        """Return each query's matches above `min_score`, limited to the top `k` if given."""
        prefilter = None
        if (errors := self.errors(queries)) is not None:
            prefilter = ScorePrefilter(
                _make_row_scorer(
                    queries.astype(np.float32), lambda: self.rough, *excluded
                ),
                errors,
                partial(self._score_pairs, queries),
            )
        exact_scorer = _make_row_scorer(
            queries, cache(lambda: self.vectors[self.rows]), *excluded
        )
        rows = pa.array(np.arange(len(queries)))
        matches = select_top_matches(
            rows, self.ids, exact_scorer, min_score, k, prefilter, _QUERIES_PER_STEP
        )
        return _Matches(*(column.to_numpy() for column in matches.columns))

    def above(
        self, queries: np.ndarray, excluded: MatrixIndices, thresholds: np.ndarray
    ) -> _Matches | None:
        """Return matches above each query's threshold, or None if they can't be found cheaply."""
        if (errors := self.errors(queries)) is None:
            return None
        cutoffs = thresholds - errors - 1 / SCORE_SCALE
        limit = _MAX_PASSING_ITEMS * len(queries)
        if (
            indices := products_above(
                queries.astype(np.float32), self.rough, cutoffs, limit
            )
        ) is None:
            return None
        (rows, columns), shape = indices, (len(queries), len(self.ids))
        scores = round_scores(self._score_pairs(queries, rows, columns))
        mask = scores > thresholds[rows]
        if len(excluded[0]):
            mask &= ~np.isin(
                *(np.ravel_multi_index(idx, shape) for idx in (indices, excluded))
            )
        return _Matches(rows[mask], self.ids[columns[mask]], scores[mask])

    def _score_pairs(
        self, queries: np.ndarray, query_idx: np.ndarray, item_idx: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(query_idx))
        item_idx = self.rows[item_idx]
        for start in range(0, len(query_idx), _RESCORE_BATCH_SIZE):
            batch = slice(start, start + _RESCORE_BATCH_SIZE)
            scores[batch] = np.vecdot(
                queries.take(query_idx[batch], 0), self.vectors.take(item_idx[batch], 0)
            )
        return scores


def _prune_items(
    queries: np.ndarray,
    thresholds: np.ndarray,
    items: _ItemBlock,
    excluded_rows: np.ndarray,
    excluded_columns: np.ndarray,
) -> Iterator[tuple[np.ndarray, _ItemBlock, MatrixIndices]]:
    """Yield query batches, the items that may exceed their thresholds, and their excluded pairs."""
    if items.errors(queries) is None:
        split_points = range(_QUERIES_PER_SCAN, len(queries), _QUERIES_PER_SCAN)
        groups = zip(
            np.split(np.arange(len(queries)), split_points),
            repeat(np.ones(len(items.ids), bool)),
        )
    else:
        groups = group_queries_by_cone(
            queries, thresholds - 1 / SCORE_SCALE, items.vectors, _QUERIES_PER_SCAN
        )
    for batch, may_exceed_threshold in groups:
        is_candidate = may_exceed_threshold[items.rows]
        columns = np.flatnonzero(is_candidate)
        starts, stops = excluded_rows.searchsorted([batch, batch + 1])
        batch_exclusions = excluded_columns[ragged_range(starts, stops - starts)]
        mask = is_candidate[batch_exclusions]
        excluded = lengths_to_segment_ids(stops - starts)[mask], columns.searchsorted(
            batch_exclusions[mask]
        )
        yield batch, items[columns], excluded


def _scan_item_blocks(
    queries: np.ndarray,
    items: _ItemBlock,
    excluded: MatrixIndices,
    min_score: float,
    k: int | None,
    initial_thresholds: np.ndarray | None = None,
) -> Iterator[_Matches]:
    """Yield the matches for a query batch, scanning item blocks of increasing size.

    Items are scanned in id order, so a later item must strictly exceed a query's current k-th best
    score. Fewer items qualify as that threshold rises.
    """
    max_block_size = ITEMS_PER_UNCAPPED_BLOCK if k is None else ITEMS_PER_BLOCK
    has_thresholds = initial_thresholds is not None
    top_matches = []
    stop = 0
    thresholds = (
        initial_thresholds.copy()
        if has_thresholds
        else np.full(len(queries), float(min_score))
    )
    while (start := stop) < len(items.ids):
        stop = start + min(max_block_size, max(_FIRST_ITEMS, 3 * start))
        in_block = (start <= excluded[1]) & (excluded[1] < stop)
        block = items[start:stop]
        block_exclusions = (excluded[0][in_block], excluded[1][in_block] - start)
        matches = (
            block.above(queries, block_exclusions, thresholds)
            if start or has_thresholds
            else None
        )
        if matches is None:
            matches = block.best(queries, block_exclusions, min_score, k)
        if k is None:
            yield matches
            continue
        rows, ids, scores = map(np.concatenate, zip(*top_matches, matches))
        # A query's tied matches are already in id order, which this stable sort preserves.
        order = np.lexsort((-scores, rows))
        positions = positions_in_runs(rows[order])
        top_idx = order[positions < k]
        kth_idx = order[positions == k - 1]
        top_matches, thresholds[rows[kth_idx]] = [
            _Matches(rows[top_idx], ids[top_idx], scores[top_idx])
        ], scores[kth_idx]
    yield from top_matches


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.vecdot(vectors, vectors))


def _make_row_scorer(
    queries: np.ndarray,
    items: Callable[[], np.ndarray],
    excluded_rows: np.ndarray,
    excluded_columns: np.ndarray,
) -> RowScorer:
    """Build a function that scores a range of queries against `items`, reusing output buffers."""
    get_buffer = cache(lambda n_rows: np.empty((n_rows, len(items())), items().dtype))

    def score_rows(start: int, stop: int) -> np.ndarray:
        scores = np.matmul(queries[start:stop], items().T, out=get_buffer(stop - start))
        in_range = slice(*np.searchsorted(excluded_rows, [start, stop]))
        scores[excluded_rows[in_range] - start, excluded_columns[in_range]] = -np.inf
        return scores

    return score_rows


def _get_excluded_indices(
    left: pa.Table, query_ids: pa.Array, item_ids: pa.ChunkedArray
) -> MatrixIndices:
    """Return the row and column indices of a tile's excluded pairs, sorted by row."""
    if "banned_match" not in left.column_names:
        return np.empty(0, int), np.empty(0, int)
    indices = {
        "row": pc.index_in(left["id"], query_ids),
        "column": pc.index_in(left["banned_match"], item_ids),
    }
    excluded = pa.table(indices).drop_null().sort_by("row")
    return excluded["row"].to_numpy().astype(int), excluded["column"].to_numpy()
