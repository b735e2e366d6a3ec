"""Approximate nearest-neighbour search for dense vectors, using clusters of similar queries.

Queries are clustered by direction into cells, and each cell is scored only against its candidate
list: the items with high affinity to its centroid. Cells are grouped into regions holding about one
tile's worth of queries. An item is shuffled to a region once, however many of its cells list the
item as a candidate, so cells can be small.

The index is fitted on about `SAMPLES_PER_CELL` queries for each of at most `MAX_CELLS` cells, and
on about `SAMPLED_ITEMS` items. All queries and items are then assigned to cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    expr,
    inline_outer,
    lit,
    percentile_approx,
    struct,
)

from reelmatch.functions.numeric import SCORE_SCALE, hash_uniform
from reelmatch.operators.skew import repartition_small_input
from reelmatch.operators.tiles import PAIRS_PER_STEP, TileGrid, Tiling, get_row_ranges
from reelmatch.operators.vector_search import (
    ITEMS_PER_UNCAPPED_BLOCK,
    as_matrix,
    best_per_query,
    make_dot_product_scorer,
    exact_matches,
    max_rows_per_side,
)
from reelmatch.session import run_concurrently
from reelmatch.sources.sizes import n_cores

MAX_CELLS = 4096
# Caps the cost of assigning a row to cells at 1 / MIN_ROWS_PER_CELL of an exact search.
MIN_ROWS_PER_CELL = 32
SAMPLES_PER_CELL = 12
SAMPLED_ITEMS = 2000
CALIBRATION_QUERIES = 1000

_KMEANS_ITERATIONS = 3
# Average region size as a fraction of a tile's query capacity; leaves headroom for uneven regions.
_REGION_FRACTION = 0.75
# Additive smoothing for sampled counts, since a region absent from the sample may still have rows.
_UNSEEN_ROWS = 3
# Affinity differences below this may be just floating-point error.
_AFFINITY_TOLERANCE = 1e-6


def approximate_matches(
    queries: DataFrame,
    items: DataFrame,
    min_score: float,
    k: int | None = None,
    recall: float = 0.96,
    seed: int = 0,
    once: bool = False,
    answer_all: bool = False,
) -> DataFrame:
    """Approximate `exact_matches` for non-zero queries at a target `recall`, with exact scores.

    The affinity threshold is calibrated on the exact matches of about `CALIBRATION_QUERIES` queries
    against all items. On data without cluster structure the candidate lists grow until the search
    is exact, so speed degrades but recall does not. Both inputs are scanned several times and
    should be cheap to read.

    With `once`, only pairs with `id < match` are returned. With `answer_all`, every query that
    has an exact match gets at least one row.
    """
    spark = queries.sparkSession
    pair_filter = expr("id < match") if once else lit(True)
    n_queries, n_items = run_concurrently(spark, [queries.count, items.count])
    if min(n_queries, n_items) < 2:
        return exact_matches(queries, items, min_score, k).filter(pair_filter)

    n_cells = min(MAX_CELLS, math.ceil(min(n_queries, n_items) / MIN_ROWS_PER_CELL))
    sample_flags = {
        "fits": _is_sampled(
            max(n_cells * SAMPLES_PER_CELL, CALIBRATION_QUERIES) / n_queries, seed
        ),
        "calibrates": _is_sampled(CALIBRATION_QUERIES / n_queries, seed + 1),
    }
    sample_jobs = [
        queries.withColumns(sample_flags).filter("fits OR calibrates").toArrow,
        items.filter(_is_sampled(SAMPLED_ITEMS / n_items, seed + 2)).toArrow,
    ]
    query_sample, item_sample = (
        t.sort_by("id") for t in run_concurrently(spark, sample_jobs)
    )
    training_queries = as_matrix(query_sample["features"].filter(query_sample["fits"]))
    item_sample = as_matrix(item_sample["features"])
    items = repartition_small_input(items, "id")

    region_size = _REGION_FRACTION * max_rows_per_side(training_queries.shape[1])
    n_regions = max(n_cores(queries), math.ceil(n_queries / region_size))
    index = _CellIndex.fit(training_queries, item_sample, n_cells, n_regions, seed)
    true_matches = index.appeals_of_matches(
        query_sample.filter(query_sample["calibrates"]), items, min_score, k
    )
    quantile = true_matches.filter(pair_filter).agg(
        percentile_approx("appeal", 1 - recall)
    )
    jobs = (
        [quantile.first, index.favourites(items).toArrow]
        if answer_all
        else [quantile.first]
    )
    (min_affinity,), *top_items = run_concurrently(spark, jobs)
    # With no sampled matches to calibrate on, every item remains a candidate for every cell.
    if min_affinity is not None:
        index = replace(index, min_appeal=min_affinity - _AFFINITY_TOLERANCE)
    if answer_all:
        index = index.with_witnesses(*top_items, min_score)

    tiling = Tiling(*index.grids(training_queries, n_queries, item_sample, n_items))
    left = tiling.to_left_tiles(
        index.place_queries(repartition_small_input(queries, "id"))
    )
    right = tiling.to_right_tiles(index.place_items(items))
    matches = tiling.stream(
        left, right, make_dot_product_scorer(min_score, k, _iter_cell_candidates)
    )
    return best_per_query(matches, k).filter(pair_filter)


@dataclass(frozen=True)
class _CellIndex:
    """Index of query centroids, used to assign queries and items to cells.

    An item's affinity (`appeal`) to a cell is the z-score, across all items, of its dot product
    with the centroid.

    `witnesses` holds each cell's top candidate item. A query that scores below `min_score` against
    it might get no match in its cell, so it is routed to an extra fallback cell and region that
    contains all items.
    """

    centres: np.ndarray
    means: np.ndarray
    spreads: np.ndarray
    n_regions: int
    min_appeal: float = -math.inf
    witnesses: np.ndarray | None = None
    min_score: float = -math.inf

    @classmethod
    def fit(
        cls,
        queries: np.ndarray,
        items: np.ndarray,
        n_cells: int,
        n_regions: int,
        seed: int,
    ) -> _CellIndex:
        """Fit on samples, keeping similar cells adjacent so items replicate to few regions."""
        centroids = _fit_spherical_kmeans(queries, n_cells, seed)
        centroids = centroids[
            np.argsort(
                _assign_clusters(
                    centroids, _fit_spherical_kmeans(centroids, n_regions, seed)
                )
            )
        ]
        scores = items @ centroids.T
        min_stddev = _AFFINITY_TOLERANCE * np.abs(items).max(
            initial=np.finfo(np.float32).tiny
        )
        stddevs = np.maximum(scores.std(axis=0), min_stddev)
        return cls(
            centroids, scores.mean(axis=0), stddevs, min(n_regions, len(centroids))
        )

    def appeals_of_matches(
        self, queries: pa.Table, items: DataFrame, min_score: float, k: int | None
    ) -> DataFrame:
        """Return a query sample's exact matches, with affinity (`appeal`) to each query's cell."""
        query_cells = _assign_clusters(as_matrix(queries["features"]), self.centres)

        def match_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _split_batches(batches, ITEMS_PER_UNCAPPED_BLOCK):
                vectors = as_matrix(block["features"])
                for matches in make_dot_product_scorer(min_score, k)(queries, block):
                    rows = pc.index_in(matches["id"], queries["id"]).to_numpy()
                    columns = pc.index_in(matches["match"], block["id"]).to_numpy()
                    cells, cell_indices = np.unique(
                        query_cells[rows], return_inverse=True
                    )
                    scores = (self.centres[cells] @ vectors.T)[cell_indices, columns]
                    affinities = (
                        scores - self.means[query_cells[rows]]
                    ) / self.spreads[query_cells[rows]]
                    yield from matches.append_column(
                        "appeal", pa.array(affinities)
                    ).to_batches()

        schema = "id bigint, match bigint, score double, appeal double"
        return best_per_query(items.mapInArrow(match_partition, schema), k)

    def favourites(self, items: DataFrame) -> DataFrame:
        """Return the `features` of the highest-affinity item for each `cell`."""

        def find_top_items(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_scores = np.full(len(self.centres), -np.inf)
            features = np.zeros_like(self.centres)
            cells = np.arange(len(top_scores))
            for block in _split_batches(batches, PAIRS_PER_STEP // len(top_scores)):
                vectors = as_matrix(block["features"])
                scores = self.centres @ vectors.T
                top_indices = scores.argmax(axis=1)
                improved_cells = np.flatnonzero(scores[cells, top_indices] > top_scores)
                top_scores[improved_cells] = scores[
                    improved_cells, top_indices[improved_cells]
                ]
                features[improved_cells] = vectors[top_indices[improved_cells]]
            yield pa.record_batch(
                {"cell": cells, "score": top_scores, "features": list(features)}
            )

        partials = items.mapInArrow(
            find_top_items, "cell bigint, score double, features array<double>"
        )
        top_features = F.max(struct("score", "features"))["features"]
        return partials.groupBy("cell").agg(top_features.alias("features"))

    def with_witnesses(self, top_items: pa.Table, min_score: float) -> _CellIndex:
        """Return a copy with `witnesses` set, using NaN if a cell's top item is not a candidate."""
        items = as_matrix(top_items.sort_by("cell")["features"])
        affinities = (np.vecdot(items, self.centres) - self.means) / self.spreads
        is_candidate = affinities >= self.min_appeal + _AFFINITY_TOLERANCE / 2
        witnesses = np.where(is_candidate[:, None], items, np.nan)
        return replace(self, witnesses=witnesses, min_score=min_score + 1 / SCORE_SCALE)

    def homes(self, queries: np.ndarray) -> np.ndarray:
        """Assign each query to its nearest cell, or to the fallback cell if needed."""
        nearest = _assign_clusters(queries, self.centres)
        if self.witnesses is None:
            return nearest
        has_match = np.vecdot(self.witnesses[nearest], queries) >= self.min_score
        return np.where(has_match, nearest, len(self.centres))

    def visits(self, items: np.ndarray) -> pa.ListArray:
        """Return, per item, each `region` and the `cells` in it where the item is a candidate.

        An item is always a candidate in its highest-scoring cell. `cells` is a bitmask indexed by
        cell id modulo the mask length; a region's cell ids are consecutive, so bits never collide.
        """
        chunks = []
        thresholds = self.means + self.min_appeal * self.spreads
        cells = np.arange(len(self.centres) + 1)
        n_bits = 8 * math.ceil(len(self.centres) / self.n_regions / 8)
        bit_indices = self.region_of(cells) * n_bits + cells % n_bits
        for scores in _scores(items, self.centres):
            is_candidate = np.zeros((len(scores), (self.n_regions + 1) * n_bits), bool)
            is_candidate[:, bit_indices[:-1]] = scores >= thresholds
            is_candidate[:, bit_indices[-1]] = self.witnesses is not None
            is_candidate[np.arange(len(scores)), bit_indices[scores.argmax(axis=1)]] = (
                True
            )
            masks = np.packbits(is_candidate).reshape(len(scores), -1, n_bits // 8)
            rows, regions = np.nonzero(masks.any(axis=2))
            buffers = [None, pa.py_buffer(masks[rows, regions])]
            cell_masks = pa.Array.from_buffers(
                pa.binary(n_bits // 8), len(rows), buffers
            )
            fields = [regions.astype(np.int32), cell_masks.cast(pa.binary())]
            assignments = pa.StructArray.from_arrays(fields, ["region", "cells"])
            offsets = np.searchsorted(rows, np.arange(len(scores) + 1))
            chunks.append(pa.ListArray.from_arrays(offsets, assignments))
        return pa.concat_arrays(chunks)

    def region_of(self, cells: np.ndarray) -> np.ndarray:
        return cells * self.n_regions // len(self.centres)

    def grids(
        self, queries: np.ndarray, n_queries: int, items: np.ndarray, n_items: int
    ) -> list[TileGrid]:
        """Size a tile grid for each region, based on samples of the queries and items."""

        def estimate_counts(
            region_ids: np.ndarray, n_regions: int, n_rows: int, n_sampled: int
        ) -> np.ndarray:
            counts = np.bincount(region_ids, minlength=n_regions + 1) + _UNSEEN_ROWS
            return np.minimum(counts * n_rows // n_sampled, n_rows)

        item_regions = self.visits(items).values.field("region")
        query_counts = estimate_counts(
            self.region_of(self.homes(queries)), self.n_regions, n_queries, len(queries)
        )
        item_counts = estimate_counts(item_regions, self.n_regions, n_items, len(items))
        max_rows = max_rows_per_side(queries.shape[1])
        return [
            TileGrid.fit(n_rows, [max_rows, max_rows])
            for n_rows in zip(query_counts, item_counts)
        ]

    def place_queries(self, queries: DataFrame) -> DataFrame:
        """Add each query's `cell` and `region`."""

        @arrow_udf("struct<cell: int, region: int>")
        def assign_cells(features: pa.Array) -> pa.Array:
            cells = self.homes(as_matrix(features)).astype(np.int32)
            return pa.StructArray.from_arrays(
                [cells, self.region_of(cells)], ["cell", "region"]
            )

        return queries.withColumn("place", assign_cells("features")).select(
            *queries.columns, "place.*"
        )

    def place_items(self, items: DataFrame) -> DataFrame:
        """Explode each item into one row per region assigned by `visits`."""

        @arrow_udf("array<struct<region: int, cells: binary>>")
        def assign_regions(features: pa.Array) -> pa.Array:
            return self.visits(as_matrix(features))

        return items.select("*", inline_outer(assign_regions("features")))


def _iter_cell_candidates(
    queries: pa.Table, items: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query indices and ascending candidate item indices for each cell in a tile."""
    query_cells = queries["cell"].to_numpy()
    masks = pa.concat_arrays(items["cells"].chunks)
    mask_bytes = np.frombuffer(masks.buffers()[2], np.uint8, masks.total_values_length)
    mask_bytes = mask_bytes.reshape(len(masks), -1).T.copy()
    for cell in np.unique(query_cells).tolist():
        is_candidate = mask_bytes[cell // 8 % len(mask_bytes)] & (128 >> cell % 8) > 0
        yield np.flatnonzero(query_cells == cell), np.flatnonzero(is_candidate)


def _split_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    for batch in batches:
        yield from (
            pa.table(batch.slice(start, size)) for start in range(0, len(batch), size)
        )


def _is_sampled(fraction: float, seed: int) -> Column:
    return hash_uniform("id", lit(seed)) < fraction


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _fit_spherical_kmeans(
    vectors: np.ndarray, n_clusters: int, seed: int
) -> np.ndarray:
    """Fit up to `n_clusters` unit-norm centroids by spherical k-means on distinct directions."""
    directions = np.unique(_normalize_vectors(vectors), axis=0)
    centroids = np.random.default_rng(seed).permutation(directions)[:n_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _assign_clusters(directions, centroids)
        sums = np.column_stack([np.bincount(labels, values) for values in directions.T])
        centroids = (
            _normalize_vectors(sums[sums.any(axis=1)]) if sums.any() else centroids
        )
    return centroids


def _assign_clusters(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    score_chunks = _scores(
        _normalize_vectors(vectors).astype(np.float32), centroids.astype(np.float32)
    )
    return np.concatenate([scores.argmax(axis=1) for scores in score_chunks])


def _scores(vectors: np.ndarray, centroids: np.ndarray) -> Iterator[np.ndarray]:
    for start, stop in get_row_ranges(len(vectors), len(centroids)):
        yield vectors[start:stop] @ centroids.T
