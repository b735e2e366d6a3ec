"""Pairwise scoring of two tables in bounded-size tiles, without materializing the cross join.

Both sides are hash-partitioned into blocks. A tile pairs one left block with one right block; a
task scores it as a matrix and returns only the pairs above the threshold or in the top k. Blocks
are assigned by id, so rows with identical values do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from reelmatch.functions.numeric import SCORE_SCALE
from reelmatch.functions.ragged import lengths_to_offsets, positions_in_runs
from reelmatch.operators.skew import group_by_block

# Number of pairs a task scores at a time, sized to fit in the CPU cache.
PAIRS_PER_STEP = 2**19

_SCORE_TOLERANCE = 1 / SCORE_SCALE
_COLUMNS_PER_STRIPE = 32
_RESULTS_PER_BATCH = 2**15
# Above these fractions of a matrix, a full pass is faster than accessing individual entries.
_MAX_CANDIDATE_STRIPE_FRACTION = 1 / 8
_MAX_RESCORED_FRACTION = 1 / 64

TileScorer = Callable[[pa.Table, pa.Table], pa.Table]
StreamingTileScorer = Callable[[pa.Table, pa.Table], Iterator[pa.Table]]
RowScorer = Callable[[int, int], np.ndarray]


@dataclass(frozen=True)
class TileGrid:
    """Grid dimensions: the number of left and right blocks."""

    n_left: int
    n_right: int

    @classmethod
    def fit(
        cls,
        n_rows: Sequence[int],
        max_rows: Sequence[int],
        min_tiles: int = 1,
        left_cost: int = 1,
    ) -> TileGrid:
        """Size a grid for `n_rows` (left, right), with at most about `max_rows` rows per block.

        Among the smallest grids with at least `min_tiles` tiles, choose the one that replicates the
        fewest rows. Left rows are weighted by `left_cost` to account for the results they produce.
        """
        min_left, min_right = (
            max(1, math.ceil(n / size)) for n, size in zip(n_rows, max_rows)
        )

        def estimate_cost(grid: TileGrid) -> tuple[int, int]:
            replication_cost = (
                left_cost * n_rows[0] * grid.n_right + n_rows[1] * grid.n_left
            )
            return grid.n_left * grid.n_right, replication_cost

        choices = range(min_left, max(min_left, min_tiles) + 1)
        return min(
            (cls(n, max(min_right, math.ceil(min_tiles / n))) for n in choices),
            key=estimate_cost,
        )


class Tiling:
    """Assigns tile ids for a single grid, or for one grid per value of the `region` column."""

    def __init__(self, *grids: TileGrid) -> None:
        shapes = np.array([(grid.n_left, grid.n_right) for grid in grids])
        end_offsets = np.cumsum(shapes.prod(axis=1))
        region = col("region") if len(grids) > 1 else lit(0)
        self._n_left, self._n_right, self._end = (
            lit(values)[region].cast("int") for values in (*shapes.T, end_offsets)
        )
        self._n_tiles = int(end_offsets[-1])

    def left_block(self, column: str) -> Column:
        return pmod(xxhash64(column), self._n_left).cast("int")

    def right_block(self, column: str) -> Column:
        return pmod(xxhash64(column), self._n_right).cast("int")

    def tile(self, left_block: Column | int, right_block: Column | int) -> Column:
        return self._end - (self._n_left - left_block) * self._n_right + right_block

    def to_left_tiles(self, df: DataFrame, triangle: bool = False) -> DataFrame:
        """Replicate left rows to each `tile` of their block (upper triangle only if `triangle`)."""
        block = self.left_block("id")
        first = self.tile(block, block if triangle else 0)
        last = self.tile(block, self._n_right - 1)
        return df.withColumn("tile", explode(sequence(first, last)))

    def to_right_tiles(self, df: DataFrame, triangle: bool = False) -> DataFrame:
        """Replicate right rows to each `tile` of their block (upper triangle only if `triangle`)."""
        block = self.right_block("id")
        first = self.tile(0, block)
        last = self.tile(block if triangle else self._n_left - 1, block)
        return df.withColumn("tile", explode(sequence(first, last, self._n_right)))

    def score(self, left: DataFrame, right: DataFrame, scorer: TileScorer) -> DataFrame:
        """Cogroup both sides by tile and apply `scorer`, returning `(id, match, score)` rows."""
        left_tiles, right_tiles = (
            group_by_block(side, "tile", self._n_tiles) for side in (left, right)
        )
        return left_tiles.cogroup(right_tiles).applyInArrow(
            scorer, _result_schema(left)
        )

    def stream(
        self, left: DataFrame, right: DataFrame, scorer: StreamingTileScorer
    ) -> DataFrame:
        """Like `score`, but for large tiles: keep only one copy of the `features` in memory.

        Each tile runs in its own task and streams its results in batches.
        """

        def score_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            left_buffer = _VectorBuffer()
            right_buffer = _VectorBuffer()
            for batch in batches:
                left_buffer.add(batch.filter(batch["is_left"].is_valid()))
                right_buffer.add(batch.filter(batch["is_left"].is_null()))
            yield from coalesce_batches(
                scorer(left_buffer.table(), right_buffer.table())
            )

        df = left.withColumn("is_left", lit(True)).unionByName(
            right, allowMissingColumns=True
        )
        tiles = group_by_block(df, "tile", self._n_tiles, per_task=1)
        return tiles.applyInArrow(score_tile, _result_schema(left))


@dataclass(frozen=True)
class ScorePrefilter:
    """Cheap score estimates used to prune most of a tile's pairs before exact scoring.

    `errors` holds the maximum estimation error for each left row.
    """

    estimate_rows: RowScorer
    errors: np.ndarray
    score_pairs: Callable[[np.ndarray, np.ndarray], np.ndarray]


def get_row_ranges(
    n_left: int, n_right: int, min_rows: int = 1
) -> Iterable[tuple[int, int]]:
    """Return the `(start, stop)` ranges of left rows to score in each step."""
    size = max(min_rows, PAIRS_PER_STEP // max(1, n_right))
    return (
        (start, min(start + size, n_left))
        for start in range(0, n_left * (n_right > 0), size)
    )


def select_top_matches(
    ids: pa.Array,
    match_ids: np.ndarray,
    score_rows: RowScorer,
    min_score: float,
    k: int | None,
    prefilter: ScorePrefilter | None = None,
    min_rows: int = 1,
) -> pa.Table:
    """Return each left row's matches above `min_score` in a tile, limited to the top `k` if set.

    `score_rows(start, stop)` scores a range of left rows against all `match_ids`, which must be
    sorted ascending so that ties go to the lower id. `prefilter` only affects performance, and is
    disabled once it lets too many pairs through.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for start, stop in get_row_ranges(len(ids), len(match_ids), min_rows):
        if prefilter:
            estimates = prefilter.estimate_rows(start, stop)
            rows, columns, cutoffs = _find_candidates(
                estimates, min_score, k, prefilter.errors[start:stop]
            )
            prefilter = (
                prefilter
                if len(rows) <= _MAX_RESCORED_FRACTION * estimates.size
                else None
            )
        if prefilter:
            scores = round_scores(prefilter.score_pairs(rows + start, columns))
        else:
            matrix = score_rows(start, stop)
            rows, columns, cutoffs = _find_candidates(matrix, min_score, k)
            scores = round_scores(matrix[rows, columns])
        top_indices = _select_top_indices(rows, scores, cutoffs, min_score, k)
        results.append(
            (rows[top_indices] + start, columns[top_indices], scores[top_indices])
        )
    rows, columns, scores = map(np.concatenate, zip(*results))
    return pa.table(
        {"id": ids.take(rows), "match": match_ids[columns], "score": scores}
    )


def products_above(
    left: np.ndarray, right: np.ndarray, bars: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the rows and columns where `left @ right.T` exceeds the per-row thresholds `bars`.

    The product is computed in chunks that fit in the CPU cache, and only stripes whose maximum
    exceeds the threshold are scanned. Results are sorted by ascending column. Returns None if more
    than `limit` entries qualify.
    """
    stripe_size = _COLUMNS_PER_STRIPE
    n_rows = len(left)
    n_stripes = math.ceil(min(len(right), PAIRS_PER_STEP / 2 / n_rows) / stripe_size)
    buffer = np.empty((stripe_size * n_stripes, n_rows), left.dtype)
    stripes = buffer.reshape(stripe_size, -1)
    left_transposed = np.ascontiguousarray(left.T)
    bars = np.tile(bars.astype(left.dtype), n_stripes)
    flat_indices = []
    for start in range(0, len(right), len(buffer)):
        right_chunk = right[start : start + len(buffer)]
        np.matmul(right_chunk, left_transposed, out=buffer[: len(right_chunk)])
        buffer[len(right_chunk) :] = -np.inf
        candidate_stripes = np.flatnonzero(stripes.max(axis=0) > bars)
        hits = np.flatnonzero(
            stripes.take(candidate_stripes, axis=1) > bars[candidate_stripes]
        )
        offsets, hit_stripes = np.divmod(hits, len(candidate_stripes))
        flat_indices.append(
            start * n_rows + offsets * len(bars) + candidate_stripes[hit_stripes]
        )
        if (limit := limit - len(hit_stripes)) < 0:
            return None
    columns, rows = np.divmod(np.sort(np.concatenate(flat_indices)), n_rows)
    return rows, columns


class _VectorBuffer:
    """Accumulates batches into a table whose `features` support a zero-copy matrix view."""

    def __init__(self) -> None:
        self._others = []
        self._lengths = []
        self._numbers = bytearray()

    def add(self, batch: pa.RecordBatch) -> None:
        if batch["features"].null_count:
            batch = batch.filter(batch["features"].is_valid())
        self._others.append(batch.drop_columns(["features", "is_left", "tile"]))
        self._lengths.append(pc.list_value_length(batch["features"]).to_numpy())
        self._numbers += np.asarray(pc.list_flatten(batch["features"]), np.float64).data

    def table(self) -> pa.Table:
        offsets = lengths_to_offsets(np.concatenate(self._lengths))
        values = np.frombuffer(self._numbers)
        features = pa.ListArray.from_arrays(offsets, values)
        return pa.Table.from_batches(self._others).append_column("features", features)


def _result_schema(left: DataFrame) -> str:
    return f"id {left.schema['id'].dataType.simpleString()}, match bigint, score double"


def coalesce_batches(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Combine small tables into larger record batches to reduce per-batch overhead."""
    pending, n_pending = [], 0
    for table in filter(len, tables):
        pending.append(table)
        n_pending += len(table)
        if n_pending >= _RESULTS_PER_BATCH:
            yield from pa.concat_tables(pending).combine_chunks().to_batches()
            pending, n_pending = [], 0
    if pending:
        yield from pa.concat_tables(pending).combine_chunks().to_batches()


def _find_candidates(
    matrix: np.ndarray,
    min_score: float,
    k: int | None,
    errors: np.ndarray | float = 0.0,
) -> tuple[np.ndarray, ...]:
    """Return candidate row and column indices in row-major order, plus a score cutoff per row.

    Columns are assigned round-robin to stripes. A row's k-th largest stripe maximum is a lower
    bound on its k-th best score, so stripes whose maximum is below that bound can be skipped.
    """
    n_rows, n_columns = matrix.shape
    n_stripes = min(n_columns, max(16 * (k or 1), n_columns // _COLUMNS_PER_STRIPE))
    aligned, remainder = np.split(matrix, [n_columns - n_columns % n_stripes], axis=1)
    maxima = np.fmax.reduce(
        aligned.reshape(n_rows, -1, n_stripes), axis=1, initial=-np.inf
    )
    maxima[:, : remainder.shape[1]] = np.fmax(
        maxima[:, : remainder.shape[1]], remainder
    )

    cutoffs = np.full(n_rows, min_score, dtype=np.float64)
    if k is not None and n_columns > k:
        cutoffs = np.fmax(
            cutoffs, round_scores(np.partition(maxima, -k)[:, -k] - errors)
        )
    # Keep only scores that could round to the cutoff or higher; a zero `min_score` excludes zeros.
    relaxed = np.minimum(
        cutoffs - _SCORE_TOLERANCE, np.nan_to_num(cutoffs) * (1 - _SCORE_TOLERANCE)
    )
    bounds = (
        np.maximum(relaxed, min_score - _SCORE_TOLERANCE * (min_score != 0)) - errors
    )[:, None]

    candidate_stripes = np.flatnonzero(maxima > bounds)
    if len(candidate_stripes) > _MAX_CANDIDATE_STRIPE_FRACTION * maxima.size:
        return *np.divmod(np.flatnonzero(matrix > bounds), n_columns), cutoffs
    rows, stripes = np.divmod(candidate_stripes, n_stripes)
    columns = stripes[:, None] + np.arange(0, n_columns, n_stripes)
    flat_indices = rows[:, None] * n_columns + columns
    is_candidate = (columns < n_columns) & (
        matrix.take(flat_indices, mode="clip") > bounds[rows]
    )
    return *np.divmod(np.sort(flat_indices[is_candidate]), n_columns), cutoffs


def _select_top_indices(
    rows: np.ndarray,
    scores: np.ndarray,
    cutoffs: np.ndarray,
    min_score: float,
    k: int | None,
) -> np.ndarray:
    """Return the indices of the `_find_candidates` results to keep, given their rounded scores."""
    keep_mask = scores > cutoffs[rows]
    if k is None:
        return np.flatnonzero(keep_mask)
    # Only a row's first k ties at the cutoff can reach the top k, so drop the rest before sorting.
    tied = np.flatnonzero((scores == cutoffs[rows]) & (scores > min_score))
    keep_mask[tied[positions_in_runs(rows[tied]) < k]] = True
    selected = np.flatnonzero(keep_mask)
    ranked = selected[np.lexsort((-scores[selected], rows[selected]))]
    return ranked[positions_in_runs(rows[ranked]) < k]


def round_scores(scores: np.ndarray | float) -> np.ndarray:
    """Round scores half away from zero; the NumPy equivalent of `round_score`."""
    return np.trunc(scores * SCORE_SCALE + np.copysign(0.5, scores)) / SCORE_SCALE
