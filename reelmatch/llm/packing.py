"""Bin packing of documents into training sequences with multiple allowed lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reelmatch.functions.ragged import lengths_to_segment_ids
from reelmatch.llm.tables import materialize_step
from reelmatch.operators.skew import group_by_block

CAPACITIES = (512, 1024, 2048, 4096, 8192)
PIECES_PER_SHARD = 8192

_COPIES_PER_BUNDLE = 64
_PLACEMENTS_SCHEMA = "doc_id long, token_start long, n_tokens long, sequence_id long, position long, capacity long"


def training_costs(
    capacities: Sequence[int] = CAPACITIES,
    overhead: float = 128,
    attention_scale: float = 32768,
) -> dict[int, float]:
    """Return the cost in tokens of each sequence length: a fixed, a linear and a quadratic term.

    With the defaults, the cost per token is lowest at a length of 2,048.
    """
    return {size: overhead + size + size**2 / attention_scale for size in capacities}


def pack_sequences(
    doc_lengths: DataFrame,
    costs: Mapping[int, float] | None = None,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack documents (`doc_id, n_tokens`) into sequences at low total cost, keeping every token.

    `costs` maps each allowed capacity to the cost of one sequence; see `training_costs`. Only
    documents that exceed the largest capacity are split, into full-size pieces and a remainder.
    Pieces are hash-partitioned into bounded-size shards, each packed by `best_fit_decreasing`.

    Returns one row per piece: `doc_id`, its `token_start` in the document, its `n_tokens`, and its
    assigned `sequence_id`, `position` and `capacity`. The result is independent of input order and
    partitioning; pieces of equal length are placed in id order.

    A document with a zero, null or negative token count gets one row with 0 tokens and a null
    placement. Duplicate rows and null ids are packed normally. Empty input returns no rows.
    """
    costs = dict(sorted((training_costs() if costs is None else costs).items()))
    if not costs or min(costs) < 1:
        raise ValueError("At least one capacity is needed, and all must be positive.")
    max_capacity = max(costs)
    total_tokens = greatest(col("n_tokens").cast("long"), lit(0)).alias("total")
    row_counts = doc_lengths.groupBy(
        col("doc_id").cast("long").alias("doc_id"), total_tokens
    ).count()
    # Split duplicates of a row into bundles so that they are also distributed across shards.
    bundles = row_counts.withColumn(
        "first_copy", _explode_range(_COPIES_PER_BUNDLE, col("count"))
    )
    pieces = bundles.withColumn(
        "token_start", _explode_range(max_capacity, col("total"))
    ).select(
        "doc_id",
        "token_start",
        least(col("total") - col("token_start"), lit(max_capacity)).alias("n_tokens"),
        least(col("count") - col("first_copy"), lit(_COPIES_PER_BUNDLE)).alias(
            "n_copies"
        ),
        xxhash64("doc_id", "total", "token_start", "first_copy").alias("lot"),
    )
    pieces = materialize_step(pieces, "pieces")
    n_shards = 1 + (pieces.agg(F.sum("n_copies")).first()[0] or 0) // pieces_per_shard
    sharded = pieces.withColumn("shard", pmod("lot", lit(n_shards)).cast("int")).drop(
        "lot"
    )
    return group_by_block(sharded, "shard", n_shards).applyInArrow(
        lambda shard: _pack_shard(shard, costs), _PLACEMENTS_SCHEMA
    )


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Return each item's bin id, offset and final bin capacity. `sizes` must be sorted descending.

    Each item goes into the open bin with the tightest fit, regardless of capacity. If it fits in
    none, a new bin is opened at the capacity with the lowest cost per usable token, given the
    tokens left to pack. Finally, each bin is resized to the cheapest capacity that fits its load.
    """

    def select_capacity(size: int, available_tokens: int) -> int:
        feasible = (capacity for capacity in costs if capacity >= size)
        return min(
            feasible,
            key=lambda capacity: costs[capacity] / min(capacity, available_tokens),
        )

    open_bins, loads, placements = [], [], []
    remaining_tokens = sum(sizes)
    for size in sizes:
        index = bisect_left(open_bins, (size, 0))
        if index < len(open_bins):
            free_space, bin_id = open_bins.pop(index)
        else:
            free_space, bin_id = select_capacity(size, remaining_tokens), len(loads)
            loads.append(0)
        placements.append((bin_id, loads[bin_id]))
        loads[bin_id] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    capacities = [select_capacity(load, load) for load in loads]
    return [(bin_id, position, capacities[bin_id]) for bin_id, position in placements]


def _explode_range(step: int, limit: Column) -> Column:
    """Generate one row per multiple of `step` in `[0, limit)`, always including 0."""
    return explode(sequence(lit(0), greatest(limit - 1, lit(0)), lit(step)))


def _pack_shard(shard: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    sort_keys = [
        ("n_tokens", "descending"),
        ("doc_id", "ascending"),
        ("token_start", "ascending"),
    ]
    pieces = shard.take(lengths_to_segment_ids(shard["n_copies"].to_numpy())).sort_by(
        sort_keys
    )
    sizes = pieces["n_tokens"].to_numpy()
    placements = np.zeros((len(sizes), 3), np.int64)
    placements[sizes > 0] = np.reshape(
        best_fit_decreasing(sizes[sizes > 0].tolist(), costs), (-1, 3)
    )
    placements[:, 0] += shard["shard"][0].as_py() << 32
    result = pieces.select(["doc_id", "token_start", "n_tokens"])
    for name, values in zip(["sequence_id", "position", "capacity"], placements.T):
        result = result.append_column(name, pa.array(values, mask=sizes == 0))
    return result
