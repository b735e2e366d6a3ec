"""MinHash LSH bucketing and exact Jaccard similarity over character shingles."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame

from reelmatch.functions.ragged import (
    chunk_slices,
    lengths_to_segment_ids,
    ragged_range,
    run_start_mask,
)
from reelmatch.llm import arrays

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_SLOT = np.iinfo(np.uint32).max

# Characters per chunk, chosen so that the working arrays fit in the CPU cache.
_CACHED_CHARACTERS = 2**15
_SKETCH_BYTES = 2**19
_ENTRIES_PER_FLUSH = 2**20
_ENTRIES_PER_SHARD = 2**15
_MAX_FLUSHES_PER_TASK = 2**24


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters for matching lines by the Jaccard similarity of their character shingles.

    Lines are near duplicates if their similarity is at least `threshold`. Such a pair collides in
    one or more of the `n_bands` bands with probability `recall`, which rises quickly above the
    threshold: by default from 99% at 0.8 to 99.96% at 0.85.
    """

    threshold: float = 0.8
    shingle_length: int = 5
    n_bands: int = 20
    recall: float = 0.99

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1.")
        if self.band_length < 1:
            raise ValueError(
                f"{self.n_bands} bands can't reach a recall of {self.recall}."
            )

    @property
    def band_length(self) -> int:
        """The maximum number of hashes per band that meets `recall`, minimizing false positives."""
        band_probability = 1 - (1 - self.recall) ** (1 / self.n_bands)
        return math.floor(math.log(band_probability, self.threshold))


def find_shared_buckets(
    lines: DataFrame, n_lines: int, banding: LshConfig
) -> DataFrame:
    """Return `bucket, line_hash` for LSH buckets that contain at least two distinct lines.

    `lines` must have the columns `line_hash, line`. Nearly all buckets are singletons, so entries
    are shuffled as packed binary shards (keyed by `parcel`), each covering a narrow bucket range.
    Only colliding entries are expanded into rows. The result may contain duplicate rows.
    """
    n_parcels = 1 + n_lines * banding.n_bands // _ENTRIES_PER_SHARD
    shards = lines.select("line_hash", "line").mapInArrow(
        partial(_pack_entries, banding=banding, n_parcels=n_parcels),
        "parcel long, entries binary",
    )
    return shards.groupBy("parcel").applyInArrow(
        _find_shared_entries, "bucket long, line_hash long"
    )


def compute_band_keys(
    lines: pa.Array, banding: LshConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of lines with at least one shingle, and their bucket key for each band."""
    lengths = pc.utf8_length(lines).to_numpy()
    valid_indices = np.flatnonzero(lengths >= banding.shingle_length)
    signature_chunks = [
        _compute_signatures(lines[chunk], banding)
        for chunk in chunk_slices(lengths, _CACHED_CHARACTERS)
    ]
    signatures = _densify_signatures(np.concatenate(signature_chunks)[valid_indices])
    keys = np.arange(banding.n_bands, dtype=np.uint64) * _HASH_MULTIPLIER
    for values in np.split(signatures, banding.band_length, axis=1):
        keys = _mix_hashes(keys + values)
    return valid_indices, keys.view(np.int64)


class ShingleSets:
    """Exact shingle sets for a batch of lines. Every line must have at least one shingle."""

    def __init__(self, lines: pa.Array, shingle_length: int) -> None:
        code_points, offsets = arrays.flatten_code_points(lines)
        counts = np.diff(offsets) - shingle_length + 1
        starts = ragged_range(offsets[:-1], counts)
        shingles = sliding_window_view(code_points, shingle_length)[starts].ravel()
        shingle_offsets = np.arange(len(starts) + 1) * shingle_length
        encoded = arrays.binary_array(shingles, shingle_offsets).dictionary_encode()
        pairs = np.sort(
            lengths_to_segment_ids(counts) << 32 | encoded.indices.to_numpy()
        )
        pairs = pairs[run_start_mask(pairs)]
        self._shingles = pairs & 0xFFFFFFFF
        self._offsets = np.searchsorted(pairs, np.arange(len(lines) + 1) << 32)
        self._is_marked = np.zeros(len(encoded.dictionary), np.int32)

    def jaccard(self, probe: int, start: int, stop: int) -> np.ndarray:
        """Return the Jaccard similarity of line `probe` to each line in `[start, stop)`."""
        probe_shingles = self._shingles[self._offsets[probe] : self._offsets[probe + 1]]
        offsets = self._offsets[start : stop + 1]
        self._is_marked[probe_shingles] = 1
        is_shared = self._is_marked[self._shingles[offsets[0] : offsets[-1]]]
        self._is_marked[probe_shingles] = 0
        n_shared = np.add.reduceat(is_shared, offsets[:-1] - offsets[0], dtype=np.int32)
        return n_shared / (len(probe_shingles) + offsets[1:] - offsets[:-1] - n_shared)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values ^= values >> 32
    values *= _HASH_MULTIPLIER
    values ^= values >> 29
    return values


def _compute_signatures(lines: pa.Array, banding: LshConfig) -> np.ndarray:
    """Compute one-permutation MinHash: hash each shingle to a slot and keep each slot's minimum."""
    n_slots = banding.n_bands * banding.band_length
    padding = banding.shingle_length - 1
    code_points, offsets = arrays.flatten_code_points(lines)
    code_points = np.pad(code_points, (0, padding)).astype(np.uint64)
    hashes = np.zeros(offsets[-1], np.uint64)
    for i in range(banding.shingle_length):
        hashes += code_points[i : i + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    values = _mix_hashes(hashes).astype(np.uint32) >> 1
    # Mask out shingles that extend past the end of their line.
    n_masked = np.minimum(np.diff(offsets), padding)
    values[ragged_range(offsets[1:] - n_masked, n_masked)] = _EMPTY_SLOT

    slots = ((hashes >> 32) * n_slots >> 32).view(np.int64)
    slots += np.repeat(np.arange(len(lines)) * n_slots, np.diff(offsets))
    min_hashes = np.full(len(lines) * n_slots, _EMPTY_SLOT, np.uint32)
    np.minimum.at(min_hashes, slots, values)
    return min_hashes.reshape(len(lines), n_slots)


def _densify_signatures(min_hashes: np.ndarray) -> np.ndarray:
    """Fill each empty slot from the first non-empty slot in its own fixed random probe sequence.

    This is optimal densification (Shrivastava, 2017).
    """
    signatures = min_hashes.copy()
    slot_indices = np.arange(min_hashes.shape[1])
    probe_orders = np.tile(slot_indices[:, None], len(slot_indices))
    empty = np.flatnonzero(min_hashes == _EMPTY_SLOT)
    slots = empty % len(slot_indices)
    for probe_offsets in (
        np.random.default_rng(0).permuted(probe_orders, axis=0) - slot_indices
    ):
        signatures.ravel()[empty] = fill_values = min_hashes.ravel()[
            empty + probe_offsets[slots]
        ]
        still_empty = np.flatnonzero(fill_values == _EMPTY_SLOT)
        empty = empty[still_empty]
        slots = slots[still_empty]
    return signatures


def _iter_entry_batches(
    batches: Iterator[pa.RecordBatch], banding: LshConfig
) -> Iterator[np.ndarray]:
    """Yield bounded-size arrays of `bucket, line_hash` rows."""
    pending, n_pending = [], 0
    for batch in batches:
        for chunk in chunk_slices(arrays.byte_lengths(batch["line"]), _SKETCH_BYTES):
            valid_indices, keys = compute_band_keys(batch["line"][chunk], banding)
            line_hashes = batch["line_hash"][chunk].to_numpy()[valid_indices]
            pending.append(
                np.column_stack([keys.ravel(), line_hashes.repeat(banding.n_bands)])
            )
            n_pending += keys.size
            if n_pending >= _ENTRIES_PER_FLUSH:
                yield np.concatenate(pending)
                pending, n_pending = [], 0
    if n_pending:
        yield np.concatenate(pending)


def _pack_entries(
    batches: Iterator[pa.RecordBatch], banding: LshConfig, n_parcels: int
) -> Iterator[pa.RecordBatch]:
    """Pack entries into shards, sending one per bucket per flush to avoid skew from hot buckets.

    Entries that already collide within a flush are emitted in a dedicated shard.
    """
    first_local_shard_id = (
        n_parcels + TaskContext.get().partitionId() * _MAX_FLUSHES_PER_TASK
    )
    for local_shard_id, entries in enumerate(
        _iter_entry_batches(batches, banding), first_local_shard_id
    ):
        representatives, collisions = _group_by_bucket(entries)
        shard_ids = (representatives[:, 0] >> 2) // (2**62 // n_parcels)
        starts = np.flatnonzero(run_start_mask(shard_ids))
        offsets = np.append(
            starts, [len(representatives), len(representatives) + len(collisions)]
        )
        packed = arrays.binary_array(
            np.concatenate([representatives, collisions]).ravel(), 2 * offsets
        )
        yield pa.record_batch(
            {
                "parcel": np.append(shard_ids[starts], local_shard_id),
                "entries": packed.cast(pa.binary()),
            }
        )


def _find_shared_entries(parcel: pa.Table) -> pa.Table:
    packed = b"".join(parcel["entries"].to_pylist())
    _, collisions = _group_by_bucket(np.frombuffer(packed, np.int64).reshape(-1, 2))
    return pa.table({"bucket": collisions[:, 0], "line_hash": collisions[:, 1]})


def _group_by_bucket(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative per bucket, sorted by bucket, and the distinct colliding entries."""
    entries = entries.take(np.argsort(entries[:, 0]), axis=0)
    is_bucket_start = run_start_mask(entries[:, 0])
    group_ids = np.cumsum(is_bucket_start)
    has_collision = np.zeros(len(entries) + 1, bool)
    has_collision[group_ids[run_start_mask(entries[:, 1]) & ~is_bucket_start]] = True
    collisions = entries.compress(has_collision[group_ids], axis=0)
    collisions = collisions[np.lexsort(collisions.T)]
    is_first_occurrence = run_start_mask(collisions[:, 0]) | run_start_mask(
        collisions[:, 1]
    )
    return entries.compress(is_bucket_start, axis=0), collisions[is_first_occurrence]
