"""Task-local helpers for ragged arrays: variable-length segments in one flat NumPy array."""

from __future__ import annotations

from itertools import pairwise

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ragged_range(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each `(start, length)` pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def positions_in_runs(sorted_segment_ids: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    return ragged_range(0, np.bincount(sorted_segment_ids))


def chunk_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices that exceed `limit` by at most their last element's size."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]
