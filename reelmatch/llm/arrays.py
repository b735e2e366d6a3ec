"""Task-local helpers for processing text as flat NumPy arrays in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from reelmatch.functions.ragged import chunk_slices, lengths_to_offsets, run_start_mask

CHUNK_BYTES = 2 * 2**20


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls `kernel` on chunks of about `chunk_bytes` of whole texts.

    Null texts become empty strings and malformed UTF-8 is replaced with U+FFFD. Any extra columns
    are sliced at the same row boundaries.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        texts, *extra_columns = columns
        results = [
            kernel(
                texts[chunk].fill_null(""), *(column[chunk] for column in extra_columns)
            )
            for chunk in chunk_slices(byte_lengths(texts), chunk_bytes)
        ]
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so Spark doesn't evaluate it again for a filter on its result.
    udf = arrow_udf(apply, return_type).asNondeterministic()
    return lambda text, *extra_columns: udf(make_valid_utf8(text), *extra_columns)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def nonzero_runs(
    labels: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of runs of equal non-zero labels, split at `offsets`."""
    is_boundary = np.append(run_start_mask(labels), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    run_indices = np.flatnonzero(labels[boundaries[:-1]])
    return boundaries[run_indices], boundaries[run_indices + 1]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets that delimit them."""
    joined = flatten_bytes(texts)[0].tobytes().decode()
    lengths = pc.utf8_length(texts).to_numpy()
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), lengths_to_offsets(
        lengths
    )


def map_code_points(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map code points through a lookup table, calling `func` once per distinct character."""
    is_present = np.zeros(int(code_points.max(initial=0)) + 1, bool)
    is_present[code_points] = True
    lookup = np.zeros(len(is_present), dtype)
    lookup[is_present] = [
        func(chr(code_point)) for code_point in np.flatnonzero(is_present)
    ]
    return lookup[code_points]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the segments of `data` delimited by `offsets`."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def list_array(values: pa.Array, segment_ids: np.ndarray, n_lists: int) -> pa.ListArray:
    """Group `values` into lists by `segment_ids`, which must be sorted in ascending order."""
    offsets = np.searchsorted(segment_ids, np.arange(n_lists + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
