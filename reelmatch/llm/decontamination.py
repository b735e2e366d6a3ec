"""Benchmark decontamination: detect and remove training text spans that overlap a benchmark."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from reelmatch.functions.ragged import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ragged_range,
    run_start_mask,
)
from reelmatch.llm import arrays
from reelmatch.llm.fm_index import FmIndex
from reelmatch.llm.tables import materialize_step, text_or_empty, unique_column_name

WINDOW_WORDS = 10
SHARD_BYTES = 2 * 2**20
BLOCK_BYTES = 8 * 2**20

# Maps each byte to its lowercase form, or to 0 for word separators (non-alphanumeric ASCII).
_CASE_FOLD_TABLE = bytes(
    byte * (byte > 127 or chr(byte).isalnum()) for byte in range(256)
).lower()
_END_OF_TEXT, _FIRST_WORD = 1, 2
_RESULT_SCHEMA = """struct<
    n_words: long, n_hit: long, items: array<string>, text: string,
    spans: array<struct<first_word: long, n_words: long, start: long, end: long>>
>"""


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
    output: str = "contamination",
) -> DataFrame:
    """Add a struct column describing each text's overlap with `benchmark` (`item_id, text`).

    Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. A window
    is `window_words` consecutive words of an item, or the whole item if it is shorter. Each task
    builds an FM-index per `shard_bytes` of documents and searches it for all windows, so the corpus
    is never shuffled. The benchmark is sized up front and sent to executors in blocks of about
    `block_bytes`; each additional block requires another pass over the corpus.

    The struct contains `n_words`, `n_hit` (the number of words covered by a matching window),
    `items` (the sorted ids of matching items, as strings), the merged `spans`, and `text` with
    those spans removed. Each span has `first_word`, `n_words`, and `start` and `end` offsets in
    code points.

    Texts that are null or contain no words are returned unchanged with a word count of 0; such
    benchmark items produce no windows. Duplicate item ids are listed once, and items with a null
    id are matched but not listed. Rows are searched independently and texts are never truncated.
    An empty benchmark matches nothing, and empty input returns no rows.
    """
    temp_name = unique_column_name(docs, "_contamination")
    result_col = col(temp_name)
    annotated = docs.withColumn(temp_name, lit(None).cast(_RESULT_SCHEMA))
    for block_idx, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        if block_idx:
            annotated = materialize_step(annotated, "contamination")
        search = partial(_search_shard, windows=_BenchmarkWindows(items, window_words))
        annotated = annotated.withColumn(
            temp_name,
            arrays.make_text_udf(search, _RESULT_SCHEMA, shard_bytes)(
                "text", result_col
            ),
        )
    text = when(result_col["n_hit"] > 0, result_col["text"]).otherwise(col("text"))
    return annotated.withColumn(output, result_col.withField("text", text)).drop(
        *{temp_name} - {output}
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(
        col("item_id").cast("string"), make_valid_utf8(text_or_empty()).alias("text")
    )
    items = materialize_step(items.distinct(), "benchmark")
    total_bytes = F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    n_blocks = 1 + (items.agg(total_bytes).first()[0] or 0) // block_bytes
    block_col = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    return (
        items.filter(block_col == block_idx).toArrow() for block_idx in range(n_blocks)
    )


class _TokenizedTexts:
    """A batch of texts split into words, stored as byte ranges and `vocabulary` ids (`numbers`)."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.byte_offsets = arrays.flatten_bytes(texts)
        folded = np.frombuffer(
            self.data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8
        )
        self.starts, self.ends = arrays.nonzero_runs(folded != 0, self.byte_offsets)
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        word_offsets = lengths_to_offsets(self.ends - self.starts)
        encoded = arrays.binary_array(
            folded[folded != 0], word_offsets
        ).dictionary_encode()
        self.numbers = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary


class _BenchmarkWindows:
    """Sliding windows over a block of benchmark items, stored as word ranges."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = _TokenizedTexts(items["text"].combine_chunks())
        self.numbers = words.numbers
        self.vocabulary = words.vocabulary
        self.item_ids = np.array(items["item_id"].to_pylist(), object)
        n_words = np.diff(words.offsets)
        lengths = np.minimum(n_words, window_words)
        n_windows = (n_words - lengths + 1) * (n_words > 0)
        self.items = lengths_to_segment_ids(n_windows).astype(np.int32)
        self.starts = ragged_range(words.offsets[:-1], n_windows).astype(np.int32)
        self.lengths = lengths[self.items].astype(np.int32)


def _search_shard(
    texts: pa.Array, earlier: pa.StructArray, windows: _BenchmarkWindows
) -> pa.Array:
    """Search a shard for one block's windows and merge in the results of `earlier` blocks."""
    words = _TokenizedTexts(texts)
    symbols = np.insert(words.numbers + _FIRST_WORD, words.offsets[1:], _END_OF_TEXT)
    text_starts = words.offsets + np.arange(len(texts) + 1)
    index = FmIndex(symbols)
    symbol_map = pc.add(
        pc.index_in(windows.vocabulary, words.vocabulary), _FIRST_WORD
    ).fill_null(0)
    rows, counts = index.search(
        symbol_map.to_numpy()[windows.numbers], windows.starts, windows.lengths
    )

    # Deduplicate identical windows across items so each phrase is located only once.
    hits = np.flatnonzero(counts)
    hits = hits[np.lexsort([windows.lengths[hits], rows[hits]])]
    group_starts = np.flatnonzero(
        run_start_mask(rows[hits]) | run_start_mask(windows.lengths[hits])
    )
    group_sizes = np.diff(group_starts, append=len(hits))
    phrases = hits[group_starts]
    starts = index.locate(ragged_range(rows[phrases], counts[phrases]))
    sort_order = np.argsort(starts)
    starts = starts[sort_order]
    phrase_ids = lengths_to_segment_ids(counts[phrases])[sort_order]

    items = [
        item_ids or [] for item_ids in pc.struct_field(earlier, "items").to_pylist()
    ]
    for text_id, (first, stop) in enumerate(
        pairwise(np.searchsorted(starts, text_starts))
    ):
        if first < stop:
            matched = np.unique(phrase_ids[first:stop])
            item_indices = windows.items[
                hits[ragged_range(group_starts[matched], group_sizes[matched])]
            ]
            items[text_id] = sorted(
                {*items[text_id], *windows.item_ids[np.unique(item_indices)]} - {None}
            )

    prev_spans = pc.struct_field(earlier, "spans")
    prev_text_ids = lengths_to_segment_ids(_list_lengths(prev_spans))
    prev_spans = prev_spans.flatten()
    starts = np.append(
        starts, text_starts[prev_text_ids] + prev_spans.field("first_word").to_numpy()
    )
    lengths = np.append(
        windows.lengths[phrases[phrase_ids]], prev_spans.field("n_words").to_numpy()
    )
    starts, ends = _merge_ranges(starts, starts + lengths)
    text_ids = np.searchsorted(text_starts, starts, "right") - 1
    return _build_results(words, text_ids, starts - text_ids, ends - text_ids, items)


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > ends[:-1]
    return starts[is_range_start], ends[np.roll(is_range_start, -1)]


def _build_results(
    words: _TokenizedTexts,
    text_ids: np.ndarray,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
    items: list[list[str]],
) -> pa.Array:
    """Build the result structs from word-level spans. `text` is left empty for unchanged texts."""
    n_texts = len(items)
    byte_starts = words.starts[span_starts]
    byte_ends = words.ends[span_ends - 1]
    continuations = np.flatnonzero(words.data & 0xC0 == 0x80)

    def to_code_point_offsets(byte_positions: np.ndarray) -> np.ndarray:
        return byte_positions - np.searchsorted(continuations, byte_positions)

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, n_texts).astype(np.int64)

    n_hit = sum_by_text(span_ends - span_starts)
    sizes = np.diff(words.byte_offsets)
    keep_mask = np.repeat(n_hit > 0, sizes)
    keep_mask[ragged_range(byte_starts, byte_ends - byte_starts)] = False
    output_offsets = lengths_to_offsets(
        sizes * (n_hit > 0) - sum_by_text(byte_ends - byte_starts)
    )
    text_starts = to_code_point_offsets(words.byte_offsets[text_ids])
    spans = arrays.struct_array(
        first_word=span_starts - words.offsets[text_ids],
        n_words=span_ends - span_starts,
        start=to_code_point_offsets(byte_starts) - text_starts,
        end=to_code_point_offsets(byte_ends) - text_starts,
    )
    return arrays.struct_array(
        n_words=np.diff(words.offsets),
        n_hit=n_hit,
        items=pa.array(items, pa.list_(pa.string())),
        text=arrays.binary_array(words.data[keep_mask], output_offsets).cast(
            pa.string()
        ),
        spans=arrays.list_array(spans, text_ids, n_texts),
    )
