"""Near-duplicate detection with SimHash, using the codewords of a covering code as bucket keys.

Two fingerprints within Hamming distance d are within d // 2 in one of their 32-bit halves.
The anchors of each half are the codewords of a Hamming code, which has covering radius 1. Each
fingerprint is a probe at its nearest anchor and is replicated to every anchor within that radius
plus d // 2. By the triangle inequality, it therefore shares a bucket with the probe of every
matching fingerprint (Afrati et al., 2012).

For d = 3 that is 33 replicas across 2^28 anchors. A single 64-bit code would need over 10,000.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, pairwise, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    lit,
)

from reelmatch.llm import arrays
from reelmatch.llm.buckets import build_comparison_tiles
from reelmatch.llm.components import LINKS_SCHEMA, connected_components, spanning_links
from reelmatch.llm.tables import document_key, materialize_step, unique_column_name
from reelmatch.operators.skew import salted_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_SIZE = 1024

_SEED = 42
_HALF_BITS = 32
_COVERING_RADIUS = 1
# Beyond this distance, each fingerprint would be replicated to over 15,000 anchors.
_LARGEST_DISTANCE = 7


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id, fingerprint, component_id` for every row.

    Text is split on ASCII whitespace, and A-Z is lowercased. A bit of the 64-bit fingerprint is
    set if it is set in the XXH64 hash of more than half of the text's shingles; ties give 0.
    All fingerprints within Hamming distance `max_distance` are connected, with no false negatives.
    `component_id` is the smallest id in the connected component.

    A text shorter than one shingle is treated as a single shingle. Null or blank texts have
    fingerprint 0 and are matched like any other. Texts are never truncated. Duplicate rows each
    get a result, and a shared id alone does not connect rows. A component containing only null ids
    has a null id. Empty input gives empty output.
    """
    return _with_representatives(docs, shingle_words, max_distance, tile_size).select(
        "document.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id per `near_duplicates` component.

    Ties on id are broken by text hash. Among rows with the same id and text, an arbitrary one is
    kept.
    """
    key_col = unique_column_name(docs, "_document")
    representatives = _with_representatives(
        docs, shingle_words, max_distance, tile_size
    ).select("leader")
    distinct_docs = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return distinct_docs.join(
        representatives.distinct().toDF(key_col).hint("merge"), key_col, "semi"
    ).drop(key_col)


def link_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return spanning edges `a, b` between distinct fingerprints.

    The edges form the same connected components as the full set of pairs within `max_distance`.
    """
    if not 0 <= max_distance <= _LARGEST_DISTANCE:
        raise ValueError(
            f"The distance must lie between 0 and {_LARGEST_DISTANCE} bits."
        )
    tiles = build_comparison_tiles(
        _replicate_to_anchors(fingerprints, max_distance // 2), tile_size
    )
    return tiles.mapInArrow(
        lambda batches: spanning_links(_find_close_pairs(batches, max_distance)),
        LINKS_SCHEMA,
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Return each row's `document` key, `fingerprint` and `leader`, its component's minimum key."""
    simhash_udf = arrays.make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )
    hashed = docs.select(
        document_key().alias("document"), simhash_udf("text").alias("fingerprint")
    )
    hashed = materialize_step(hashed, "fingerprints")
    fingerprints = hashed.groupBy("fingerprint").agg(F.min("document").alias("first"))
    fingerprints = materialize_step(fingerprints, "distinct-fingerprints")
    edges = link_similar_fingerprints(
        fingerprints.select("fingerprint"), max_distance, tile_size
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    # Force sort-merge joins: these tables grow with the corpus and take many times their on-disk
    # size when broadcast.
    labelled = fingerprints.join(
        components.hint("merge"), "fingerprint", "left"
    ).withColumn("component", coalesce("component", "fingerprint"))
    representatives = labelled.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = salted_join(
        labelled.drop("first"),
        representatives.hint("merge"),
        ["component"],
        like=components,
    )
    return salted_join(
        hashed, assignments.drop("component").hint("merge"), ["fingerprint"]
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shifted = (words[i:] for i in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        fingerprint_bits[row] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))


def _replicate_to_anchors(fingerprints: DataFrame, half_distance: int) -> DataFrame:
    """Replicate each fingerprint to all anchors in range, marking it as a probe at the nearest."""
    sides = fingerprints.select(
        col("fingerprint").alias("item"), explode(lit([0, 1])).alias("side")
    )
    half = expr(f"shiftrightunsigned(item, side * {_HALF_BITS}) & {2**_HALF_BITS - 1}")
    halves = sides.withColumn("half", half)
    flip_masks = _flip_masks_by_syndrome(_COVERING_RADIUS + half_distance)[
        _syndrome(col("half"))
    ]
    return halves.withColumn("flip", explode(flip_masks)).select(
        expr("2 * (half ^ flip) + side").alias("bucket"),
        "item",
        # Bit 0 does not affect the syndrome, so mask 1 only occurs for words that are anchors.
        ((bit_count("flip") <= _COVERING_RADIUS) & (col("flip") != 1)).alias(
            "is_probe"
        ),
        lit(1).alias("weight"),
    )


def _syndrome(word: Column) -> Column:
    """Compute the syndrome, the XOR of the positions of all set bits. Anchors have syndrome 0."""
    weights = [1 << bit for bit in range(_HALF_BITS.bit_length() - 1)]
    masks = [
        sum(1 << pos for pos in range(_HALF_BITS) if pos & weight) for weight in weights
    ]
    return sum(
        bit_count(word.bitwiseAND(mask)) % 2 * weight
        for mask, weight in zip(masks, weights)
    )


def _flip_masks_by_syndrome(radius: int) -> Column:
    """Map each syndrome to the XOR masks of up to `radius` bits that turn a word into an anchor."""
    flip_masks = [[] for _ in range(_HALF_BITS)]
    for n_bits in range(radius + 1):
        for positions in combinations(range(_HALF_BITS), n_bits):
            flip_masks[reduce(xor, positions, 0)].append(
                sum(1 << pos for pos in positions)
            )
    return from_json(lit(str(flip_masks)), "array<array<long>>")


def _find_close_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    def iter_arrays(column: pa.ListArray) -> Iterator[np.ndarray]:
        values = column.values.to_numpy()
        return (
            values[start:stop] for start, stop in pairwise(column.offsets.to_numpy())
        )

    for batch in batches:
        for probes, candidates in zip(
            iter_arrays(batch["probes"]), iter_arrays(batch["items"])
        ):
            distances = np.bitwise_count((probes[:, None] ^ candidates).view(np.uint64))
            probe_idx, candidate_idx = np.nonzero(distances <= max_distance)
            yield np.array([probes[probe_idx], candidates[candidate_idx]])
