"""Exact and near-duplicate line removal across a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    floor,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    posexplode_outer,
    replace,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from reelmatch.functions.lists import bind
from reelmatch.functions.ragged import chunk_slices, lengths_to_offsets
from reelmatch.llm.buckets import build_comparison_tiles
from reelmatch.llm.components import LINKS_SCHEMA, connected_components, spanning_links
from reelmatch.llm.minhash import LshConfig, ShingleSets, find_shared_buckets
from reelmatch.llm.tables import (
    document_key,
    indices,
    materialize_step,
    unique_column_name,
)
from reelmatch.operators.skew import salted_join

TILE_SIZE = 1024

# Two independent 64-bit hashes, which together identify a line's text.
_DIGEST_COLUMNS = ["line_hash", "line_check"]
# When sizing tiles, a line gets one extra unit of weight per this many bytes.
_BYTES_PER_WEIGHT = 1024
_VERIFY_BYTES = 2**18


def deduplicate_lines(
    docs: DataFrame,
    banding: LshConfig = LshConfig(),
    tile_size: int = TILE_SIZE,
    output: str = "deduplicated",
) -> DataFrame:
    """Deduplicate lines across the corpus, keeping each cluster's first by `doc_id` and position.

    MinHash LSH generates candidate pairs, which are verified by exact Jaccard similarity. Clusters
    are the connected components of the verified pairs. Text is split on line feeds, and leading
    and trailing spaces are ignored when comparing lines.

    Adds a struct column `output` with the remaining `text`, the original `n_lines`, and the
    `removed` lines. Each removed line has its zero-based `line_no` and the `kept_doc_id` and
    `kept_line_no` of its cluster's canonical line.

    Blank lines are always kept, and lines shorter than a shingle only match exact duplicates. Null
    text stays null, null or empty text has zero lines, and text with all lines removed becomes
    empty. Lines and texts are never truncated. Rows with the same id and text are treated as one
    document and get the same result. Null ids sort last, and ties on id are broken by text hash.
    Empty input returns no rows.
    """
    lines = _explode_lines(docs)
    locations = materialize_step(lines.drop("line"), "line-places")
    components = _cluster_similar_lines(lines, locations, banding, tile_size)
    key_col = unique_column_name(docs, "_document")
    removed_col = unique_column_name(docs, "_removed")
    removals = _find_lines_to_remove(locations, components).toDF(key_col, removed_col)
    n_newlines = octet_length("text") - octet_length(replace("text", lit("\n")))
    result = struct(
        _remove_lines(col("text"), col(removed_col)["line_no"]).alias("text"),
        when(col("text") != "", n_newlines + 1).otherwise(0).alias("n_lines"),
        coalesce(removed_col, array()).alias("removed"),
    )
    joined = (
        docs.withColumn(key_col, document_key())
        .join(removals, key_col, "left")
        .drop(key_col)
    )
    return joined.withColumn(output, result).drop(*{removed_col} - {output})


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line with its location (`place`), digest and trimmed `line`."""
    keyed = docs.select(
        document_key().alias("document"), split("text", "\n").alias("lines")
    )
    exploded = keyed.select(
        "document", posexplode_outer("lines").alias("line_no", "line")
    )
    line = trim("line")
    # The string comparison short-circuits the regex for nearly every line, which avoids decoding.
    return exploded.filter((col("line") >= "!") | col("line").rlike(r"\S")).select(
        struct("document", "line_no").alias("place"),
        xxhash64(line).alias("line_hash"),
        xxhash64(lit("check"), line).alias("line_check"),
        line.alias("line"),
    )


def _cluster_similar_lines(
    lines: DataFrame, locations: DataFrame, banding: LshConfig, tile_size: int
) -> DataFrame:
    """Return the digest and `component` of each distinct line that has a near duplicate.

    The first pass compares each line with a single pivot, which resolves a group of near duplicates
    in linear time. The second pass compares lines outside a bucket's largest component with all
    other lines in the bucket, so every candidate pair that could still merge components is checked.
    """
    buckets = materialize_step(
        find_shared_buckets(lines, locations.count(), banding), "line-buckets"
    )
    candidates = _get_candidate_lines(lines, locations, buckets)
    members = _merge_buckets_by_pivot(buckets, candidates)
    verify = partial(
        _verify_candidate_links,
        candidates=candidates,
        banding=banding,
        tile_size=tile_size,
    )

    pivot_groups = members.withColumn("is_probe", expr("item = bucket")).filter(
        "is_probe OR is_home"
    )
    pivot_components = connected_components(verify(pivot_groups.drop("is_home")))
    extra_links = verify(
        materialize_step(
            _select_cross_component_buckets(members, pivot_components), "open-buckets"
        )
    )
    components = connected_components(
        extra_links.union(pivot_components.select("component", "node"))
    )
    return candidates.join(components.toDF("item", "component"), "item").select(
        *_DIGEST_COLUMNS, "component"
    )


def _get_candidate_lines(
    lines: DataFrame, locations: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Return the distinct lines in shared buckets with their text, `n_copies` and id (`item`)."""
    # Each partition has few keys and many lines, so use a shuffle hash join to avoid the sort.
    candidate_hashes = buckets.select("line_hash").distinct().hint("shuffle_hash")
    matched = salted_join(
        lines.drop("place"), candidate_hashes, ["line_hash"], "semi", like=locations
    )
    distinct_lines = matched.groupBy(*_DIGEST_COLUMNS, "line").agg(
        count("*").alias("n_copies")
    )
    weight = 1 + floor(octet_length("line") / _BYTES_PER_WEIGHT)
    candidates = distinct_lines.withColumns(
        {"item": monotonically_increasing_id(), "weight": weight}
    )
    return materialize_step(candidates, "candidate-lines")


def _merge_buckets_by_pivot(buckets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return `bucket, item, weight` with each bucket keyed by its pivot (its most frequent line).

    Similar lines collide in most bands, so merging buckets that share a pivot avoids redundant
    comparisons. For each line, `is_home` flags the bucket with the most frequent pivot.
    """
    # Pack log2 of the duplicate count and a hash tiebreaker into a single sort key.
    rank = shiftleft(floor(log2("n_copies")), 57) + shiftrightunsigned("line_check", 7)
    ranked = candidates.select("line_hash", "item", "weight", rank.alias("rank"))
    members = materialize_step(
        buckets.join(ranked, "line_hash").drop("line_hash"), "bucket-members"
    )
    pivots = members.groupBy("bucket").agg(
        max_by("item", "rank").alias("pivot"), F.max("rank").alias("rank")
    )
    merged = (
        salted_join(members.drop("rank"), pivots, ["bucket"]).drop("bucket").distinct()
    )
    # Window partitions stay small because a line has at most one pivot per band.
    is_primary = col("rank") == F.max("rank").over(Window.partitionBy("item"))
    pivot_buckets = (
        merged.withColumn("is_home", is_primary)
        .drop("rank")
        .withColumnRenamed("pivot", "bucket")
    )
    return materialize_step(pivot_buckets, "pivot-buckets")


def _select_cross_component_buckets(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Select buckets that span multiple components, marking lines outside the largest as probes.

    Skips buckets whose only non-pivot line has already been compared with the pivot.
    """
    labelled = members.join(
        components.toDF("item", "component"), "item", "left"
    ).withColumn("component", coalesce("component", "item"))
    largest = F.max(struct("count", "component"))["component"].alias("largest")
    is_secondary = expr("NOT is_home AND item != bucket")
    component_sizes = labelled.groupBy("bucket", "component").agg(
        count("*").alias("count"), bool_or(is_secondary).alias("has_guest")
    )
    is_unresolved = (count("*") > 1) & ((F.sum("count") > 2) | bool_or("has_guest"))
    unresolved = (
        component_sizes.groupBy("bucket")
        .agg(largest, is_unresolved.alias("is_open"))
        .filter("is_open")
    )
    return salted_join(labelled, unresolved, ["bucket"], like=members).select(
        "bucket",
        "item",
        "weight",
        (col("component") != col("largest")).alias("is_probe"),
    )


def _verify_candidate_links(
    members: DataFrame, candidates: DataFrame, banding: LshConfig, tile_size: int
) -> DataFrame:
    """Return links connecting each probe to lines in its bucket that meet the Jaccard threshold."""
    tiles = build_comparison_tiles(members, tile_size).withColumn(
        "tile", monotonically_increasing_id()
    )
    tile_members = materialize_step(tiles, "line-tiles").select(
        "tile",
        size("probes").alias("n_probes"),
        posexplode(array_union("probes", "items")).alias("seat", "item"),
    )
    tiles_with_text = (
        salted_join(tile_members, candidates.select("item", "line"), ["item"])
        .groupBy("tile", "n_probes")
        .agg(
            sort_array(collect_list(struct("seat", "item", "line"))).alias("seats"),
            F.sum(octet_length("line")).alias("n_bytes"),
        )
    )
    return tiles_with_text.mapInArrow(
        lambda batches: spanning_links(_find_similar_pairs(batches, banding)),
        LINKS_SCHEMA,
    )


def _find_similar_pairs(
    batches: Iterator[pa.RecordBatch], banding: LshConfig
) -> Iterator[np.ndarray]:
    """Yield similar pairs per tile. Probes come first and are compared with all later members."""
    for batch in batches:
        for chunk in chunk_slices(batch["n_bytes"].to_numpy(), _VERIFY_BYTES):
            tiles = batch[chunk]
            tile_members = tiles["seats"].flatten()
            item_ids = tile_members.field("item").to_numpy()
            shingle_sets = ShingleSets(
                tile_members.field("line"), banding.shingle_length
            )
            offsets = lengths_to_offsets(
                tiles["seats"].value_lengths().to_numpy()
            ).tolist()
            for start, stop, n_probes in zip(
                offsets, offsets[1:], tiles["n_probes"].to_pylist()
            ):
                for probe in range(start, start + n_probes):
                    is_similar = (
                        shingle_sets.jaccard(probe, probe + 1, stop)
                        >= banding.threshold
                    )
                    similar_ids = item_ids[probe + 1 : stop][is_similar]
                    yield np.array(
                        [np.full(len(similar_ids), item_ids[probe]), similar_ids]
                    )


def _find_lines_to_remove(locations: DataFrame, components: DataFrame) -> DataFrame:
    """Return the key of each affected document and the list of lines to remove from it."""
    distinct_lines = locations.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("place").alias("first"), count("*").alias("n")
    )
    duplicates = distinct_lines.join(components, _DIGEST_COLUMNS, "left").filter(
        "n > 1 OR component IS NOT NULL"
    )
    duplicates = materialize_step(duplicates.drop("n"), "repeated-lines")
    clustered = duplicates.filter("component IS NOT NULL")
    canonical_by_component = clustered.groupBy("component").agg(
        F.min("first").alias("kept")
    )
    canonical_by_digest = (
        salted_join(clustered.drop("first"), canonical_by_component, ["component"])
        .select(*_DIGEST_COLUMNS, "kept")
        .union(duplicates.filter("component IS NULL").select(*_DIGEST_COLUMNS, "first"))
    )
    removal = struct(
        "place.line_no",
        col("kept.document.doc_id").alias("kept_doc_id"),
        col("kept.line_no").alias("kept_line_no"),
    )
    lines_to_remove = salted_join(
        locations, canonical_by_digest, _DIGEST_COLUMNS
    ).filter("place != kept")
    removals = lines_to_remove.groupBy("place.document").agg(
        sort_array(collect_set(removal)).alias("removed")
    )
    return materialize_step(removals, "line-removals")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return transform(array_except(indices(lines), line_numbers), lambda i: lines[i])

    filtered_text = array_join(bind(split(text, "\n"), filter_lines), "\n")
    return when(line_numbers.isNull(), text).otherwise(filtered_text)
