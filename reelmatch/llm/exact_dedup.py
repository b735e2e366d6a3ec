"""Exact text deduplication using a tree merge of sorted digest runs. Pure Spark SQL."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    flatten,
    floor,
    get,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from reelmatch.functions.lists import bind
from reelmatch.llm.tables import indices, materialize_step, text_or_empty
from reelmatch.operators.skew import salted_join

FAN_IN = 4
RUN_LENGTH = 1024

_RANGE_DIGITS = 15


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = FAN_IN,
    run_length: int = RUN_LENGTH,
    compare_texts: bool = True,
) -> DataFrame:
    """Return `doc_id, keep_id, group_size, kept, text_sha256` for every input row.

    `keep` selects which id is kept among identical texts. Each partition sorts its digests into
    runs. In each round of a tree reduction, groups of `fan_in` partitions send their runs to the
    first in the group, which merges them and keeps one id per text. The digest space is split into
    ranges of about `run_length` texts, each with its own tree, so run size does not grow with the
    corpus and a heavily duplicated text takes a single entry.

    At every level, entries merge only if their SHA-256, length and a second, independent hash all
    match. With `compare_texts`, a final check compares duplicates byte by byte and raises on a
    mismatch. That check is the only step that shuffles texts.

    Null texts are treated as empty, and texts are never truncated. Exactly one row per group is
    kept, even if entire rows are duplicated. A null id is kept only if its group has no non-null
    id. Empty input returns no rows.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError(
            '`keep` is "smallest" or "largest", and `fan_in` is at least 2.'
        )
    # Keep the row with the lowest sort key. Bitwise NOT reverses the id order without overflow.
    sort_key = struct(
        isnull("doc_id").alias("has_no_id"),
        (col("doc_id") if keep == "smallest" else bitwise_not("doc_id")).alias("rank"),
        monotonically_increasing_id().alias("row"),
        "doc_id",
    )
    digests = docs.select(
        _content_fingerprint().alias("content"),
        sort_key.alias("claim"),
        spark_partition_id().alias("holder"),
    )
    digests = materialize_step(digests, "digests")
    groups = materialize_step(_merge_tree(digests, fan_in, run_length), "digest-groups")
    if compare_texts:
        _check_hash_collisions(docs, digests, groups)
    return salted_join(digests.drop("holder"), groups, ["content"]).select(
        "claim.doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("claim.row") == col("winner.row")).alias("kept"),
        col("content.sha256").alias("text_sha256"),
    )


def _content_fingerprint() -> Column:
    text = text_or_empty()
    return struct(
        sha2(text, 256).alias("sha256"),
        octet_length(text).alias("n_bytes"),
        xxhash64(text).alias("witness"),
    )


def _merge_tree(digests: DataFrame, fan_in: int, run_length: int) -> DataFrame:
    """Tree-reduce the digests to one `content, winner, group_size` row per distinct text."""
    n_rows, max_partition_id = digests.agg(
        count("*"), coalesce(F.max("holder"), lit(0))
    ).first()
    range_width = 16**_RANGE_DIGITS // (1 + n_rows // run_length)
    digest_prefix = conv(substring("content.sha256", 1, _RANGE_DIGITS), 16, 10).cast(
        "long"
    )
    entries = digests.groupBy("holder", "content").agg(
        F.min("claim").alias("winner"), count("*").alias("group_size")
    )
    runs = entries.groupBy(
        floor(digest_prefix / range_width).alias("range"), "holder"
    ).agg(
        sort_array(collect_list(struct("content", "winner", "group_size"))).alias("run")
    )
    stride = 1
    while stride <= max_partition_id:
        stride *= fan_in
        target_partition = (col("holder") - col("holder") % stride).alias("holder")
        # Spark's array sort detects presorted runs in its input and merges them.
        merged = sort_array(flatten(collect_list("run")))
        runs = runs.groupBy("range", target_partition).agg(merged.alias("run"))
        runs = runs.withColumn("run", bind(col("run"), _deduplicate_run))
    return runs.select(inline("run"))


def _deduplicate_run(run: Column) -> Column:
    """Merge adjacent entries with equal content into the first, which has the lowest sort key."""

    def is_group_boundary(idx: Column, offset: int) -> Column:
        return ~run[idx]["content"].eqNullSafe(get(run, idx + offset)["content"])

    def merge_group(first: Column, last: Column) -> Column:
        group_size = aggregate(
            sequence(first, last),
            lit(0).cast("long"),
            lambda acc, idx: acc + run[idx]["group_size"],
        )
        return run[first].withField("group_size", group_size)

    first_indices = F.filter(indices(run), lambda idx: is_group_boundary(idx, -1))
    last_indices = F.filter(indices(run), lambda idx: is_group_boundary(idx, 1))
    return zip_with(first_indices, last_indices, merge_group)


def _check_hash_collisions(
    docs: DataFrame, digests: DataFrame, groups: DataFrame
) -> None:
    texts = docs.select(
        _content_fingerprint().alias("content"), text_or_empty().alias("text")
    )
    duplicate_keys = groups.filter("group_size > 1").select("content")
    duplicates = salted_join(texts, duplicate_keys, ["content"], "semi", like=digests)
    comparisons = duplicates.groupBy("content").agg(
        (F.min("text") != F.max("text")).alias("differ")
    )
    collision = materialize_step(
        comparisons.filter("differ").select("content.sha256"), "collisions"
    ).first()
    if collision:
        raise RuntimeError(f"Different texts share the digest {collision.sha256}.")
