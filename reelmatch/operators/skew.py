"""Join and grouping helpers that keep partitions balanced under key skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from reelmatch.sources.scratch import materialize
from reelmatch.sources.sizes import (
    broadcast_threshold,
    estimated_bytes,
    input_bytes,
    n_cores,
)

MAX_HOT_KEYS = 1000
MAX_SALTS = 4096
# Hot keys are defined relative to partition size, so the sample scales with the partition count.
PROBE_BYTES_PER_PARTITION = 128 * 2**10

# Inputs up to this multiple of the broadcast threshold fit in one task, regardless of skew.
_SMALL_INPUT_LIMITS = 8

_TRIVIAL_BYTES = 256 * 2**10
_BYTES_PER_CORE = 64 * 2**20
_HASHED_BYTES_PER_PARTITION = 16 * 2**20
_MAX_GROUPS_PER_TASK = 256
_TASKS_PER_CORE = 8

_MAX_KNOWN_PROBES = 1024
_hot_key_cache: dict[tuple, list[int]] = {}


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates key skew in `left`.

    Uses a plain join if `left` is small or the planner will broadcast `right`, and `salted_join`
    otherwise. The result is the same either way. A streaming `left` can only be salted if `like`
    provides a static table with the same hot keys.
    """
    if _may_be_skewed(like if left.isStreaming else left, right):
        return salted_join(left, right, keys, how, like)
    return left.join(right, list(keys), how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Join by salting the hot keys of `left` and replicating only the matching `right` rows.

    Detecting hot keys scans the key columns of `left`, or of `like`, a cheaper table with the same
    hot keys, if given. `n_partitions` overrides the session's shuffle partition count.
    """

    def join(left_df: DataFrame, right_df: DataFrame, on: list[str]) -> DataFrame:
        partitioned_right = (
            right_df.repartition(n_partitions, *on) if n_partitions else right_df
        )
        return left_df.join(partitioned_right, on, how)

    keys = list(keys)
    hot_key_source = left if like is None else like
    hot_key_hashes = find_hot_keys(hot_key_source, keys)
    if not hot_key_hashes:
        return join(left, right, keys)
    # Salts are hash-partitioned, so an even distribution needs several per partition.
    n_salts = min(MAX_SALTS, 4 * _get_shuffle_partitions(left))
    # Equal keys of different types hash differently, so cast both sides to the source's types.
    dtypes = dict(hot_key_source.dtypes)
    is_hot = xxhash64(*(col(key).try_cast(dtypes[key]) for key in keys)).isin(
        hot_key_hashes
    )
    # The partition ID spreads duplicate rows and, unlike a random salt, is stable across retries.
    salt = pmod(F.hash(spark_partition_id(), *left.columns), lit(n_salts))
    all_salts = sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0))
    salted_left = left.withColumn("_salt", when(is_hot, salt).otherwise(0))
    replicated_right = right.withColumn("_salt", explode(all_salts))
    return join(salted_left, replicated_right, [*keys, "_salt"]).drop("_salt")


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform a skew-aware hash join with `right` as the build side, adding partitions as needed."""
    required_partitions = math.ceil(
        (input_bytes(right) or 0) / _HASHED_BYTES_PER_PARTITION
    )
    if required_partitions <= _get_shuffle_partitions(right):
        return balanced_join(left, with_hash_join_hint(right), keys, how, like)
    return salted_join(
        left, right.hint("shuffle_hash"), keys, how, like, required_partitions
    )


def semi_join(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys appear in `wanted`. Null keys never match."""
    return balanced_join(rows, wanted.select(*keys).distinct(), keys, "semi").select(
        rows.columns
    )


def anti_join(rows: DataFrame, excluded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys don't appear in `excluded`. Null keys never match."""
    return balanced_join(rows, excluded.select(*keys).distinct(), keys, "anti").select(
        rows.columns
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys that would each fill over half of an average shuffle partition.

    Large inputs are sampled, and the result is cached for later joins on the same table and keys.
    A misclassified key affects performance, not correctness.
    """
    size = input_bytes(rows)
    hashes = rows.select(xxhash64(*keys).alias("key"))
    cache_key = (hashes.semanticHash(), size, _get_shuffle_partitions(rows))
    if (cached := _hot_key_cache.get(cache_key)) is not None:
        return cached
    if (
        size
        and (
            fraction := PROBE_BYTES_PER_PARTITION * _get_shuffle_partitions(rows) / size
        )
        < 1
    ):
        hashes = hashes.sample(fraction, seed=0)
    top_keys = (
        hashes.rollup("key").count().orderBy(desc("count")).limit(MAX_HOT_KEYS + 1)
    )
    counts = dict(top_keys.collect())
    avg_partition_rows = counts.pop(None, 0) / _get_shuffle_partitions(rows)
    hot_key_hashes = [
        key for key, count in counts.items() if count > max(1, avg_partition_rows / 2)
    ]
    if len(_hot_key_cache) >= _MAX_KNOWN_PROBES:
        _hot_key_cache.clear()
    _hot_key_cache[cache_key] = hot_key_hashes
    return hot_key_hashes


def large_keys(rows: DataFrame, key: str, shard_size: int) -> DataFrame | None:
    """Return keys with over `shard_size` rows and the `n_shards` each needs, or None if none do."""
    n_shards = ceil(F.count("*") / shard_size).alias("n_shards")
    shard_counts = rows.groupBy(key).agg(n_shards).filter(col("n_shards") > 1)
    collected = shard_counts.limit(MAX_HOT_KEYS + 1).toArrow()
    if collected.num_rows > MAX_HOT_KEYS:
        return materialize(shard_counts, "large-keys")
    return rows.sparkSession.createDataFrame(collected) if collected.num_rows else None


def with_shards(
    rows: DataFrame, key: str, shard_by: str, shard_counts: DataFrame | None
) -> DataFrame:
    """Add `n_shards` and `shard` to split each key from `large_keys` into bounded-size groups.

    `shard_by` must be unique within a key. Each `(key, shard)` is then safe to collect into a list.
    """
    if shard_counts is None:
        return rows.withColumns({"n_shards": lit(1), "shard": lit(0)})
    joined = balanced_join(rows, shard_counts, [key], "left").fillna({"n_shards": 1})
    return joined.withColumn("shard", pmod(xxhash64(shard_by), "n_shards"))


def repartition_small_input(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores, round-robin or by `keys`.

    Spark sizes tasks by bytes, so expensive per-row work on a small input would use few cores.
    Large inputs already have enough tasks and are returned unchanged.
    """
    size = input_bytes(rows)
    should_repartition = (
        size is not None and _TRIVIAL_BYTES < size < n_cores(rows) * _BYTES_PER_CORE
    )
    return rows.repartition(n_cores(rows), *keys) if should_repartition else rows


def group_by_block(
    rows: DataFrame, block_col: str, n_groups: int, per_task: int = _MAX_GROUPS_PER_TASK
) -> GroupedData:
    """Group by block ID, distributing the bounded-size blocks evenly across tasks.

    Blocks are small but compute-heavy, so hash and size-based partitioning balance them poorly.
    A task sorts all its blocks at once and receives at most about `per_task` of them.
    """
    min_tasks = min(n_groups, _TASKS_PER_CORE * n_cores(rows))
    n_tasks = max(min_tasks, n_groups // per_task)
    # toDF assigns new expression IDs, which avoids ambiguous columns in a self-cogroup.
    return (
        rows.toDF(*rows.columns).repartitionById(n_tasks, block_col).groupBy(block_col)
    )


def with_hash_join_hint(rows: DataFrame) -> DataFrame:
    """Hint a shuffle hash join built on `rows`, so the other side is not sorted or spilled.

    The hash table can't spill, so the strategy is left to the planner if partitions are too large.
    """
    size = input_bytes(rows)
    fits_in_memory = (
        size is not None
        and size <= _HASHED_BYTES_PER_PARTITION * _get_shuffle_partitions(rows)
    )
    return rows.hint("shuffle_hash") if fits_in_memory else rows


def is_small(rows: DataFrame) -> bool:
    """Return whether the source tables fit in one task, making partitioning and skew irrelevant."""
    size = input_bytes(rows)
    return size is not None and size <= _SMALL_INPUT_LIMITS * broadcast_threshold(
        rows.sparkSession
    )


def _may_be_skewed(left: DataFrame | None, right: DataFrame) -> bool:
    if left is None or is_small(left):
        return False
    return estimated_bytes(right) > broadcast_threshold(left.sparkSession)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
