"""Bucketed, sorted Parquet tables optimized for key lookups."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import groupby, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from reelmatch.operators.skew import is_small, semi_join, repartition_small_input
from reelmatch.session import KEYS_PER_FILTER
from reelmatch.sources.folders import Folder
from reelmatch.sources.sizes import input_bytes

BYTES_PER_BUCKET = 128 * 2**20
MIN_BUCKETS = 4
MAX_BUCKETS = 16_384
MAX_PUSHED_KEYS = 50_000
MAX_SCANS = 256

# Small pages without dictionary encoding minimize read amplification for key lookups.
_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "1024",
    "parquet.enable.dictionary": "false",
}
_BYTES_PER_LOOKUP = 8 * 2**10
_BUCKETS_MARKER = "_BUCKETS_"


@dataclass(frozen=True)
class ClusteredTable:
    """A table partitioned by hash bucket of `key`, with each file sorted by `key`.

    Key lookups read only the matching buckets and use the Parquet page index to skip pages that
    hold other keys.
    """

    folder: Folder
    schema: str | StructType
    key: str

    def read(self) -> DataFrame:
        """Read the full table."""
        return self._scan.drop("bucket")

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the rows whose key appears in `keys`.

        Each bucket's keys are pushed down as a scan filter, so cost scales with the number of keys
        rather than table size. If the keys would touch most pages anyway, or exceed
        `MAX_PUSHED_KEYS`, only bucket IDs are collected and the keys are applied with a semi join.
        """
        key_col = col(self.key).cast(self._scan.schema[self.key].dataType)
        bucketed_keys = keys.select(
            _bucket_id(key_col, self._n_buckets).alias("bucket"), key_col
        ).dropna()
        break_even_count = max(
            KEYS_PER_FILTER, input_bytes(self._scan) // _BYTES_PER_LOOKUP
        )
        pushdown_limit = min(break_even_count, MAX_PUSHED_KEYS)
        key_rows = sorted(bucketed_keys.distinct().take(pushdown_limit + 1))
        if len(key_rows) > pushdown_limit:
            buckets = bucketed_keys.agg(collect_set("bucket")).first()[0]
            return semi_join(self._open(buckets), keys, [self.key])
        scans = []
        for _, scan_group in groupby(
            key_rows, lambda row: row.bucket * MAX_SCANS // self._n_buckets
        ):
            while key_batch := list(islice(scan_group, KEYS_PER_FILTER)):
                buckets, key_values = zip(*key_batch)
                scans.append(
                    self._open(buckets).filter(col(self.key).isin(*key_values))
                )
        return reduce(DataFrame.union, scans or [self.read().limit(0)])

    def read_at_least(self, keys: DataFrame) -> DataFrame:
        """Read the rows matching `keys`, or all rows if the table is too small to need a lookup."""
        return self.read() if is_small(self._scan) else self.read_keys(keys)

    def _open(self, buckets: Iterable[int]) -> DataFrame:
        return self._scan.filter(col("bucket").isin(set(buckets))).drop("bucket")

    @cached_property
    def _scan(self) -> DataFrame:
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        schema_with_bucket = StructType(list(schema)).add("bucket", "integer")
        return self.folder.spark.read.schema(schema_with_bucket).parquet(
            self.folder.path
        )

    @cached_property
    def _n_buckets(self) -> int:
        (marker,) = (
            name for name in self.folder.names() if name.startswith(_BUCKETS_MARKER)
        )
        return int(marker.removeprefix(_BUCKETS_MARKER))


def write_clustered(
    rows: DataFrame, folder: Folder, keys: Sequence[str], n_buckets: int | None = None
) -> ClusteredTable:
    """Overwrite a table with `rows`, bucketed by the first of `keys` and sorted by all of them.

    By default, the bucket count scales with input size. With few buckets, every task writes to
    every bucket. With many, rows are shuffled by bucket to avoid small files, and the rebalance
    hint still lets Spark split a skewed bucket across several tasks.
    """
    if n_buckets is None:
        estimated_buckets = math.ceil((input_bytes(rows) or 0) / BYTES_PER_BUCKET)
        n_buckets = min(max(estimated_buckets, MIN_BUCKETS), MAX_BUCKETS)
    bucketed = rows.withColumn("bucket", _bucket_id(col(keys[0]), n_buckets))
    repartitioned = (
        repartition_small_input(bucketed)
        if n_buckets <= MIN_BUCKETS
        else bucketed.hint("rebalance", "bucket")
    )
    sorted_df = repartitioned.sortWithinPartitions("bucket", *keys)
    sorted_df.write.options(**_PAGE_OPTIONS).parquet(
        folder.path, "overwrite", partitionBy="bucket"
    )
    folder.touch(f"{_BUCKETS_MARKER}{n_buckets}")
    folder.mark_complete()
    return ClusteredTable(folder, rows.schema, keys[0])


def _bucket_id(key: Column, n_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(n_buckets)).cast("int")
