"""Per-key top-k, global top-n and row numbering that avoid sending a hot key to a single task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    nvl,
    posexplode,
    row_number,
    shiftright,
    spark_partition_id,
    when,
)

from reelmatch.sources.scratch import materialize

ROWS_PER_CHUNK = 100_000

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows per key, with a 1-based `pos`.

    Each task applies a partial top-k first, so it contributes at most `k` rows per key. Spark does
    this before the shuffle up to `windowGroupLimitThreshold`; a larger `k` needs a second shuffle.
    """

    def limit_per_group(source: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return source.withColumn("pos", position).filter(col("pos") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_task", spark_partition_id())
        df = limit_per_group(with_partition_id, [*keys, "_task"]).drop("_task", "pos")
    return limit_per_group(df, keys)


def top_n(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first `n` rows of the whole DataFrame, with a 1-based `pos`.

    Each task computes a local top `n`, and the limit merges the results into a single partition.
    """
    top_rows = (
        df.orderBy(*order)
        .limit(n)
        .coalesce(1)
        .withColumn("_chart", spark_partition_id())
    )
    return top_k(top_rows, ["_chart"], order, n).drop("_chart")


def explode_ranked(
    df: DataFrame, keep_cols: Sequence[Column | str], items: Column
) -> DataFrame:
    """Explode the `items` array into rows of `keep_cols`, a 1-based `pos` and the struct fields."""
    exploded = df.select(*keep_cols, posexplode(items).alias("_at", "_item"))
    return exploded.select(
        *exploded.columns[:-2], (col("_at") + 1).alias("pos"), "_item.*"
    )


def with_row_number(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `row_no`, a global 0-based row number, using a distributed sort.

    Only one count per partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    with_ids = materialize(
        sorted_df.withColumn("_id", monotonically_increasing_id()), "sorted"
    )
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    row_counts = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [0] + [row_counts.get(idx, 0) for idx in range(max(row_counts, default=0))]
    )
    row_no = lit(offsets)[partition_id] + col("_id") % 2**_ROW_BITS
    return with_ids.withColumn("row_no", row_no).drop("_id")


def with_previous_match(
    df: DataFrame, key: str, order: Sequence[str], **conditions: Column
) -> DataFrame:
    """Add `row_no` and, per named condition, the `row_no` of the key's previous matching row.

    The window runs within chunks of sorted rows; per-chunk aggregates carry matches across chunks.
    """

    def build_preceding_window(
        partition_cols: Sequence[str], order_col: str
    ) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    chunk_keys = [key, "_chunk"]
    numbered = with_row_number(df, [key, *order])
    numbered = numbered.withColumn("_chunk", F.expr(f"row_no DIV {ROWS_PER_CHUNK}"))
    last_match_exprs = {
        name: F.max(when(condition, col("row_no")))
        for name, condition in conditions.items()
    }
    prior_chunk_matches = (
        numbered.groupBy(chunk_keys)
        .agg(*(expr.alias(name) for name, expr in last_match_exprs.items()))
        .withColumns(
            {
                name: F.max(name).over(build_preceding_window([key], "_chunk"))
                for name in last_match_exprs
            }
        )
    )
    previous_matches = {
        name: nvl(expr.over(build_preceding_window(chunk_keys, "row_no")), name)
        for name, expr in last_match_exprs.items()
    }
    return (
        numbered.join(prior_chunk_matches, chunk_keys, "left")
        .withColumns(previous_matches)
        .drop("_chunk")
    )
