"""Split pairwise comparisons within candidate buckets into bounded-size tiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    count,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
)

from reelmatch.operators.skew import salted_join


def build_comparison_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Build tiles of `probes` and `items` that cover each probe-item pair in a bucket exactly once.

    `members` has distinct rows of `bucket, item, is_probe, weight`. The total weight of each array
    in a tile is capped at roughly `tile_size`, so a hot bucket becomes a grid of tiles spread
    across tasks. Buckets with a single member or no probes have nothing to compare and are skipped.
    """

    def count_shards(weight: Column) -> Column:
        return least(ceil(F.sum(weight) / tile_size), count(weight)).cast("int")

    def shard_range(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    def assign_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(is_probe).alias("probing")
        )

    grids = members.groupBy("bucket").agg(
        count_shards(when(col("is_probe"), col("weight"))).alias("n_rows"),
        count_shards(col("weight")).alias("n_columns"),
        count("*").alias("n_members"),
    )
    candidate_grids = grids.filter("n_rows > 0 AND n_members > 1").drop("n_members")
    probe_row, item_col = (
        pmod(F.hash("item"), col(n)) for n in ("n_rows", "n_columns")
    )
    item_tiles = transform(
        shard_range("n_rows"), lambda i: assign_tile(i, item_col, False)
    )
    probe_tiles = transform(
        shard_range("n_columns"), lambda j: assign_tile(probe_row, j, True)
    )
    assignments = when(col("is_probe"), concat(item_tiles, probe_tiles)).otherwise(
        item_tiles
    )
    # Force a sort-merge join: the planner doesn't know that each item appears in many buckets,
    # and might broadcast them all.
    return (
        salted_join(members.drop("weight"), candidate_grids.hint("merge"), ["bucket"])
        .select("bucket", "item", inline(assignments))
        .groupBy("bucket", "row", "column")
        .agg(
            collect_list(when(col("probing"), col("item"))).alias("probes"),
            collect_list(when(~col("probing"), col("item"))).alias("items"),
        )
        .filter("size(probes) > 0 AND size(items) > 0")
        .select("probes", "items")
    )
