"""Helpers for query planner size estimates and cluster parallelism."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def input_bytes(df: DataFrame) -> int | None:
    """Return the total size of the source tables of `df`, or None if any size is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    total = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return (
        total if total < _get_sql_conf(df.sparkSession).defaultSizeInBytes() else None
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the estimated output size of `df`, which the planner uses for broadcast decisions."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; a negative value means it is disabled."""
    return _get_sql_conf(spark).autoBroadcastJoinThreshold()


def n_cores(df: DataFrame) -> int:
    """Return the default parallelism of the cluster that will compute `df`."""
    return df.sparkSession.sparkContext.defaultParallelism


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()
