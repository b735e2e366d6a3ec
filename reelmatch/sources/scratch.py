"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmatch.session import freeing_shuffles, run_concurrently
from reelmatch.sources.folders import Folder

# Each process writes all of its scratch data to a unique sub-folder of the shared folder.
_RUN_NAME = f"reelmatch-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that all executors can access."""
    sc = spark.sparkContext
    if not _get_shared_folder(spark):
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmatch-"))
    return (_get_shared_folder(spark) / _RUN_NAME / f"{label}-{uuid.uuid4().hex}").path


def materialize(rows: DataFrame, label: str = "table") -> DataFrame:
    """Write `rows` to a scratch table and return a scan of that table.

    This truncates the lineage, survives executor loss and gives the planner accurate size stats.
    """
    return _write_and_read_back(rows, scratch_path(rows.sparkSession, label))


def materialize_all(**tables: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently, using each keyword as the label."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, (partial(materialize, df, name) for name, df in tables.items())
    )


class LoopCheckpoint:
    """Materializes the state of an iterative job, retaining only the latest checkpoint."""

    def __init__(self) -> None:
        self._latest: Folder | None = None

    def save(self, state: DataFrame) -> DataFrame:
        """Checkpoint `state`, clean up its shuffle files and delete the previous checkpoint."""
        spark = state.sparkSession
        folder = Folder(spark, scratch_path(spark, "loop"))
        with freeing_shuffles(spark):
            checkpointed = _write_and_read_back(state, folder.path)
        if self._latest:
            _delete_scratch_folder(self._latest)
        self._latest = folder
        return checkpointed


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch folder, invalidating any DataFrames that read from it."""
    if _get_shared_folder(spark):
        _delete_scratch_folder(_get_shared_folder(spark) / _RUN_NAME)


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _delete_scratch_folder(folder: Folder) -> None:
    file_system, path = folder.hadoop()
    file_system.delete(path, True)


def _get_shared_folder(spark: SparkSession) -> Folder | None:
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return Folder(spark, path) if path else None
