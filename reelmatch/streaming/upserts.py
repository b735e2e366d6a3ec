"""Streaming upserts into plain Parquet, which does not support MERGE."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from reelmatch.operators.ranking import top_k
from reelmatch.operators.skew import semi_join
from reelmatch.sources.clustered import ClusteredTable, write_clustered
from reelmatch.sources.folders import Folder
from reelmatch.sources.sizes import input_bytes

BATCHES_PER_COMPACTION = 30
MAX_OVERLAY_FRACTION = 0.25


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with primary key `keys`, where each batch writes only changed rows.

    Batch n writes `batches/n` and reads only the output of earlier batches. Committed batches are
    never rewritten, so replays are idempotent. Periodically, the batches before n are compacted
    into `overlays/n`, which holds all changes since the last snapshot. Once those changes are a
    large fraction of the table, a full snapshot is written to `snapshots/n` instead. Overlays and
    snapshots are both clustered by the first key column.
    """

    folder: Folder
    schema: str
    keys: Sequence[str]
    batches_per_fold: int = BATCHES_PER_COMPACTION

    def start_from(self, build_snapshot: Callable[[], DataFrame]) -> None:
        """Write the initial snapshot, unless a complete snapshot already exists."""
        if (self.folder / "snapshots").newest_complete() is None:
            write_clustered(build_snapshot(), self.folder / "snapshots" / 0, self.keys)

    def upsert(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Upsert `updates` as batch `batch_id` and return the rows read back from storage."""
        batch_folder = self.folder / "batches" / batch_id
        if not batch_folder.is_complete():
            batch_df = updates.withColumn("_batch", lit(batch_id).cast("bigint"))
            batch_df.write.parquet(batch_folder.path, mode="overwrite")
            batch_folder.mark_complete()
        self._fold_if_due(batch_id + 1)
        return self._read_batches(range(batch_id, batch_id + 1))

    def read(
        self, before_batch: int | None = None, wanted: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest state of the table, or its state just before `before_batch`.

        If `wanted` is given, return only the rows that match it on the first key column.
        """
        before_batch = self._next_batch() if before_batch is None else before_batch
        first_batch, compacted = self._folded(before_batch)
        recent_changes = self._read_batches(range(first_batch, before_batch), wanted)
        return self._lay_over(recent_changes, compacted, wanted)

    def superseded(self) -> list[str]:
        """List paths obsolete for a full compaction interval, for a retention job to delete."""
        first_batch, compacted = self._folded(
            self._next_batch() - self.batches_per_fold
        )
        subfolders = (
            self.folder / name for name in ("batches", "overlays", "snapshots")
        )
        old_versions = (
            subfolder / n
            for subfolder in subfolders
            for n in subfolder.versions()
            if n < first_batch
        )
        return [
            folder.path
            for folder in old_versions
            if folder not in (t.folder for t in compacted)
        ]

    def _next_batch(self) -> int:
        last_batch = (self.folder / "batches").newest_complete()
        return 0 if last_batch is None else last_batch + 1

    def _folded(self, before_batch: int) -> tuple[int, list[ClusteredTable]]:
        """Return the first uncompacted batch ID, and the overlay and snapshot of earlier batches."""
        first_batch, tables = -1, []
        for subfolder in (self.folder / "snapshots", self.folder / "overlays"):
            version = subfolder.newest_complete(below=before_batch + 1)
            if version is not None and version > first_batch:
                first_batch = version
                tables.insert(
                    0, ClusteredTable(subfolder / version, self.schema, self.keys[0])
                )
        return max(first_batch, 0), tables

    def _fold_if_due(self, before_batch: int) -> None:
        first_batch, compacted = self._folded(before_batch)
        if before_batch - first_batch < self.batches_per_fold:
            return
        overlay, snapshot = compacted[:-1], compacted[-1:]
        changes = self._lay_over(
            self._read_batches(range(first_batch, before_batch)), overlay
        )
        if snapshot and input_bytes(changes) < MAX_OVERLAY_FRACTION * input_bytes(
            snapshot[0].read()
        ):
            write_clustered(changes, self.folder / "overlays" / before_batch, self.keys)
        else:
            new_snapshot = self._lay_over(changes, snapshot)
            write_clustered(
                new_snapshot, self.folder / "snapshots" / before_batch, self.keys
            )

    def _read_batches(
        self, batch_ids: range, wanted: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key changed in the given batches."""
        paths = [(self.folder / "batches" / batch_id).path for batch_id in batch_ids]
        df = self.folder.spark.read.schema(f"{self.schema}, _batch bigint").parquet(
            *paths
        )
        if wanted is not None and paths:
            df = semi_join(df, wanted, self.keys[:1])
        if len(paths) > 1:
            df = top_k(df, self.keys, [desc("_batch")], 1).drop("pos")
        return df.drop("_batch")

    def _lay_over(
        self,
        df: DataFrame,
        older_tables: Sequence[ClusteredTable],
        wanted: DataFrame | None = None,
    ) -> DataFrame:
        for table in older_tables:
            older_df = table.read() if wanted is None else table.read_keys(wanted)
            df = df.unionByName(older_df.join(df, list(self.keys), "anti"))
        return df
