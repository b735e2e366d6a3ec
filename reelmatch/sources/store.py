"""A file-based store of named tables, read with explicit schemas and overwritten in full."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmatch.schemas import TABLE_SCHEMAS
from reelmatch.session import run_concurrently
from reelmatch.sources.folders import Folder
from reelmatch.sources.scratch import scratch_path


def read_table(
    spark: SparkSession,
    path: str | None,
    schema: str | StructType,
    format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read any Spark data source with `schema`. Connectors take options instead of a path."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.read.load(path, format, schema, **options).select(schema.names)


def write_table(
    df: DataFrame, path: str | None = None, format: str = "parquet", **options: str
) -> None:
    """Overwrite a table in any Spark sink."""
    df.write.save(path, format, "overwrite", **options)


@dataclass(frozen=True)
class Store:
    """A set of tables stored at `ROOT/NAME.FORMAT`.

    `root` may list several layers, newest first; each table is read from the first layer that has
    it. Overlaying a job's output on its input therefore gives the next job the current state.
    """

    spark: SparkSession
    root: str | Sequence[str]
    format: str = "parquet"

    @property
    def layers(self) -> list[Folder]:
        roots = self.root if isinstance(self.root, (list, tuple)) else [self.root]
        return [Folder(self.spark, str(root)) for root in roots]

    def folder(self, name: str) -> Folder:
        """Resolve `name` to the newest layer that has it, or to the base layer if none does."""
        *overlays, base = (layer / name for layer in self.layers)
        return next((folder for folder in overlays if folder.exists()), base)

    def location(self, name: str) -> Folder:
        """Return the storage location of table `name`."""
        return self.folder(f"{name}.{self.format}")

    def has(self, name: str) -> bool:
        return self.location(name).exists()

    def layer_of(self, *names: str) -> Store:
        """Return a store for the newest layer with any of the tables, or else the base layer."""
        *overlays, base = (
            Store(self.spark, layer.path, self.format) for layer in self.layers
        )
        return next((layer for layer in overlays if any(map(layer.has, names))), base)

    def read(self, name: str, schema: str | StructType | None = None) -> DataFrame:
        """Read a table. `schema` is required only if the table is not in `TABLE_SCHEMAS`."""
        path = self.location(name).path
        return read_table(self.spark, path, schema or TABLE_SCHEMAS[name], self.format)

    def read_or(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read a derived table if it exists in the store; otherwise compute it."""
        return self.read(name) if self.has(name) else compute()

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a scan of the written data."""
        write_table(df, self.location(name).path, self.format)
        return self.read(name, df.schema)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return their scans, keyed by name."""
        writes = (partial(self.write, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, writes)))


def open_stores(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Store, Store]:
    """Return a job's input and output stores. The output defaults to a scratch folder.

    Jobs never write to their input folders, which makes reruns idempotent: a rerun reads the same
    input and overwrites any partial output from an interrupted run.
    """
    source = Store(spark, data_dir)
    output = Store(spark, output_dir or scratch_path(spark, "output"))
    if output.layers[0].qualified() in (layer.qualified() for layer in source.layers):
        raise ValueError(f"The output folder must not be an input folder: {output_dir}")
    return source, output
