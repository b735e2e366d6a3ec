"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull, lit, struct, transform, xxhash64

from reelmatch.session import freeing_shuffles
from reelmatch.sources.scratch import materialize
from reelmatch.sources.store import Store


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in `data_dir`."""
    return spark.read.parquet(Store(spark, data_dir).location(name).path)


def materialize_step(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in the shared scratch directory and clean up its shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df, label)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return `name`, with underscores appended as needed to avoid a collision in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different text.

    Keys sort by `doc_id`, with null ids last.
    """
    return struct(
        isnull("doc_id").alias("has_no_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def indices(values: Column) -> Column:
    """Return the zero-based indices of an array column."""
    return transform(values, lambda _, i: i)
