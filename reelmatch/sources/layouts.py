"""Storage layouts for the service collections, with one clustered copy per lookup key."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from reelmatch.schemas import TABLE_SCHEMAS
from reelmatch.session import run_concurrently
from reelmatch.sources.clustered import ClusteredTable, write_clustered
from reelmatch.sources.store import Store

# Maps each collection to its layouts and their clustering keys. The primary layout comes first.
LAYOUTS = {
    "movies": {"movies": ["mid"]},
    "ratings": {"ratings": ["uid", "mid"], "ratings_by_mid": ["mid", "uid"]},
    "movie_tags": {"movie_tags": ["uid", "mid"], "movie_tags_by_mid": ["mid", "uid"]},
    "accounts": {"accounts": ["username"]},
}


def write_keyed(output: Store, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite every layout of a collection and return a scan of the primary layout."""
    writes = (
        partial(write_clustered, rows, output.location(layout), keys)
        for layout, keys in LAYOUTS[name].items()
    )
    return run_concurrently(output.spark, writes)[0].read()


def read_keyed(source: Store, name: str, lookup_keys: DataFrame) -> DataFrame:
    """Read a superset of the collection's rows matching `lookup_keys`, a single-column DataFrame.

    If a layout is clustered by that column, only the matching buckets are read. Otherwise the full
    table is returned.
    """
    (key,), layer = lookup_keys.columns, source.layer_of(name)
    for layout, keys in LAYOUTS[name].items():
        if keys[0] == key and layer.location(layout).is_complete():
            return ClusteredTable(
                layer.location(layout), TABLE_SCHEMAS[name], key
            ).read_keys(lookup_keys)
    return layer.read(name)


def write_preserving_layouts(
    source: Store, output: Store, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Write tables like `Store.write_all`, preserving each collection's layouts from `source`."""

    def write(name: str, rows: DataFrame) -> DataFrame:
        is_clustered = name in LAYOUTS and source.location(name).is_complete()
        return (
            write_keyed(output, name, rows)
            if is_clustered
            else output.write(name, rows)
        )

    writes = (partial(write, name, df) for name, df in tables.items())
    return dict(zip(tables, run_concurrently(output.spark, writes)))
