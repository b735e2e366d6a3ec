"""Row-level operations on arrays of `(mid, score)` structs that avoid a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_list,
    get,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from reelmatch.functions.numeric import is_finite


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, so lambdas don't recompute it per element."""
    return transform(array(value), func)[0]


def or_empty(items: Column) -> Column:
    """Replace a null array with an empty one."""
    return coalesce(items, array())


def make_rec_entry(mid: Column, score: Column) -> Column:
    """Build a `(mid, score)` struct for a recommendation list."""
    return struct(mid.alias("mid"), score.alias("score"))


def filter_valid_entries(recs: Column) -> Column:
    """Keep entries with a non-null movie id and a finite score."""
    return F.filter(recs, lambda item: item.mid.isNotNull() & is_finite(item.score))


def sort_by_score_desc(recs: Column) -> Column:
    """Sort entries by descending score, breaking ties by ascending `mid`."""
    keyed = transform(recs, lambda item: struct(-item.score, item.alias("item")))
    return sort_array(keyed)["item"]


def ranked_entries(recs: Column, n: int | None = None) -> Column:
    """Drop invalid entries, keep each movie's highest score and sort by descending score.

    If `n` is given, return only the top `n` entries. A null array stays null.
    """

    def keep_last_per_movie(items: Column) -> Column:
        return F.filter(
            items, lambda item, i: ~item.mid.eqNullSafe(get(items, i + 1).mid)
        )

    valid = filter_valid_entries(recs)
    has_duplicates = size(array_distinct(recs["mid"])) < size(recs)
    deduped = when(
        has_duplicates, bind(sort_array(valid), keep_last_per_movie)
    ).otherwise(valid)
    ranked = sort_by_score_desc(deduped)
    return ranked if n is None else F.slice(ranked, 1, n)


def collect_in_order(value: Column, *order_by: Column | str) -> Column:
    """Collect a group's values into an array, sorted ascending by the `order_by` columns."""
    return sort_array(collect_list(struct(*order_by, value.alias("value"))))["value"]
