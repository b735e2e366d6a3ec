"""Data quality checks for constraints that storage doesn't enforce.

Covers key uniqueness, referential integrity, the rating scale and timestamp units.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from reelmatch.functions.dates import MIN_MILLISECOND_TS

STAR_SCALE = [half_stars / 2 for half_stars in range(1, 11)]


def audit_collections(
    movies: DataFrame, ratings: DataFrame, tags: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return one row per check with the total (`n_rows`) and failing (`n_bad`) row counts.

    Foreign key checks pre-aggregate by key, so a hot key joins as a single row.
    """
    n = col("n")
    is_orphan = col("known").isNull()
    movie_keys = _count_by_key(movies, "mid").select("mid", n.alias("known"))
    user_keys = _count_by_key(accounts, "uid").select("uid", n.alias("known"))
    is_valid_score = col("score").isin(STAR_SCALE).eqNullSafe(True)
    checks = [
        _aggregate_checks(_count_by_key(movies, "mid"), movies_repeated=n - 1),
        _aggregate_checks(_count_by_key(ratings, "uid", "mid"), ratings_repeated=n - 1),
        _aggregate_checks(
            _count_by_key(accounts, "uid"), accounts_shared_uid=when(n > 1, n)
        ),
        _aggregate_checks(
            ratings.withColumn("n", lit(1)),
            ratings_bad_score=when(~is_valid_score, n),
            ratings_null_ts=when(col("ts").isNull(), n),
            ratings_millisecond_ts=when(col("ts") >= MIN_MILLISECOND_TS, n),
        ),
        _aggregate_checks(
            tags.withColumn("n", lit(1)),
            tags_empty=when(coalesce("tag", lit("")) == "", n),
        ),
    ]
    for table, df in {"ratings": ratings, "tags": tags}.items():
        for parent, (key, parent_keys) in {
            "movie": ("mid", movie_keys),
            "user": ("uid", user_keys),
        }.items():
            references = _count_by_key(df, key).join(parent_keys, key, "left")
            checks.append(
                _aggregate_checks(
                    references, **{f"{table}_unknown_{parent}": when(is_orphan, n)}
                )
            )
    return reduce(DataFrame.unionByName, checks)


def _count_by_key(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def _aggregate_checks(groups: DataFrame, **failure_counts: Column) -> DataFrame:
    """Sum the group sizes `n` and the per-group `failure_counts` into one row per check."""
    totals = {"n_rows": col("n"), **failure_counts}
    return (
        groups.agg(
            *(zeroifnull(F.sum(count)).alias(name) for name, count in totals.items())
        )
        .unpivot("n_rows", list(failure_counts), "check_name", "n_bad")
        .select("check_name", "n_rows", "n_bad")
    )
