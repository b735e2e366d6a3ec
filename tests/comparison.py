"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelmatch.plans import factors_sql
from reelmatch.schemas import TABLE_SCHEMAS

# The engines may round halfway values differently, so scores can differ by one in the sixth decimal.
TOLERANCE = 1.01e-6

# Reference query for the full similar-movie lists, computed from the stored vectors.
FULL_NEIGHBOUR_LISTS = f"""
    SELECT mid, list(struct_pack(mid := sim_mid, score := score) ORDER BY -score, sim_mid) AS recs
    FROM ({factors_sql.SIMILAR_PAIRS}) GROUP BY mid
"""


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "**" / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, including duplicates."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    float_cols = [
        f'"{field.name}"' for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [
        f'"{name}"' for name in actual.column_names if f'"{name}"' not in float_cols
    ]
    mismatch_conditions = [
        f"a.{name} IS DISTINCT FROM e.{name}" for name in exact_cols
    ] + [
        f"(a.{name} IS DISTINCT FROM e.{name}"
        f" AND (abs(a.{name} - e.{name}) <= {TOLERANCE}) IS NOT TRUE)"
        for name in float_cols
    ]
    row_number_expr = (
        f"row_number() OVER (ORDER BY {', '.join(exact_cols + float_cols)}) AS place"
    )
    with duckdb.connect() as connection:
        connection.register("actual", actual)
        connection.register("expected", expected)
        mismatches = connection.sql(f"""
            SELECT a, e
            FROM (SELECT *, {row_number_expr} FROM actual) a
            JOIN (SELECT *, {row_number_expr} FROM expected) e USING (place)
            WHERE {" OR ".join(mismatch_conditions)} ORDER BY place LIMIT 2
        """).fetchall()
    assert not mismatches, f"first (actual, expected) rows that differ: {mismatches}"


def sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()))


def text_lines(folder: Path) -> list[str]:
    """Read the non-empty lines of all Spark part files in a folder."""
    return [
        line
        for part in folder.glob("part-*")
        for line in part.read_text().split("\n")
        if line
    ]


def physical_plan(df: DataFrame) -> str:
    """Return the formatted `explain` output as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the physical plan of each query run in the block."""

    def iter_executions_newest_first() -> Iterator:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .toIndexedSeq()
        )
        return (executions.apply(i) for i in reversed(range(executions.size())))

    last_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    plans = []
    yield plans
    executions = takewhile(
        lambda execution: execution.executionId() > last_id,
        iter_executions_newest_first(),
    )
    plans += [execution.physicalPlanDescription() for execution in executions]


def find_expensive_operators(plans: list[str]) -> set[str]:
    """Return the cross join and row-at-a-time Python UDF operators found in `plans`."""
    operators = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    return {operator for operator in operators for plan in plans if operator in plan}
