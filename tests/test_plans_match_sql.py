"""Tests that every plan expressible in SQL returns the same results as DuckDB."""

import pytest

from reelmatch.plans import (
    lists,
)
from reelmatch.sources.scratch import materialize
from tests.comparison import find_expensive_operators, executed_plans


def test_detects_cross_join_in_materialized_step(spark):
    with executed_plans(spark) as plans:
        materialize(spark.range(3).crossJoin(spark.range(3).toDF("other"))).collect()
    assert find_expensive_operators(plans)
