"""Tests that jobs clean up shuffle files of completed steps and avoid sorting overly wide rows."""

import gzip
import json
import time
from pathlib import Path

import pytest

from reelmatch.operators import skew
from reelmatch.operators.factors import FactorModel, predict_ratings
from reelmatch.plans import factors
from reelmatch.session import freeing_shuffles
from reelmatch.sources.scratch import materialize_all
from tests.comparison import executed_plans, physical_plan, sorted_rows

CLEANUP_TIMEOUT_SECONDS = 10


def list_shuffle_files(spark):
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        file
        for root in block_manager.localDirsString()
        for file in Path(root).glob("*/*.data")
    }


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    first_context = freeing_shuffles(spark)
    second_context = freeing_shuffles(spark)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "true"
    assert spark.conf.get(config_key) == "false"


def test_ratings_to_vectors_join_avoids_sort(spark, small_dir, no_broadcast):
    plan = physical_plan(factors.model_rmse(spark, small_dir))
    assert "ShuffledHashJoin" in plan
    assert "Sort" not in plan


def test_ratings_to_vectors_join_avoids_sort_for_large_model(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(skew, "_HASHED_BYTES_PER_PARTITION", 256)
    users_df, movies_df, pairs_df = materialize_all(
        users=spark.range(300).selectExpr(
            "id AS uid", "array(id + 0D, 1D) AS features"
        ),
        movies=spark.range(200).selectExpr(
            "id AS mid", "array(2D, id + 0D) AS features"
        ),
        pairs=spark.range(300).selectExpr("id AS uid", "id * (id % 2) AS mid"),
    )
    predictions_df = predict_ratings(FactorModel(users_df, movies_df), pairs_df, "left")
    assert sorted_rows(predictions_df) == [
        (uid, mid, 2 * uid + mid if mid < 200 else None)
        for uid, mid in sorted_rows(pairs_df)
    ]
    assert "Sort" not in physical_plan(predictions_df)
    assert predictions_df.rdd.getNumPartitions() > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_rated_pairs_are_computed_once(spark, small_dir, no_broadcast):
    with executed_plans(spark) as plans:
        factors.predict_ratings(spark, small_dir).collect()
    assert sum("ratings.parquet" in plan for plan in plans) == 1
