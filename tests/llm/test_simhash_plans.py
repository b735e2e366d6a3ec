"""Tests that SimHash never broadcasts tables that grow with the corpus."""

import pytest

import corpus_pipeline
from reelmatch.llm.simhash import drop_near_duplicates, near_duplicates
from tests.comparison import executed_plans, physical_plan
from tests.llm.corpus import documents, generate_text


def test_replicated_fingerprints_are_not_broadcast(spark):
    docs_df = documents(spark, [generate_text(seed % 20, 50) for seed in range(30)])
    with executed_plans(spark) as plans:
        assert corpus_pipeline.remove_near_duplicates(spark, docs_df, "").count() == 20
    matching_plans = [plan for plan in plans if "n_columns" in plan]
    assert matching_plans
    assert not any("BroadcastExchange" in plan for plan in matching_plans)


@pytest.mark.parametrize("operator", [near_duplicates, drop_near_duplicates])
def test_component_labels_are_not_broadcast(spark, operator):
    docs_df = documents(spark, [generate_text(seed % 20, 50) for seed in range(30)])
    assert "BroadcastExchange" not in physical_plan(operator(docs_df))


def test_near_duplicate_search_never_broadcasts(spark):
    docs_df = documents(spark, [generate_text(seed % 20, 50) for seed in range(30)])
    with executed_plans(spark) as plans:
        assert len(near_duplicates(docs_df).collect()) == 30
    assert any("parent" in plan for plan in plans)
    assert not any("BroadcastExchange" in plan for plan in plans)
