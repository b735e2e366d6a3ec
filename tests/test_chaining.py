"""Tests that chained jobs read the latest upstream state and reuse persisted results."""

import json

import pyarrow as pa
import pytest

from reelmatch.plans import (
    changes,
    lookups,
)
from reelmatch.schemas import TABLE_SCHEMAS
from reelmatch.session import literal_table
from reelmatch.sources.store import Store
from tests.comparison import (
    executed_plans,
    sorted_rows,
)
from tests.odd_tables import generate_edge_case_tables, write_tables


def test_onboarding_preferences_are_not_appended_twice(spark, odd_dir, tmp_path):
    changes.new_user_onboarding(spark, odd_dir, str(tmp_path))
    updated_df = changes.update_preferences_job(spark, [str(tmp_path), odd_dir])
    new_accounts = updated_df.join(
        Store(spark, odd_dir).read("accounts"), "username", "anti"
    ).collect()
    assert any(account.pref_genres for account in new_accounts)
    assert not any(account.n_calls for account in new_accounts)
    assert not updated_df.filter("n_calls > 0").isEmpty()


def test_incremental_statistics_are_exact_and_idempotent(spark, tmp_path):
    def write_store(name, **tables):
        store = Store(spark, str(tmp_path / name))
        for table_name, rows in tables.items():
            store.write(
                table_name, literal_table(spark, rows, TABLE_SCHEMAS[table_name])
            )
        return store.root

    remove_call = (1, 10, "remove_rating", None, 1, 7, None, None)
    rate_call = (2, 20, "rate", "ann", None, 7, 10.0, None)
    base_dir = write_store(
        "base",
        ratings=[(1, 7, 1e18, 0), (2, 7, 4.0, 0), (3, 7, 3.0, 0)],
        accounts=[("ann", 4, True, 0, ["Drama"])],
        service_calls=[remove_call],
    )
    first_run_dir = str(tmp_path / "first")
    (stats_after_removal,) = changes.statistics_after_changes(
        spark, base_dir, first_run_dir
    ).collect()
    assert (stats_after_removal.n_after, stats_after_removal.avg_after) == (2, 3.5)
    rerun_df = changes.statistics_after_changes(spark, [first_run_dir, base_dir])
    assert sorted_rows(rerun_df) == [(7, 2, 2, 3.5, 3.5)]
    input_dirs = [
        write_store("later", service_calls=[rate_call]),
        first_run_dir,
        base_dir,
    ]
    assert sorted_rows(changes.statistics_after_changes(spark, input_dirs)) == [
        (7, 2, 3, 3.5, 4.0)
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_table_is_probed_once_per_key(spark, tmp_path):
    data_dir = write_tables(tmp_path, generate_edge_case_tables())
    with executed_plans(spark) as plans:
        for _ in range(2):
            lookups.user_rated_movies(spark, data_dir)
    assert len(plans) == len(
        ["accounts by username", "ratings by uid", "ratings by mid"]
    )
