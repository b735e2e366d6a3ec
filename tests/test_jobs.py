"""Tests for job outputs, failure handling, reruns and chaining."""

import json
from pathlib import Path

import pytest

from reelmatch import cli
from reelmatch.plans import (
    changes,
    lists,
    statistics,
    statistics_sql,
)
from reelmatch.sources import clustered
from reelmatch.sources.clustered import write_clustered
from reelmatch.sources.folders import Folder
from reelmatch.sources.scratch import LoopCheckpoint, materialize
from reelmatch.sources.store import Store
from tests.comparison import (
    assert_same_rows,
    physical_plan,
    run_sql,
    sorted_rows,
    text_lines,
)
from tests.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture
def delivery(tmp_path):
    """Return a directory of three synthetic CSVs; the last rating line is deliberately malformed."""
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "movies.csv").write_bytes(b"7^ Harbor Lights ^^^^^^Drama^^\r\n")
    (input_dir / "ratings.csv").write_bytes(
        b"4^7^3.5^1300000000^extra\r\n4^7^3,5^1300000000"
    )
    (input_dir / "tags.csv").write_bytes(b"4,7, slow burn ,1300000100\n")
    return str(input_dir)


def test_job_refuses_to_overwrite_input(spark, odd_dir):
    with pytest.raises(ValueError, match="input folder"):
        changes.delete_by_keys(spark, odd_dir, f"file://{odd_dir}/")


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    (path,) = materialize(spark.range(0, 1, 1, 1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        Folder(spark, path)
        .qualified()
        .startswith(Folder(spark, checkpoint_dir).qualified())
    )


@pytest.mark.parametrize("max_pushed", [0, 1])
def test_single_key_lookup_prunes_buckets(
    spark, odd_dir, tmp_path, monkeypatch, max_pushed
):
    monkeypatch.setattr("reelmatch.sources.clustered.MAX_PUSHED_KEYS", max_pushed)
    ratings_df = Store(spark, odd_dir).read("ratings")
    table = write_clustered(
        ratings_df, Folder(spark, str(tmp_path)), ["uid", "mid"], n_buckets=16
    )
    user_ratings_df = table.read_keys(spark.createDataFrame([(1,)], "uid int"))
    assert_same_rows(
        user_ratings_df.toArrow(), run_sql("FROM ratings WHERE uid = 1", odd_dir)
    )
    assert "PartitionFilters: [isnotnull(bucket" in physical_plan(user_ratings_df)
    assert ("EqualTo(uid,1)" in physical_plan(user_ratings_df)) == bool(max_pushed)


def test_lookup_scan_size_does_not_scale_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(clustered._PAGE_OPTIONS, "parquet.page.row.count.limit", "100")
    monkeypatch.setattr(clustered, "_BYTES_PER_LOOKUP", 100)

    def count_scanned_rows(n_users):
        pairs_df = spark.range(0, 4 * n_users, 1, 1).selectExpr(
            "id DIV 4 AS uid", "id AS mid"
        )
        table = write_clustered(
            pairs_df, Folder(spark, f"{tmp_path}/{n_users}"), ["uid"], n_buckets=6
        )
        matched_df = table.read_keys(
            spark.range(0, n_users, n_users // 1200).toDF("uid")
        )
        assert len(matched_df.collect()) == 4 * 1200
        scans = matched_df._jdf.queryExecution().executedPlan().collectLeaves()
        return sum(
            scans.apply(i).longMetric("numOutputRows").value()
            for i in range(scans.size())
        )

    assert count_scanned_rows(1_200_000) < 1.3 * count_scanned_rows(120_000)


def test_rating_submission_is_idempotent(spark, odd_dir, tmp_path):
    first_result = changes.rating_submission_job(
        spark, odd_dir, str(tmp_path / "1")
    ).toArrow()
    rerun_df = changes.rating_submission_job(spark, odd_dir, str(tmp_path / "1"))
    assert_same_rows(rerun_df.toArrow(), first_result)
    reapplied_df = changes.rating_submission_job(spark, [str(tmp_path / "1"), odd_dir])
    assert_same_rows(
        reapplied_df.drop("outcome").toArrow(), first_result.drop("outcome")
    )

    log_lines = sorted(text_lines(tmp_path / "1" / "rating_log"))
    events = changes.emit_rating_events(spark, odd_dir).collect()
    assert log_lines == sorted(event.line for event in events)
    quarantined_df = spark.read.parquet(
        str(tmp_path / "1" / "quarantine" / "rate_calls.parquet")
    )
    n_calls = run_sql("FROM service_calls WHERE route = 'rate'", odd_dir).num_rows
    assert quarantined_df.count() + len(log_lines) == n_calls


def test_incremental_recent_ratings_match_single_batch(spark, odd_dir, tmp_path):
    calls = generate_edge_case_tables()["service_calls"]
    input_dirs = [odd_dir]
    for run, batch in enumerate([calls[::2], calls[1::2], calls[::3]]):
        input_dirs.insert(
            0, write_tables(tmp_path / f"calls{run}", {"service_calls": batch})
        )
        changes.rating_submission_job(spark, input_dirs, str(tmp_path / f"out{run}"))
        input_dirs.insert(0, str(tmp_path / f"out{run}"))
    changes.rating_submission_job(spark, odd_dir, str(tmp_path / "at_once"))
    incremental, single_batch = (
        run_sql("FROM recent_ratings", tmp_path / name) for name in ("out2", "at_once")
    )
    assert_same_rows(incremental, single_batch)


@pytest.mark.parametrize(
    ("job", "counter"),
    [
        (changes.tag_submission_job, "n_added"),
        (changes.update_preferences_job, "n_calls"),
    ],
)
def test_rerun_on_own_output_is_idempotent(spark, odd_dir, tmp_path, job, counter):
    first_run_df = job(spark, odd_dir, str(tmp_path))
    rerun_df = job(spark, [str(tmp_path), odd_dir])
    assert_same_rows(
        rerun_df.drop(counter).toArrow(), first_run_df.drop(counter).toArrow()
    )
    assert rerun_df.filter(f"{counter} > 0").isEmpty()


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir"])
def test_activity_estimates_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact = run_sql(statistics_sql.EXACT_ACTIVITY, data_dir).to_pylist()
    estimates = sorted_rows(statistics.approx_active_users_and_movies(spark, data_dir))
    for estimate, expected in zip(
        estimates, sorted(tuple(row.values()) for row in exact), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.03)


def test_loop_keeps_only_latest_checkpoint(spark):
    checkpoint = LoopCheckpoint()
    first_df = checkpoint.save(spark.range(1))
    first_files = first_df.inputFiles()
    second_df = checkpoint.save(first_df.selectExpr("id + 1 AS id"))
    assert not any(Folder(spark, path).exists() for path in first_files)
    assert sorted_rows(second_df) == [(1,)]


def test_registration_rerun_creates_no_duplicate_accounts(spark, odd_dir, tmp_path):
    first_run_df = changes.user_registration_job(spark, odd_dir, str(tmp_path))
    rerun_df = changes.user_registration_job(spark, [str(tmp_path), odd_dir])
    assert not first_run_df.filter("accepted").isEmpty()
    assert rerun_df.filter("accepted").isEmpty()


def test_cli_passes_stream_settings(spark, odd_dir, tmp_path, capsys):
    command = [
        "stream_parse_rating_events",
        "--data-dir",
        odd_dir,
        "--output-dir",
        str(tmp_path),
    ]
    cli.run(spark, cli.build_parser().parse_args([*command, "--start", "5000"]))
    stdout = capsys.readouterr().out
    assert "status" in stdout
    assert "ok" not in stdout
