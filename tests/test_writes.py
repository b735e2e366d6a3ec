"""Test batch processing of synthetic write requests against a sequential replay."""

import random
from functools import reduce

import pyarrow as pa
import pytest

from reelmatch.plans import changes, lookups
from reelmatch.schemas import TABLE_SCHEMAS
from reelmatch.session import literal_table
from reelmatch.sources.store import Store
from tests.comparison import assert_same_rows, physical_plan

USER_NAMES = ["ann", "bob", "cy", "dee", "eve", None]
INITIAL_TABLE_ROWS = {
    "movies": [(mid, f"movie {mid}", *[""] * 8) for mid in (1, 2, 9, 9)],
    "ratings": [(1, 1, 2.0, 5), (1, 1, None, 6), (2, 2, 4.0, None), (8, 9, 1.0, 7)] * 2,
    "movie_tags": [(1, 1, "a", 5), (1, 1, "a", 5), (2, 2, None, 6), (8, 9, "b", 7)],
    "accounts": [
        ("ann", 1, True, 0, None),
        ("bob", 2, False, 0, ["x"]),
        ("zed", 2, True, 0, None),
    ],
}


def uid_of(name):
    return reduce(lambda acc, char: 31 * acc + ord(char), name, 0)


def generate_random_calls(seed):
    rng = random.Random(seed)
    routes = ["rate"] * 6 + [
        "newtag",
        "pref",
        "register",
        "remove_rating",
        "remove_tag",
    ] * 3
    return [
        (
            seq,
            1000 * rng.randrange(150),
            rng.choice([*routes, "remove_user", "info"]) if seq else "remove_movie",
            rng.choice(USER_NAMES + ["ann"] * 3),
            rng.choice([1, 2, None, *map(uid_of, USER_NAMES[:3])]),
            rng.choice([1, 2, 3, 4, None]) if seq else 1,
            rng.choice([2.0, 7.0, 9.0, None]),
            rng.choice(["a", "b", "a,c", None]),
        )
        for seq in range(400)
    ]


def replay_calls_sequentially(calls):
    """Return the final rows of the four tables and the `seq` of each rejected call."""
    movies, ratings, tags = (
        list(INITIAL_TABLE_ROWS[name]) for name in ("movies", "ratings", "movie_tags")
    )
    accounts = {name: fields for name, *fields in INITIAL_TABLE_ROWS["accounts"]}
    rejected_seqs = []
    for seq, ts_ms, route, name, uid, mid, score, arg in sorted(
        calls, key=lambda call: call[1::-1]
    ):
        required = {"rate": [mid, score], "newtag": [mid, arg], "pref": [arg]}.get(
            route
        )
        account = accounts.get(name)
        if (
            required
            and None in [account, *required]
            or route == "register"
            and (account or not name)
        ):
            rejected_seqs.append(seq)
        elif route == "register":
            accounts[name] = [uid_of(name), True, ts_ms, []]
        elif route == "pref":
            accounts[name] = [
                account[0],
                False,
                account[2],
                (account[3] or []) + arg.split(","),
            ]
        elif route == "rate":
            rating_key = (account[0], mid)
            timestamps = [row[3] for row in ratings if row[:2] == rating_key] or [
                ts_ms // 1000
            ]
            ratings = [row for row in ratings if row[:2] != rating_key]
            ratings += [(*rating_key, score / 2, ts) for ts in timestamps]
        elif route == "newtag":
            tags.append((account[0], mid, arg, ts_ms // 1000))
        elif route == "remove_user":
            accounts.pop(name, None)
        elif route == "remove_movie":
            movies = [row for row in movies if row[0] != mid]
        elif route == "remove_rating":
            ratings = [row for row in ratings if row[:2] != (uid, mid)]
        elif route == "remove_tag" and arg:
            tags = [row for row in tags if row[:3] != (uid, mid, arg)]
    rows = [("movies", None, *row[:2]) for row in movies]
    rows += [("ratings", uid, mid, None, score, ts) for uid, mid, score, ts in ratings]
    rows += [("movie_tags", uid, mid, tag, None, ts) for uid, mid, tag, ts in tags]
    for name, (uid, is_first, ts_ms, genres) in accounts.items():
        rows.append(("accounts", uid, None, name, None, ts_ms, is_first, genres))
    return rows, sorted(rejected_seqs)


@pytest.mark.parametrize(("seed", "chunk_size"), [(0, 7), (1, 1000)])
def test_batch_writes_match_sequential_replay(
    spark, tmp_path, monkeypatch, seed, chunk_size
):
    monkeypatch.setattr("reelmatch.operators.ranking.ROWS_PER_CHUNK", chunk_size)
    store = Store(spark, str(tmp_path / "in"))
    output_dir = str(tmp_path / "out")
    calls = generate_random_calls(seed)
    for name, rows in (INITIAL_TABLE_ROWS | {"service_calls": calls}).items():
        store.write(name, literal_table(spark, rows, TABLE_SCHEMAS[name]))

    result = changes.service_writes_job(spark, store.root, output_dir).toArrow()
    rows, rejected_seqs = replay_calls_sequentially(calls)
    expected_records = [dict(zip(result.column_names, row)) for row in rows]
    assert_same_rows(result, pa.Table.from_pylist(expected_records, result.schema))
    quarantined_calls = spark.read.parquet(
        f"{output_dir}/quarantine/write_calls.parquet"
    ).collect()
    assert sorted(call.seq for call in quarantined_calls) == rejected_seqs

    layers = [output_dir, store.root]
    assert_same_rows(changes.service_writes_job(spark, layers).toArrow(), result)
    plan = physical_plan(lookups.movie_info_lookup(spark, layers))
    # Partition pruning limits every scan except the requests scan to a single bucket.
    assert (
        plan.count("PartitionFilters: [isnotnull(bucket")
        == plan.count("Location: ") - 1
        > 1
    )
