"""Test exact deduplication (a merge tree of digests) against a plain group-by on text."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reelmatch.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)

LONG_TEXT = generate_text(0, 100_000)
ROWS = [
    *(
        (doc_id, "hot" if doc_id % 3 == 0 else f"text {doc_id % 70}")
        for doc_id in range(300)
    ),
    *[(1000, "repeated row")] * 3,
    *[(None, "hot"), (None, "no id"), (None, "no id"), (1, "same id, other text")],
    *[(-(2**63), None), (2**63 - 1, ""), (400, " "), (401, "Hot")],
    *[(500, LONG_TEXT), (501, LONG_TEXT), (502, LONG_TEXT + ".")],
]


@pytest.mark.parametrize(
    "keep, choose, fan_in", [("smallest", min, 2), ("largest", max, 4)]
)
def test_keeps_one_row_per_distinct_text(spark, no_broadcast, keep, choose, fan_in):
    docs = with_conflicting_columns(documents(spark, ROWS, n_partitions=9))
    results = find_exact_duplicates(docs, keep, fan_in, run_length=50).collect()
    expected = []
    for doc_id, text in ROWS:
        matching_ids = [
            other_id
            for other_id, other_text in ROWS
            if (other_text or "") == (text or "")
        ]
        keep_id = choose(
            (other_id for other_id in matching_ids if other_id is not None),
            default=None,
        )
        expected.append(
            (
                doc_id,
                keep_id,
                len(matching_ids),
                sha256((text or "").encode()).hexdigest(),
            )
        )
    assert to_sorted_tuples(
        (*row[:3], row.text_sha256) for row in results
    ) == to_sorted_tuples(expected)
    assert Counter(row.text_sha256 for row in results if row.kept) == {
        row[3]: 1 for row in expected
    }
    assert all(row.doc_id == row.keep_id for row in results if row.kept)


def test_sha256_collision_does_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda text, bits: lit("0" * 64))
    results = find_exact_duplicates(
        documents(spark, ["a", "b", "a", "b", "c"], 5), fan_in=2
    ).collect()
    assert sorted(row[:2] for row in results) == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 4),
    ]


def test_raises_when_all_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda text, bits: lit("0" * 64))
    monkeypatch.setattr(F, "xxhash64", lambda *columns: lit(0))
    with pytest.raises(RuntimeError, match="share the digest"):
        find_exact_duplicates(documents(spark, ["a", "b"]))


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
