"""Tests for full-table queries on the sample corpus against SQL and brute-force references."""

import zlib
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

from reelmatch.llm import queries, queries_sql
from tests.comparison import assert_same_rows
from tests.llm.brute_force import (
    find_pii_by_regex,
    brute_force_decontaminate,
    brute_force_clusters,
    hamming_distance,
    fingerprint,
    jaccard,
    n_tokens,
    decode_and_check_dialogues,
    shingles,
)


def read_sorted_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return sorted(zip(*(table[column].to_pylist() for column in columns)))


def digest(parts):
    return sha256(",".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(small_dir):
    return dict(read_sorted_rows(small_dir, "documents", "doc_id", "text"))


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_dedup, queries_sql.EXACT_COPY_GROUPS),
        (queries.license_scan, queries_sql.LICENSE_PHRASE_COUNTS),
    ],
    ids=["exact_dedup", "license_scan"],
)
def test_results_match_reference_sql(spark, medium_dir, query, statement):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{medium_dir}/documents.parquet")
        )
        expected = connection.sql(statement).to_arrow_table()
    assert_same_rows(
        query(spark, medium_dir).select(expected.column_names).toArrow(), expected
    )


def test_line_dedup(spark, small_dir, texts):
    line_shingles = {
        (doc_id, line_no): shingles(line.strip(" "))
        for doc_id, text in texts.items()
        for line_no, line in enumerate(text.split("\n"))
        if line.strip()
    }
    clusters = brute_force_clusters(
        line_shingles,
        lambda a, b: 0.8 <= len(a) / len(b) <= 1.25 and jaccard(a, b) >= 0.8,
    )
    rows = queries.line_dedup(spark, small_dir).collect()
    removed = {
        (row.doc_id, line.line_no): line[1:] for row in rows for line in row.removed
    }
    assert removed == {
        key: canonical_key
        for key, canonical_key in clusters.items()
        if key != canonical_key
    }
    assert len(rows) == len(texts) and sum(row.n_removed for row in rows) == len(
        removed
    )


def test_personal_data(spark, small_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = sorted(find_pii_by_regex(text), key=lambda span: span[1])
        kinds = [kind for kind, *_ in spans]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = map(kinds.count, ["email", "ip", "card", "phone"])
        expected.append(
            (doc_id, *counts, digest(serialized_spans), ",".join(serialized_spans), 0)
        )
    assert sorted(queries.personal_data(spark, small_dir).collect()) == expected


def test_simhash_near_dedup(spark, small_dir, texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    cluster_ids = brute_force_clusters(
        fingerprints, lambda a, b: hamming_distance(a, b) <= 3
    )
    assert sorted(queries.simhash_near_dedup(spark, small_dir).collect()) == [
        (doc_id, f"{value % 2**64:016x}", cluster_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]


def test_language_id_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = dict(read_sorted_rows(medium_dir, "documents", "doc_id", "lang"))
    rows = queries.language_id(spark, medium_dir).collect()
    held_out = {row.doc_id: row.lang_pred for row in rows if row.held_out}
    assert set(held_out) == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert sum(
        labels[doc_id] == predicted for doc_id, predicted in held_out.items()
    ) >= 0.97 * len(held_out)
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)


def test_token_counts(spark, small_dir, texts):
    assert sorted(queries.token_counts(spark, small_dir).collect()) == [
        (doc_id, len(text.encode()), n_tokens(text), n_tokens(text) > 512)
        for doc_id, text in texts.items()
    ]


def test_benchmark_decontamination(spark, small_dir, texts):
    items = read_sorted_rows(small_dir, "benchmark", "item_id", "text")
    expected = []
    for doc_id, text in texts.items():
        n_words, n_matched, item_ids, _, spans = brute_force_decontaminate(text, items)
        expected.append(
            (
                doc_id,
                n_words,
                n_matched,
                len(item_ids),
                digest(item_ids),
                n_matched > 0,
                spans,
            )
        )
    assert any(row[5] for row in expected)
    assert (
        sorted(queries.benchmark_decontamination(spark, small_dir).collect())
        == expected
    )


def test_best_fit_packing(spark, small_dir, texts):
    token_totals_df = (
        queries.best_fit_packing(spark, small_dir).groupBy("doc_id").sum("n_tokens")
    )
    assert dict(token_totals_df.collect()) == {
        doc_id: n_tokens(text) for doc_id, text in texts.items()
    }


def test_chat_formatting(spark, small_dir):
    turns = read_sorted_rows(
        small_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert decode_and_check_dialogues(
        queries.chat_formatting(spark, small_dir).collect()
    ) == {
        (conv_id, role): [turn[2:] for turn in turns if turn[0] == conv_id]
        for conv_id, _, role, _ in turns
        if role != "system"
    }
