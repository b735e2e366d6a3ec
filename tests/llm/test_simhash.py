"""Tests for SimHash connected components against a brute-force all-pairs comparison."""

import random

import pytest

from reelmatch.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    near_duplicates,
)
from reelmatch.session import literal_table
from tests.llm.brute_force import (
    brute_force_clusters,
    hamming_distance,
    fingerprint,
    brute_force_components,
    to_signed_int64,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize("max_distance, tile_size", [(3, 8), (1, 1024), (4, 1024)])
def test_linked_components_match_brute_force(
    spark, no_broadcast, max_distance, tile_size
):
    rng = random.Random(max_distance)

    def flip_random_bits(value, n_bits):
        return to_signed_int64(
            value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))
        )

    fingerprints = {0, 1, -1, -(2**63)}
    for _ in range(400):
        value = to_signed_int64(rng.getrandbits(64))
        fingerprints |= {
            value,
            flip_random_bits(value, rng.randint(max_distance, max_distance + 1)),
        }
    fingerprints |= {flip_random_bits(value, rng.randint(1, 4)) for _ in range(300)}
    fingerprints_df = literal_table(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = link_similar_fingerprints(
        fingerprints_df, max_distance, tile_size
    ).collect()
    expected = brute_force_clusters(
        {v: v for v in fingerprints},
        lambda a, b: hamming_distance(a, b) <= max_distance,
    )
    assert brute_force_components(fingerprints, edges) == expected


def test_assigns_fingerprint_and_min_doc_id_of_component(spark):
    long_text = generate_text(0, 30_000)
    texts = [
        f"{generate_text(seed % 5, 600)} {generate_text(seed, seed % 4)}"
        for seed in range(30)
    ]
    texts += [None, "", " \t\x0b", "One", "one  TWO", "one two\x0cthree four", "É é x"]
    texts += [long_text, long_text + " more"]
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    expected = brute_force_clusters(
        fingerprints, lambda a, b: hamming_distance(a, b) <= 3
    )
    actual = near_duplicates(
        with_conflicting_columns(documents(spark, texts))
    ).collect()
    assert sorted(actual) == [
        (doc_id, fingerprints[doc_id], expected[doc_id]) for doc_id in fingerprints
    ]
    assert len(set(expected.values())) < len(set(fingerprints.values()))


def test_keeps_exactly_one_row_per_component(spark):
    a, b, c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (None, a),
        (5, a),
        (5, a),
        (7, a),
        (None, b),
        (None, b),
        (5, c),
        (8, None),
        (9, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs_df).collect()
    assert_conflicting_columns_preserved(deduplicated[0])
    assert to_sorted_tuples(row[:2] for row in deduplicated) == to_sorted_tuples(
        [(5, a), (None, b), (5, c), (8, None)]
    )
    components = near_duplicates(docs_df).drop("fingerprint").collect()
    assert to_sorted_tuples(components) == to_sorted_tuples(
        [
            (None, 5),
            (5, 5),
            (5, 5),
            (7, 5),
            (None, None),
            (None, None),
            (5, 5),
            (8, 8),
            (9, 8),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).collect() == []
