"""Tests that sequence packing places every token exactly once with minimal padding."""

import random
from collections import Counter, defaultdict

from reelmatch.llm.packing import best_fit_decreasing, pack_sequences, training_costs
from reelmatch.session import literal_table
from tests.llm.corpus import to_sorted_tuples, with_conflicting_columns

LENGTHS_SCHEMA = "doc_id long, n_tokens long"


def test_best_fit_decreasing_returns_expected_placements():
    # Cost per token is lowest in a bin of 8. Only 11 needs a bin of 16, which also fits the 5.
    # The 2 fills the space left by the 6, and the bin opened for the 4 is downsized to fit it.
    costs = {4: 6, 8: 8, 16: 20}
    assert best_fit_decreasing([11, 6, 5, 4, 2], costs) == [
        (0, 0, 16),
        (1, 0, 8),
        (0, 11, 16),
        (2, 0, 4),
        (1, 6, 8),
    ]


def test_packs_every_token_exactly_once(spark):
    rng = random.Random(0)
    rows = [(doc_id, 1 + int(rng.lognormvariate(6, 1.2))) for doc_id in range(2000)]
    rows += [(None, 70)] * 1000 + [
        (5, 8192),
        (6, 1_000_000),
        (7, None),
        (8, 0),
        (9, -4),
    ]
    lengths_df = with_conflicting_columns(literal_table(spark, rows, LENGTHS_SCHEMA))
    packed = pack_sequences(lengths_df, pieces_per_shard=1000).collect()

    totals = [(doc_id, max(n_tokens or 0, 0)) for doc_id, n_tokens in rows]
    assert Counter(row[:3] for row in packed) == Counter(
        (doc_id, start, min(8192, total - start))
        for doc_id, total in totals
        for start in range(0, total or 1, 8192)
    )
    sequences = defaultdict(list)
    for row in sorted(packed, key=lambda row: row.position or 0):
        sequences[row.sequence_id].append(row)
    assert sorted(row.doc_id for row in sequences.pop(None)) == [7, 8, 9]
    for chunks in sequences.values():
        ends = [chunk.position + chunk.n_tokens for chunk in chunks]
        assert [chunk.position for chunk in chunks] == [0, *ends[:-1]]
        min_capacity = min(size for size in training_costs() if size >= ends[-1])
        assert {chunk.capacity for chunk in chunks} == {min_capacity}
    total_capacity = sum(chunks[0].capacity for chunks in sequences.values())
    assert sum(total for _, total in totals) / total_capacity > 0.98
    assert len({row.sequence_id >> 32 for row in packed if row.doc_id is None}) > 1

    repartitioned = pack_sequences(
        lengths_df.repartition(5), pieces_per_shard=1000
    ).collect()
    assert to_sorted_tuples(repartitioned) == to_sorted_tuples(packed)


def test_handles_empty_input_and_zero_token_documents(spark):
    assert pack_sequences(literal_table(spark, [], LENGTHS_SCHEMA)).collect() == []
    zero_token_rows = pack_sequences(
        literal_table(spark, [(1, 0)], LENGTHS_SCHEMA)
    ).collect()
    assert zero_token_rows == [(1, 0, 0, None, None, None)]
