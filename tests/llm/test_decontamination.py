"""Test the FM-index and contaminated spans against a brute-force n-gram scan."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmatch.llm.decontamination import decontaminate
from reelmatch.llm.fm_index import FmIndex
from reelmatch.session import literal_table
from tests.llm.brute_force import brute_force_decontaminate
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


@given(
    st.lists(st.integers(1, 4), max_size=150), st.lists(st.integers(1, 4), min_size=1)
)
@settings(max_examples=300, deadline=None)
def test_fm_index_locates_every_occurrence(text, phrase):
    index = FmIndex(np.array(text, int))
    encoded_phrase = np.array([symbol * (symbol in text) for symbol in phrase])
    (start_row,), (count,) = index.search(
        encoded_phrase, np.array([0]), np.array([len(phrase)])
    )
    expected = [i for i in range(len(text)) if text[i : i + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(start_row, start_row + count))) == expected


@pytest.mark.parametrize("shard_bytes, block_bytes", [(2**20, 2**20), (2000, 600)])
def test_spans_match_brute_force_regardless_of_shard_size(
    spark, shard_bytes, block_bytes
):
    rng = random.Random(0)
    passages = [generate_text(seed, 25, "abcéÉ").split() for seed in range(8)]
    items = [(i + 6, " ".join(passage)) for i, passage in enumerate(passages)]
    items += [
        (20, items[0][1]),
        items[1],
        (7, "Short item"),
        (21, "short"),
        (None, "no id here"),
    ]
    items += [(22, None), (23, "?!"), (24, "la " * 12)]

    def sample_excerpt():
        start = rng.randrange(15)
        return rng.choice([" ", ",\n"]).join(rng.choice(passages)[start:][: start + 5])

    rows = [
        (
            i,
            f"🙂 {sample_excerpt()} {generate_text(i, i % 3)} {sample_excerpt().title()}.",
        )
        for i in range(40)
    ]
    rows += [(50, None), (51, ""), (52, "-"), (53, "no id"), (54, "here: No id here!")]
    rows += [(None, "a SHORT item, short")] * 2 + [
        (55, generate_text(0, 40_000) + " la" * 20_000)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    benchmark = with_conflicting_columns(literal_table(spark, items, ITEMS_SCHEMA))
    results = decontaminate(
        docs, benchmark, 10, shard_bytes, block_bytes, "result"
    ).collect()
    assert_conflicting_columns_preserved(results[0])
    assert (
        len(results) == len(rows) and sum(row.result.n_hit > 0 for row in results) > 20
    )
    for row in results:
        assert row.result == brute_force_decontaminate(row.text, items)


def test_handles_empty_tables(spark):
    no_items = literal_table(spark, [], ITEMS_SCHEMA)
    single_item = literal_table(spark, [(1, "a")], ITEMS_SCHEMA)
    assert decontaminate(documents(spark, ["a b"]), no_items).first()[2] == (
        2,
        0,
        [],
        "a b",
        [],
    )
    assert decontaminate(documents(spark, [None]), single_item).first()[2] == (
        0,
        0,
        [],
        None,
        [],
    )
    assert decontaminate(documents(spark, []), single_item).collect() == []
