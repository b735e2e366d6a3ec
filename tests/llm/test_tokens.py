"""Tests for token counts against the reference tokenizer library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmatch.llm.tokens import DEFAULT_TOKENIZER, BytePairMerges, count_tokens
from tests.llm.brute_force import TOKENIZER_FOLDER, n_tokens
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

MERGES = BytePairMerges.from_file(TOKENIZER_FOLDER / DEFAULT_TOKENIZER)
TEXT_FRAGMENTS = [
    *" \n\t \x1c'stmdS1².!é漢🙂\x00",
    *["  ", "re", "ve", "ll", "aaa", " the", "====", "<|endoftext|>", "<|endof"],
]


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
@settings(max_examples=1000, deadline=None)
def test_counts_match_reference_tokenizer(texts):
    assert MERGES.count(pa.array(texts)).to_pylist() == list(map(n_tokens, texts))


def test_counts_tokens_in_edge_case_rows(spark):
    long_texts = [
        generate_text(0, 60_000),
        "a" * 300_001,
        generate_text(1, 20_000, "acgt").replace(" ", ""),
    ]
    rows = [(1, None), (2, ""), *[(None, "It's  fine")] * 2, *enumerate(long_texts, 3)]
    actual = count_tokens(with_conflicting_columns(documents(spark, rows))).collect()
    assert_conflicting_columns_preserved(actual[0])
    assert len(actual) == len(rows)
    assert [row.n_tokens for row in actual] == [n_tokens(row.text) for row in actual]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, [])).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairMerges.from_file(TOKENIZER_FOLDER / "word_bpe_49k.json")
