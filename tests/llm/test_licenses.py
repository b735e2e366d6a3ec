"""Test the filtered similarity join against an all-pairs comparison of blocks and templates."""

import random
from fractions import Fraction

import pytest

from reelmatch.llm.licenses import scan_licenses
from tests.llm.brute_force import words
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize("threshold", ["0.5", "0.7", "1"])
def test_filtered_join_matches_brute_force(spark, threshold):
    rng = random.Random(threshold)
    vocabulary = [*generate_text(0, 22).split(), "É", "é", "4"]

    def generate_block():
        weights = [1 / rank for rank in range(2, len(vocabulary) + 2)]
        return ", ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 16)))

    templates = [(f"label {n % 7}", generate_block()) for n in range(25)]
    texts = ["\n".join(generate_block() for _ in range(4)) for _ in range(100)]
    result_df = scan_licenses(
        documents(spark, texts), templates, float(threshold), block_break="\n"
    )
    expected = [
        (doc_id, block_index, template_index, label, overlap / len(template_words))
        for doc_id, text in enumerate(texts)
        for block_index, line in enumerate(text.split("\n"))
        for template_index, (label, template_text) in enumerate(templates)
        if (template_words := set(words(template_text)))
        and (overlap := len(template_words & set(words(line))))
        >= Fraction(threshold) * len(template_words)
    ]
    assert len(expected) > 50
    assert (
        sorted((row.doc_id, *m) for row in result_df.collect() for m in row.matches)
        == expected
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "ALL rights.\nReserved: cc cc-BY"),
        *[(3, "Intro.\nReleased under the\nMIT License.")] * 2,
        (4, generate_text(0, 100_000) + ".\nLicensed under CC BY-NC 4.0."),
        (5, "Released under the sea.\n\nMIT has a license. Écc by"),
    ]
    results = scan_licenses(with_conflicting_columns(documents(spark, rows))).collect()
    assert to_sorted_tuples(
        (
            row.doc_id,
            row.n_words,
            list(map(tuple, row[2])),
            [m.label for m in row.matches],
        )
        for row in results
    ) == [
        (1, 0, [], []),
        (2, 0, [], []),
        *[(3, 6, [], ["mit"])] * 2,
        (4, 100_007, [(100_002, "cc-by")], ["cc-by", "cc-by-nc"]),
        (5, 10, [], []),
        (None, 6, [(0, "reserved"), (4, "cc-by")], []),
    ]


def test_handles_empty_input_and_empty_template_list(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    results = scan_licenses(
        documents(spark, ["cc by"]), templates=[], phrases=[]
    ).collect()
    assert results == [(0, 2, [], [])]
