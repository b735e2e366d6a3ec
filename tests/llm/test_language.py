"""Test language identification on synthetic languages, and Viterbi against exhaustive search."""

from itertools import pairwise, product

import numpy as np
import pytest

from reelmatch.llm.language import (
    viterbi_decode,
    fit_language_model,
    identify_languages,
)
from reelmatch.session import literal_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)

ALPHABETS = {"north": "aeiklmnst", "south": "aeobdgrsu", "east": "абвгдеиор"}
LABELLED_SCHEMA = "lang string, text string"


def generate_language_text(language, n_words, seed=99):
    return generate_text(seed, n_words, ALPHABETS[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (name, generate_language_text(name, 400, seed))
        for name in ALPHABETS
        for seed in range(10)
    ]
    rows += [(None, "unlabelled"), ("north", None), ("mute", "123"), ("mute", "")]
    return fit_language_model(
        with_conflicting_columns(literal_table(spark, rows, LABELLED_SCHEMA))
    )


def test_viterbi_finds_best_path():
    lengths = np.array([3, 0, 6, 1, 6, 5, 2, 0])
    scores = np.random.default_rng(0).normal(size=(lengths.sum(), 3))
    labels = viterbi_decode(scores, lengths, 0.8)
    for start, stop in pairwise([0, *np.cumsum(lengths)]):
        path_scores = {
            path: sum(scores[start + i, label] for i, label in enumerate(path))
            - 0.8 * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=stop - start)
        }
        assert tuple(labels[start:stop]) == max(path_scores, key=path_scores.get)


def test_segments_mixed_language_text_into_spans(spark, model):
    north = generate_language_text("north", 60)
    south = "bodug " + generate_language_text("south", 20)
    east = "где"
    loanword_text = f"{north} bodug {north}"
    docs = documents(spark, [f"🙂 {north}. {south}, {east}!", loanword_text])
    mixed_result, loanword_result = (
        row.language for row in sorted(identify_languages(docs, model).collect())
    )
    south_start = len(north) + 4
    east_start = south_start + len(south) + 2
    assert mixed_result.spans == [
        (2, 2 + len(north), "north"),
        (south_start, south_start + len(south), "south"),
        (east_start, east_start + 3, "east"),
    ]
    assert (mixed_result.lang, mixed_result.score) == (
        "north",
        pytest.approx(0.73, abs=0.05),
    )
    assert loanword_result.spans == [(0, len(loanword_text), "north")]


def test_handles_edge_case_rows(spark, model):
    long_text = (
        generate_language_text("north", 100)
        + " "
        + generate_language_text("south", 40_000)
    )
    rows = [(1, None), (2, ""), (3, "12 ... \u0301"), (4, "漢字"), (5, long_text)]
    rows += [(None, generate_language_text("east", 9).upper())] * 2
    docs = with_conflicting_columns(documents(spark, rows, n_partitions=7))
    results = identify_languages(docs, model, output="result").collect()
    assert model.languages == ("east", "north", "south")
    assert_conflicting_columns_preserved(results[0])
    assert to_sorted_tuples(
        (r.doc_id, r.result.lang, round(r.result.score, 1)) for r in results
    ) == [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (4, "east", 0),
        (5, "south", 1),
        *[(None, "east", 1)] * 2,
    ]


def test_handles_empty_tables(spark, model):
    empty_model = fit_language_model(literal_table(spark, [], LABELLED_SCHEMA))
    assert identify_languages(
        documents(spark, ["a"]), empty_model
    ).first().language == ("und", 0, [])
    assert identify_languages(documents(spark, []), model).collect() == []
