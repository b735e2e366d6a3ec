"""Tests for detecting plain and obfuscated PII. All addresses and numbers are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmatch.llm.pii import TRANSDUCERS, find_personal_data, find_spans
from tests.llm.brute_force import find_pii_by_regex
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    to_sorted_tuples,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"a|b.c|@|.|-| |+|(|0|1|25|256|1.2.3|4111 1111|11111111|+49 30".split("|"),
    *"é|４|\u200b|one|two| at | dot |[at]".split("|"),
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)


@given(TEXT_STRATEGY)
@settings(max_examples=2000, deadline=None)
def test_plain_spans_match_regex_reference(text):
    actual = [span[:3] for span in find_spans(text) if not span.disguised]
    assert actual == sorted(find_pii_by_regex(text), key=lambda span: span[1])


@given(TEXT_STRATEGY, st.sampled_from(TRANSDUCERS))
@settings(max_examples=500, deadline=None)
def test_unedited_characters_map_to_source_offsets(text, transducer):
    normalized = transducer(text)
    for offset, character in enumerate(normalized.text):
        start, end = normalized.source_range(offset, offset + 1)
        assert text[start:end] == character or (start, end) in [
            e[2:] for e in normalized.edits
        ]


@pytest.mark.parametrize(
    "kind, disguise",
    [
        ("email", "jo [at] example [dot] org"),
        ("email", "jo dot doe at mail dot example dot org"),
        ("email", "jo(dot)doe@example.org"),
        ("email", "jо＠ехаmple\u200b.org"),
        ("ip", "one nine two dot zero dot two dot seven"),
        ("ip", "192[.]0[.]2[.]7"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "Four-one-one-one 1111 1111 1111"),
        ("phone", "plus vier neun drei null eins zwei drei vier fünf"),
        ("phone", "+1 (555) 010–٩٩٩٩"),
    ],
)
def test_obfuscated_pii_maps_to_source_offsets(kind, disguise):
    prefix = "🙂 Two\u200b fine ｄays; write to: "
    obfuscated_spans = [
        span for span in find_spans(f"{prefix}{disguise}; thanks") if span.disguised
    ]
    assert obfuscated_spans == [(kind, len(prefix), len(prefix + disguise), True)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org",
        "one or two, at the dot of nine",
        "lunch @ 12.30",
        "Привет, сосед.",
    ],
)
def test_ordinary_text_has_no_spans(text):
    assert find_spans(text) == []


def test_redacts_edge_case_rows(spark):
    filler = "a" * 300_000 + " " + "7" * 300_000 + " "
    rows = [
        (1, None),
        (2, ""),
        (None, "two: jo@example.org"),
        *[(3, "at 192.0.2.7!")] * 2,
    ]
    rows.append((4, filler + "jo (at) example.org"))
    actual = find_personal_data(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert_conflicting_columns_preserved(actual[0])
    assert to_sorted_tuples(
        (row.doc_id, len(row.pii.spans), row.pii.redacted) for row in actual
    ) == [
        (1, 0, None),
        (2, 0, ""),
        *[(3, 1, "at [IP]!")] * 2,
        (4, 1, filler + "[EMAIL]"),
        (None, 1, "two: [EMAIL]"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
