"""Test line deduplication against an all-pairs comparison of lines."""

import random

import pyarrow as pa
import pytest

from reelmatch.llm.line_dedup import deduplicate_lines
from reelmatch.llm.minhash import LshConfig, ShingleSets, compute_band_keys
from tests.llm.brute_force import brute_force_clusters, jaccard, shingles
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)


def add_typos(line, n_typos, rng):
    """Return a synthetic near-duplicate of `line` with `n_typos` random character substitutions."""
    characters = list(line)
    for i in rng.sample(range(len(line)), n_typos):
        characters[i] = rng.choice("XYZé🙂")
    return "".join(characters)


@pytest.mark.parametrize("tile_size", [8, 1024])
def test_duplicate_clusters_match_brute_force(spark, no_broadcast, tile_size):
    rng = random.Random(1)
    lines = [generate_text(seed, 15) for seed in range(60)] + [
        "ok",
        "Home | About",
    ] * 10
    lines += [add_typos(lines[0], rng.randint(0, 4), rng) for _ in range(80)]
    lines += [add_typos(line, rng.randint(1, 3), rng) for line in lines[1:40]]
    for _ in range(15):
        lines.append(add_typos(lines[-1], 1, rng))
    rng.shuffle(lines)
    lines_by_pos = {divmod(i, 5): line for i, line in enumerate(lines)}
    texts = ["\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)]
    shingle_sets = {pos: shingles(line) for pos, line in lines_by_pos.items()}
    canonical_pos = brute_force_clusters(
        shingle_sets, lambda a, b: jaccard(a, b) >= 0.8
    )

    results = deduplicate_lines(
        documents(spark, texts), LshConfig(recall=0.99999), tile_size
    ).collect()
    removed = [
        (row.doc_id, *line) for row in results for line in row.deduplicated.removed
    ]
    assert sorted(removed) == [
        (*pos, *kept_pos) for pos, kept_pos in canonical_pos.items() if pos != kept_pos
    ]
    for row in results:
        kept_lines = [
            line
            for pos, line in lines_by_pos.items()
            if pos[0] == row.doc_id and canonical_pos[pos] == pos
        ]
        assert row.deduplicated.text == "\n".join(kept_lines)


@pytest.mark.parametrize("n_words, n_typos", [(9, 1), (40, 5), (200, 26)])
def test_default_lsh_bands_find_pairs_just_above_threshold(n_words, n_typos):
    rng = random.Random(2)
    lines = [generate_text(seed, n_words) for seed in range(1500)]
    pairs = [(line, add_typos(line, n_typos, rng)) for line in lines]
    pairs = [
        (a, b) for a, b in pairs if 0.8 <= jaccard(shingles(a), shingles(b)) < 0.83
    ]
    left_keys, right_keys = (
        compute_band_keys(pa.array(side), LshConfig())[1] for side in zip(*pairs)
    )
    assert len(pairs) > 300
    assert (left_keys == right_keys).any(axis=1).mean() >= 0.98
    assert not (left_keys[1:] == right_keys[:-1]).any()


def test_jaccard_similarity_is_exact():
    lines = ["aaaaaaaaab", "aaaaa", "abcdefgh🙂", "abcdefghi", "zzzzzz"]
    shingle_sets = ShingleSets(pa.array(lines), 5)
    for i, line in enumerate(lines):
        expected = [jaccard(shingles(line), shingles(other)) for other in lines]
        assert shingle_sets.jaccard(i, 0, len(lines)).tolist() == expected


def test_handles_edge_case_rows(spark):
    long_line = generate_text(3, 60_000)
    repeated_lines = "again\n" * 50_000
    rows = [
        (None, "shared line\nonly without id"),
        (1, None),
        (2, ""),
        (3, "\n \nshared line\n\n  shared line \n \nabcdefghijkl"),
        (4, "twice\nshared line"),
        (4, "twice\nshared line"),
        (4, "same id\ntwice as long"),
        (5, "shared line"),
        (6, long_line),
        (7, long_line + "!\n" + repeated_lines),
        (8, "abcdefghijklmn"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    results = deduplicate_lines(docs, output="result").collect()
    assert_conflicting_columns_preserved(results[0])
    assert to_sorted_tuples(
        (row.doc_id, *row.result[:2]) for row in results
    ) == to_sorted_tuples(
        [
            (None, "only without id", 2),
            (1, None, 0),
            (2, "", 0),
            (3, "\n \nshared line\n\n \nabcdefghijkl", 7),
            (4, "twice", 2),
            (4, "twice", 2),
            (4, "same id\ntwice as long", 2),
            (5, "", 1),
            (6, long_line, 1),
            (7, "again\n", 50_002),
            (8, "", 1),
        ]
    )


def test_handles_empty_input(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []


def test_lsh_config_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="recall"):
        LshConfig(threshold=0.1, n_bands=2)
