"""Test distributed union-find and comparison tiles against brute-force results."""

import random
from collections import Counter

import pytest

from reelmatch.llm.buckets import build_comparison_tiles
from reelmatch.llm.components import LINKS_SCHEMA, connected_components
from reelmatch.session import literal_table
from tests.llm.brute_force import brute_force_components


@pytest.mark.parametrize("links_per_task", [250, 10**6])
def test_finds_components_of_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(1000, 1400), 400)
    edges = [
        *((node, node + 1) for node in range(400)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((-(2**63), leaf) for leaf in range(2000, 2600)),
        *((rng.randrange(3000, 3500), rng.randrange(3000, 3500)) for _ in range(400)),
        (9000, 9000),
        *[(9001, 9002)] * 3,
    ]
    results = connected_components(
        literal_table(spark, edges, LINKS_SCHEMA), links_per_task
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert sorted(row.node for row in results) == sorted(nodes)
    expected = brute_force_components(nodes, edges)
    assert brute_force_components(nodes, results) == expected
    assert len({row.component for row in results}) == len(set(expected.values()))


def test_extra_partitions_do_not_change_components(spark, monkeypatch):
    edges = literal_table(
        spark, [(node, node + 1) for node in range(100)], LINKS_SCHEMA
    )
    original_repartition = type(edges).repartitionByRange
    monkeypatch.setattr(
        type(edges),
        "repartitionByRange",
        lambda df, _, *cols: original_repartition(df, 30, *cols),
    )
    results = connected_components(edges).collect()
    assert len(results) == 101 and len({row.component for row in results}) == 1


def test_empty_graph_has_no_components(spark):
    assert connected_components(literal_table(spark, [], LINKS_SCHEMA)).count() == 0


@pytest.mark.usefixtures("no_broadcast")
def test_splits_skewed_bucket_into_small_tiles_covering_each_pair_once(spark):
    skewed_rows = [(1, item, item % 3 == 0, 1) for item in range(300)]
    unpaired_rows = [(2, 1000, True, 1), (3, 1001, False, 1), (3, 1002, False, 1)]
    schema = "bucket long, item long, is_probe boolean, weight long"
    tiles = build_comparison_tiles(
        literal_table(spark, skewed_rows + unpaired_rows, schema), 20
    ).collect()
    pair_counts = Counter(
        (a, b) for tile in tiles for a in tile.probes for b in tile["items"]
    )
    assert pair_counts == Counter((a, b) for a in range(0, 300, 3) for b in range(300))
    assert max(len(side) for tile in tiles for side in tile) <= 40
