"""Connected components using distributed union-find."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, coalesce, col, collect_set, explode

from reelmatch.llm.tables import materialize_step
from reelmatch.operators.skew import salted_join
from reelmatch.sources.sizes import n_cores

LINKS_SCHEMA = "a long, b long"
LINKS_PER_TASK = 250_000

_COMPONENTS_SCHEMA = "node long, component long"


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return `node, component` for each node in the edge list `a, b`.

    Each component is identified by one of its nodes. Every task runs union-find on a bounded
    partition of the edges. Sets from different tasks that share a node are connected through their
    roots, and that contracted graph is solved recursively until it fits in one partition. Roots are
    chosen in a new random order at each level, so long chains also shrink by a constant factor.
    Edges of a high-degree node are split across tasks like any others.
    """

    def find_components(graph: DataFrame, level: int) -> DataFrame:
        graph = materialize_step(graph, "links")
        local_union_find = partial(_union_find_partition, seed=level)
        n_tasks = max(
            math.ceil(graph.count() / edges_per_task), 1 if level else n_cores(graph)
        )
        if n_tasks == 1:
            return materialize_step(
                graph.coalesce(1).mapInArrow(local_union_find, _COMPONENTS_SCHEMA),
                "components",
            )
        local_components = graph.repartitionByRange(n_tasks, "a", "b").mapInArrow(
            local_union_find, _COMPONENTS_SCHEMA
        )
        # A node has at most one root in each task.
        nodes = local_components.groupBy("node").agg(
            collect_set("component").alias("roots")
        )
        nodes = materialize_step(
            nodes.withColumn("parent", array_min("roots")), "roots"
        )
        root_edges = nodes.select(col("parent").alias("a"), explode("roots").alias("b"))
        root_components = find_components(
            root_edges.filter("a != b").distinct(), level + 1
        ).toDF("parent", "component")
        # Force a sort-merge join: the contracted graph grows with the edge count, and
        # broadcasting it takes many times its on-disk size.
        joined = salted_join(
            nodes.drop("roots"), root_components.hint("merge"), ["parent"], "left"
        )
        labelled = joined.select(
            "node", coalesce("component", "parent").alias("component")
        )
        return materialize_step(labelled, "components")

    return find_components(edges.select("a", "b"), 0)


def spanning_links(edge_batches: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reduce a task's `(2, n)` edge arrays to spanning forests with the same components."""
    pending, n_pending = [], 0
    for edges in edge_batches:
        pending.append(edges)
        n_pending += edges.shape[1] + 1
        if n_pending >= LINKS_PER_TASK:
            yield _build_spanning_forest(np.hstack(pending))
            pending, n_pending = [], 0
    if pending:
        yield _build_spanning_forest(np.hstack(pending))


def union_find(edges: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of a `(2, n)` edge array and the root of each node."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    order = np.random.default_rng(seed).permutation(len(nodes))
    nodes = nodes[order]
    endpoints = np.argsort(order)[endpoints].reshape(edges.shape)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]


def _build_spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    nodes, roots = union_find(edges)
    return pa.record_batch({"a": roots[nodes != roots], "b": nodes[nodes != roots]})


def _union_find_partition(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    edge_batches = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    if edge_batches:
        nodes, roots = union_find(np.hstack(edge_batches), seed)
        yield pa.record_batch({"node": nodes, "component": roots})
