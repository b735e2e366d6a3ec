"""Task-local candidate pruning using exact cone bounds on dot products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_QUERIES_PER_AXIS = 2048
_KMEANS_ITERATIONS = 8
# Bin width, in radians, for the angle between an item and an axis. Items in a bin share a bound.
_RING_WIDTH = 1 / 256
# Exceeds the rounding error of a bound, relative to the product of the two norms.
_TOLERANCE = 1e-6


def group_queries_by_cone(
    queries: np.ndarray, thresholds: np.ndarray, items: np.ndarray, group_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield groups of up to `group_size` query indices, each with a mask of candidate items.

    An item is a candidate if its dot product with a query in the group may reach that query's
    threshold. The queries in a group lie in a cone around an axis. The angle between a query and an
    item is at least the difference of their angles to that axis (Ram and Gray, 2012), which gives a
    minimum item norm for each angle. Squared norms must not overflow.
    """
    query_norms = _lengths(queries)
    item_norms = _lengths(items)
    unit_queries = queries / query_norms[:, None]
    scaled_thresholds = thresholds / query_norms
    axes, labels = _spherical_kmeans(unit_queries)
    for cluster in np.unique(labels):
        members = np.flatnonzero(labels == cluster)
        query_angles = _cosines_to_angles(unit_queries[members] @ axes[cluster])
        item_angles = _cosines_to_angles(items @ axes[cluster] / item_norms)
        item_bins = ((item_angles - item_angles.min()) / _RING_WIDTH).astype(int)
        bin_starts = item_angles.min() + np.arange(item_bins.max() + 1) * _RING_WIDTH
        # Queries with a similar gap between typical score and threshold have similar candidates.
        typical_scores = item_norms.mean() * np.cos(item_angles.mean() - query_angles)
        order = np.argsort(typical_scores - scaled_thresholds[members])
        for group in np.split(order, range(group_size, len(members), group_size)):
            rows = members[group]
            if scaled_thresholds[rows].min() <= 0:
                yield rows, np.ones(len(items), bool)
                continue
            cosines = (
                np.cos(np.maximum(bin_starts - query_angles[group, None], 0))
                + _TOLERANCE
            )
            yield rows, (cosines / scaled_thresholds[rows, None]).max(axis=0)[
                item_bins
            ] * item_norms >= 1


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(np.vecdot(vectors, vectors), np.finfo(float).tiny))


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _spherical_kmeans(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means on unit vectors. Return unit centroids and each row's cluster label."""
    centroids = np.zeros_like(vectors[::_QUERIES_PER_AXIS])
    sums = vectors[::_QUERIES_PER_AXIS]
    centroids[:, 0] = 1
    for _ in range(_KMEANS_ITERATIONS):
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > _TOLERANCE)
        labels = (vectors @ centroids.T).argmax(axis=1)
        sums = np.array(
            [vectors[labels == i].sum(axis=0) for i in range(len(centroids))]
        )
    return centroids, labels
