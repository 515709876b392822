"""A balanced kd-tree for low-dimensional points, with incremental nearest-neighbour search."""

from collections.abc import Callable, Iterator

import numpy as np

_LEAF_POINTS = 128
_BATCH_GROWTH = 16


class KdTree:
    """Partitions the space into ``2**depth`` boxes by splitting ``points`` at the median of the highest-variance axis."""

    def __init__(self, points: np.ndarray, depth: int):
        self._depth = depth
        self._axes = np.zeros(2**depth, int)
        self._cuts = np.zeros(2**depth)
        lower, upper = (
            np.full((2 ** (depth + 1), points.shape[1]), bound)
            for bound in (-np.inf, np.inf)
        )
        subsets = {1: points}
        for node in range(1, 2**depth):
            subset = subsets.pop(node)
            axis = self._axes[node] = subset.var(axis=0).argmax() if len(subset) else 0
            split = self._cuts[node] = (
                np.median(subset[:, axis]) if len(subset) else 0.0
            )
            subsets[2 * node], subsets[2 * node + 1] = (
                subset[subset[:, axis] <= split],
                subset[subset[:, axis] > split],
            )
            lower[2 * node : 2 * node + 2], upper[2 * node : 2 * node + 2] = (
                lower[node],
                upper[node],
            )
            upper[2 * node, axis], lower[2 * node + 1, axis] = min(
                split, upper[node, axis]
            ), max(split, lower[node, axis])
        self._lower = lower[2**depth :]
        self._upper = upper[2**depth :]

    def __len__(self) -> int:
        return 2**self._depth

    def box_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf box that contains each point."""
        nodes = np.ones(len(points), int)
        for _ in range(self._depth):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self._axes[nodes]] > self._cuts[nodes]
            )
        return nodes - len(self)

    def gaps(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from a point to each leaf box."""
        return squared_norms(np.clip(point, self._lower, self._upper) - point)


class PointTree:
    """Nearest-neighbour index that groups points by kd-tree leaf."""

    def __init__(self, points: np.ndarray):
        self._tree = KdTree(points, (len(points) // _LEAF_POINTS).bit_length())
        self._points = points
        self._norms = squared_norms(points)
        leaves = self._tree.box_of(points)
        self._members = np.split(
            np.argsort(leaves, kind="stable"),
            np.bincount(leaves, None, len(self._tree)).cumsum(),
        )

    def nearest_first(
        self, query: np.ndarray, max_distance: Callable[[], float], batch: int
    ) -> Iterator[np.ndarray]:
        """Yield the indices of points within the squared distance ``max_distance()``, which may shrink between batches.

        Leaves are visited nearest first, and a point is yielded once no unvisited leaf can contain a nearer one.
        The batch size starts at ``batch`` points and grows geometrically.
        """
        leaf_distances = self._tree.gaps(query)
        unvisited = np.argsort(leaf_distances)
        indices, distances = np.zeros(0, int), np.zeros(0)
        while len(
            unvisited := unvisited[leaf_distances[unvisited] <= max_distance()]
        ) or len(indices):
            to_visit, unvisited = np.split(unvisited, [batch])
            if len(to_visit):
                new_indices = np.concatenate(
                    [self._members[leaf] for leaf in to_visit.tolist()]
                )
                new_distances = self._norms.take(new_indices) + (
                    query @ query - self._points.take(new_indices, axis=0) @ (2 * query)
                )
                in_range = np.flatnonzero(new_distances <= max_distance())
                indices = np.append(indices, new_indices.take(in_range))
                distances = np.append(distances, new_distances.take(in_range))
            cutoff = min(
                max_distance(),
                leaf_distances[unvisited[0]] if len(unvisited) else np.inf,
            )
            if len(distances) > batch:
                cutoff = min(cutoff, np.partition(distances, batch)[batch])
            if len(ready := np.flatnonzero(distances <= cutoff)):
                yield indices.take(ready)
            pending = np.flatnonzero(
                (distances > cutoff) & (distances <= max_distance())
            )
            indices = indices.take(pending)
            distances = distances.take(pending)
            batch = _BATCH_GROWTH * batch


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)
