"""A kd-tree with vectorised batch queries."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class _Split(NamedTuple):
    axis: int
    cut: float
    below: "_Split | int"
    above: "_Split | int"


class KdTree:
    """A kd-tree that splits at the median of the widest axis.

    ``leaves`` holds the row indices of the points in each leaf. The leaf regions cover the whole
    space, so a tree built on a sample can assign any point to a leaf.
    """

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        self.leaves: list[np.ndarray] = []
        self.root = self._grow(points, np.arange(len(points)), leaf_size)

    def _grow(
        self, points: np.ndarray, rows: np.ndarray, leaf_size: int
    ) -> _Split | int:
        if (
            len(rows) <= leaf_size
            or not (spreads := np.ptp(points[rows], axis=0)).any()
        ):
            self.leaves.append(rows)
            return len(self.leaves) - 1
        axis = int(spreads.argmax())
        middle = len(rows) // 2
        rows = rows[np.argsort(points[rows, axis], kind="stable")]
        children = [
            self._grow(points, half, leaf_size)
            for half in (rows[:middle], rows[middle:])
        ]
        return _Split(axis, float(points[rows[middle], axis]), *children)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf index, breaking ties on region boundaries deterministically."""
        leaf_indices = np.empty(len(points), np.int64)
        for leaf, rows in self.within(points, np.zeros(len(points))):
            leaf_indices[rows] = leaf
        return leaf_indices

    def within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(leaf, rows)`` for each leaf within the search radius of ``points[rows]``."""
        stack = [(self.root, np.arange(len(points)), np.zeros_like(points))]
        while stack:
            node, rows, axis_dists = stack.pop()
            if isinstance(node, int):
                yield node, rows
                continue
            split_offset = points[rows, node.axis] - node.cut
            for child, signed_dist in (
                (node.below, split_offset),
                (node.above, -split_offset),
            ):
                child_dists = axis_dists.copy()
                child_dists[:, node.axis] = np.maximum(
                    axis_dists[:, node.axis], signed_dist
                )
                in_range = (
                    np.einsum("ij,ij->i", child_dists, child_dists)
                    <= squared_radii[rows]
                )
                if in_range.any():
                    stack.append((child, rows[in_range], child_dists[in_range]))
