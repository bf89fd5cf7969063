"""Task-local nearest-neighbour search over blocks of nearby points, using NumPy."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BLOCK_POINTS = 64


class Cut(NamedTuple):
    """A k-d tree node that splits ``axis`` at the value ``at``. Each child is a node or a leaf id."""

    axis: int
    at: float
    below: "Cut | int"
    above: "Cut | int"


def build_kd_tree(
    points: np.ndarray, leaf_size: int
) -> tuple[Cut | int, list[np.ndarray]]:
    """Split recursively at the median of the widest axis; return the root and each leaf's point indices."""
    leaves = []

    def split(indices: np.ndarray) -> Cut | int:
        extent = np.ptp(points[indices], axis=0)
        if len(indices) <= leaf_size or not extent.any():
            leaves.append(indices)
            return len(leaves) - 1
        axis = int(extent.argmax())
        values = points[indices, axis]
        threshold = min(np.median(values), values[values < values.max()].max())
        return Cut(
            axis,
            float(threshold),
            split(indices[values <= threshold]),
            split(indices[values > threshold]),
        )

    return split(np.arange(len(points))), leaves


def assign_leaves(node: Cut | int, points: np.ndarray) -> np.ndarray:
    """Return the id of the leaf that contains each point."""
    if not isinstance(node, Cut) or not len(points):
        return np.full(
            len(points), 0 if isinstance(node, Cut) else node, dtype=np.int32
        )
    leaf_ids = np.empty(len(points), dtype=np.int32)
    is_below = points[:, node.axis] <= node.at
    leaf_ids[is_below] = assign_leaves(node.below, points[is_below])
    leaf_ids[~is_below] = assign_leaves(node.above, points[~is_below])
    return leaf_ids


def blocks(points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices of ``points`` in blocks of at most ``BLOCK_POINTS`` nearby points."""
    for leaf in build_kd_tree(points, BLOCK_POINTS)[1]:
        for start in range(0, len(leaf), BLOCK_POINTS):
            yield leaf[start : start + BLOCK_POINTS]


class BoundingBoxes(NamedTuple):
    """Axis-aligned bounding boxes, defined by their minimum and maximum corners."""

    low: np.ndarray
    high: np.ndarray

    def gaps(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the minimum distance from each box to the box(es) spanning ``low`` to ``high``."""
        axis_gaps = np.maximum(np.maximum(self.low - high, low - self.high), 0)
        return np.sqrt(np.square(axis_gaps).sum(axis=-1))

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired point and box indices for every box within a point's search radius."""
        candidates = np.flatnonzero(
            self.gaps(points.min(axis=0), points.max(axis=0)) <= radii.max()
        )
        distances = BoundingBoxes(self.low[candidates], self.high[candidates]).gaps(
            points[:, None], points[:, None]
        )
        point_indices, candidate_indices = np.nonzero(distances <= radii[:, None])
        return point_indices, candidates[candidate_indices]


class BlockIndex:
    """A spatial index that groups points into blocks and prunes them by bounding box."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.blocks = list(blocks(points))
        self.boxes = BoundingBoxes(
            np.array([points[indices].min(axis=0) for indices in self.blocks]),
            np.array([points[indices].max(axis=0) for indices in self.blocks]),
        )

    def _measure(
        self, queries: np.ndarray, block_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = np.concatenate([self.blocks[block_id] for block_id in block_ids])
        squared_distances = sum(
            np.square(query_coords[:, None] - point_coords)
            for query_coords, point_coords in zip(
                queries.T, self.points[indices].T, strict=True
            )
        )
        return indices, np.sqrt(squared_distances)

    def search(
        self, queries: np.ndarray, radii: np.ndarray, k: int, tolerance: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidate point indices, their distances and tightened radii for a block of queries.

        Each radius is capped at the k-th smallest distance plus ``tolerance``. The candidates
        include every point within that radius.
        """

        def tighten_radii(distances: np.ndarray) -> np.ndarray:
            if distances.shape[1] < k:
                return radii
            return np.minimum(
                radii, np.partition(distances, k - 1, axis=1)[:, k - 1] + tolerance
            )

        box_distances = self.boxes.gaps(queries.min(axis=0), queries.max(axis=0))
        nearest_blocks = np.argsort(box_distances)[: max(k, 4)]
        initial_radii = tighten_radii(self._measure(queries, nearest_blocks)[1])
        candidate_blocks = np.union1d(
            nearest_blocks[:1], self.boxes.within(queries, initial_radii)[1]
        )
        indices, distances = self._measure(queries, candidate_blocks)
        return indices, distances, tighten_radii(distances)
