"""A kd-tree for incremental nearest-neighbour search over increasing radii."""

from collections.abc import Iterator

import numpy as np


class KdTree:
    """A kd-tree that splits cells at the median of their widest axis until each fits `leaf_size`.

    The tree is complete, so it is stored by level: node i has the children 2i and 2i + 1.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = 64) -> None:
        cells = [np.arange(len(points))]
        self._boxes = [_boxes(points, cells)]
        while max(map(len, cells)) > max(leaf_size, 2):
            cells = [half for cell in cells for half in _split_at_median(points, cell)]
            self._boxes.append(_boxes(points, cells))
        # Pad leaves to equal size with sentinel points at infinity.
        self._members = np.full((len(cells), max(map(len, cells))), len(points))
        for members, cell in zip(self._members, cells, strict=True):
            members[: len(cell)] = cell
        self._points = np.vstack([points, np.full_like(points[:1], np.inf)])[
            self._members
        ]

    def leaves_within(self, query: np.ndarray, squared_radius: float) -> np.ndarray:
        """Find leaves whose bounding boxes intersect the query ball, three levels at a time."""
        nodes = np.zeros(1, np.int64)
        level = 0
        max_level = len(self._boxes) - 1
        while level < max_level:
            step = min(3, max_level - level)
            level += step
            nodes = (nodes[:, None] << step | np.arange(1 << step)).ravel()
            low, high = self._boxes[level][:, nodes]
            gap = np.minimum(np.maximum(query, low), high) - query
            nodes = nodes[np.einsum("ij,ij->i", gap, gap) <= squared_radius]
        return nodes

    def rings(
        self, query: np.ndarray, squared_radii: Iterator[float]
    ) -> Iterator[np.ndarray]:
        """For each increasing radius, yield the indices of points within it not yet yielded.

        Each leaf is scanned once, when the query ball first intersects it. Points outside the
        current radius are buffered for later iterations.
        """
        is_visited = np.zeros(len(self._members), bool)
        candidates = np.zeros(0, np.int64)
        distances = np.zeros(0, self._points.dtype)
        for squared_radius in squared_radii:
            leaves = self.leaves_within(query, squared_radius)
            leaves = leaves[~is_visited[leaves]]
            is_visited[leaves] = True
            offsets = self._points[leaves].reshape(-1, len(query)) - query
            candidates = np.append(candidates, self._members[leaves])
            distances = np.append(distances, np.einsum("ij,ij->i", offsets, offsets))
            in_radius = distances <= squared_radius
            yield candidates[in_radius]
            distances[in_radius] = np.inf


def _split_at_median(points: np.ndarray, cell: np.ndarray) -> list[np.ndarray]:
    coords = points[cell]
    middle = len(cell) // 2
    return np.split(
        cell[np.argpartition(coords[:, np.ptp(coords, axis=0).argmax()], middle)],
        [middle],
    )


def _boxes(points: np.ndarray, cells: list[np.ndarray]) -> np.ndarray:
    """Return the lower and upper corners of each cell's bounding box."""
    return np.array(
        [[agg(points[cell], axis=0) for cell in cells] for agg in (np.min, np.max)]
    )
