"""Partition feature space into cells with similar row counts to distribute a nearest-neighbour search in Spark."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_LEAF = -1


@dataclass(frozen=True)
class KDTreePartitioner:
    """A k-d tree whose leaves are the cells. Node ``n`` has the children ``below[n]`` and ``below[n] + 1``."""

    axis: np.ndarray
    cut: np.ndarray
    below: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rows_per_cell: float) -> Self:
        """Bisect the sample until each partition has at most ``rows_per_cell`` rows or has no balanced split.

        The sample is only used to balance the cells; the split thresholds do not affect search results.
        """
        partitions, nodes = [sample], []
        while len(nodes) < len(partitions):
            points = partitions[len(nodes)]
            partitions[len(nodes)] = None
            split = _find_best_split(points) if len(points) > rows_per_cell else None
            if split is None:
                nodes.append((0, 0.0, _LEAF))
            else:
                axis, threshold = split
                nodes.append((axis, threshold, len(partitions)))
                partitions += [
                    points[points[:, axis] <= threshold],
                    points[points[:, axis] > threshold],
                ]
        return cls(*map(np.array, zip(*nodes)))

    def locate(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf cell containing each vector."""
        node = np.zeros(len(vectors), np.int32)
        while len(active := np.flatnonzero(self.below[node] != _LEAF)):
            parent = node[active]
            node[active] = self.below[parent] + (
                vectors[active, self.axis[parent]] > self.cut[parent]
            )
        return node

    def boxes(
        self, cells: np.ndarray, cell_mins: np.ndarray, cell_maxs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the bounding box of every node from the bounding boxes of the non-empty cells."""
        low = np.full((len(self.below), cell_mins.shape[1]), np.inf)
        high = -low
        low[cells], high[cells] = cell_mins, cell_maxs
        for node in np.flatnonzero(self.below != _LEAF)[::-1]:
            children = slice(self.below[node], self.below[node] + 2)
            low[node], high[node] = low[children].min(axis=0), high[children].max(
                axis=0
            )
        return low, high

    def within_reach(
        self,
        boxes: tuple[np.ndarray, np.ndarray],
        vectors: np.ndarray,
        radii: np.ndarray,
        beam_width: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired vector indices and cells where the cell's bounding box is within the vector's search radius.

        If ``beam_width`` is set, each vector keeps at most that many of the nearest boxes at each tree level.
        """
        low, high = boxes
        index = np.arange(len(vectors))
        node = np.zeros(len(vectors), np.int32)
        while True:
            axis_distances = np.maximum(
                np.maximum(low[node] - vectors[index], vectors[index] - high[node]), 0
            )
            distance = np.linalg.norm(axis_distances, axis=1)
            matches = np.flatnonzero(distance <= radii[index])
            if beam_width:
                matches = matches[np.lexsort([distance[matches], index[matches]])]
                matches = matches[
                    np.arange(len(matches))
                    - np.searchsorted(index[matches], index[matches])
                    < beam_width
                ]
            index, node = index[matches], node[matches]
            is_internal = self.below[node] != _LEAF
            if not is_internal.any():
                return index, node.astype(np.int32)
            left_child = self.below[node[is_internal]]
            index = np.concatenate(
                [index[~is_internal], index[is_internal], index[is_internal]]
            )
            node = np.concatenate([node[~is_internal], left_child, left_child + 1])


def _find_best_split(points: np.ndarray) -> tuple[int, float] | None:
    """Return the median split with the largest variance reduction that leaves neither side nearly empty, or None."""
    medians = np.median(points, axis=0)
    thresholds = np.stack([medians, np.nextafter(medians, -np.inf)])
    is_left = points[:, None, :] <= thresholds
    left_share = is_left.mean(axis=0)
    deviation = (is_left * (points - points.mean(axis=0))[:, None, :]).mean(axis=0)
    is_balanced = np.minimum(left_share, 1 - left_share) >= 0.04
    gain = np.divide(
        deviation**2,
        left_share * (1 - left_share),
        out=np.zeros_like(deviation),
        where=is_balanced,
    )
    candidate, axis = np.unravel_index(gain.argmax(), gain.shape)
    return (
        (int(axis), float(thresholds[candidate, axis]))
        if is_balanced[candidate, axis]
        else None
    )
