"""Task-local nearest-neighbour search over one tile, a bounded set of queries and points."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablework.operators.neighbours.cells import KDTreePartitioner

LEAF_POINTS = 96

_QUERIES_PER_SEARCH = 2048
_QUERIES_PER_DESCENT = 2**15
_TREE_LEAF_POINTS = 256
_TREE_SAMPLE_STEP = 8
_NEARBY_POINTS = 4096
_PAIRS_PER_CHUNK = 2**17
_MOST_CANDIDATES = 2**20


def vectors_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix."""
    return (
        pc.list_flatten(column).to_numpy().reshape(len(column), -1)
        if len(column)
        else np.empty((0, 0))
    )


class Candidates(NamedTuple):
    """Query-point index pairs sorted by query, each query's final radius, and the number of pairs compared."""

    query: np.ndarray
    point: np.ndarray
    radius: np.ndarray
    comparisons: int


class LeafIndex:
    """Flat index that groups a tile's points into small leaves with bounding boxes."""

    def __init__(self, points: np.ndarray):
        leaf_ids = KDTreePartitioner.fit(points, LEAF_POINTS).locate(points)
        order = np.argsort(leaf_ids, kind="stable")
        self._points = points
        self._members = np.split(
            order, np.flatnonzero(np.diff(leaf_ids[order], prepend=-1))
        )[1:]

    def search(
        self,
        queries: np.ndarray,
        k: int,
        radius: np.ndarray,
        tolerance: float,
        probes: int | None,
    ) -> Candidates:
        """Find candidates for each query's ``k`` nearest points within its radius, including ties.

        Leaves are probed nearest first, in rounds of 1, 4, 16 ... leaves. After each round the radius shrinks to the
        ``k``-th candidate's distance, and leaves beyond it are pruned. ``probes`` caps the leaves probed per query.
        """
        box_distances = self._gaps(queries)
        leaf_ranks = np.argsort(
            np.argsort(box_distances, axis=0, kind="stable"), axis=0
        )
        max_leaves = min(probes or len(box_distances), len(box_distances))
        query_idx = np.empty(0, int)
        point_idx = np.empty(0, int)
        distances = np.empty(0)
        radius, comparisons, start = radius.copy(), 0, 0
        while start < max_leaves:
            stop = min(4 * start + 1, max_leaves)
            candidates = [(query_idx, point_idx, distances)]
            for members, query_mask in zip(
                self._members,
                (leaf_ranks >= start) & (leaf_ranks < stop) & (box_distances <= radius),
            ):
                if len(rows := np.flatnonzero(query_mask)):
                    row_idx, member_idx, upper_bounds = _find_candidate_pairs(
                        queries[rows], self._points[members], k, radius[rows], tolerance
                    )
                    candidates.append(
                        (rows[row_idx], members[member_idx], upper_bounds)
                    )
                    comparisons += len(rows) * len(members)
            query_idx, point_idx, distances = map(np.concatenate, zip(*candidates))
            order = _argsort_by_query_and_distance(query_idx, distances)
            query_idx = query_idx[order]
            point_idx = point_idx[order]
            distances = distances[order]
            kth = np.flatnonzero(_rank_within_query(query_idx) == k - 1)
            radius[query_idx[kth]] = np.minimum(
                radius[query_idx[kth]], distances[kth] + tolerance
            )
            start = stop
        return Candidates(query_idx, point_idx, radius, comparisons)

    def _gaps(self, queries: np.ndarray) -> np.ndarray:
        """Return a tight lower bound on the distance from each leaf's bounding box to each query."""
        squared_distances = np.empty((len(self._members), len(queries)))
        for leaf_row, members in zip(squared_distances, self._members):
            deltas = queries - queries.clip(
                self._points[members].min(axis=0), self._points[members].max(axis=0)
            )
            leaf_row[:] = np.einsum("ij,ij->i", deltas, deltas)
        return np.sqrt(squared_distances) * (1 - 1e-12)


class PointTree:
    """KD-tree over a tile's points, so query cost depends on the number of nearby points rather than tile size."""

    def __init__(self, points: np.ndarray):
        self._cells = KDTreePartitioner.fit(
            points[::_TREE_SAMPLE_STEP], _TREE_LEAF_POINTS / _TREE_SAMPLE_STEP
        )
        leaf_ids = self._cells.locate(points)
        left_child = self._cells.below
        internal_nodes = np.flatnonzero(left_child > 0)
        self._sizes = np.bincount(leaf_ids, minlength=len(left_child))
        self._starts, self._parents = np.zeros((2, len(left_child)), int)
        for node in internal_nodes[::-1]:
            self._sizes[node] = (
                self._sizes[left_child[node]] + self._sizes[left_child[node] + 1]
            )
        for node in internal_nodes:
            children = slice(left_child[node], left_child[node] + 2)
            self._starts[children] = (
                self._starts[node],
                self._starts[node] + self._sizes[left_child[node]],
            )
            self._parents[children] = node
        # Sort the points so that every subtree occupies a contiguous range.
        self._order = np.argsort(self._starts[leaf_ids], kind="stable")
        self._points = points[self._order]
        nonempty_leaves = np.unique(leaf_ids)
        nonempty_leaves = nonempty_leaves[np.argsort(self._starts[nonempty_leaves])]
        bounds = (
            ufunc.reduceat(self._points, self._starts[nonempty_leaves])
            for ufunc in (np.minimum, np.maximum)
        )
        self._low, self._high = self._cells.boxes(nonempty_leaves, *bounds)

    def radius(self, queries: np.ndarray, k: int, tolerance: float) -> np.ndarray:
        """Return an upper bound on each query's ``k``-th distance, using a few thousand points around its leaf."""
        radius = np.full(len(queries), np.inf)
        min_points = max(k, _NEARBY_POINTS)
        if len(self._points) < k:
            return radius
        query_nodes = self._cells.locate(queries)
        while (
            too_small := (self._sizes[query_nodes] < min_points) & (query_nodes > 0)
        ).any():
            query_nodes[too_small] = self._parents[query_nodes[too_small]]
        for node in np.unique(query_nodes):
            nearby_points = self._points[self._starts[node] :][
                : min(self._sizes[node], 4 * min_points)
            ]
            for rows, partial_squares, norms, error in _iter_partial_distances(
                queries, np.flatnonzero(query_nodes == node), nearby_points
            ):
                partial_squares.partition(k - 1)
                radius[rows] = (
                    np.sqrt(partial_squares[:, k - 1] + norms + error) + tolerance
                )
        return radius

    def search(
        self, queries: np.ndarray, k: int, radius: np.ndarray, tolerance: float
    ) -> Candidates:
        """Find candidates for each query's ``k`` nearest points within its radius, including ties.

        Queries traverse the tree as a batch, each visiting only the bounding boxes within its radius.
        The radii are tightened whenever the candidate buffer fills up.
        """
        radius, unbounded = radius.copy(), np.isinf(radius)
        radius[unbounded] = self.radius(queries[unbounded], k, tolerance)
        candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        capacity = _MOST_CANDIDATES
        comparisons = 0
        for active_rows, start, points in self._leaves_in_reach(queries, radius):
            for rows, partial_squares, norms, error in _iter_partial_distances(
                queries, active_rows, points, radius
            ):
                threshold = np.nextafter(
                    (radius[rows] ** 2 + error - norms).astype(partial_squares.dtype),
                    np.inf,
                )
                within_radius = np.flatnonzero(partial_squares <= threshold[:, None])
                comparisons += partial_squares.size
                if len(within_radius):
                    row_idx, member_idx = np.divmod(within_radius, len(points))
                    distances = np.linalg.norm(
                        queries[rows[row_idx]] - points[member_idx], axis=1
                    )
                    candidates.append((rows[row_idx], start + member_idx, distances))
                    capacity -= len(within_radius)
                if capacity < 0:
                    candidates = [_prune_candidates(candidates, k, radius, tolerance)]
                    capacity = max(_MOST_CANDIDATES, len(candidates[0][0]))
        query_idx, point_idx, _ = _prune_candidates(candidates, k, radius, tolerance)
        return Candidates(query_idx, self._order[point_idx], radius, comparisons)

    def _leaves_in_reach(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield (query indices, start offset, points) for each chunk of a leaf within those queries' radii."""
        # Transpose to one row per axis so that each step is vectorized across all queries.
        stack = [(0, np.arange(len(queries)), np.ascontiguousarray(queries.T))]
        while stack:
            node, rows, coordinates = stack.pop()
            deltas = np.maximum(coordinates, self._low[node, :, None])
            np.minimum(deltas, self._high[node, :, None], out=deltas)
            deltas -= coordinates
            within_radius = np.flatnonzero(
                np.sqrt(np.einsum("ij,ij->j", deltas, deltas)) * (1 - 1e-12)
                <= radius[rows]
            )
            if not len(within_radius):
                continue
            rows = rows[within_radius]
            if (child := self._cells.below[node]) > 0:
                coordinates = coordinates.take(within_radius, axis=1)
                stack += [(child, rows, coordinates), (child + 1, rows, coordinates)]
                continue
            end = self._starts[node] + self._sizes[node]
            for start in range(self._starts[node], end, _NEARBY_POINTS):
                yield rows, start, self._points[
                    start : min(start + _NEARBY_POINTS, end)
                ]


@dataclass(frozen=True)
class TopKSelector:
    """Selects the ``k`` nearest candidates for each query, keyed by the ``identity`` columns."""

    k: int
    tie_tolerance: float
    identity: Sequence[str]
    leaf_probes: int | None = None

    def radius(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return a search radius for each query that contains ``k`` points and any ties."""
        if len(points) and not self.leaf_probes:
            return PointTree(points).radius(queries, self.k, self.tie_tolerance)
        infinite_radius = np.full(len(queries), np.inf)
        return np.concatenate(
            [
                candidates.radius
                for _, candidates in self._search(queries, points, infinite_radius)
            ]
        )

    def closest(self, queries: pa.Table, points: pa.Table) -> pa.Table:
        """Return each query's nearest points, limited to its ``radius`` if that column is present."""
        q = vectors_to_matrix(queries["vector"])
        p = vectors_to_matrix(points["vector"])
        ids = points["id"].combine_chunks()
        labels = points["label"].combine_chunks()
        radius = (
            queries["radius"].to_numpy()
            if "radius" in queries.column_names
            else np.full(len(q), np.inf)
        )
        results = []
        for rows, (query_idx, point_idx, _, _) in self._search(q, p, radius):
            distances = pa.array(_compute_distances(q[rows], p, query_idx, point_idx))
            results.append(
                self._best(
                    queries[rows],
                    query_idx,
                    ids.take(point_idx),
                    labels.take(point_idx),
                    distances,
                )
            )
        return pa.concat_tables(results)

    def merge(self, tile_results: pa.Table) -> pa.Table:
        """Merge the candidates from multiple tiles into the top ``k`` for each query."""
        query_idx = pc.list_parent_indices(tile_results["ids"]).to_numpy()
        candidates = [
            tile_results[name].combine_chunks().flatten()
            for name in ("ids", "labels", "distances")
        ]
        return self._best(tile_results, query_idx, *candidates)

    def _search(
        self, queries: np.ndarray, points: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[slice, Candidates]]:
        if len(points) and not self.leaf_probes:
            search = PointTree(points).search
            batch_size = min(_QUERIES_PER_DESCENT, _MOST_CANDIDATES // self.k + 1)
        else:
            search = partial(LeafIndex(points).search, probes=self.leaf_probes)
            batch_size = _QUERIES_PER_SEARCH
        for start in range(0, len(queries), batch_size):
            rows = slice(start, start + batch_size)
            yield rows, search(queries[rows], self.k, radius[rows], self.tie_tolerance)

    def _best(
        self,
        queries: pa.Table,
        query_idx: np.ndarray,
        ids: pa.Array,
        labels: pa.Array,
        distances: pa.Array,
    ) -> pa.Table:
        """Select the top ``k`` candidates per query. ``query_idx`` maps candidates to queries and must be ascending."""
        order = _argsort_by_query_and_distance(query_idx, distances.to_numpy())
        exceeds_tolerance = (
            np.diff(distances.to_numpy()[order], prepend=0) > self.tie_tolerance
        )
        starts_tie_group = exceeds_tolerance | (np.diff(query_idx, prepend=-1) > 0)
        if not starts_tie_group.all():
            ties = pa.table({"tie": np.cumsum(starts_tie_group), "id": ids.take(order)})
            order = order[
                pc.sort_indices(
                    ties, [("tie", "ascending"), ("id", "ascending")]
                ).to_numpy()
            ]
        in_top_k = _rank_within_query(query_idx) < self.k
        offsets = np.searchsorted(
            query_idx[in_top_k], np.arange(len(queries) + 1)
        ).astype(np.int32)
        result = queries.select(self.identity)
        for name, values in {
            "ids": ids,
            "labels": labels,
            "distances": distances,
        }.items():
            result = result.append_column(
                name, pa.ListArray.from_arrays(offsets, values.take(order[in_top_k]))
            )
        return result


def _iter_partial_distances(
    queries: np.ndarray,
    rows: np.ndarray,
    points: np.ndarray,
    radius: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (row indices, partial squared distances, squared query norms, error bounds) for each chunk of ``rows``.

    A partial squared distance omits the squared norm of the centred query.
    """
    centroid = points.mean(axis=0)
    p = points - centroid
    p_norms = np.einsum("ij,ij->i", p, p)
    factors = np.vstack([-2 * p.T, p_norms])
    chunk_size = _PAIRS_PER_CHUNK // len(points) + 1
    for start in range(0, len(rows), chunk_size):
        chunk_rows = rows[start : start + chunk_size]
        augmented = np.ones((len(chunk_rows), len(factors)))
        q = np.subtract(
            queries.take(chunk_rows, axis=0), centroid, out=augmented[:, :-1]
        )
        q_norms = np.einsum("ij,ij->i", q, q)
        magnitude = q_norms + p_norms.max()
        # Single precision is twice as fast, so use it when its rounding error is small relative to every radius.
        error = (
            4 * (len(factors) + 2) * np.finfo(np.float32).eps.item() * magnitude + 1e-30
        )
        if (
            radius is not None
            and magnitude.max() < 1e30
            and (error < 0.01 * radius[chunk_rows] ** 2).all()
        ):
            yield chunk_rows, augmented.astype(np.float32) @ factors.astype(
                np.float32
            ), q_norms, error
        else:
            yield chunk_rows, augmented @ factors, q_norms, 1e-13 * magnitude


def _prune_candidates(
    found: list[tuple], k: int, radius: np.ndarray, tolerance: float
) -> tuple[np.ndarray, ...]:
    """Shrink each ``radius`` in place to the ``k``-th candidate's distance and drop the candidates beyond it.

    Return the remaining query indices, point indices and distances, sorted by query.
    """
    query_idx, point_idx, distances = map(np.concatenate, zip(*found))
    order = _argsort_by_query_and_distance(query_idx, distances)
    query_idx = query_idx[order]
    point_idx = point_idx[order]
    distances = distances[order]
    kth = np.flatnonzero(_rank_within_query(query_idx) == k - 1)
    radius[query_idx[kth]] = np.minimum(
        radius[query_idx[kth]], distances[kth] + tolerance
    )
    within_radius = distances * (1 - 1e-12) <= radius[query_idx]
    return query_idx[within_radius], point_idx[within_radius], distances[within_radius]


def _compute_distances(
    queries: np.ndarray,
    points: np.ndarray,
    query_idx: np.ndarray,
    point_idx: np.ndarray,
) -> np.ndarray:
    distances = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _NEARBY_POINTS):
        pairs = slice(start, start + _NEARBY_POINTS)
        distances[pairs] = np.linalg.norm(
            queries[query_idx[pairs]] - points[point_idx[pairs]], axis=1
        )
    return distances


def _argsort_by_query_and_distance(
    query_idx: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    order = np.argsort(distances)
    return order[
        np.argsort(
            query_idx[order].astype(np.min_scalar_type(query_idx.max(initial=0))),
            kind="stable",
        )
    ]


def _rank_within_query(query_idx: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based rank within its query. ``query_idx`` must be sorted."""
    counts = np.bincount(query_idx)
    return np.arange(len(query_idx)) - np.repeat(np.cumsum(counts) - counts, counts)


def _find_candidate_pairs(
    queries: np.ndarray,
    points: np.ndarray,
    k: int,
    radius: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, ...]:
    """Return query indices, point indices and distance upper bounds for pairs that may be within the query's radius.

    Squared distances come from a fast but inexact matrix product, so they are only used to select candidates.
    """
    centroid = points.mean(axis=0)
    q, p = queries - centroid, points - centroid
    q_norms = np.einsum("ij,ij->i", q, q)
    p_norms = np.einsum("ij,ij->i", p, p)
    partial_squares = q @ (-2 * p.T) + p_norms
    error = 1e-13 * (q_norms + p_norms.max())
    if len(points) >= k and np.isinf(radius).any():
        kth = np.partition(partial_squares, k - 1)[:, k - 1] + q_norms + error
        radius = np.minimum(radius, np.sqrt(kth) + tolerance)
    within_radius = np.flatnonzero(
        partial_squares <= (radius**2 + error - q_norms)[:, None]
    )
    query_idx, point_idx = np.divmod(within_radius, len(points))
    return (
        query_idx,
        point_idx,
        np.sqrt(partial_squares.ravel()[within_radius] + (q_norms + error)[query_idx]),
    )
