"""Dual-tree maximum inner product search using cover trees over a query block and a data block.

The traversal follows Curtin and Ram, "Dual-tree Fast Exact Max-Kernel Search" (2014).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from commerce_marts.llm.arrays import concat_ranges, run_offsets

# Ratio between the radii of consecutive tree levels.
EXPANSION_BASE = 1.2
MAX_LEAF_POINTS = 256
# Query leaves below this fraction of the leaf capacity are batched with their siblings.
POOLED_SHARE = 0.25
# Maximum leaves or points compared with a query group at once, to bound intermediate matrix sizes.
TABLE_COLUMNS = 1024
NO_SCORE = np.iinfo(np.int64).min
# Bounds are padded by this fraction of the maximum score to absorb floating-point error.
ROUNDING_MARGIN = 1e-6


def euclidean_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Return each point's Euclidean distance to ``centre`` (one vector, or one row per point)."""
    deltas = points - centre
    return np.sqrt(np.einsum("ij,ij->i", deltas, deltas))


def build_epsilon_net(
    points: np.ndarray, radius: float, max_centres: int
) -> tuple[list[int], np.ndarray]:
    """Return covering centres more than ``radius`` apart, and each point's nearest centre.

    Uses farthest-first traversal from the first point, stopping early at ``max_centres``. Squared
    distances need one matrix product per centre. Shifting the origin to the first point preserves
    their precision when all points are far from the origin.
    """
    points = points - points[0]
    sq_norms = np.einsum("ij,ij->i", points, points)
    centres = [0]
    nearest = np.zeros(len(points), np.int64)
    min_sq_dists = sq_norms
    while (
        len(centres) < max_centres
        and min_sq_dists[farthest := int(min_sq_dists.argmax())] > radius**2
    ):
        sq_dists = sq_norms + sq_norms[farthest] - points @ (2 * points[farthest])
        nearest[sq_dists < min_sq_dists] = len(centres)
        centres.append(farthest)
        min_sq_dists = np.minimum(min_sq_dists, sq_dists)
    return centres, nearest


def ball_score_bounds(
    centre: np.ndarray,
    radius: float,
    max_norm: float,
    centres: np.ndarray,
    radii: np.ndarray,
    max_norms: np.ndarray,
) -> np.ndarray:
    """Return upper bounds on the inner product between points of one ball and of each other ball.

    ``max_norm`` and ``max_norms`` give the largest norm of any point in the corresponding ball.
    """
    centre_norm = np.linalg.norm(centre, axis=-1, keepdims=True)
    centre_norms = np.linalg.norm(centres, axis=1)
    radius_bounds = (
        centre @ centres.T + radius * centre_norms + radii * (centre_norm + radius)
    )
    return (
        np.minimum(radius_bounds, max_norm * max_norms)
        + ROUNDING_MARGIN * max_norm * max_norms
    )


def point_score_bounds(points: np.ndarray, *balls: np.ndarray) -> np.ndarray:
    """Return one row of :func:`ball_score_bounds` per point, treating it as a zero-radius ball."""
    points = points.astype(np.float64)
    return ball_score_bounds(
        points, 0, np.linalg.norm(points, axis=-1, keepdims=True), *balls
    )


class CoverTree:
    """Array-backed cover tree. Node 0 is the root, and each node's points are a slice of ``order``.

    A node's children form an epsilon-net of its points, with epsilon equal to its radius divided by
    ``EXPANSION_BASE``. The first child shares its parent's centre. A node is a leaf if it has at
    most ``leaf_points`` points or all of its points are identical.
    """

    def __init__(self, vectors: np.ndarray, leaf_points: int = MAX_LEAF_POINTS):
        points = vectors.astype(np.float64)
        norms = np.linalg.norm(points, axis=1)
        self.order = np.arange(len(points))
        point_ranges = [(0, len(points))]
        balls = []
        child_ranges = []
        for start, size in point_ranges:
            members = self.order[start : start + size]
            radius = (
                euclidean_distances(points[members], points[members[0]]).max()
                if size > 1
                else 0.0
            )
            balls.append((radius, norms[members].max()))
            children = []
            if size > leaf_points and radius > 0:
                centres, nearest = build_epsilon_net(
                    points[members], radius / EXPANSION_BASE, size
                )
                is_non_centre = np.take(centres, nearest) != np.arange(size)
                members[:] = members[np.lexsort((is_non_centre, nearest))]
                sizes = np.bincount(nearest)
                children = list(zip(start + run_offsets(sizes), sizes))
            child_ranges.append((len(point_ranges), len(children)))
            point_ranges.extend(children)
        self.start, self.size = np.transpose(point_ranges)
        self.radius, self.reach = np.transpose(balls)
        self.first_child, self.child_count = np.transpose(child_ranges)
        self.centre = points[self.order[self.start]]

    def balls(self, nodes) -> tuple:
        """Return the centre, radius and maximum point norm (``reach``) of one or more nodes."""
        return self.centre[nodes], self.radius[nodes], self.reach[nodes]

    def children(self, nodes) -> np.ndarray:
        """Return the indices of all children of ``nodes``."""
        return concat_ranges(self.first_child[nodes], self.child_count[nodes])

    def points(self, nodes) -> np.ndarray:
        """Return the indices of all points under ``nodes``."""
        return self.order[concat_ranges(self.start[nodes], self.size[nodes])]


class DualTreeSearch:
    """Find each query's top ``k`` data points, excluding its own id and breaking ties by lowest id.

    ``min_scores`` holds a pruning threshold per query: a score that ``k`` results found elsewhere
    already reach, so lower scores can be skipped. After :meth:`run`, ``scores`` and ``ids`` have one
    row per query, sorted best first, with scores padded by ``NO_SCORE``. ``scored_pairs`` is the
    number of inner products computed.
    """

    def __init__(
        self,
        query_ids,
        queries,
        min_scores,
        data_ids,
        data,
        k,
        leaf_points=MAX_LEAF_POINTS,
    ):
        self._query_ids = query_ids
        self._data_ids = data_ids
        self._floors = min_scores.copy()
        self._k, self._leaf_points = k, leaf_points
        self._query_tree = CoverTree(queries, leaf_points)
        self._data_tree = CoverTree(data, leaf_points)
        exact_dtype = _select_exact_dtype(
            self._query_tree.reach[0] * self._data_tree.reach[0]
        )
        self._queries = queries.astype(exact_dtype)
        self._data = data.astype(exact_dtype)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scored_pairs = 0

    def run(self) -> DualTreeSearch:
        """Traverse both trees, expanding the larger-radius node of each unpruned pair."""
        query_tree = self._query_tree
        data_tree = self._data_tree
        stack = [(0, query_tree.points([0]), np.array([0]))]
        while stack:
            query_node, query_indices, data_nodes = stack.pop()
            is_leaf = (
                query_tree.child_count[query_node] == 0
                or len(query_indices) <= self._leaf_points
            )
            bounds = ball_score_bounds(
                *query_tree.balls(query_node), *data_tree.balls(data_nodes)
            )
            data_nodes = data_nodes[bounds >= self._floors[query_indices].min()]
            if not len(data_nodes):
                continue
            is_wider = is_leaf | (
                data_tree.radius[data_nodes] > query_tree.radius[query_node]
            )
            should_expand = is_wider & (data_tree.child_count[data_nodes] > 0)
            if should_expand.any():
                frontier = np.append(
                    data_nodes[~should_expand],
                    data_tree.children(data_nodes[should_expand]),
                )
                stack.append((query_node, query_indices, frontier))
            elif is_leaf:
                for leaves in _iter_slices(data_nodes, TABLE_COLUMNS):
                    self._score_leaves(query_indices, leaves)
            else:
                stack.extend((*part, data_nodes) for part in self._parts(query_node))
        return self

    def _parts(self, query_node: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each child node with its query indices, batching small children under the parent.

        In high dimensions most children hold only one or two queries, too few to justify a separate
        traversal.
        """
        tree = self._query_tree
        leaf_capacity = self._leaf_points
        children = tree.children([query_node])
        is_small = tree.size[children] < POOLED_SHARE * leaf_capacity
        for child in children[~is_small]:
            yield child, tree.points([child])
        for batch in _iter_slices(tree.points(children[is_small]), leaf_capacity):
            yield query_node, batch

    def _score_leaves(self, query_indices: np.ndarray, leaves: np.ndarray) -> None:
        """Score leaves best first in batches of doubling size, pruning again before each batch.

        At the leaf level each query is pruned individually, using its own bounds and k-th score.
        """
        bounds = point_score_bounds(
            self._queries[query_indices], *self._data_tree.balls(leaves)
        )
        gap_to_best = bounds.max(axis=1, keepdims=True) - bounds
        remaining = np.argsort(gap_to_best.min(axis=0))
        batch_size = 1
        while len(remaining):
            batch = remaining[:batch_size]
            remaining = remaining[batch_size:]
            batch_size = 2 * batch_size
            can_improve = bounds[:, batch] >= self._floors[query_indices, None]
            if can_improve.any():
                data_indices = self._data_tree.points(
                    leaves[batch[can_improve.any(axis=0)]]
                )
                for chunk in _iter_slices(data_indices, TABLE_COLUMNS):
                    self._score(query_indices[can_improve.any(axis=1)], chunk)

    def _score(self, query_indices: np.ndarray, data_indices: np.ndarray) -> None:
        """Compute inner products and rank only the pairs that beat a query's k-th result."""
        products = self._queries[query_indices] @ self._data[data_indices].T
        self.scored_pairs += products.size
        if products.dtype == object:
            products = products.clip(NO_SCORE + 1, ~NO_SCORE)
        min_scores = self._floors[query_indices, None].astype(products.dtype)
        row, column = np.divmod(
            np.flatnonzero(products >= min_scores), len(data_indices)
        )
        scores = products[row, column].astype(np.int64)
        ids = self._data_ids[data_indices[column]]
        pair_queries = query_indices[row]
        beats_kth = (scores > self.scores[pair_queries, -1]) | (
            ids < self.ids[pair_queries, -1]
        )
        improves = beats_kth & (ids != self._query_ids[pair_queries])
        if improves.any():
            self._keep_best(pair_queries[improves], scores[improves], ids[improves])

    def _keep_best(
        self, pair_queries: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        query_indices, row = np.unique(pair_queries, return_inverse=True)
        scores = np.append(self.scores[query_indices], scores)
        ids = np.append(self.ids[query_indices], ids)
        row = np.append(np.repeat(np.arange(len(query_indices)), self._k), row)
        ranking = np.lexsort((ids, ~scores, row))
        top_k = ranking[run_offsets(np.bincount(row))[:, None] + np.arange(self._k)]
        self.scores[query_indices], self.ids[query_indices] = scores[top_k], ids[top_k]
        self._floors[query_indices] = np.maximum(
            self._floors[query_indices], self.scores[query_indices, -1]
        )


def _iter_slices(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _select_exact_dtype(max_score: float) -> type:
    """Return the fastest dtype exact for integers up to ``max_score``, and so all partial sums."""
    if max_score < 2**23:
        return np.float32
    return np.float64 if max_score < 2**52 else object
