"""A ball tree over one bounded shard of integer vectors, for exact maximum inner-product search.

The bound is from Ram and Gray, "Maximum Inner-Product Search using Cone Trees" (2012): for every point in a ball,
``dot(query, point) <= dot(query, centre) + radius * norm(query)``.
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min

_NO_ID = np.iinfo(np.int64).max

# Pad each radius by this fraction of (radius + centre norm) so that rounding error never prunes a true neighbour.
_BOUND_TOLERANCE = 1e-9

# Below this limit, float64 represents integers exactly, so the faster floating-point matrix product is safe.
_FLOAT64_EXACT_LIMIT = 2.0**52


class BallTree(NamedTuple):
    """A complete binary tree. Node n has children 2n + 1 and 2n + 2, each covering half of its slice of ``points``."""

    ids: np.ndarray
    points: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> BallTree:
        """Split each node along the axis between two distant pivots, down to leaves of at least ``leaf_size``."""
        num_nodes = 2 ** max(len(ids) // leaf_size, 1).bit_length() - 1
        order = np.argsort(ids)
        centres = np.zeros((num_nodes, points.shape[1]))
        radii = np.zeros(num_nodes)
        ranges = [(0, len(ids))]
        for node, (start, stop) in enumerate(ranges):
            node_points = points[order[start:stop]].astype(float)
            centres[node] = node_points.mean(axis=0)
            distances = np.linalg.norm(node_points - centres[node], axis=1)
            radii[node] = distances.max() + _BOUND_TOLERANCE * (
                distances.max() + np.linalg.norm(centres[node])
            )
            if len(ranges) < num_nodes:
                pivot_a = node_points[distances.argmax()]
                pivot_b = node_points[
                    np.linalg.norm(node_points - pivot_a, axis=1).argmax()
                ]
                order[start:stop] = order[start:stop][
                    np.argsort(node_points @ (pivot_b - pivot_a), kind="stable")
                ]
                ranges += [(start, (start + stop) // 2), ((start + stop) // 2, stop)]
        compact_dtype = np.min_scalar_type(-np.abs(points).max(initial=0) - 1)
        return cls(ids[order], points[order].astype(compact_dtype), centres, radii)

    @classmethod
    def from_bytes(cls, data: bytes) -> BallTree:
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()


class TopKSearch:
    """Branch-and-bound search for a query batch. ``scores`` and ``ids`` hold each query's top ``k``, best first.

    ``min_scores`` are the kth-best scores from other shards; lower scores are not reported. A point with the
    query's own id is skipped, and unfilled result slots hold ``NO_SCORE``.
    """

    def __init__(
        self,
        tree: BallTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ) -> None:
        self._tree = tree
        self._query_ids = query_ids
        self._floors = min_scores.copy()
        self._lengths = np.linalg.norm(queries, axis=1)
        score_bound = self._lengths.max() * (
            np.linalg.norm(tree.centres[0]) + tree.radii[0]
        )
        self._queries = (
            queries.astype(float) if score_bound < _FLOAT64_EXACT_LIMIT else queries
        )
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.full((len(queries), k), _NO_ID)
        self.pairs_scored = 0
        query_indices = np.arange(len(queries))
        self._visit(0, 0, len(tree.ids), query_indices, self._bounds(0, query_indices))

    def _bounds(self, node: int, active: np.ndarray) -> np.ndarray:
        return (
            self._queries[active] @ self._tree.centres[node]
            + self._lengths[active] * self._tree.radii[node]
        )

    def _visit(
        self, node: int, start: int, stop: int, active: np.ndarray, bounds: np.ndarray
    ) -> None:
        if not len(active := active[bounds >= self._floors[active]]):
            return
        left = 2 * node + 1
        right = 2 * node + 2
        middle = (start + stop) // 2
        if left >= len(self._tree.radii):
            self._score_leaf(start, stop, active)
            return
        # Each query visits the child with the higher bound first, raising the pruning threshold for the other child.
        left_bounds = self._bounds(left, active)
        right_bounds = self._bounds(right, active)
        left_first = left_bounds >= right_bounds
        self._visit(left, start, middle, active[left_first], left_bounds[left_first])
        self._visit(right, middle, stop, active, right_bounds)
        self._visit(left, start, middle, active[~left_first], left_bounds[~left_first])

    def _score_leaf(self, start: int, stop: int, active: np.ndarray) -> None:
        ids = self._tree.ids[start:stop]
        points = self._tree.points[start:stop].astype(self._queries.dtype)
        scores = (self._queries[active] @ points.T).astype(np.int64)
        self.pairs_scored += scores.size
        scores[
            (ids == self._query_ids[active, None])
            | (scores < self._floors[active, None])
        ] = NO_SCORE
        has_candidates = scores.max(axis=1) > NO_SCORE
        active = active[has_candidates]
        scores = np.hstack([self.scores[active], scores[has_candidates]])
        ids = np.hstack(
            [self.ids[active], np.broadcast_to(ids, (len(active), len(ids)))]
        )
        top_k = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
        self.scores[active], self.ids[active] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)
        self._floors[active] = np.maximum(self._floors[active], self.scores[active, -1])
