"""A vantage-point tree over vectors of similar norms (Yianilos, "Data structures and algorithms for nearest neighbor
search in general metric spaces", 1993).

The inner product is not a metric, so the indexed vectors are scaled into the unit ball and lifted onto the unit sphere
with an extra coordinate. Maximising the inner product is then equivalent to minimising the distance to the normalised
query.

The tree is complete and array-backed: node ``i`` has children ``2 * i`` and ``2 * i + 1``, the root is 1, and the
vectors are stored in leaf order.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from watchfloor.llm.arrays import run_start_indices, run_start_mask

# Tolerances that prevent floating-point rounding from pruning a true neighbour.
_DISTANCE_TOLERANCE = 1e-6
_COSINE_TOLERANCE = 1e-12

# Maximum number of element-wise products held in memory during exact scoring.
_SCORING_BLOCK = 2**20


@dataclass(frozen=True)
class VantageTree:
    ids: np.ndarray
    vectors: np.ndarray
    rows: np.ndarray  # per node, the [start, stop) range of its vectors
    vantages: np.ndarray  # per internal node, its vantage point on the sphere
    shells: (
        np.ndarray
    )  # per node, the min and max distance of its vectors from its parent's vantage point

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int
    ) -> "VantageTree":
        """Split each node at the median distance from its outermost vector, until leaves hold at most ``leaf_size``."""
        points, _ = _lift_to_unit_sphere(vectors)
        n_leaves = 1 << ((len(ids) - 1) // max(leaf_size, 2)).bit_length()
        order = np.argsort(ids)
        row_ranges = np.zeros((2 * n_leaves, 2), np.int64)
        distance_bounds = np.zeros((2 * n_leaves, 2))
        vantage_points = np.zeros((n_leaves, points.shape[1]))
        row_ranges[1] = 0, len(ids)
        for node in range(1, n_leaves):
            start, stop = row_ranges[node]
            node_points = points[order[start:stop]]
            vantage_points[node] = node_points[
                np.argmin(node_points @ node_points.mean(axis=0))
            ]
            distances = _cosines_to_distances(node_points @ vantage_points[node])
            distance_order = np.argsort(distances, kind="stable")
            order[start:stop] = order[start:stop][distance_order]
            half = len(node_points) // 2
            row_ranges[2 * node : 2 * node + 2] = [start, start + half], [
                start + half,
                stop,
            ]
            distance_bounds[2 * node : 2 * node + 2] = distances[
                distance_order[[[0, half - 1], [half, -1]]]
            ]
        return cls(
            ids[order], vectors[order], row_ranges, vantage_points, distance_bounds
        )


class TreeSearch:
    """Batched search of a tree that tracks the top ``k`` vectors for each query.

    ``initial_top_k`` holds the scores and ids from previously searched trees and is updated in place.
    """

    def __init__(
        self,
        tree: VantageTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        initial_top_k: Sequence[np.ndarray] = (),
    ):
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._points, max_norm = _lift_to_unit_sphere(tree.vectors)
        norms = np.linalg.norm(queries, axis=1)
        self._directions = np.pad(queries / norms[:, None], ((0, 0), (0, 1)))
        self._full_scores = norms * max_norm
        self.scores, self.ids = initial_top_k or (
            np.full((len(queries), k), -np.inf),
            np.zeros((len(queries), k), np.int64),
        )
        self.n_compared = 0

    def run(self, relaxation: float) -> "TreeSearch":
        """Search the tree, pruning nodes with the triangle inequality.

        A node is pruned if its distance lower bound exceeds the ``k``-th best distance divided by ``relaxation``.
        Each query first scans the leaf it would belong to, so that it starts with a small search radius.
        """
        n_leaves = len(self._tree.vantages)
        all_query_indices = np.arange(len(self._queries))
        initial_leaves = np.ones(len(all_query_indices), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            distances = _cosines_to_distances(
                np.einsum(
                    "ij,ij->i", self._directions, self._tree.vantages[initial_leaves]
                )
            )
            initial_leaves = 2 * initial_leaves + (
                distances > self._tree.shells[2 * initial_leaves, 1]
            )
        for leaf in np.unique(initial_leaves):
            self._scan(leaf, all_query_indices[initial_leaves == leaf])

        stack = [(1, all_query_indices, np.zeros(len(all_query_indices)))]
        while stack:
            node, query_indices, lower_bounds = stack.pop()
            within_radius = (
                lower_bounds - _DISTANCE_TOLERANCE
            ) * relaxation <= _cosines_to_distances(self._least_cosines(query_indices))
            query_indices = query_indices[within_radius]
            lower_bounds = lower_bounds[within_radius]
            if node >= n_leaves:
                self._scan(node, query_indices[initial_leaves[query_indices] != node])
            elif len(query_indices):
                distances = _cosines_to_distances(
                    self._directions[query_indices] @ self._tree.vantages[node]
                )
                for child in (2 * node, 2 * node + 1):
                    min_distance, max_distance = self._tree.shells[child]
                    stack.append(
                        (
                            child,
                            query_indices,
                            np.max(
                                [
                                    lower_bounds,
                                    min_distance - distances,
                                    distances - max_distance,
                                ],
                                axis=0,
                            ),
                        )
                    )
        return self

    def _least_cosines(self, query_indices: np.ndarray) -> np.ndarray:
        return self.scores[query_indices, -1] / self._full_scores[query_indices]

    def _scan(self, leaf: int, query_indices: np.ndarray) -> None:
        """Find each query's top-k candidates in a leaf with one matrix product, then score them exactly."""
        start, stop = self._tree.rows[leaf]
        cosines = self._directions[query_indices] @ self._points[start:stop].T
        self.n_compared += cosines.size
        cosines[self._query_ids[query_indices, None] == self._tree.ids[start:stop]] = (
            -np.inf
        )
        thresholds = self._least_cosines(query_indices)
        if stop - start > self._k:
            has_fewer_than_k = np.isinf(thresholds)
            thresholds[has_fewer_than_k] = np.partition(
                cosines[has_fewer_than_k], -self._k, axis=1
            )[:, -self._k]
        candidate_queries, candidate_rows = np.nonzero(
            cosines > thresholds[:, None] - _COSINE_TOLERANCE
        )
        block_size = max(1, _SCORING_BLOCK // self._queries.shape[1])
        for offset in range(0, len(candidate_queries), block_size):
            self._admit(
                query_indices[candidate_queries[offset : offset + block_size]],
                start + candidate_rows[offset : offset + block_size],
            )

    def _admit(self, query_indices: np.ndarray, rows: np.ndarray) -> None:
        # Sum left to right so that identical vectors score identically at any position and rounding cannot break ties.
        exact_scores = np.cumsum(
            self._queries[query_indices] * self._tree.vectors[rows], axis=1
        )[:, -1]
        affected_queries = np.unique(query_indices)
        group_keys = np.append(np.repeat(affected_queries, self._k), query_indices)
        scores = np.append(self.scores[affected_queries], exact_scores)
        ids = np.append(self.ids[affected_queries], self._tree.ids[rows])
        order = np.lexsort([ids, -scores, group_keys])
        top_k = order[
            np.arange(len(order)) - run_start_indices(run_start_mask(group_keys[order]))
            < self._k
        ].reshape(-1, self._k)
        self.scores[affected_queries], self.ids[affected_queries] = (
            scores[top_k],
            ids[top_k],
        )


def group_by_norm(vectors: np.ndarray) -> list[np.ndarray]:
    """Bucket the row indices of ``vectors``, one bucket per tree, so that norms differ by at most a factor of sqrt(2).

    If one vector had a much larger norm, all others would be lifted close to the pole. They would be nearly equidistant
    from any query, so any relaxation would also prune the best matches. Unit vectors fall in the middle of a bucket.
    """
    buckets = np.round(2 * np.log2(_norms(vectors)))
    return [np.flatnonzero(buckets == bucket) for bucket in np.unique(buckets)]


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms with ``hypot``, since a sum of squares would underflow to zero for tiny vectors."""
    return np.hypot.reduce(vectors, axis=1, initial=0)


def _lift_to_unit_sphere(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Map the vectors onto the unit sphere using one extra dimension, and return the points and the maximum norm."""
    norms = _norms(vectors)
    max_norm = norms.max()
    return (
        np.column_stack([vectors / max_norm, np.sqrt(1 - (norms / max_norm) ** 2)]),
        max_norm,
    )


def _cosines_to_distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
