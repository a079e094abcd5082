"""Random projection forest for maximum inner product search.

An extra coordinate maps all vectors onto a sphere, where maximising the inner product is the same
as minimising distance (Bachrach et al., 2014). All nodes on one level of a tree share a random
direction, and each splits at its own median (Hyvönen et al., 2016), so the forest is small enough
to serialise with each task. A tree's directions are orthogonal as far as the dimensionality allows,
so the sum of squared margins of the splits crossed gives a bound on the distance to a leaf.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from milepost.llm.batches import lengths_to_offsets

_SAMPLES_PER_SPLIT = 16
# Leaf ID = node ID + tree index * _TREE_STRIDE.
_TREE_STRIDE = 2**48


@dataclass(frozen=True)
class Forest:
    """A forest of complete binary trees with 1-based heap indexing.

    ``directions`` is indexed by (tree, level, coordinate) and ``medians`` by (tree, node). Nodes
    too deep to estimate a median from the sample fall back to ``level_medians``.
    """

    radius: float
    directions: np.ndarray
    medians: np.ndarray
    level_medians: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: float, trees: int, depth: int, seed: int
    ) -> "Forest":
        """Fit the forest on a sample of vectors whose norms are at most ``radius``."""
        rng = np.random.default_rng(seed)
        n_dims = sample.shape[1] + 1
        directions = rng.standard_normal((trees, depth, n_dims))
        for start in range(0, depth, n_dims):
            batch = directions[:, start : start + n_dims]
            batch[:] = np.linalg.qr(batch.mT).Q.mT
        projections = directions @ _project_to_sphere(sample, radius).T

        fitted_depth = min(depth, (len(sample) // _SAMPLES_PER_SPLIT).bit_length())
        medians = np.zeros((trees, 2**fitted_depth))
        for tree in range(trees):
            nodes = np.ones(len(sample), np.int64)
            for projection in projections[tree, :fitted_depth]:
                unique_nodes, sizes = np.unique(nodes, return_counts=True)
                ordered = projection[np.lexsort((projection, nodes))]
                starts = lengths_to_offsets(sizes)[:-1]
                lower = ordered[starts + (sizes - 1) // 2]
                upper = ordered[starts + sizes // 2]
                medians[tree, unique_nodes] = (lower + upper) / 2
                nodes = 2 * nodes + (projection > medians[tree, nodes])
        return cls(
            radius, directions, medians, np.sort(projections)[:, :, len(sample) // 2]
        )

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf ID in each tree, indexed by (vector, tree)."""
        n_trees, depth, _ = self.directions.shape
        projections = self.directions @ _project_to_sphere(vectors, self.radius).T
        nodes = np.ones((n_trees, len(vectors)), np.int64)
        for level in range(depth):
            if 2**level < self.medians.shape[1]:
                thresholds = np.take_along_axis(self.medians, nodes, axis=1)
            else:
                thresholds = self.level_medians[:, level, None]
            nodes = 2 * nodes + (projections[:, level] > thresholds)
        return nodes.T + np.arange(n_trees) * _TREE_STRIDE

    def leaves_near(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-first order, using one priority queue across all trees."""
        n_trees, depth, _ = self.directions.shape
        projections = (
            self.directions[:, :, :-1] @ (query / np.linalg.norm(query))
        ).tolist()
        get_median = self.medians.item
        get_level_median = self.level_medians.item
        fitted_limit = self.medians.shape[1]
        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        while queue:
            distance, tree, node = heapq.heappop(queue)
            for level in range(node.bit_length() - 1, depth):
                threshold = (
                    get_median(tree, node)
                    if node < fitted_limit
                    else get_level_median(tree, level)
                )
                margin = projections[tree][level] - threshold
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (distance + margin * margin, tree, node ^ 1))
            yield node + tree * _TREE_STRIDE

    def leaves_until(
        self, query: np.ndarray, leaf_ids: Sequence[Sequence[int]]
    ) -> np.ndarray:
        """Count the leaves probed to reach each vector, given its IDs from :meth:`leaves_of`."""
        leaf_ids, probe_counts = np.asarray(leaf_ids), np.zeros(len(leaf_ids), np.int64)
        target_leaves = set(leaf_ids.ravel().tolist())
        for count, leaf in enumerate(self.leaves_near(query), 1):
            if leaf in target_leaves:
                probe_counts[(probe_counts == 0) & (leaf_ids == leaf).any(axis=1)] = (
                    count
                )
                if probe_counts.all():
                    break
        return probe_counts


def _project_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )
