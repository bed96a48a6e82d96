"""A hierarchical k-means tree over unit vectors, with best-bin-first traversal."""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LLOYD_ITERATIONS = 10


class Tree(NamedTuple):
    """A k-means tree rooted at node 0.

    For internal node ``n``, ``centres[n]`` has one centroid row per entry in ``children[n]``.
    A negative child ``~l`` encodes leaf ``l``. Leaves are numbered depth first, so adjacent ids
    correspond to nearby regions.
    """

    centres: list[np.ndarray]
    children: list[list[int]]
    leaves: int

    def descend(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at every level."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if node < 0:
                leaf_ids[indices] = ~node
            elif len(indices):
                labels = (vectors[indices] @ self.centres[node].T).argmax(axis=1)
                for child_index, child in enumerate(self.children[node]):
                    stack.append((child, indices[labels == child_index]))
        return leaf_ids

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order.

        The search descends to a leaf, pushing skipped branches onto a priority queue ordered by
        centroid distance, then resumes from the closest queued branch.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while node >= 0:
                distances = (-self.centres[node] @ query).tolist()
                (_, node), *skipped = sorted(zip(distances, self.children[node]))
                for branch in skipped:
                    heapq.heappush(queue, branch)
            yield ~node


def fit_tree(sample: np.ndarray, branching: int, leaf_rows: int, seed: int) -> Tree:
    """Fit a tree by repeatedly splitting a sample with spherical k-means.

    A cluster becomes a leaf when it has at most ``leaf_rows`` rows or cannot be split.
    """
    centroids, children, num_leaves = [], [], 0
    rng = np.random.default_rng(seed)
    stack = [(sample, [0], 0)]
    while stack:
        vectors, siblings, child_index = stack.pop()
        num_clusters = min(branching, math.ceil(len(vectors) / leaf_rows))
        node_centroids, labels = _k_means(vectors, num_clusters, rng)
        if len(node_centroids) == 1 and centroids:
            siblings[child_index], num_leaves = ~num_leaves, num_leaves + 1
            continue
        siblings[child_index] = len(centroids)
        centroids.append(node_centroids)
        children.append([0] * len(node_centroids))
        stack += [
            (vectors[labels == n], children[-1], n) for n in range(len(node_centroids))
        ]
    return Tree(centroids, children, num_leaves)


def _k_means(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids of up to ``num_clusters`` non-empty clusters and each vector's label."""
    centroids = np.unique(
        vectors[rng.choice(len(vectors), num_clusters, replace=False)], axis=0
    )
    for _ in range(_LLOYD_ITERATIONS if len(centroids) > 1 else 0):
        is_member = (vectors @ centroids.T).argmax(axis=1) == np.arange(len(centroids))[
            :, None
        ]
        sums = is_member @ vectors
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    non_empty, labels = np.unique(
        (vectors @ centroids.T).argmax(axis=1), return_inverse=True
    )
    return centroids[non_empty], labels
