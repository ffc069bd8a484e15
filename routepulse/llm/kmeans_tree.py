"""A hierarchical k-means tree with best-bin-first search (based on Muja and Lowe, 2014)."""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LLOYD_ITERATIONS = 12


class _InternalNode(NamedTuple):
    """An internal node. Each child is a node index or the bitwise complement of a leaf ID."""

    centres: np.ndarray
    reaches: np.ndarray
    children: list[int]


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - 0.5 * (centroids * centroids).sum(axis=1)).argmax(
        axis=1
    )


def _run_kmeans(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    centroids = vectors[rng.choice(len(vectors), num_clusters, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        labels = _nearest_centroids(vectors, centroids)
        clusters = [vectors[labels == cluster] for cluster in np.unique(labels)]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


class KMeansTree:
    """Recursively partitions a sample with k-means until leaves hold at most `leaf_size` vectors.

    Each node has at most `branching` children. Leaves are numbered depth-first, so leaves with
    nearby IDs are also close in vector space.
    """

    def __init__(self, sample: np.ndarray, branching: int, leaf_size: int, seed: int):
        rng = np.random.default_rng(seed)
        self.leaves = 0
        self._branches: list[_InternalNode] = []

        def build_subtree(vectors: np.ndarray) -> int:
            fanout = min(branching, math.ceil(len(vectors) / leaf_size))
            if fanout < 2 or len(clusters := _run_kmeans(vectors, fanout, rng)) < 2:
                self.leaves += 1
                return ~(self.leaves - 1)
            # Expected margin by which a cluster's best vector outscores its centroid.
            margins = [
                math.sqrt(2 * math.log(len(c)) * c.var(axis=0).mean()) for c in clusters
            ]
            centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
            children = [build_subtree(cluster) for cluster in clusters]
            self._branches.append(_InternalNode(centroids, np.array(margins), children))
            return len(self._branches) - 1

        self._root = build_subtree(np.unique(sample, axis=0))

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at each level."""
        leaves = np.empty(len(vectors), np.int32)
        stack = [(self._root, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if node < 0:
                leaves[indices] = ~node
            elif len(indices):
                centroids, _, children = self._branches[node]
                labels = _nearest_centroids(vectors[indices], centroids)
                stack += [
                    (child, indices[labels == i]) for i, child in enumerate(children)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaves, prioritizing nodes by their estimated best inner product."""
        norm = math.sqrt(query @ query)
        queue = [(0.0, self._root)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield ~node
                continue
            centroids, margins, children = self._branches[node]
            for entry in zip(
                (-(centroids @ query) - norm * margins).tolist(), children
            ):
                heapq.heappush(queue, entry)

    def promises(self, queries: np.ndarray) -> np.ndarray:
        """Return, per (query, leaf), the lowest priority `best_bins` pops up to that leaf."""
        norms = np.linalg.norm(queries, axis=1)
        priorities = np.empty((self.leaves, len(queries)))
        stack = [(self._root, np.full(len(queries), np.inf))]
        while stack:
            node, path_min = stack.pop()
            if node < 0:
                priorities[~node] = path_min
            else:
                centroids, margins, children = self._branches[node]
                child_priorities = centroids @ queries.T + np.outer(margins, norms)
                stack += zip(children, np.minimum(child_priorities, path_min))
        return priorities.T
