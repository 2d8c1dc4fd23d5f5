"""Hierarchical k-means tree with best-bin-first search (Muja and Lowe, PAMI 2014)."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 10
# Score each node this many standard deviations above its centroid, so that a high-variance
# internal node can compete with a low-variance leaf.
_OPTIMISM = 4.0


@dataclass(frozen=True)
class KMeansTree:
    """K-means tree rooted at node 0. Children are stored as index ranges, empty for leaves."""

    centroids: np.ndarray
    deviations: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, vectors: np.ndarray, branching_factor: int, leaf_size: int, seed: int
    ) -> "KMeansTree":
        """Split nodes until each leaf has at most ``leaf_size`` vectors or only identical ones."""
        rng = np.random.default_rng(seed)
        nodes = [np.arange(len(vectors))]
        centroids = []
        deviations = []
        children = []
        for members in nodes:
            node_vectors = vectors[members]
            centroids.append(node_vectors.mean(axis=0))
            deviations.append(np.sqrt(node_vectors.var(axis=0).mean()))
            clusters = []
            if len(members) > leaf_size:
                num_clusters = min(
                    branching_factor, math.ceil(2 * len(node_vectors) / leaf_size)
                )
                labels = _k_means(node_vectors, num_clusters, rng)
                clusters = [members[labels == label] for label in np.unique(labels)]
            first_child = len(nodes)
            nodes.extend(clusters if len(clusters) > 1 else [])
            children.append(range(first_child, len(nodes)))
        return cls(np.array(centroids), np.array(deviations), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, members = stack.pop()
            leaves[members] = node
            if children := self.children[node]:
                nearest = _nearest_centroids(
                    vectors[members], self.centroids[children.start : children.stop]
                )
                stack += [
                    (children[n], members[nearest == n]) for n in np.unique(nearest)
                ]
        return leaves

    def best_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, prioritizing the highest estimated inner product with the query."""
        deviation_weight = _OPTIMISM * np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not (children := self.children[node]):
                yield node
                continue
            child_slice = slice(children.start, children.stop)
            scores = (
                self.centroids[child_slice] @ query
                + deviation_weight * self.deviations[child_slice]
            )
            for entry in zip((-scores).tolist(), children):
                heapq.heappush(queue, entry)


def _k_means(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return each vector's cluster label using Lloyd's algorithm with k-means++ initialization."""
    seeds = [vectors[rng.integers(len(vectors))]]
    sq_distances = ((vectors - seeds[0]) ** 2).sum(axis=1)
    while len(seeds) < num_clusters and 0 < sq_distances.sum() < np.inf:
        seeds.append(
            vectors[rng.choice(len(vectors), p=sq_distances / sq_distances.sum())]
        )
        sq_distances = np.minimum(
            sq_distances, ((vectors - seeds[-1]) ** 2).sum(axis=1)
        )
    labels = _nearest_centroids(vectors, np.array(seeds))
    for _ in range(_LLOYD_ITERATIONS):
        centroids = [
            vectors[labels == label].mean(axis=0) for label in np.unique(labels)
        ]
        labels = _nearest_centroids(vectors, np.array(centroids))
    return labels


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)
