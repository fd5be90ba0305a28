"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves the vectors again and again at the median of their projection
on a random direction. All nodes of one level share their direction, so a tree
is one small matrix and its medians. A query walks all trees through one
priority queue, nearest split first, and collects leaves; the vectors in those
leaves are then ranked by their exact distance.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """``directions``: trees x levels x dimensions. ``medians``: trees x
    (2**levels - 1), a node's children follow it as in a heap."""

    directions: np.ndarray
    medians: np.ndarray

    @property
    def levels(self) -> int:
        return self.directions.shape[1]

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """Leaf of each vector in each tree, numbered over the whole forest."""
        out = np.empty((len(x), len(self.directions)), np.int64)
        for t, (lines, cuts) in enumerate(zip(self.directions, self.medians)):
            side, node = x @ lines.T, np.zeros(len(x), np.int64)
            for level in range(self.levels):
                node = 2 * node + 1 + (side[:, level] > cuts[node])
            out[:, t] = node - (2**self.levels - 1) + t * 2**self.levels
        return out

    def search(self, query: np.ndarray, probes: int) -> list[int]:
        """The first ``probes`` leaves that the shared queue reaches. A node's
        priority is the narrowest margin by which its path left the query's side."""
        side, inner = self.directions @ query, 2**self.levels - 1
        queue = [(0.0, t, 0, 0) for t in range(len(self.directions))]
        found = []
        while queue and len(found) < probes:
            far, t, node, level = heapq.heappop(queue)
            while node < inner:
                gap = side[t, level] - self.medians[t, node]
                left = 2 * node + 1
                heapq.heappush(queue, (max(far, abs(gap)), t, left + (gap <= 0), level + 1))
                node, level = left + (gap > 0), level + 1
            found.append(node - inner + t * (inner + 1))
        return found


def grow(sample: np.ndarray, trees: int, levels: int, seed: int = 11) -> Forest:
    """Fit a forest to the rows of ``sample``."""
    rng = np.random.default_rng(seed)
    directions = rng.standard_normal((trees, levels, sample.shape[1])).astype(np.float32)
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    medians = np.zeros((trees, 2**levels - 1), np.float32)
    for t in range(trees):
        side, node = sample @ directions[t].T, np.zeros(len(sample), np.int64)
        for level in range(levels):
            order = np.lexsort((side[:, level], node))
            nodes, first, count = np.unique(node[order], return_index=True, return_counts=True)
            medians[t, nodes] = side[order[first + (count - 1) // 2], level]
            node = 2 * node + 1 + (side[:, level] > medians[t, node])
    return Forest(directions, medians)
