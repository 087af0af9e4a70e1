"""Random-projection trees and their search through one shared priority queue."""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """Complete binary trees: for each tree and inner node (in heap order) a direction and the value that splits it.

    ``sizes`` has each leaf's share of the sample, which tells the search how
    many candidates a leaf brings.
    """

    directions: np.ndarray  # trees, nodes, dimensions
    splits: np.ndarray      # trees, nodes
    sizes: np.ndarray       # trees, leaves


def grow(sample: np.ndarray, trees: int, depth: int, seed: int = 5) -> Forest:
    """Split ``sample`` at the median along the line through two random points of each node, ``depth`` times."""
    random = np.random.default_rng(seed)
    inner, width = 2 ** depth - 1, sample.shape[1]
    directions, splits = np.zeros((trees, inner, width), np.float32), np.zeros((trees, inner), np.float32)
    sizes = np.zeros((trees, inner + 1))
    for tree in range(trees):
        members = {0: np.arange(len(sample))}
        for node in range(inner):
            rows = members.pop(node)
            if len(rows) > 1:
                one, two = sample[random.choice(rows, 2, replace=False)]
                line = two - one
            else:
                line = random.standard_normal(width)
            directions[tree, node] = line / max(float(np.linalg.norm(line)), 1e-12)
            along = sample[rows] @ directions[tree, node]
            splits[tree, node] = np.median(along) if len(rows) else 0
            right = along > splits[tree, node]
            members[2 * node + 1], members[2 * node + 2] = rows[~right], rows[right]
        sizes[tree] = [len(members[inner + leaf]) / max(1, len(sample)) for leaf in range(inner + 1)]
    return Forest(directions, splits, sizes)


def leaves(forest: Forest, vectors: np.ndarray) -> np.ndarray:
    """The leaf of every vector in every tree, numbered through all trees: rows by trees."""
    trees, inner, _ = forest.directions.shape
    out = np.zeros((len(vectors), trees), np.int64)
    for tree in range(trees):
        node = np.zeros(len(vectors), np.int64)
        while inner and node[:1].size and node[0] < inner:
            side = np.einsum("ij,ij->i", vectors, forest.directions[tree, node]) > forest.splits[tree, node]
            node = 2 * node + 1 + side
        out[:, tree] = node - inner + tree * (inner + 1)
    return out


def nearest_leaves(forest: Forest, vector: np.ndarray, share: float) -> list[int]:
    """Leaves to search for ``vector``, best first, until they hold ``share`` of all rows.

    All trees wait in one queue, ordered by how far beyond a split a branch
    lies at most, so the search goes on in whichever tree looks best.
    """
    trees, inner, _ = forest.directions.shape
    margins = np.einsum("tnd,d->tn", forest.directions, vector) - forest.splits
    queue = [(0.0, tree, 0) for tree in range(trees)]
    found, held = [], 0.0
    while queue and held < share:
        far, tree, node = heapq.heappop(queue)
        while node < inner:
            margin = float(margins[tree, node])
            near = 2 * node + 1 + (margin > 0)
            heapq.heappush(queue, (far + margin * margin, tree, 4 * node + 3 - near))
            node = near
        found.append(node - inner + tree * (inner + 1))
        held += forest.sizes[tree, node - inner]
    return found
