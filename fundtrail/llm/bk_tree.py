"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), built and searched breadth-first.

A tree is stored as two parallel arrays: the distinct fingerprints, root first, and each node's incoming edge.
Edges are encoded as ``parent * 65 + distance``, so a node has at most one child per Hamming distance.
"""

from __future__ import annotations

import numpy as np

from fundtrail.llm.batches import expand_ranges

_NUM_DISTANCES = 65


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_edges(fingerprints: np.ndarray) -> np.ndarray:
    """Build the edge array for the tree formed by inserting `fingerprints` in order. The root's edge is -1."""
    edges = np.full(len(fingerprints), -1)
    pending = np.arange(1, len(fingerprints))
    parents = np.zeros_like(pending)
    while len(pending):
        candidate_edges = parents * _NUM_DISTANCES + hamming_distance(
            fingerprints[pending], fingerprints[parents]
        )
        unique_edges, first_idx, inverse_idx = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        edges[pending[first_idx]] = unique_edges
        inserted = pending[first_idx][inverse_idx]
        pending, parents = pending[inserted != pending], inserted[inserted != pending]
    return edges


def search(
    fingerprints: np.ndarray, edges: np.ndarray, queries: np.ndarray, radius: int
) -> np.ndarray:
    """Return all (query, node) index pairs within Hamming distance `radius`, as a 2 x N array.

    By the triangle inequality, only edges from d - radius to d + radius need traversing from a node at distance d.
    """
    children = np.argsort(edges)
    sorted_edges = edges[children]
    query_idx = np.arange(len(queries))
    nodes = np.zeros(len(queries), np.int64)
    matches = [np.empty((2, 0), np.int64)]
    while len(query_idx):
        distances = hamming_distance(queries[query_idx], fingerprints[nodes])
        matches.append(
            np.stack([query_idx[distances <= radius], nodes[distances <= radius]])
        )
        starts = np.searchsorted(
            sorted_edges, nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
        )
        stops = np.searchsorted(
            sorted_edges,
            nodes * _NUM_DISTANCES + np.minimum(distances + radius, 64),
            "right",
        )
        frontier_idx, edge_idx = expand_ranges(starts, stops)
        query_idx = query_idx[frontier_idx]
        nodes = children[edge_idx]
    return np.concatenate(matches, axis=1)
