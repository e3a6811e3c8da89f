"""Brute-force reference implementations of the library's distributed algorithms."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable

import numpy as np


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        previous, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    previous[column] + (left_char != right_char),
                    previous[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def all_pairs_distances(edges: Iterable[tuple]) -> dict[Hashable, dict[Hashable, int]]:
    """Return the shortest path length from each node to every node reachable from it."""
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
        successors[dst] |= set()
    distances = {}
    for start in successors:
        hops, queue = {start: 0}, [start]
        for node in queue:
            for neighbor in successors[node] - hops.keys():
                hops[neighbor] = hops[node] + 1
                queue.append(neighbor)
        distances[start] = hops
    return distances


def solve_steady_state(
    weights: dict[tuple, float], sources: dict[tuple, float]
) -> dict[tuple, float]:
    """Solve value = source + inflow on reachable nodes, given (src, dst) `weights` and (node, label) `sources`."""
    distances = all_pairs_distances([*weights, *((node, node) for node, _ in sources)])
    solution = {}
    for label in {label for _, label in sources}:
        nodes = sorted(
            {
                node
                for start, source_label in sources
                if source_label == label
                for node in distances[start]
            }
        )
        inflow = np.array(
            [[weights.get((src, dst), 0.0) for src in nodes] for dst in nodes]
        )
        values = np.linalg.solve(
            np.eye(len(nodes)) - inflow,
            [sources.get((node, label), 0.0) for node in nodes],
        )
        solution |= {(node, label): value for node, value in zip(nodes, values)}
    return solution
