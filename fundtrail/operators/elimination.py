"""Node elimination for `linear_flow` tasks, collapsing cycles and chains into one hop. Nodes are indexed from 0."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGE_COLUMNS = ["src", "dst", "weight"]

# A node's incoming edges may be deferred to the next hop if that delays at most this fraction of its value.
_MAX_DELAYED_SHARE = 0.75

# Edge budget for elimination: _GROWTH edges per input edge, plus _SPARE_LINKS.
_GROWTH = 3
_SPARE_LINKS = 2**18


class PropagationPlan(NamedTuple):
    """The operations applied in one hop. Each edge set is three arrays: src, dst and weight.

    `steps` are applied in order within the hop, and flow along the `waiting` edges is deferred to the next hop.
    `escaping` is, for each node, 1 minus the weight of the self-loops eliminated there.
    """

    waiting: Sequence[np.ndarray]
    steps: Sequence[Sequence[np.ndarray]] = ()
    escaping: np.ndarray | float = 1.0

    def settle(
        self, value: np.ndarray, pending: np.ndarray, hops: int, tolerance: float
    ) -> bool:
        """Propagate `pending` and add it to `value`, both in place. Return whether it converged within `hops`."""
        for _ in range(hops):
            for src, dst, weight in self.steps:
                np.add.at(pending, dst, weight * pending[src])
            value += pending / self.escaping
            src, dst, weight = self.waiting
            pending[:] = np.bincount(dst, weight * pending[src], len(pending))
            if (pending <= tolerance * value).all():
                return True
        return False


def eliminate_nodes(edge_arrays: Sequence[np.ndarray], size: int) -> PropagationPlan:
    """Build a plan with the same steady state as `edge_arrays`, in which high-gain cycles need no extra hops.

    Uses incomplete Gaussian elimination: nodes are eliminated by connecting their predecessors to their successors
    until cycles reduce to self-loops. Where that would cause fill-in, a node with enough inflow from elsewhere has
    its incoming edges deferred instead. Once the edge budget is exhausted, so do the nodes closest to qualifying.
    """
    links = pd.DataFrame(dict(zip(_EDGE_COLUMNS, edge_arrays)))
    rng = np.random.default_rng(0)
    budget = _GROWTH * len(links) + _SPARE_LINKS
    diagonal, delayed_share, stalled = np.ones(size), np.zeros(size), False
    forward, backward, deferred = [], [], [links[:0]]

    def sum_inflow(edges: pd.DataFrame) -> np.ndarray:
        return np.bincount(edges.dst, edges.weight, size)

    def to_scaled_arrays(edges: pd.DataFrame) -> list[np.ndarray]:
        return [
            edges.src.to_numpy(),
            edges.dst.to_numpy(),
            edges.weight.to_numpy() / diagonal[edges.src],
        ]

    while len(links):
        diagonal = np.maximum(
            diagonal - sum_inflow(links[links.src == links.dst]), 1e-15
        )
        links = (
            links[links.src != links.dst]
            .groupby(["src", "dst"], as_index=False, sort=False)
            .sum()
        )
        share_if_deferred = ((delayed_share + sum_inflow(links)) / diagonal)[links.dst]
        should_defer = (
            share_if_deferred
            <= (np.quantile(share_if_deferred, 0.25) if stalled else _MAX_DELAYED_SHARE)
        ) & (_estimate_fill_in(links, size)[links.dst] > 0)
        deferred.append(links[should_defer])
        delayed_share = delayed_share + sum_inflow(links[should_defer])
        links = links[~should_defer]

        is_pivot = _select_pivots(
            links,
            rng.random(size),
            room=budget - sum(map(len, [links, *forward, *backward, *deferred])),
        )
        in_edges = links[is_pivot[links.dst]]
        out_edges = links[is_pivot[links.src]]
        backward.append(in_edges)
        forward.append(out_edges)
        stalled = in_edges.empty and out_edges.empty

        scaled_out = out_edges.assign(weight=out_edges.weight / diagonal[out_edges.src])
        delayed_share += sum_inflow(
            scaled_out.assign(weight=scaled_out.weight * delayed_share[scaled_out.src])
        )
        pairs = in_edges.merge(
            scaled_out, left_on="dst", right_on="src", suffixes=("_in", "_out")
        )
        fill_edges = pairs.assign(
            src=pairs.src_in,
            dst=pairs.dst_out,
            weight=pairs.weight_in * pairs.weight_out,
        )[_EDGE_COLUMNS]
        links = pd.concat(
            [links[~(is_pivot[links.src] | is_pivot[links.dst])], fill_edges],
            ignore_index=True,
        )
    return PropagationPlan(
        to_scaled_arrays(pd.concat(deferred)),
        [to_scaled_arrays(step) for step in (*forward, *reversed(backward))],
        diagonal,
    )


def _estimate_fill_in(links: pd.DataFrame, size: int) -> np.ndarray:
    """Return an upper bound on the net number of edges added by eliminating each node."""
    in_degree = np.bincount(links.dst, minlength=size)
    out_degree = np.bincount(links.src, minlength=size)
    return (in_degree * out_degree - in_degree - out_degree).clip(0)


def _select_pivots(
    links: pd.DataFrame, tie_breakers: np.ndarray, room: int
) -> np.ndarray:
    """Return a mask of nodes with less fill-in than their neighbours, adding at most `room` edges in total."""
    fill_in = _estimate_fill_in(links, len(tie_breakers))
    rank = fill_in + tie_breakers
    is_pivot = fill_in <= max(room, 0)
    is_pivot[np.where(rank[links.src] > rank[links.dst], links.src, links.dst)] = False
    return is_pivot & ((fill_in == 0) | (np.cumsum(fill_in * is_pivot) <= room))
