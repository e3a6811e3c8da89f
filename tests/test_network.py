import random
from collections import Counter
from itertools import pairwise, permutations

import numpy as np
import pytest

from fundtrail.operators import elimination, linear_flow
from fundtrail.operators.frames import create_local_df
from fundtrail.operators.graph import (
    connected_components,
    find_nearest_sources,
    strongly_connected_components,
)
from fundtrail.operators.linear_flow import solve_flow
from fundtrail.plans.network import committee_influence_rank
from fundtrail.plans.party_origins import (
    multi_hop_candidate_totals,
    multi_hop_party_shares,
)
from tests.brute_force import all_pairs_distances, solve_steady_state
from tests.compare import assert_rows, run_reference_sql
from tests.example import EXAMPLE_TOTALS
from tests.usage import usage_of


@pytest.fixture(scope="module")
def graph():
    """Return edges for a long chain with inbound branches, a ring, a hub, connected cycles and a random subgraph.

    Includes a self-loop and a duplicate edge.
    """
    rng = random.Random(4)
    ring = rng.sample(range(200, 350), 150)
    return [
        *pairwise(range(150, 0, -1)),
        *((900 + n, 4 * n) for n in range(1, 37)),
        *pairwise([*ring, ring[0]]),
        *((999, spoke) for spoke in range(400, 500)),
        *((rng.randrange(600, 680), rng.randrange(600, 680)) for _ in range(110)),
        (700, 701),
        (701, 700),
        (701, 702),
        (702, 703),
        (703, 702),
        (703, 702),
        (800, 800),
    ]


@pytest.fixture
def links(spark, graph):
    other_scope_edges = [(2, 1, 999), (2, 999, 1)]
    return create_local_df(
        spark,
        [*((1, *edge) for edge in graph), *other_scope_edges],
        "scope int, src int, dst int",
    )


def test_connected_components(links, graph):
    distances = all_pairs_distances([*graph, *(edge[::-1] for edge in graph)])
    expected = [
        (1, node, min(reachable))
        for node, reachable in distances.items()
        if len(reachable) > 1
    ]
    assert_rows(connected_components(links), [*expected, (2, 1, 1), (2, 999, 1)])


def test_strongly_connected_components(links, graph):
    distances = all_pairs_distances(graph)
    components = {
        node: [other for other in reachable if node in distances[other]]
        for node, reachable in distances.items()
    }
    expected = [
        (1, node, min(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    assert_rows(
        strongly_connected_components(links), [*expected, (2, 1, 1), (2, 999, 1)]
    )


def test_find_nearest_sources(spark, links, graph):
    sources = [150, 200, 600, 601, 602, 603, 5000]
    distances = {**all_pairs_distances(graph), 5000: {5000: 0}}
    paths = sorted(
        (
            (hops, source, node)
            for source in sources
            for node, hops in distances[source].items()
        ),
        reverse=True,
    )
    expected = {node: (1, node, hops, source) for hops, source, node in paths}
    sources_df = create_local_df(
        spark, [(1, source) for source in sources], "scope int, node int"
    )
    assert_rows(find_nearest_sources(links, sources_df), expected.values())


def test_flow_is_accurate_for_tiny_values_in_high_gain_cycles_and_long_chains(spark):
    weights = {
        (1, 2): 1.0,
        (2, 1): 0.99999,
        (3, 4): 1.0,
        (4, 3): 1.0,
        (4, 1): 0.5,  # A cycle with no inflow
        **dict.fromkeys(pairwise([5, 6, 7, 5]), 0.9),
        **dict.fromkeys(pairwise(range(100, 140)), 0.001),
        **dict.fromkeys(permutations(range(200, 212), 2), 0.04),
    }
    sources = {
        (1, "a"): 0.00001,
        (5, "a"): 1.0,
        (100, "b"): 1.0,
        (120, "a"): 1.0,
        (200, "b"): 1.0,
    }
    edge_rows = [(0, *edge, weight) for edge, weight in weights.items()]
    source_rows = [(0, *key, value) for key, value in sources.items()]
    result_df = solve_flow(
        create_local_df(spark, edge_rows, "scope int, src int, dst int, weight double"),
        create_local_df(
            spark, source_rows, "scope int, node int, label string, value double"
        ),
    )
    actual = {(row.node, row.label): row.value for row in result_df.collect()}
    assert actual == pytest.approx(
        solve_steady_state(weights, sources), rel=1e-8, abs=0
    )


def solve_clique_flow(spark, size_by_scope):
    """Return actual and expected flow values for one clique per scope, with eight source labels per node."""
    edge_rows, source_rows, expected = [], [], {}
    for scope, size in size_by_scope.items():
        weights = dict.fromkeys(permutations(range(size), 2), 0.2 / size)
        sources = {(i % size, f"label {i}"): 1.0 + i for i in range(8 * size)}
        edge_rows += [(scope, *edge, weight) for edge, weight in weights.items()]
        source_rows += [(scope, *key, value) for key, value in sources.items()]
        expected |= {
            (scope, *key): value
            for key, value in solve_steady_state(weights, sources).items()
        }
    result_rows = solve_flow(
        create_local_df(spark, edge_rows, "scope int, src int, dst int, weight double"),
        create_local_df(
            spark, source_rows, "scope int, node int, label string, value double"
        ),
    ).collect()
    assert len(result_rows) == len(expected)
    return {row[:3]: row.value for row in result_rows}, pytest.approx(
        expected, rel=1e-8, abs=0
    )


def test_flow_does_not_reshuffle_labels_on_every_hop(spark):
    with usage_of(spark) as usage:
        actual, expected = solve_clique_flow(spark, {0: 40})
    assert actual == expected
    assert 0 < usage.shuffled_rows < (40 * 39) * (8 * 40) / 3


def test_flow_solves_scope_exceeding_partition_edge_limit(spark, monkeypatch):
    monkeypatch.setattr(linear_flow, "_LINKS_PER_PART", 20)
    actual, expected = solve_clique_flow(spark, {0: 6, 1: 3})
    assert actual == expected


def solve_flow_cells(spark, weights, sources):
    edge_rows = [(0, *edge, weight) for edge, weight in weights.items()]
    source_rows = [(0, *key, value) for key, value in sources.items()]
    result_rows = solve_flow(
        create_local_df(spark, edge_rows, "scope int, src int, dst int, weight double"),
        create_local_df(
            spark, source_rows, "scope int, node int, label string, value double"
        ),
    ).collect()
    flow_values = {(row.node, row.label): row.value for row in result_rows}
    assert len(flow_values) == len(result_rows)
    return flow_values


def test_high_gain_cycle_does_not_reshuffle_or_rewrite_all_rows(spark):
    weights = {
        **dict.fromkeys(permutations(range(3), 2), 0.499),
        **{(0, leaf): 0.5 for leaf in range(3, 60)},
    }
    sources = {(i % 3, f"label {i}"): 1.0 + i for i in range(200)}
    with usage_of(spark) as usage:
        actual = solve_flow_cells(spark, weights, sources)
    assert actual == pytest.approx(
        solve_steady_state(weights, sources), rel=1e-8, abs=0
    )
    assert (
        0 < usage.shuffled_rows < len(actual) <= usage.written_rows < 1.1 * len(actual)
    )


def test_multiple_labels_propagate_to_end_of_long_chain(spark):
    actual = solve_flow_cells(
        spark,
        dict.fromkeys(pairwise(range(900)), 1.0),
        {(0, "a"): 0.25, (0, "b"): 0.75},
    )
    assert actual == {
        (node, label): value
        for node in range(900)
        for label, value in [("a", 0.25), ("b", 0.75)]
    }


def test_residual_flow_propagates_after_task_hop_limit(spark, monkeypatch):
    monkeypatch.setattr(linear_flow, "_HOPS_IN_PART", 1)
    weights = {
        (node, (node + offset) % 30): 0.01 for node in range(30) for offset in (1, 2, 3)
    }
    sources = {(0, "a"): 1.0, (9, "b"): 1.0}
    assert solve_flow_cells(spark, weights, sources) == pytest.approx(
        solve_steady_state(weights, sources), rel=1e-8, abs=0
    )


@pytest.mark.parametrize(
    ("clique", "inflow", "has_room"), [(2, 0.3, True), (40, 0.3, True), (2, 0.8, False)]
)
def test_high_gain_clique_of_high_degree_nodes_converges_quickly(
    monkeypatch, clique, inflow, has_room
):
    if not has_room:
        monkeypatch.setattr(elimination, "_GROWTH", 0)
        monkeypatch.setattr(elimination, "_SPARE_LINKS", 0)
    rng, nodes = random.Random(7), range(300)
    weights = {
        (src, dst): 1e-6 if dst < clique else inflow / 6
        for dst in nodes
        for src in rng.sample(nodes, 6)
    }
    weights |= dict.fromkeys(permutations(range(clique), 2), 0.9999 / (clique - 1))
    edge_arrays = [
        np.array(column) for column in (*zip(*weights), list(weights.values()))
    ]
    values = np.zeros(len(nodes))
    residual = np.eye(len(nodes))[0]
    assert elimination.eliminate_nodes(edge_arrays, len(nodes)).settle(
        values, residual, hops=128, tolerance=1e-10
    )
    actual = {(node, "a"): values[node] for node in nodes}
    assert actual == pytest.approx(
        solve_steady_state(weights, {(0, "a"): 1.0}), rel=1e-8, abs=0
    )


def test_influence_rank_satisfies_pagerank_equations(spark, any_dir):
    edges = run_reference_sql("transfer_links", any_dir)
    expected = {}
    for year in {edge.cycle_year for edge in edges}:
        amounts = {
            (edge.src, edge.dst): float(edge.amount)
            for edge in edges
            if edge.cycle_year == year
        }
        ids = sorted({node for edge in amounts for node in edge})
        adjacency = np.array(
            [[amounts.get((src, dst), 0) for src in ids] for dst in ids], dtype=float
        )
        adjacency[:, adjacency.sum(axis=0) == 0] = 1
        scores = np.linalg.solve(
            np.eye(len(ids)) - 0.85 * adjacency / adjacency.sum(axis=0),
            np.full(len(ids), 0.15 / len(ids)),
        )
        expected |= {(year, entity): score for entity, score in zip(ids, scores)}
    actual = {
        row[:2]: row.score for row in committee_influence_rank(spark, any_dir).collect()
    }
    assert actual == pytest.approx(expected, rel=1e-8, abs=0)


def test_party_funds_are_traced_through_any_number_of_committees(spark, any_dir):
    party_committees = {
        (row.cycle_year, row.cmte_id)
        for row in run_reference_sql("party_committees", any_dir)
    }
    net_amounts = Counter()
    for row in run_reference_sql("routed_transactions", any_dir):
        if row.route in ("receipt", "both") and row.giver_id != row.recipient_id:
            donor = (row.cycle_year, row.giver_id)
            net_amounts[
                donor if donor in party_committees else row.industry,
                (row.cycle_year, row.recipient_id),
            ] += row.amount
    total_receipts = Counter()
    for (_, committee), net in (+net_amounts).items():
        total_receipts[committee] += net
    shares = {
        (source, committee): float(net / total_receipts[committee])
        for (source, committee), net in (+net_amounts).items()
    }
    expected = solve_steady_state(
        {edge: share for edge, share in shares.items() if edge[0] in party_committees},
        {
            edge[::-1]: share
            for edge, share in shares.items()
            if edge[0] not in party_committees
        },
    )
    actual = {
        (row[:2], row.industry): row.origin_share
        for row in multi_hop_party_shares(spark, any_dir).collect()
    }
    assert actual == pytest.approx(expected, rel=1e-8, abs=0)


def test_multi_hop_totals_attribute_party_coded_funds_to_source_industries(
    spark, example_dir
):
    unchanged = [row for row in EXAMPLE_TOTALS if row[1] != "N02"]
    reattributed = [
        (2016, "N02", "E1100", 500 + 50 / 4),
        (2016, "N02", "F2100", 50 * 3 / 4),
        (2016, "N02", "H1100", 150),
    ]
    assert_rows(
        multi_hop_candidate_totals(spark, example_dir), unchanged + reattributed
    )
