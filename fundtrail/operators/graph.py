"""Graph connectivity algorithms over edge lists with the columns `scope`, `src` and `dst`.

Each value of `scope` is an independent graph, and all are processed together. Every algorithm iterates
joins and aggregations until convergence, so there is no limit on path length.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtrail.operators.frames import union_by_name
from fundtrail.operators.joins import lookup_join
from fundtrail.workspace import (
    iterate_until_converged,
    materialize,
    materialize_with_metrics,
)

NODE_KEYS = ["scope", "node"]

# A shortcut this long can only be repeating a cycle, and doubling it further would overflow.
_MAX_SHORTCUT = 2**40


def get_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(
        "scope", F.explode(F.array("src", "dst")).alias("node")
    ).distinct()


def with_component_sizes(members: DataFrame) -> DataFrame:
    """Add a `members` column with the size of each node's `component`."""
    sizes = members.groupBy("scope", "component").agg(F.count("*").alias("members"))
    return lookup_join(members, sizes, ["scope", "component"])


def _join_endpoints(
    edges: DataFrame, nodes: DataFrame, column: str, how: str
) -> DataFrame:
    """Join `column` of `nodes` to both endpoints of each edge, as ``src_<column>`` and ``dst_<column>``."""
    for endpoint in ("src", "dst"):
        values = nodes.select(
            "scope",
            F.col("node").alias(endpoint),
            F.col(column).alias(f"{endpoint}_{column}"),
        )
        edges = lookup_join(edges, values, ["scope", endpoint], how)
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with the minimum node ID of its `component`, ignoring edge direction.

    A node's parent is its smallest neighbour with a lower ID. Each iteration points every node at its grandparent
    and moves all other edges to the parents of their endpoints, until only stars remain. That takes about
    log(n) iterations, regardless of diameter (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for
    Connected Components", 2019).
    """

    def orient_high_to_low(u: Column | str, v: Column | str) -> list[Column]:
        return [F.greatest(u, v).alias("src"), F.least(u, v).alias("dst")]

    def compress_paths(current_edges: DataFrame) -> DataFrame:
        parents = current_edges.groupBy("scope", F.col("src").alias("node")).agg(
            F.min("dst").alias("parent")
        )
        is_parent_edge = F.col("dst") == F.col("src_parent")
        new_src = F.when(is_parent_edge, F.col("src")).otherwise(F.col("src_parent"))
        has_changed = ~is_parent_edge | F.col("dst_parent").isNotNull()
        return (
            _join_endpoints(current_edges, parents, "parent", "left")
            .select(
                "scope",
                *orient_high_to_low(new_src, F.coalesce("dst_parent", "dst")),
                has_changed.alias("moved"),
            )
            .filter("src != dst")
            .groupBy("scope", "src", "dst")
            .agg(F.bool_or("moved").alias("moved"))
        )

    initial_edges = materialize(
        edges.filter("src != dst")
        .select("scope", *orient_high_to_low("src", "dst"))
        .distinct()
    )
    stars = iterate_until_converged(initial_edges, compress_paths, F.col("moved"))
    return stars.selectExpr(
        "scope", "explode(array(src, dst)) AS node", "dst AS component"
    ).distinct()


def components_by_shared_key(
    df: DataFrame, id_col: str, keys: Sequence[str]
) -> DataFrame:
    """Label each ID in `id_col` that shares a value of `keys` with another with the minimum ID of its `component`.

    IDs are connected to the minimum ID per key rather than pairwise, so the edge count stays linear.
    """
    id_keys = df.select(id_col, *keys).dropna()
    shared_keys = (
        id_keys.groupBy(*keys)
        .agg(F.min(id_col).alias("dst"), F.max(id_col).alias("last"))
        .filter("dst != last")
    )
    edges = lookup_join(id_keys, shared_keys, keys, "inner").select(
        F.lit(0).alias("scope"), F.col(id_col).alias("src"), "dst"
    )
    return connected_components(edges).select(F.col("node").alias(id_col), "component")


def propagate_min_label(edges: DataFrame, seeds: DataFrame, cost: int) -> DataFrame:
    """Label each `node` with the minimum (`distance`, `origin`) propagated along `edges` from `seeds`.

    `seeds` has those columns too, and every edge adds `cost` to the distance. Each node also receives labels
    through one `shortcut` to its farthest known ancestor, which up to doubles in length per iteration (pointer
    jumping). A simple chain or cycle therefore takes a logarithmic number of iterations, and no graph needs
    more than its diameter. `edges` is read in every iteration.
    """
    one_hop = edges.selectExpr("scope", "dst AS node", "1L AS hops", "src")

    def aggregate_messages(*message_dfs: DataFrame) -> DataFrame:
        return (
            union_by_name(message_dfs)
            .groupBy(*NODE_KEYS)
            .agg(
                F.min("label").alias("label"),
                F.max("shortcut").alias("shortcut"),
                F.min("previous").alias("previous"),
            )
        )

    def step(state: DataFrame) -> DataFrame:
        shortcuts = state.select(*NODE_KEYS, "shortcut.*").filter(
            F.col("hops") < _MAX_SHORTCUT
        )
        # Force a sort-merge join: both sides are graph-sized but compress well, so Spark would broadcast one every iteration.
        upstream = state.select(
            "scope", F.col("node").alias("src"), "label", "shortcut"
        ).hint("merge")
        messages = lookup_join(
            union_by_name([one_hop, shortcuts]), upstream, ["scope", "src"], "inner"
        ).select(
            *NODE_KEYS,
            F.col("label")
            .withField("distance", F.col("label.distance") + cost * F.col("hops"))
            .alias("label"),
            F.col("shortcut")
            .withField("hops", F.col("shortcut.hops") + F.col("hops"))
            .alias("shortcut"),
        )
        return aggregate_messages(
            messages, state.selectExpr(*NODE_KEYS, "label", "label AS previous")
        )

    label = F.struct(F.col("distance").cast("long").alias("distance"), "origin")
    initial_state = aggregate_messages(
        seeds.select(*NODE_KEYS, label.alias("label"), label.alias("previous")),
        one_hop.select(*NODE_KEYS, F.struct("hops", "src").alias("shortcut")),
    )
    final_state = iterate_until_converged(
        materialize(initial_state), step, ~F.col("label").eqNullSafe(F.col("previous"))
    )
    return final_state.filter(F.col("label").isNotNull()).select(*NODE_KEYS, "label.*")


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each `node` reachable from `sources`, its hop `distance` and nearest `origin` (lowest ID on ties)."""
    return propagate_min_label(
        edges,
        sources.withColumns({"distance": F.lit(0), "origin": F.col("node")}),
        cost=1,
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` on a directed cycle with the minimum node ID of its strongly connected `component`.

    Nodes are ranked randomly, and each is labelled with its lowest-ranked ancestor and descendant. If those
    are the same node, it identifies the component. Among the remaining nodes, an edge whose endpoints have
    different labels can't be on a cycle and is dropped, and the search repeats on all subgraphs at once.
    """
    assignments = [get_nodes(edges).limit(0).withColumn("leader", F.col("node"))]
    remaining_edges = edges.filter("src != dst")
    while (core_edges := _trim_dead_ends(remaining_edges)) is not None:
        labels = materialize(_label_bidirectionally(core_edges, seed=len(assignments)))
        is_resolved = F.col("first.upstream") == F.col("first.downstream")
        assignments.append(
            labels.filter(is_resolved).select(
                *NODE_KEYS, F.col("first.upstream").alias("leader")
            )
        )
        remaining_edges = _join_endpoints(
            core_edges, labels.filter(~is_resolved), "first", "inner"
        ).filter("src_first = dst_first")

    members = union_by_name(assignments)
    components = members.groupBy("scope", "leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(
        members, components.filter("size > 1"), ["scope", "leader"], "inner"
    ).select(*NODE_KEYS, "component")


def _trim_dead_ends(edges: DataFrame) -> DataFrame | None:
    """Prune source and sink nodes while each pass removes at least 20% of the edges. Return None if none remain."""
    remaining = materialize_with_metrics(
        edges.select("scope", "src", "dst"), links=F.count("*")
    )
    previous_count = math.inf
    while 0 < remaining.figures["links"] <= 0.8 * previous_count:
        previous_count = remaining.figures["links"]
        remaining = materialize_with_metrics(
            _drop_dead_ends(remaining.rows), links=F.count("*")
        )
    return remaining.rows if remaining.figures["links"] else None


def _drop_dead_ends(edges: DataFrame) -> DataFrame:
    """Keep only edges between nodes that have both incoming and outgoing edges."""
    node_flags = (
        edges.select("scope", F.posexplode(F.array("src", "dst")).alias("end", "node"))
        .groupBy(*NODE_KEYS)
        .agg((F.min("end") < F.max("end")).alias("passes"))
    )
    return _join_endpoints(
        edges, node_flags.filter("passes"), "passes", "inner"
    ).select(*edges.columns)


def _label_bidirectionally(edges: DataFrame, seed: int) -> DataFrame:
    def orient_edges(is_backward: bool, src: str, dst: str) -> DataFrame:
        scope = F.struct("scope", F.lit(is_backward).alias("backward")).alias("scope")
        return edges.select(scope, F.col(src).alias("src"), F.col(dst).alias("dst"))

    bidirectional_edges = union_by_name(
        [orient_edges(False, "src", "dst"), orient_edges(True, "dst", "src")]
    )
    seeds = get_nodes(bidirectional_edges).withColumns(
        {"distance": F.xxhash64(F.lit(seed), "node"), "origin": F.col("node")}
    )
    is_backward = F.col("scope.backward")
    origins = F.struct(
        F.max(F.when(~is_backward, F.col("origin"))).alias("upstream"),
        F.max(F.when(is_backward, F.col("origin"))).alias("downstream"),
    )
    labelled = propagate_min_label(bidirectional_edges, seeds, cost=0)
    return labelled.groupBy(F.col("scope.scope").alias("scope"), "node").agg(
        origins.alias("first")
    )
