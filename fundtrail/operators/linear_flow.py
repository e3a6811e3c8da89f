"""Steady-state solver for linear flows over weighted graphs, including graphs with cycles."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrail.functions.money import share
from fundtrail.operators.elimination import PropagationPlan, eliminate_nodes
from fundtrail.operators.frames import union_by_name
from fundtrail.operators.joins import lookup_join, salted_join, make_salted_join
from fundtrail.session import get_parallelism
from fundtrail.workspace import MaterializedTable, materialize, materialize_with_metrics

NODE_KEYS = ["scope", "node"]
CELL_KEYS = [*NODE_KEYS, "label"]

# Each edge of a node joins to all of its labels, so a node with more edges than this is salted across tasks.
_EDGES_PER_SALT = 32

# Number of hops that pending flow is propagated in one Spark plan.
_HOPS_PER_SWEEP = 8

# Only nodes with at most this in-degree are substituted. The limit doubles after every _PATIENCE sweeps
# without convergence, which happens only when a dense subgraph has almost no outflow.
_FILL_IN_LIMIT = 8
_PATIENCE = 8

# A scope with at most this many edges is partitioned by label, and its edges are replicated to each partition.
_LINKS_PER_PART = 2**20
_LABEL_PARTITIONS = 64
_HOPS_IN_PART = 256


def normalize_weights(df: DataFrame, end: str) -> DataFrame:
    """Replace `amount` with `weight`, its share of the total over rows with the same `scope` and `end`."""
    totals = df.groupBy("scope", end).agg(F.sum("amount").alias("whole"))
    weighted = lookup_join(df, totals, ["scope", end]).withColumn(
        "weight", share(F.col("amount"), F.col("whole"))
    )
    return materialize(weighted.drop("amount", "whole"))


def solve_flow(
    links: DataFrame, sources: DataFrame, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the least fixed point of: value(node) = source(node) + sum over edges of weight * value(src).

    `links` has `scope`, `src`, `dst` and a positive `weight`. `sources` and the result have `scope`,
    `node`, `label` and a positive `value`; each label is a separate quantity, and there should be few.
    No cycle may amplify the flow through it.

    Each sweep propagates the pending flow. A cell converges once its pending flow is below `tolerance`
    times its value, so tiny values are as accurate as large ones and none is lost. Before each sweep, nodes
    with low in-degree are substituted, which halves every chain and cycle and solves short cycles exactly.

    A sweep shuffles every cell, plus one row per edge, label and hop. Labels are independent, so if there are several,
    they are first propagated locally in tasks that each hold a few, and the sweeps handle only the residual.
    """
    pending = sources.select(*CELL_KEYS, F.col("value").alias("pending"))
    accumulated = sources.select(*CELL_KEYS, "value").limit(0)
    exceeds_tolerance = F.col("pending") > tolerance * F.col("value")
    stale_tables: list[MaterializedTable] = []
    has_multiple_labels = sources.select("label").distinct().count() > 1
    for sweep in count(-1 if has_multiple_labels else 0):
        if sweep < 0:
            tables = []
            propagated = _propagate_by_label(links, pending, tolerance)
        else:
            terms = materialize_with_metrics(
                _substitute_nodes(
                    links, pending, limit=_FILL_IN_LIMIT * 2 ** (sweep // _PATIENCE)
                )
            )
            equations = materialize_with_metrics(_eliminate_self_loops(terms.rows))
            links = equations.rows.filter("src IS NOT NULL").drop("label")
            constant_terms = equations.rows.filter("src IS NULL")
            pending = constant_terms.selectExpr(
                "scope", "dst AS node", "label", "weight AS pending"
            )
            tables = [terms, equations]
            propagated = _sum_by_cell(
                union_by_name([accumulated, propagate_flow(links, pending)])
            )
        state = materialize_with_metrics(propagated, open=F.count_if(exceeds_tolerance))
        for table in stale_tables:
            table.folder.remove()
        if not state.figures["open"]:
            return state.rows.selectExpr(*CELL_KEYS, "value + pending AS value")
        accumulated = state.rows.drop("pending")
        pending = state.rows.filter(exceeds_tolerance).drop("value")
        stale_tables = [*tables, state]


def _sum_by_cell(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*CELL_KEYS).agg(
        *(F.expr(f"zeroifnull(sum({name})) AS {name}") for name in ("value", "pending"))
    )


def propagate_flow(links: DataFrame, pending: DataFrame) -> DataFrame:
    """Propagate `pending` for several hops, returning each node's accumulated `value` and residual `pending`.

    Sink nodes have no outflow, so they receive their full amount in the last hop.
    """
    links = links.withColumnRenamed("src", "node")
    join = make_salted_join(links, NODE_KEYS, _EDGES_PER_SALT)

    def propagate_one_hop(cells: DataFrame, edges: DataFrame) -> DataFrame:
        return join(edges, cells).selectExpr(
            "scope",
            "dst AS node",
            "label",
            "value * weight AS value",
            "pending * weight AS pending",
        )

    initial_values = pending.selectExpr(*CELL_KEYS, "pending AS value", "0D AS pending")
    state = pending.selectExpr(*CELL_KEYS, "0D AS value", "pending")
    for _ in range(_HOPS_PER_SWEEP - 1):
        state = _sum_by_cell(propagate_one_hop(state, links.filter("leads_on"))).union(
            initial_values
        )
    return propagate_one_hop(state, links).union(initial_values)


def _propagate_by_label(
    links: DataFrame, pending: DataFrame, tolerance: float
) -> DataFrame:
    """Like `propagate_flow`, but with one row per cell and a single shuffle for all hops.

    A label that hasn't converged after `_HOPS_IN_PART` hops is in a high-gain cycle or on a long chain, so its task
    eliminates those and runs as many hops again. Any residual stays pending, as do scopes with too many edges.
    """

    def propagate_partition(cells: pa.Table, edges: pa.Table) -> pa.Table:
        node_columns = cells["node"], edges["src"], edges["dst"]
        nodes = pa.concat_arrays([column.unique() for column in node_columns]).unique()
        labels = cells["label"].unique()
        node_indices, src, dst = (
            pc.index_in(column, nodes).to_numpy().astype(np.intp)
            for column in node_columns
        )
        label_indices = pc.index_in(cells["label"], labels).to_numpy()
        amounts = cells["pending"].to_numpy()
        weights = edges["weight"].to_numpy()
        results = []
        plan = initial_plan = PropagationPlan([src, dst, weights])
        for label_index, label in enumerate(labels):
            label_mask = label_indices == label_index
            value = np.zeros(len(nodes))
            residual = np.bincount(
                node_indices[label_mask], amounts[label_mask], len(nodes)
            )
            while (
                not plan.settle(value, residual, _HOPS_IN_PART, tolerance)
                and plan is initial_plan
            ):
                plan = eliminate_nodes(initial_plan.waiting, len(nodes))
            is_converged = residual <= tolerance * value
            value[is_converged] += residual[is_converged]
            residual[is_converged] = 0
            [reached] = (value + residual).nonzero()
            keys = (
                pa.repeat(cells["scope"][0], len(reached)),
                nodes.take(reached),
                pa.repeat(label, len(reached)),
            )
            results.append(
                pa.table(
                    [*keys, value[reached], residual[reached]],
                    [*CELL_KEYS, "value", "pending"],
                )
            )
        return pa.concat_tables(results)

    oversized_scopes = materialize(
        links.groupBy("scope").count().filter(F.col("count") > _LINKS_PER_PART)
    )
    partitioned_cells = pending.join(oversized_scopes, "scope", "left_anti").withColumn(
        "part", F.pmod(F.xxhash64("label"), _LABEL_PARTITIONS)
    )
    partitions = materialize(partitioned_cells.select("scope", "part").distinct())
    replicated_edges = partitions.join(
        links.select("scope", "src", "dst", F.col("weight").cast("double")), "scope"
    )
    num_partitions = max(get_parallelism(links.sparkSession), _LABEL_PARTITIONS)
    grouped_cells, grouped_edges = (
        side.repartition(num_partitions, "scope", "part").groupBy("scope", "part")
        for side in (partitioned_cells, replicated_edges)
    )
    deferred_cells = _sum_by_cell(
        pending.join(oversized_scopes, "scope", "left_semi").withColumn(
            "value", F.lit(0.0)
        )
    )
    return (
        grouped_cells.cogroup(grouped_edges)
        .applyInArrow(propagate_partition, deferred_cells.schema.toNullable())
        .union(deferred_cells)
    )


def _find_hub_nodes(links: DataFrame, limit: int) -> DataFrame:
    """Return the nodes, as `src`, where joining all incoming to all outgoing edges would cause too much fill-in."""
    return (
        links.select("scope", F.posexplode(F.array("src", "dst")).alias("end", "src"))
        .groupBy("scope", "src")
        .agg(
            F.count_if(F.col("end") == 0).alias("outputs"),
            F.count_if(F.col("end") == 1).alias("inputs"),
        )
        .filter(
            (F.col("inputs") > limit)
            | ((F.col("inputs") - 1) * F.col("outputs") > 2 * limit**2)
        )
        .select("scope", "src", F.lit(True).alias("busy"))
    )


def _substitute_nodes(links: DataFrame, pending: DataFrame, limit: int) -> DataFrame:
    """Substitute the equation of each non-hub node into the equations that reference it.

    An equation is a set of terms with a `weight`: those with a `src` are edges, the others are pending flow.
    """
    terms = union_by_name(
        [
            links.select("scope", F.col("dst").alias("node"), "src", "weight"),
            pending.withColumnRenamed("pending", "weight"),
        ]
    )
    flagged_edges = lookup_join(links, _find_hub_nodes(links, limit), ["scope", "src"])
    non_hub_edges = flagged_edges.filter(F.isnull("busy")).selectExpr(
        "scope", "src AS node", "dst", "weight AS onward"
    )
    substituted = salted_join(non_hub_edges, terms, NODE_KEYS, _EDGES_PER_SALT).select(
        "scope",
        "dst",
        "src",
        "label",
        (F.col("weight") * F.col("onward")).alias("weight"),
    )
    constant_terms = pending.withColumnsRenamed({"node": "dst", "pending": "weight"})
    return (
        union_by_name(
            [substituted, flagged_edges.filter("busy").drop("busy"), constant_terms]
        )
        .groupBy("scope", "dst", "src", "label")
        .agg(F.sum("weight").alias("weight"))
    )


def _eliminate_self_loops(terms: DataFrame) -> DataFrame:
    """Remove each self-loop by scaling the node's inputs by 1 / (1 - weight), and flag non-sinks with `leads_on`."""
    is_self_loop = F.col("src").eqNullSafe(F.col("dst"))
    src_stats = (
        terms.filter("src IS NOT NULL")
        .groupBy("scope", "src")
        .agg(
            F.sum(F.when(is_self_loop, F.col("weight"))).alias("loop"),
            F.bool_or(~is_self_loop).alias("leads_on"),
        )
    )
    diagonal = F.greatest(1 - F.zeroifnull("loop"), F.lit(1e-15))
    return (
        lookup_join(
            terms.filter(~is_self_loop),
            src_stats.withColumnRenamed("src", "dst"),
            ["scope", "dst"],
        )
        .withColumn("weight", F.col("weight") / diagonal)
        .drop("loop")
    )
