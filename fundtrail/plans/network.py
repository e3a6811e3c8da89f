"""Graph analysis of each cycle's transfers: connectivity, centrality and reachability from party committees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.functions.money import total
from fundtrail.operators.graph import (
    NODE_KEYS,
    connected_components,
    find_nearest_sources,
    get_nodes,
    strongly_connected_components,
    with_component_sizes,
)
from fundtrail.operators.joins import lookup_join
from fundtrail.operators.linear_flow import solve_flow, normalize_weights
from fundtrail.plans.registers import get_party_committee_ids
from fundtrail.plans.transfers import read_directed_transfers
from fundtrail.sources.tables import read_table
from fundtrail.workspace import materialize

DEFAULT_DAMPING_FACTOR = 0.85

_ENTITY_COLUMN_MAPPING = {"scope": "cycle_year", "node": "entity_id"}


def read_transfer_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges with the total `amount` paid from `src` to `dst` per cycle, excluding refunds and self-transfers."""
    return materialize(
        read_directed_transfers(spark, data_dir)
        .filter((F.col("amount") > 0) & (F.col("donor_id") != F.col("recip_id")))
        .groupBy(
            F.col("cycle_year").alias("scope"),
            F.col("donor_id").alias("src"),
            F.col("recip_id").alias("dst"),
        )
        .agg(total().alias("amount"))
    )


def transfer_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group committees and candidates into weakly connected components of the transfer graph.

    Returns one row per cycle and node with at least one edge. Each component is identified by its smallest node ID.
    """
    components = with_component_sizes(
        connected_components(read_transfer_edges(spark, data_dir))
    )
    return components.select(
        *NODE_KEYS, F.col("component").alias("component_id"), "members"
    ).withColumnsRenamed(_ENTITY_COLUMN_MAPPING)


def circular_transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components and sum each member's payments within its component.

    Circulating money is counted on every pass. Reachability ignores transfer dates, and each component is
    identified by its smallest node ID.
    """
    edges = read_transfer_edges(spark, data_dir)
    components = materialize(strongly_connected_components(edges))
    outgoing_edges = lookup_join(
        edges.withColumnRenamed("src", "node"), components, NODE_KEYS, "inner"
    )
    internal_edges = lookup_join(
        outgoing_edges,
        components.withColumnRenamed("node", "dst"),
        ["scope", "component", "dst"],
        "left_semi",
    )
    internal_totals = internal_edges.groupBy(*NODE_KEYS).agg(
        total().alias("paid_inside")
    )
    return (
        with_component_sizes(components)
        .join(internal_totals, NODE_KEYS)
        .select(
            *NODE_KEYS, F.col("component").alias("group_id"), "members", "paid_inside"
        )
        .withColumnsRenamed(_ENTITY_COLUMN_MAPPING)
    )


def party_money_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every entity reachable by transfers from a party committee, along with the nearest such committee.

    `hops` is the shortest path length, and is 0 for the party committees themselves. Ties are broken by the
    smallest committee ID.
    """
    committees = read_table(spark, data_dir, "committees")
    industry_codes = read_table(spark, data_dir, "industry_codes")
    reachable_nodes = find_nearest_sources(
        read_transfer_edges(spark, data_dir),
        get_party_committee_ids(committees, industry_codes).toDF(*NODE_KEYS),
    )
    return reachable_nodes.select(
        *NODE_KEYS,
        F.col("distance").cast("int").alias("hops"),
        F.col("origin").alias("nearest_party_id"),
    ).withColumnsRenamed(_ENTITY_COLUMN_MAPPING)


def committee_influence_rank(
    spark: SparkSession, data_dir: str, damping: float = DEFAULT_DAMPING_FACTOR
) -> DataFrame:
    """Compute PageRank for every node in the transfer graph, weighting edges by amount.

    Rank from dangling nodes is redistributed uniformly, like the base score, so it only affects the scale.
    It is omitted from the equations, and each cycle's scores are then normalized to sum to 1.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges = normalize_weights(read_transfer_edges(spark, data_dir), "src")
    base_scores = get_nodes(edges).withColumns({"label": F.lit(0), "value": F.lit(1.0)})
    raw_scores = solve_flow(
        edges.withColumn("weight", damping * F.col("weight")), base_scores
    )
    cycle_totals = raw_scores.groupBy("scope").agg(F.sum("value").alias("all"))
    scores = lookup_join(raw_scores, cycle_totals, ["scope"]).select(
        *NODE_KEYS, (F.col("value") / F.col("all")).alias("score")
    )
    return scores.withColumnsRenamed(_ENTITY_COLUMN_MAPPING)
