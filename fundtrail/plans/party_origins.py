"""Multi-hop attribution of party money to its originating industries.

The main tabulation traces only one hop, so transfers between party committees remain under a party code.
Here a committee's sources are the party committees and industries from which it has positive net
receipts. Sources are traversed to any depth, including through cycles in the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.functions.money import total
from fundtrail.functions.values import has_type
from fundtrail.operators.frames import union_by_name
from fundtrail.operators.joins import lookup_join
from fundtrail.operators.linear_flow import solve_flow, normalize_weights
from fundtrail.plans.registers import get_party_committee_ids
from fundtrail.plans.routing import materialize_flows, sum_individual_gifts
from fundtrail.plans.tabulation import compute_industry_totals
from fundtrail.plans.transfers import resolve_direction
from fundtrail.sources.tables import Disclosures, read_disclosures
from fundtrail.workspace import materialize


def compute_origin_shares(
    disclosures: Disclosures, gift_totals: DataFrame
) -> DataFrame:
    """Compute each industry's `origin_share` of each party committee's funds, given individual gift totals.

    Money from a committee with no sources is unattributed, so the shares may sum to less than 1.
    """
    sources = normalize_weights(
        materialize(
            _compute_net_receipts(disclosures, gift_totals).filter(F.col("amount") > 0)
        ),
        "dst",
    )
    committee_edges = sources.filter(F.isnotnull("src")).drop("label")
    direct_shares = sources.filter(F.isnull("src")).withColumnsRenamed(
        {"dst": "node", "weight": "value"}
    )
    return solve_flow(committee_edges, direct_shares).toDF(
        "cycle_year", "cmte_id", "industry", "origin_share"
    )


def _compute_net_receipts(
    disclosures: Disclosures, gift_totals: DataFrame
) -> DataFrame:
    """Sum net receipts per party committee (`dst`) and source: another party committee (`src`) or an industry (`label`)."""
    party_committees = materialize(
        get_party_committee_ids(
            disclosures.committees, disclosures.industry_codes
        ).toDF("scope", "party")
    )
    transfers = (
        resolve_direction(
            disclosures.transfers.filter(has_type()),
            disclosures.candidates,
            disclosures.committees,
        )
        .filter("donor_id != recip_id AND real_code IS NOT NULL")
        .selectExpr(
            "cycle_year AS scope",
            "donor_id AS party",
            "recip_id AS dst",
            "real_code",
            "amount",
        )
    )
    transfer_receipts = lookup_join(
        transfers,
        party_committees.withColumn("src", F.col("party")),
        ["scope", "party"],
    ).select(
        "scope",
        "dst",
        "src",
        F.when(F.isnull("src"), F.col("real_code")).alias("label"),
        "amount",
    )
    gift_receipts = gift_totals.selectExpr(
        "cycle_year AS scope", "recipient_id AS dst", "industry AS label", "amount"
    )
    return (
        lookup_join(
            union_by_name([transfer_receipts, gift_receipts]),
            party_committees.toDF("scope", "dst"),
            ["scope", "dst"],
            "left_semi",
        )
        .groupBy("scope", "dst", "src", "label")
        .agg(total().alias("amount"))
    )


def multi_hop_party_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each party committee's funds to their originating industries across any number of hops.

    Returns one row per cycle, committee and industry with a positive share, with no minimum threshold.
    """
    disclosures = read_disclosures(spark, data_dir)
    return compute_origin_shares(
        disclosures, sum_individual_gifts(disclosures.individual_gifts)
    )


def multi_hop_candidate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the main tabulation, allocating party money by multi-hop origin shares instead of last-hop shares."""
    disclosures = read_disclosures(spark, data_dir)
    flows = materialize_flows(disclosures)
    shares = compute_origin_shares(
        disclosures, flows.filter(F.col("source_table") == "individual_gifts")
    )
    return compute_industry_totals(
        flows, shares=shares.withColumnRenamed("origin_share", "receipt_share")
    )
