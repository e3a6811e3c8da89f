"""The main aggregation: total contributions from each industry to each candidate.

A recipient's total is its direct contributions plus all party outflows to it, allocated across industries in
proportion to their share of the spender's funding. Contributions to a candidate's committee are attributed to
the candidate, and recipients with no associated candidate are dropped.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.codes import EXCLUDED_CODES, NO_INDUSTRY, SUPPORT_TYPES
from fundtrail.functions.money import total
from fundtrail.functions.values import TypeList
from fundtrail.operators.frames import union_by_name
from fundtrail.operators.joins import repartition_by_keys
from fundtrail.plans.party_money import mark_traced, allocate_outflows
from fundtrail.plans.registers import CANDIDATE_KEYS
from fundtrail.plans.routing import (
    materialize_flows,
    clean_codes,
    clean_types,
    get_column_prefixes,
    is_direct,
    mark_strict_and_cleaned,
    build_flows,
)
from fundtrail.plans.transfers import UnresolvedTransferStats
from fundtrail.session import run_concurrently
from fundtrail.sources.tables import Disclosures, read_disclosures

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ControlTotals:
    """Control totals for reconciling an aggregation."""

    unresolved: UnresolvedTransferStats
    total_before: Decimal
    total_after: Decimal

    def __str__(self) -> str:
        return (
            f"{self.unresolved}; ${self.total_before:,} reached any recipient, "
            f"and ${self.total_after:,} is credited to candidates"
        )


def is_included_in_totals() -> Column:
    """Return whether a flow flagged by `mark_traced` counts toward its recipient's total."""
    return is_direct() | F.col("traced")


def build_direct_source_aggs() -> list[Column]:
    """Build aggregate expressions that sum the direct flows from each of the three source tables."""
    aliases = {
        "pac_gifts": "pac_amount",
        "transfers": "transfer_amount",
        "individual_gifts": "individual_amount",
    }
    return [
        total(where=is_direct() & (F.col("source_table") == table)).alias(name)
        for table, name in aliases.items()
    ]


def compute_industry_totals(
    flows: DataFrame,
    payee_col: str = "candidate_id",
    shares: DataFrame | None = None,
    readings: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Sum direct and pass-through amounts by cycle, `payee_col` and industry. Scans `flows` several times.

    Amounts are summed in cents to keep direct contributions exact in floating point. See `tabulate` for
    `readings`. When `cluster_by` is the cycle and `payee_col`, rows are shuffled once, before party outflows are
    allocated if possible, and then aggregated within their partitions.
    """
    keys = ["cycle_year", payee_col, "industry"]
    prefixes = get_column_prefixes(readings)
    cents = F.expr("double(100 * amount)")
    flagged_cents = [
        F.when(F.col(flag_col), cents).alias(f"{flag_col}_cents")
        for flag_col in readings
    ]
    direct_df = flows.filter(is_direct() & F.col(payee_col).isNotNull()).select(
        *keys, *(flagged_cents or [cents.alias("cents")])
    )
    allocated_df = allocate_outflows(
        flows, payee_col, shares, readings, cluster_by
    ).selectExpr(
        *keys, *(f"100 * {prefix}passed AS {prefix}cents" for prefix in prefixes)
    )
    amount_aggs = [
        (F.sum(f"{prefix}cents") / 100).alias(f"{prefix}amount") for prefix in prefixes
    ]
    return (
        union_by_name([repartition_by_keys(direct_df, cluster_by), allocated_df])
        .groupBy(*keys)
        .agg(*amount_aggs)
    )


def tabulate(
    disclosures: Disclosures,
    types: TypeList = SUPPORT_TYPES,
    normalize_codes: bool = False,
    readings: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per `cycle_year`, `candidate_id` and `industry`, with the unrounded `amount`.

    `types` lists the transaction types to include; None includes all rows. `normalize_codes` normalizes
    incorrectly padded types, and lowercase or missing codes on transfers.

    `readings` names boolean flag columns in the transaction tables. Instead of `amount`, each produces a
    `<reading>_amount` computed from its flagged rows only, null where those yield no result for the group.
    See `compute_industry_totals` for `cluster_by`.
    """
    if normalize_codes:
        disclosures = clean_codes(disclosures)
        types = clean_types(types)
    return compute_industry_totals(
        materialize_flows(disclosures, types, readings),
        readings=readings,
        cluster_by=cluster_by,
    )


def tabulate_ignoring_case(
    disclosures: Disclosures, cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate like `tabulate`, but group industry codes case-insensitively after routing."""
    return compute_industry_totals(
        materialize_flows(disclosures).withColumn("industry", F.upper("industry")),
        cluster_by=cluster_by,
    )


def is_nonpolitical_industry() -> Column:
    """Return whether `industry` is known and nonpolitical."""
    return ~F.col("industry").isin(NO_INDUSTRY, *EXCLUDED_CODES)


def compute_control_totals(flows: DataFrame) -> ControlTotals:
    """Compute control totals for `flows`. Shares sum to 1, so the totals are exact without allocation."""
    is_unresolved = F.col("route") == "unresolved"
    metrics_df = mark_traced(flows).agg(
        F.zeroifnull(
            F.sum(F.when(F.col("source_table") == "transfers", F.col("row_count")))
        ),
        F.zeroifnull(F.sum(F.when(is_unresolved, F.col("row_count")))),
        total(where=is_unresolved),
        total(where=is_included_in_totals()),
        total(where=is_included_in_totals() & F.col("candidate_id").isNotNull()),
    )
    *transfer_metrics, total_before, total_after = metrics_df.first()
    return ControlTotals(
        UnresolvedTransferStats(*transfer_metrics), total_before, total_after
    )


def candidate_industry_totals(
    spark: SparkSession,
    data_dir: str,
    types: TypeList = SUPPORT_TYPES,
    year: int | None = None,
) -> DataFrame:
    """Run the main job: sum contributions by candidate and industry, including party pass-through amounts.

    Returns one row per cycle, candidate and industry; refunds can make `amount` zero or negative. Logs unresolved
    transfer statistics and the grand totals before and after candidate attribution. `year` filters to one cycle.
    """
    flows = materialize_flows(read_disclosures(spark, data_dir, year), types)
    control_totals, totals_df = run_concurrently(
        spark,
        lambda: compute_control_totals(flows),
        lambda: compute_industry_totals(flows),
    )
    log.info("%s", control_totals)
    return totals_df


def recipient_industry_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute industry totals by recipient as filed, including committees with no associated candidate."""
    return compute_industry_totals(
        materialize_flows(read_disclosures(spark, data_dir)), "recipient_id"
    )


def direct_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum contributions not routed through a party committee, by recipient, industry and source.

    Committee IDs are not mapped to candidates. `amount` is the sum of the three sources.
    """
    return (
        build_flows(read_disclosures(spark, data_dir))
        .filter(is_direct())
        .groupBy("cycle_year", "recipient_id", "industry")
        .agg(*build_direct_source_aggs(), total().alias("amount"))
    )


def cleaned_candidate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare totals before and after normalizing malformed types and codes.

    `strict_amount` is the main aggregation and `cleaned_amount` is the result with `normalize_codes`; each is null
    for rows that exist only in the other. Both share a single routing, allocation and aggregation pass.
    """
    disclosures = read_disclosures(spark, data_dir)
    return tabulate(
        mark_strict_and_cleaned(disclosures),
        types=None,
        readings=["strict", "cleaned"],
        cluster_by=CANDIDATE_KEYS,
    )
