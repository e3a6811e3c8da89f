"""Party committee receipts, outflows and pass-through attribution to industries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundtrail.functions.money import zero_if_null, share, total
from fundtrail.operators.frames import union_by_name
from fundtrail.operators.joins import fan_out_join, lookup_join
from fundtrail.plans.registers import get_recipient_roles
from fundtrail.plans.routing import (
    get_column_prefixes,
    is_outflow,
    is_receipt,
    route,
    build_flows,
    sum_individual_gifts,
    sum_pac_gifts,
    sum_transfers,
)
from fundtrail.sources.stored import export_csv
from fundtrail.sources.tables import read_disclosures
from fundtrail.workspace import materialize, new_output_folder


def _build_amount_aggs(readings: Sequence[str]) -> list[Column]:
    """Build one sum of `amount` per flag column in `readings` (null if no rows match), or a single total if empty."""
    if not readings:
        return [total().alias("amount")]
    return [
        F.sum(F.when(F.col(reading), F.col("amount"))).alias(f"{reading}_amount")
        for reading in readings
    ]


def sum_outflows(
    flows: DataFrame, payee_column: str = "recipient_id", readings: Sequence[str] = ()
) -> DataFrame:
    """Sum party outflows by cycle, spender and `payee_column`."""
    return (
        flows.filter(is_outflow() & F.col(payee_column).isNotNull())
        .groupBy("cycle_year", "spender_id", payee_column)
        .agg(F.sum("row_count").alias("payments"), *_build_amount_aggs(readings))
    )


def compute_receipt_shares(flows: DataFrame, readings: Sequence[str] = ()) -> DataFrame:
    """Compute each industry's share of a party committee's net receipts, or null if net receipts are zero.

    Each window partition holds one row per industry, regardless of how many gifts the committee received.
    """
    receipts = (
        flows.filter(is_receipt())
        .groupBy("cycle_year", F.col("recipient_id").alias("cmte_id"), "industry")
        .agg(*_build_amount_aggs(readings))
    )
    committee_window = Window.partitionBy("cycle_year", "cmte_id")
    return receipts.withColumns(
        {
            f"{prefix}receipt_share": share(
                F.col(f"{prefix}amount"),
                F.sum(f"{prefix}amount").over(committee_window),
            )
            for prefix in get_column_prefixes(readings)
        }
    )


def allocate_outflows(
    flows: DataFrame,
    payee_column: str,
    shares: DataFrame | None = None,
    readings: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Allocate outflows pro rata, returning the `passed` amount per spender, payee and funding industry.

    `shares` defaults to the output of `compute_receipt_shares` and follows its schema. Each entry in `readings` gets
    its own allocation column, null where its outflow or share is missing. See `fan_out_join` for `cluster_by`.
    """
    prefixes = get_column_prefixes(readings)
    share_columns = [f"{prefix}receipt_share" for prefix in prefixes]
    shares = (
        (compute_receipt_shares(flows, readings) if shares is None else shares)
        .filter(F.coalesce(*share_columns).isNotNull())
        .select(
            "cycle_year",
            F.col("cmte_id").alias("spender_id"),
            "industry",
            *share_columns,
        )
    )
    amount_columns = [F.col(f"{prefix}amount").cast("double") for prefix in prefixes]
    outflows = sum_outflows(flows, payee_column, readings).select(
        "cycle_year", "spender_id", payee_column, *amount_columns
    )
    allocation_exprs = {
        f"{prefix}passed": F.col(f"{prefix}amount") * F.col(f"{prefix}receipt_share")
        for prefix in prefixes
    }
    allocations = fan_out_join(
        outflows, shares, ["cycle_year", "spender_id"], cluster_by=cluster_by
    ).select(
        "cycle_year",
        payee_column,
        "industry",
        *(expr.alias(name) for name, expr in allocation_exprs.items()),
    )
    return (
        allocations.dropna("all", subset=list(allocation_exprs))
        if readings
        else allocations
    )


def mark_traced(flows: DataFrame) -> DataFrame:
    """Add a `traced` flag that is true for outflows whose spender has nonzero net receipts to allocate by."""
    spender_flags = (
        flows.filter(is_receipt())
        .groupBy("cycle_year", F.col("recipient_id").alias("spender_id"))
        .agg((total() != 0).alias("traced"))
    )
    outflows = lookup_join(
        flows.filter(is_outflow()), spender_flags, ["cycle_year", "spender_id"]
    )
    return union_by_name([outflows, flows.filter(~is_outflow())]).fillna(
        False, "traced"
    )


def _sum_receipts_and_outflows(flows: DataFrame) -> DataFrame:
    """Sum party money received and spent per cycle and committee. A side with no rows has a null total."""
    ledger_entries = F.array(
        F.struct(
            F.when(is_receipt(), F.col("recipient_id")).alias("cmte_id"),
            F.lit(True).alias("incoming"),
        ),
        F.struct(
            F.when(is_outflow(), F.col("spender_id")).alias("cmte_id"),
            F.lit(False).alias("incoming"),
        ),
    )
    return (
        flows.select("cycle_year", "amount", F.inline(ledger_entries))
        .filter(F.col("cmte_id").isNotNull())
        .groupBy("cycle_year", "cmte_id")
        .agg(
            F.sum(F.when(F.col("incoming"), F.col("amount"))).alias("received"),
            F.sum(F.when(~F.col("incoming"), F.col("amount"))).alias("spent"),
        )
        .withColumn(
            "ledger_side",
            F.when(F.isnull("spent"), "only_receives")
            .when(F.isnull("received"), "only_spends")
            .otherwise("both"),
        )
    )


def party_outflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the party money that each committee paid to each recipient.

    The spender need not be a party committee: a transfer is included if it has a party code itself.
    """
    disclosures = read_disclosures(spark, data_dir)
    roles = get_recipient_roles(disclosures.committees, disclosures.industry_codes)
    return sum_outflows(
        route(roles, sum_pac_gifts(disclosures), sum_transfers(disclosures))
    )


def party_receipt_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each party committee's receipt shares by industry. Refunds can put a share outside [0, 1]."""
    disclosures = read_disclosures(spark, data_dir)
    roles = get_recipient_roles(disclosures.committees, disclosures.industry_codes)
    return compute_receipt_shares(
        route(
            roles,
            sum_transfers(disclosures),
            sum_individual_gifts(disclosures.individual_gifts),
        )
    )


def pass_through_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each recipient's party money to the industries that funded its spenders, one hop upstream.

    `spenders` counts the committees contributing to each row. Transfers between party committees appear
    under their party code.
    """
    flows = materialize(
        build_flows(read_disclosures(spark, data_dir)).filter(
            is_outflow() | is_receipt()
        )
    )
    return (
        allocate_outflows(flows, "recipient_id")
        .groupBy("cycle_year", "recipient_id", "industry")
        .agg(F.count("*").alias("spenders"), F.sum("passed").alias("amount"))
    )


def recipient_outflow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose party outflows into one sparse row per cycle and recipient, with spenders sorted by ID.

    `amounts` and `spender_ids` are parallel arrays. `top_spender_id` is the spender with the largest amount,
    with ties broken by the smallest ID.
    """
    by_recipient = (
        party_outflows(spark, data_dir)
        .groupBy("cycle_year", "recipient_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("spender_id", "amount"))).alias(
                "cells"
            ),
            total().alias("amount"),
            F.min_by("spender_id", F.struct(-F.col("amount"), "spender_id")).alias(
                "top_spender_id"
            ),
        )
    )
    return by_recipient.select(
        "cycle_year",
        "recipient_id",
        F.col("cells.spender_id").alias("spender_ids"),
        F.col("cells.amount").alias("amounts"),
        "amount",
        "top_spender_id",
    )


def party_committee_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each committee's party receipts and outflows, and export the ledger as CSV sorted by cycle and ID.

    `ledger_side` indicates whether a committee has receipts, outflows or both. `unattributed` is spending by a
    committee with zero net receipts, which cannot be attributed to any industry.
    """
    received = zero_if_null("received")
    spent = zero_if_null("spent")
    ledger = materialize(
        _sum_receipts_and_outflows(
            build_flows(read_disclosures(spark, data_dir))
        ).select(
            "cycle_year",
            "cmte_id",
            "ledger_side",
            received.alias("received"),
            spent.alias("spent"),
            zero_if_null(received - spent).alias("balance"),
            zero_if_null(F.when(received == 0, spent)).alias("unattributed"),
        )
    )
    export_csv(
        ledger.orderBy("cycle_year", "cmte_id"),
        output_dir or new_output_folder(spark, "party-ledger"),
    )
    return ledger


def unmatched_committees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return committees that have party receipts or party outflows, but not both."""
    ledger = _sum_receipts_and_outflows(build_flows(read_disclosures(spark, data_dir)))
    amount = zero_if_null(F.coalesce("received", "spent")).alias("amount")
    return ledger.filter(F.col("ledger_side") != "both").select(
        "cycle_year", "cmte_id", "ledger_side", amount
    )
