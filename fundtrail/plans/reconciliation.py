"""Reconciliation and data quality checks that account for amounts included in or dropped from the tabulation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.codes import EXCLUDED_CODES
from fundtrail.functions.money import total, unrounded_total
from fundtrail.functions.values import in_valid_cycle
from fundtrail.operators.frames import union_by_name
from fundtrail.plans.party_money import mark_traced
from fundtrail.plans.routing import materialize_flows, is_direct, is_outflow, is_receipt
from fundtrail.plans.tabulation import is_included_in_totals, compute_industry_totals
from fundtrail.sources.tables import read_disclosures

# Foreign key columns in each transaction table that should reference a candidate or committee.
_ID_COLUMNS = {
    "pac_gifts": ["pac_id", "cid"],
    "transfers": ["filer_id", "recip_id"],
    "individual_gifts": ["recip_id"],
}


def cycle_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per year in the five cycle tables, and flag whether each cycle is valid and complete."""
    tables = read_disclosures(spark, data_dir).cycle_tables()
    counts = union_by_name(
        df.groupBy("cycle_year").agg(F.count("*").alias(name))
        for name, df in tables.items()
    )
    return (
        counts.groupBy("cycle_year")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in tables))
        .withColumns(
            {"is_valid": in_valid_cycle(), "is_complete": F.least(*tables) > 0}
        )
    )


def tabulation_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each cycle's grand total before and after amounts are credited to candidates.

    `total_before` is direct contributions plus traced outflows. `total_after` is `total_before` minus
    `dropped_amount`, the amount paid to recipients that do not map to a candidate.
    """
    data = read_disclosures(spark, data_dir)
    all_cycles = union_by_name(
        df.select("cycle_year") for df in data.money_tables().values()
    ).distinct()
    has_candidate = F.col("candidate_id").isNotNull()
    return (
        union_by_name([mark_traced(materialize_flows(data)), all_cycles])
        .groupBy("cycle_year")
        .agg(
            total(where=is_direct()).alias("direct_amount"),
            total(where=is_outflow()).alias("outflow_amount"),
            total(where=is_receipt()).alias("receipt_amount"),
            total(where=is_outflow() & ~F.col("traced")).alias("unattributed_amount"),
            total(where=is_included_in_totals()).cast("double").alias("total_before"),
            total(where=is_included_in_totals() & ~has_candidate).alias(
                "dropped_amount"
            ),
            total(where=is_included_in_totals() & has_candidate)
            .cast("double")
            .alias("total_after"),
        )
    )


def recipient_rollup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each recipient's funding as paid to a candidate, rolled up to a candidate, or dropped.

    This explains the difference between the amounts paid and the candidate report. `party_amount` includes
    only traced outflows.
    """
    data = read_disclosures(spark, data_dir)
    recipients = (
        mark_traced(materialize_flows(data))
        .filter(is_included_in_totals())
        .groupBy("cycle_year", "recipient_id", "candidate_id")
        .agg(
            total(where=is_direct()).alias("direct_amount"),
            total(where=F.col("traced")).alias("party_amount"),
        )
    )
    committee_ids = data.committees.select(
        "cycle_year", F.col("cmte_id").alias("recipient_id")
    ).distinct()
    outcome = (
        F.when(F.col("candidate_id").isNull(), "dropped")
        .when(F.col("candidate_id") == F.col("recipient_id"), "own")
        .otherwise("credited")
    )
    return recipients.join(
        committee_ids.withColumn("listed", F.lit(True)),
        ["cycle_year", "recipient_id"],
        "left",
    ).select(
        "cycle_year",
        "recipient_id",
        F.col("listed").isNotNull().alias("is_committee"),
        "candidate_id",
        outcome.alias("outcome"),
        "direct_amount",
        "party_amount",
    )


def sanity_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cycle's total with and without the codes for transfers between political entities.

    Only two industry classes are needed, so party money is allocated by class rather than by individual code.
    """
    flows = materialize_flows(read_disclosures(spark, data_dir))
    industry_class = F.when(
        F.col("industry").isin(*EXCLUDED_CODES), "excluded"
    ).otherwise("counted")
    is_excluded = F.col("industry") == "excluded"
    return (
        compute_industry_totals(flows.withColumn("industry", industry_class))
        .groupBy("cycle_year")
        .agg(
            F.count_distinct("candidate_id").alias("candidates"),
            F.sum("amount").alias("total_amount"),
            unrounded_total(is_excluded).alias("excluded_amount"),
            unrounded_total(~is_excluded).alias("sanity_amount"),
        )
    )


def unknown_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transactions that reference IDs with no matching candidate or committee in the same cycle.

    Includes all transaction types and groups null IDs together. `in_other_cycle` suggests that the ID is
    valid and only its registry record for this cycle is missing.
    """
    data = read_disclosures(spark, data_dir)
    references = union_by_name(
        df.unpivot(["cycle_year", "amount"], _ID_COLUMNS[table], "field_name", "ref_id")
        .groupBy(
            F.lit(table).alias("source_table"), "field_name", "cycle_year", "ref_id"
        )
        .agg(F.count("*").alias("row_count"), total().alias("amount"))
        for table, df in data.money_tables().items()
    )
    registry_ids = union_by_name(
        [
            data.candidates.select("cycle_year", F.col("cid").alias("ref_id")),
            data.committees.select("cycle_year", F.col("cmte_id").alias("ref_id")),
        ]
    )
    cycles_by_id = registry_ids.groupBy("ref_id").agg(
        F.collect_set("cycle_year").alias("listed_in")
    )
    return (
        references.join(cycles_by_id, "ref_id", "left")
        .filter(
            F.col("listed_in").isNull()
            | ~F.array_contains("listed_in", F.col("cycle_year"))
        )
        .select(
            *references.columns, F.col("listed_in").isNotNull().alias("in_other_cycle")
        )
    )
