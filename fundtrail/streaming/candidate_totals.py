"""Incrementally update candidate-by-industry totals from a stream of individual gifts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.functions.money import total
from fundtrail.functions.values import has_type
from fundtrail.operators.frames import union_by_name
from fundtrail.operators.joins import lookup_join
from fundtrail.plans.party_money import compute_receipt_shares
from fundtrail.plans.registers import CANDIDATE_KEYS, get_recipient_roles
from fundtrail.plans.routing import (
    FLOW_KEYS,
    is_outflow,
    is_receipt,
    route,
    sum_individual_gifts,
    sum_pac_gifts,
    sum_transfers,
)
from fundtrail.plans.tabulation import compute_industry_totals
from fundtrail.sources.tables import Disclosures
from fundtrail.streaming.job import StreamJob
from fundtrail.workspace import materialize, materialize_with_metrics


class CandidateTotalsStream(StreamJob):
    """Publishes candidate-by-industry totals after each batch of gifts; `data` supplies the static tables.

    A gift to a party committee changes the shares used to allocate all of its outflows, so totals are not
    additive across batches. Flows are additive, so they are stored as state. Each batch recomputes the
    affected candidates' totals from the flows, without rereading earlier gifts.
    """

    source_table = "individual_gifts"

    def __init__(self, spark: SparkSession, folder: str, data: Disclosures):
        super().__init__(spark, folder)
        self.data = data
        self.roles = materialize(
            get_recipient_roles(data.committees, data.industry_codes)
        )
        self.flows = self.table("flows")
        self.totals = self.table("totals")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(has_type()).select(
            "cycle_year", "recip_id", "real_code", "trans_type", "amount"
        )

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        aggregated_dfs = [sum_individual_gifts(batch_df)]
        if batch_no == 0:
            aggregated_dfs += [sum_pac_gifts(self.data), sum_transfers(self.data)]
        new_flows = materialize_with_metrics(
            route(self.roles, *aggregated_dfs), cycles=F.collect_set("cycle_year")
        )
        self.flows.merge(new_flows.rows, FLOW_KEYS, _aggregate_flows, batch_no)
        flows = self.flows.read(new_flows.figures["cycles"])
        affected_candidates_df = materialize(
            _get_affected_candidates(flows, new_flows.rows)
        )
        updated_totals_df = _compute_candidate_totals(
            affected_candidates_df, flows
        ).withColumn("batch_no", F.lit(batch_no))
        self.totals.replace_records(affected_candidates_df, updated_totals_df, batch_no)

    def result(self) -> DataFrame:
        return self.totals.read().drop("batch_no")


def _get_affected_candidates(flows: DataFrame, new_flows: DataFrame) -> DataFrame:
    """Return candidates paid in `new_flows`, or funded by a party spender with receipts in `new_flows`."""
    affected_spenders_df = (
        new_flows.filter(is_receipt())
        .selectExpr("cycle_year", "recipient_id AS spender_id")
        .distinct()
    )
    affected_outflows_df = lookup_join(
        flows.filter(is_outflow()),
        affected_spenders_df,
        ["cycle_year", "spender_id"],
        "left_semi",
    )
    return (
        union_by_name([new_flows, affected_outflows_df])
        .select(*CANDIDATE_KEYS)
        .dropna()
        .distinct()
    )


def _compute_candidate_totals(candidates: DataFrame, flows: DataFrame) -> DataFrame:
    return compute_industry_totals(
        lookup_join(flows, candidates, CANDIDATE_KEYS, "left_semi"),
        shares=compute_receipt_shares(flows),
    )


def _aggregate_flows(flows: DataFrame) -> DataFrame:
    return flows.groupBy(*FLOW_KEYS).agg(
        F.sum("row_count").alias("row_count"), total().alias("amount")
    )
