"""Candidate funding totals and per-race comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.functions.money import zero_if_null, total
from fundtrail.functions.names import name_key
from fundtrail.functions.values import has_type, is_not_blank
from fundtrail.operators.ordering import top_n_per_group
from fundtrail.plans.party_money import mark_traced
from fundtrail.plans.registers import (
    CANDIDATE_KEYS,
    deduplicate_candidates,
    sum_by_candidate,
)
from fundtrail.plans.routing import materialize_flows, is_outflow
from fundtrail.plans.tabulation import is_included_in_totals, build_direct_source_aggs
from fundtrail.schemas import TOTAL_TYPE
from fundtrail.sources.tables import read_disclosures, read_table
from fundtrail.workspace import materialize

RACE_KEYS = ["cycle_year", "district"]

# House or Senate seat ID: a state code followed by a district number, or by S and the seat number.
_STATE_SEAT_PATTERN = r"\A[A-Z]{2}[0-9S][0-9]\z"


def _read_seats(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    candidates = read_table(spark, data_dir, "candidates")
    return deduplicate_candidates(
        candidates, F.col("dist_id_run_for").alias("district"), *columns
    )


def candidate_funding_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each candidate's funding by source, reporting untraced party money separately.

    `amount` matches the candidate's total in the main tabulation, so it excludes `untraced_amount`.
    """
    return (
        mark_traced(materialize_flows(read_disclosures(spark, data_dir)))
        .filter(F.col("candidate_id").isNotNull())
        .groupBy(*CANDIDATE_KEYS)
        .agg(
            *build_direct_source_aggs(),
            total(where=F.col("traced")).alias("party_amount"),
            total(where=is_outflow() & ~F.col("traced")).alias("untraced_amount"),
            total(where=is_included_in_totals()).alias("amount"),
            F.bool_or(is_included_in_totals()).alias("tabulated"),
        )
        .filter("tabulated")
        .select(
            *CANDIDATE_KEYS,
            "individual_amount",
            "pac_amount",
            "transfer_amount",
            "party_amount",
            "untraced_amount",
            "amount",
        )
    )


def race_funding_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each race's funding gap between the top two candidates, and the amount raised by incumbents.

    Includes every listed candidate with a district, even those with no funding. Ties go to the lowest
    candidate ID. Uncontested races have a null runner-up and `gap`.
    """
    candidate_totals = candidate_funding_mix(spark, data_dir).select(
        *CANDIDATE_KEYS, "amount"
    )
    race_candidates = materialize(
        _read_seats(spark, data_dir, "incumbency")
        .filter(is_not_blank("district"))
        .join(candidate_totals, CANDIDATE_KEYS, "left")
        .withColumn("amount", zero_if_null("amount"))
    )
    race_totals = race_candidates.groupBy(*RACE_KEYS).agg(
        F.count("*").alias("candidates"),
        total().alias("amount"),
        total(where=F.col("incumbency") == "I").alias("incumbent_amount"),
    )

    def get_value_at_rank(rank: int, column: str) -> Column:
        return F.max(F.when(F.col("place") == rank, F.col(column)))

    leaders = (
        top_n_per_group(
            race_candidates, RACE_KEYS, [F.desc("amount"), "candidate_id"], 2
        )
        .groupBy(*RACE_KEYS)
        .agg(
            get_value_at_rank(1, "candidate_id").alias("leader_id"),
            get_value_at_rank(2, "candidate_id").alias("runner_up_id"),
            (get_value_at_rank(1, "amount") - get_value_at_rank(2, "amount"))
            .cast(TOTAL_TYPE)
            .alias("gap"),
        )
    )
    return race_totals.join(leaders, RACE_KEYS)


def out_of_state_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum in-state and out-of-state individual contributions for each House or Senate race.

    The race's state is the first two letters of `district`. `top_outside_state` is the outside state that gave the most.
    """
    contributions = read_table(spark, data_dir, "individual_gifts").filter(has_type())
    committees = read_table(spark, data_dir, "committees")
    state_totals = (
        sum_by_candidate(
            contributions.withColumn("state", name_key("state_code")),
            committees,
            "state",
        )
        .join(
            _read_seats(spark, data_dir).filter(
                F.col("district").rlike(_STATE_SEAT_PATTERN)
            ),
            CANDIDATE_KEYS,
        )
        .groupBy(*RACE_KEYS, "state")
        .agg(total().alias("amount"))
    )
    is_in_state = F.col("state") == F.substring("district", 1, 2)
    return state_totals.groupBy(*RACE_KEYS).agg(
        total(where=is_in_state).alias("in_state_amount"),
        total(where=~is_in_state).alias("out_of_state_amount"),
        total(where=F.col("state").isNull()).alias("no_state_amount"),
        F.min_by(
            "state", F.when(~is_in_state, F.struct(-F.col("amount"), "state"))
        ).alias("top_outside_state"),
    )
