"""Direction resolution for committee transfers.

Either side of a transfer may file it, and the record identifies only the filer, the counterparty and the final
recipient. The donor is the side that does not represent the recipient.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.codes import SUPPORT_TYPES
from fundtrail.functions.money import total
from fundtrail.functions.values import TypeList, has_type
from fundtrail.operators.frames import union_by_name
from fundtrail.operators.joins import lookup_join
from fundtrail.operators.sampling import sample_with_replacement
from fundtrail.plans.registers import deduplicate_candidates, first_committees
from fundtrail.sources.stored import export_csv
from fundtrail.sources.tables import read_table
from fundtrail.workspace import materialize, materialize_with_metrics, new_output_folder

log = logging.getLogger(__name__)

AUDIT_SAMPLE_SIZE = 300


@dataclass(frozen=True)
class UnresolvedTransferStats:
    """How many transfers were examined, and how many rows and dollars have no known direction."""

    transfer_count: int
    unknown_count: int
    unknown_amount: Decimal

    @property
    def unknown_percent(self) -> float:
        return (
            100 * self.unknown_count / self.transfer_count
            if self.transfer_count
            else 0.0
        )

    def __str__(self) -> str:
        return (
            f"{self.unknown_count:,} of {self.transfer_count:,} transfers ({self.unknown_percent:.2f}%, "
            f"${self.unknown_amount:,}) have no known direction"
        )


def is_resolved() -> Column:
    return F.col("filer_is_donor").isNotNull()


def resolve_direction(
    transfers: DataFrame,
    candidates: DataFrame,
    committees: DataFrame,
    cycle: str = "cycle_year",
) -> DataFrame:
    """Add `rule` (the first matching rule), `filer_is_donor` and `donor_id`; the last two are null if unresolved.

    A side represents the recipient if it is the recipient itself, the recipient's candidacy, or a committee
    that benefits the recipient. Most transfers are resolved by comparing their three IDs, so only the rest are
    joined to the lookup tables.
    """
    filer = F.col("filer_id")
    other = F.col("other_id")
    recipient = F.col("recip_id")
    id_rule = (
        F.when(filer.isNull() | other.isNull() | recipient.isNull(), "missing_id")
        .when(filer == recipient, "filer_is_recipient")
        .when(other == recipient, "other_is_recipient")
    )
    lookup_rule = (
        F.when(F.col("candidacy") == other, "other_is_candidacy")
        .when(F.col("other_benefits") == recipient, "other_is_committee")
        .when(F.col("filer_benefits") == recipient, "filer_is_committee")
        .otherwise("no_match")
    )

    unmatched_df = transfers.filter(id_rule.isNull())
    beneficiaries = first_committees(committees, "recip_id")
    for lookup_df, join_key, value_col in (
        (deduplicate_candidates(candidates, "fec_cand_id"), "recip_id", "candidacy"),
        (beneficiaries, "other_id", "other_benefits"),
        (beneficiaries, "filer_id", "filer_benefits"),
    ):
        unmatched_df = lookup_join(
            unmatched_df, lookup_df.toDF(cycle, join_key, value_col), [cycle, join_key]
        )

    classified_df = union_by_name(
        [
            transfers.withColumn("rule", id_rule).filter("rule IS NOT NULL"),
            unmatched_df.withColumn("rule", lookup_rule).drop(
                "candidacy", "other_benefits", "filer_benefits"
            ),
        ]
    )
    other_receives = F.col("rule").startswith("other_is")
    filer_receives = F.col("rule").startswith("filer_is")
    return classified_df.withColumns(
        {
            "filer_is_donor": F.when(other_receives, True).when(filer_receives, False),
            "donor_id": F.when(other_receives, filer).when(filer_receives, other),
        }
    )


def read_directed_transfers(
    spark: SparkSession, data_dir: str, types: TypeList = SUPPORT_TYPES
) -> DataFrame:
    """Read transfers of the given types and resolve their direction, keeping unresolved rows."""
    return resolve_direction(
        read_table(spark, data_dir, "transfers").filter(has_type(types)),
        read_table(spark, data_dir, "candidates"),
        read_table(spark, data_dir, "committees"),
    )


def _build_unresolved_metrics() -> dict[str, Column]:
    return {
        "transfer_count": F.count("*"),
        "unknown_count": F.count_if(~is_resolved()),
        "unknown_amount": total(where=~is_resolved()),
    }


def drop_unresolved(directed_df: DataFrame, quiet: bool = False) -> DataFrame:
    """Materialize the transfers and drop unresolved rows, logging how many were dropped unless `quiet` is set."""
    materialized = materialize_with_metrics(
        directed_df.drop("rule"), **_build_unresolved_metrics()
    )
    if not quiet:
        log.info("%s", UnresolvedTransferStats(**materialized.figures))
    return materialized.rows.filter(is_resolved())


def write_audit_sample(
    resolved_df: DataFrame,
    transfers: DataFrame,
    folder: str,
    seed: int = 0,
    per_cycle: bool = True,
) -> DataFrame:
    """Sample `resolved_df` with replacement and export the full matching `transfers` rows to CSV for manual review."""
    keys = ["cycle_year"] if per_cycle else []
    directions = resolved_df.select(
        "row_no", "cycle_year", "filer_is_donor", "donor_id"
    )
    draws = sample_with_replacement(directions, keys, "row_no", AUDIT_SAMPLE_SIZE, seed)
    materialized = materialize_with_metrics(draws, row_nos=F.collect_set("row_no"))
    if materialized.figures["row_nos"] and ("row_no", "bigint") in transfers.dtypes:
        # This predicate is pushed down to the Parquet scan, which skips pages with no sampled rows.
        transfers = transfers.filter(
            f"row_no IN ({', '.join(map(str, materialized.figures['row_nos']))})"
        )
    joined_df = transfers.join(materialized.rows, ["row_no", "cycle_year"])
    sample_df = materialize(
        joined_df.select("draw_no", *transfers.columns, "filer_is_donor", "donor_id")
    )
    export_csv(
        sample_df.withColumn("row_no", F.col("row_no").cast("string")).orderBy(
            *keys, "draw_no"
        ),
        folder,
    )
    return sample_df


def resolve_transfers(
    spark: SparkSession,
    data_dir: str,
    types: TypeList = SUPPORT_TYPES,
    quiet: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Identify the donor of each transfer, drop unresolved transfers and write an audit sample.

    See `resolve_direction` for the rules. Logs the count, percentage and amount of dropped rows unless `quiet`
    is set. The sample is 300 rows drawn with replacement across all cycles.
    """
    directed_df = read_directed_transfers(spark, data_dir, types).select(
        "row_no",
        "cycle_year",
        "filer_id",
        "other_id",
        "recip_id",
        "trans_date",
        "amount",
        "trans_type",
        "real_code",
        "filer_is_donor",
        "donor_id",
    )
    resolved_df = drop_unresolved(directed_df, quiet)
    folder = output_dir or new_output_folder(spark, "transfer-sample")
    write_audit_sample(
        resolved_df, read_table(spark, data_dir, "transfers"), folder, per_cycle=False
    )
    return resolved_df


def transfer_audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 0, output_dir: str | None = None
) -> DataFrame:
    """Sample 300 resolved transfers per cycle with replacement and write the full records.

    Sampling is uniform and deterministic for a given `seed`, regardless of partitioning.
    """
    resolved_df = read_directed_transfers(spark, data_dir).filter(is_resolved())
    folder = output_dir or new_output_folder(spark, "transfer-sample")
    sample_df = write_audit_sample(
        resolved_df, read_table(spark, data_dir, "transfers"), folder, seed
    )
    return sample_df.select(
        "cycle_year",
        "draw_no",
        "row_no",
        "donor_id",
        "recip_id",
        "amount",
        "filer_is_donor",
    )


def unresolved_transfer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and amount of unresolved transfers per cycle.

    `missing_id_count` is the subset of `unknown_count` missing any of the three IDs; the remainder matched
    no rule.
    """
    metrics_df = (
        read_directed_transfers(spark, data_dir)
        .groupBy("cycle_year")
        .agg(
            F.count_if(F.col("rule") == "missing_id").alias("missing_id_count"),
            *(
                metric.alias(name)
                for name, metric in _build_unresolved_metrics().items()
            ),
        )
    )
    percent = (100.0 * F.col("unknown_count") / F.col("transfer_count")).alias(
        "unknown_percent"
    )
    return metrics_df.select(
        "cycle_year",
        "transfer_count",
        "missing_id_count",
        "unknown_count",
        percent,
        "unknown_amount",
    )


def transfer_rule_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the transfer count and amount by cycle and direction rule."""
    return (
        read_directed_transfers(spark, data_dir)
        .groupBy("cycle_year", "rule", "filer_is_donor")
        .agg(F.count("*").alias("transfer_count"), total().alias("amount"))
    )
