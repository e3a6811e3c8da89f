"""Build and write the candidate-by-industry report from one cycle's five raw files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fundtrail.codes import SUPPORT_TYPES, VALID_CYCLES, validate_cycle
from fundtrail.functions.values import TypeList
from fundtrail.plans.ingest import load_as_table
from fundtrail.plans.routing import get_directed_transfers, build_flows
from fundtrail.plans.tabulation import (
    ControlTotals,
    compute_industry_totals,
    compute_control_totals,
)
from fundtrail.plans.transfers import is_resolved, write_audit_sample
from fundtrail.schemas import RAW_FILE_SCHEMAS
from fundtrail.session import run_concurrently
from fundtrail.sources.delivery import CYCLE_FILE_STEMS, FolderDelivery
from fundtrail.sources.stored import StoredTable
from fundtrail.sources.tables import Disclosures
from fundtrail.workspace import materialize, temporary_tables

log = logging.getLogger(__name__)

# Columns to load from the four smaller files. Transfers keep all columns for the audit sample.
_FIELDS = {
    "candidates": ["line_id", "cid", "fec_cand_id"],
    "committees": ["line_id", "cmte_id", "recip_id", "prim_code"],
    "pac_gifts": ["pac_id", "cid", "real_code", "trans_type", "amount"],
    "transfers": ["line_id", *RAW_FILE_SCHEMAS["transfers"].names],
}

# Transfer columns that the report and the audit sample need once the direction is resolved.
_DIRECTED_FIELDS = [
    "row_no",
    "cycle_year",
    "recip_id",
    "real_code",
    "amount",
    "filer_is_donor",
    "donor_id",
]


@dataclass(frozen=True)
class TabulationResult:
    """Malformed line counts and control totals from tabulating one cycle."""

    year: int
    bad_lines: dict[str, int]
    summary: ControlTotals

    def __str__(self) -> str:
        return f"cycle {self.year}: left out {sum(self.bad_lines.values()):,} bad lines; {self.summary}"


def find_complete_cycles(
    spark: SparkSession, input_dir: str, cycles: Sequence[int] = VALID_CYCLES
) -> list[int]:
    """Return the cycles that have all five files in `input_dir`."""
    return FolderDelivery(spark, input_dir, cycles).cycles_with(*CYCLE_FILE_STEMS)


def candidate_report(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the report table that `tabulate_cycle` writes under `output_dir`."""
    return StoredTable(spark, f"{output_dir}/candidate_report")


def load_cycle(
    spark: SparkSession, input_dir: str, year: int, industry_codes: DataFrame
) -> tuple[Disclosures, dict[str, int]]:
    """Parse the columns needed for tabulation from the five files for `year`, and count malformed lines per table.

    Individual gifts are pre-aggregated by recipient, industry code and transaction type.
    """
    delivery = FolderDelivery(spark, input_dir, cycles=[year])
    delivery.require(*CYCLE_FILE_STEMS)
    gift_totals, *tables = run_concurrently(
        spark,
        partial(
            delivery.load_sums,
            "individual_gifts",
            "file_cycle",
            "recip_id",
            "real_code",
            "trans_type",
        ),
        *(
            partial(load_as_table, delivery, table, *columns)
            for table, columns in _FIELDS.items()
        ),
    )
    gifts = gift_totals.withColumnRenamed("file_cycle", "cycle_year")
    disclosures = Disclosures(
        **dict(zip(_FIELDS, tables)),
        individual_gifts=gifts,
        industry_codes=industry_codes,
    )
    return disclosures, delivery.bad_lines


def tabulate_cycle(
    spark: SparkSession,
    input_dir: str,
    year: int | str,
    industry_codes: DataFrame,
    output_dir: str,
    types: TypeList = SUPPORT_TYPES,
    cycles: Sequence[int] = VALID_CYCLES,
) -> TabulationResult:
    """Tabulate the files for `year`, overwrite its report, and write an audit sample of its transfers.

    Raises ValueError for an invalid cycle year and FileNotFoundError for a missing file, before reading any data.
    """
    year = validate_cycle(year, cycles)
    with temporary_tables():
        disclosures, bad_lines = load_cycle(spark, input_dir, year, industry_codes)
        directed = materialize(
            get_directed_transfers(disclosures, types).select(_DIRECTED_FIELDS)
        )
        resolved = directed.filter(is_resolved())
        control_totals, _ = run_concurrently(
            spark,
            lambda: _write_report(
                build_flows(disclosures, types, directed),
                candidate_report(spark, output_dir),
                year,
            ),
            lambda: write_audit_sample(
                resolved, disclosures.transfers, f"{output_dir}/transfer_sample/{year}"
            ),
        )
    result = TabulationResult(year, bad_lines, control_totals)
    log.info("%s", result)
    return result


def _write_report(
    routed_flows: DataFrame, report: StoredTable, year: int
) -> ControlTotals:
    flows = materialize(routed_flows)
    control_totals, _ = run_concurrently(
        report.spark,
        lambda: compute_control_totals(flows),
        lambda: report.replace(compute_industry_totals(flows), [year]),
    )
    return control_totals
