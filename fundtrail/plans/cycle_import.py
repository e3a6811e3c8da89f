"""Import one cycle's five raw files into stored tables and reconcile the row counts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundtrail.codes import SUPPORT_TYPES
from fundtrail.functions.money import total
from fundtrail.functions.values import TypeList, has_type, normalize_industry_code
from fundtrail.operators.frames import create_local_df
from fundtrail.operators.ordering import first_row_per_group, with_running_totals
from fundtrail.plans.ingest import in_row_range
from fundtrail.plans.transfers import (
    UnresolvedTransferStats,
    resolve_direction,
    is_resolved,
)
from fundtrail.schemas import RAW_FILE_SCHEMAS
from fundtrail.session import run_concurrently
from fundtrail.sources.delivery import (
    CYCLE_FILE_STEMS,
    Delivery,
    is_valid_line,
    open_delivery,
)
from fundtrail.sources.stored import StoredTable
from fundtrail.workspace import (
    materialize,
    materialize_with_metrics,
    new_output_folder,
    temporary_tables,
)

log = logging.getLogger(__name__)

_RECONCILIATION_SCHEMA = """
    cycle_year int, table_name string, line_count bigint, blank_lines bigint, bad_lines bigint, duplicate_rows bigint,
    other_type_rows bigint, unresolved_rows bigint, stored_rows bigint, stored_amount decimal(28,2)
"""
_STATUSES = ("blank", "bad", "other_type", "unresolved", "good")


@dataclass(frozen=True)
class _StagedTable:
    """A table that is written but not yet committed. `lines` holds the source file's line counts by status."""

    lines: dict[str, int]
    commit: Callable[[], None]


@dataclass(frozen=True)
class _CycleImport:
    delivery: Delivery
    year: int
    folder: str
    types: TypeList

    def table(self, name: str) -> StoredTable:
        return StoredTable(
            self.delivery.spark, f"{self.folder}/{name}", partition_by="file_cycle"
        )

    def parse(self, name: str) -> DataFrame:
        return self.delivery.of_cycles([self.year]).parse(
            name, "file_cycle", "line_id", *RAW_FILE_SCHEMAS[name].names
        )

    def register(
        self, name: str, dedup_keys: Sequence[str]
    ) -> tuple[_StagedTable, DataFrame]:
        """Stage a deduplicated dimension table, and also return all its valid rows for resolving transfers."""
        parsed = materialize_with_metrics(self.parse(name), **_status_counts())
        valid_rows = parsed.rows.filter(is_valid_line()).drop("status")
        commit = self.table(name).draft(
            first_row_per_group(
                valid_rows, dedup_keys or RAW_FILE_SCHEMAS[name].names, "line_id"
            ),
            [self.year],
        )
        lookup = valid_rows.drop("cycle_year").withColumnsRenamed(
            {"file_cycle": "cycle_year", "line_id": "row_no"}
        )
        return _StagedTable(parsed.figures, commit), lookup

    def gifts(self, name: str, skip: int = 0, keep: int | None = None) -> _StagedTable:
        lines = self.parse(name).withColumn(
            "real_code", normalize_industry_code("real_code")
        )
        if skip or keep is not None:
            numbered = with_running_totals(
                materialize(lines),
                [],
                ["line_id"],
                row_position=is_valid_line().cast("int"),
            )
            lines = materialize(
                numbered.filter(~is_valid_line() | in_row_range(skip, keep)).drop(
                    "row_position"
                )
            )
        return self._money(name, lines, resolved=F.lit(True))

    def transfers(self, candidates: DataFrame, committees: DataFrame) -> _StagedTable:
        directed = resolve_direction(
            self.parse("transfers"), candidates, committees, cycle="file_cycle"
        )
        return self._money("transfers", directed.drop("rule"), is_resolved())

    def _money(self, name: str, lines: DataFrame, resolved: Column) -> _StagedTable:
        status = (
            F.when(~is_valid_line(), F.col("status"))
            .when(~has_type(self.types).eqNullSafe(True), "other_type")
            .when(~resolved, "unresolved")
            .otherwise("good")
        )
        metrics = {
            **_status_counts(),
            "unresolved_amount": total(where=F.col("status") == "unresolved"),
        }
        observation = Observation()
        classified = lines.withColumn("status", status).observe(
            observation, *(expr.alias(key) for key, expr in metrics.items())
        )
        commit = self.table(name).draft(
            classified.filter(is_valid_line()).drop("status", "line_id"), [self.year]
        )
        return _StagedTable(observation.get, commit)

    def account(self, name: str, counts: dict[str, int]) -> tuple:
        stored = self.table(name).read([self.year])
        row_count, amount = stored.agg(
            F.count("*"), total() if "amount" in stored.columns else F.lit(None)
        ).first()
        dropped_counts = (
            counts["blank"],
            counts["bad"],
            counts["good"] - row_count,
            counts["other_type"],
            counts["unresolved"],
        )
        return (
            self.year,
            name,
            sum(counts[status] for status in _STATUSES),
            *dropped_counts,
            row_count,
            amount,
        )


def _status_counts() -> dict[str, Column]:
    return {status: F.count_if(F.col("status") == status) for status in _STATUSES}


def import_cycle(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    output_dir: str | None = None,
    types: TypeList = SUPPORT_TYPES,
    candidate_key: Sequence[str] = (),
    committee_key: Sequence[str] = (),
    skip: int = 0,
    keep: int | None = None,
    quiet: bool = False,
) -> DataFrame:
    """Import a cycle's five raw files as typed tables under `output_dir`, and return a row count reconciliation.

    Raises if `year` is not a valid cycle or is missing a file. If omitted, every complete cycle is imported.
    Candidates and committees are deduplicated on their key columns (all columns by default), keeping the first row.
    Transaction tables are filtered to `types`. Transfers with an unresolved direction are dropped, and logged unless
    `quiet` is set. `skip` and `keep` apply an offset and limit to the valid individual gifts before the `types`
    filter; gifts outside that range are excluded from all counts. A cycle's five tables are overwritten only after
    all of them are staged, and are overwritten even if the new data is empty.
    """
    delivery = open_delivery(spark, data_dir, year)
    target_dir = output_dir or new_output_folder(spark, "imported-cycles")
    if year is not None:
        delivery.require(*CYCLE_FILE_STEMS)

    def run_import(job: _CycleImport) -> list[tuple]:
        with temporary_tables():
            (
                (candidates, candidate_lookup),
                (committees, committee_lookup),
                pac_gifts,
                gifts,
            ) = run_concurrently(
                spark,
                partial(job.register, "candidates", candidate_key),
                partial(job.register, "committees", committee_key),
                partial(job.gifts, "pac_gifts"),
                partial(job.gifts, "individual_gifts", skip, keep),
            )
            transfers = job.transfers(candidate_lookup, committee_lookup)
        staged_tables = dict(
            zip(CYCLE_FILE_STEMS, [candidates, committees, pac_gifts, transfers, gifts])
        )
        for staged in staged_tables.values():
            staged.commit()
        if not quiet:
            unresolved_count = transfers.lines["unresolved"]
            amount = transfers.lines["unresolved_amount"]
            log.info(
                "cycle %d: %s",
                job.year,
                UnresolvedTransferStats(
                    transfers.lines["good"] + unresolved_count, unresolved_count, amount
                ),
            )
        return run_concurrently(
            spark,
            *(
                partial(job.account, name, staged.lines)
                for name, staged in staged_tables.items()
            ),
        )

    jobs = [
        _CycleImport(delivery, cycle, target_dir, types)
        for cycle in delivery.cycles_with(*CYCLE_FILE_STEMS)
    ]
    return create_local_df(
        spark, [row for job in jobs for row in run_import(job)], _RECONCILIATION_SCHEMA
    )
