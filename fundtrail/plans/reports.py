"""Build and write funding reports by candidate, district and party, with one folder per cycle."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.codes import SUPPORT_TYPES, VALID_CYCLES, validate_cycle
from fundtrail.functions.values import TypeList, in_valid_cycle
from fundtrail.functions.vectors import array_sum
from fundtrail.operators.frames import (
    collect_distinct_values,
    create_local_df,
    union_by_name,
)
from fundtrail.operators.joins import lookup_join
from fundtrail.operators.matrix import pivot_to_matrices
from fundtrail.plans.registers import CANDIDATE_KEYS, deduplicate_candidates
from fundtrail.plans.routing import is_receipt, build_flows
from fundtrail.plans.tabulation import (
    compute_industry_totals,
    tabulate,
    tabulate_ignoring_case,
)
from fundtrail.session import run_concurrently
from fundtrail.sources.csv_files import stage_csv_file, read_csv
from fundtrail.sources.stored import StoredTable, export_csv
from fundtrail.sources.tables import Disclosures, read_disclosures
from fundtrail.workspace import (
    materialize,
    materialize_partitioned,
    materialize_with_metrics,
    new_output_folder,
    temporary_tables,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportSpec:
    """A report's per-year file `name` template, `group` column, and the candidate `attribute` that populates it."""

    name: str
    group: str
    attribute: str | None = None

    @property
    def schema(self) -> str:
        count_field = "candidates bigint, " if self.attribute else ""
        return f"cycle_year int, {self.group} string, industry string, {count_field}amount double"


REPORT_FILES = {
    "candidate": ReportSpec(
        "Cands/{} Candidate Spending by Industry.txt", "candidate_id"
    ),
    "district": ReportSpec(
        "Dists/{} District Spending by Industry.txt", "district", "dist_id_run_for"
    ),
    "party": ReportSpec("Parties/{} Party Spending by Industry.txt", "party", "party"),
}


@dataclass
class BackfillResult:
    """The years requested in a backfill, grouped by outcome."""

    written: list[int] = field(default_factory=list)
    already_finished: list[int] = field(default_factory=list)
    invalid: list[int] = field(default_factory=list)


def get_years_with_transactions(
    data: Disclosures, among: list[int] | None = None
) -> list[int]:
    years = union_by_name(
        df.select("cycle_year") for df in data.money_tables().values()
    )
    if among is not None:
        years = years.filter(F.col("cycle_year").isin(among))
    return sorted(collect_distinct_values(years, "cycle_year"))


def backfill(
    data: Disclosures,
    report: StoredTable,
    years: Iterable[int],
    redo: bool = False,
    types: TypeList = SUPPORT_TYPES,
    valid_cycles: Sequence[int] = VALID_CYCLES,
) -> BackfillResult:
    """Tabulate and commit each valid year separately, skipping existing partitions unless `redo` is set."""
    result = BackfillResult()
    for year in sorted(set(years)):
        if year not in valid_cycles:
            result.invalid.append(year)
        elif report.has_partition(year) and not redo:
            result.already_finished.append(year)
        else:
            report.replace(tabulate(data.of_cycle(year), types), [year])
            result.written.append(year)
    log.info("%s: %s", report.folder, result)
    return result


def _sum_by_group(totals: DataFrame, *group_columns: str) -> DataFrame:
    grouped = totals.groupBy("cycle_year", *group_columns, "industry")
    return grouped.agg(
        F.count("*").alias("candidates"), F.sum("amount").alias("amount")
    )


def aggregate_by_attribute(
    totals: DataFrame, candidates: DataFrame, attribute: str, alias: str
) -> DataFrame:
    """Aggregate candidate totals by a column of `candidates`. Unmatched candidates are grouped under null."""
    candidate_groups = deduplicate_candidates(candidates, F.col(attribute).alias(alias))
    return _sum_by_group(totals.join(candidate_groups, CANDIDATE_KEYS, "left"), alias)


def route_with_groups(
    data: Disclosures, specs: Iterable[ReportSpec], types: TypeList = SUPPORT_TYPES
) -> DataFrame:
    """Build the flows that affect candidate totals, with a `payee` struct of the candidate ID and each spec's `group`.

    Group columns are joined before party money is allocated to industries, to avoid joining the much larger result.
    """
    group_columns = {
        spec.group: F.col(spec.attribute).alias(spec.group)
        for spec in specs
        if spec.attribute
    }
    flows = build_flows(data, types).filter(
        is_receipt() | F.col("candidate_id").isNotNull()
    )
    enriched_flows = lookup_join(
        flows,
        deduplicate_candidates(data.candidates, *group_columns.values()),
        CANDIDATE_KEYS,
    )
    payee = F.when(
        F.col("candidate_id").isNotNull(), F.struct("candidate_id", *group_columns)
    )
    return enriched_flows.withColumn("payee", payee).drop(
        "source_table", "candidate_id", *group_columns
    )


def tabulate_with_groups(flows: DataFrame) -> DataFrame:
    """Run the main tabulation on materialized `route_with_groups` output. Unmatched candidates have null groups."""
    return compute_industry_totals(flows, "payee").select(
        "cycle_year", "payee.*", "industry", "amount"
    )


def build_report(totals: DataFrame, spec: ReportSpec) -> DataFrame:
    """Build one report from the `totals` returned by `tabulate_with_groups`."""
    return (
        _sum_by_group(totals, spec.group)
        if spec.attribute
        else totals.select(*CANDIDATE_KEYS, "industry", "amount")
    )


def _build_all_reports(totals: DataFrame) -> dict[ReportSpec, DataFrame]:
    """Return the `build_report` result for every spec, computing all rollups in a single pass over `totals`."""
    group_columns = [spec.group for spec in REPORT_FILES.values() if spec.attribute]
    unpivoted = totals.unpivot(
        ["cycle_year", "industry", "amount"], group_columns, "report", "group_id"
    )
    rollups = materialize_partitioned(
        _sum_by_group(unpivoted, "report", "group_id"), "report"
    )

    def select_rollup(spec: ReportSpec) -> DataFrame:
        return (
            rollups.filter(F.col("report") == spec.group)
            .drop("report")
            .withColumnRenamed("group_id", spec.group)
        )

    return {
        spec: select_rollup(spec) if spec.attribute else build_report(totals, spec)
        for spec in REPORT_FILES.values()
    }


def _store_report(
    spark: SparkSession, data_dir: str, spec: ReportSpec, folder: str
) -> DataFrame:
    report = StoredTable(spark, folder)
    flows = materialize(route_with_groups(read_disclosures(spark, data_dir), [spec]))
    report.replace_all(build_report(tabulate_with_groups(flows), spec))
    return report.read()


def district_industry_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write contribution totals by district and industry, and return the saved report.

    Candidates are grouped by the seat they ran for, not the one they hold. Those with no listed seat get a null
    `district`, so each cycle reconciles with the main tabulation. A rerun overwrites the whole report.
    """
    folder = output_dir or new_output_folder(spark, "district-report")
    return _store_report(spark, data_dir, REPORT_FILES["district"], folder)


def party_industry_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write contribution totals by candidate party and industry, and return the saved report.

    Party affiliation is determined per cycle. Candidates without one get a null `party`. A rerun overwrites the
    whole report.
    """
    folder = output_dir or new_output_folder(spark, "party-report")
    return _store_report(spark, data_dir, REPORT_FILES["party"], folder)


def candidate_report_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    redo: bool = False,
) -> DataFrame:
    """Backfill the candidate report for every valid cycle, and return each candidate's saved total.

    A rerun on the same `output_dir` skips completed cycles unless `redo` is set.
    """
    data = read_disclosures(spark, data_dir)
    report = StoredTable(
        spark, output_dir or new_output_folder(spark, "candidate-report")
    )
    backfill(data, report, get_years_with_transactions(data), redo)
    return summarize_candidate_report(report)


def summarize_candidate_report(report: StoredTable) -> DataFrame:
    """Return the industry count and total amount per candidate and cycle in the saved report."""
    report_df = (
        report.read()
        if report.exists()
        else create_local_df(report.spark, [], REPORT_FILES["candidate"].schema)
    )
    return report_df.groupBy(*CANDIDATE_KEYS).agg(
        F.count("*").alias("industries"), F.sum("amount").alias("amount")
    )


def materialize_report_flows(
    data: Disclosures, types: TypeList = SUPPORT_TYPES
) -> DataFrame:
    """Materialize flows for all valid cycles in one pass, partitioned so that each cycle can be read independently."""
    flows = route_with_groups(data, REPORT_FILES.values(), types).filter(
        in_valid_cycle()
    )
    return materialize_partitioned(flows, "cycle_year")


def _get_cycles_to_publish(data: Disclosures, flows: DataFrame) -> list[int]:
    """Return valid cycles with any transactions, tabulated or not. Scans sources only for cycles missing from `flows`."""
    flow_years = collect_distinct_values(flows, "cycle_year")
    return sorted(
        flow_years
        + get_years_with_transactions(
            data, among=[year for year in VALID_CYCLES if year not in flow_years]
        )
    )


def publish_cycle(
    data: Disclosures,
    year: int | str,
    output_dir: str,
    types: TypeList = SUPPORT_TYPES,
    flows: DataFrame | None = None,
) -> bool:
    """Tabulate `year` once and overwrite its candidate, district and party reports, each a single CSV file.

    All three files are staged before any is renamed to its final path. Raises ValueError for an invalid cycle.
    Pass `flows` to reuse the result of `materialize_report_flows`. Returns whether any published value
    contains a line break.
    """
    year = validate_cycle(year)
    combined_text = F.concat_ws(
        "", "industry", *(spec.group for spec in REPORT_FILES.values())
    )

    def stage_report(spec: ReportSpec, df: DataFrame) -> Callable[[], None]:
        return stage_csv_file(df, output_dir, spec.name.format(year))

    with temporary_tables():
        flows = (
            materialize_report_flows(data.of_cycle(year), types)
            if flows is None
            else flows
        )
        totals = materialize_with_metrics(
            tabulate_with_groups(flows.filter(F.col("cycle_year") == year)),
            line_breaks=F.count_if(combined_text.contains("\n")),
        )
        reports = _build_all_reports(totals.rows)
        commit_callbacks = run_concurrently(
            flows.sparkSession,
            *(partial(stage_report, spec, df) for spec, df in reports.items()),
        )
    for commit in commit_callbacks:
        commit()
    return totals.figures["line_breaks"] > 0


def publish_cycle_reports(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    types: TypeList = SUPPORT_TYPES,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a cycle's candidate, district and party reports as three mutually consistent text files.

    If `year` is omitted, publishes every valid cycle with transactions. Returns the rows read back from the
    files, with the candidate, district or party as `group_id`.
    """
    data = read_disclosures(spark, data_dir, year)
    folder = output_dir or new_output_folder(spark, "published-reports")
    with temporary_tables():
        flows = materialize_report_flows(data, types)
        years = [int(year)] if year else _get_cycles_to_publish(data, flows)
        publish_tasks = (
            partial(publish_cycle, data, cycle_year, folder, types, flows)
            for cycle_year in years
        )
        has_line_breaks = any(run_concurrently(spark, *publish_tasks))
    return union_by_name(
        read_csv(
            spark,
            [f"{folder}/{spec.name.format(cycle_year)}" for cycle_year in years],
            spec.schema,
            has_line_breaks,
        ).select(
            "cycle_year",
            F.lit(kind).alias("report_kind"),
            F.col(spec.group).alias("group_id"),
            "industry",
            "amount",
        )
        for kind, spec in REPORT_FILES.items()
    )


def candidate_industry_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a dense candidate-by-industry matrix, and export each cycle as a wide CSV.

    `amounts` is ordered by the cycle's uppercased industry codes, ascending, with missing entries filled with 0.
    """
    totals = tabulate_ignoring_case(read_disclosures(spark, data_dir))
    matrices = pivot_to_matrices(
        totals, "cycle_year", ["candidate_id"], "industry", "amount"
    )
    folder = output_dir or new_output_folder(spark, "candidate-matrix")
    run_concurrently(
        spark,
        *(
            partial(export_csv, matrices.wide(year), f"{folder}/{year}")
            for year in matrices.labels
        ),
    )
    return matrices.dense().select(
        *CANDIDATE_KEYS,
        F.col("entries").alias("amounts"),
        array_sum("entries").alias("amount"),
    )
