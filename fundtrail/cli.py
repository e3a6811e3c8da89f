"""Command-line interface. Run ``python -m fundtrail <command>``, or pass the same entry point to ``spark-submit``."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.catalog import discover_jobs
from fundtrail.codes import TYPE_LISTS, VALID_CYCLES
from fundtrail.plans import ingest
from fundtrail.plans.cycle_files import candidate_report, tabulate_cycle
from fundtrail.plans.filings import summarize_period_ingestion, scan_income
from fundtrail.plans.reports import REPORT_FILES
from fundtrail.session import build_session, build_local_session
from fundtrail.sources.csv_files import stage_csv_file
from fundtrail.sources.delivery import FolderDelivery
from fundtrail.sources.filings import read_filing_folders, read_filings
from fundtrail.sources.industry_codes import read_industry_codes
from fundtrail.sources.stored import CSV_OPTIONS
from fundtrail.sources.tables import read_disclosures, read_table, write_table
from fundtrail.streaming.candidate_totals import CandidateTotalsStream
from fundtrail.streaming.daily_receipts import DailyReceiptsStream
from fundtrail.streaming.donor_alerts import LargeDonorAlertsStream
from fundtrail.streaming.job import StreamJob, read_input_stream
from fundtrail.streaming.latest_filings import LatestFilingsStream
from fundtrail.streaming.transfer_flows import TransferFlowsStream

_STREAMS = (
    "candidate-totals",
    "transfer-flows",
    "daily-receipts",
    "donor-alerts",
    "latest-filings",
)


def _cmd_list(arguments: argparse.Namespace) -> None:
    """List the jobs that `run` accepts."""
    for name, job in discover_jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _cmd_run(arguments: argparse.Namespace) -> None:
    """Run a job over a folder of Parquet tables."""
    job = discover_jobs()[arguments.job]
    options = dict(arguments.options)
    accepted = list(inspect.signature(job).parameters)[2:]
    if unknown := sorted(options.keys() - set(accepted)):
        raise ValueError(
            f"{arguments.job} has no option {', '.join(unknown)}; it accepts {accepted}"
        )
    _output_result(
        job(_get_or_create_session(), arguments.data_dir, **options), arguments
    )


def _cmd_tabulate(arguments: argparse.Namespace) -> None:
    """Write one cycle's candidate-by-industry report straight from its raw files."""
    spark = _get_or_create_session()
    codes = read_industry_codes(spark, arguments.codes)
    types = TYPE_LISTS[arguments.types]
    tabulate_cycle(
        spark,
        arguments.input_dir,
        arguments.year,
        codes,
        arguments.output_dir,
        types,
        _get_cycles(arguments),
    )
    report = candidate_report(spark, arguments.output_dir).read([arguments.year])
    if arguments.csv:
        stage_csv_file(
            report,
            arguments.output_dir,
            REPORT_FILES["candidate"].name.format(arguments.year),
        )()
    report.show()


def _cmd_audit(arguments: argparse.Namespace) -> None:
    """Count the good and bad lines of every raw file in a folder."""
    delivery = FolderDelivery(
        _get_or_create_session(), arguments.input_dir, cycles=_get_cycles(arguments)
    )
    _output_result(ingest.audit_files(delivery).orderBy("file_name"), arguments)
    if arguments.quarantine:
        ingest.quarantine(delivery, arguments.quarantine)


def _cmd_import(arguments: argparse.Namespace) -> None:
    """Convert raw files into the Parquet tables that the jobs read."""
    spark = _get_or_create_session()
    write_table(
        read_industry_codes(spark, arguments.codes),
        arguments.data_dir,
        "industry_codes",
    )
    delivery = FolderDelivery(spark, arguments.input_dir, cycles=_get_cycles(arguments))
    ingest.import_delivery(delivery, arguments.data_dir)
    if arguments.filings:
        write_table(
            read_filing_folders(spark, arguments.filings),
            arguments.data_dir,
            "lobbying_filings",
        )


def _cmd_scan_filings(arguments: argparse.Namespace) -> None:
    """Extract the income from a folder of XML lobbying filings, or from a folder of such folders."""
    spark = _get_or_create_session()
    root = arguments.root
    periods = arguments.periods
    filings = (
        read_filing_folders(spark, root, periods)
        if periods
        else read_filings(spark, root)
    )
    _output_result(scan_income(filings), arguments)


def _cmd_intake(arguments: argparse.Namespace) -> None:
    """Report the income, the tags and the unusable files of one period's folder of filings."""
    _output_result(
        summarize_period_ingestion(
            _get_or_create_session(), arguments.folder
        ).withColumn("tags", F.array_join("tags", " ")),
        arguments,
    )


def _cmd_stream(arguments: argparse.Namespace) -> None:
    """Fold the files that arrive in a folder into stored tables, resuming where the last run stopped."""
    spark = _get_or_create_session()
    job = _build_stream_job(
        spark, arguments.stream, arguments.state_dir, arguments.data_dir
    )
    job.start(
        read_input_stream(spark, arguments.inbox, job.source_table), arguments.every
    ).awaitTermination()
    job.result().show()


def _build_stream_job(
    spark: SparkSession, name: str, state_dir: str, data_dir: str
) -> StreamJob:
    match name:
        case "candidate-totals":
            return CandidateTotalsStream(
                spark, state_dir, read_disclosures(spark, data_dir)
            )
        case "transfer-flows":
            lookup_dfs = (
                read_table(spark, data_dir, table)
                for table in ("candidates", "committees")
            )
            return TransferFlowsStream(spark, state_dir, *lookup_dfs)
        case "donor-alerts":
            return LargeDonorAlertsStream(
                spark, state_dir, read_table(spark, data_dir, "committees")
            )
        case "daily-receipts":
            return DailyReceiptsStream(spark, state_dir)
        case _:
            return LatestFilingsStream(spark, state_dir)


def _get_or_create_session() -> SparkSession:
    under_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    return SparkSession.getActiveSession() or (
        build_session() if under_spark_submit else build_local_session()
    )


def _get_cycles(arguments: argparse.Namespace) -> range:
    return range(VALID_CYCLES[0], arguments.last_cycle + 1, 2)


def _parse_option(text: str) -> tuple[str, object]:
    """Parse ``name=value``, evaluating the value as a Python literal and falling back to the raw string."""
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if not arguments.output:
        result.show(100, truncate=60)
    elif arguments.csv:
        result.write.csv(arguments.output, **CSV_OPTIONS)
    else:
        result.write.parquet(arguments.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fundtrail", description="Campaign-finance and lobbying analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *positional: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command_parser.set_defaults(action=action)
        for argument in positional:
            command_parser.add_argument(argument)
        return command_parser

    add_command("list", _cmd_list)

    run = add_command("run", _cmd_run)
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "options",
        nargs="*",
        type=_parse_option,
        metavar="name=value",
        help="the job's own parameters",
    )

    tabulate = add_command("tabulate", _cmd_tabulate, "input_dir", "output_dir")
    tabulate.add_argument("--year", type=int, required=True)
    tabulate.add_argument(
        "--types",
        choices=TYPE_LISTS,
        default="support",
        help="the transaction types that count",
    )
    tabulate.add_argument(
        "--csv",
        action="store_true",
        help="also write the report as one CSV file under Cands/",
    )

    audit = add_command("audit", _cmd_audit, "input_dir")
    audit.add_argument("--quarantine", help="a folder in which to store the bad lines")

    convert = add_command("import", _cmd_import, "input_dir", "data_dir")
    convert.add_argument(
        "--filings", help="a folder with one folder of XML filings per period"
    )

    scan = add_command("scan-filings", _cmd_scan_filings, "root")
    scan.add_argument(
        "periods", nargs="*", help="the folders under the root to read; all by default"
    )

    intake = add_command("intake", _cmd_intake, "folder")

    stream = add_command("stream", _cmd_stream)
    stream.add_argument("stream", choices=_STREAMS)
    for argument in ("data_dir", "inbox", "state_dir"):
        stream.add_argument(argument)
    stream.add_argument(
        "--every", help="keep running and look for files this often, such as '1 minute'"
    )

    for subparser in (run, audit, scan, intake):
        subparser.add_argument(
            "--output",
            help="write the result to this new folder as Parquet instead of showing it",
        )
        subparser.add_argument(
            "--csv",
            action="store_true",
            help="write CSV with a header instead of Parquet",
        )
    for subparser in (tabulate, convert):
        subparser.add_argument(
            "--codes",
            required=True,
            help="the industry code list, as CSV with a header",
        )
    for subparser in (tabulate, audit, convert):
        subparser.add_argument(
            "--last-cycle",
            type=int,
            default=VALID_CYCLES[-1],
            help="accept files up to this cycle",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fundtrail").setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except (ValueError, FileNotFoundError, AnalysisException) as exc:
        parser.exit(1, f"fundtrail: {exc}\n")
