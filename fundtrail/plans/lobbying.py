"""Aggregate lobbying spending by client and issue, and compare it with campaign gifts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.functions.money import zero_if_null, total
from fundtrail.functions.names import name_key
from fundtrail.functions.values import has_type
from fundtrail.plans.filings import FILING_FIELDS, parse_filings, extract_typed_fields
from fundtrail.plans.registers import first_committees
from fundtrail.sources.filings import read_filings
from fundtrail.sources.tables import read_table
from fundtrail.workspace import materialize

# Filings that share this composite key are versions of the same report.
REPORT_KEYS = ["registrant_id", "client_key", "report_year", "report_quarter"]


def extract_report_versions(parsed_filings: DataFrame) -> DataFrame:
    """Return typed filings with non-null report keys, initializing the `versions` count to 1."""
    keyed_filings = extract_typed_fields(parsed_filings).withColumn(
        "client_key", name_key("client_name")
    )
    return keyed_filings.dropna(subset=REPORT_KEYS).withColumn("versions", F.lit(1))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return each report's last received version and its version count, breaking ties by smallest file path."""
    age = F.lit("1970-01-01").cast("timestamp_ntz") - F.col("received_at")
    payload = F.struct(*versions.drop(*REPORT_KEYS, "versions").columns)
    return (
        versions.groupBy(*REPORT_KEYS)
        .agg(
            F.min_by(payload, F.struct(age, "file_path")).alias("latest"),
            F.sum("versions").alias("versions"),
        )
        .select(*REPORT_KEYS, "latest.*", "versions")
    )


def _read_current_reports(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    tags = None if "activities" in columns else [field.tag for field in FILING_FIELDS]
    versions = extract_report_versions(
        parse_filings(read_filings(spark, data_dir), tags)
    )
    return latest_versions(
        versions.select(*REPORT_KEYS, "file_path", "received_at", "versions", *columns)
    )


def lobbying_client_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum lobbying spending per client and year, deduplicating amended and copied reports.

    The latest version of each report is used, even if its income is null. `firms` counts the distinct lobbying
    firms hired.
    """
    return (
        _read_current_reports(spark, data_dir, "income", "expenses")
        .groupBy("report_year", "client_key")
        .agg(
            F.count("*").alias("reports"),
            F.count_distinct("registrant_id").alias("firms"),
            F.count_if(F.col("income").isNull()).alias("reports_without_income"),
            total("income").alias("income"),
            total("expenses").alias("expenses"),
        )
    )


def lobbying_issue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each report's income equally across its issues, and count clients and lobbyists per issue.

    Only the latest version of each report is used, and issue codes are deduplicated within a report.
    """
    issue_keys = ["report_year", "issue_code"]
    reports = materialize(
        _read_current_reports(spark, data_dir, "income", "activities").select(
            "report_year", "client_key", "income", "activities"
        )
    )
    issue_codes = F.array_distinct(
        F.array_compact(F.transform("activities.issueCode", name_key))
    )
    income_per_issue = F.try_divide(
        zero_if_null("income").cast("double"), F.array_size("codes")
    )
    issue_totals = (
        reports.withColumn("codes", issue_codes)
        .withColumn("piece", income_per_issue)
        .withColumn("issue_code", F.explode("codes"))
        .groupBy(*issue_keys)
        .agg(
            F.count("*").alias("reports"),
            F.count_distinct("client_key").alias("clients"),
            F.sum("piece").alias("income"),
        )
    )
    lobbyist_counts = (
        reports.select("report_year", F.inline("activities"))
        .select(
            "report_year",
            name_key("issueCode").alias("issue_code"),
            F.explode_outer("lobbyist").alias("name"),
        )
        .groupBy(*issue_keys)
        .agg(F.count_distinct(name_key("name")).alias("lobbyists"))
    )
    return issue_totals.join(lobbyist_counts, issue_keys).select(
        *issue_keys, "reports", "clients", "lobbyists", "income"
    )


def lobbying_and_giving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each client's lobbying spending per cycle to the campaign gift totals of its employees and PACs.

    Odd report years map to the following year's cycle. Organizations are matched by name, ignoring case and
    leading or trailing spaces. Gifts are included regardless of recipient.
    """
    client_keys = ["cycle_year", "client_key"]

    def sum_gifts_by(table: str, key: Column | str) -> DataFrame:
        gifts = read_table(spark, data_dir, table).filter(has_type())
        return gifts.groupBy("cycle_year", key).agg(total().alias("amount"))

    lobbying_totals = (
        _read_current_reports(spark, data_dir, "income")
        .groupBy(
            (F.col("report_year") + F.col("report_year") % 2).alias("cycle_year"),
            "client_key",
        )
        .agg(total("income").alias("lobbying_income"))
    )
    employee_totals = sum_gifts_by(
        "individual_gifts", name_key("org_name").alias("client_key")
    )
    committees = read_table(spark, data_dir, "committees")
    sponsors = first_committees(
        committees, name_key("ult_org").alias("client_key"), key="pac_id"
    )
    pac_totals = (
        sum_gifts_by("pac_gifts", "pac_id")
        .join(sponsors, ["cycle_year", "pac_id"])
        .groupBy(*client_keys)
        .agg(total().alias("pac_amount"))
    )
    return (
        lobbying_totals.join(employee_totals, client_keys, "left")
        .join(pac_totals, client_keys, "left")
        .withColumns(
            {
                "employee_amount": zero_if_null("amount"),
                "pac_amount": zero_if_null("pac_amount"),
            }
        )
        .select(*client_keys, "lobbying_income", "employee_amount", "pac_amount")
    )
