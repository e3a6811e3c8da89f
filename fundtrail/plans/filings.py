"""Parse XML lobbying filings into tables.

Jobs accept a single period's directory, a parent of period directories, or a data directory with archived filings.
"""

from __future__ import annotations

import logging
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from fundtrail.functions.money import total
from fundtrail.functions.names import non_empty
from fundtrail.functions.values import plain_amount, plain_year, sql_text
from fundtrail.functions.xml import TAG, parse_xml, extract_xml_outline
from fundtrail.schemas import AMOUNT_TYPE
from fundtrail.sources.filings import is_filing, read_filings, read_period_files
from fundtrail.sources.stored import StoredTable, export_csv
from fundtrail.workspace import materialize, materialize_with_metrics, new_output_folder

log = logging.getLogger(__name__)


class Field(NamedTuple):
    """Maps the root's first child element named `tag` to an output column, with a converter for its text."""

    column: str
    tag: str
    convert: Callable[[Column], Column] = non_empty


FILING_FIELDS = (
    Field("root_tag", TAG),
    Field("registrant_id", "registrantId"),
    Field("registrant_name", "registrantName"),
    Field("client_name", "clientName"),
    Field("report_year", "reportYear", plain_year),
    Field("report_quarter", "reportQuarter"),
    Field("income", "income", plain_amount),
    Field("expenses", "expenses", plain_amount),
    Field("is_amended", "amended", lambda text: text.eqNullSafe("Y")),
)

_ACTIVITIES_SCHEMA = StructType().add(
    "activity",
    ArrayType(
        StructType().add("issueCode", "string").add("lobbyist", ArrayType(StringType()))
    ),
)


def parse_filings(filings: DataFrame, tags: Iterable[str] | None = None) -> DataFrame:
    """Replace `raw_bytes` with a parsed `filing` struct, which is null for malformed files.

    The struct holds the root's children listed in `tags`, by default those in `FILING_FIELDS` plus ``activities``.
    """
    schema = StructType()
    for tag in dict.fromkeys(
        _get_required_tags(FILING_FIELDS) if tags is None else tags
    ):
        schema.add(tag, _ACTIVITIES_SCHEMA if tag == "activities" else StringType())
    return filings.withColumn("filing", parse_xml("raw_bytes", schema)).drop(
        "raw_bytes"
    )


def _get_required_tags(fields: Sequence[Field]) -> list[str]:
    return [*(field.tag for field in fields), "activities"]


def get_malformed_filings(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("filing").isNull()).drop("filing")


def extract_typed_fields(
    parsed: DataFrame, fields: Sequence[Field] = FILING_FIELDS
) -> DataFrame:
    """Return well-formed filings with a typed column for each of `fields`, plus `activities` if it was parsed."""
    filing = F.col("filing")
    columns = [field.convert(filing[field.tag]).alias(field.column) for field in fields]
    if "activities" in parsed.schema["filing"].dataType.names:
        activities = filing.activities.activity
        columns += [
            F.zeroifnull(F.array_size(activities)).alias("activity_count"),
            activities.alias("activities"),
        ]
    return parsed.filter(filing.isNotNull()).select(
        "file_path", "received_at", *columns
    )


def scan_income(filings: DataFrame) -> DataFrame:
    """Extract the first `income` element directly under each filing's root, as raw text and as a number."""
    return parse_filings(filings, ["income"]).select(
        "file_path",
        F.col("filing").isNotNull().alias("well_formed"),
        F.col("filing.income").alias("income_text"),
        plain_amount("filing.income").alias("income"),
    )


def count_tags(filings: DataFrame) -> DataFrame:
    """Return the depth, filing count and occurrence count of each tag path, starting at the root."""
    outlines = _extract_tag_outlines(filings)
    descendant_counts = F.transform(
        F.map_entries("texts"),
        lambda path: F.struct(
            F.concat_ws("/", "root_tag", path.key).alias("tag_path"),
            F.size(path.value).alias("n"),
        ),
    )
    root_count = F.struct(F.col("root_tag").alias("tag_path"), F.lit(1).alias("n"))
    return (
        outlines.select(F.inline(F.array_append(descendant_counts, root_count)))
        .groupBy("tag_path")
        .agg(
            F.array_size(F.split("tag_path", "/")).alias("tag_depth"),
            F.count("*").alias("filings"),
            F.sum("n").alias("occurrences"),
        )
    )


def _extract_tag_outlines(filings: DataFrame) -> DataFrame:
    outlines = filings.select(
        "file_path", extract_xml_outline("raw_bytes").alias("outline")
    )
    return outlines.filter(F.col("outline").isNotNull()).select(
        "file_path", "outline.*"
    )


def summarize_period_ingestion(spark: SparkSession, period_dir: str) -> DataFrame:
    """Summarize the files directly under `period_dir` in one row, or return no rows if it has no filings.

    Each filing is classified as `malformed`, `no_income`, `unreadable_income` or `with_income`. `income` is the
    total income, and `tags` lists the distinct tags directly under the roots. Other files are only counted.
    """
    outline = F.col("outline")
    texts = F.col("outline.texts")
    income_text = non_empty(F.get(texts["income"], 0))
    files = read_period_files(spark, period_dir).withColumn(
        "outline", extract_xml_outline("raw_bytes")
    )
    top_level_tags = F.filter(F.map_keys(texts), lambda path: ~path.contains("/"))
    classified = files.select(
        F.substring_index("file_path", "/", 1).alias("period_folder"),
        F.when(~is_filing(), "ignored_files")
        .when(outline.isNull(), "malformed")
        .when(income_text.isNull(), "no_income")
        .when(plain_amount(income_text).isNull(), "unreadable_income")
        .otherwise("with_income")
        .alias("kind"),
        plain_amount(income_text).alias("amount"),
        F.posexplode_outer(top_level_tags).alias("tag_no", "tag"),
    )
    is_first_row_of_file = F.zeroifnull("tag_no") == 0
    statuses = [
        "ignored_files",
        "malformed",
        "no_income",
        "unreadable_income",
        "with_income",
    ]
    summary = classified.groupBy("period_folder").agg(
        F.count_if(is_first_row_of_file & (F.col("kind") != "ignored_files")).alias(
            "filings"
        ),
        *(
            F.count_if(is_first_row_of_file & (F.col("kind") == status)).alias(status)
            for status in statuses
        ),
        total(where=is_first_row_of_file).alias("income"),
        F.sort_array(F.collect_set("tag")).alias("tags"),
    )
    return summary.filter("filings > 0")


def flatten_without_schema(filings: DataFrame) -> DataFrame:
    """Flatten each well-formed filing to one row, inferring a column for every tag path found below any root.

    A path that repeats within any filing becomes an array, and one that never contains text becomes a
    count. To avoid data loss, a column is numeric only if all its values are numbers without leading zeros.
    """
    outlines = materialize(_extract_tag_outlines(filings))
    non_empty_values = F.array_remove("values", "")

    def all_match(pattern: str) -> Column:
        return F.bool_and(F.forall(non_empty_values, lambda text: text.rlike(pattern)))

    profile = (
        outlines.select(F.explode("texts").alias("tag_path", "values"))
        .groupBy("tag_path")
        .agg(
            F.bool_or(F.size(non_empty_values) > 0).alias("has_text"),
            all_match(r"\A-?(0|[1-9][0-9]{0,15})\z").alias("all_whole"),
            all_match(r"\A-?(0|[1-9][0-9]{0,15})(\.[0-9]{1,2})?\z").alias(
                "all_amounts"
            ),
            F.bool_or(F.size("values") > 1).alias("repeats"),
            F.count("*").alias("filings"),
        )
    )
    tags = sorted(profile.collect(), key=lambda tag: (-tag.filings, tag.tag_path))
    flattened = outlines.selectExpr(
        "file_path", "root_tag", *map(_build_column_expr, tags)
    )
    column_paths = [
        tag.tag_path if tag.has_text else f"{tag.tag_path}/count" for tag in tags
    ]
    return flattened.toDF(
        *_build_column_names(["file_path", "root_tag", *column_paths])
    )


def _build_column_expr(tag: Row) -> str:
    """Build a tag's column as SQL, since thousands of Column API calls would take longer than the job itself."""
    values_expr = f"texts[{sql_text(tag.tag_path)}]"
    if not tag.has_text:
        return f"coalesce(array_size({values_expr}), 0)"
    data_type = (
        "bigint"
        if tag.all_whole
        else AMOUNT_TYPE.simpleString() if tag.all_amounts else "string"
    )
    if tag.repeats:
        return f"transform(coalesce({values_expr}, array()), text -> cast(nullif(text, '') AS {data_type}))"
    return f"cast(nullif({values_expr}[0], '') AS {data_type})"


def _build_column_names(paths: Sequence[str]) -> list[str]:
    """Convert tag paths to snake_case column names, adding a numeric suffix to later names that collide."""
    names, name_counts = [], Counter()
    for path in paths:
        name = re.sub(r"[\W_]+|(?<=[a-z0-9])(?=[A-Z])", "_", path).lower()
        name_counts[name] += 1
        names.append(name if name_counts[name] == 1 else f"{name}__{name_counts[name]}")
    return names


def lobbying_income_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the income that each filing reports, flagging malformed files instead of failing.

    `income_text` is empty for an empty element and null for a missing one. `income` is null unless the text is
    a plain number.
    """
    return scan_income(read_filings(spark, data_dir))


def filing_tag_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the XML structure of the filings: which tags occur, at which paths and how often.

    Filings have no fixed schema, so this shows which fields are available. Malformed files are skipped.
    """
    return count_tags(read_filings(spark, data_dir))


def flatten_filings(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[Field] = FILING_FIELDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the filings to a flat, typed table and export a CSV list of the malformed files.

    `fields` defines the table's schema and must include the partition column `report_year`. A rerun
    overwrites the whole table.
    """
    target_dir = output_dir or new_output_folder(spark, "flat-filings")
    parsed = materialize_with_metrics(
        parse_filings(read_filings(spark, data_dir), _get_required_tags(fields)),
        malformed=F.count_if(F.col("filing").isNull()),
    )
    malformed_path = export_csv(
        get_malformed_filings(parsed.rows), f"{target_dir}/malformed"
    )
    log.info(
        "left out %d malformed filings, listed in %s",
        parsed.figures["malformed"],
        malformed_path,
    )
    table = StoredTable(spark, f"{target_dir}/filings", partition_by="report_year")
    table.replace_all(
        extract_typed_fields(parsed.rows, fields).drop("received_at", "activities")
    )
    return table.read()


def flatten_filings_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the filings into one wide table, inferring the schema from all of them."""
    return flatten_without_schema(read_filings(spark, data_dir))
