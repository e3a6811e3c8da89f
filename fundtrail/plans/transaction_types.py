"""Transaction type profiling and comparison of totals under different type filters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.codes import OPPOSE_TYPES, SUPPORT_TYPES, TYPE_LISTS
from fundtrail.functions.money import zero_if_null, total
from fundtrail.functions.values import TypeList, has_type
from fundtrail.operators.frames import union_by_name
from fundtrail.plans.routing import clean_types
from fundtrail.schemas import RECIPIENT_COLUMNS
from fundtrail.sources.tables import read_table


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three transaction tables as filed and union their common columns."""
    return union_by_name(
        read_table(spark, data_dir, table).select(
            F.lit(table).alias("source_table"),
            "cycle_year",
            F.col(recipient_col).alias("recipient_id"),
            "trans_type",
            "amount",
        )
        for table, recipient_col in RECIPIENT_COLUMNS.items()
    )


def support_oppose_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, opposition and net spending for each recipient.

    Recipients are kept as filed, and transfers are included even if their direction is unresolved.
    """
    is_opposing = has_type(OPPOSE_TYPES)
    return (
        read_transactions(spark, data_dir)
        .filter(
            has_type(SUPPORT_TYPES + OPPOSE_TYPES) & F.col("recipient_id").isNotNull()
        )
        .groupBy("cycle_year", "recipient_id")
        .agg(
            total(where=~is_opposing).alias("support_amount"),
            total(where=is_opposing).alias("oppose_amount"),
        )
        .withColumn(
            "net_amount", zero_if_null(F.col("support_amount") - F.col("oppose_amount"))
        )
    )


def type_policy_totals(
    spark: SparkSession, data_dir: str, type_lists: Mapping[str, TypeList] = TYPE_LISTS
) -> DataFrame:
    """Compute the row count and amount matched by each type list in a single scan of the tables.

    A row is counted under every list that contains its type. Lists with no matches are reported with zeros.
    """
    match_structs = [
        F.struct(F.lit(name).alias("type_list"), has_type(types).alias("counts"))
        for name, types in type_lists.items()
    ]
    return (
        read_transactions(spark, data_dir)
        .groupBy("cycle_year", "source_table", "trans_type")
        .agg(F.count("*").alias("row_count"), total().alias("amount"))
        .select("*", F.inline(F.array(*match_structs)))
        .groupBy("cycle_year", "source_table", "type_list")
        .agg(
            F.sum(F.when(F.col("counts"), F.col("row_count")).otherwise(0)).alias(
                "row_count"
            ),
            total(where=F.col("counts")).alias("amount"),
        )
    )


def transaction_type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw transaction types and flag those that match a support type only after normalization.

    Use this report to choose a type list. A `near_miss` differs from a support type only in case,
    spaces or commas.
    """
    is_support = has_type().eqNullSafe(True)
    is_normalized_support = (
        F.translate(F.upper("trans_type"), " ,", "")
        .isin(clean_types(SUPPORT_TYPES))
        .eqNullSafe(True)
    )
    return (
        read_transactions(spark, data_dir)
        .groupBy("source_table", "trans_type")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("amount") < 0).alias("negative_rows"),
            F.count_if(F.col("recipient_id").isNull()).alias("no_recipient_rows"),
            total().alias("amount"),
        )
        .withColumns(
            {"is_support": is_support, "near_miss": is_normalized_support & ~is_support}
        )
    )
