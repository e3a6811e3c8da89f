"""Read and deduplicate the industry code list, supplied as standard CSV with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.codes import EXCLUDED_CODES, PARTY_CODE_PREFIX
from fundtrail.functions.names import non_empty
from fundtrail.schemas import TABLE_SCHEMAS
from fundtrail.sources.stored import CSV_OPTIONS


def read_industry_codes(spark: SparkSession, path: str) -> DataFrame:
    """Read `catcode`, `catname` and `sector`, matching headers case-insensitively. Only `catcode` is required."""
    raw_df = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path)
    column_map = {column.lower(): column for column in raw_df.columns}
    if "catcode" not in column_map:
        raise ValueError(
            f"{path} has no catcode column; its header is {raw_df.columns}"
        )
    return raw_df.select(
        *(
            (
                raw_df[column_map[name]]
                if name in column_map
                else F.lit(None).cast("string")
            ).alias(name)
            for name in TABLE_SCHEMAS["industry_codes"].names
        )
    )


def deduplicate_industry_codes(industry_codes: DataFrame) -> DataFrame:
    """Return one row per code with its minimum non-empty name and sector, flagging party and excluded codes."""
    code = F.col("catcode")
    return (
        industry_codes.filter(code != "")
        .groupBy("catcode")
        .agg(
            F.count("*").alias("listings"),
            F.min(non_empty("catname")).alias("catname"),
            F.min(non_empty("sector")).alias("sector"),
        )
        .withColumns(
            {
                "is_party_code": code.startswith(PARTY_CODE_PREFIX),
                "is_excluded": code.isin(*EXCLUDED_CODES),
            }
        )
    )
