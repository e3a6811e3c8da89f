"""Incremental processing of individual gifts: row ranges, running totals and upserts of amended records."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.codes import SUPPORT_TYPES
from fundtrail.functions.money import total
from fundtrail.functions.values import TypeList, has_type, normalize_industry_code
from fundtrail.operators.ordering import slice_rows
from fundtrail.plans.registers import get_recipient_roles
from fundtrail.plans.routing import is_receipt, route, sum_individual_gifts
from fundtrail.sources.stored import StoredTable
from fundtrail.sources.tables import read_table
from fundtrail.workspace import materialize, temporary_tables

log = logging.getLogger(__name__)

DEFAULT_NUM_CHUNKS = 10

# Gifts with a null `fec_trans_id` are keyed by `row_no`, so each is treated as a separate record.
_RECORD_KEY_EXPRS = ["fec_trans_id", "if(fec_trans_id IS NULL, row_no, NULL)"]


@dataclass(frozen=True)
class RowRange:
    """An inclusive range of `row_no` values, from `first` to `last`."""

    first: int
    last: int

    def of(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("row_no").between(self.first, self.last))


def split_row_ranges(
    df: DataFrame, num_ranges: int = DEFAULT_NUM_CHUNKS
) -> list[RowRange]:
    """Split the span of `row_no` into `num_ranges` contiguous ranges of equal width."""
    if num_ranges < 1:
        raise ValueError("at least one range is needed")
    min_row_no, max_row_no = df.agg(
        F.zeroifnull(F.min("row_no")), F.zeroifnull(F.max("row_no"))
    ).first()
    boundaries = [
        min_row_no + (max_row_no + 1 - min_row_no) * n // num_ranges
        for n in range(num_ranges + 1)
    ]
    return [
        RowRange(start, next_start - 1)
        for start, next_start in zip(boundaries, boundaries[1:])
    ]


class GiftTotals:
    """Persisted totals of individual gifts per recipient and industry, updated incrementally by chunk.

    The table stores the last processed `row_no` as a high-water mark, so replaying a chunk is idempotent
    and a restarted run may use different chunk boundaries. Chunks must be added in order.
    """

    def __init__(
        self,
        path: str,
        committees: DataFrame,
        industry_codes: DataFrame,
        types: TypeList = SUPPORT_TYPES,
    ):
        self.table = StoredTable(committees.sparkSession, path)
        self.roles = materialize(
            get_recipient_roles(committees, industry_codes).filter("to_party")
        )
        self.types = types

    def add_chunk(self, gifts: DataFrame, chunk: RowRange) -> bool:
        """Merge the `gifts` in `chunk` into the totals. Return False if the whole range was already processed."""
        high_water_mark = self.table.progress()
        if high_water_mark is not None:
            if chunk.last <= high_water_mark:
                log.info("%s was added before", chunk)
                return False
            if chunk.first > high_water_mark + 1:
                raise ValueError(
                    f"{chunk} would leave out the rows after {high_water_mark}"
                )
            chunk = RowRange(high_water_mark + 1, chunk.last)

        flows = route(self.roles, sum_individual_gifts(chunk.of(gifts), self.types))
        chunk_totals = flows.filter("recipient_id IS NOT NULL").select(
            "cycle_year",
            F.col("recipient_id").alias("recip_id"),
            "industry",
            is_receipt().alias("to_party"),
            F.col("row_count").alias("gifts"),
            "amount",
        )
        with temporary_tables():
            self.table.merge(
                materialize(chunk_totals),
                ["recip_id", "industry"],
                _aggregate_totals,
                chunk.last,
            )
        return True

    def catch_up(self, gifts: DataFrame, chunks: int = DEFAULT_NUM_CHUNKS) -> DataFrame:
        """Merge all unprocessed `gifts`, committing after each chunk, and return the totals."""
        for chunk in split_row_ranges(gifts, chunks):
            self.add_chunk(gifts, chunk)
        return self.table.read()


def _aggregate_totals(sums: DataFrame) -> DataFrame:
    grouped = sums.groupBy("cycle_year", "recip_id", "industry", "to_party")
    return grouped.agg(F.sum("gifts").alias("gifts"), total().alias("amount"))


def upsert_gifts(target: StoredTable, batch: DataFrame) -> None:
    """Upsert `batch`, keeping each gift's latest version and the `row_no` of its first version as `first_row_no`.

    The version with the highest `row_no` is kept, so batches may be replayed or arrive out of order.
    """
    target.merge(
        batch.withColumn("first_row_no", F.col("row_no")),
        _RECORD_KEY_EXPRS,
        _get_latest_versions,
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    record = F.struct(*versions.drop("first_row_no").columns)
    return (
        versions.groupBy("cycle_year", *map(F.expr, _RECORD_KEY_EXPRS))
        .agg(
            F.max_by(record, "row_no").alias("latest"),
            F.min("first_row_no").alias("first_row_no"),
        )
        .select("latest.*", "first_row_no")
    )


def gift_row_slice(
    spark: SparkSession,
    data_dir: str,
    skip: int | None = None,
    keep: int | None = None,
    chunk_no: int = 4,
    types: TypeList = SUPPORT_TYPES,
) -> DataFrame:
    """Read a slice of each cycle's gifts by position in the file, to inspect or reprocess one chunk.

    The offset `skip` and the limit `keep` are applied before filtering by transaction type. `keep` defaults to a
    tenth of the cycle's rows, and `skip` to the number of rows in the chunks before `chunk_no`.
    """
    chunk_size = F.expr(f"group_size div {DEFAULT_NUM_CHUNKS}") + 1
    gifts = read_table(spark, data_dir, "individual_gifts")
    sliced = slice_rows(
        gifts,
        ["cycle_year"],
        "row_no",
        skip=(chunk_no - 1) * chunk_size if skip is None else F.lit(skip).cast("long"),
        keep=chunk_size if keep is None else F.lit(keep).cast("long"),
    )
    return sliced.filter(has_type(types)).select(
        "row_no",
        "cycle_year",
        "row_position",
        "fec_trans_id",
        "recip_id",
        normalize_industry_code("real_code").alias("real_code"),
        "trans_type",
        "amount",
    )
