"""Ordered operations within groups: first row, top N, running totals and row ranges.

A plain window function would sort each group in a single task. These operators either reduce a group before
the shuffle or split it across many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundtrail.session import get_parallelism
from fundtrail.workspace import materialize, materialize_with_metrics


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str = "row_no"
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the minimum `order_by` and dropping that column."""
    output_cols = [name for name in df.columns if name != order_by]
    values = F.struct(order_by, *(name for name in output_cols if name not in keys))
    first_rows = df.groupBy(*keys).agg(F.min_by(values, order_by).alias("_first"))
    return first_rows.select(*keys, "_first.*").select(*output_cols)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `place`.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **sums: Column
) -> DataFrame:
    """Add a column for each of `sums` with its cumulative sum within the group, including the current row.

    Rows are range-partitioned by (`keys`, `order_by`), and each partition is summed independently. Only the
    first group in a partition can have earlier rows, so the carry-over offsets are at most one row per
    partition and safe to broadcast. Range boundaries come from sampling; materializing the partitions keeps
    them stable across task retries.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    join_key = F.struct("_range", *keys).alias("_piece")
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_range", *keys)
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            join_key,
            *(
                F.sum(name).over(preceding_window).alias(f"_carried_{name}")
                for name in sums
            ),
        )
        .dropna("all", subset=[f"_carried_{name}" for name in sums])
    )
    running_window = (
        Window.partitionBy("_range", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = [
        (
            F.zeroifnull(F.sum(value).over(running_window))
            + F.zeroifnull(f"_carried_{name}")
        ).alias(name)
        for name, value in sums.items()
    ]
    return (
        partitioned.select("*", join_key)
        .join(F.broadcast(offsets), "_piece", "left")
        .select(*df.columns, *totals)
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number the rows of each group from 1, scaling to groups of any size."""
    return with_running_totals(df, keys, order_by, **{output_col: F.lit(1)})


def number_marked_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    marker_col: str,
    output_col: str,
) -> DataFrame:
    """Return `keys`, `marker_col` and the one-based position in the group for the few rows with a non-null marker.

    The last `order_by` column must be an integer with small gaps, and `keys` and `order_by` must be non-null. Before
    the shuffle, unmarked rows are packed into bitmaps, one bit each, in words of 64 consecutive values.
    """
    *prefix_cols, sequence_col = order_by
    word_keys = [*prefix_cols, "_word"]
    bit_index = F.col("_bit")
    indexed = df.withColumns(
        {
            "_word": F.shiftright(sequence_col, 6),
            "_bit": F.pmod(sequence_col, 64).cast("int"),
        }
    )
    packed = materialize(
        indexed.groupBy(
            *keys,
            *word_keys,
            marker_col,
            F.when(F.col(marker_col).isNotNull(), bit_index).alias("_own_bit"),
        ).agg(F.expr("bit_or(shiftleft(1L, _bit)) AS _bits"))
    )
    bitmaps = materialize(
        packed.groupBy(*keys, *word_keys).agg(F.bit_or("_bits").alias("_bits"))
    )
    running_counts = with_running_totals(
        bitmaps, keys, word_keys, _through=F.bit_count("_bits")
    )
    position = F.expr("_through - bit_count(shiftrightunsigned(_bits, _own_bit)) + 1")
    marked = packed.filter(F.col(marker_col).isNotNull()).drop("_bits")
    return marked.join(running_counts, [*keys, *word_keys]).select(
        *keys, marker_col, position.alias(output_col)
    )


def slice_rows(
    df: DataFrame, keys: Sequence[str], order_by: str, skip: Column, keep: Column
) -> DataFrame:
    """Skip `skip` rows of each group and return the next `keep`, with their one-based `row_position` in the group.

    `order_by` must be a unique numeric column and `keys` must be non-null. `skip` and `keep` may use `group_size`.
    Rows are counted in quantile buckets of `order_by`, and only the buckets that overlap the requested
    range are shuffled.
    """
    num_buckets = 16 * get_parallelism(df.sparkSession)
    quantiles = df.approxQuantile(
        order_by, [n / num_buckets for n in range(1, num_buckets)], 0.25 / num_buckets
    )
    splits = [-math.inf, *sorted({0.0, *quantiles}), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=order_by, outputCol="_block"
    ).transform(df)

    group_window = Window.partitionBy(*keys)
    selected_buckets = materialize_with_metrics(
        bucketed.groupBy(*keys, "_block")
        .agg(
            F.count("*").alias("_size"),
            F.min(order_by).alias("_least"),
            F.max(order_by).alias("_greatest"),
        )
        .withColumn("group_size", F.sum("_size").over(group_window))
        .withColumn(
            "_before",
            F.sum("_size").over(group_window.orderBy("_block")) - F.col("_size"),
        )
        .filter(
            (F.col("_before") + F.col("_size") > skip)
            & (F.col("_before") < skip + keep)
        ),
        least=F.min("_least"),
        greatest=F.max("_greatest"),
    )
    position_in_bucket = F.row_number().over(
        Window.partitionBy(*keys, "_block").orderBy(order_by)
    )
    return (
        bucketed.filter(
            F.col(order_by).between(
                selected_buckets.figures["least"], selected_buckets.figures["greatest"]
            )
        )
        .join(selected_buckets.rows, [*keys, "_block"])
        .withColumn("row_position", F.col("_before") + position_in_bucket)
        .filter(F.col("row_position").between(skip + 1, skip + keep))
        .select(*df.columns, "row_position")
    )
