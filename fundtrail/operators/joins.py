"""Skew-resistant equi-joins that avoid sending a hot key to a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtrail.session import get_parallelism
from fundtrail.workspace import materialize_with_metrics

BROADCAST_LIMIT = 32 * 2**20

# At most this many keys are salted, which bounds the size of the broadcast key list. Any other key holds less
# than 1/_MAX_SALTED_KEYS of the rows and is joined without salting.
_MAX_SALTED_KEYS = 10_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to `lookup_df`, which has one row per key.

    Spark broadcasts `lookup_df` if it is small enough. Otherwise adaptive query execution splits the skewed
    partitions, but only if the join has its own shuffle on both sides, and a table that was just grouped
    by `keys` would get none. Adding a derived join key guarantees both shuffles.
    """
    existing_cols = {column.lower() for column in (*df.columns, *lookup_df.columns)}
    hash_col = "_key"
    key_hash = F.hash(F.col(keys[-1]).cast("string"))
    while hash_col in existing_cols:
        hash_col += "_"
    return (
        df.withColumn(hash_col, key_hash)
        .join(lookup_df.withColumn(hash_col, key_hash), [*keys, hash_col], how)
        .drop(hash_col)
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition `df` by `keys`, if any. Co-partitioned frames can be unioned, grouped and ranked without a shuffle.

    A task then holds both the partial and the final aggregates, so it gets half the rows of a regular partition.
    """
    if not keys:
        return df
    spark = df.sparkSession
    return df.repartition(
        2
        * max(
            get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
        ),
        *keys,
    )


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    broadcast_limit: int = BROADCAST_LIMIT,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Perform an inner join in which each `left` row matches many `right` rows.

    Adaptive query execution detects skew from input size, so it misses keys whose output is huge.
    `right` is materialized and its size estimated first. Up to `broadcast_limit` bytes it is broadcast to an
    evenly partitioned `left`; beyond that the join is salted, which reads `left` twice.

    `cluster_by` names columns of `left` to partition the result by, using `repartition_by_keys`. In a broadcast
    join, that happens before the fan-out.
    """
    string_cols = [name for name, dtype in right.dtypes if dtype == "string"]
    row_bytes = F.octet_length(F.concat_ws("", *string_cols)) + 16 * len(right.columns)
    right_table = materialize_with_metrics(right, size=F.zeroifnull(F.sum(row_bytes)))
    if right_table.figures["size"] > broadcast_limit:
        return repartition_by_keys(
            salted_join(left, right_table.rows, keys), cluster_by
        )
    partitioned_left = (
        repartition_by_keys(left, cluster_by)
        if cluster_by
        else left.repartition(get_parallelism(left.sparkSession))
    )
    return partitioned_left.join(F.broadcast(right_table.rows), list(keys))


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_salt: int = 500
) -> DataFrame:
    """Perform an inner join that salts the `left` rows of each hot key and replicates its `right` rows per salt."""
    return make_salted_join(left, keys, rows_per_salt)(left, right)


def make_salted_join(
    df: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Find the hot `keys` of `df` once, and return a `salted_join` function that can be reused on subsets of `df`."""
    parallelism = get_parallelism(df.sparkSession)
    hot_keys = materialize_with_metrics(
        df.groupBy(*keys)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), *keys)
        .limit(_MAX_SALTED_KEYS),
        keys=F.count("*"),
    )
    hot_keys_df = F.broadcast(hot_keys.rows)
    num_salts = F.least(F.coalesce("_salts", F.lit(1)), F.lit(16 * parallelism))

    def add_salted_key(side: DataFrame, salt: Column) -> DataFrame:
        """Pack the keys and salt into one column, so Spark can't drop a constant key and then shuffle and merge again."""
        with_salt = (
            side.dropna(subset=list(keys))
            .join(hot_keys_df, list(keys), "left")
            .withColumn("_salt", salt)
        )
        return with_salt.select(
            *side.columns, F.struct(*keys, "_salt").alias("_salted")
        )

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        if not hot_keys.figures["keys"]:
            return left.join(right, list(keys))
        salted_left = add_salted_key(
            left, F.pmod(F.xxhash64(*left.columns), num_salts)
        ).repartition(parallelism, "_salted")
        replicated_right = add_salted_key(
            right, F.explode(F.sequence(F.lit(0), num_salts - 1))
        ).drop(*keys)
        joined = salted_left.join(replicated_right.hint("merge"), "_salted")
        return joined.select(*keys, *joined.drop("_salted", *keys).columns)

    return join
