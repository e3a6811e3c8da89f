"""Fixed-size random sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundtrail.operators.ordering import top_n_per_group


def sample_with_replacement(
    df: DataFrame, keys: Sequence[str], id_col: str, num_draws: int, seed: int
) -> DataFrame:
    """Sample exactly `num_draws` rows per group, uniformly with replacement, numbered by `draw_no`.

    Each draw picks a position in the group, which only determines which draws select the same row. The n-th
    distinct position then maps to the n-th row in a seeded random order. This gives the same distribution as
    numbering the whole group, but each task emits at most `num_draws` rows per group. The sample
    depends only on `seed` and the values of the unique column `id_col`.
    """
    if num_draws < 1:
        raise ValueError("a sample needs at least one draw")
    if not keys:
        single_group = df.withColumn("_group", F.col(id_col).isNotNull())
        return sample_with_replacement(
            single_group, ["_group"], id_col, num_draws, seed
        ).drop("_group")
    position = F.pmod(F.xxhash64(F.lit(seed), *keys, "draw_no"), F.col("count"))
    draws = (
        df.groupBy(*keys)
        .count()
        .withColumn("draw_no", F.explode(F.sequence(F.lit(1), F.lit(num_draws))))
        .withColumn(
            "place", F.dense_rank().over(Window.partitionBy(*keys).orderBy(position))
        )
        .drop("count")
    )
    random_rows = top_n_per_group(
        df, keys, [F.xxhash64(F.lit(seed), id_col), id_col], num_draws
    )
    return draws.join(random_rows, [*keys, "place"]).select("draw_no", *df.columns)
