"""Exact set similarity join using prefix filtering.

A self-join on every item would be quadratic in the frequency of the most common one. However, two sets that
share at least t items still match after each drops its t - 1 most frequent items (its suffix). Candidate pairs
are therefore generated from the rarer items (the prefix), and suffix items are looked up only for those pairs
(Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning", 2006).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundtrail.operators.joins import fan_out_join, lookup_join
from fundtrail.workspace import materialize

# Prevents floating-point error from rounding a bound such as 0.7 * 10 up to 8.
_EPSILON = 1e-9


def set_similarity_join(
    memberships: DataFrame,
    scope_col: str,
    set_col: str,
    item_col: str,
    min_shared: int = 1,
    min_jaccard: float = 0.0,
    min_size: int = 1,
) -> DataFrame:
    """Find all pairs of sets in the same scope that meet `min_size`, `min_shared` and `min_jaccard`.

    `memberships` has one row per set and item; duplicates are ignored. The result has `scope_col`, `set_a`
    and `set_b` (with `set_a` < `set_b`), `size_a`, `size_b`, `shared` and `jaccard`.
    """

    def overlap_threshold(bound: Column) -> Column:
        return F.greatest(F.lit(min_shared), F.ceil(bound - _EPSILON))

    deduplicated = materialize(
        memberships.select(scope_col, set_col, item_col)
        .toDF("scope", "set", "item")
        .dropna()
        .distinct()
    )
    marked = _mark_rare_items(
        deduplicated, needed=overlap_threshold(min_jaccard * F.col("size"))
    )
    marked = materialize(marked.filter(F.col("size") >= min_size))

    def select_prefix_items(side: str) -> DataFrame:
        aliased_cols = (
            F.col(name).alias(f"{name}_{side}")
            for name in ("set", "size", "cutoff", "set_aside")
        )
        return marked.filter("rare").select("scope", "item", *aliased_cols)

    # Put the set with the lower cutoff first. Any shared item in its prefix is then in the other prefix too,
    # so the join only misses shared items in the first set's suffix.
    pair_cols = ["scope", "set_1", "set_2", "size_1", "size_2"]
    min_overlap = overlap_threshold(
        min_jaccard / (1 + min_jaccard) * (F.col("size_1") + F.col("size_2"))
    )
    candidate_pairs = (
        fan_out_join(
            select_prefix_items("1"), select_prefix_items("2"), ["scope", "item"]
        )
        .filter(F.struct("cutoff_1", "set_1") < F.struct("cutoff_2", "set_2"))
        .filter(F.least("size_1", "size_2") >= min_overlap)
        .groupBy(*pair_cols, "set_aside_1")
        .agg(F.count("*").alias("met"))
        .filter(F.col("met") + F.col("set_aside_1") >= min_overlap)
    )

    # Collapse prefix items to a null placeholder so that a pair survives the join even if the suffix is empty.
    suffix_items = marked.selectExpr(
        "scope", "set AS set_1", "if(rare, NULL, item) AS item"
    ).distinct()
    item_lookup = marked.select(
        "scope", F.col("set").alias("set_2"), "item", F.lit(True).alias("held")
    )
    verified_pairs = (
        lookup_join(
            fan_out_join(candidate_pairs, suffix_items, ["scope", "set_1"]),
            item_lookup,
            ["scope", "set_2", "item"],
        )
        .groupBy(*pair_cols)
        .agg((F.max("met") + F.count("held")).alias("shared"))
        .filter(F.col("shared") >= min_overlap)
    )

    sides = [
        F.struct(F.col(f"set_{side}").alias("id"), F.col(f"size_{side}").alias("size"))
        for side in "12"
    ]
    first = F.least(*sides)
    second = F.greatest(*sides)
    return verified_pairs.select(
        F.col("scope").alias(scope_col),
        first["id"].alias("set_a"),
        second["id"].alias("set_b"),
        "shared",
        first["size"].alias("size_a"),
        second["size"].alias("size_b"),
        (F.col("shared") / (F.col("size_1") + F.col("size_2") - F.col("shared"))).alias(
            "jaccard"
        ),
    )


def _mark_rare_items(memberships: DataFrame, needed: Column) -> DataFrame:
    """Flag items that occur in at most `cutoff` sets as `rare`. Fewer than `needed` items per set exceed it.

    The cutoff comes from a histogram of the set's item frequencies, which stays small even for large sets:
    n membership rows allow at most sqrt(2n) distinct frequencies. Items found in only one set are dropped.
    """
    frequencies = memberships.groupBy("scope", "item").agg(
        F.count("*").alias("holders")
    )
    with_frequency = materialize(
        lookup_join(memberships, frequencies, ["scope", "item"])
    )
    set_window = Window.partitionBy("scope", "set")
    cutoffs = (
        with_frequency.groupBy("scope", "set", F.col("holders").alias("cutoff"))
        .agg(F.count("*").alias("items"))
        .withColumn("size", F.sum("items").over(set_window))
        .withColumn(
            "set_aside",
            F.sum("items").over(set_window.orderBy(F.desc("cutoff"))) - F.col("items"),
        )
        .filter(
            (F.col("set_aside") < needed)
            & (F.col("set_aside") + F.col("items") >= needed)
        )
        .drop("items")
    )
    shared_items = lookup_join(
        with_frequency.filter(F.col("holders") > 1), cutoffs, ["scope", "set"], "inner"
    )
    return shared_items.withColumn("rare", F.col("holders") <= F.col("cutoff")).drop(
        "holders"
    )
