"""Exact edit-distance join of names, without comparing all pairs.

An edit affects at most one of any set of disjoint q-grams. So of `max_edits` + 1 disjoint q-grams of a name, at
least one appears unchanged, at a nearby position, in every matching name. One side is indexed by all its q-grams.
Each name on the other side probes the index with only its rarest disjoint q-grams, which keeps common words out
of the join: numbered branches of one organisation are looked up by their digits. Edit distance is computed only
for the resulting candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtrail.operators.joins import lookup_join, salted_join
from fundtrail.session import get_parallelism
from fundtrail.workspace import materialize

# Short q-grams distinguish names that differ in a few characters, and long ones stay selective on large datasets.
_GRAM_SIZES = (2, 4, 8)
_PROBES_PER_SALT = 100


def edit_distance_join(left: DataFrame, right: DataFrame, max_edits: int) -> DataFrame:
    """Return all pairs of names from `left` and `right` within `max_edits`, with their distance in `edits`.

    Each side must be a single, differently named column of distinct names, and is read several times.
    """
    [left_col], [right_col] = left.columns, right.columns
    edits = F.levenshtein(left_col, right_col, max_edits)
    return (
        find_candidate_pairs(left, right, max_edits)
        .withColumn("edits", edits)
        .filter("edits >= 0")
        .distinct()
    )


def find_candidate_pairs(
    left: DataFrame, right: DataFrame, max_edits: int
) -> DataFrame:
    """Return the candidate pairs for `edit_distance_join`, with one row per matching q-gram."""
    index = _explode_ngrams(right, max_edits)
    gram_counts = lookup_join(
        _explode_ngrams(left, max_edits), index.groupBy("gram").count(), ["gram"]
    ).fillna(0, "count")

    # Q-grams of the same size are disjoint if their positions are equal modulo that size.
    rarest_grams = F.slice(
        F.sort_array(F.collect_list(F.struct("count", "position", "gram"))),
        1,
        max_edits + 1,
    )
    cost = F.aggregate(
        "grams.count", F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    probe_grams = (
        gram_counts.groupBy("id", "length", "size", F.col("position") % F.col("size"))
        .agg(rarest_grams.alias("grams"))
        .filter(F.size("grams") > max_edits)
        .groupBy("id", "length")
        .agg(F.min_by("grams", F.struct(cost, "grams")).alias("grams"))
        .select("id", "length", F.inline("grams"))
    )

    # Only edits before a q-gram shift its position; any remaining length difference requires edits after it.
    offsets = range(-max_edits, max_edits + 1)
    probe_keys = [
        _place(length_delta, shift)
        for length_delta in offsets
        for shift in offsets
        if abs(shift) + abs(length_delta - shift) in offsets
    ]
    probes = materialize(
        probe_grams.select("id", F.explode(F.array(*probe_keys)).alias("place"))
    )
    postings = lookup_join(
        index.select("id", _place().alias("place")),
        probes.select("place").distinct(),
        ["place"],
        "semi",
    )

    def resolve_names(df: DataFrame, names: DataFrame) -> DataFrame:
        return df.join(names, F.col("id") == F.xxhash64(*names.columns)).drop("id")

    return salted_join(
        resolve_names(probes, left),
        resolve_names(postings, right),
        ["place"],
        _PROBES_PER_SALT,
    ).drop("place")


def _place(length_delta: int = 0, shift: int = 0) -> Column:
    return F.xxhash64("gram", F.col("length") + length_delta, F.col("position") + shift)


def _explode_ngrams(names: DataFrame, max_edits: int) -> DataFrame:
    """Return one hashed row per q-gram of each name. Names are padded so even an empty one has enough q-grams."""
    [name_col] = names.columns
    padding = F.lit(" " * (max_edits + 1))
    return (
        names.repartition(get_parallelism(names.sparkSession), name_col)
        .select(
            F.xxhash64(name_col).alias("id"),
            F.concat(padding, name_col, padding).alias("text"),
        )
        .select(
            "*",
            F.length("text").alias("length"),
            F.explode(F.lit(list(_GRAM_SIZES))).alias("size"),
        )
        .filter("size <= length")
        .withColumn(
            "position",
            F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)),
        )
        .select(
            "id",
            "length",
            "size",
            "position",
            F.xxhash64(F.substr("text", "position", "size")).alias("gram"),
        )
    )


def explode_deletion_variants(
    df: DataFrame, column: str, max_deletions: int
) -> DataFrame:
    """Return one row for each way to delete up to `max_deletions` characters from `column`, including none."""
    variants = df.withColumn("_cut", F.length(column) + 1)
    after_deletion = F.when(
        F.col("_cut") > 0, F.overlay(column, F.lit(""), F.col("_cut"), 1)
    ).otherwise(F.col(column))
    for _ in range(max_deletions):
        next_deletion_position = F.explode(
            F.sequence(F.lit(0), F.greatest(F.col("_cut") - 1, F.lit(0)))
        )
        variants = variants.withColumn("_cut", next_deletion_position).withColumn(
            column, after_deletion
        )
    return variants.drop("_cut")
