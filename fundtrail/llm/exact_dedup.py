"""Exact deduplication by deterministic block ranking (the naming technique of Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer rank (the `name`
column). Adjacent ranks are then paired and the pairs ranked the same way, until a document is reduced to a single
rank or contains a globally unique one. Two documents end with the same rank at the same level if and only if their
texts are equal: hashes are used only for partitioning. A block's bytes are shuffled at most once, in a row of
bounded size, and only if the block may have a duplicate.
"""

from __future__ import annotations

import hashlib
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundtrail.llm.batches import to_struct_array, map_texts
from fundtrail.llm.corpus import (
    flag_by_bloom_filter,
    filter_kept_docs,
    row_key,
    size_aware_join,
)
from fundtrail.operators.frames import union_by_name
from fundtrail.session import get_parallelism
from fundtrail.workspace import materialize, materialize_with_metrics

# Cap the number of salted values to bound the broadcast list of hot keys. Any value beyond the cap accounts for less
# than 1/_MAX_SALTED_VALUES of the rows and is sorted by a single task.
_MAX_SALTED_VALUES = 10_000


def find_exact_duplicate_groups(
    docs: DataFrame, block_bytes: int = 1024, rows_per_salt: int = 500
) -> DataFrame:
    """Return `row_key`, `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Texts are duplicates if they are identical after lower-casing A-Z, with null treated as empty. Exactly one row
    per group is `kept`: one with the largest id, or with a null id if there is no other. `text_sha256` is the digest
    of the normalised text and isn't used for grouping. `block_bytes` and `rows_per_salt` affect only performance.
    """
    split_docs = docs.select(
        row_key().alias("key"), _split_into_blocks(block_bytes).alias("cut")
    )
    values = split_docs.select(
        F.struct("key", "cut.sha256").alias("doc"),
        F.lit(1).alias("repeats"),
        F.posexplode("cut.blocks").alias("position", "value"),
    )
    resolved_by_level = []
    for level in count():
        ranks = _rank_values(values, rows_per_salt, bulky=level == 0)
        sequences = materialize_with_metrics(
            _build_rank_sequences(ranks), open=F.count("names")
        )
        resolved_by_level.append(
            sequences.rows.filter("name IS NOT NULL").withColumn("level", F.lit(level))
        )
        if not sequences.figures["open"]:
            break
        values = _pair_adjacent_ranks(sequences.rows.filter("name IS NULL"))

    numbered = union_by_name(resolved_by_level).withColumn(
        "number", F.explode(F.sequence(F.lit(1), "repeats"))
    )
    rows = numbered.selectExpr(
        "doc",
        "level",
        "name",
        "struct(doc.key.doc_id, doc.key.text_hash, number) AS row",
    )
    groups = rows.groupBy("level", "name").agg(
        F.max("row").alias("last"), F.count("*").alias("group_size")
    )
    canonical_row = F.coalesce("last", "row")
    return size_aware_join(
        rows, groups.filter("group_size > 1"), ["level", "name"]
    ).select(
        F.col("doc.key").alias("row_key"),
        F.col("row.doc_id").alias("doc_id"),
        canonical_row["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("row") == canonical_row).alias("kept"),
        F.col("doc.sha256").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs`, keeping one unchanged row per distinct text as chosen by `find_exact_duplicate_groups`."""
    return filter_kept_docs(docs, find_exact_duplicate_groups(docs))


def _split_into_blocks(block_bytes: int) -> Column:
    def split_batch(texts: pa.Array) -> pa.Array:
        normalised = [
            text.lower() for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        blocks = [
            [text[i : i + block_bytes] for i in range(0, len(text) or 1, block_bytes)]
            for text in normalised
        ]
        digests = [hashlib.sha256(text).hexdigest() for text in normalised]
        return to_struct_array(
            sha256=pa.array(digests), blocks=pa.array(blocks, pa.list_(pa.binary()))
        )

    return map_texts(split_batch, "sha256 string, blocks array<binary>")


def _build_rank_sequences(ranks: DataFrame) -> DataFrame:
    """Return each `doc` with its input row count (`repeats`) and its final rank (`name`) or rank sequence (`names`).

    A globally unique rank already distinguishes its document from all others, so no further pairing is needed.
    """
    sequences = ranks.groupBy("doc").agg(
        F.sum(F.when(F.col("position") == 0, F.col("repeats"))).alias("repeats"),
        F.min(F.when(F.col("alone"), F.col("name"))).alias("own_name"),
        F.sort_array(F.collect_set(F.struct("position", "name")))["name"].alias(
            "names"
        ),
    )
    rank = F.when(F.size("names") == 1, F.col("names")[0]).otherwise(F.col("own_name"))
    return sequences.select(
        "doc",
        "repeats",
        rank.alias("name"),
        F.when(rank.isNull(), F.col("names")).alias("names"),
    )


def _pair_adjacent_ranks(sequences: DataFrame) -> DataFrame:
    """Pair adjacent ranks, halving each document's sequence. A trailing odd rank is paired with null."""
    pairs = F.transform(
        F.sequence(F.lit(0), F.size("names") - 1, F.lit(2)),
        lambda i: F.struct(
            F.get("names", i).alias("left"), F.get("names", i + 1).alias("right")
        ),
    )
    return sequences.select(
        "doc", "repeats", F.posexplode(pairs).alias("position", "value")
    )


def _rank_values(values: DataFrame, rows_per_salt: int, bulky: bool) -> DataFrame:
    """Replace each `value` with the sort rank of its first row (`name`) and flag unique values (`alone`).

    Hot values are salted across several tasks and ranked per salt, then assigned the minimum of those ranks.
    If `bulky` is set, values whose hash is known to be unique need no comparison and are nulled before the shuffle.
    """
    hashed = values.withColumn("route", F.xxhash64("value"))
    duplicate_hashes = materialize(hashed.groupBy("route").count().filter("count > 1"))
    num_salts = F.least(
        F.ceil(F.col("count") / rows_per_salt),
        F.lit(4 * get_parallelism(values.sparkSession)),
    )
    hot_keys = (
        duplicate_hashes.filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), "route")
        .limit(_MAX_SALTED_VALUES)
        .select("route", num_salts.alias("salts"))
    )
    if bulky:
        flagged = flag_by_bloom_filter(hashed, duplicate_hashes, ["route"], "compared")
        hashed = flagged.withColumn(
            "value", F.when(F.col("compared"), F.col("value"))
        ).drop("compared")
    value_window = Window.partitionBy("route", "salt", "value")
    is_unique = F.col("salt").isNull() & (F.col("name") == F.col("last"))
    is_first_in_salt = F.col("salt").isNotNull() & (F.col("rank") == F.col("name"))
    ranked = materialize_with_metrics(
        hashed.join(F.broadcast(hot_keys), "route", "left")
        .withColumn("salt", F.pmod(F.xxhash64("doc", "position"), "salts"))
        .repartition("route", "salt")
        .sortWithinPartitions("route", "salt", "value")
        .withColumn("rank", F.monotonically_increasing_id())
        .withColumns(
            {
                "name": F.min("rank").over(value_window),
                "last": F.max("rank").over(value_window),
            }
        )
        .withColumns(
            {"alone": is_unique, "value": F.when(is_first_in_salt, F.col("value"))}
        )
        .select("doc", "repeats", "position", "name", "alone", "value"),
        salted=F.count("value"),
    )
    ranks = ranked.rows.drop("value")
    if ranked.figures["salted"]:
        min_rank = F.min("name").over(Window.partitionBy("value"))
        rank_map = ranked.rows.filter("value IS NOT NULL").select(
            "name", min_rank.alias("least")
        )
        ranks = (
            size_aware_join(ranks, rank_map, ["name"])
            .withColumn("name", F.coalesce("least", "name"))
            .drop("least")
        )
    return ranks
