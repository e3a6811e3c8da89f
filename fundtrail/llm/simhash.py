"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and sharded BK-trees.

Searching every tree for every fingerprint would be quadratic. Instead, the 64 bits are partitioned into
radius + 1 blocks. Two fingerprints within the radius must match on at least one block, so each block value is a
bucket key that maps to a single shard. Oversized buckets are split recursively on the remaining bits. No matching
pair is missed, and shard size does not grow with the corpus or with the size of a duplicate group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrail.llm import bk_tree
from fundtrail.llm.batches import NON_SPACE_BYTES, FlatTexts, expand_ranges, map_texts
from fundtrail.llm.corpus import filter_kept_docs, unique_row_id, size_aware_join
from fundtrail.llm.expressions import nested_literal
from fundtrail.operators.frames import union_by_name
from fundtrail.operators.graph import connected_components
from fundtrail.operators.joins import lookup_join
from fundtrail.session import get_parallelism
from fundtrail.workspace import materialize, materialize_with_metrics

HASH_SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
_PROBE_BLOCKS = 8


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    tree_size: int = 4096,
) -> DataFrame:
    """Return `row_key`, `doc_id`, `fingerprint`, `component_id`, `group_size` and `kept` for each input row.

    Fingerprints within Hamming distance `max_distance` are connected. `component_id` is the minimum document id
    in the connected component (null if all its ids are null). Exactly one row per group, a row with that id, is
    marked `kept`. A text with no words has fingerprint 0 and is matched like any other. `tree_size` only affects
    performance.
    """
    fingerprint = map_texts(
        lambda texts: pa.array(compute_fingerprints(texts, shingle_words)), "long"
    )
    hashed = materialize(
        docs.select(unique_row_id().alias("row"), fingerprint.alias("fingerprint"))
    )
    edges = find_hamming_edges(
        materialize(hashed.select("fingerprint").distinct()), max_distance, tree_size
    )
    components = connected_components(edges.withColumn("scope", F.lit(0)))
    clustered = size_aware_join(
        hashed,
        components.selectExpr("node AS fingerprint", "component"),
        ["fingerprint"],
    )
    clustered = clustered.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    groups = clustered.groupBy("component").agg(
        F.min("row").alias("first"), F.count("*").alias("group_size")
    )
    canonical_row = F.coalesce("first", "row")
    return size_aware_join(
        clustered, groups.filter("group_size > 1"), ["component"]
    ).select(
        F.col("row.key").alias("row_key"),
        F.col("row.key.doc_id").alias("doc_id"),
        "fingerprint",
        canonical_row["key"]["doc_id"].alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("row") == canonical_row).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate `docs`, keeping one unmodified row per group from `find_near_duplicate_groups`."""
    return filter_kept_docs(
        docs, find_near_duplicate_groups(docs, shingle_words, max_distance)
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return the SimHash of each text as a signed 64-bit integer.

    Texts are ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64 of more than
    half the space-joined shingles, counting duplicates. A text shorter than a shingle is a single shingle.
    """
    words = FlatTexts.of(pc.ascii_lower(texts)).words(NON_SPACE_BYTES)
    flat_words = FlatTexts.of(words.values)
    joined = np.insert(flat_words.data, flat_words.offsets[1:], ord(" ")).tobytes()
    word_offsets = flat_words.offsets + np.arange(len(flat_words.offsets))

    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_ids, shingle_starts = expand_ranges(
        words.bounds[:-1], words.bounds[:-1] + shingle_counts
    )
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, words.bounds[1:][text_ids]
    )
    byte_ranges = zip(
        word_offsets[shingle_starts].tolist(), (word_offsets[shingle_ends] - 1).tolist()
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(joined[start:end], HASH_SEED)
            for start, end in byte_ranges
        ],
        "<u8",
    )

    bit_counts = [
        np.bincount(text_ids * 256 + byte_column, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte_column in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
    ).view("<i8")


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Return edges (`src`, `dst`) that connect exactly the distinct `fingerprints` transitively within `radius`.

    The per-shard trees are broadcast if they pass the size check in `size_aware_join`, and otherwise reach the
    probe tasks through a join. Each task returns a spanning forest of its matches rather than every pair.
    """
    sharded = _assign_shards(fingerprints, radius, tree_size)

    def build_tree(shard: pa.Table) -> pa.Table:
        nodes = np.unique(shard["fingerprint"].to_numpy())
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "nodes": [nodes],
                "edges": [bk_tree.build_edges(nodes)],
            }
        )

    def probe_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(batch["nodes"], batch["edges"], batch["probes"]):
                nodes, edges, probes = (column.values.to_numpy() for column in row)
                probe_indices, neighbours = bk_tree.search(nodes, edges, probes, radius)
                roots = nodes[
                    _label_components(
                        len(nodes),
                        np.searchsorted(nodes, probes)[probe_indices],
                        neighbours,
                    )
                ]
                yield pa.record_batch(
                    {"src": nodes[roots != nodes], "dst": roots[roots != nodes]}
                )

    trees = sharded.groupBy("shard").applyInArrow(
        build_tree, "shard long, nodes array<long>, edges array<long>"
    )
    probe_blocks = (
        sharded.withColumn("block", F.pmod(F.xxhash64("fingerprint"), _PROBE_BLOCKS))
        .repartition(get_parallelism(fingerprints.sparkSession), "shard", "block")
        .groupBy("shard", "block")
        .agg(F.collect_set("fingerprint").alias("probes"))
    )
    return size_aware_join(probe_blocks, trees, ["shard"], "inner").mapInArrow(
        probe_trees, "src long, dst long"
    )


def _assign_shards(fingerprints: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Return (`shard`, `fingerprint`) rows such that any two fingerprints within `radius` share at least one shard."""
    assigned_dfs, total = [], 0
    pending, masks = fingerprints.withColumn("mask", F.lit(0)), [0]
    while masks:
        next_masks = nested_literal(
            {mask: _extend_mask(mask, radius + 1) for mask in masks},
            "map<string, array<long>>",
        )
        keyed = pending.select(
            "fingerprint",
            F.explode(next_masks[F.col("mask").cast("string")]).alias("mask"),
        )
        keyed = keyed.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
        shared_buckets = keyed.groupBy("mask", "bits").count().filter("count > 1")
        needs_split = (F.col("count") > tree_size) & (64 - F.bit_count("mask") > radius)
        level = materialize_with_metrics(
            lookup_join(keyed, shared_buckets, ["mask", "bits"], "inner"),
            placed=F.count_if(~needs_split),
            masks=F.collect_set(F.when(needs_split, F.col("mask"))),
        )
        assigned_dfs.append(level.rows.filter(~needs_split))
        pending, masks, total = (
            level.rows.filter(needs_split),
            level.figures["masks"],
            total + level.figures["placed"],
        )
    shard = F.pmod(F.xxhash64("mask", "bits"), max(1, math.ceil(total / tree_size)))
    return union_by_name(assigned_dfs).select(shard.alias("shard"), "fingerprint")


def _extend_mask(mask: int, num_blocks: int) -> list[int]:
    """Partition the unset bits of the signed 64-bit `mask` into `num_blocks` blocks and return each ORed with it."""
    unset_bits = [
        bit
        for bit in (*(2**position for position in range(63)), -(2**63))
        if not mask & bit
    ]
    return [mask + sum(unset_bits[block::num_blocks]) for block in range(num_blocks)]


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component, given edges from `src` to `dst`."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
