"""Approximate nearest neighbour search over sparse, positive vectors by cosine similarity.

High similarity requires a dimension that is large in both vectors. So each vector is indexed by a few of its
largest dimensions, then sorted by its largest other dimension and by weight. The sorted index is split into
blocks, which avoids skew even on a dimension shared by all vectors, and each block is searched with one
matrix multiplication. The cost is linear in the number of vectors.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrail.operators.ordering import number_rows, top_n_per_group
from fundtrail.session import get_parallelism
from fundtrail.workspace import materialize

# Pickle this module by value, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def nearest_by_cosine(
    cells: DataFrame, count: int, num_top_dims: int = 4, block_size: int = 2048
) -> DataFrame:
    """Return up to `count` neighbours of each `owner` in its `scope`, as `place`, `neighbor` and exact `cosine`.

    `cells` has `scope`, `owner`, `dimension` and `value`, with few distinct dimensions. Increasing
    `num_top_dims` or `block_size` improves recall at proportionally higher cost.
    """
    vectors = materialize(_build_unit_vectors(cells))
    schema = vectors.selectExpr("scope", "owner", "owner AS neighbor").schema.add(
        "cosine", "double"
    )
    candidates = (
        _assign_blocks(vectors, num_top_dims, block_size)
        .join(vectors, ["scope", "owner"])
        .repartition(get_parallelism(cells.sparkSession), "scope", "block")
        .groupBy("scope", "block")
        .applyInArrow(lambda block: _search_block(block, count), schema)
        .filter(F.col("cosine") > 0)
        .groupBy("scope", "owner", "neighbor")
        .agg(F.max("cosine").alias("cosine"))
    )
    nearest = top_n_per_group(
        candidates, ["scope", "owner"], [F.desc("cosine"), "neighbor"], count
    )
    return nearest.select("scope", "owner", "place", "neighbor", "cosine")


def _build_unit_vectors(cells: DataFrame) -> DataFrame:
    """Return one L2-normalized vector per owner, as the arrays `axis` and `weight` sorted by descending weight."""
    entry = F.struct("value", F.xxhash64("dimension").alias("axis"))
    raw_vectors = cells.groupBy("scope", "owner").agg(
        F.sort_array(F.collect_list(entry), asc=False).alias("entries"),
        F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"),
    )
    weights = F.transform("entries.value", lambda value: value / F.col("norm"))
    return raw_vectors.select("scope", "owner", "entries.axis", weights.alias("weight"))


def _assign_blocks(vectors: DataFrame, num_top_dims: int, block_size: int) -> DataFrame:
    index_entries = vectors.select(
        "*", F.posexplode(F.slice("axis", 1, num_top_dims)).alias("rank", "lead")
    ).selectExpr(
        "scope",
        "owner",
        "lead",
        "get(axis, if(rank = 0, 1, 0)) AS partner",
        "weight[rank] AS lead_weight",
    )
    numbered = number_rows(
        index_entries,
        ["scope"],
        ["lead", "partner", "lead_weight", "owner"],
        "position",
    )
    return numbered.select(
        "scope", "owner", F.floor((F.col("position") - 1) / block_size).alias("block")
    ).distinct()


def _search_block(block: pa.Table, count: int) -> pa.Table:
    axes = block["axis"].combine_chunks()
    weights = block["weight"].combine_chunks()
    unique_axes, column_indices = np.unique(
        axes.flatten().to_numpy(), return_inverse=True
    )
    matrix = np.zeros((len(block), len(unique_axes)))
    matrix[axes.value_parent_indices().to_numpy(), column_indices] = (
        weights.flatten().to_numpy()
    )
    similarities = matrix @ matrix.T
    np.fill_diagonal(similarities, 0)

    k = min(count, len(block))
    neighbor_indices = np.argpartition(similarities, -k, axis=1)[:, -k:].ravel()
    owner_indices = np.repeat(np.arange(len(block)), k)
    pairs = (
        block.select(["scope", "owner"])
        .take(owner_indices)
        .append_column("neighbor", block["owner"].take(neighbor_indices))
    )
    return pairs.append_column(
        "cosine",
        pa.array(np.minimum(similarities[owner_indices, neighbor_indices], 1.0)),
    )
