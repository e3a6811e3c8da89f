"""Best-fit decreasing packing of documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum sequence length. The pieces are hash-partitioned into shards of
bounded size, which are packed independently, so sharding costs about one partially filled sequence per shard and
only lengths are shuffled. The heuristic follows Crainic et al., "Efficient lower bounds and heuristics for
the variable cost and size bin packing problem", 2011.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtrail.llm.corpus import unique_row_id, row_key
from fundtrail.llm.tokens import Tokenizer
from fundtrail.operators.joins import lookup_join
from fundtrail.session import get_parallelism
from fundtrail.workspace import materialize_with_metrics

# Training cost of one sequence of each length, in tokens: fixed overhead + token count + quadratic attention cost.
SEQUENCE_COSTS = {
    length: 64 + length + length**2 / 2**16 for length in (512, 1024, 2048, 4096, 8192)
}

_PIECE_COLUMNS = ["row", "piece_no", "token_start", "n_tokens"]


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    shard_pieces: int = 10_000,
) -> DataFrame:
    """Assign all document tokens to training sequences. `costs` maps each allowed sequence length to its cost.

    Returns one row per piece: piece `piece_no` of the document (`row_key`, `doc_id`) spans `n_tokens` tokens from
    `token_start`, and is placed at `offset` in sequence `sequence_id` of length `capacity`. Null or empty text
    yields only the end-of-text token, and duplicate rows are packed once per occurrence.
    """
    max_length = max(costs)
    n_pieces = F.ceil(F.col("length") / max_length)
    lengths = materialize_with_metrics(
        docs.select(
            unique_row_id().alias("row"), tokenizer.token_counts().alias("length")
        ),
        pieces=F.zeroifnull(F.sum(n_pieces)),
    )
    n_shards = max(1, math.ceil(lengths.figures["pieces"] / shard_pieces))

    # Salt only duplicate rows with their row number, so the packing doesn't depend on input order or partitioning.
    keyed_lengths = lengths.rows.withColumn("key", F.col("row.key"))
    duplicate_keys = keyed_lengths.groupBy("key").count().filter("count > 1")
    salt = F.when(F.col("count").isNotNull(), F.col("row.number"))
    pieces = (
        lookup_join(keyed_lengths, duplicate_keys, ["key"])
        .withColumn("piece_no", F.explode(F.sequence(F.lit(0), n_pieces - 1)))
        .withColumn("token_start", F.col("piece_no") * max_length)
        .withColumn(
            "n_tokens",
            F.least(F.col("length") - F.col("token_start"), F.lit(max_length)),
        )
        .select(
            F.pmod(F.xxhash64("key", "piece_no", salt), n_shards).alias("shard"),
            *_PIECE_COLUMNS,
        )
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("n_tokens", "descending"), ("tie", "ascending")])
        bin_ids, offsets, capacities = pack_best_fit(
            shard["n_tokens"].to_pylist(), costs
        )
        base_sequence_id = shard["shard"][0].as_py() << 32
        placements = {
            "sequence_id": [base_sequence_id + bin_id for bin_id in bin_ids],
            "capacity": [capacities[bin_id] for bin_id in bin_ids],
            "offset": offsets,
        }
        return pa.table(
            {**{name: shard[name] for name in _PIECE_COLUMNS}, **placements}
        )

    schema = f"{pieces.select(_PIECE_COLUMNS).schema.toNullable().toDDL()}, sequence_id long, capacity long, offset long"
    return (
        pieces.withColumn("tie", F.xxhash64("row.key", "piece_no"))
        .repartition(get_parallelism(docs.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
        .select(
            F.col("row.key").alias("row_key"),
            "row.key.doc_id",
            *_PIECE_COLUMNS[1:],
            "sequence_id",
            "capacity",
            "offset",
        )
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack `sizes` in order, returning each piece's bin id and offset, and each bin's capacity.

    Each piece goes to the bin, of any capacity, that it leaves with the least free space. If it fits in none, a new
    bin is opened at the capacity with the lowest cost per token that could still be packed into it. Finally, each
    bin shrinks to the cheapest capacity that holds its contents. Ties go to the earlier bin and the smaller capacity.
    """

    def choose_capacity(min_capacity: int, available_tokens: int) -> int:
        candidates = (
            capacity for capacity in sorted(costs) if capacity >= min_capacity
        )
        return min(
            candidates,
            key=lambda capacity: costs[capacity] / min(capacity, available_tokens),
        )

    bin_ids = []
    offsets = []
    bin_loads = []
    open_bins = []
    remaining_tokens = sum(sizes)
    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = choose_capacity(size, remaining_tokens)
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bin_ids, offsets, [choose_capacity(load, load) for load in bin_loads]


def build_sequences(
    docs: DataFrame, placements: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build one row per training sequence from the `placements` returned by `pack_documents`.

    The columns are `sequence_id`, `capacity`, the `doc_ids` and `offsets` of the pieces, their total `n_tokens`,
    and `input_ids`, which is padded to the capacity with the end-of-text token.
    """
    ranges = placements.groupBy("row_key").agg(
        F.collect_set(F.struct("token_start", "n_tokens")).alias("ranges")
    )
    texts = (
        docs.select(row_key().alias("row_key"), "text")
        .dropDuplicates(["row_key"])
        .join(ranges, "row_key")
    )

    def slice_tokens(token_range: Column) -> Column:
        token_ids = F.slice(
            "tokens",
            token_range["token_start"].cast("int") + 1,
            token_range["n_tokens"].cast("int"),
        )
        return F.struct(
            token_range["token_start"].alias("token_start"), token_ids.alias("ids")
        )

    pieces = texts.withColumn("tokens", tokenizer.tokens()).select(
        "row_key", F.inline(F.transform("ranges", slice_tokens))
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    padding = F.array_repeat(
        F.lit(tokenizer.end_of_text),
        (F.col("capacity") - F.col("n_tokens")).cast("int"),
    )
    return (
        lookup_join(placements, pieces, ["row_key", "token_start"])
        .groupBy("sequence_id", "capacity")
        .agg(sorted_pieces.alias("parts"), F.sum("n_tokens").alias("n_tokens"))
        .select(
            "sequence_id",
            "capacity",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            "n_tokens",
            F.concat(F.flatten("parts.ids"), padding).alias("input_ids"),
        )
    )
