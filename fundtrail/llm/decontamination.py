"""Detect benchmark contamination in training documents, using one FM-index per corpus shard.

A shard is a few megabytes of consecutive documents. The task that reads a shard builds a word-level index, searches
it for every benchmark window (word n-gram) and then discards it, so the corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.llm.batches import (
    WORD_BYTES,
    FlatTexts,
    to_list_array,
    to_struct_array,
    map_texts,
)
from fundtrail.llm.corpus import (
    apply_preserving_columns,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from fundtrail.llm.expressions import let, normalize_text
from fundtrail.llm.fm_index import FmIndex
from fundtrail.workspace import materialize_with_metrics

_SEARCH_RESULT_SCHEMA = "n_words long, hits array<struct<start_word:long, end_word:long, start:long, end:long>>, items array<string>"

# Represents out-of-vocabulary words and document boundaries. Symbol 0 is reserved as the end-of-shard sentinel.
_SEPARATOR_SYMBOL = 1


class _Windows(NamedTuple):
    """Encoded benchmark windows. Window i is ``symbols[bounds[i]:bounds[i + 1]]``, from the items ``item_ids[i]``."""

    vocabulary: pa.Array
    symbols: np.ndarray
    bounds: np.ndarray
    item_ids: pa.Array


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = 2**21,
    block_bytes: int = 2**25,
) -> DataFrame:
    """Match `docs` against a `benchmark` of `item_id` and `text`, adding `n_words`, `n_hit`, `spans` and `item_ids`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
    `window_words` consecutive words of an item, or the whole item if it is shorter but has at least one word.
    `spans` are the merged window matches, as half-open ranges of words (`start_word`, `end_word`) and of code
    points (`start`, `end`); `n_hit` counts their words. `item_ids` lists the distinct matched items, sorted as
    strings. An item with a null id contributes to `spans` but is omitted from `item_ids`.

    The windows are broadcast in blocks of about `block_bytes`, with one pass over the corpus per block.
    Neither `block_bytes` nor `shard_bytes` affects the result.
    """
    result_col = temp_column_name()
    block_col = temp_column_name()
    checkpoint = None
    for block_index, block in enumerate(
        _iter_window_blocks(benchmark, window_words, block_bytes)
    ):
        result = _build_search_column(docs.sparkSession, block, shard_bytes)
        if block_index:
            previous_checkpoint = checkpoint
            checkpoint = materialize_with_metrics(docs)
            if previous_checkpoint:
                previous_checkpoint.folder.remove()
            docs = checkpoint.rows.withColumn(block_col, result)
            result = _merge_search_results(F.col(result_col), F.col(block_col))
        docs = docs.withColumn(result_col, result).drop(block_col)

    def summarize(spans: Column) -> Column:
        n_hit = F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end_word"] - span["start_word"],
        )
        item_ids = F.sort_array(F.array_distinct(f"{result_col}.items")).alias(
            "item_ids"
        )
        return F.struct(
            f"{result_col}.n_words",
            n_hit.alias("n_hit"),
            spans.alias("spans"),
            item_ids,
        )

    return with_struct_fields(
        docs, let(_merge_hits(F.col(result_col)["hits"]), summarize)
    ).drop(result_col)


def remove_spans(docs: DataFrame, replacement: str = "\n") -> DataFrame:
    """Replace each of the `spans` from `find_contamination` with `replacement` in `text`. A null text stays null."""
    starts = F.array_prepend("spans.end", 0)
    ends = F.array_append("spans.start", F.length("text").cast("long"))
    clean_parts = F.zip_with(
        starts, ends, lambda start, end: F.substring("text", start + 1, end - start)
    )
    return docs.withColumn(
        "text",
        F.when(F.size("spans") > 0, F.array_join(clean_parts, replacement)).otherwise(
            F.col("text")
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop documents in which `find_contamination` finds a `benchmark` window, leaving the rest unchanged."""
    return apply_preserving_columns(
        docs,
        lambda df: find_contamination(df, benchmark, window_words).filter("n_hit = 0"),
    )


def _iter_window_blocks(
    benchmark: DataFrame, window_words: int, block_bytes: int
) -> Iterator[_Windows]:
    def build_windows(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - window_words + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, window_words), " ")
        )

    phrase = F.explode(
        let(F.split(normalize_text(text_or_empty()), " "), build_windows)
    )
    windows = materialize_with_metrics(
        benchmark.select(F.col("item_id").cast("string"), phrase.alias("phrase"))
        .filter("phrase != ''")
        .distinct(),
        size=F.zeroifnull(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "phrase")))),
    )
    num_blocks = max(1, math.ceil(windows.figures["size"] / block_bytes))
    for block_index in range(num_blocks):
        block_windows = windows.rows.filter(
            F.pmod(F.xxhash64("item_id", "phrase"), num_blocks) == block_index
        )
        table = (
            block_windows.groupBy("phrase")
            .agg(F.collect_list("item_id").alias("item_ids"))
            .toArrow()
        )
        words = pc.split_pattern(table["phrase"].combine_chunks(), " ")
        encoded = words.flatten().cast(pa.large_binary()).dictionary_encode()
        symbols = encoded.indices.to_numpy() + _SEPARATOR_SYMBOL + 1
        yield _Windows(
            encoded.dictionary,
            symbols,
            words.offsets.to_numpy(),
            table["item_ids"].combine_chunks(),
        )


def _build_search_column(
    spark: SparkSession, windows: _Windows, shard_bytes: int
) -> Column:
    windows_bc = spark.sparkContext.broadcast(tuple(windows))
    return map_texts(
        lambda shard: _search_shard(shard, _Windows(*windows_bc.value)),
        _SEARCH_RESULT_SCHEMA,
        shard_bytes,
    )


def _search_shard(texts: pa.Array, windows: _Windows) -> pa.Array:
    flat = FlatTexts.of(pc.ascii_lower(texts))
    words = flat.words(WORD_BYTES)
    symbols = (
        pc.index_in(words.values, windows.vocabulary).fill_null(-1).to_numpy()
        + _SEPARATOR_SYMBOL
        + 1
    )
    word_indices = np.insert(np.arange(len(symbols)), words.bounds[1:], -1)
    symbols = np.insert(symbols, words.bounds[1:], _SEPARATOR_SYMBOL)

    # No window spans a separator, so collapse consecutive separators before indexing.
    indexed_positions = np.flatnonzero(
        np.append(symbols[:-1] + symbols[1:] > 2 * _SEPARATOR_SYMBOL, True)
    )
    hit_windows, hit_positions = FmIndex(symbols[indexed_positions]).occurrences(
        windows.symbols, windows.bounds
    )
    order = np.argsort(hit_positions)
    hit_windows = hit_windows[order]
    start_words = word_indices[indexed_positions[hit_positions[order]]]
    end_words = start_words + np.diff(windows.bounds)[hit_windows]

    hit_docs = np.searchsorted(words.bounds, start_words, "right") - 1
    continuation_offsets = np.flatnonzero(flat.data & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    hits = to_struct_array(
        start_word=start_words - words.bounds[hit_docs],
        end_word=end_words - words.bounds[hit_docs],
        start=to_char_offsets(words.starts[start_words])
        - to_char_offsets(flat.offsets[hit_docs]),
        end=to_char_offsets(words.ends[end_words - 1])
        - to_char_offsets(flat.offsets[hit_docs]),
    )
    doc_indices = np.arange(len(texts) + 1)
    item_docs, item_windows = np.unique(np.stack([hit_docs, hit_windows]), axis=1)
    items = windows.item_ids.take(item_windows)
    return to_struct_array(
        n_words=np.diff(words.bounds),
        hits=to_list_array(hits, np.searchsorted(hit_docs, doc_indices)),
        items=to_list_array(
            items.flatten(),
            items.offsets.to_numpy()[np.searchsorted(item_docs, doc_indices)],
        ),
    )


def _merge_search_results(previous: Column, current: Column) -> Column:
    merged_arrays = (
        F.concat(previous[field], current[field]).alias(field)
        for field in ("hits", "items")
    )
    return F.struct(current["n_words"].alias("n_words"), *merged_arrays)


def _merge_hits(hits: Column) -> Column:
    """Merge overlapping or adjacent hits.

    Starts and ends are sorted independently; a new span begins wherever a start exceeds the previous end.
    """

    def sort_endpoints(word_field: str, offset_field: str) -> Column:
        return F.sort_array(
            F.transform(
                hits,
                lambda hit: F.struct(
                    hit[word_field].alias("word"), hit[offset_field].alias("at")
                ),
            )
        )

    def build_span(start: Column, end: Column) -> Column:
        word_range = start["word"].alias("start_word"), end["word"].alias("end_word")
        return F.struct(*word_range, start["at"].alias("start"), end["at"].alias("end"))

    def merge(starts: Column, ends: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            return F.coalesce(
                F.get(starts, index)["word"] > F.get(ends, index - 1)["word"],
                F.lit(True),
            )

        span_starts = F.filter(starts, lambda _, index: has_gap_before(index))
        return F.zip_with(
            span_starts,
            F.filter(ends, lambda _, index: has_gap_before(index + 1)),
            build_span,
        )

    return let(
        F.array(
            sort_endpoints("start_word", "start"), sort_endpoints("end_word", "end")
        ),
        lambda pair: merge(pair[0], pair[1]),
    )
