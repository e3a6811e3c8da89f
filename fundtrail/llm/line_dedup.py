"""Line-level near-duplicate removal by edit distance, using a deletion-neighbourhood join.

Two lines are within k edits if and only if both reduce to the same variant with at most k deletions in total,
where a deletion from each line at the same variant position counts as one substitution (Bocek, Hunt and Stiller,
"Fast Similarity Search in Large Dictionaries", 2007). Only DataFrame functions are used:

1. Deduplicate identical lines, keeping the earliest occurrence.
2. Prune lines that share none of their k + 1 segments with another line, as they cannot have a near duplicate.
3. Hash every deletion variant of the remaining lines into a join key. Each key keeps only its earliest line, so
   the join is linear no matter how many lines share a key.
4. Verify the edit distance of each candidate pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtrail.llm.corpus import (
    apply_preserving_columns,
    row_key,
    size_aware_join,
    text_or_empty,
    join_findings,
)
from fundtrail.llm.expressions import let, exclusive_scan
from fundtrail.operators.frames import union_by_name
from fundtrail.operators.joins import lookup_join
from fundtrail.session import get_parallelism
from fundtrail.workspace import materialize

_WHITE_SPACE = " \t\n\v\f\r"
_CHUNK_CHARS = 32


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove from `text` each line within `max_edits` of an earlier one, and add `n_lines` and `n_removed`.

    Lines are split on line feeds and compared by Levenshtein distance over code points, without normalization.
    They are ordered by `doc_id`, then line number; the earlier line may itself have been removed. Blank lines are
    always kept. Null text stays null, and null and empty texts have no lines. Rows with the same id and text count
    as one document and get the same result. A line of n characters has about ``n ** max_edits`` variants.
    """
    duplicates_by_doc = (
        find_duplicate_lines(docs, max_edits)
        .groupBy("doc")
        .agg(F.collect_list("line_no"))
    )

    def remove_lines(line_nos: Column) -> Column:
        def join_remaining_lines(lines: Column) -> Column:
            remaining_line_nos = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), line_nos
            )
            return F.array_join(
                F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
            )

        def build_result(lines: Column) -> Column:
            return F.struct(
                F.when(line_nos.isNull(), F.col("text"))
                .otherwise(join_remaining_lines(lines))
                .alias("text"),
                F.when(text_or_empty() == "", 0)
                .otherwise(F.size(lines))
                .cast("long")
                .alias("n_lines"),
                F.when(line_nos.isNull(), 0)
                .otherwise(F.size(line_nos))
                .cast("long")
                .alias("n_removed"),
            )

        return let(_split_lines(), build_result)

    return join_findings(docs, row_key(), duplicates_by_doc, remove_lines)


def drop_duplicate_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Apply `dedup_lines` without adding columns, and drop documents that become blank as a result."""
    should_keep = (F.col("n_removed") == 0) | _has_content(F.col("text"))
    return apply_preserving_columns(
        docs, lambda df: dedup_lines(df, max_edits).filter(should_keep)
    )


def find_duplicate_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Return the `doc` (a `row_key`) and zero-based `line_no` of each line that `dedup_lines` removes."""
    docs = docs.select(row_key().alias("doc"), "text")
    position = F.struct("doc", "line_no").alias("place")
    line = F.col("line")
    line_index = materialize(
        docs.select("doc", F.posexplode(_split_lines()).alias("line_no", "line"))
        .filter(_has_content(line))
        .withColumn("length", F.length(line))
        .select(
            position,
            F.xxhash64(line).alias("digest"),
            F.xxhash64("length", line).alias("second_digest"),
            _segment_keys(line, F.col("length"), max_edits).alias("segments"),
        )
    )
    dedup_keys = ["digest", "second_digest"]
    line_groups = line_index.groupBy(*dedup_keys).agg(
        F.min("place").alias("first"), F.count("*").alias("count")
    )
    annotated_lines = size_aware_join(
        line_index, line_groups.filter("count > 1").drop("count"), dedup_keys
    )
    is_first = F.col("first").isNull() | (F.col("first") == F.col("place"))
    duplicate_dfs = [annotated_lines.filter(~is_first).select("place")]
    if max_edits:
        segments = annotated_lines.filter(is_first).select(
            "place", F.explode("segments").alias("segment")
        )
        shared_segments = (
            segments.groupBy("segment").count().filter("count > 1").select("segment")
        )
        candidates_by_doc = size_aware_join(
            segments, shared_segments, ["segment"], "inner"
        ).groupBy("place.doc")
        candidate_docs = size_aware_join(
            docs,
            candidates_by_doc.agg(F.collect_set("place.line_no").alias("line_nos")),
            ["doc"],
            "inner",
        )
        line_structs = let(
            _split_lines(),
            lambda lines: F.transform(
                "line_nos",
                lambda i: F.struct(i.alias("line_no"), lines[i].alias("line")),
            ),
        )
        candidate_lines = materialize(
            candidate_docs.select("doc", F.inline(line_structs)).select(
                position, "line"
            )
        )
        duplicate_dfs.append(_find_near_duplicate_lines(candidate_lines, max_edits))
    return union_by_name(duplicate_dfs).select("place.*")


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _has_content(text: Column) -> Column:
    return F.ltrim(text, F.lit(_WHITE_SPACE)) != ""


def _segment_keys(line: Column, length: Column, max_edits: int) -> Column:
    """Return blocking keys such that any two lines within `max_edits` share at least one.

    The shorter line is split into `max_edits` + 1 segments. At least one appears unchanged in the other line,
    shifted by no more than the edits on either side of it allow (Li et al., "Pass-Join", 2011).
    """
    keys = []
    for length_diff in range(max_edits + 1):
        shorter_length = (length - length_diff).cast("long")
        bounds = [
            F.floor(shorter_length * i / (max_edits + 1)).cast("int")
            for i in range(max_edits + 2)
        ]
        for i in range(max_edits + 1):
            segments_after = max_edits - i
            for shift in range(
                max(-i, length_diff - segments_after),
                min(i, length_diff + segments_after) + 1,
            ):
                segment = F.substring(
                    line, bounds[i] + shift + 1, bounds[i + 1] - bounds[i]
                )
                keys.append(F.xxhash64(shorter_length, F.lit(i), segment))
    return F.array_distinct(F.array(*keys))


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the `place` of each line within `max_edits` of an earlier one. `lines` must be distinct."""
    variants = _generate_deletion_variants(
        lines.repartition(get_parallelism(lines.sparkSession), "place"), max_edits
    )
    line_id = F.xxhash64("place")
    shared_keys = (
        variants.groupBy("key")
        .agg((F.min(line_id) < F.max(line_id)).alias("shared"))
        .filter("shared")
    )

    # Any subset of a variant's deletions may be shared with the other line and so count as substitutions.
    gap_subsets = F.transform(
        F.sequence(F.lit(0), F.expr("shiftleft(1, size(gaps)) - 1")),
        lambda bitmask: F.filter("gaps", lambda _, i: F.bit_get(bitmask, i) == 1),
    )
    candidates = materialize(
        size_aware_join(variants, shared_keys.select("key"), ["key"], "inner").select(
            "place",
            "key",
            F.size("gaps").alias("deleted"),
            F.explode(gap_subsets).alias("substituted"),
        )
    )
    earliest_by_max_deletions = [
        F.min(F.when(F.col("deleted") <= limit, F.col("place")))
        for limit in range(max_edits + 1)
    ]
    earliest_by_key = candidates.groupBy("substituted", "key").agg(
        F.array(*earliest_by_max_deletions).alias("earliest")
    )
    deletion_budget = max_edits - F.col("deleted") + F.size("substituted")
    pairs = (
        lookup_join(candidates, earliest_by_key, ["substituted", "key"], "inner")
        .select("place", F.col("earliest")[deletion_budget].alias("earlier"))
        .filter("earlier < place")
        .distinct()
    )
    earlier_lines = lines.selectExpr("place AS earlier", "line AS earlier_line")
    pairs_with_text = lookup_join(
        lookup_join(pairs, earlier_lines, ["earlier"], "inner"),
        lines,
        ["place"],
        "inner",
    )
    return (
        pairs_with_text.filter(
            _within_edit_distance(F.col("line"), F.col("earlier_line"), max_edits)
        )
        .select("place")
        .distinct()
    )


def _generate_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return a hash `key` for each line and each of its variants, with the variant's deletion positions in `gaps`.

    A key is the XOR of the hashes of a string's indexed chunks. Each additional deletion leaves the earlier chunks
    unchanged and shifts the later ones by one character, so only one chunk is rehashed per variant.
    A line feed is appended so that the last chunk is never empty.
    """

    def hash_chunks(column: str) -> Column:
        return F.transform(column, lambda chunk, i: F.xxhash64(i, chunk))

    def xor(left: Column, right: Column) -> Column:
        return left.bitwiseXOR(right)

    zero = F.lit(0).cast("long")
    chunks = _split_into_chunks(F.col("string"))
    last_gap = F.coalesce(F.try_element_at("gaps", F.lit(-1)), F.lit(0))
    no_gaps = F.array().cast("array<int>").alias("gaps")
    strings = lines.select(
        "place", no_gaps, F.concat("line", F.lit("\n")).alias("string")
    )
    originals = strings.withColumn("chunks", chunks)
    variant_dfs = [
        originals.select(
            "place", "gaps", F.aggregate(hash_chunks("chunks"), zero, xor).alias("key")
        )
    ]
    for _ in range(max_edits):
        prefix_xor = exclusive_scan(hash_chunks("chunks"), zero, xor)
        suffix_xor = F.reverse(
            exclusive_scan(F.reverse(hash_chunks("moved")), zero, xor)
        )
        chunked = strings.withColumns(
            {"chunks": chunks, "moved": _split_into_chunks(F.expr("substr(string, 2)"))}
        )
        zipped_chunks = F.arrays_zip(
            "chunks", "moved", F.zip_with(prefix_xor, suffix_xor, xor).alias("others")
        )
        edited_chunk = F.expr(
            "concat(left(piece.chunks, offset), substr(piece.moved, offset + 1))"
        )
        gap = F.col("number") * _CHUNK_CHARS + F.col("offset")
        variant_dfs.append(
            chunked.select(
                "place", "gaps", F.posexplode(zipped_chunks).alias("number", "piece")
            )
            .filter("piece.moved IS NOT NULL")
            .withColumn(
                "offset", F.explode(F.sequence(F.lit(0), F.length("piece.moved") - 1))
            )
            .filter(gap >= last_gap)
            .select(
                "place",
                F.array_append("gaps", gap).alias("gaps"),
                xor(F.col("piece.others"), F.xxhash64("number", edited_chunk)).alias(
                    "key"
                ),
            )
        )
        strings = (
            strings.withColumn(
                "gap", F.explode(F.sequence(last_gap, F.length("string") - 1))
            )
            .filter("gap < length(string) - 1")
            .selectExpr(
                "place",
                "array_append(gaps, gap) AS gaps",
                "overlay(string, '', gap + 1, 1) AS string",
            )
        )
    return union_by_name(variant_dfs)


def _split_into_chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)


def _within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance between two strings is at most `max_edits`.

    Spark's `levenshtein` is quadratic even with a threshold, so common chunks are first trimmed from both ends.
    """

    def trim_prefix_and_reverse(pair: Column) -> Column:
        chunks_equal = F.zip_with(
            _split_into_chunks(pair[0]),
            _split_into_chunks(pair[1]),
            lambda x, y: x.eqNullSafe(y),
        )
        start = (
            F.greatest(F.array_position(chunks_equal, False) - 1, F.lit(0)).cast("int")
            * _CHUNK_CHARS
            + 1
        )
        return F.transform(pair, lambda text: F.reverse(F.substr(text, start)))

    trimmed_pair = let(
        let(F.array(left, right), trim_prefix_and_reverse), trim_prefix_and_reverse
    )
    return let(
        trimmed_pair, lambda pair: F.levenshtein(pair[0], pair[1], max_edits) >= 0
    )
