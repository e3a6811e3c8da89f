"""DataFrame-level helpers shared by the operators: row keys, joining results back to documents, and sampling."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtrail.operators import joins
from fundtrail.workspace import materialize, materialize_with_metrics

# Bloom filter size in 64-bit words (caps the broadcast), and the key count at which its false positive rate is ~50%.
_BLOOM_FILTER_WORDS = 2**20
FILTER_KEYS = 32 * _BLOOM_FILTER_WORDS


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Return a non-null key that sorts documents by id (nulls last) and distinguishes texts with the same id."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("unnumbered"),
        doc_id.alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def unique_row_id() -> Column:
    """Return a struct of `key` (the `row_key`) and a unique `number` per row. Stable only once materialized."""
    return F.struct(
        row_key().alias("key"), F.monotonically_increasing_id().alias("number")
    )


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a top-level column, replacing any column of the same name."""
    temp_col = temp_column_name()
    with_struct = docs.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to filter rows or rewrite `text`, preserving the other columns and dropping any it adds."""
    row_col = temp_column_name()
    text_col = temp_column_name()
    passthrough = F.struct("*").withField("text", F.lit(""))
    result = transform(
        docs.select("doc_id", "text", passthrough.alias(row_col))
    ).select(f"{row_col}.*", F.col("text").alias(text_col))
    return result.withColumn("text", F.col(text_col)).drop(text_col)


def size_aware_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Left or inner join `df` to `lookup`, which must have unique keys and is materialized to measure its size.

    A lookup of up to `joins.BROADCAST_LIMIT` bytes is broadcast, so `df` isn't shuffled. Up to `FILTER_KEYS` keys,
    a Bloom filter limits the shuffle to rows that may match, and a left join scans `df` twice. Beyond that, all
    rows are shuffled. Hot keys are split to handle skew. Every strategy returns the same result.
    """
    row_bytes = F.octet_length(F.struct("*").cast("string")) + 32 * len(lookup.columns)
    materialized = materialize_with_metrics(
        lookup, size=F.zeroifnull(F.sum(row_bytes)), keys=F.count("*")
    )
    if materialized.figures["size"] <= joins.BROADCAST_LIMIT:
        return df.join(F.broadcast(materialized.rows), list(keys), how)
    if materialized.figures["keys"] > FILTER_KEYS:
        return joins.lookup_join(df, materialized.rows, keys, how)
    candidates, unmatched = split_by_bloom_filter(df, materialized.rows, keys)
    joined = joins.lookup_join(candidates, materialized.rows, keys, how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def split_by_bloom_filter(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    words: int = _BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `keys` may be in `lookup` and definite non-matches."""
    flag_col = temp_column_name()
    flagged = flag_by_bloom_filter(df, lookup, keys, flag_col, words)
    return flagged.filter(F.col(flag_col)).drop(flag_col), flagged.filter(
        ~F.col(flag_col)
    ).drop(flag_col)


def flag_by_bloom_filter(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    words: int = _BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Add the boolean column `flag_col`, which is false only for rows whose `keys` are definitely not in `lookup`.

    Uses a broadcast Bloom filter of `words` 64-bit words. Each key in `lookup` sets three bits in one word.
    """
    word_col = temp_column_name()
    bits_col = temp_column_name()
    key_hash = F.xxhash64(
        *(F.col(key).cast(lookup.schema[key].dataType) for key in keys)
    )
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom = lookup.groupBy(F.pmod(key_hash, words).alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    probed = df.withColumn(word_col, F.pmod(key_hash, words)).join(
        F.broadcast(bloom), word_col, "left"
    )
    return probed.withColumn(
        flag_col, F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    ).drop(word_col, bits_col)


def join_findings(
    docs: DataFrame,
    key: Column,
    findings: DataFrame,
    to_struct: Callable[[Column], Column],
) -> DataFrame:
    """Left join `findings` to `docs` on `key` and add the fields of ``to_struct(finding)`` as columns.

    `findings` must have two columns: a unique join key and a finding. The finding is null for unmatched documents.
    """
    key_col = temp_column_name()
    finding_col = temp_column_name()
    joined = size_aware_join(
        docs.withColumn(key_col, key), findings.toDF(key_col, finding_col), [key_col]
    )
    return with_struct_fields(joined, to_struct(F.col(finding_col))).drop(
        key_col, finding_col
    )


def filter_kept_docs(docs: DataFrame, choices: DataFrame) -> DataFrame:
    """Return the documents whose `row_key` is marked `kept` in `choices`, which must have one row per input row.

    Rows with the same id and text are deduplicated deterministically.
    """
    keep_flags = choices.groupBy("row_key").agg(
        F.bool_or("kept").alias("once"), F.bool_and("kept").alias("all")
    )
    keep_one_col = temp_column_name()
    flagged = join_findings(
        docs,
        row_key(),
        keep_flags.filter("NOT all").select("row_key", "once"),
        lambda flag: F.struct(flag.alias(keep_one_col)),
    )
    unique_docs = flagged.filter(F.col(keep_one_col).isNull()).drop(keep_one_col)
    if keep_flags.filter("once AND NOT all").isEmpty():
        return unique_docs
    duplicates = (
        flagged.filter(F.col(keep_one_col))
        .drop(keep_one_col)
        .select(row_key().alias("key"), F.struct("*").alias("row"))
    )
    canonical_row = F.min_by("row", F.xxhash64(F.col("row").cast("string")))
    return unique_docs.union(
        duplicates.groupBy("key").agg(canonical_row.alias("row")).select("row.*")
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Deterministically sample up to `max_rows` labelled documents as `text`, 0/1 `label` and `draw` (the id hash).

    Null ids and labels other than 0 and 1 are skipped. An id with both labels counts as 1, and an id with
    several texts contributes only one of them.
    """
    sampled = (
        labels.select("doc_id", F.col(label).cast("double").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(materialize(sampled)), "doc_id"
    )
    return texts.groupBy("draw", "label").agg(F.min("text").alias("text"))
