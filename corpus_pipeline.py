"""Pipeline from raw documents to packed training sequences. Part of `fundtrail.llm`.

Each stage takes ``(spark, docs, sf_dir)``, where `sf_dir` is the data directory, and processes the full output
of the previous stage. All stages except the last preserve the input columns. See `fundtrail.llm` and each stage
for how nulls, empty tables and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.llm.decontamination import drop_contaminated
from fundtrail.llm.jobs import fit_corpus_language_model, read_corpus
from fundtrail.llm.language import filter_by_language_score
from fundtrail.llm.line_dedup import drop_duplicate_lines
from fundtrail.llm.packing import pack_documents
from fundtrail.llm.simhash import drop_near_duplicates
from fundtrail.llm.tokens import Tokenizer
from fundtrail.workspace import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that don't confidently match a corpus language, including all documents with no letters."""
    return filter_by_language_score(docs, fit_corpus_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, drop documents this empties, and update `n_chars`."""
    deduped_df = drop_duplicate_lines(docs, max_edits=1)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash fingerprint, keeping the row with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop entire documents that quote a benchmark item, since the remaining text could leak the answer."""
    return drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark"), window_words=10
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences, returning one row per document chunk. See `pack_documents`."""
    return pack_documents(docs, Tokenizer(spark)).drop("row_key")


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
