"""Jobs that run each operator with production settings on the full `documents` table of a data directory.

The directory contains ``documents.parquet`` and, for the jobs that need them, ``labels.parquet`` and
``benchmark.parquet``. Every job returns a flat report. The models hold out a fixed fraction of the ids, chosen by
CRC-32, so that their accuracy can be evaluated from the report; a null id is never held out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.llm.decontamination import find_contamination
from fundtrail.llm.exact_dedup import find_exact_duplicate_groups
from fundtrail.llm.expressions import concat_distinct
from fundtrail.llm.language import LanguageModel, fit_language_model, identify_languages
from fundtrail.llm.license_rules import LICENSE_RULES
from fundtrail.llm.licenses import scan_licenses
from fundtrail.llm.line_dedup import dedup_lines
from fundtrail.llm.packing import pack_documents
from fundtrail.llm.quality import fit_quality_model, score_quality
from fundtrail.llm.secret_scan import scan_secrets
from fundtrail.llm.simhash import find_near_duplicate_groups
from fundtrail.llm.tokens import Tokenizer
from fundtrail.llm.toxicity import fit_toxicity_model, score_toxicity

DECISION_THRESHOLD = 0.3

# License phrases and secret kinds that are also counted separately in the scan reports.
BASE_PHRASES = ("mit license", "apache license", "general public license")
BASE_SECRETS = ("assign", "access", "hex")


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def fit_corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Fit the language model on the 80% training split of `docs`."""
    return fit_language_model(docs.filter(~in_fold(0, 5)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's `held_out` flag, toxicity `score` and `predicted` label."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(2, 4)
    model = fit_toxicity_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(score_toxicity(docs, model), held_out)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, licenses, and `BASE_PHRASES` matches (count, first and last start).

    `labels` contains the licenses that remain after suppression, plus all `base_labels`, even if suppressed.
    """
    base_rule_ids = [
        index
        for index, rule in enumerate(LICENSE_RULES)
        if rule.pattern in BASE_PHRASES
    ]
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rule_ids)
    )
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["start"]).cast("long").alias("first_word"),
        F.array_max(base_detections["start"]).cast("long").alias("last_word"),
        concat_distinct(base_detections["label"]).alias("base_labels"),
        concat_distinct(F.concat(base_detections["label"], "licenses")).alias("labels"),
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash `fingerprint` in hex and its connected component at Hamming distance <= 2."""
    groups = find_near_duplicate_groups(
        read_corpus(spark, data_dir), shingle_words=3, max_distance=2
    )
    fingerprint_hex = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select(
        "doc_id", fingerprint_hex, "component_id", "group_size", "kept"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's `held_out` flag, predicted language (`lang_pred`) and its probability (`score`)."""
    docs = read_corpus(spark, data_dir)
    predictions = identify_languages(docs, fit_corpus_language_model(docs))
    return predictions.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "lang_pred", "score"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's `BASE_SECRETS` counts, a digest of their spans, and all `spans` as kind:start:end."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_SECRETS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_SECRETS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's canonical id (`keep_id`), duplicate `group_size` and `kept` flag."""
    return find_exact_duplicate_groups(read_corpus(spark, data_dir)).drop("row_key")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and report each document's `text` and line counts."""
    return dedup_lines(read_corpus(spark, data_dir), max_edits=1).select(
        "doc_id", "text", "n_lines", "n_removed"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with 10-word benchmark windows: matched word count, items and spans."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    ranges = F.transform(
        "spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.array_join(ranges, ",").alias("removal_spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's tokens and its position in a packed sequence of 512 to 8,192 tokens."""
    return pack_documents(read_corpus(spark, data_dir), Tokenizer(spark)).drop(
        "row_key"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's `held_out` flag, quality `score` (higher is better) and `predicted` label."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(0, 5)
    model = fit_quality_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out)


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
