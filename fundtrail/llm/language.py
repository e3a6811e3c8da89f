"""Language identification by multinomial naive Bayes over hashed character n-grams.

Fitting counts the n-grams of all labelled texts. Counts are pre-aggregated in each task, so at most one row per
task, language and bucket is shuffled. The log-probability matrix is broadcast, and scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtrail.llm.batches import (
    to_struct_array,
    lengths_to_bounds,
    map_texts,
    iter_text_slices,
)
from fundtrail.llm.corpus import temp_column_name, text_or_empty, with_struct_fields
from fundtrail.session import limit_python_batch_size

UNDETERMINED = "und"

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Process characters in blocks to bound working memory regardless of text length and number of languages.
_BLOCK_CELLS = 2**19


@dataclass(frozen=True)
class LanguageModel:
    """Fitted naive Bayes parameters.

    `log_likelihoods` has one row per hash bucket plus a final row of zeros, and one column per entry in `languages`.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    max_order: int
    bucket_bits: int


def fit_language_model(
    docs: DataFrame,
    max_order: int = 3,
    bucket_bits: int = 17,
    smoothing: float = 0.1,
    max_cells: int = 2**23,
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns of `docs`, skipping rows with a null language.

    Texts with no letters contribute no n-grams, and a language with only such texts is excluded from the model.
    N-grams of 1 to `max_order` characters are hashed into ``2 ** bucket_bits`` buckets. The bucket count is
    reduced when there are many languages, so that the broadcast matrix stays within `max_cells`.
    """
    labelled = docs.select(
        F.col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    ).dropna()
    doc_counts = dict(sorted(labelled.groupBy("lang").count().collect()))
    languages = list(doc_counts)
    bucket_bits = max(
        1, min(bucket_bits, (max_cells // max(1, len(languages))).bit_length() - 1)
    )
    num_buckets = 2**bucket_bits

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros((len(languages), num_buckets + 1), np.int64)
        for batch in batches:
            lang_indices = pc.index_in(
                batch["lang"], pa.array(languages, pa.string())
            ).to_numpy()
            for lang_index in np.unique(lang_indices):
                for texts in iter_text_slices(
                    batch["text"].filter(lang_indices == lang_index)
                ):
                    for block in iter_ngram_blocks(
                        texts, max_order, bucket_bits, _BLOCK_CELLS // max_order
                    ):
                        partial_counts[lang_index] += np.bincount(
                            block.buckets.ravel(), minlength=num_buckets + 1
                        )
        language, bucket = np.nonzero(partial_counts[:, :num_buckets])
        yield pa.record_batch(
            {
                "language": language,
                "bucket": bucket,
                "ngrams": partial_counts[language, bucket],
            }
        )

    limit_python_batch_size(docs.sparkSession)
    sparse_counts = (
        labelled.filter(F.col("text").rlike(r"\p{L}"))
        .mapInArrow(count_ngrams, "language long, bucket long, ngrams long")
        .groupBy("language", "bucket")
        .agg(F.sum("ngrams").alias("ngrams"))
        .toArrow()
    )
    counts = np.zeros((num_buckets + 1, len(languages)))
    counts[sparse_counts["bucket"].to_numpy(), sparse_counts["language"].to_numpy()] = (
        sparse_counts["ngrams"].to_numpy()
    )
    nonempty_indices = np.flatnonzero(counts.any(axis=0))
    counts, languages = counts[:, nonempty_indices], [
        languages[index] for index in nonempty_indices
    ]

    # Ignore n-grams unseen in every language: smoothing them would favour the language with the least training data.
    seen = counts.any(axis=1)
    smoothed = counts[seen] + smoothing
    log_likelihoods = np.zeros(counts.shape, np.float32)
    log_likelihoods[seen] = np.log(smoothed / smoothed.sum(axis=0))
    priors = np.array([doc_counts[language] for language in languages], float)
    return LanguageModel(
        languages,
        np.log(priors / priors.sum()),
        log_likelihoods,
        max_order,
        bucket_bits,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of each text, and `score`, its posterior probability.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties are broken alphabetically.
    """
    return with_struct_fields(docs, _build_prediction_column(docs, model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.8
) -> DataFrame:
    """Filter `docs` to those in one of the model's languages with a score of at least `min_score`. Adds no columns."""
    prediction_col = temp_column_name()
    is_confident = (F.col(prediction_col)["lang_pred"] != UNDETERMINED) & (
        F.col(prediction_col)["score"] >= min_score
    )
    return (
        docs.withColumn(prediction_col, _build_prediction_column(docs, model))
        .filter(is_confident)
        .drop(prediction_col)
    )


class NgramBlock(NamedTuple):
    """A sparse text-by-bucket matrix: the row for text ``texts[i]`` starts at character ``starts[i]``.

    `buckets` has one row per n-gram order and one column per character.
    """

    texts: np.ndarray
    starts: np.ndarray
    buckets: np.ndarray


def iter_ngram_blocks(
    texts: pa.Array, max_order: int, bucket_bits: int, block_chars: int
) -> Iterator[NgramBlock]:
    """Yield blocks of hashed n-grams from `texts`, after lower-casing and padding each with a space on both sides.

    N-grams that cross a text boundary are assigned to the sentinel bucket ``2 ** bucket_bits``.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    bounds = lengths_to_bounds(np.array([len(text) for text in padded]))
    code_points = np.frombuffer(
        "".join([*padded, " " * max_order]).encode("utf-32-le"), np.uint32
    )
    for start in range(0, bounds[-1], block_chars):
        size = min(block_chars, bounds[-1] - start)
        ends = bounds[1:] - start
        buckets = np.empty((max_order, size), np.intp)
        hashes = np.ones(size, np.uint32)
        for offset in range(max_order):
            hashes = (
                hashes ^ (hashes >> 15) ^ code_points[start + offset :][:size]
            ) * _HASH_MULTIPLIER
            buckets[offset] = hashes >> (32 - bucket_bits)
        for lookback in range(1, max_order):
            buckets[
                lookback:,
                ends[(ends >= lookback) & (ends < size + lookback)] - lookback,
            ] = (
                2**bucket_bits
            )
        text_indices = np.flatnonzero((ends > 0) & (bounds[:-1] < start + size))
        yield NgramBlock(
            text_indices, np.maximum(bounds[text_indices] - start, 0), buckets
        )


def _build_prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    log_likelihoods_bc = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)
    labels = pa.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors
    max_order = model.max_order
    bucket_bits = model.bucket_bits

    def predict(texts: pa.Array) -> pa.Array:
        log_joint = np.tile(log_priors, (len(texts), 1))
        for block in iter_ngram_blocks(
            texts, max_order, bucket_bits, max(1, _BLOCK_CELLS // len(log_priors))
        ):
            char_log_likelihoods = sum(
                log_likelihoods_bc.value.take(buckets, axis=0)
                for buckets in block.buckets
            )
            log_joint[block.texts] += np.add.reduceat(
                char_log_likelihoods, block.starts, dtype=np.float64
            )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        label_indices = np.where(has_letter, log_joint.argmax(axis=1), len(labels) - 1)
        return to_struct_array(
            lang_pred=labels.take(label_indices), score=posterior * has_letter
        )

    return map_texts(predict, "lang_pred string, score double")
