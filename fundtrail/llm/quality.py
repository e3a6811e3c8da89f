"""Document quality scoring with attention-based multiple-instance learning.

Each document is a bag of passages, labelled only at the document level. The model learns which passages determine
the label, so a short low-quality passage can lower the score of a long document instead of being averaged out.
Training uses a bounded sample; scoring encodes every passage of every document in one pass without a shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrail.llm import attention
from fundtrail.llm.batches import (
    NON_SPACE_BYTES,
    FlatTexts,
    to_list_array,
    to_struct_array,
    lengths_to_bounds,
    map_texts,
    bounds_to_segment_ids,
)
from fundtrail.llm.corpus import sample_labelled_docs, with_struct_fields
from fundtrail.operators.frames import create_local_df
from fundtrail.workspace import materialize

# Character classes for the byte histogram. Class 0 covers everything else: control codes and non-ASCII characters.
_BYTE_CLASSES = [
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
]
_CLASS_OF_BYTE = np.array(
    [
        sum(
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES, 1)
            if chr(byte) in chars
        )
        for byte in range(256)
    ]
)
_WORD_LENGTH_BINS = np.array([2, 3, 4, 6, 9, 13, 20, 40])


@dataclass(frozen=True)
class QualityModel:
    """A fitted document quality model.

    If the training labels did not include both classes, `network` is None and every document scores `base_rate`.
    """

    passage_words: int
    base_rate: float
    network: attention.GatedAttention | None = None


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_passages: int = 200_000,
    passage_words: int = 64,
) -> QualityModel:
    """Fit a model on up to `max_rows` documents whose `quality` in `labels` is 0 or 1 (see `sample_labelled_docs`).

    Passages are encoded on the executors. Whole documents are then selected in random order, skipping any that
    would exceed `max_passages` in total. This bounds the training set collected to the driver.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        features, bounds = encode_passages(texts, passage_words)
        return to_struct_array(
            passages=np.diff(bounds),
            features=to_list_array(features.ravel(), bounds * features.shape[1]),
        )

    encoded = map_texts(encode_batch, "passages long, features array<float>")
    bags = materialize(
        with_struct_fields(
            sample_labelled_docs(docs, labels, "quality", max_rows), encoded
        ).drop("text")
    )
    selected_draws, passage_budget = [], max_passages
    for draw, num_passages in sorted(bags.select("draw", "passages").collect()):
        if num_passages <= passage_budget:
            selected_draws.append([draw])
            passage_budget -= num_passages
    selected_df = F.broadcast(
        create_local_df(docs.sparkSession, selected_draws, "draw long")
    )
    sample = bags.join(selected_df, "draw").toArrow().sort_by("draw")

    targets = sample["label"].to_numpy()
    base_rate = float(targets.mean()) if len(targets) else 0.0
    if base_rate in (0, 1):
        return QualityModel(passage_words, base_rate)
    bounds = lengths_to_bounds(sample["passages"].to_numpy())
    features = (
        sample["features"].combine_chunks().flatten().to_numpy().reshape(bounds[-1], -1)
    )
    return QualityModel(
        passage_words, base_rate, attention.train(features, bounds, targets)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` (the probability of good quality) and `attention` (the attention weight of each passage).

    A null or empty text is scored as one empty passage.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        features, bounds = encode_passages(texts, model.passage_words)
        if model.network is None:
            scores = np.full(len(texts), model.base_rate)
            weights = 1 / np.diff(bounds)[bounds_to_segment_ids(bounds)]
        else:
            output = model.network.forward(features, bounds)
            scores, weights = output.scores, output.attention
        return to_struct_array(score=scores, attention=to_list_array(weights, bounds))

    return with_struct_fields(
        docs, map_texts(score_batch, "score double, attention array<double>")
    )


def encode_passages(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row bounds of each text.

    Each text is split evenly into passages of at most `passage_words` words. The features cover character class
    and word length distributions, repetition, line breaks, passage length and text length.
    """
    flat = FlatTexts.of(texts)
    words = flat.words(NON_SPACE_BYTES)
    word_counts = np.diff(words.bounds)
    text_ids = bounds_to_segment_ids(words.bounds)
    passage_counts = np.maximum(-(-word_counts // passage_words), 1)
    bounds = lengths_to_bounds(passage_counts)
    word_positions = np.arange(len(text_ids)) - words.bounds[text_ids]
    passage_ids = (
        bounds[text_ids]
        + word_positions * passage_counts[text_ids] // word_counts[text_ids]
    )

    def sqrt_histogram(rows: np.ndarray, bins: np.ndarray, num_bins: int) -> np.ndarray:
        counts = np.bincount(
            rows * num_bins + bins, minlength=bounds[-1] * num_bins
        ).reshape(-1, num_bins)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    def sqrt_rate(word_mask: np.ndarray) -> np.ndarray:
        return sqrt_histogram(passage_ids, word_mask, 2)[:, 1]

    def sqrt_duplicate_rate(keys: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(passage_ids << 32 | keys & 0xFFFFFFFF)
        return sqrt_rate(np.diff(sorted_keys, prepend=-1) == 0)

    word_lengths = words.ends - words.starts
    word_ids = words.values.dictionary_encode().indices.to_numpy().astype(np.int64)
    _, passage_word_ids = np.unique(passage_ids << 32 | word_ids, return_inverse=True)
    id_deltas = np.where(
        np.diff(passage_ids, prepend=-1) == 0,
        np.diff(passage_word_ids, prepend=0),
        passage_words,
    )
    line_numbers = np.searchsorted(np.flatnonzero(flat.data == ord("\n")), words.starts)
    byte_classes = _CLASS_OF_BYTE.take(FlatTexts.of(words.values).data)
    features = [
        sqrt_histogram(
            np.repeat(passage_ids, word_lengths), byte_classes, len(_BYTE_CLASSES) + 1
        ),
        sqrt_histogram(
            passage_ids,
            np.searchsorted(_WORD_LENGTH_BINS, word_lengths, "right"),
            len(_WORD_LENGTH_BINS) + 1,
        ),
        sqrt_duplicate_rate(word_ids),
        sqrt_duplicate_rate(passage_word_ids * (2 * passage_words + 1) + id_deltas),
        sqrt_rate(id_deltas == 0),
        sqrt_rate((np.diff(line_numbers, prepend=0) > 0) & (word_positions > 0)),
        np.log1p(np.bincount(passage_ids, minlength=bounds[-1])),
        np.log1p(word_counts)[bounds_to_segment_ids(bounds)],
    ]
    return np.column_stack(features).astype(np.float32), bounds
