"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The model is fitted with MLlib on a bounded sample of labelled documents. Scoring is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundtrail.llm.batches import to_list_array, map_texts
from fundtrail.llm.corpus import sample_labelled_docs, temp_column_name
from fundtrail.llm.expressions import normalize_text
from fundtrail.llm.toxic_features import LEXICONS, Lexicons, toxicity_features
from fundtrail.workspace import materialize, materialize_with_metrics

_CALIBRATION_FOLDS = 4
_MIN_LEAF_ROWS = 50
_PRIOR_COUNT = 6
_SHINGLE_WORDS = 5
_STEM_LENGTHS = range(3, 13)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model.

    If the training labels did not include both classes, `trees` and `calibration` are None and every document
    scores `base_rate`.
    """

    lexicons: Lexicons
    base_rate: float
    stems: Sequence[str] = ()
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    lexicons: Lexicons = LEXICONS,
    max_stems: int = 500,
    trees: int = 20,
    max_depth: int = 3,
) -> ToxicityModel:
    """Fit a model on up to `max_rows` documents whose `toxic` in `labels` is 0 or 1 (see `sample_labelled_docs`).

    Three quarters of the sample are used to train the trees and to learn up to `max_stems` word stems for abuse
    that `lexicons` do not cover, such as in other languages. The rest is held out for calibration. If either split
    lacks a class, the full sample is used for both training and calibration.
    """
    is_calibration = F.pmod(F.xxhash64("text"), _CALIBRATION_FOLDS) == 0
    sample = materialize_with_metrics(
        sample_labelled_docs(docs, labels, "toxic", max_rows).withColumn(
            "calibrates", is_calibration
        ),
        size=F.count("*"),
        rate=F.zeroifnull(F.avg("label")),
        growing_rate=F.zeroifnull(F.avg(F.when(~F.col("calibrates"), F.col("label")))),
        calibrating_rate=F.zeroifnull(
            F.avg(F.when(F.col("calibrates"), F.col("label")))
        ),
    )
    base_rate = sample.figures["rate"]
    if base_rate in (0, 1):
        return ToxicityModel(lexicons, base_rate)
    skip_split = F.lit(
        not all(
            0 < sample.figures[metric] < 1
            for metric in ("growing_rate", "calibrating_rate")
        )
    )
    is_train = ~F.col("calibrates") | skip_split
    is_calibration = F.col("calibrates") | skip_split

    stems = _select_toxic_stems(sample.rows.filter(is_train), base_rate, max_stems)
    features_col, margin_col, probability_col, prediction_col, score_col = (
        temp_column_name() for _ in range(5)
    )
    examples = materialize(
        sample.rows.withColumn(
            features_col, _build_feature_vector(lexicons, stems)
        ).drop("text")
    )

    # Require enough rows per leaf that a few mislabelled examples cannot form their own leaf.
    minority_count = sample.figures["size"] * min(base_rate, 1 - base_rate)
    leaf_rows = max(1, min(_MIN_LEAF_ROWS, int(minority_count / 3)))
    classifier = GBTClassifier(
        featuresCol=features_col,
        maxIter=trees,
        maxDepth=max_depth,
        minInstancesPerNode=leaf_rows,
        stepSize=0.1,
        seed=1,
    )
    # MLlib samples split points per partition. The sample is bounded, so use one sorted partition for reproducibility.
    gbt = classifier.fit(
        examples.filter(is_train).coalesce(1).sortWithinPartitions("draw")
    )
    gbt = (
        gbt.setRawPredictionCol(margin_col)
        .setProbabilityCol(probability_col)
        .setPredictionCol(prediction_col)
    )
    calibrator = IsotonicRegression(
        featuresCol=probability_col, featureIndex=1, predictionCol=score_col
    )
    return ToxicityModel(
        lexicons,
        base_rate,
        stems,
        gbt,
        calibrator.fit(gbt.transform(examples.filter(is_calibration))),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the calibrated probability that a text is toxic. Null and empty texts are scored too."""
    if model.trees is None:
        return docs.withColumn("score", F.lit(float(model.base_rate)))
    gbt, row_col = model.trees, temp_column_name()
    features = _build_feature_vector(model.lexicons, model.stems)
    examples = docs.select(
        F.struct("*").alias(row_col), features.alias(gbt.getFeaturesCol())
    )
    score_col = model.calibration.getPredictionCol()
    scored = model.calibration.transform(gbt.transform(examples)).select(
        f"{row_col}.*", score_col
    )
    return scored.withColumn("score", F.col(score_col)).drop(score_col)


def _build_feature_vector(lexicons: Lexicons, stems: Sequence[str]) -> Column:
    def featurize_batch(texts: pa.Array) -> pa.Array:
        matrix = np.column_stack(
            list(toxicity_features(texts, lexicons, stems).values())
        )
        return to_list_array(
            matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1]
        )

    return array_to_vector(map_texts(featurize_batch, "array<double>"))


def _select_toxic_stems(sample: DataFrame, base_rate: float, limit: int) -> list[str]:
    """Return up to `limit` word prefixes whose fraction of occurrences in toxic texts is closer to 1 than `base_rate`.

    Rates are smoothed towards `base_rate` so that rare stems do not qualify by chance. Each distinct word counts
    once per text, and near-duplicates (identified by their minimum or maximum shingle hash) share the weight of
    one text. Otherwise every rare word in a heavily duplicated toxic text would qualify.
    """
    tokenized = sample.select(
        "draw", "label", F.split(normalize_text(F.lower("text")), " ").alias("words")
    )
    shingle_hashes = F.transform(
        "words", lambda _, i: F.xxhash64(F.slice("words", i + 1, _SHINGLE_WORDS))
    )
    signatures = tokenized.select("draw", shingle_hashes.alias("shingles")).select(
        "draw",
        F.array_min("shingles").alias("least"),
        F.array_max("shingles").alias("greatest"),
    )
    duplicate_count = F.greatest(
        *(F.count("*").over(Window.partitionBy(key)) for key in ("least", "greatest"))
    )
    weights = F.broadcast(
        signatures.select("draw", (1 / duplicate_count).alias("weight"))
    )

    prefix_lengths = F.sequence(
        F.lit(_STEM_LENGTHS.start), F.least(F.length("word"), F.lit(_STEM_LENGTHS[-1]))
    )
    smoothed_rate = (F.sum("toxic_uses") + _PRIOR_COUNT * base_rate) / (
        F.sum("uses") + _PRIOR_COUNT
    )
    ranked = (
        tokenized.join(weights, "draw")
        .select("label", "weight", F.explode(F.array_distinct("words")).alias("word"))
        .filter(F.length("word") >= _STEM_LENGTHS.start)
        .groupBy("word")
        .agg(
            F.sum("weight").alias("uses"),
            F.sum(F.col("weight") * F.col("label")).alias("toxic_uses"),
        )
        .withColumn("length", F.explode(prefix_lengths))
        .groupBy(F.left("word", "length").alias("stem"))
        .agg(F.round(smoothed_rate, 9).alias("share"))
        .filter(F.col("share") > (1 + base_rate) / 2)
        .orderBy(F.desc("share"), "stem")
    )
    return [row.stem for row in ranked.take(limit)]
