"""Predict candidate parties and impute missing gift industry codes from labeled records."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundtrail.codes import POLITICAL_CODE_PREFIX
from fundtrail.functions.names import name_key
from fundtrail.functions.vectors import sparse_dot
from fundtrail.operators.joins import lookup_join
from fundtrail.operators.matrix import pivot_to_single_matrix
from fundtrail.plans.registers import (
    CANDIDATE_KEYS,
    deduplicate_candidates,
    get_nonpolitical_codes,
)
from fundtrail.plans.tabulation import tabulate_ignoring_case
from fundtrail.sources.tables import read_disclosures, read_table
from fundtrail.workspace import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# L2 regularization strength for the party model. Divided by the training set size, so it weakens with more data.
_PRIOR_WEIGHT = 100

# Pseudocount added to the confidence denominator so that rare feature values don't yield overconfident predictions.
_SMOOTHING = 1.0


def _log_accuracy(
    predictions: DataFrame, entity_name: str, is_correct: Column
) -> DataFrame:
    """Materialize and return `predictions`, logging accuracy over the rows where `is_correct` is not null."""
    materialized = materialize_with_metrics(
        predictions, checked=F.count(is_correct), correct=F.count_if(is_correct)
    )
    num_evaluated = materialized.figures["checked"]
    num_correct = materialized.figures["correct"]
    log.info(
        "accuracy on held-out %s: %d of %d (%.1f%%)",
        entity_name,
        num_correct,
        num_evaluated,
        100 * num_correct / max(num_evaluated, 1),
    )
    return materialized.rows


def predict_party(totals: DataFrame, candidates: DataFrame) -> DataFrame:
    """Predict each candidate's party using logistic regression on the industries in `totals`.

    Features are square roots of industry shares, so neither campaign size nor a single large donor dominates.
    Political codes are zeroed to prevent target leakage. Candidate IDs ending in 0 or 5 are held out.
    """
    is_political = F.upper("industry").startswith(POLITICAL_CODE_PREFIX)
    eligible_amount = F.when(
        ~is_political & (F.col("amount") > 0), F.round("amount", 2)
    ).otherwise(0.0)
    industry_share = F.try_divide(
        eligible_amount,
        F.sum(eligible_amount).over(Window.partitionBy(*CANDIDATE_KEYS)),
    )
    feature_values = totals.withColumn("feature", F.zeroifnull(F.sqrt(industry_share)))
    features = pivot_to_single_matrix(
        feature_values, CANDIDATE_KEYS, "industry", "feature"
    ).vectors()

    known_party = F.when(F.col("party").isin("D", "R"), F.col("party")).alias(
        "known_party"
    )
    is_held_out = F.substring("candidate_id", -1, 1).isin("0", "5")
    label = F.when(~is_held_out, F.col("known_party") == "D").cast("double")
    examples = features.join(
        deduplicate_candidates(candidates, known_party), CANDIDATE_KEYS, "left"
    ).withColumn("label", label)
    num_labeled, num_democrats = examples.agg(
        F.count("label"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < num_democrats < num_labeled:
        model = LogisticRegression(regParam=_PRIOR_WEIGHT / num_labeled).fit(
            examples.dropna(subset="label")
        )
        log_odds = model.intercept + sparse_dot(
            "positions", "values", model.coefficients.toArray()
        )
        probability = 1 / (1 + F.exp(-log_odds))
    else:
        probability = F.lit((num_democrats + 1) / (num_labeled + 2))

    scored_examples = examples.withColumn("d_probability", probability)
    predicted_party = (
        F.when(F.col("d_probability") >= 0.5, "D")
        .otherwise("R")
        .alias("predicted_party")
    )
    predictions = scored_examples.select(
        *CANDIDATE_KEYS,
        "known_party",
        is_held_out.alias("held_out"),
        "d_probability",
        predicted_party,
    )
    is_correct = F.when(is_held_out, F.col("predicted_party") == F.col("known_party"))
    return _log_accuracy(predictions, "candidates", is_correct)


def impute_industry(gifts: DataFrame, industry_codes: DataFrame) -> DataFrame:
    """Predict industry codes for uncoded gifts and for a holdout of labeled gifts whose `row_no` is divisible by 10.

    Each gift has four features: employer with occupation, employer, the employer's first word, and occupation.
    Each feature value predicts its most frequent code in the training set, and the most confident prediction is
    used. The model is a frequency table joined to the gifts, since employers are a high-cardinality feature.
    """
    feature_columns = ["employer", "occupation"]
    nonpolitical_codes = get_nonpolitical_codes(industry_codes, "known_code")
    examples = gifts.join(
        nonpolitical_codes, F.upper("real_code") == F.col("known_code"), "left"
    ).select(
        "row_no",
        "known_code",
        (
            F.col("real_code").isNull()
            | (F.col("known_code").isNotNull() & (F.col("row_no") % 10 == 0))
        ).alias("asked"),
        *(
            F.coalesce(name_key(name), F.lit("")).alias(name)
            for name in feature_columns
        ),
    )
    training_examples = examples.filter("known_code IS NOT NULL AND NOT asked")
    training_counts = materialize(
        training_examples.groupBy(*feature_columns, "known_code").count()
    )
    inference_examples = materialize(examples.filter("asked"))

    most_frequent_code = F.min_by("known_code", F.struct(-F.col("count"), "known_code"))
    feature_predictions = (
        _explode_features(training_counts)
        .groupBy("kind", "clue", "known_code")
        .agg(F.sum("count").alias("count"))
        .groupBy("kind", "clue")
        .agg(
            most_frequent_code.alias("code"),
            (F.max("count") / (F.sum("count") + _SMOOTHING)).alias("certainty"),
        )
    )
    best_predictions = (
        lookup_join(
            _explode_features(inference_examples.select(*feature_columns).distinct()),
            feature_predictions,
            ["kind", "clue"],
            "inner",
        )
        .groupBy(*feature_columns)
        .agg(F.min_by("code", F.struct(-F.col("certainty"), "kind")).alias("code"))
    )
    [fallback_code] = (
        training_counts.groupBy("known_code")
        .agg(F.sum("count").alias("count"))
        .agg(most_frequent_code)
        .first()
    )
    predictions = lookup_join(
        inference_examples, best_predictions, feature_columns
    ).select(
        "row_no",
        "known_code",
        F.coalesce("code", F.lit(fallback_code)).alias("predicted_code"),
    )
    return _log_accuracy(
        predictions, "gifts", F.col("known_code") == F.col("predicted_code")
    )


def _explode_features(df: DataFrame) -> DataFrame:
    feature_hashes = F.array(
        F.xxhash64("employer", "occupation"),
        F.xxhash64("employer"),
        F.xxhash64(F.substring_index("employer", " ", 1)),
        F.xxhash64("occupation"),
    )
    return df.select("*", F.posexplode(feature_hashes).alias("kind", "clue"))


def predict_candidate_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each candidate's party from their funding industries, including minor-party and unaffiliated candidates."""
    disclosures = read_disclosures(spark, data_dir)
    return predict_party(tabulate_ignoring_case(disclosures), disclosures.candidates)


def impute_gift_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing industry codes for individual gifts from employer and occupation."""
    gifts = read_table(spark, data_dir, "individual_gifts")
    return impute_industry(gifts, read_table(spark, data_dir, "industry_codes"))
