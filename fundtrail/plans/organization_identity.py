"""Entity resolution for organization names across employers, PAC sponsors, 527 donors and lobbying clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.functions.names import name_key, organization_name
from fundtrail.operators.edit_distance import edit_distance_join
from fundtrail.operators.frames import union_by_name, with_column_evaluated_once
from fundtrail.operators.graph import connected_components
from fundtrail.operators.joins import lookup_join
from fundtrail.plans.filings import parse_filings
from fundtrail.sources.filings import read_filings
from fundtrail.sources.tables import read_table
from fundtrail.workspace import materialize

# A name is treated as a typo only if a name at edit distance 1 is at least this many times as frequent.
MIN_TYPO_FREQUENCY_RATIO = 5

# A name is treated as truncated only if one longer name has at least this share of the mentions of all names with
# that prefix, and the short name is at most this many times as frequent as that longer name.
MIN_DOMINANT_SHARE = 0.95
MAX_TRUNCATION_FREQUENCY_RATIO = 5


def link_organizations(
    mentions: DataFrame, min_typo_length: int = 10, min_truncation_length: int = 6
) -> DataFrame:
    """Cluster the `name` values from every `source` by the organization they refer to.

    Returns one row per source and `name_key` with its `mentions` count, the canonical (most frequent) spelling
    as `organization`, and `matched_by`. Names match if they have the same words apart from punctuation and
    legal form, or if one is a typo or a whole-word prefix of the other. Each name links to at most one
    target, so an ambiguous name cannot merge two organizations.

    Short names are prone to false matches, so typo matching requires at least `min_typo_length` characters and
    truncation matching at least `min_truncation_length`. Set them to 0 to consider every name.
    """
    mention_counts = mentions.groupBy("source", name_key("name").alias("name_key")).agg(
        F.count("*").alias("mentions")
    )
    spellings = materialize(
        with_column_evaluated_once(
            mention_counts, "words", organization_name("name_key")
        ).dropna()
    )
    name_counts = materialize(
        spellings.groupBy("words").agg(F.sum("mentions").alias("mentions"))
    )
    best_matches = materialize(
        union_by_name(
            [
                _find_typo_matches(name_counts, min_typo_length),
                _find_truncation_matches(name_counts, min_truncation_length),
            ]
        )
        .groupBy("words")
        .agg(F.max(F.struct("target_mentions", "target", "reason")).alias("best"))
        .select("words", "best.target", "best.reason")
    )
    edges = best_matches.select(
        F.lit(0).alias("scope"),
        F.col("words").alias("src"),
        F.col("target").alias("dst"),
    )
    components = connected_components(edges).select(
        F.col("node").alias("words"), "component"
    )
    clustered_spellings = materialize(
        lookup_join(
            spellings, components.join(best_matches, "words", "left"), ["words"]
        ).withColumn("component", F.coalesce("component", "words"))
    )

    sort_key = F.struct(-F.col("mentions"), "name_key")
    name_struct = F.struct("name_key", "words", "reason")
    canonical_names = (
        clustered_spellings.groupBy("component", "name_key", "words", "reason")
        .agg(F.sum("mentions").alias("mentions"))
        .groupBy("component")
        .agg(
            F.min_by(name_struct, sort_key).alias("title"),
            F.count("*").alias("spellings"),
        )
    )
    matched_by = (
        F.when(F.col("name_key") == F.col("title.name_key"), "same_name")
        .when(F.col("words") == F.col("title.words"), "same_words")
        .otherwise(F.coalesce("reason", "title.reason"))
    )
    organization = F.col("title.name_key").alias("organization")
    return lookup_join(clustered_spellings, canonical_names, ["component"]).select(
        "source",
        "name_key",
        "mentions",
        organization,
        "spellings",
        matched_by.alias("matched_by"),
    )


def _to_match_targets(name_counts: DataFrame) -> DataFrame:
    return name_counts.toDF("target", "target_mentions")


def _find_typo_matches(name_counts: DataFrame, min_length: int) -> DataFrame:
    """Match names to much more frequent ones at edit distance 1. Digits must match: LOCAL 11 is not LOCAL 12."""
    long_names = name_counts.filter(F.length("words") >= min_length)
    targets = _to_match_targets(
        long_names.filter(F.col("mentions") >= MIN_TYPO_FREQUENCY_RATIO)
    )
    same_digits = F.regexp_replace("words", "[^0-9]", "") == F.regexp_replace(
        "target", "[^0-9]", ""
    )
    return (
        edit_distance_join(
            long_names.select("words"), targets.select("target"), max_edits=1
        )
        .filter((F.col("edits") == 1) & same_digits)
        .join(long_names, "words")
        .join(targets, "target")
        .filter(
            F.col("target_mentions") >= MIN_TYPO_FREQUENCY_RATIO * F.col("mentions")
        )
        .withColumn("reason", F.lit("typo"))
    )


def _find_truncation_matches(name_counts: DataFrame, min_length: int) -> DataFrame:
    prefix_word_counts = F.sequence(F.lit(1), F.regexp_count("target", F.lit(" ")))
    dominant_targets = (
        _to_match_targets(name_counts.filter(F.col("words").contains(" ")))
        .withColumn("kept", F.explode(prefix_word_counts))
        .groupBy(F.expr("substring_index(target, ' ', kept)").alias("words"))
        .agg(
            F.max(F.struct("target_mentions", "target")).alias("top"),
            F.sum("target_mentions").alias("all"),
        )
        .filter(F.col("top.target_mentions") >= MIN_DOMINANT_SHARE * F.col("all"))
    )
    return (
        name_counts.filter(F.length("words") >= min_length)
        .join(dominant_targets, "words")
        .filter(
            F.col("mentions")
            <= MAX_TRUNCATION_FREQUENCY_RATIO * F.col("top.target_mentions")
        )
        .select("words", "top.*", F.lit("shortened").alias("reason"))
    )


def organization_name_linkage(
    spark: SparkSession,
    data_dir: str,
    min_typo_length: int = 10,
    min_truncation_length: int = 6,
) -> DataFrame:
    """Map every organization name in the gifts, committees, 527 receipts and filings to its canonical spelling.

    See `link_organizations` for the matching rules, parameters and output columns.
    """
    filings = parse_filings(read_filings(spark, data_dir), ["clientName"])
    sources = {
        "employer": (read_table(spark, data_dir, "individual_gifts"), "employer"),
        "pac_sponsor": (read_table(spark, data_dir, "committees"), "ult_org"),
        "contributor_527": (
            read_table(spark, data_dir, "org527_receipts"),
            "contributor",
        ),
        "lobbying_client": (filings, "filing.clientName"),
    }
    mentions = union_by_name(
        df.select(F.lit(source).alias("source"), F.col(column).alias("name"))
        for source, (df, column) in sources.items()
    )
    return link_organizations(mentions, min_typo_length, min_truncation_length)
