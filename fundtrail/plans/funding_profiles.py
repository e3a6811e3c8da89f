"""PCA and k-means clustering of the candidate-by-industry funding matrix."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundtrail.functions.money import HALF_CENT
from fundtrail.functions.values import in_valid_cycle
from fundtrail.functions.vectors import distance
from fundtrail.operators.frames import create_local_df
from fundtrail.operators.matrix import (
    Matrices,
    pivot_to_matrices,
    pivot_to_single_matrix,
)
from fundtrail.operators.pca import fit_pca, project
from fundtrail.plans.registers import CANDIDATE_KEYS, get_nonpolitical_codes
from fundtrail.plans.routing import materialize_flows
from fundtrail.plans.tabulation import compute_industry_totals, tabulate
from fundtrail.session import run_concurrently
from fundtrail.sources.tables import Disclosures, read_disclosures

DEFAULT_NUM_COMPONENTS = 3

# k-means samples its initial centroids per partition. Deriving the partition count from the number of
# profiles, rather than the Spark cluster size, keeps the results reproducible across environments.
_PROFILES_PER_PARTITION = 100_000
_MIN_PARTITIONS = 8

# Effectively unlimited: each k-means iteration lowers the cost, so it always converges within the tolerance.
_MAX_ITERATIONS = 2**31 - 1


def _build_funding_matrices(spark: SparkSession, data_dir: str) -> Matrices:
    totals = tabulate(read_disclosures(spark, data_dir)).filter(in_valid_cycle())
    return pivot_to_matrices(
        totals, "cycle_year", ["candidate_id"], "industry", "amount"
    )


def funding_pca_loadings(
    spark: SparkSession, data_dir: str, num_components: int = DEFAULT_NUM_COMPONENTS
) -> DataFrame:
    """Compute each cycle's PCA loadings by industry, with the explained variance ratio of each component.

    PCA is fitted on the candidate-by-industry matrix, centered but not scaled. Valid cycles
    with too few candidates or industries for `num_components` components are skipped.
    """
    matrices = _build_funding_matrices(spark, data_dir)
    loadings = [
        (year, component_no, industry, loading, ratio)
        for year, components in fit_pca(matrices, num_components).items()
        for component_no, (axis, ratio) in enumerate(
            zip(components.axes, components.explained_ratios), start=1
        )
        for industry, loading in zip(matrices.labels[year], axis.tolist())
    ]
    schema = "cycle_year int, component int, industry string, loading double, explained_ratio double"
    return create_local_df(spark, loadings, schema)


def funding_pca_scores(
    spark: SparkSession, data_dir: str, num_components: int = DEFAULT_NUM_COMPONENTS
) -> DataFrame:
    """Project each candidate onto the cycle's principal components and compute the reconstruction error.

    Scores and `residual` are in dollars. A large residual indicates a candidate with unusual funding sources.
    """
    matrices = _build_funding_matrices(spark, data_dir)
    scores = (
        F.col("scores")[index].alias(f"pc{index + 1}")
        for index in range(num_components)
    )
    return project(matrices, fit_pca(matrices, num_components)).select(
        *CANDIDATE_KEYS, *scores, "residual"
    )


def build_sector_profiles(disclosures: Disclosures) -> DataFrame:
    """Return each candidate's shares of nonpolitical funding by sector (a code's first letter) in the array `entries`.

    Codes are mapped to sectors before party funds are allocated, which makes that join much smaller.
    """
    sectors = get_nonpolitical_codes(disclosures.industry_codes, "industry").withColumn(
        "sector", F.substring("industry", 1, 1)
    )
    flows = (
        materialize_flows(disclosures)
        .withColumn("industry", F.upper("industry"))
        .join(sectors, "industry", "left")
    )
    totals = compute_industry_totals(flows.withColumn("industry", F.col("sector")))
    share = F.round(
        F.col("amount") / F.sum("amount").over(Window.partitionBy(*CANDIDATE_KEYS)), 12
    )
    shares = totals.filter(
        F.col("industry").isNotNull() & (F.col("amount") >= HALF_CENT)
    ).withColumn("part", share)
    return (
        pivot_to_single_matrix(shares, CANDIDATE_KEYS, "industry", "part")
        .dense()
        .select(*CANDIDATE_KEYS, "entries")
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int, num_runs: int = 3
) -> DataFrame:
    """Add `cluster_id` from the lowest-cost of `num_runs` k-means runs, and the `distance` to the cluster centroid."""
    profile_count = profiles.count()
    if not profile_count:
        return profiles.withColumns({"cluster_id": F.lit(0), "distance": F.lit(0.0)})
    training_data = (
        profiles.repartition(
            max(_MIN_PARTITIONS, profile_count // _PROFILES_PER_PARTITION),
            *CANDIDATE_KEYS,
        )
        .sortWithinPartitions(*CANDIDATE_KEYS)
        .withColumn("features", array_to_vector("entries"))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, tol=1e-3).fit(
            training_data
        )

    models = run_concurrently(
        profiles.sparkSession, *(partial(fit_kmeans, seed) for seed in range(num_runs))
    )
    predictions = min(
        models, key=lambda model: round(model.summary.trainingCost, 6)
    ).transform(training_data)
    means = (
        predictions.groupBy("prediction")
        .agg(Summarizer.mean(F.col("features")))
        .collect()
    )
    centroid_rows = [
        (label, cluster_id, mean.toArray())
        for cluster_id, (label, mean) in enumerate(sorted(means))
    ]
    centroids = create_local_df(
        profiles.sparkSession,
        centroid_rows,
        "prediction int, cluster_id int, mean array<double>",
    )
    return predictions.join(centroids, "prediction").select(
        *profiles.columns, "cluster_id", distance("entries", "mean").alias("distance")
    )


def candidate_funding_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 8
) -> DataFrame:
    """Cluster candidates across all cycles by their share of funding from each sector.

    Features are shares, so campaign size has no effect. A larger `distance` means the candidate is less typical of
    the cluster.
    """
    return cluster_profiles(
        build_sector_profiles(read_disclosures(spark, data_dir)), num_clusters
    ).drop("entries")
