"""Similarity search for candidates (by donors or industry mix) and PACs (by supported candidates)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.functions.money import HALF_CENT
from fundtrail.functions.values import has_type, is_not_blank
from fundtrail.operators.neighbors import nearest_by_cosine
from fundtrail.operators.set_overlap import set_similarity_join
from fundtrail.plans.registers import CANDIDATE_KEYS, credit_candidates
from fundtrail.plans.tabulation import is_nonpolitical_industry, tabulate_ignoring_case
from fundtrail.sources.tables import read_disclosures, read_table


def shared_donor_pairs(
    spark: SparkSession, data_dir: str, min_shared: int = 3
) -> DataFrame:
    """Find every pair of candidates with at least `min_shared` donors in common in a cycle.

    Anyone with a positive contribution counts as a donor. `jaccard` is the Jaccard similarity of the two donor sets.
    """
    contributions = read_table(spark, data_dir, "individual_gifts")
    eligible_contributions = contributions.filter(
        has_type() & (F.col("amount") > 0) & is_not_blank("contrib_id")
    )
    with_candidate = credit_candidates(
        eligible_contributions, read_table(spark, data_dir, "committees")
    )
    pairs = set_similarity_join(
        with_candidate,
        "cycle_year",
        "candidate_id",
        "contrib_id",
        min_shared=min_shared,
    )
    return pairs.toDF(
        "cycle_year",
        "candidate_a",
        "candidate_b",
        "shared_donors",
        "donors_a",
        "donors_b",
        "jaccard",
    )


def approx_similar_pacs(
    spark: SparkSession, data_dir: str, min_jaccard: float = 0.5, min_slate: int = 3
) -> DataFrame:
    """Find pairs of PACs that support nearly the same candidates, which suggests a common sponsor.

    Compares the sets of candidates that PACs contributed to in a cycle by Jaccard similarity, ignoring PACs
    with fewer than `min_slate` candidates. There are no false negatives.
    """
    eligible_contributions = read_table(spark, data_dir, "pac_gifts").filter(
        has_type() & (F.col("amount") > 0)
    )
    pairs = set_similarity_join(
        eligible_contributions,
        "cycle_year",
        "pac_id",
        "cid",
        min_jaccard=min_jaccard,
        min_size=min_slate,
    )
    return pairs.drop("size_a", "size_b").toDF(
        "cycle_year", "pac_a", "pac_b", "shared_candidates", "jaccard"
    )


def approx_similar_candidates(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    leading: int = 4,
    block_size: int = 2048,
) -> DataFrame:
    """Find each candidate's nearest neighbors by cosine similarity of funding from nonpolitical industries.

    The search is approximate and may miss true neighbors, but every returned `cosine` is exact. Each candidate
    is compared with up to `block_size` others in each of their top `leading` industries. Increasing either
    parameter improves recall at proportionally higher cost.
    """
    totals = tabulate_ignoring_case(read_disclosures(spark, data_dir))
    features = totals.filter(
        is_nonpolitical_industry() & (F.col("amount") >= HALF_CENT)
    )
    neighbors = nearest_by_cosine(
        features.toDF("scope", "owner", "dimension", "value"),
        count,
        leading,
        block_size,
    )
    return neighbors.toDF(*CANDIDATE_KEYS, "place", "neighbor_id", "cosine")
