"""Reports on the donors and organisations behind individual gifts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundtrail.codes import EARMARK_TYPE
from fundtrail.functions.money import zero_if_null, total
from fundtrail.functions.names import name_key
from fundtrail.functions.values import (
    filed_day,
    has_type,
    previous_cycle_value,
    is_not_blank,
)
from fundtrail.operators.frames import union_by_name
from fundtrail.operators.joins import lookup_join
from fundtrail.operators.ordering import with_running_totals, top_n_per_group
from fundtrail.plans.registers import CANDIDATE_KEYS, first_committees, sum_by_candidate
from fundtrail.sources.tables import read_table
from fundtrail.workspace import materialize

# Maximum net amount, in dollars, that a donor can give a candidate and still count as a small donor.
SMALL_DONOR_LIMIT = 200


def weekly_fundraising_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each candidate's individual gifts by week, with running and rolling four-week totals.

    Weeks start on Monday, and weeks without gifts have no row. Gifts without a parseable date are excluded.
    """
    gifts = read_table(spark, data_dir, "individual_gifts").filter(has_type())
    gifts_with_week = gifts.withColumn("week_start", F.trunc(filed_day(), "week"))
    weekly_totals = sum_by_candidate(
        gifts_with_week, read_table(spark, data_dir, "committees"), "week_start"
    )
    week_window = Window.partitionBy(*CANDIDATE_KEYS).orderBy(F.unix_date("week_start"))
    return weekly_totals.filter(F.col("week_start").isNotNull()).withColumns(
        {
            "running_amount": zero_if_null(F.sum("amount").over(week_window)),
            "four_week_amount": zero_if_null(
                F.sum("amount").over(week_window.rangeBetween(-21, 0))
            ),
        }
    )


def earmark_conduit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum earmarked gifts and count their donors for each conduit (intermediary) and candidate.

    Gifts without a conduit are grouped under a null `conduit_id`.
    """
    committees = read_table(spark, data_dir, "committees")
    earmarked = read_table(spark, data_dir, "individual_gifts").filter(
        has_type([EARMARK_TYPE])
    )
    totals = (
        sum_by_candidate(
            earmarked.withColumnRenamed("other_id", "conduit_id"),
            committees,
            "conduit_id",
            "contrib_id",
        )
        .groupBy("cycle_year", "conduit_id", "candidate_id")
        .agg(
            F.sum("gifts").alias("gifts"),
            F.count_if(is_not_blank("contrib_id")).alias("donors"),
            total().alias("amount"),
        )
    )
    conduit_names = first_committees(
        committees, F.col("pac_short").alias("conduit_name"), key="conduit_id"
    )
    return lookup_join(totals, conduit_names, ["cycle_year", "conduit_id"]).select(
        "cycle_year",
        "conduit_id",
        "candidate_id",
        "conduit_name",
        "gifts",
        "donors",
        "amount",
    )


def top_organizations_per_candidate(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each candidate's top `count` organisations by combined employee and PAC gifts.

    An employee's gift is attributed to the parent organisation if one is coded. Only positive totals are ranked,
    with ties broken by name.
    """
    committees = read_table(spark, data_dir, "committees")
    employee_gifts = (
        read_table(spark, data_dir, "individual_gifts")
        .filter(has_type())
        .select(
            "cycle_year",
            "recip_id",
            F.coalesce(name_key("ult_org"), name_key("org_name")).alias("org_key"),
            "amount",
        )
    )
    sponsors = first_committees(
        committees, name_key("ult_org").alias("org_key"), key="pac_id"
    )
    pac_gifts = read_table(spark, data_dir, "pac_gifts").filter(has_type())
    pac_gifts_with_org = lookup_join(
        pac_gifts, sponsors, ["cycle_year", "pac_id"], "inner"
    ).select(
        "cycle_year",
        F.col("cid").alias("recip_id"),
        "org_key",
        "amount",
        F.col("amount").alias("pac_amount"),
    )
    gifts = union_by_name([employee_gifts, pac_gifts_with_org]).filter(
        F.col("org_key").isNotNull()
    )
    totals = sum_by_candidate(
        gifts, committees, "org_key", amounts=["amount", "pac_amount"]
    )
    top_orgs = top_n_per_group(
        totals.filter(F.col("amount") > 0),
        CANDIDATE_KEYS,
        [F.desc("amount"), "org_key"],
        count,
    )
    individual_amount = zero_if_null(F.col("amount") - F.col("pac_amount")).alias(
        "individual_amount"
    )
    return top_orgs.select(
        *CANDIDATE_KEYS, "place", "org_key", individual_amount, "pac_amount", "amount"
    )


def candidate_donor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each candidate's total, small and returning backers, and compute their exact median net amount.

    A backer is a donor whose gifts to the candidate exceed their refunds. `returning_backers` counts those who also
    backed the candidate two years earlier. For an even number of backers, the median is the lower middle value.
    """
    gifts = read_table(spark, data_dir, "individual_gifts").filter(
        has_type() & is_not_blank("contrib_id")
    )
    histogram = materialize(
        sum_by_candidate(gifts, read_table(spark, data_dir, "committees"), "contrib_id")
        .filter(F.col("amount") > 0)
        .withColumn(
            "backed_before",
            previous_cycle_value("cycle_year", "candidate_id", "contrib_id"),
        )
        .groupBy(*CANDIDATE_KEYS, F.col("amount").alias("net"))
        .agg(
            F.count("*").alias("people"),
            F.count("backed_before").alias("returning"),
            total().alias("amount"),
        )
    )
    is_small_donor = F.col("net") <= SMALL_DONOR_LIMIT
    profiles = histogram.groupBy(*CANDIDATE_KEYS).agg(
        F.sum("people").alias("backers"),
        total().alias("amount"),
        F.sum(F.when(is_small_donor, F.col("people")).otherwise(0)).alias(
            "small_backers"
        ),
        total(where=is_small_donor).alias("small_amount"),
        F.sum("returning").alias("returning_backers"),
    )
    cumulative_counts = with_running_totals(
        histogram.select(*CANDIDATE_KEYS, "net", "people"),
        CANDIDATE_KEYS,
        ["net"],
        reached=F.col("people"),
    )
    return (
        lookup_join(cumulative_counts, profiles, CANDIDATE_KEYS, "inner")
        .filter("2 * (reached - people) < backers AND backers <= 2 * reached")
        .select(*profiles.columns, F.col("net").alias("median_net"))
    )
