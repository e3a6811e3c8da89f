"""Candidate and committee registries: deduplication, party lookups and recipient-to-candidate mapping.

If an ID is duplicated within a cycle, its first row takes precedence. These tables grow with the
data, so no broadcast hints are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.codes import PARTY_CODE_PREFIX, POLITICAL_CODE_PREFIX, VALID_CYCLES
from fundtrail.functions.money import total
from fundtrail.functions.values import is_candidate_id
from fundtrail.operators.frames import union_by_name
from fundtrail.operators.joins import lookup_join
from fundtrail.operators.ordering import first_row_per_group, top_n_per_group
from fundtrail.sources.tables import read_table

CANDIDATE_KEYS = ["cycle_year", "candidate_id"]

# Maps each registry table to its ID column and the fields that determine who is credited with contributions.
_CONFLICT_CHECK_FIELDS = {
    "candidates": ("cid", ["fec_cand_id", "party", "dist_id_run_for"]),
    "committees": ("cmte_id", ["recip_id", "prim_code"]),
}


def deduplicate_candidates(
    candidates: DataFrame, *columns: Column | str, key: str = "candidate_id"
) -> DataFrame:
    """Select `columns` from the first row per candidate and cycle, aliasing the candidate ID as `key`."""
    return _deduplicate_registry(candidates, "cid", key, columns)


def first_committees(
    committees: DataFrame, *columns: Column | str, key: str = "cmte_id"
) -> DataFrame:
    """Select `columns` from the first row per committee and cycle, aliasing the committee ID as `key`."""
    return _deduplicate_registry(committees, "cmte_id", key, columns)


def _deduplicate_registry(
    registry: DataFrame, id_column: str, key: str, columns: tuple
) -> DataFrame:
    rows_with_id = registry.filter(F.col(id_column).isNotNull())
    projected = rows_with_id.select(
        "row_no", "cycle_year", F.col(id_column).alias(key), *columns
    )
    return first_row_per_group(projected, ["cycle_year", key])


def is_party_code(code_column: str, industry_codes: DataFrame) -> Column:
    """Check whether `code_column` matches a party code in `industry_codes`."""
    party_codes = industry_codes.select("catcode").filter(
        F.col("catcode").startswith(PARTY_CODE_PREFIX)
    )
    return F.col(code_column).isin(party_codes)


def get_nonpolitical_codes(
    industry_codes: DataFrame, key: str = "catcode"
) -> DataFrame:
    """Return the distinct nonpolitical codes in `industry_codes`."""
    nonpolitical_codes = industry_codes.filter(
        ~F.col("catcode").startswith(POLITICAL_CODE_PREFIX)
    )
    return nonpolitical_codes.select(F.col("catcode").alias(key)).distinct()


def get_party_committee_ids(
    committees: DataFrame, industry_codes: DataFrame, key: str = "cmte_id"
) -> DataFrame:
    """Return each cycle's committee IDs that have a party code in any row, not just the first."""
    party_rows = committees.filter(
        is_party_code("prim_code", industry_codes) & F.col("cmte_id").isNotNull()
    )
    return party_rows.select("cycle_year", F.col("cmte_id").alias(key)).distinct()


def get_recipient_roles(committees: DataFrame, industry_codes: DataFrame) -> DataFrame:
    """Build a `recipient_id` lookup of party committees (`to_party`) and committees whose `owner` is a candidate."""
    return (
        committees.withColumn("to_party", is_party_code("prim_code", industry_codes))
        .groupBy("cycle_year", F.col("cmte_id").alias("recipient_id"))
        .agg(
            F.bool_or("to_party").alias("to_party"),
            F.min_by("recip_id", "row_no").alias("owner"),
        )
        .filter(F.col("to_party") | is_candidate_id("owner"))
    )


def credited_candidate(recipient_column: str) -> Column:
    """Return the candidate ID from `owner`, falling back to `recipient_column`, or null if neither is a candidate."""
    return F.when(is_candidate_id("owner"), F.col("owner")).when(
        is_candidate_id(recipient_column), F.col(recipient_column)
    )


def credit_candidates(df: DataFrame, committees: DataFrame) -> DataFrame:
    """Add `candidate_id` by resolving `recip_id` to the credited candidate, or null if there is none."""
    owners = first_committees(
        committees, F.col("recip_id").alias("owner"), key="recip_id"
    )
    with_owner = lookup_join(
        df, owners.filter(is_candidate_id("owner")), ["cycle_year", "recip_id"]
    )
    return with_owner.withColumn("candidate_id", credited_candidate("recip_id")).drop(
        "owner"
    )


def sum_by_candidate(
    contributions: DataFrame,
    committees: DataFrame,
    *keys: str,
    amounts: Sequence[str] = ("amount",),
) -> DataFrame:
    """Count `contributions` and sum the `amounts` columns by cycle, credited candidate and `keys`.

    Pre-aggregates by recipient so that high-volume recipients send fewer rows into the lookup join.
    """
    sum_exprs = [total(name).alias(name) for name in amounts]
    recipient_totals = contributions.groupBy("cycle_year", "recip_id", *keys).agg(
        F.count("*").alias("gifts"), *sum_exprs
    )
    return (
        credit_candidates(recipient_totals, committees)
        .filter(F.col("candidate_id").isNotNull())
        .groupBy(*CANDIDATE_KEYS, *keys)
        .agg(F.sum("gifts").alias("gifts"), *sum_exprs)
    )


def party_committees(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each cycle's party committees, flagging those whose party code appears only after their first row."""
    committees = read_table(spark, data_dir, "committees")
    industry_codes = read_table(spark, data_dir, "industry_codes")
    return (
        get_party_committee_ids(committees, industry_codes)
        .join(
            first_committees(committees, "pac_short", "party", "prim_code"),
            ["cycle_year", "cmte_id"],
        )
        .withColumn(
            "by_later_row",
            F.when(is_party_code("prim_code", industry_codes), False).otherwise(True),
        )
    )


def multi_cycle_ids(
    spark: SparkSession, data_dir: str, earliest: int = VALID_CYCLES[0]
) -> DataFrame:
    """List every candidate and committee ID seen since `earliest`, with its cycle range and latest name.

    `cycles` counts the distinct years in which an ID appears, including years that are not valid cycles.
    """
    if earliest < VALID_CYCLES[0]:
        raise ValueError(
            f"there is no data before {VALID_CYCLES[0]}, so {earliest} is too early"
        )

    def read_registry(
        table: str, id_kind: str, id_column: str, name_column: str
    ) -> DataFrame:
        recent_rows = read_table(spark, data_dir, table).filter(
            F.col("cycle_year") >= earliest
        )
        columns = (F.lit(id_kind).alias("id_kind"), F.col(name_column).alias("name"))
        return _deduplicate_registry(recent_rows, id_column, "entity_id", columns)

    entity_cycles = union_by_name(
        [
            read_registry("candidates", "candidate", "cid", "first_last_p"),
            read_registry("committees", "committee", "cmte_id", "pac_short"),
        ]
    )
    return entity_cycles.groupBy("id_kind", "entity_id").agg(
        F.min("cycle_year").alias("first_cycle"),
        F.max("cycle_year").alias("last_cycle"),
        F.count("*").alias("cycles"),
        F.max_by("name", "cycle_year").alias("latest_name"),
    )


def conflicting_id_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs with conflicting rows within a cycle, where attribution depends on file order.

    Returns one row per ID and field with multiple distinct values, counting null as a value. `first_value` is
    the value kept by deduplication, and `other_value` is the next distinct value in file order.
    """
    unpivoted = union_by_name(
        read_table(spark, data_dir, table)
        .filter(F.col(id_column).isNotNull())
        .unpivot(
            ["row_no", "cycle_year", F.col(id_column).alias("entity_id")],
            field_names,
            "field_name",
            "value",
        )
        .withColumn("source_table", F.lit(table))
        for table, (id_column, field_names) in _CONFLICT_CHECK_FIELDS.items()
    )
    keys = ["source_table", "cycle_year", "entity_id", "field_name"]
    distinct_values = unpivoted.groupBy(*keys, "value").agg(
        F.min("row_no").alias("row_no")
    )
    conflicts = (
        distinct_values.groupBy(*keys)
        .agg(F.count("row_no").alias("value_count"))
        .filter("value_count > 1")
    )
    return (
        top_n_per_group(distinct_values, keys, ["row_no"], 2)
        .join(conflicts, keys)
        .groupBy(*keys, "value_count")
        .agg(
            F.min_by("value", "place").alias("first_value"),
            F.max_by("value", "place").alias("other_value"),
        )
    )
