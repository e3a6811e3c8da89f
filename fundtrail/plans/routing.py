"""Classify transactions as direct contributions, party outflows or party receipts.

The three transaction tables are each scanned once and aggregated into *flows*:

    cycle_year, source_table, route, spender_id, recipient_id, candidate_id, industry, row_count, amount

`route` is ``direct``, ``outflow`` (from a party committee), ``receipt`` (to a party committee), ``both``, or,
for transactions that cannot be tabulated, ``unresolved`` or ``no_key``. `spender_id` is set only for party money.
`candidate_id` is the candidate the recipient maps to, if any. All tabulation totals, reports and audits
are computed from flows.

Multiple variants of the same tables can be routed in one pass. `readings` names one boolean column per variant
in the transaction tables, flagging the rows that variant includes. These columns are preserved in the flows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.codes import SUPPORT_TYPES
from fundtrail.functions.money import total
from fundtrail.functions.values import TypeList, has_type, normalize_industry_code
from fundtrail.operators.frames import union_by_name
from fundtrail.operators.joins import lookup_join
from fundtrail.plans.registers import (
    credited_candidate,
    is_party_code,
    get_party_committee_ids,
    get_recipient_roles,
)
from fundtrail.plans.transfers import resolve_direction, is_resolved
from fundtrail.sources.tables import Disclosures, read_disclosures
from fundtrail.workspace import materialize

FLOW_KEYS = [
    "cycle_year",
    "source_table",
    "route",
    "spender_id",
    "recipient_id",
    "candidate_id",
    "industry",
]


def is_direct() -> Column:
    return F.col("route") == "direct"


def is_outflow() -> Column:
    return F.col("route").isin("outflow", "both")


def is_receipt() -> Column:
    return F.col("route").isin("receipt", "both")


def clean_types(types: TypeList) -> TypeList:
    """Strip surrounding spaces and commas from transaction types, for use with `clean_codes`."""
    return None if types is None else sorted({code.strip(" ,") for code in types})


def clean_codes(data: Disclosures) -> Disclosures:
    """Trim transaction types, and normalize industry codes for transfers the same way as for contributions."""
    trimmed = {
        name: df.withColumn("trans_type", F.trim("trans_type"))
        for name, df in data.money_tables().items()
    }
    trimmed["transfers"] = trimmed["transfers"].withColumn(
        "real_code", normalize_industry_code("real_code")
    )
    return replace(data, **trimmed)


def mark_strict_and_cleaned(data: Disclosures) -> Disclosures:
    """Return support transactions flagged for two variants: `strict` (as filed) and `cleaned` (after `clean_codes`).

    Most rows belong to both. If cleaning changes a transfer's code, it is exploded into one row per code.
    """
    raw_columns = {"strict": has_type(), "filed_code": F.col("real_code")}
    data = clean_codes(
        replace(
            data,
            **{
                name: df.withColumns(raw_columns)
                for name, df in data.money_tables().items()
            },
        )
    )
    matches_cleaned_type = has_type(clean_types(SUPPORT_TYPES))
    flagged_tables = {
        name: df.withColumn("cleaned", matches_cleaned_type)
        for name, df in data.money_tables().items()
    }
    flagged_tables["transfers"] = (
        flagged_tables["transfers"]
        .withColumnRenamed("real_code", "cleaned_code")
        .withColumn(
            "real_code",
            F.explode(F.array_distinct(F.array("filed_code", "cleaned_code"))),
        )
        .withColumn("strict", F.expr("strict AND real_code <=> filed_code"))
        .withColumn("cleaned", F.expr("cleaned AND real_code <=> cleaned_code"))
    )
    return replace(
        data,
        **{name: df.filter("strict OR cleaned") for name, df in flagged_tables.items()},
    )


def get_column_prefixes(readings: Sequence[str]) -> list[str]:
    """Return each variant's aggregate column prefix, or a single empty prefix if `readings` is empty."""
    return [f"{variant}_" for variant in readings] or [""]


def sum_pac_gifts(
    data: Disclosures, types: TypeList = SUPPORT_TYPES, readings: Sequence[str] = ()
) -> DataFrame:
    """Aggregate PAC contributions, treating those from party committees as party money."""
    party_ids = get_party_committee_ids(data.committees, data.industry_codes, "pac_id")
    contributions = data.pac_gifts.filter(has_type(types))
    return _aggregate_source_rows(
        lookup_join(
            contributions,
            party_ids.withColumn("party_money", F.lit(True)),
            ["cycle_year", "pac_id"],
        ),
        "pac_gifts",
        *readings,
        spender_id=F.when(F.col("party_money"), F.col("pac_id")),
        recipient_id=F.col("cid"),
        industry=normalize_industry_code("real_code"),
    )


def get_directed_transfers(
    data: Disclosures, types: TypeList = SUPPORT_TYPES
) -> DataFrame:
    """Return transfers of the given types with their direction, including those where it is unresolved."""
    return resolve_direction(
        data.transfers.filter(has_type(types)), data.candidates, data.committees
    )


def sum_transfers(
    data: Disclosures,
    types: TypeList = SUPPORT_TYPES,
    directed_transfers: DataFrame | None = None,
    readings: Sequence[str] = (),
) -> DataFrame:
    """Aggregate transfers, treating those with a party code as party money regardless of donor.

    Industry codes are not normalized. Pass `directed_transfers` to reuse the result of `get_directed_transfers`.
    """
    directed_transfers = (
        get_directed_transfers(data, types)
        if directed_transfers is None
        else directed_transfers
    )
    return _aggregate_source_rows(
        directed_transfers.withColumn(
            "party_money", is_party_code("real_code", data.industry_codes)
        ),
        "transfers",
        *readings,
        unresolved=~is_resolved(),
        spender_id=F.when(F.col("party_money"), F.col("donor_id")),
        recipient_id=F.col("recip_id"),
        industry=F.col("real_code"),
    )


def sum_individual_gifts(
    contributions: DataFrame,
    types: TypeList = SUPPORT_TYPES,
    readings: Sequence[str] = (),
) -> DataFrame:
    """Aggregate individual contributions. They are never party money, so the largest table is reduced before any join."""
    filtered = contributions.filter(has_type(types))
    return _aggregate_source_rows(
        filtered,
        "individual_gifts",
        *readings,
        recipient_id=F.col("recip_id"),
        industry=normalize_industry_code("real_code"),
    )


def route(
    recipient_roles: DataFrame, *source_totals: DataFrame, readings: Sequence[str] = ()
) -> DataFrame:
    """Classify aggregated transactions into flows using a single lookup join to `recipient_roles`."""
    from_party = F.col("spender_id").isNotNull()
    to_party = F.col("to_party") & (F.col("source_table") != "pac_gifts")
    route_expr = (
        F.when(F.col("unresolved"), "unresolved")
        .when(F.col("recipient_id").isNull() | F.col("industry").isNull(), "no_key")
        .when(from_party & to_party, "both")
        .when(from_party, "outflow")
        .when(to_party, "receipt")
        .otherwise("direct")
    )
    return (
        lookup_join(
            union_by_name(source_totals),
            recipient_roles,
            ["cycle_year", "recipient_id"],
        )
        .withColumns(
            {"route": route_expr, "candidate_id": credited_candidate("recipient_id")}
        )
        .select(*FLOW_KEYS, *readings, "row_count", "amount")
    )


def build_flows(
    data: Disclosures,
    types: TypeList = SUPPORT_TYPES,
    directed_transfers: DataFrame | None = None,
    readings: Sequence[str] = (),
) -> DataFrame:
    """Build single-use flows from all three transaction tables. See `sum_transfers` for `directed_transfers`."""
    return route(
        get_recipient_roles(data.committees, data.industry_codes),
        sum_pac_gifts(data, types, readings),
        sum_transfers(data, types, directed_transfers, readings),
        sum_individual_gifts(data.individual_gifts, types, readings),
        readings=readings,
    )


def materialize_flows(
    data: Disclosures, types: TypeList = SUPPORT_TYPES, readings: Sequence[str] = ()
) -> DataFrame:
    """Materialize flows from all three transaction tables, for plans that read them more than once."""
    return materialize(build_flows(data, types, readings=readings))


def _aggregate_source_rows(
    df: DataFrame, source_table: str, *readings: str, **keys: Column
) -> DataFrame:
    defaults = {"unresolved": F.lit(False), "spender_id": F.lit(None).cast("string")}
    return df.groupBy(
        "cycle_year", *readings, *(key.alias(name) for name, key in keys.items())
    ).agg(
        F.count("*").alias("row_count"),
        total().alias("amount"),
        F.lit(source_table).alias("source_table"),
        *(value.alias(name) for name, value in defaults.items() if name not in keys),
    )


def routing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row counts and amounts by cycle, source table and route, including excluded transaction types.

    Each source row has exactly one `route`, so the route totals reconcile with the source table.
    """
    data = read_disclosures(spark, data_dir)
    other_type_totals = (
        _aggregate_source_rows(
            df.filter(~has_type() | F.col("trans_type").isNull()), name
        ).withColumn("route", F.lit("other_type"))
        for name, df in data.money_tables().items()
    )
    return (
        union_by_name([build_flows(data), *other_type_totals])
        .groupBy("cycle_year", "source_table", "route")
        .agg(F.sum("row_count").alias("row_count"), total().alias("amount"))
    )
