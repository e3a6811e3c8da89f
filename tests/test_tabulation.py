from functools import partial

import pytest

from fundtrail.operators.joins import fan_out_join
from fundtrail.plans import party_money
from fundtrail.plans.industries import top_industries_per_candidate
from fundtrail.plans.reconciliation import tabulation_reconciliation
from fundtrail.plans.registers import multi_cycle_ids
from fundtrail.plans.routing import build_flows
from fundtrail.plans.tabulation import (
    candidate_industry_totals,
    cleaned_candidate_totals,
    tabulate,
)
from fundtrail.sources.tables import read_disclosures
from tests.compare import assert_rows, read_export
from tests.example import EXAMPLE_TABLES, EXAMPLE_TOTALS, make_party_fanout_tables
from tests.tables import make_records, write_tables
from tests.usage import usage_of


def write_extended_example(data_dir, **extra_rows):
    return write_tables(
        data_dir,
        **{
            name: rows + extra_rows.get(name, [])
            for name, rows in EXAMPLE_TABLES.items()
        },
    )


@pytest.fixture(params=["broadcast", "salted"])
def share_join(request, monkeypatch):
    """Allocate party spending with a broadcast join, then with the salted join used for shares too large to broadcast."""
    if request.param == "salted":
        monkeypatch.setattr(
            party_money, "fan_out_join", partial(fan_out_join, broadcast_limit=0)
        )
    return request.param


def test_worked_example_matches_expected_rows_and_logs_control_totals(
    spark, example_dir, reported
):
    assert_rows(candidate_industry_totals(spark, example_dir), EXAMPLE_TOTALS)
    assert "2 of 8 transfers (25.00%, $30.00)" in reported.text
    assert "$2,735.00 reached any recipient, and $2,455.00 is credited" in reported.text


def test_normalize_codes_recovers_malformed_types_and_codes(spark, example_dir):
    totals_df = tabulate(read_disclosures(spark, example_dir), normalize_codes=True)
    assert_rows(
        totals_df.drop("cycle_year"),
        [
            ("N01", "E1100", 1220),
            ("N01", "F2100", 500),
            ("N02", "E1100", 500),
            ("N02", "H1100", 150),
            ("N02", "Z5100", 50),
            ("N03", "F2100", 10),
            ("N03", "NAN", 49),
            ("N03", "Z9999", 5),
        ],
    )


def test_strict_and_cleaned_totals_share_shuffles(spark, tmp_path, share_join):
    data_dir = write_tables(
        tmp_path, **make_party_fanout_tables(candidates=600, industries=50)
    )
    with usage_of(spark) as usage:
        totals = cleaned_candidate_totals(spark, data_dir).collect()
    assert_rows(
        totals,
        [
            (2016, f"N{candidate_no}", f"A{n}", n, n)
            for candidate_no in range(600)
            for n in range(1, 51)
        ],
    )
    assert (
        0
        < usage.shuffled_rows
        < {"broadcast": 0.25, "salted": 1.25}[share_join] * len(totals)
    )


def test_strict_and_cleaned_totals_handle_edge_cases_independently(
    spark, tmp_path, share_join
):
    tables = {
        "industry_codes": [{"catcode": "Z5100"}],
        "committees": make_records(
            "cmte_id", ("C50",), ("C50",), ("C51",), (None,), prim_code="Z5100"
        ),
        "individual_gifts": make_records(
            "recip_id real_code amount trans_type",
            ("C50", "A", 10, "15 "),
            ("C50", "B", 30, "15"),  # Counted only in cleaned totals
            ("C51", "A", 10, "15 "),
            (
                "C51",
                "B",
                -10,
                "18L,",
            ),  # Counted only in strict totals, where it nets C51 to zero
            ("N1", None, None, "15 "),
            ("N1", "", 2, "18L,"),
            ("N1", "", 2, "18L,"),
            ("N1", "A", 1, None),
            (None, "A", 1, "15 "),
        ),
        "pac_gifts": make_records(
            "pac_id cid amount trans_type",
            ("C50", "N2", 8, "18L,"),
            ("C51", "N3", 5, "24K"),
        ),
        "transfers": make_records(
            "other_id recip_id real_code amount trans_type",
            (
                "N4",
                "N4",
                "z5100",
                40,
                "24K",
            ),  # Direct contribution as filed, party spending after normalization
            ("N5", "N5", None, 6, "24K"),
            ("N5", "N5", "a", 7, " 24K"),
            (None, "N5", "A", 1, "24K"),
            filer_id="C50",
        ),
    }
    assert_rows(
        cleaned_candidate_totals(spark, write_tables(tmp_path / "odd", **tables)).drop(
            "cycle_year"
        ),
        [
            ("N1", "NAN", 0, 0),
            ("N1", "", 4, None),
            ("N2", "A", 8, None),
            ("N3", "A", None, 5),
            ("N4", "z5100", 40, None),
            ("N4", "A", None, 10),
            ("N4", "B", None, 30),
            ("N5", "NAN", None, 6),
            ("N5", "A", None, 7),
        ],
    )
    assert cleaned_candidate_totals(spark, write_tables(tmp_path / "empty")).isEmpty()


def test_top_industries_ranking_reuses_aggregation_partitioning(
    spark, tmp_path, share_join
):
    data_dir = write_tables(
        tmp_path, **make_party_fanout_tables(candidates=600, industries=50)
    )
    with usage_of(spark) as usage:
        top_industries = top_industries_per_candidate(spark, data_dir).collect()
    expected_ranking = [
        (rank, f"A{n}", n, n / 1275)
        for rank, n in enumerate([50, 49, 48, 47, 46], start=1)
    ]
    assert_rows(
        top_industries,
        [
            (2016, f"N{candidate_no}", *row)
            for candidate_no in range(600)
            for row in expected_ranking
        ],
    )
    assert (
        0
        < usage.shuffled_rows
        < {"broadcast": 0.25, "salted": 1.25}[share_join] * 600 * 50
    )


def test_top_industries_with_ties_refunds_duplicates_and_nulls(
    spark, tmp_path, share_join
):
    tables = make_party_fanout_tables(candidates=1, industries=3)
    tables["committees"] += make_records(
        "cmte_id recip_id", ("C1", "N0"), ("C1", "N1"), (None, "N1")
    )
    tables["individual_gifts"] += make_records(
        "recip_id real_code amount",
        ("C1", "a1", 1),
        ("C1", "a1", 1),
        ("N0", "A2", -2),  # Offsets the party pass-through amount
        ("N0", "", 2),
        ("N0", "B", None),
        ("N0", None, 9),
        ("N0", "z9999", 9),
        ("N1", "A1", -9),
        (None, "A1", 9),
        trans_type="15 ",
    )
    top_industries_df = top_industries_per_candidate(
        spark, write_tables(tmp_path / "odd", **tables), count=2
    )
    assert_rows(
        top_industries_df,
        [(2016, "N0", 1, "A1", 3, 3 / 8), (2016, "N0", 2, "A3", 3, 3 / 8)],
    )
    assert top_industries_per_candidate(
        spark, write_tables(tmp_path / "empty")
    ).isEmpty()


def test_type_filter_keeps_all_rows_when_none_and_no_rows_when_empty(
    spark, example_dir
):
    unfiltered_totals = candidate_industry_totals(
        spark, example_dir, types=None
    ).collect()
    assert sum(row.amount for row in unfiltered_totals) == 2455 + 700 + 7 + 3
    assert candidate_industry_totals(spark, example_dir, types=[]).isEmpty()


def test_net_zero_receipts_do_not_affect_totals(spark, tmp_path):
    contributions = make_records(
        "recip_id real_code amount trans_type",
        ("C52", "E1100", 10, "15 "),
        ("C52", "F2100", -10, "22Y"),
    )
    assert_rows(
        candidate_industry_totals(
            spark, write_extended_example(tmp_path, individual_gifts=contributions)
        ),
        EXAMPLE_TOTALS,
    )


def test_totals_handle_committee_edge_cases(spark, tmp_path):
    committees = make_records(
        "cycle_year cmte_id recip_id prim_code",
        (
            2016,
            "C60",
            None,
            None,
        ),  # The first row has no beneficiary, so no candidate is credited
        (2016, "C60", "N03", None),
        (2016, "C61", "N03", None),  # Classified as a party committee by its second row
        (2016, "C61", "N03", "Z5100"),
        (
            2016,
            "C62",
            "N04",
            "z5100",
        ),  # Lowercase and unlisted codes are not party codes
        (2016, "C62", "N04", "Z5999"),
        (2016, None, "N03", "Z5100"),
        (2014, "C10", "N03", "Z5100"),  # Different cycle
    )
    contributions = make_records(
        "recip_id amount",
        ("C60", 1),
        ("C61", 2),
        ("C62", None),
        (None, 8),
        trans_type="15 ",
    )
    totals_df = candidate_industry_totals(
        spark,
        write_extended_example(
            tmp_path, committees=committees, individual_gifts=contributions
        ),
    )
    assert_rows(totals_df, [*EXAMPLE_TOTALS, (2016, "N04", "NAN", 0)])


def test_reconciliation(spark, example_dir):
    assert_rows(
        tabulation_reconciliation(spark, example_dir),
        [(2016, 2035, 790, 1625, 90, 2735, 280, 2455)],
    )


def test_ledger_is_exported_in_order(spark, example_dir, tmp_path):
    assert_rows(
        party_money.party_committee_ledger(spark, example_dir, str(tmp_path)).drop(
            "cycle_year"
        ),
        [
            ("C50", "both", 1200, 600, 600, 0),
            ("C51", "both", 400, 100, 300, 0),
            ("C52", "only_spends", 0, 90, -90, 90),
            ("C53", "only_receives", 25, 0, 25, 0),
        ],
    )
    assert [row["cmte_id"] for row in read_export(tmp_path)] == [
        "C50",
        "C51",
        "C52",
        "C53",
    ]


def test_largest_table_is_scanned_once_with_pushdown_and_no_slow_operators(
    spark, example_dir, capsys
):
    build_flows(read_disclosures(spark, example_dir).of_cycle(2016)).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    [scan] = [node for node in plan.split("\n\n") if "individual_gifts.parquet" in node]
    assert "In(trans_type" in scan and "EqualTo(cycle_year,2016)" in scan
    assert (
        "struct<cycle_year:int,recip_id:string,real_code:string,amount:decimal(18,2),trans_type:string>"
        in scan
    )
    assert not any(
        operator in plan
        for operator in ("Python", "Cartesian", "NestedLoop", "SinglePartition")
    )


def test_totals_are_unchanged_with_auto_broadcast_disabled(
    spark, example_dir, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    assert_rows(tabulate(read_disclosures(spark, example_dir)), EXAMPLE_TOTALS)


def test_multi_cycle_ids_rejects_start_year_before_first_cycle(spark, example_dir):
    with pytest.raises(ValueError, match="1988"):
        multi_cycle_ids(spark, example_dir, earliest=1988)
    assert multi_cycle_ids(spark, example_dir, earliest=2018).isEmpty()
