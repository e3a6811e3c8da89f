from collections import Counter

from fundtrail.plain_sql import load_sql
from fundtrail.plans.double_counting import double_reported_transfers, refund_matching
from fundtrail.plans.transfers import (
    read_directed_transfers,
    resolve_transfers,
    transfer_audit_sample,
)
from fundtrail.schemas import TABLE_SCHEMAS
from tests.compare import assert_rows, connect, read_export
from tests.tables import make_records, write_tables


def test_each_direction_rule(spark, example_dir):
    assert_rows(
        read_directed_transfers(spark, example_dir).select(
            "row_no", "rule", "filer_is_donor", "donor_id"
        ),
        [
            (1, "missing_id", None, None),
            (2, "filer_is_recipient", False, "C10"),
            (3, "other_is_recipient", True, "C50"),
            (4, "other_is_candidacy", True, "C10"),
            (5, "other_is_committee", True, "C51"),
            (6, "filer_is_committee", False, "C10"),
            (7, "no_match", None, None),
            (8, "other_is_candidacy", True, "C10"),
        ],
    )


def test_resolve_transfers_logs_unresolved_and_exports_sample_with_replacement(
    spark, example_dir, tmp_path, reported
):
    assert resolve_transfers(spark, example_dir, output_dir=str(tmp_path)).count() == 6
    assert "2 of 8 transfers (25.00%, $30.00) have no known direction" in reported.text
    sample_counts = Counter(row["row_no"] for row in read_export(tmp_path))
    assert sample_counts.total() == 300 and set(sample_counts) == set("234568")
    assert all(25 <= count <= 75 for count in sample_counts.values())


def test_resolve_transfers_does_not_log_unresolved_when_quiet(
    spark, example_dir, reported
):
    resolve_transfers(spark, example_dir, quiet=True)
    assert "no known direction" not in reported.text


def test_audit_sample_is_uniform_over_each_cycle(spark, any_dir, tmp_path):
    columns = "cycle_year, row_no, donor_id, recip_id, amount, filer_is_donor"
    resolved_rows = (
        connect(any_dir)
        .execute(f"SELECT {columns} FROM ({load_sql('resolve_transfers')})")
        .fetchall()
    )
    sample = transfer_audit_sample(
        spark, any_dir, seed=7, output_dir=str(tmp_path)
    ).collect()

    assert {(row.cycle_year, *row[2:]) for row in sample} <= set(resolved_rows)
    for year in {row[0] for row in resolved_rows}:
        population = sorted(row[1] for row in resolved_rows if row[0] == year)
        cycle_sample = [row for row in sample if row.cycle_year == year]
        assert sorted(row.draw_no for row in cycle_sample) == list(range(1, 301))
        for rank, row_no in enumerate(population):
            assert (
                abs(
                    sum(row.row_no < row_no for row in cycle_sample) / 300
                    - rank / len(population)
                )
                < 0.15
            )
    assert set(TABLE_SCHEMAS["transfers"].names) < set(read_export(tmp_path)[0])


def test_recipient_filing_matches_nearest_donor_filing_by_date(spark, tmp_path):
    transfers = make_records(
        "filer_id other_id trans_date amount",
        ("CA", "CB", "03/15/2016", 10),
        ("CA", "CB", "03/05/2016", 10),
        (
            "CB",
            "CA",
            "03/10/2016",
            10,
        ),  # Five days from both donor filings; the lower row_no breaks the tie
        ("CB", "CA", "04/14/2016", 10),  # Exactly at the 30-day limit
        ("CB", "CA", "04/15/2016", 10),
        ("CB", "CA", "02/30/2016", 10),
        ("CA", "CB", "03/10/2016", None),
        ("CB", "CA", "03/10/2016", None),
        recip_id="CB",
        trans_type="24K",
    )
    pairs_df = double_reported_transfers(
        spark, write_tables(tmp_path, transfers=transfers)
    )
    assert_rows(
        pairs_df.select("row_no", "donor_row_no", "lag_days"), [(3, 1, -5), (4, 1, 30)]
    )


def test_refund_matches_latest_contribution_on_or_before_refund_date(spark, tmp_path):
    contributions = make_records(
        "contrib_id trans_date amount trans_type",
        ("a", "01/10/2016", 10, "15 "),
        ("a", "01/10/2016", 20, "15 "),
        ("a", "01/10/2016", -5, "22Y"),
        ("a", "01/09/2016", -5, "22Y"),
        ("a", None, -5, "22Y"),
        ("  ", "01/01/2016", 10, "15 "),
        ("  ", "01/02/2016", -5, "22Y"),
        recip_id="N1",
    )
    matches_df = refund_matching(
        spark, write_tables(tmp_path, individual_gifts=contributions)
    )
    assert_rows(
        matches_df.select("row_no", "gift_row_no", "days_after"),
        [(3, 2, 0), (4, None, None), (5, None, None), (7, None, None)],
    )
