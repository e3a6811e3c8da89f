"""Test each tabulation step against hand-calculated results for the example cycle."""

import pytest

from fundtrail.catalog import discover_jobs
from fundtrail.plans.groups527 import candidate_527_totals
from tests.compare import assert_rows
from tests.tables import make_records, write_tables

# Expected rows for each job, excluding the cycle_year column.
EXPECTED_RESULTS = {
    "party_committees": [
        ("C50", None, None, "Z5100", False),
        ("C51", None, None, "Z5200", False),
        ("C52", None, None, "Z5200", False),
        ("C53", None, None, "Z5100", False),
    ],
    "unresolved_transfer_report": [(8, 1, 2, 25, 13 + 17)],
    "routing_summary": [
        ("pac_gifts", "direct", 3, 1000 + 500 + 30),
        ("pac_gifts", "outflow", 2, 400 + 90),
        ("pac_gifts", "no_key", 1, 11),
        ("pac_gifts", "other_type", 1, 700),
        ("transfers", "direct", 2, 50 + 70),
        ("transfers", "outflow", 1, 100),
        ("transfers", "receipt", 1, 300),
        ("transfers", "both", 1, 200),
        ("transfers", "no_key", 1, 19),
        ("transfers", "unresolved", 2, 13 + 17),
        ("individual_gifts", "direct", 6, 250 - 50 + 40 + 60 + 80 + 5),
        ("individual_gifts", "receipt", 3, 900 + 200 + 25),
        ("individual_gifts", "other_type", 2, 7 + 3),
    ],
    "direct_totals": [
        ("N01", "E1100", 1000, 70, 0, 1070),
        ("N01", "e1100", 0, 50, 0, 50),
        ("N01", "F2100", 0, 0, 200, 200),
        ("N02", "E1100", 500, 0, 0, 500),
        ("N03", "NAN", 30, 0, 0, 30),
        ("N03", "Z9999", 0, 0, 5, 5),
        ("C02", "H1100", 0, 0, 40, 40),
        ("C03", "H1100", 0, 0, 60, 60),
        ("C10", "E1100", 0, 0, 80, 80),
    ],
    "party_outflows": [
        ("C50", "N01", 1, 400),
        ("C50", "C51", 1, 200),
        ("C51", "N02", 1, 100),
        ("C52", "N01", 1, 90),
    ],
    "recipient_outflow_matrix": [
        ("N01", ["C50", "C52"], [400, 90], 490, "C50"),
        ("N02", ["C51"], [100], 100, "C51"),
        ("C51", ["C50"], [200], 200, "C50"),
    ],
    "party_receipt_shares": [
        ("C50", "E1100", 300, 0.25),
        ("C50", "F2100", 900, 0.75),
        ("C51", "H1100", 200, 0.5),
        ("C51", "Z5100", 200, 0.5),
        ("C53", "F2100", 25, 1),
    ],
    "unmatched_committees": [("C52", "only_spends", 90), ("C53", "only_receives", 25)],
    "pass_through_totals": [
        ("N01", "E1100", 1, 400 * 0.25),
        ("N01", "F2100", 1, 400 * 0.75),
        ("C51", "E1100", 1, 200 * 0.25),
        ("C51", "F2100", 1, 200 * 0.75),
        ("N02", "H1100", 1, 100 * 0.5),
        ("N02", "Z5100", 1, 100 * 0.5),
    ],
    "recipient_industry_totals": [
        ("N01", "E1100", 1070 + 100),
        ("N01", "e1100", 50),
        ("N01", "F2100", 200 + 300),
        ("N02", "E1100", 500),
        ("N02", "H1100", 50),
        ("N02", "Z5100", 50),
        ("N03", "NAN", 30),
        ("N03", "Z9999", 5),
        ("C02", "H1100", 40),
        ("C03", "H1100", 60),
        ("C10", "E1100", 80),
        ("C51", "E1100", 50),
        ("C51", "F2100", 150),
    ],
    "recipient_rollup_audit": [
        ("N01", False, "N01", "own", 1070 + 50 + 200, 400),
        ("N02", False, "N02", "own", 500, 100),
        ("N03", False, "N03", "own", 30 + 5, 0),
        ("C02", True, "N02", "credited", 40, 0),
        ("C03", True, "N02", "credited", 60, 0),
        ("C10", True, None, "dropped", 80, 0),
        ("C51", True, None, "dropped", 0, 200),
    ],
    "district_industry_report": [
        ("CA01", "E1100", 2, 1170 + 500),
        ("CA01", "e1100", 1, 50),
        ("CA01", "F2100", 1, 500),
        ("CA01", "H1100", 1, 50 + 40 + 60),
        ("CA01", "Z5100", 1, 50),
        ("NY02", "NAN", 1, 30),
        ("NY02", "Z9999", 1, 5),
    ],
    "sanity_total": [(3, 2455, 50 + 5, 2400)],
    "support_oppose_totals": [
        ("N01", 1490 + 150 + 200, 0, 1840),
        ("N02", 500 + 100, 700, -100),
        ("N03", 30 + 19 + 5, 0, 54),
        ("C02", 40, 0, 40),
        ("C03", 60, 0, 60),
        ("C10", 80, 0, 80),
        ("C50", 300 + 900, 0, 1200),
        ("C51", 200 + 200, 0, 400),
        ("C53", 25, 0, 25),
    ],
    "type_policy_totals": [
        ("pac_gifts", "support", 6, 2031),
        ("pac_gifts", "comparison", 6, 2031),
        ("pac_gifts", "oppose", 1, 700),
        ("pac_gifts", "loan", 0, 0),
        ("pac_gifts", "unfiltered", 7, 2731),
        ("transfers", "support", 8, 769),
        ("transfers", "comparison", 8, 769),
        ("transfers", "oppose", 0, 0),
        ("transfers", "loan", 0, 0),
        ("transfers", "unfiltered", 8, 769),
        ("individual_gifts", "support", 9, 1510),
        ("individual_gifts", "comparison", 9, 1510),
        ("individual_gifts", "oppose", 0, 0),
        ("individual_gifts", "loan", 0, 0),
        ("individual_gifts", "unfiltered", 11, 1520),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_expected_rows(spark, example_dir, name):
    assert_rows(
        discover_jobs()[name](spark, example_dir),
        [(2016, *row) for row in EXPECTED_RESULTS[name]],
    )


def test_527_spending_is_attributed_to_first_committee_with_matching_name(
    spark, tmp_path
):
    committees = make_records(
        "committee_name industry",
        ("Oil Fund", "e1100"),
        ("OIL FUND", "F1"),
        ("Hall", None),
        ("", "H1"),
    )
    expenditures = make_records(
        "committee_name candidate_id expenditure_code amount",
        (" oil fund ", "N01", "C10", 100),
        (" oil fund ", "N01", "C10", 100),
        ("Oil Fund", "N01", "R50", None),
        ("Hall", "N02", "R00", 7),
        (
            "Oil  Fund",
            "N01",
            "C10",
            1,
        ),  # This row and those below are excluded from the totals
        ("Oil Fund", "N01", "c10", 2),
        ("Oil Fund", None, "C10", 4),
        ("", "N01", "C10", 8),
    )
    data_dir = write_tables(
        tmp_path, org527_committees=committees, org527_expenditures=expenditures
    )
    assert_rows(
        candidate_527_totals(spark, data_dir),
        [("N01", "E1100", 3, 200), ("N02", "NAN", 1, 7)],
    )
