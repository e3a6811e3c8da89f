import math
from collections import defaultdict
from decimal import Decimal

from fundtrail.plans.estimates import (
    QUANTILES,
    approx_distinct_donors,
    approx_gift_quantiles,
)
from tests.compare import run_reference_sql
from tests.tables import make_records, write_tables


def test_approx_donor_counts_for_small_groups(spark, any_dir):
    donors_by_group = defaultdict(list)
    for gift in run_reference_sql("candidate_gifts", any_dir):
        if gift.donor and (gift.amount or 0) > 0:
            donors_by_group[gift.candidate_id, gift.cycle_year].append(gift.donor)
            donors_by_group[gift.candidate_id, None].append(gift.donor)

    rows = approx_distinct_donors(spark, any_dir).collect()
    assert {row[:2]: row.gifts for row in rows} == {
        key: len(donors) for key, donors in donors_by_group.items()
    }
    for row in rows:
        exact_count = len(set(donors_by_group[row[:2]]))
        assert abs(row.donors_estimate - exact_count) <= max(1, 0.05 * exact_count)


def test_estimates_stay_within_tolerance_beyond_sketch_capacity(spark, tmp_path):
    gifts = [
        {
            "cycle_year": 2014 + n % 2 * 2,
            "contrib_id": f"d{n % 20_001}",
            "amount": n * 7919 % 30_011 + 1,
        }
        | {"recip_id": "N1", "trans_type": "15 "}
        for n in range(60_000)
    ]
    data_dir = write_tables(tmp_path, individual_gifts=gifts)

    estimates = approx_distinct_donors(spark, data_dir).collect()
    assert {row.cycle_year for row in estimates} == {2014, 2016, None}
    assert all(abs(row.donors_estimate - 20_001) < 0.05 * 20_001 for row in estimates)

    quantiles = approx_gift_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in quantiles) == [
        (2014, "NAN", 30_000),
        (2016, "NAN", 30_000),
    ]
    for row in quantiles:
        amounts = [
            gift["amount"] for gift in gifts if gift["cycle_year"] == row.cycle_year
        ]
        for name, probability in QUANTILES.items():
            estimate = row[name]
            assert estimate in amounts
            assert sum(amount < estimate for amount in amounts) <= math.ceil(
                (probability + 0.005) * row.gifts
            )
            assert sum(amount <= estimate for amount in amounts) >= math.floor(
                (probability - 0.005) * row.gifts
            )


def test_quantiles_preserve_amounts_beyond_double_precision(spark, tmp_path):
    amounts = {
        "A": Decimal("1234567890123456.78"),
        "B": Decimal("9999999999999999.99"),
        "C": Decimal("0.07"),
    }
    data_dir = write_tables(
        tmp_path,
        individual_gifts=make_records(
            "real_code amount", *amounts.items(), trans_type="15 "
        ),
    )
    assert (
        dict(approx_gift_quantiles(spark, data_dir).select("industry", "p90").collect())
        == amounts
    )
