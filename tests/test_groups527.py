from fundtrail.plans.groups527 import industry_attribution_527, near_name_matches_527
from tests.brute_force import edit_distance
from tests.compare import assert_rows, run_reference_sql
from tests.tables import read_rows, make_records, write_tables


def test_fuzzy_match_suggests_closest_registered_name(spark, any_dir):
    groups = {
        group.name_key: group for group in run_reference_sql("groups_by_name", any_dir)
    }
    payments = {}
    for row in read_rows(any_dir, "org527_expenditures"):
        payments.setdefault(
            (row["committee_name"] or "").strip(" ").upper(), []
        ).append(row["amount"] or 0)

    expected = []
    for name in payments.keys() - groups.keys() - {""}:
        distance, _, key = min(
            (edit_distance(name, key), group.row_no, key)
            for key, group in groups.items()
        )
        match = (
            (key, groups[key].committee_id, distance)
            if distance <= 2
            else (None, None, None)
        )
        expected.append((name, len(payments[name]), sum(payments[name]), *match))
    assert_rows(near_name_matches_527(spark, any_dir), expected)


def test_handles_duplicate_names_ties_and_zero_net_receipts(spark, tmp_path):
    # The group names are fictional.
    groups = [
        ("02", "Oak Fund"),
        ("01", " OAK FUND"),
        ("03", "Oat Fund"),
        (None, "Elm League"),
    ]
    receipts = [
        ("02", "a", 30),
        ("02", None, 10),
        ("2", "B", 99),
        ("03", "A", 5),
        ("03", "B", -5),
    ]
    payments = {
        "oak fund ": 100,
        "Oat Fund": 7,
        "Elm League": 1,
        "Oar Fund": None,
        "Far Off": 2,
        " ": 9,
        None: 9,
    }
    data_dir = write_tables(
        tmp_path,
        org527_committees=make_records("committee_id committee_name", *groups),
        org527_receipts=make_records("committee_id industry amount", *receipts),
        org527_expenditures=make_records(
            "committee_name amount",
            *payments.items(),
            candidate_id="N1",
            expenditure_code="C10"
        ),
    )
    assert_rows(
        industry_attribution_527(spark, data_dir),
        [("N1", "A", 75), ("N1", "NAN", 25), ("N1", "untraced", 8)],
    )
    assert_rows(
        near_name_matches_527(spark, data_dir),
        [("OAR FUND", 1, 0, "OAK FUND", "02", 1), ("FAR OFF", 1, 2, None, None, None)],
    )
