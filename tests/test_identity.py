"""Record linkage tests. All people, addresses and organizations here are fictional."""

from pyspark.sql import functions as F

from fundtrail.operators.frames import create_local_df
from fundtrail.plans.donor_identity import link_donors
from fundtrail.plans.organization_identity import (
    link_organizations,
    organization_name_linkage,
)
from fundtrail.sources.tables import read_table
from tests.compare import assert_rows
from tests.tables import make_df, read_rows, make_records


def test_links_each_gift_to_expected_person(spark):
    cases = [
        (("a1 ", "VELDOR, JOHN", "M", "11111", "Acme"), "a1 ", "own_id"),
        (("a1A", "VELDOR, JOAN", "F", "11111", "Retired"), "a1A", "own_id"),
        (("a1B", "VELDOR, JOHN JR", "M", "11111", "Bolt"), "a1B", "own_id"),
        (
            ("b2 ", "Veldor, John Q", "M", "22222", "ACME, INC"),
            "a1 ",
            "merged_id",
        ),  # new ZIP code, same employer
        (
            ("c3 ", "VELDOR, JOAN", "F", "33333", "Retired"),
            "c3 ",
            "own_id",
        ),  # "Retired" is not an employer match
        (("d4 ", "ORVESK, PAT", "M", "44444", "Mill"), "d4 ", "own_id"),
        (
            ("d4A", "ORVESK, PAT", "M", "44444", "Dock"),
            "d4A",
            "own_id",
        ),  # same name and household, different person
        ((None, "VELDOR, JOAN", "F", "111112222", None), "a1A", "name_and_zip"),
        (("   ", "Véldor, John Jr.", "M", "11111", None), "a1B", "name_and_zip"),
        ((None, "VEDLOR, JOHN", "M", "22222", None), "a1 ", "near_name_and_zip"),
        ((None, "VELDOR, JON", "M", "11111", None), "a1 ", "near_name_and_zip"),
        ((None, "ORVESK, PAT", "M", "44444", "Dock"), "d4A", "name_and_employer"),
        ((None, "VELDOR, JOHN", "M", None, None), "a1 ", "name_and_state"),
        (
            (None, "VELDOR, JOAN", "F", None, None),
            None,
            "unidentified",
        ),  # ambiguous: matches two people
        ((None, "ANONYMOUS", None, "11111", None), None, "unidentified"),
        ((None, None, None, None, None), None, "unidentified"),
    ]
    new_donor_rows = [
        (None, "ULBREN, SAM", "M", "55555", None),
        (None, "Ulbren, Sam", None, "55555", "Mill"),
    ]
    input_rows = [case[0] for case in cases] + new_donor_rows
    gifts = make_records(
        "contrib_id contrib gender zip_code employer", *input_rows, state_code="CA"
    )

    linked_df = link_donors(make_df(spark, "individual_gifts", gifts))
    linked_rows = (
        linked_df.orderBy("row_no").select("person_id", "matched_by").collect()
    )
    assert linked_rows[: len(cases)] == [case[1:] for case in cases]
    assert (
        linked_rows[-1] == linked_rows[-2]
        and linked_rows[-1].matched_by == "new_person"
    )


def test_separates_conflicting_same_name_donors_and_merges_typo_at_same_address(spark):
    expected_clusters = [
        [
            ("a1 ", "ULBREN, SAM MR", "M", "1 Elm", "11111", None),
            (None, "ULBREN, SAM", None, None, "11111", None),
        ],
        [
            (None, "ULBREN, SAM MRS", "F", "1 Elm", "11111", None),
            (None, "ULBREN, SAM MRS", None, None, "11111", None),
        ],
        [(None, "ORVESK, PAT A", "M", "2 Oak", "22222", None)],
        [(None, "ORVESK, PAT B", "F", "2 Oak", "22222", None)],
        [
            ("b1 ", "VELDOR, ANA", "F", "3 Ash", "33333", "Mill"),
            ("b2 ", "VELDOR, ANNA", "F", "3 Ash", "33333", "Mill"),
        ],
        [
            ("c1 ", "SMITH, JOHN A", "M", "4 Fir", "44444", "Dock"),
            ("c4 ", "SMITH, JOHN A", "M", None, None, "Dock"),
        ],
        [("c2 ", "SMITH, JOHN B", "M", "5 Yew", "55555", "Dock")],
        [("d1 ", "TARNEK, LEE A", "M", None, "66666", None)],
        [
            ("d2 ", "TARNEK, LEE", "M", None, "66666", "Forge")
        ],  # matches d1 and d3; must not merge them transitively
        [("d3 ", "TARNEK, LEE B", "M", None, "77777", "Forge")],
    ]
    input_rows = [
        (*gift, str(cluster_id))
        for cluster_id, gifts in enumerate(expected_clusters)
        for gift in gifts
    ]
    gifts = make_records(
        "contrib_id contrib gender street zip_code employer microfilm",
        *input_rows,
        state_code="CA"
    )
    pairs = (
        link_donors(make_df(spark, "individual_gifts", gifts))
        .select("microfilm", "person_id")
        .distinct()
        .collect()
    )
    assert (
        len(pairs)
        == len({person_id for _, person_id in pairs if person_id})
        == len(expected_clusters)
    )


def test_masked_donor_ids_are_recovered(spark, data_dir):
    gifts = read_table(spark, data_dir, "individual_gifts").withColumn(
        "true_id", F.col("contrib_id")
    )
    masked_df = gifts.withColumn(
        "contrib_id", F.when(F.col("row_no") % 7 != 0, F.col("contrib_id"))
    )
    linked_rows = (
        link_donors(masked_df)
        .select("contrib_id", "true_id", "person_id", "matched_by")
        .collect()
    )
    assert len(linked_rows) == gifts.count()

    person_ids = {
        row.contrib_id: row.person_id
        for row in linked_rows
        if row.matched_by in ("own_id", "merged_id")
    }
    masked_rows = [
        row
        for row in linked_rows
        if row.contrib_id is None and row.true_id in person_ids
    ]
    num_correct = sum(row.person_id == person_ids[row.true_id] for row in masked_rows)
    num_matched = sum(
        row.matched_by not in ("new_person", "unidentified") for row in masked_rows
    )
    assert (
        len(masked_rows) > 1000
        and num_correct >= 0.97 * len(masked_rows)
        and num_correct >= 0.995 * num_matched
    )
    household_members = {
        (donor_id[:-1], person_id) for donor_id, person_id in person_ids.items()
    }
    assert len(household_members) == len(person_ids)


def test_organization_name_variants_resolve_to_canonical_name(spark):
    cases = {
        "Kelwick Timber Works": (50, "KELWICK TIMBER WORKS", "same_name"),
        "The Kélwick Timber Works, Inc.": (2, "KELWICK TIMBER WORKS", "same_words"),
        "Kelwick Timber Works|Branch": (1, "KELWICK TIMBER WORKS", "same_words"),
        "Kelwik Timber Works": (1, "KELWICK TIMBER WORKS", "typo"),
        "Kelwick": (40, "KELWICK TIMBER WORKS", "shortened"),
        "Ostrava Glass Works": (20, "OSTRAVA", "shortened"),
        "Ostrava": (
            40,
            "OSTRAVA",
            "same_name",
        ),  # the most frequent spelling is the canonical name
        "Dunmere Bank": (
            1000,
            "DUNMERE BANK",
            "same_name",
        ),  # far too frequent to be a short form
        "Dunmere Bank Tellers Union": (1, "DUNMERE BANK TELLERS UNION", "same_name"),
        "Norsel Rail": (9, "NORSEL RAIL", "same_name"),
        "Norsel Mail": (9, "NORSEL MAIL", "same_name"),  # too frequent to be a typo
        "Norsel": (1, "NORSEL", "same_name"),  # ambiguous: matches both names above
        "Welders Local 11": (30, "WELDERS LOCAL 11", "same_name"),
        "Welders Local 12": (1, "WELDERS LOCAL 12", "same_name"),
    }
    names = [name for name, (count, *_) in cases.items() for _ in range(count)] + [
        "Retired",
        " ",
        None,
    ]
    mentions = create_local_df(
        spark, [("employer", name) for name in names], "source string, name string"
    )
    assert_rows(
        link_organizations(mentions).select(
            "name_key", "mentions", "organization", "matched_by"
        ),
        [(name.upper(), *expected) for name, expected in cases.items()],
    )


def test_linked_employers_match_manually_labeled_organizations(spark, data_dir):
    rows = organization_name_linkage(spark, data_dir).collect()
    assert {row.source for row in rows} == {
        "employer",
        "pac_sponsor",
        "contributor_527",
        "lobbying_client",
    }
    org_by_name = {row.name_key: row.organization for row in rows}

    labeled_gifts = [
        gift
        for gift in read_rows(data_dir, "individual_gifts")
        if gift["employer"] and gift["org_name"]
    ]
    pairs = {
        (gift["employer"].strip(" ").upper(), gift["org_name"].strip(" ").upper())
        for gift in labeled_gifts
    }
    labels = {label for _, label in pairs if label in org_by_name}
    variants = [
        (employer, label)
        for employer, label in pairs
        if employer != label and label in labels
    ]
    assert len(variants) > 100
    assert sum(
        org_by_name.get(employer) == org_by_name[label] for employer, label in variants
    ) >= 0.95 * len(variants)
    assert len({org_by_name[label] for label in labels}) == len(labels)
