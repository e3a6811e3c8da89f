"""Test the filing jobs on edge-case documents and against reference results from an independent XML parser."""

import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import takewhile
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest
from pyspark.sql import functions as F

from fundtrail.codes import SUPPORT_TYPES
from fundtrail.functions.values import plain_year
from fundtrail.plans import filings, lobbying
from fundtrail.sources.filings import read_filing_folders, read_filings
from tests.compare import assert_rows, read_export, run_reference_sql
from tests.tables import make_df, read_rows, make_records, write_tables

# Synthetic documents, several deliberately malformed: (raw bytes, is well-formed, income text, parsed income).
DOCUMENTS = [
    (b"<R><income> 5.00\n</income></R>", True, "5.00", 5),
    (b"<R><income/></R>", True, "", None),
    (
        b"<R><n><income>9</income></n><Income>8</Income><!-- <income>7</income> --></R>",
        True,
        None,
        None,
    ),
    (b'<Q><income estimated="Y">1</income><income>2</income></Q>', True, "1", 1),
    (b"<R><income><![CDATA[1]]>&#48;<x>3</x>4</income></R>", True, "10", 10),
    (b"<R><income>$5,000</income></R>", True, "$5,000", None),
    ("<R><income>é</income></R>".encode("utf-16"), True, "é", None),
    ("<R><income>3</income></R>".encode("utf-8-sig"), True, "3", 3),
    ("<R><income>3</income></R>".encode("utf-16")[:-1], False, None, None),
    (b"<R><income>\xe9</income></R>", False, None, None),
    (b"<R><income>3</R>", False, None, None),
    (b"<R><income>3</income></R><R/>", False, None, None),
    (b"", False, None, None),
]


def get_child_elements(element, tag=None):
    return [
        node
        for node in element.childNodes
        if isinstance(node, minidom.Element) and tag in (None, node.tagName)
    ]


def text_of(element):
    leading_nodes = takewhile(
        lambda node: not isinstance(node, minidom.Element), element.childNodes
    )
    return "".join(
        node.data for node in leading_nodes if isinstance(node, minidom.Text)
    ).strip(" \t\r\n")


def get_field_text(element, tag):
    return next(map(text_of, get_child_elements(element, tag)), None) or None


def parse_amount(element, tag):
    text = get_field_text(element, tag) or ""
    return (
        Decimal(text) if re.fullmatch(r"-?[0-9]{1,16}(\.[0-9]{1,2})?", text) else None
    )


def parse_year(root):
    text = get_field_text(root, "reportYear") or ""
    return int(text) if re.fullmatch("[0-9]{4}", text) else None


def get_activities(root):
    return [
        activity
        for group in get_child_elements(root, "activities")[:1]
        for activity in get_child_elements(group, "activity")
    ]


@pytest.fixture(scope="module")
def roots(any_dir):
    """Map each filing path to its XML root (None if malformed), ordered so that superseded filings come first."""
    files = sorted(
        read_rows(any_dir, "lobbying_filings"),
        key=lambda row: row["file_path"],
        reverse=True,
    )
    roots_by_path = {}
    for row in sorted(files, key=lambda row: row["received_at"]):
        if (
            row["file_path"].count("/") == 1
            and ".xml" in row["file_path"].split("/")[1]
        ):
            try:
                roots_by_path[row["file_path"]] = minidom.parseString(
                    row["raw_bytes"]
                ).documentElement
            except ExpatError:
                roots_by_path[row["file_path"]] = None
    return roots_by_path


@pytest.fixture(scope="module")
def reports_by_client(roots):
    latest_reports = {}
    for root in filter(None, roots.values()):
        key = [
            parse_year(root),
            *(
                get_field_text(root, tag)
                for tag in ("clientName", "registrantId", "reportQuarter")
            ),
        ]
        if all(key):
            latest_reports[key[0], key[1].upper(), key[2], key[3]] = root
    grouped = defaultdict(list)
    for key, root in latest_reports.items():
        grouped[key[:2]].append(root)
    return grouped


def test_income_scan_handles_edge_case_documents_and_paths(spark, tmp_path):
    (tmp_path / "Q1 2016" / "old").mkdir(parents=True)
    (tmp_path / "Q2").mkdir()
    for index, (document, *_) in enumerate(DOCUMENTS):
        (tmp_path / "Q1 2016" / f"{index}.xml").write_bytes(document)
    for path in (
        "Q2/copy.xml.bak",
        "Q1 2016/old/deep.xml",
        "Q1 2016/note.txt",
        "Q1 2016/loud.XML",
        "top.xml",
    ):
        (tmp_path / path).write_bytes(b"<R/>")

    expected = [
        (f"Q1 2016/{index}.xml", *outcome)
        for index, (_, *outcome) in enumerate(DOCUMENTS)
    ]
    assert_rows(
        filings.scan_income(read_filing_folders(spark, str(tmp_path), ["Q1 2016"])),
        expected,
    )
    full_scan_df = filings.lobbying_income_scan(spark, str(tmp_path))
    assert_rows(full_scan_df, [*expected, ("Q2/copy.xml.bak", True, None, None)])


def test_income_scan(spark, any_dir, roots):
    expected = [
        (
            (
                path,
                True,
                next(map(text_of, get_child_elements(root, "income")), None),
                parse_amount(root, "income"),
            )
            if root
            else (path, False, None, None)
        )
        for path, root in roots.items()
    ]
    assert_rows(filings.lobbying_income_scan(spark, any_dir), expected)


def test_tag_census(spark, any_dir, roots):
    def get_tag_paths(element, prefix=""):
        path = prefix + element.tagName
        return [
            path,
            *(
                subpath
                for child in get_child_elements(element)
                for subpath in get_tag_paths(child, f"{path}/")
            ),
        ]

    paths_per_filing = [get_tag_paths(root) for root in roots.values() if root]
    occurrences = Counter(path for paths in paths_per_filing for path in paths)
    filing_counts = Counter(path for paths in paths_per_filing for path in set(paths))
    expected = [
        (path, path.count("/") + 1, filing_counts[path], count)
        for path, count in occurrences.items()
    ]
    assert_rows(filings.filing_tag_census(spark, any_dir), expected)


def test_flattens_filings_and_exports_malformed_paths(spark, any_dir, roots, tmp_path):
    expected = [
        (
            path,
            root.tagName,
            get_field_text(root, "registrantId"),
            get_field_text(root, "registrantName"),
            get_field_text(root, "clientName"),
            parse_year(root),
            get_field_text(root, "reportQuarter"),
            parse_amount(root, "income"),
            parse_amount(root, "expenses"),
            get_field_text(root, "amended") == "Y",
            len(get_activities(root)),
        )
        for path, root in roots.items()
        if root
    ]
    assert_rows(
        filings.flatten_filings(spark, any_dir, output_dir=str(tmp_path)), expected
    )
    malformed_paths = {row["file_path"] for row in read_export(tmp_path / "malformed")}
    assert malformed_paths == {path for path, root in roots.items() if root is None}


def test_flatten_filings_accepts_custom_fields(spark, tmp_path):
    documents = make_records(
        "file_path raw_bytes",
        ("q/1.xml", b"<any><year>2004</year><firm> Oak </firm></any>"),
    )
    fields = [
        filings.Field("firm", "firm"),
        filings.Field("report_year", "year", plain_year),
    ]
    flat_df = filings.flatten_filings(
        spark, write_tables(tmp_path, lobbying_filings=documents), fields
    )
    assert_rows(flat_df, [("q/1.xml", "Oak", 2004, 0)])


def test_schema_inference_is_lossless(spark):
    documents = make_records(
        "file_path raw_bytes",
        (
            "q/1.xml",
            b"<a><firmId>007</firmId><fee>1</fee><year>2016</year><list><who>x</who><who>y</who></list></a>",
        ),
        ("q/2.xml", b"<b><firmId>8</firmId><fee>2.5</fee><Fee>none</Fee><year/></b>"),
        ("q/3.xml", b"<a><broken></a>"),
    )
    flat_df = filings.flatten_without_schema(
        make_df(spark, "lobbying_filings", documents)
    )
    assert flat_df.dtypes == [
        ("file_path", "string"),
        ("root_tag", "string"),
        ("fee", "decimal(18,2)"),
        ("firm_id", "string"),
        ("year", "bigint"),
        ("fee__2", "string"),
        ("list_count", "int"),
        ("list_who", "array<string>"),
    ]
    assert_rows(
        flat_df,
        [
            ("q/1.xml", "a", 1, "007", 2016, None, 1, ["x", "y"]),
            ("q/2.xml", "b", Decimal("2.5"), "8", None, "none", 0, []),
        ],
    )


def test_client_totals(spark, any_dir, reports_by_client):
    expected = [
        (
            *client_key,
            len(reports),
            len({get_field_text(root, "registrantId") for root in reports}),
            sum(parse_amount(root, "income") is None for root in reports),
            *(
                sum(parse_amount(root, tag) or 0 for root in reports)
                for tag in ("income", "expenses")
            ),
        )
        for client_key, reports in reports_by_client.items()
    ]
    assert_rows(lobbying.lobbying_client_totals(spark, any_dir), expected)


def test_client_totals_use_latest_version_even_without_income(spark, tmp_path):
    def make_report(quarter, client, income):
        key_xml = f"<registrantId>1</registrantId><reportYear>2016</reportYear><reportQuarter>{quarter}</reportQuarter>"
        return f"<report>{key_xml}<clientName>{client}</clientName><income>{income}</income></report>".encode()

    earlier = datetime(2016, 1, 1)
    later = datetime(2016, 1, 1, microsecond=1)
    versions = make_records(
        "file_path received_at raw_bytes",
        ("q/a.xml", earlier, make_report("Q1", "Acme", 100)),
        ("q/b.xml", later, make_report("Q1", "ACME", "")),
        ("q/d.xml", earlier, make_report("Q2", "Acme", 20)),
        ("q/c.xml", earlier, make_report("Q2", "Acme", 3)),
        ("q/e.xml", later, make_report("", "Acme", 4000)),
    )
    totals_df = lobbying.lobbying_client_totals(
        spark, write_tables(tmp_path, lobbying_filings=versions)
    )
    assert_rows(totals_df, [(2016, "ACME", 2, 1, 1, 3, 0)])


def test_issue_totals(spark, any_dir, reports_by_client):
    allocations = defaultdict(list)
    clients = defaultdict(set)
    lobbyists = defaultdict(set)
    for (year, client), reports in reports_by_client.items():
        for root in reports:
            coded_activities = [
                (code.upper(), element)
                for element in get_activities(root)
                if (code := get_field_text(element, "issueCode"))
            ]
            for code, activity in coded_activities:
                lobbyists[year, code] |= {
                    text_of(name).upper()
                    for name in get_child_elements(activity, "lobbyist")
                } - {""}
            for code in dict(coded_activities):
                allocations[year, code].append(
                    (parse_amount(root, "income") or 0)
                    / Decimal(len(dict(coded_activities)))
                )
                clients[year, code].add(client)
    expected = [
        (
            *key,
            len(allocations[key]),
            len(clients[key]),
            len(lobbyists[key]),
            sum(allocations[key]),
        )
        for key in allocations
    ]
    assert_rows(lobbying.lobbying_issue_totals(spark, any_dir), expected)


def test_joins_lobbying_and_contribution_totals(spark, any_dir, reports_by_client):
    sponsors = {
        (row.cycle_year, row.cmte_id): row.ult_org
        for row in run_reference_sql("first_committees", any_dir)
    }

    def sum_contributions(table, get_organization):
        totals = Counter()
        for row in read_rows(any_dir, table):
            if row["trans_type"] in SUPPORT_TYPES:
                totals[
                    row["cycle_year"], (get_organization(row) or "").strip(" ").upper()
                ] += (row["amount"] or 0)
        return totals

    employee_totals = sum_contributions("individual_gifts", lambda row: row["org_name"])
    pac_totals = sum_contributions(
        "pac_gifts", lambda row: sponsors.get((row["cycle_year"], row["pac_id"]))
    )
    lobbying_totals = Counter()
    for (year, client), reports in reports_by_client.items():
        lobbying_totals[year + year % 2, client] += sum(
            parse_amount(root, "income") or 0 for root in reports
        )
    expected = [
        (*key, income, employee_totals[key], pac_totals[key])
        for key, income in lobbying_totals.items()
    ]
    assert_rows(lobbying.lobbying_and_giving(spark, any_dir), expected)


def test_reads_single_period_directory_including_hidden_and_empty_files(
    spark, tmp_path
):
    period_dir = tmp_path / "Q1 [é]"
    (period_dir / "old").mkdir(parents=True)
    contents = {
        "_a.xml": "<R><_tag>own</_tag><income>5</income><income>9</income></R>",
        ".a.xml": "<R><Income/></R>",
        "words.xml.bak": "<R><income>five</income><a><b/></a></R>",
        "empty.xml": "",
        "note.txt": "<R><income>7</income></R>",
        "old/deep.xml": "<R/>",
    }
    for name, text in contents.items():
        (period_dir / name).write_text(text)

    actual_df = read_filings(spark, str(period_dir)).select(
        "file_path", F.isnotnull("received_at")
    )
    assert_rows(actual_df, [(f"Q1 [é]/{name}", True) for name in list(contents)[:4]])
    tags = ["Income", "_tag", "a", "income"]
    assert_rows(
        filings.summarize_period_ingestion(spark, str(period_dir)),
        [("Q1 [é]", 4, 1, 1, 1, 1, 1, 5, tags)],
    )
    assert_rows(
        filings.flatten_filings(spark, str(period_dir)).select("root_tag"), [("R",)] * 3
    )


def test_corrected_filing_is_removed_from_old_year(spark, tmp_path):
    for year in (2015, 2016):
        filing = {
            "file_path": "Q1/a.xml",
            "raw_bytes": f"<R><reportYear>{year}</reportYear></R>".encode(),
        }
        data_dir = write_tables(tmp_path / str(year), lobbying_filings=[filing])
        flat_df = filings.flatten_filings(spark, data_dir, output_dir=f"{tmp_path}/out")
        assert_rows(flat_df.select("report_year"), [(year,)])


def test_schema_inference_handles_thousands_of_tags(spark, tmp_path):
    document = "<R>" + "".join(f"<t{n}>{n}</t{n}>" for n in range(2500)) + "</R>"
    data_dir = write_tables(
        tmp_path,
        lobbying_filings=[{"file_path": "Q1/a.xml", "raw_bytes": document.encode()}],
    )
    [row] = filings.flatten_filings_inferred(spark, data_dir).collect()
    assert row.asDict() == {
        "file_path": "Q1/a.xml",
        "root_tag": "R",
        **{f"t{n}": n for n in range(2500)},
    }
