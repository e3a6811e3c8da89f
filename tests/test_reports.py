import csv
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from fundtrail.plans.reports import (
    BackfillResult,
    backfill,
    candidate_industry_matrix,
    district_industry_report,
    party_industry_report,
    publish_cycle,
    publish_cycle_reports,
)
from fundtrail.sources.stored import StoredTable
from fundtrail.sources.tables import read_disclosures
from tests.compare import assert_rows, read_export
from tests.example import EXAMPLE_TABLES, EXAMPLE_TOTALS, make_party_fanout_tables
from tests.tables import make_records, write_tables
from tests.usage import usage_of


def test_backfill_resumes_after_failure_and_skips_invalid_years(spark, tmp_path):
    tables = {
        name: (
            rows
            if name == "industry_codes"
            else [{**row, "cycle_year": y} for y in (2014, 2016) for row in rows]
        )
        for name, rows in EXAMPLE_TABLES.items()
    }
    data = read_disclosures(spark, write_tables(tmp_path / "data", **tables))
    failing_amount = F.when(
        F.col("cycle_year") == 2016, F.raise_error("power cut")
    ).otherwise(F.col("amount"))
    failing_data = replace(
        data, pac_gifts=data.pac_gifts.withColumn("amount", failing_amount)
    )
    report_dir = str(tmp_path / "report")

    with pytest.raises(Exception, match="power cut"):
        backfill(failing_data, StoredTable(spark, report_dir), [2014, 2015, 2016])
    result = backfill(data, StoredTable(spark, report_dir), [2014, 2015, 2016])

    assert result == BackfillResult(
        written=[2016], already_finished=[2014], invalid=[2015]
    )
    assert_rows(
        StoredTable(spark, report_dir).read(),
        [(y, *row[1:]) for y in (2014, 2016) for row in EXAMPLE_TOTALS],
    )


def test_rerun_overwrites_report(spark, example_dir, tmp_path):
    first_run_rows = party_industry_report(spark, example_dir, str(tmp_path)).collect()
    assert sum(row.amount for row in first_run_rows) == 2455
    assert_rows(
        party_industry_report(spark, example_dir, str(tmp_path)), first_run_rows
    )
    assert spark.read.parquet(str(tmp_path)).agg(F.sum("amount")).first()[0] == 2455


@pytest.mark.parametrize("report", [district_industry_report, party_industry_report])
def test_rerun_clears_report_for_cycle_without_contributions(
    spark, example_dir, tmp_path, report
):
    report(spark, example_dir, f"{tmp_path}/out")
    assert report(
        spark,
        write_tables(tmp_path / "in", candidates=EXAMPLE_TABLES["candidates"]),
        f"{tmp_path}/out",
    ).isEmpty()
    assert StoredTable(spark, f"{tmp_path}/out").read().isEmpty()


def test_publish_writes_plain_csv_and_overwrites_on_rerun(spark, tmp_path):
    candidates = make_records(
        "cid fec_cand_id party",
        ("N01", "H01", ' é, "x"\n'),
        ("N02", "H02", ""),
        ("N03", "H03", None),
    )
    data_dir = write_tables(
        tmp_path / "in", **{**EXAMPLE_TABLES, "candidates": candidates}
    )
    output_dir = f"{tmp_path}/out"
    report_path = tmp_path / "out" / "Parties" / "2016 Party Spending by Industry.txt"
    published_df = publish_cycle_reports(
        spark, data_dir, 2016, output_dir=output_dir
    ).filter("report_kind = 'party'")
    assert {row.group_id for row in published_df.collect()} == {
        row["party"] for row in candidates
    }
    assert (
        sum(
            float(row["amount"])
            for row in csv.DictReader(report_path.open(encoding="utf-8"))
        )
        == 2455
    )

    assert publish_cycle_reports(spark, data_dir, 2016, [], output_dir).isEmpty()
    assert report_path.read_text() == "cycle_year,party,industry,candidates,amount\n"
    with pytest.raises(ValueError, match="2015"):
        publish_cycle_reports(spark, "nowhere", 2015)


def test_publish_routes_contributions_once_for_all_cycles(spark, tmp_path):
    years = [(2012,), (2014,), (2016,)] * 1000
    contributions = make_records(
        "cycle_year", *years, recip_id="N1", real_code="A", amount=1, trans_type="15 "
    )
    with usage_of(spark) as usage:
        published_rows = publish_cycle_reports(
            spark, write_tables(tmp_path, individual_gifts=contributions)
        ).collect()
    assert [row.amount for row in published_rows] == [1000] * 9
    assert len(contributions) <= usage.read_rows < 1.5 * len(contributions)


def test_publish_reaggregates_totals_once_and_reads_output_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, **make_party_fanout_tables(candidates=100, industries=50)
    )
    with usage_of(spark) as usage:
        published_rows = publish_cycle_reports(spark, data_dir).collect()
    assert len(published_rows) == 102 * 50
    assert len(published_rows) <= usage.read_rows < 4.5 * len(published_rows)


def test_publish_preserves_edge_case_values_duplicates_and_empty_cycles(
    spark, tmp_path
):
    candidates = make_records(
        "cid party", ("N1", ""), ("N1", "R"), ("N2", None), (None, "D")
    )
    contributions = make_records(
        "cycle_year recip_id real_code amount trans_type",
        (2016, "N1", "A", 2, "15 "),
        (2016, "N1", "A", 2, "15 "),
        (2016, "N2", None, None, "15 "),
        (2016, "N3", None, 1, "15 "),
        (2016, None, "A", 8, "15 "),
        (2015, "N1", "A", 16, "15 "),
        (2014, "N1", "A\nB", 32, "15 "),  # Synthetic malformed industry code
        (2012, "N1", "A", 64, None),
    )
    data_dir = write_tables(
        tmp_path / "in", candidates=candidates, individual_gifts=contributions
    )
    published_df = publish_cycle_reports(spark, data_dir, output_dir=f"{tmp_path}/out")
    assert_rows(
        published_df.filter("report_kind = 'party'").drop("report_kind"),
        [(2014, None, "A\nB", 32), (2016, None, "NAN", 1), (2016, "", "A", 4)],
    )
    assert {
        path.name[:4]: path.read_text().partition("\n")[2]
        for path in tmp_path.glob("out/Parties/*.txt")
    } == {
        "2012": "",
        "2014": '2014,,"A\nB",1,32.0\n',
        "2016": '2016,,NAN,2,1.0\n2016,"",A,1,4.0\n',
    }
    assert publish_cycle_reports(spark, write_tables(tmp_path / "empty")).isEmpty()


def test_publish_cycle_writes_reports_from_loaded_tables(spark, example_dir, tmp_path):
    assert not publish_cycle(read_disclosures(spark, example_dir), 2016, str(tmp_path))
    reports = [
        csv.DictReader(path.read_text().splitlines())
        for path in tmp_path.glob("*/2016 *.txt")
    ]
    assert [sum(float(row["amount"]) for row in rows) for rows in reports] == [2455] * 3


def test_matrix_export_has_one_named_column_per_industry(spark, example_dir, tmp_path):
    matrix_df = candidate_industry_matrix(spark, example_dir, str(tmp_path))
    assert_rows(
        matrix_df.filter("candidate_id = 'N02'"),
        [(2016, "N02", [500, 0, 150, 0, 50, 0], 700)],
    )
    rows_by_candidate = {
        row.pop("candidate_id"): row for row in read_export(tmp_path / "2016")
    }
    assert rows_by_candidate.keys() == {"N01", "N02", "N03"}
    assert {name: float(value) for name, value in rows_by_candidate["N01"].items()} == {
        "E1100": 1220,
        "F2100": 500,
        "H1100": 0,
        "NAN": 0,
        "Z5100": 0,
        "Z9999": 0,
    }
