from decimal import Decimal

import pytest

from fundtrail.plans import ingest
from fundtrail.plans.cycle_files import (
    candidate_report,
    find_complete_cycles,
    tabulate_cycle,
)
from fundtrail.plans.cycle_import import import_cycle
from fundtrail.schemas import RAW_FILE_SCHEMAS, build_schema
from fundtrail.sources.delivery import FolderDelivery, cycle_file_name
from fundtrail.sources.industry_codes import (
    deduplicate_industry_codes,
    read_industry_codes,
)
from tests.compare import assert_rows, read_export, run_reference_sql
from tests.example import (
    EXAMPLE_TABLES,
    EXAMPLE_TOTALS,
    format_raw_line,
    write_example_files,
)
from tests.tables import make_df, make_records, write_tables

# Synthetic test data with intentionally malformed lines.
PAC_LINES = [
    "|2016|, |007|,|Muñoz, J|,|a||b|,-12.5,|NA|,|e1100|,|15 |,|a\\|,||",
    "",
    "   ",
    "|2016|,|1|,|C1",
    "|2016|,,,,1,,,,,,extra",
    "|16|,,,,$5,,,,,",
    "|2016|,,,,|5,000|,,,,,",
    "|2016|,,,,|5,000|,,,,,",
    ",,,,,,,|24A|,,",
]


def write_file(path, lines, line_end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode("latin-1"))


@pytest.fixture
def folder(tmp_path):
    delivery_dir = tmp_path / "in + out"
    for file_name in ("pacs16.txt", "pacs15.txt", "pacs16 [100%+].txt"):
        write_file(delivery_dir / file_name, PAC_LINES)
    return delivery_dir


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_valid_lines_and_counts_malformed_lines(spark, folder, line_end):
    write_file(folder / "pacs16.txt", PAC_LINES, line_end)
    delivery = FolderDelivery(spark, str(folder))
    assert_rows(
        ingest.load_pac_gifts(delivery),
        [
            (
                "pacs16.txt",
                2016,
                "007",
                "Muñoz, J",
                "a|b",
                Decimal("-12.5"),
                "NA",
                "E1100",
                "15 ",
                "a\\",
                None,
            )
        ],
    )
    assert delivery.bad_lines == {"pac_gifts": 5}


def test_custom_null_tokens_without_type_filter(spark, folder):
    gifts = ingest.load_pac_gifts(
        FolderDelivery(spark, str(folder), null_tokens=["NA"]), types=None
    )
    assert_rows(
        gifts.select("trans_date", "real_code"), [(None, "E1100"), (None, "NAN")]
    )


def test_audit_covers_every_file(spark, folder):
    file_size = (folder / "pacs16.txt").stat().st_size
    write_file(folder / "cands98.txt", [])
    assert_rows(
        ingest.audit_files(FolderDelivery(spark, str(folder))),
        [
            ("pacs16.txt", "pac_gifts", 2016, 9, file_size, 2, 5, 2),
            ("cands98.txt", "candidates", 1998, 0, 0, 0, 0, 0),
            ("pacs15.txt", None, None, 9, file_size, 2, None, None),
            ("pacs16 [100%+].txt", None, None, 9, file_size, 2, None, None),
        ],
    )


def test_quarantine_records_malformed_lines_and_clears_them_once_fixed(
    spark, folder, tmp_path
):
    quarantine_table = ingest.quarantine(
        FolderDelivery(spark, str(folder)), str(tmp_path / "quarantine")
    )
    errors = [
        (4, 3, "too_few_fields"),
        (5, 11, "too_many_fields"),
        (6, 10, "bad_cycle"),
    ]
    errors += [(7, 10, "bad_amount"), (8, 10, "bad_amount")]
    assert_rows(
        quarantine_table.read(),
        [("pacs16.txt", *error, PAC_LINES[error[0] - 1]) for error in errors],
    )

    write_file(folder / "pacs16.txt", PAC_LINES[:1])
    assert (
        ingest.quarantine(FolderDelivery(spark, str(folder)), quarantine_table.folder)
        .read()
        .isEmpty()
    )


def test_deduplication_keeps_first_line_across_file_splits(spark, tmp_path, configure):
    lines = [
        format_raw_line("committees", {"cmte_id": f"C{n * n % 97}", "pac_short": n})
        for n in range(600)
    ]
    write_file(tmp_path / "cmtes16.txt", lines)
    write_file(tmp_path / "cmtes14.txt" / "part-0", lines[:20])
    write_file(tmp_path / "cmtes14.txt" / "part-1", lines[20:])
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 0}
    )

    committees = ingest.load_registry(
        FolderDelivery(spark, str(tmp_path)), "committees", key=["cmte_id"]
    )
    first_by_id = {f"C{n * n % 97}": str(n) for n in reversed(range(600))}
    assert_rows(
        committees.select("cmte_id", "pac_short"),
        [*first_by_id.items(), *first_by_id.items()],
    )


def test_reloading_gifts_overwrites_only_that_cycle(spark, tmp_path):
    def load_cycle(year, *amounts):
        lines = [
            format_raw_line("individual_gifts", {"amount": amount})
            for amount in amounts
        ]
        write_file(tmp_path / "in" / cycle_file_name("individual_gifts", year), lines)
        delivery = FolderDelivery(spark, str(tmp_path / "in"), cycles=[year])
        return ingest.store_individual_gifts(delivery, str(tmp_path / "gifts"))

    load_cycle(1998, 1, 1)
    load_cycle(2016, 2, 3)
    gifts_table = load_cycle(2016, 4)
    assert_rows(
        gifts_table.read().select("file_cycle", "amount"),
        [(1998, 1), (1998, 1), (2016, 4)],
    )
    assert gifts_table.read([1998]).count() == 2


def test_527_files_are_read_with_custom_schema(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        bulk_lines=make_records("file_name raw_bytes", ("rcpts527.txt", b"|007|,5")),
    )
    df = ingest.load_527_files(
        spark,
        data_dir,
        {**RAW_FILE_SCHEMAS, "org527_receipts": build_schema("group_no amount")},
    )
    assert_rows(df.select("group_no", "amount", "payee"), [("007", 5, None)])


def test_industry_code_columns_are_resolved_by_header(spark, tmp_path):
    write_file(
        tmp_path / "codes.csv",
        ["Catname,Catcode", '"Oil, ""gas"" ",E1100', ",Z5100", "Party,Z5100", "None,"],
    )
    assert_rows(
        deduplicate_industry_codes(
            read_industry_codes(spark, str(tmp_path / "codes.csv"))
        ),
        [
            ("E1100", 1, 'Oil, "gas" ', None, False, False),
            ("Z5100", 2, "Party", None, True, True),
        ],
    )
    write_file(tmp_path / "other.csv", ["code,name", "E1100,Oil"])
    with pytest.raises(ValueError, match="no catcode column"):
        read_industry_codes(spark, str(tmp_path / "other.csv"))


def test_tabulates_cycle_from_raw_files(spark, tmp_path):
    input_dir = write_example_files(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    with open(tmp_path / "in" / "indivs16.txt", "a") as file:
        file.write("\n|2016|,|cut short\n")
    codes = make_df(spark, "industry_codes", EXAMPLE_TABLES["industry_codes"])
    result = tabulate_cycle(spark, input_dir, "2016", codes, output_dir)

    assert_rows(candidate_report(spark, output_dir).read(), EXAMPLE_TOTALS)
    assert (result.summary.total_before, result.summary.total_after) == (2735, 2455)
    assert {table: count for table, count in result.bad_lines.items() if count} == {
        "individual_gifts": 1
    }
    assert len(read_export(tmp_path / "out" / "transfer_sample" / "2016")) == 300


@pytest.mark.parametrize("year", [1988, 2015, 2018])
def test_invalid_cycle_year_is_rejected_before_reading(spark, year):
    with pytest.raises(ValueError, match=str(year)):
        tabulate_cycle(spark, "nowhere", year, None, "nowhere")


def test_cycle_with_missing_file_is_rejected(spark, tmp_path):
    write_example_files(tmp_path, 1998)
    for stem in ("cands", "cmtes", "pacs", "indivs"):
        write_file(tmp_path / f"{stem}10.txt", [])
    assert find_complete_cycles(spark, str(tmp_path)) == [1998]
    with pytest.raises(FileNotFoundError, match="pac_other10.txt"):
        tabulate_cycle(spark, str(tmp_path), 2010, None, "nowhere")


def test_folder_and_archive_preserve_embedded_carriage_return(spark, tmp_path):
    line = format_raw_line("pac_gifts", {"pac_id": "a\rb", "trans_type": "24K"})
    write_file(tmp_path / "files" / "pacs16.txt", [line, line], "\r\n")
    lines = make_records(
        "raw_bytes", [line.encode()], [line.encode()], file_name="pacs16.txt"
    )
    for source in (
        f"{tmp_path}/files",
        write_tables(tmp_path / "archive", bulk_lines=lines),
    ):
        assert_rows(
            ingest.load_pac_gift_files(spark, source).select("pac_id"),
            [("a\rb",), ("a\rb",)],
        )

    write_file(tmp_path / "files" / "_notes.txt", ["é", "", "x"])
    file_sizes = ingest.bulk_file_audit(spark, f"{tmp_path}/files").select(
        "file_name", "line_count", "byte_count"
    )
    assert_rows(
        file_sizes, [("pacs16.txt", 2, 2 * len(line) + 4), ("_notes.txt", 3, 5)]
    )


def test_loaders_apply_year_filter_and_options(spark, tmp_path):
    write_example_files(tmp_path, 2014)
    input_dir = write_example_files(tmp_path, 2016)
    candidates = ingest.load_candidate_files(
        spark, input_dir, year=2014, subset=["party"]
    )
    assert_rows(
        candidates.select("file_name", "fec_cand_id"),
        [("cands14.txt", "H01"), ("cands14.txt", "H02")],
    )
    sliced_df = ingest.load_individual_gift_files(
        spark, input_dir, types=["15 "], year=2016, skip=1, keep=3
    )
    assert_rows(sliced_df.select("amount"), [(200,), (250,)])
    assert ingest.load_individual_gift_files(spark, input_dir, types=[]).isEmpty()
    with pytest.raises(ValueError, match="2015"):
        ingest.load_pac_gift_files(spark, input_dir, year=2015)


def test_import_reconciles_line_counts_and_rerun_overwrites_cycle(
    spark, tmp_path, reported
):
    write_example_files(tmp_path / "in", 2014)
    input_dir = write_example_files(tmp_path / "in")
    output_dir = f"{tmp_path}/out"
    with open(tmp_path / "in" / "indivs16.txt", "a") as file:
        file.write("\n|2016|,|cut short\n")
    assert_rows(
        import_cycle(spark, input_dir, output_dir=output_dir)
        .filter("cycle_year = 2016")
        .drop("cycle_year"),
        [
            ("candidates", 5, 0, 0, 1, 0, 0, 4, None),
            ("committees", 8, 0, 0, 0, 0, 0, 8, None),
            ("pac_gifts", 7, 0, 0, 0, 1, 0, 6, 2031),
            ("transfers", 8, 0, 0, 0, 0, 2, 6, 739),
            ("individual_gifts", 13, 1, 1, 0, 2, 0, 9, 1510),
        ],
    )
    assert "2 of 8 transfers (25.00%, $30.00)" in reported.text

    rerun_summary = import_cycle(
        spark,
        input_dir,
        2016,
        output_dir,
        types=["15 "],
        candidate_key=["cid"],
        skip=1,
        keep=3,
    )
    assert [row.stored_rows for row in rerun_summary.collect()] == [3, 8, 0, 0, 2]
    gifts = spark.read.parquet(f"{output_dir}/individual_gifts")
    assert_rows(gifts.groupBy("file_cycle").sum("amount"), [(2014, 1510), (2016, 450)])
    assert (
        import_cycle(spark, input_dir, 2016, types=[])
        .filter("stored_amount = 0")
        .count()
        == 3
    )
    with pytest.raises(FileNotFoundError, match="cands12.txt"):
        import_cycle(spark, input_dir, 2012)


def test_import_counts_match_audit_and_loaders(spark, any_dir):
    audit_by_file = {
        row.file_name: row for row in run_reference_sql("bulk_file_audit", any_dir)
    }
    loaders = {
        "candidates": "candidate",
        "pac_gifts": "pac_gift",
        "transfers": "transfer",
    }
    loaded_file_names = [
        row.file_name
        for stem in loaders.values()
        for row in run_reference_sql(f"load_{stem}_files", any_dir)
    ]
    summary_rows = import_cycle(spark, any_dir).collect()
    assert summary_rows
    for row in summary_rows:
        audit = audit_by_file[cycle_file_name(row.table_name, row.cycle_year)]
        assert (
            row[2:5] == (audit.line_count, audit.blank_lines, audit.bad_lines)
            and sum(row[3:9]) == row.line_count
        )
        assert (
            row.table_name not in loaders
            or row.stored_rows == loaded_file_names.count(audit.file_name)
        )
