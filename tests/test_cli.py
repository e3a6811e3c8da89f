import pyarrow.parquet as pq
import pytest

from fundtrail.catalog import discover_jobs
from fundtrail.cli import main
from tests.compare import assert_rows, read_export
from tests.example import EXAMPLE_TABLES, EXAMPLE_TOTALS, write_example_files
from tests.tables import to_arrow


@pytest.fixture
def codes(tmp_path):
    path = tmp_path / "codes.csv"
    path.write_text(
        "\n".join(
            ["Catcode", *(row["catcode"] for row in EXAMPLE_TABLES["industry_codes"])]
        )
    )
    return str(path)


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == discover_jobs().keys()
        and "candidate_industry_totals" in descriptions
    )


def test_job_runs_on_imported_raw_files(spark, tmp_path, codes):
    main(
        [
            "import",
            write_example_files(tmp_path / "raw"),
            f"{tmp_path}/tables",
            "--codes",
            codes,
        ]
    )
    main(
        [
            "run",
            "candidate_industry_totals",
            f"{tmp_path}/tables",
            "--output",
            f"{tmp_path}/totals",
        ]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/totals"), EXAMPLE_TOTALS)


def test_run_validates_job_options_and_writes_csv(spark, example_dir, tmp_path, capsys):
    main(
        [
            "run",
            "resolve_transfers",
            example_dir,
            "types=['24G']",
            "--output",
            f"{tmp_path}/out",
            "--csv",
        ]
    )
    assert [row["donor_id"] for row in read_export(tmp_path)] == ["C50"]
    with pytest.raises(SystemExit):
        main(["run", "multi_cycle_ids", example_dir, "latest=2000"])
    assert "no option latest; it accepts ['earliest']" in capsys.readouterr().err


def test_later_cycles_are_rejected_unless_last_cycle_is_raised(
    spark, tmp_path, codes, capsys
):
    input_dir = write_example_files(tmp_path / "raw", 2020)
    command = [
        "tabulate",
        input_dir,
        f"{tmp_path}/out",
        "--year",
        "2020",
        "--codes",
        codes,
    ]
    with pytest.raises(SystemExit):
        main(command)
    assert "2020 is not a cycle" in capsys.readouterr().err
    main([*command, "--last-cycle", "2020", "--types", "oppose", "--csv"])
    assert (
        "2020,N02,E1100,700.0"
        in (tmp_path / "out/Cands/2020 Candidate Spending by Industry.txt").read_text()
    )
    assert "2020|N02|E1100|700.0" in capsys.readouterr().out.replace(" ", "")


def test_stream_processes_backlog_and_prints_result(
    spark, example_dir, tmp_path, capsys
):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        to_arrow("transfers", EXAMPLE_TABLES["transfers"]),
        tmp_path / "inbox" / "1.parquet",
    )
    main(
        [
            "stream",
            "transfer-flows",
            example_dir,
            f"{tmp_path}/inbox",
            f"{tmp_path}/state",
        ]
    )
    assert "C10|N01|2|1|120.00" in capsys.readouterr().out.replace(" ", "")
