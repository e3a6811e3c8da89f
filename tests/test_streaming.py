"""Test each stream in micro-batches, injecting one failure between writing a batch and checkpointing it."""

from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fundtrail.sources.tables import read_disclosures
from fundtrail.streaming.candidate_totals import CandidateTotalsStream
from fundtrail.streaming.daily_receipts import DailyReceiptsStream
from fundtrail.streaming.donor_alerts import LargeDonorAlertsStream
from fundtrail.streaming.job import read_input_stream
from fundtrail.streaming.latest_filings import LatestFilingsStream
from fundtrail.streaming.transfer_flows import TransferFlowsStream
from tests.compare import assert_rows
from tests.example import EXAMPLE_TABLES, EXAMPLE_TOTALS
from tests.tables import make_df, make_records, to_arrow
from tests.usage import usage_of


@pytest.fixture
def data(spark, example_dir):
    return read_disclosures(spark, example_dir)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a factory for batch runners, which process a batch with a new job instance and return that job."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def make_batch_runner(job_class, *job_args):
        def run_batch(rows, fail_once=False):
            table_name = job_class.source_table
            pq.write_table(
                to_arrow(table_name, rows),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
            if fail_once:

                class FailingJob(job_class):
                    def apply(self, batch, batch_no):
                        super().apply(batch, batch_no)
                        raise OSError("power cut")

                with pytest.raises(StreamingQueryException, match="power cut"):
                    FailingJob(spark, str(tmp_path / "job"), *job_args).catch_up(
                        read_input_stream(spark, str(input_dir), table_name)
                    )
            job = job_class(spark, str(tmp_path / "job"), *job_args)
            job.catch_up(read_input_stream(spark, str(input_dir), table_name))
            return job

        return run_batch

    return make_batch_runner


def test_candidate_totals_update_when_industry_shares_change(feed, data):
    run_batch = feed(CandidateTotalsStream, data)
    contributions = EXAMPLE_TABLES["individual_gifts"]
    contribution, refund = make_records(
        "amount trans_type",
        (10, "15 "),
        (-10, "22Y"),
        recip_id="C52",
        real_code="K1000",
    )

    initial_totals = run_batch([*contributions[5:], contribution]).result().collect()
    assert (2016, "N01", "K1000", 90.0) in initial_totals
    assert_rows(
        run_batch([*contributions[:5], refund], fail_once=True).result(), EXAMPLE_TOTALS
    )


def test_refresh_writes_affected_totals_once_and_preserves_others(
    spark, data, tmp_path
):
    payments = make_records(
        "cid amount",
        *((f"N5{n:02}", 100) for n in range(100)),
        pac_id="C50",
        trans_type="24K",
    )
    job = CandidateTotalsStream(
        spark,
        str(tmp_path),
        replace(data, pac_gifts=make_df(spark, "pac_gifts", payments)),
    )
    party_receipts = make_records(
        "real_code amount",
        *((f"X{code}", 1) for code in range(100)),
        recip_id="C50",
        trans_type="15 ",
    )
    direct_contributions = make_records(
        "recip_id real_code amount trans_type", ("N99", "X0", 5, "15 ")
    )
    job.apply(
        make_df(spark, "individual_gifts", party_receipts + direct_contributions), 0
    )
    with usage_of(spark) as usage:
        job.apply(make_df(spark, "individual_gifts", party_receipts), 1)

    expected = [
        (2016, payment["cid"], "X0", 100 * 2 / (200 + 300)) for payment in payments
    ]
    assert_rows(
        job.result().filter("industry = 'X0'"), [*expected, (2016, "N99", "X0", 5)]
    )
    assert 0 < usage.written_rows < 1.5 * job.result().count()


def test_transfer_flows_accumulate_and_quarantine_unresolved_rows_once(feed, data):
    run_batch = feed(TransferFlowsStream, data.candidates, data.committees)
    transfers = EXAMPLE_TABLES["transfers"]
    run_batch(transfers[:4])
    job = run_batch(transfers[4:], fail_once=True)
    assert_rows(
        job.result().drop("cycle_year"),
        [
            ("C10", "C50", 1, 0, 300),
            ("C50", "C51", 1, 1, 200),
            ("C10", "N01", 2, 1, 120),
            ("C51", "N02", 1, 1, 100),
            ("C10", "N03", 1, 1, 19),
        ],
    )
    assert_rows(job.unknown.read().select("batch_no", "amount"), [(0, 13), (1, 17)])


def test_running_stream_respects_files_per_batch(spark, data, tmp_path):
    (tmp_path / "inbox").mkdir()
    for file_index in range(2):
        pq.write_table(
            to_arrow("transfers", EXAMPLE_TABLES["transfers"][1:2]),
            tmp_path / "inbox" / f"{file_index}.parquet",
        )
    job = TransferFlowsStream(
        spark, str(tmp_path / "job"), data.candidates, data.committees
    )
    query = job.start(
        read_input_stream(
            spark, str(tmp_path / "inbox"), "transfers", files_per_batch=1
        ),
        every="1 second",
    )
    try:
        query.processAllAvailable()
        assert query.isActive and job.totals.progress() == 1
    finally:
        query.stop()
    assert_rows(job.result(), [(2016, "C10", "C50", 2, 0, 600)])


def test_daily_receipts_accept_late_data_and_drop_duplicates(feed):
    def make_contributions(*rows):
        return make_records(
            "trans_date amount city street", *rows, recip_id="N1", trans_type="15 "
        )

    run_batch = feed(DailyReceiptsStream)
    duplicate_row = ("03/01/2016", 10, "x", None)
    run_batch(
        make_contributions(
            duplicate_row,
            duplicate_row,
            ("03/01/2061", 1, None, None),
            ("02/30/2016", 5, None, None),
        )
    )
    late_batch = make_contributions(
        ("01/01/2011", None, None, None),
        ("03/01/2016", 10, None, "x"),
        duplicate_row,
        (None, 5, None, None),
    )
    job = run_batch(late_batch, fail_once=True)
    assert_rows(
        job.result(),
        [
            ("N1", date(2016, 3, 1), 2, 20),
            ("N1", date(2061, 3, 1), 1, 1),
            ("N1", date(2011, 1, 1), 1, 0),
        ],
    )
    assert job.undated_gifts() == 2


def test_donor_alert_is_emitted_once_in_batch_that_exceeds_threshold(feed, data):
    def make_contributions(*rows):
        return make_records(
            "row_no contrib_id recip_id amount", *rows, trans_type="15 "
        )

    run_batch = feed(LargeDonorAlertsStream, data.committees)
    run_batch(
        make_contributions(
            (1, "a", "N02", 6000),
            (2, "a", "N02", -6000),
            (3, "b", "N02", 5400),
            (4, "c", "N02", -100),
        )
    )
    job = run_batch(
        make_contributions(
            (5, "a", "N02", 9000),
            (6, "b", "N01", 1),
            (7, "b", "C02", None),
            (8, "b", "C03", 0.01),
            (9, "c", "N02", 5500),
            (10, " ", "N02", 9000),
        ),
        fail_once=True,
    )
    alerts_df = job.alerts.read().selectExpr(
        "contrib_id", "row_no", "double(running_amount)", "gifts_so_far", "batch_no"
    )
    assert_rows(alerts_df, [("a", 1, 6000, 1, 0), ("b", 8, 5400.01, 3, 1)])


def test_late_arriving_older_filing_does_not_overwrite_latest(feed):
    def make_filing(path, day, income):
        key_elements = "<registrantId>01</registrantId><reportYear>2016</reportYear><reportQuarter>Q1</reportQuarter>"
        document = f"<report>{key_elements}<clientName>Acme</clientName><income>{income}</income></report>"
        return {
            "file_path": path,
            "received_at": datetime(2016, 4, day),
            "raw_bytes": document.encode(),
        }

    run_batch = feed(LatestFilingsStream)
    run_batch(
        [
            make_filing("q/b.xml", 2, 20),
            make_filing("q/c.xml", 3, 30),
            make_filing("q/old/d.xml", 9, 90),
        ]
    )
    job = run_batch(
        [make_filing("q/a.xml", 1, 10), make_filing("q/broken.xml", 9, "<")],
        fail_once=True,
    )
    assert_rows(job.result(), [("01", "ACME", 2016, "Q1", "q/c.xml", 30, 3)])
    assert_rows(job.malformed.read().select("file_path"), [("q/broken.xml",)])
