from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fundtrail.operators.frames import create_local_df
from fundtrail.plans.gift_store import (
    GiftTotals,
    RowRange,
    gift_row_slice,
    split_row_ranges,
    upsert_gifts,
)
from fundtrail.sources import folders
from fundtrail.sources.stored import SUPERSEDED, StoredTable
from fundtrail.sources.tables import read_disclosures
from fundtrail.workspace import (
    materialize_with_metrics,
    get_shared_folder,
    temporary_tables,
)
from tests.compare import assert_rows
from tests.tables import make_df, make_records


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, "n bigint, cycle_year int")


def add_up(rows):
    return (
        rows.groupBy("cycle_year").agg(F.sum("n").alias("n")).select("n", "cycle_year")
    )


def test_replace_overwrites_only_target_partitions(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path / "reports [new]"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows((1, 2012), (2, 2014), (3, 2016), (4, None)))
    table.replace(rows((5, 2016)), partitions=[2014])
    assert_rows(table.read(), [(1, 2012), (5, 2016), (4, None)])
    assert table.has_partition(2014) and not table.has_partition(2010)


def test_uncommitted_write_is_not_visible(spark, tmp_path, rows, monkeypatch):
    def fail_rename(*args):
        raise OSError("power cut")

    StoredTable(spark, str(tmp_path)).merge(
        rows((1, 2016)), ["cycle_year"], add_up, progress=0
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(folders, "rename", fail_rename)
        StoredTable(spark, str(tmp_path)).merge(
            rows((10, 2016), (7, 2014)), ["cycle_year"], add_up, progress=1
        )

    reopened_table = StoredTable(spark, str(tmp_path))
    assert_rows(reopened_table.read(), [(1, 2016)])
    for _ in range(2):
        reopened_table.merge(
            rows((10, 2016), (7, 2014)), ["cycle_year"], add_up, progress=1
        )
    assert_rows(reopened_table.read(), [(11, 2016), (7, 2014)])


def test_replace_archives_previous_run_versions_and_deletes_same_run_versions(
    spark, tmp_path, rows
):
    StoredTable(spark, str(tmp_path)).replace(rows((7, 2016)))
    table = StoredTable(spark, str(tmp_path))
    for n in range(3):
        table.replace(rows((n, 2016)))
    assert_rows(spark.read.parquet(str(tmp_path)).select("n"), [(2,)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/{SUPERSEDED}/cycle_year=2016").select("n"),
        [(7,)],
    )
    assert len(list(tmp_path.rglob("version=*"))) == 2


def test_single_row_upsert_rewrites_one_bucket(spark, tmp_path):
    def make_contributions_df(*rows):
        return make_df(
            spark, "individual_gifts", make_records("row_no fec_trans_id amount", *rows)
        )

    table = StoredTable(spark, str(tmp_path), bucket_bytes=60_000)
    upsert_gifts(
        table, make_contributions_df(*((n, f"T{n}", 1) for n in range(20_000)))
    )
    upsert_gifts(table, make_contributions_df((20_000, "T5", 2), (20_001, None, 4)))
    versions_before = set(tmp_path.glob("*/version=*"))
    upsert_gifts(table, make_contributions_df((20_002, "T7", 11)))
    versions_after = set(tmp_path.glob("*/version=*"))
    assert (
        len(versions_before) == len(versions_after) >= 4
        and len(versions_after - versions_before) == 1
    )
    assert table.read().agg(F.count("*"), F.sum("amount")).first() == (20_001, 20_015)


def test_temporary_tables_use_checkpoint_dir_and_are_cleaned_up(spark, rows):
    with temporary_tables():
        materialized = materialize_with_metrics(
            rows((1, 2016), (2, 2016)), n=F.sum("n")
        )
        assert materialized.figures == {"n": 3}
        assert materialized.folder.path.startswith(
            spark.conf.get("spark.checkpoint.dir")
        )
        assert folders.exists(spark, materialized.folder.path)
    assert not folders.exists(spark, materialized.folder.path)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_chunked_totals_resume_with_different_chunk_boundaries(
    spark, example_dir, tmp_path
):
    data = read_disclosures(spark, example_dir)
    contributions_df = data.individual_gifts
    first_range, _, third_range = split_row_ranges(contributions_df, 3)
    assert (first_range, third_range) == (RowRange(1, 3), RowRange(8, 11))
    assert GiftTotals(str(tmp_path), data.committees, data.industry_codes).add_chunk(
        contributions_df, first_range
    )

    resumed_totals = GiftTotals(str(tmp_path), data.committees, data.industry_codes)
    assert not resumed_totals.add_chunk(contributions_df, first_range)
    with pytest.raises(ValueError, match="leave out"):
        resumed_totals.add_chunk(contributions_df, third_range)
    assert_rows(
        resumed_totals.catch_up(contributions_df, chunks=2).drop("cycle_year"),
        [
            ("C50", "F2100", True, 1, 900),
            ("C51", "H1100", True, 1, 200),
            ("C53", "F2100", True, 1, 25),
            ("C02", "H1100", False, 1, 40),
            ("C03", "H1100", False, 1, 60),
            ("C10", "E1100", False, 1, 80),
            ("N01", "F2100", False, 2, 200),
            ("N03", "Z9999", False, 1, 5),
        ],
    )


def test_upsert_does_not_overwrite_newer_record_with_older_version(spark, tmp_path):
    def make_contributions_df(*rows):
        return make_df(
            spark,
            "individual_gifts",
            make_records("row_no cycle_year fec_trans_id amount", *rows),
        )

    older_df = make_contributions_df(
        (1, 2016, "a", 10), (2, 2016, None, 1), (3, 2014, "a", 2)
    )
    newer_df = make_contributions_df((4, 2016, "a", None), (5, 2016, None, 1))
    table = StoredTable(spark, str(tmp_path))
    for batch_df in (newer_df, older_df, older_df):
        upsert_gifts(table, batch_df)
    current_df = table.read().select("row_no", "first_row_no", "amount")
    assert_rows(current_df, [(4, 1, None), (2, 2, 1), (3, 3, 2), (5, 5, 1)])


def test_row_slice_is_applied_before_transaction_type_filter(spark, example_dir):
    assert_rows(
        gift_row_slice(spark, example_dir, skip=7, keep=3).select("row_position"),
        [(8,), (9,)],
    )
    assert gift_row_slice(spark, example_dir, skip=11, keep=3).isEmpty()


def test_replace_records_deletes_all_old_rows_for_keys_while_rebucketing(
    spark, rows, tmp_path
):
    table = StoredTable(spark, str(tmp_path), bucket_bytes=400)
    initial_df = rows(*((n, year) for n in range(20) for year in (2014, 2016)))
    table.replace_records(
        initial_df,
        initial_df.union(initial_df).withColumn("text", F.lit("old")),
        progress=0,
    )
    for text in ("new", "offered again"):
        table.replace_records(
            rows((1, 2016), (2, 2016)),
            rows((1, 2016)).withColumn("text", F.lit(text)),
            progress=1,
        )
    unchanged_rows = [
        (*row, "old")
        for row in initial_df.collect()
        if row not in [(1, 2016), (2, 2016)]
    ]
    assert_rows(table.read(), [*unchanged_rows, *unchanged_rows, (1, 2016, "new")])
