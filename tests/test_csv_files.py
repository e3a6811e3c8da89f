import csv

import pytest
from pyspark.sql import functions as F
from fundtrail.plans.reports import publish_cycle_reports
from fundtrail.sources.csv_files import read_csv
from tests.tables import make_records, write_tables


def max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def small_tasks(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


def test_published_report_is_read_in_multiple_partitions(spark, tmp_path, small_tasks):
    gifts = make_records(
        "recip_id amount",
        *((f"N{n}", 1) for n in range(2000)),
        real_code="A",
        trans_type="15 ",
    )
    published_df = publish_cycle_reports(
        spark, write_tables(tmp_path, individual_gifts=gifts)
    )
    assert published_df.count() == 2002
    assert max_partition_fraction(published_df) < 1 / 3


def test_empty_path_list_returns_no_rows(spark):
    assert read_csv(spark, [], "n int").isEmpty()
