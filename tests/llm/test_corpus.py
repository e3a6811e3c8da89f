import pytest
from pyspark.sql import functions as F

from fundtrail.llm import corpus
from fundtrail.operators import joins
from tests.compare import assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)


@pytest.fixture(params=["broadcast", "filtered", "shuffled"])
def any_join(request, monkeypatch, configure):
    """Parametrize a test over the `size_aware_join` strategies, in order of increasing lookup table size."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    if request.param != "broadcast":
        monkeypatch.setattr(joins, "BROADCAST_LIMIT", 0)
    if request.param == "shuffled":
        monkeypatch.setattr(corpus, "FILTER_KEYS", 0)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_size_aware_join_matches_plain_join(spark, any_join, how):
    df = spark.range(600).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id > 20 THEN int(id) END AS k", "id"
    )
    lookup_df = spark.range(0, 900, 7).selectExpr("nullif(id, 0) AS k", "-id AS found")
    joined = corpus.size_aware_join(df, lookup_df, ["k"], how)
    assert joined.columns == ["k", "id", "found"]
    assert_rows(joined, df.join(lookup_df, "k", how).collect())


def test_join_findings_preserves_edge_case_rows_and_conflicting_columns(
    spark, any_join
):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    findings = (
        docs.filter("text LIKE '%th%'")
        .select(corpus.row_key(), F.length("text"))
        .distinct()
    )
    joined = corpus.join_findings(
        docs,
        corpus.row_key(),
        findings,
        lambda finding: F.struct(finding.alias("found")),
    )
    assert joined.columns == [*docs.columns, "found"]
    extras = ["own"] * len(CONFLICTING_COLUMNS)
    assert_rows(
        joined,
        [
            (i, text, *extras, len(text) if "th" in (text or "") else None)
            for i, text in EDGE_CASE_ROWS
        ],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    splits = corpus.split_by_bloom_filter(
        spark.range(20_000), spark.range(0, 20_000, 20), ["id"], words=128
    )
    candidate_ids, unmatched_ids = (
        [row.id for row in split.collect()] for split in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000))
    assert all(row_id % 20 for row_id in unmatched_ids)
    assert len(candidate_ids) < 2_000
