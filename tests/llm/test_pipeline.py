import inspect

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fundtrail.llm import jobs
from fundtrail.operators.frames import create_local_df
from fundtrail.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

JOBS = [
    job
    for _, job in inspect.getmembers(jobs, inspect.isfunction)
    if list(inspect.signature(job).parameters) == ["spark", "data_dir"]
]


def write_data_dir(spark, path, doc_rows, benchmark_rows):
    metadata_cols = {
        "lang": F.when(F.col("doc_id") != 1, "xx"),
        "source": F.lit("web"),
        "n_chars": F.length("text"),
    }
    with_conflicting_columns(
        documents(spark, doc_rows).withColumns(metadata_cols)
    ).write.parquet(f"{path}/documents.parquet")
    create_local_df(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    create_local_df(spark, [], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    footer = generate_text(10, 12)
    question = generate_text(11, 15)
    long_text = generate_text(12, 20_000)
    rows = [
        (1, f"{generate_text(1, 80)}\n{footer}"),
        (2, f"{generate_text(2, 80)}\n{footer}!"),
        (3, generate_text(1, 80)),
        (4, long_text),
        (5, long_text.upper()),
        (6, f"{generate_text(6, 50)} {question}"),
    ]
    data_dir = write_data_dir(
        spark, tmp_path, [*rows, *EDGE_CASE_ROWS], [(1, question)]
    )
    docs = original_docs = jobs.read_corpus(spark, data_dir)
    remaining_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == original_docs.dtypes
        remaining_ids.append(
            sorted(
                row.doc_id for row in docs.filter("doc_id BETWEEN 1 AND 9004").collect()
            )
        )
    assert remaining_ids == [
        [1, 2, 3, 4, 5, 6, 9004, 9004],
        [1, 2, 4, 5, 6, 9004, 9004],
        [1, 2, 4, 6, 9004],
        [1, 2, 4, 9004],
    ]
    assert docs.filter("doc_id = 2").first().text == generate_text(2, 80)
    assert docs.filter(
        "n_chars != length(text) OR score != 'own' OR spans != 'own'"
    ).isEmpty()

    first_chunks = corpus_pipeline.run(spark, data_dir).filter("piece_no = 0")
    assert (
        first_chunks.select("doc_id").sort("doc_id").collect()
        == docs.select("doc_id").sort("doc_id").collect()
    )


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_empty_tables_return_empty_result(spark, tmp_path, job):
    result = job(spark, write_data_dir(spark, tmp_path, [], []))
    assert result.columns[0] == "doc_id"
    assert result.collect() == []
