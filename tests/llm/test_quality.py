import numpy as np
import pyarrow as pa
import pytest

from fundtrail.llm import attention
from fundtrail.llm.jobs import quality_scores
from fundtrail.llm.quality import encode_passages, fit_quality_model, score_quality
from fundtrail.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

# Synthetic low-quality text.
LOW_QUALITY_TEXT = " ### $$$" * 32


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def test_gradients_match_finite_differences():
    features = np.random.default_rng(1).normal(size=(9, 3))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])
    model = attention.train(features, offsets, labels, width=4, steps=5)

    def compute_loss():
        scores = model.forward(features, offsets).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(features, offsets, labels).items():
        for index in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            model.weights[name][index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_encoding_is_independent_of_batching():
    texts = [
        generate_text(1, 130),
        "",
        "a a a b\na b",
        LOW_QUALITY_TEXT,
        " ",
        generate_text(2, 64),
    ]
    batch_features, offsets = encode_passages(pa.array(texts), 64)
    assert np.diff(offsets).tolist() == [3, 1, 1, 1, 1, 1]
    assert np.array_equal(
        batch_features,
        np.vstack([encode_passages(pa.array([text]), 64)[0] for text in texts]),
    )


def test_attention_locates_single_low_quality_passage(spark):
    rows = [
        (n, generate_text(n, 64 * (1 + n % 23)) + LOW_QUALITY_TEXT * (n % 2))
        for n in range(200)
    ]
    labels = [*((n, 1 - n % 2) for n in range(200)), (None, 1), (9005, None)]
    unseen_rows = [
        (-1, generate_text(-1, 64 * 40) + LOW_QUALITY_TEXT),
        (-2, generate_text(-2, 100_000)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, *EDGE_CASE_ROWS, *unseen_rows])
    )
    scored_rows = score_quality(
        docs, fit_quality_model(docs, make_labels_df(spark, labels), max_passages=2000)
    ).collect()
    assert len(scored_rows) == docs.count()
    assert all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1)
        for row in scored_rows
    )
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert rows_by_id[-1].score < 0.3 < rows_by_id[-2].score
    assert np.argmax(rows_by_id[-1].attention) == 40


@pytest.mark.parametrize("labels, score", [([], 0), ([(9004, 1), (9001, 1)], 1)])
def test_single_class_labels_predict_base_rate(spark, labels, score):
    docs = documents(spark, EDGE_CASE_ROWS)
    scored_df = score_quality(
        docs, fit_quality_model(docs, make_labels_df(spark, labels))
    )
    assert [row.score for row in scored_df.collect()] == [score] * len(EDGE_CASE_ROWS)


def test_accuracy_on_held_out_documents(spark, data_dir):
    labels = dict(read_sample_rows(data_dir, "labels", ["doc_id", "quality"]))
    scores = quality_scores(spark, data_dir).collect()
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) > 0.95 * len(is_correct)
