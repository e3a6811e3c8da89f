import zlib

import pyarrow as pa
import pytest

from fundtrail.llm.jobs import toxicity_scores
from fundtrail.llm.toxic_features import LEXICONS, toxicity_features
from fundtrail.llm.toxicity import fit_toxicity_model, score_toxicity
from fundtrail.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, toxic int")


def test_features_match_hand_computed_values():
    # The insults are synthetic test data.
    texts = ["YOU utter idiot!!", "idiot", "1d10t i.d.i.o.t idiooot you", ""]
    features = {
        name: values.tolist()
        for name, values in toxicity_features(pa.array(texts), LEXICONS).items()
    }
    assert features["insult_density"] == [1 / 3, 1, 0, 0]
    assert features["second_person_closeness"] == [0.5, 0, 0, 0]
    assert features["capital_rate"] == [3 / 17, 0, 0, 0]
    assert features["punctuation_run_rate"] == [1 / 17, 0, 0, 0]
    assert features["disguised_density"] == [0, 0, 3 / 8, 0]
    assert features["stretched_letter_rate"] == [0, 0, 2 / 27, 0]


def test_out_of_lexicon_term_is_learned_and_detected_at_end_of_long_text(spark):
    rows = [
        (n, generate_text(n, 40) + " grobnik" * 2 * (n % 5 == 0)) for n in range(300)
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(300)),
        (None, 1),
        (5, 0),
        (9001, 0),
        (9004, 0),
        (9005, None),
    ]
    unseen_rows = [
        (-1, f"{generate_text(1, 100_000)} Grobnik, grobnik"),
        (-2, generate_text(2, 100_000)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, *EDGE_CASE_ROWS, *unseen_rows])
    )
    model = fit_toxicity_model(docs, make_labels_df(spark, labels), trees=5)
    assert model.stems == ["gro", "grob", "grobn", "grobni", "grobnik"]
    scored_df = score_toxicity(docs, model)
    assert scored_df.columns == docs.columns
    scored_rows = scored_df.collect()
    assert len(scored_rows) == docs.count()
    assert all(
        0 <= row.score <= 1 and (row.score > 0.5) == ("grobnik" in (row.text or ""))
        for row in scored_rows
    )


@pytest.mark.parametrize("labels, score", [([], 0), ([(9004, 1), (9002, 1)], 1)])
def test_single_class_labels_predict_base_rate(spark, labels, score):
    docs = documents(spark, EDGE_CASE_ROWS)
    scored_df = score_toxicity(
        docs, fit_toxicity_model(docs, make_labels_df(spark, labels))
    )
    assert [row.score for row in scored_df.collect()] == [score] * len(EDGE_CASE_ROWS)


def test_conflicting_labels_on_identical_texts_score_one_half(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    scored_df = score_toxicity(
        docs,
        fit_toxicity_model(
            docs, make_labels_df(spark, [(9001, 0), (9002, 1)]), trees=2
        ),
    )
    assert {row.score for row in scored_df.collect()} == {0.5}


def test_accuracy_on_held_out_documents(spark, data_dir):
    labels = dict(read_sample_rows(data_dir, "labels", ["doc_id", "toxic"]))
    scores = toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) > 0.97 * len(is_correct)
