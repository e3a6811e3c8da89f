import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fundtrail.llm.jobs import language_predictions
from fundtrail.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    iter_ngram_blocks,
)
from fundtrail.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

TRAINING_ROWS = [
    ("aa", "Bab ab"),
    ("aa", "abba"),
    ("bb", "cab écé"),
    (None, "ccc"),
    ("cc", None),
    ("cc", "123"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_local_df(spark, TRAINING_ROWS, "lang string, text string")
    )


def ngrams(text):
    padded = f" {text.lower()} "
    return [
        padded[i : i + size]
        for size in (1, 2, 3)
        for i in range(len(padded) - size + 1)
    ]


def test_scores_match_naive_bayes_without_feature_hashing(spark, model):
    counts = {
        "aa": Counter(ngrams("Bab ab") + ngrams("abba")),
        "bb": Counter(ngrams("cab écé")),
    }
    priors = {"aa": 2, "bb": 1}
    vocab = counts["aa"] + counts["bb"]
    for row in identify_languages(
        documents(spark, enumerate(["a", "CA", "bÉ", "zz", "cab"])), model
    ).collect():
        features = [gram for gram in ngrams(row.text) if gram in vocab]
        joint_probs = {
            lang: priors[lang]
            * math.prod(
                (freq[gram] + 0.1) / (freq.total() + 0.1 * len(vocab))
                for gram in features
            )
            for lang, freq in counts.items()
        }
        assert row.lang_pred == max(joint_probs, key=joint_probs.get)
        assert row.score == pytest.approx(
            max(joint_probs.values()) / sum(joint_probs.values()), abs=1e-5
        )


@pytest.mark.parametrize("block_chars", [1, 2, 3, 7])
def test_ngrams_are_independent_of_block_boundaries(block_chars):
    def count_ngrams(texts, block_size):
        return Counter(
            (texts[text_idx], bucket)
            for block in iter_ngram_blocks(pa.array(texts), 4, 20, block_size)
            for text_idx, buckets in zip(
                block.texts, np.split(block.buckets, block.starts[1:], axis=1)
            )
            for bucket in buckets[buckets < 2**20]
        )

    texts = ["Ab é", "", "x", "longer text"]
    assert count_ngrams(texts, block_chars) == sum(
        (count_ngrams([text], 100) for text in texts), Counter()
    )


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (1, generate_text(1, 100_000, "ab ba"))])
    )
    predictions = identify_languages(docs, model).collect()
    assert len(predictions) == docs.count()
    assert all(
        (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        for row in predictions
    )
    filtered = filter_by_language_score(docs, model)
    assert filtered.columns == docs.columns
    assert Counter(row.text for row in filtered.collect()) == Counter(
        row.text for row in predictions if row.score >= 0.8
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    model = fit_language_model(
        create_local_df(spark, [(None, "abc")], "lang string, text string")
    )
    assert tuple(identify_languages(documents(spark, [(1, "abc")]), model).first()) == (
        1,
        "abc",
        "und",
        0.0,
    )


def test_model_size_is_bounded_with_many_languages(spark):
    rows = [(n, f"l{n}", chr(0x4E00 + n) * 20) for n in range(100)]
    docs = create_local_df(spark, rows, "doc_id long, lang string, text string")
    model = fit_language_model(docs, max_cells=2**17)
    assert model.log_likelihoods.size <= 2**17
    assert identify_languages(docs, model).filter("lang = lang_pred").count() == 100


def test_accuracy_on_held_out_documents(spark, data_dir):
    labels = dict(read_sample_rows(data_dir, columns=["doc_id", "lang"]))
    predictions = language_predictions(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) > 0.97 * len(is_correct)
