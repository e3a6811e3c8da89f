import hashlib
import random
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fundtrail.llm.batches import lengths_to_bounds
from fundtrail.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_spans,
)
from fundtrail.llm.fm_index import FmIndex, build_suffix_array
from fundtrail.llm.jobs import benchmark_overlap
from fundtrail.operators.frames import create_local_df
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    reference_tokenize,
    read_sample_rows,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def reference_ngram_matches(rows, items, ngram_size):
    ngram_index = defaultdict(set)
    for item_id, words in (
        (item_id, reference_tokenize(text)) for item_id, text in items
    ):
        for i in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[tuple(words[i : i + ngram_size])].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, words in ((doc_id, reference_tokenize(text)) for doc_id, text in rows):
        windows = (
            (i, tuple(words[i : i + length]))
            for length in lengths
            for i in range(len(words))
        )
        matches = [(i, window) for i, window in windows if window in ngram_index]
        matched_positions = {
            pos for i, window in matches for pos in range(i, i + len(window))
        }
        item_ids = {
            str(item_id)
            for _, window in matches
            for item_id in ngram_index[window] - {None}
        }
        yield doc_id, len(words), len(matched_positions), sorted(item_ids)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([1, 2, 3, 255, 256, 70_000]), min_size=1, max_size=12),
    st.integers(1, 20),
)
def test_fm_index_finds_all_occurrences(motif, repeats):
    text = motif * repeats + motif[::-1]
    assert build_suffix_array(np.array([*text, 0])).tolist() == sorted(
        range(len(text) + 1), key=lambda i: text[i:]
    )
    patterns = [
        motif,
        motif[:1],
        motif[-2:] + motif[:2],
        [4],
        [2, 1],
        [2**17 + 1],
        [257, 1],
    ]
    actual = FmIndex(np.array(text), 4).occurrences(
        np.concatenate(patterns), lengths_to_bounds(list(map(len, patterns)))
    )
    expected = [
        (n, i)
        for n, pat in enumerate(patterns)
        for i in range(len(text))
        if text[i : i + len(pat)] == pat
    ]
    assert sorted(zip(*actual)) == expected


def test_sample_corpus_matches_ngram_reference(spark, data_dir):
    items = read_sample_rows(data_dir, "benchmark", ["item_id", "text"])
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in reference_ngram_matches(
            read_sample_rows(data_dir), items, 10
        )
    ]
    report = benchmark_overlap(spark, data_dir)
    assert any(row[-1] for row in expected)
    assert_rows(report.drop("removal_spans"), expected)
    assert "Exchange" not in get_physical_plan(report)


def test_edge_cases_match_reference_with_small_shards_and_blocks(spark):
    rng = random.Random(2)

    def random_text(max_words):
        return "".join(
            rng.choice(["a ", "B, ", "é-", "É ", "c\n"])
            for _ in range(rng.randint(0, max_words))
        )

    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, random_text(40)) for doc_id in range(150)),
        (150, "a b " * 60_000),
    ]
    items = [(item_id, f"{random_text(8)} a b a") for item_id in range(5, 25)]
    items += [(None, "first text"), (0, "a b a b"), (1, None), (2, "...")]
    items += [(3, "ROW twice"), (3, "row twice"), (4, "東京")]
    docs = with_conflicting_columns(documents(spark, rows))
    result = find_contamination(
        docs,
        make_benchmark_df(spark, items),
        window_words=4,
        shard_bytes=300,
        block_bytes=400,
    )
    actual = [
        (row.doc_id, row.n_words, row.n_hit, str(row.item_ids))
        for row in result.collect()
    ]
    assert_rows(
        actual,
        [
            (*counts, str(ids))
            for *counts, ids in reference_ngram_matches(rows, items, 4)
        ],
    )


def test_contaminated_spans_are_merged_and_removed(spark):
    benchmark = make_benchmark_df(spark, [(1, "one two three four"), (2, "five six")])
    rows = [
        (1, "🙂 é One, two three FOUR five six; kept. five  six!"),
        (2, "one two"),
        (3, "three four"),
        (4, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    cleaned = remove_spans(find_contamination(docs, benchmark, window_words=3), "_")
    assert_rows(cleaned.select("doc_id", "text"), [(1, "🙂 é _; kept. _!"), *rows[1:]])
    assert_rows(
        drop_contaminated(docs, benchmark, window_words=3),
        docs.filter("doc_id > 1").collect(),
    )


def test_empty_benchmark_drops_no_documents(spark):
    assert_rows(
        drop_contaminated(
            documents(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, [])
        ),
        EDGE_CASE_ROWS,
    )
