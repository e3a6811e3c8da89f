from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundtrail.llm.jobs import packed_sequences
from fundtrail.llm.packing import pack_best_fit, build_sequences, pack_documents
from fundtrail.llm.tokens import Tokenizer
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

COSTS = {8: 12, 16: 20, 32: 48}


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark)


def test_best_fit_opens_cheapest_bins_and_shrinks_them_to_fit():
    # 20 needs the largest bin. 13 and 11 leave gaps of 3 and 1, which the last two chunks fill exactly.
    assert pack_best_fit([20, 13, 11, 3, 1], COSTS) == (
        [0, 1, 0, 1, 0],
        [0, 0, 20, 13, 31],
        [32, 16],
    )
    # The first chunk opens a bin of 16, the cheapest per token, but nothing else fits, so it shrinks to 8.
    assert pack_best_fit([7, 10, 10], COSTS) == ([0, 1, 2], [0, 0, 0], [8, 16, 16])


@given(st.lists(st.integers(1, 32)))
def test_chunks_do_not_overlap_and_bin_capacities_are_minimal(sizes):
    bins, offsets, capacities = pack_best_fit(sizes, COSTS)
    bin_loads = Counter()
    for bin_id, offset, size in zip(bins, offsets, sizes, strict=True):
        assert offset == bin_loads[bin_id]
        bin_loads[bin_id] += size
    assert capacities == [
        min(size for size in COSTS if size >= bin_loads[bin_id])
        for bin_id in range(len(bin_loads))
    ]


def test_sequences_preserve_all_tokens_of_edge_case_rows(spark, tokenizer):
    whitespace_text = "it's  two \n spaces ,  \t<|endoftext|> 's é   x  "
    rows = [
        *EDGE_CASE_ROWS,
        (-1, whitespace_text),
        (-2, generate_text(0, 20_000)),
        *((n, generate_text(n, n % 17)) for n in range(200)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    placements = pack_documents(docs, tokenizer, COSTS, shard_pieces=100)
    sequences = {
        row.sequence_id: row
        for row in build_sequences(docs, placements, tokenizer).collect()
    }
    assert all(len(row.input_ids) == row.capacity for row in sequences.values())

    actual = [
        (
            row.doc_id,
            row.token_start,
            *sequences[row.sequence_id].input_ids[row.offset :][: row.n_tokens],
        )
        for row in placements.collect()
    ]
    encoded = [
        (doc_id, [*tokenizer.encode(text or ""), tokenizer.end_of_text])
        for doc_id, text in rows
    ]
    assert_rows(
        actual,
        [
            (doc_id, i, *ids[i : i + 32])
            for doc_id, ids in encoded
            for i in range(0, len(ids), 32)
        ],
    )


def test_token_count_matches_encoded_length_for_long_whitespace_run(spark, tokenizer):
    docs = documents(spark, [(1, f"a b{' ' * 1_200_000}c")])
    token_count, encoded_length = docs.select(
        tokenizer.token_counts(), F.size(tokenizer.tokens())
    ).first()
    assert token_count == encoded_length > 1000


def test_packing_is_independent_of_row_order_and_partitioning(spark, tokenizer):
    rows = [(n, generate_text(n, n % 9)) for n in range(300)]
    input_dfs = documents(spark, rows), documents(spark, rows[::-1]).repartition(5)
    assert_rows(
        *(
            pack_documents(docs, tokenizer, COSTS, shard_pieces=50).collect()
            for docs in input_dfs
        )
    )


def test_sample_corpus_packs_all_tokens_with_high_utilization(
    spark, data_dir, tokenizer
):
    chunks = packed_sequences(spark, data_dir).collect()
    token_counts = defaultdict(int)
    for chunk in chunks:
        token_counts[chunk.doc_id] += chunk.n_tokens
    assert token_counts == {
        doc_id: len(tokenizer.encode(text)) + 1
        for doc_id, text in read_sample_rows(data_dir)
    }
    assert sum(token_counts.values()) > 0.98 * sum(
        {chunk.sequence_id: chunk.capacity for chunk in chunks}.values()
    )
