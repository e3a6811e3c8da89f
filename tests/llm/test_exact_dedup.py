import hashlib
import random
from collections import Counter, defaultdict

import duckdb

from fundtrail.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicate_groups
from fundtrail.llm.jobs import exact_duplicates
from fundtrail.llm.plain_sql import EXACT_DUPLICATES_SQL
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.usage import usage_of


def assert_grouped_by_text(groups, rows):
    ids_by_hash = defaultdict(list)
    for doc_id, text in rows:
        ids_by_hash[hashlib.sha256(ascii_lower(text).encode()).hexdigest()].append(
            doc_id
        )
    keep_ids = {
        digest: max((i for i in ids if i is not None), default=None)
        for digest, ids in ids_by_hash.items()
    }
    expected = [
        (doc_id, keep_ids[digest], len(ids), digest)
        for digest, ids in ids_by_hash.items()
        for doc_id in ids
    ]
    actual = groups.collect()
    assert_rows(
        [(row.doc_id, row.keep_id, row.group_size, row.text_sha256) for row in actual],
        expected,
    )
    assert_rows(
        [(row.text_sha256, row.doc_id) for row in actual if row.kept], keep_ids.items()
    )


def test_sample_corpus_matches_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    assert_rows(
        exact_duplicates(spark, data_dir),
        connection.execute(EXACT_DUPLICATES_SQL).fetchall(),
    )


def test_groups_by_text_with_shared_and_salted_blocks(spark, without_broadcasts):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(["abcd", "ABCD", "éé", "ÉÉ", "a"], k=rng.randint(0, 4)))
        for _ in range(400)
    ]
    rows = list(enumerate(texts + ["abcdabcda"] * 200))
    assert_grouped_by_text(
        find_exact_duplicate_groups(
            documents(spark, rows), block_bytes=4, rows_per_salt=10
        ),
        rows,
    )


def test_handles_edge_cases_and_long_texts_differing_by_one_character(spark):
    half = generate_text(1, 50_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{half}x{half}"),
        (2, f"{half}y{half}"),
        (3, f"{half}X{half}"),
    ]
    assert_grouped_by_text(
        find_exact_duplicate_groups(
            with_conflicting_columns(documents(spark, rows)), block_bytes=2**16
        ),
        rows,
    )


def test_keeps_one_row_per_distinct_text(spark):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (1, "twice"), (1, "twice")])
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    text_counts = Counter(ascii_lower(row.text) for row in deduplicated.collect())
    assert text_counts == Counter({ascii_lower(row.text) for row in docs.collect()})


def test_unique_block_contents_are_not_shuffled(spark):
    # Use random hex digits so that compression doesn't mask the shuffle size.
    texts = [random.Random(seed).randbytes(32_000).hex() for seed in range(100)]
    rows = list(enumerate([*texts, texts[0].upper(), texts[1][:2048]]))
    docs = documents(spark, rows).localCheckpoint()
    with usage_of(spark) as usage:
        assert_grouped_by_text(find_exact_duplicate_groups(docs), rows)
    assert 0 < usage.shuffled_bytes < sum(map(len, texts)) / 3
