import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from fundtrail.llm import bk_tree
from fundtrail.llm.jobs import near_duplicates
from fundtrail.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    find_hamming_edges,
    find_near_duplicate_groups,
)
from fundtrail.operators.frames import create_local_df
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def reference_simhash(text, shingle_size=3):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def partition(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def reference_hamming_pairs(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_components(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = partition(fingerprints, reference_hamming_pairs(fingerprints, 2))
    component_ids = {
        component: min(
            (
                doc_id
                for doc_id, fp in doc_fingerprints
                if fp in component and doc_id is not None
            ),
            default=None,
        )
        for component in set(components.values())
    }
    return [
        (doc_id, fp, component_ids[components[fp]]) for doc_id, fp in doc_fingerprints
    ]


def generate_random_walk_fingerprints(num_steps):
    """Generate fingerprints by flipping up to 4 bits per step. Half the steps only touch the low 12 bits."""
    rng = random.Random(5)
    fingerprints = [0, -1, -(2**63)]
    for step in range(num_steps):
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(12 if step % 2 else 63), rng.randint(1, 4))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted(set(fingerprints))


@settings(deadline=None)
@given(
    st.lists(st.text("aB é\n\t\x0b\x1c ", max_size=30), min_size=1), st.integers(1, 4)
)
def test_fingerprints_match_reference_simhash(texts, size):
    assert compute_fingerprints(pa.array(texts), size).view(np.uint64).tolist() == [
        reference_simhash(t, size) for t in texts
    ]


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_search_matches_brute_force(radius):
    fingerprints = np.array(generate_random_walk_fingerprints(400))
    probes, nodes = bk_tree.search(
        fingerprints, bk_tree.build_edges(fingerprints), fingerprints, radius
    )
    assert sorted(
        zip(fingerprints[probes], fingerprints[nodes])
    ) == reference_hamming_pairs(fingerprints.tolist(), radius)


def test_splitting_oversized_shards_preserves_connected_components(
    spark, without_broadcasts
):
    fingerprints = generate_random_walk_fingerprints(600)
    edges = find_hamming_edges(
        create_local_df(spark, zip(fingerprints), "fingerprint long"),
        radius=2,
        tree_size=40,
    ).collect()
    assert partition(fingerprints, edges) == partition(
        fingerprints, reference_hamming_pairs(fingerprints, 2)
    )


def test_sample_corpus_matches_brute_force(spark, data_dir):
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in reference_components(read_sample_rows(data_dir))
    ]
    assert_rows(
        near_duplicates(spark, data_dir).select(
            "doc_id", "fingerprint", "component_id"
        ),
        expected,
    )


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    long_text = generate_text(1, 40_000)
    rows = [*EDGE_CASE_ROWS, (1, long_text), (2, f"{long_text} more")]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = reference_components(rows)
    groups = find_near_duplicate_groups(docs).collect()
    assert_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups],
        expected,
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    id_counts = Counter(row.doc_id for row in deduplicated_df.collect())
    assert id_counts == Counter([None, None, 9001, 9004, 9005, 9005, 9006, -(2**63), 1])
