import random

import duckdb
import pyarrow as pa
import pytest

from fundtrail.llm.jobs import deduplicated_lines
from fundtrail.llm.line_dedup import dedup_lines, drop_duplicate_lines
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def reference_line_dedup(rows, max_edits):
    all_lines = [
        (doc_id, i, line)
        for doc_id, text in sorted(rows)
        for i, line in enumerate(text.split("\n"))
    ]
    # DuckDB computes edit distance on bytes, so map each character to a single byte first.
    char_map = {
        ord(char): code
        for code, char in enumerate(
            sorted({c for _, _, line in all_lines for c in line}), 1
        )
    }
    assert len(char_map) < 128
    non_blank = [
        {"n": n, "line": line.translate(char_map)}
        for n, (_, _, line) in enumerate(all_lines)
        if line.strip()
    ]
    connection = duckdb.connect()
    connection.register("lines", pa.Table.from_pylist(non_blank))
    duplicates = connection.execute(f"""
        SELECT DISTINCT later.n FROM lines later JOIN lines earlier ON earlier.n < later.n
        WHERE CASE WHEN abs(length(later.line) - length(earlier.line)) <= {max_edits}
                   THEN levenshtein(later.line, earlier.line) <= {max_edits} END
    """).fetchall()
    removed = {all_lines[n][:2] for [n] in duplicates}
    for doc_id, text in rows:
        lines = text.split("\n") if text else []
        remaining = [line for i, line in enumerate(lines) if (doc_id, i) not in removed]
        yield doc_id, "\n".join(remaining), len(lines), len(lines) - len(remaining)


def generate_near_duplicate_lines(count):
    """Generate lines with lengths around the chunk size by applying a few random edits to earlier lines."""
    rng = random.Random(8)
    lines = [
        "".join(rng.choices("abé🙂 ", k=length))
        for length in (1, 2, 3, 8, 30, 31, 32, 33, 63, 64, 65, 70)
    ]
    for _ in range(count):
        line = rng.choice(lines)
        for _ in range(rng.randint(0, 3)):
            pos = rng.choice(
                [0, len(line), max(len(line) - 1, 0), 31, 32, rng.randint(0, len(line))]
            )
            line = (
                line[:pos]
                + rng.choice(["", "a", "é", "Z"])
                + line[pos + rng.randint(0, 1) :]
            )
        lines.append(line)
    rng.shuffle(lines)
    return lines


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_dedup_lines_matches_brute_force(spark, without_broadcasts, max_edits):
    lines = generate_near_duplicate_lines(300)
    rows = [
        (-start, "\n".join(lines[start : start + 4]))
        for start in range(0, len(lines), 4)
    ]
    assert_rows(
        dedup_lines(documents(spark, rows), max_edits),
        reference_line_dedup(rows, max_edits),
    )


def test_sample_corpus_matches_brute_force(spark, data_dir):
    small_data_dir = data_dir.removesuffix("sf0.01") + "sf0.001"
    assert_rows(
        deduplicated_lines(spark, small_data_dir),
        reference_line_dedup(read_sample_rows(small_data_dir), 1),
    )


def test_preserves_edge_case_rows_and_drops_long_near_duplicates(spark):
    half = generate_text(1, 15_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{half}x{half}"),
        (2, f"{half}{half}\n\nits own line"),
        (3, f"{half}y{half}\n "),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_duplicate_lines(docs)
    assert deduplicated.columns == docs.columns
    expected = [*EDGE_CASE_ROWS, rows[-3], (2, "\nits own line")]
    assert_rows(
        deduplicated.select("doc_id", "text", "n_removed"),
        [(*row, "own") for row in expected],
    )


def test_null_id_sorts_last_and_null_text_has_no_lines(spark):
    docs = documents(spark, [(None, "shared line"), (7, "shared lines"), (8, None)])
    assert_rows(
        dedup_lines(docs),
        [(None, "", 1, 1), (7, "shared lines", 1, 0), (8, None, 0, 0)],
    )
