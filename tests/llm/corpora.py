"""Small test corpora. All texts, insults and credentials in these tests are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.operators.frames import create_local_df

# Nulls, blanks, duplicate rows, an ID with two texts, boundary IDs, and characters of one to four bytes.
EDGE_CASE_ROWS = [
    (None, None),
    (None, "no id on this one"),
    (None, "nor on this"),
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\n "),
    (9004, "the same row twice"),
    (9004, "the same row twice"),
    (9005, "one id with a first text"),
    (9005, "and quite another second one"),
    (9006, "?!... 123 \x00"),
    (-(2**63), "ÉTÉ İstanbul K 東京 🙂🙂 a b"),
    (2**63 - 1, "THE SAME ROW TWICE"),
]

# Names that collide with the operators' output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    score label features prediction probability rawPrediction lang_pred attention n_words n_hit spans item_ids secrets
    detections licenses n_lines n_removed line line_no doc row key row_key kept once value name count fingerprint
    length _key a.b
""".split()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMNS})


def read_sample_rows(
    data_dir: str, table: str = "documents", columns: Sequence[str] = ("doc_id", "text")
) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def generate_text(
    seed: int, num_words: int, syllables: str = "ta ne ri so lum ver an el"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
