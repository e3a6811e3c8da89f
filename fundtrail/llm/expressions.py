"""Column expressions for texts and arrays. They run in the JVM and scale near-linearly on very long texts."""

from __future__ import annotations

import json
import operator
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_SCAN_BLOCK = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating `value` once. Catalyst would otherwise recompute it per lambda element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested Python value as a single literal, keeping the query plan small regardless of entry count."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def normalize_text(text: Column) -> Column:
    """Lower-case A-Z and join the words of `text` with single spaces.

    A word is a run of ASCII letters, digits and non-ASCII characters.
    """
    translated = F.translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.trim(F.regexp_replace(translated, "  +", " "))


def exclusive_scan(
    values: Column, zero: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an exclusive prefix scan: element i combines `zero` and all `values` before position i.

    `combine` must be associative. Appending to an array copies it, so the values are scanned in short blocks,
    each seeded from a scan of the block totals.
    """

    def scan(block: Column, initial: Column) -> Column:
        return F.aggregate(
            F.slice(block, 1, F.size(block) - 1),
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(combine(F.element_at(acc, -1), x))),
        )

    def split_into_blocks(arr: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(arr), F.lit(_SCAN_BLOCK))
        return F.transform(starts, lambda start: F.slice(arr, start, _SCAN_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, zero, lambda acc, x: combine(acc, x)),
        )
        return F.flatten(F.zip_with(blocks, scan(totals, zero), scan))

    return let(
        values,
        lambda arr: F.when(
            F.size(arr) > 0, let(split_into_blocks(arr), scan_blocks)
        ).otherwise(arr),
    )


def find_match_spans(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = F.length
) -> Column:
    """Return the leftmost non-overlapping matches of `pattern` as structs of `start`, exclusive `end` and `match`.

    Offsets are zero-based, in the unit measured by `length_fn` (code points by default). `pattern` must not match
    the empty string. Both `pattern` and `text` are evaluated twice.
    """

    def build_spans(matches: Column) -> Column:
        lengths = F.zip_with(
            F.split(text, pattern),
            matches,
            lambda gap, match: F.array(length_fn(gap), length_fn(match)),
        )
        return let(
            exclusive_scan(F.flatten(lengths), F.lit(0), operator.add),
            lambda offsets: F.transform(
                matches,
                lambda match, i: F.struct(
                    offsets[2 * i + 1].alias("start"),
                    offsets[2 * i + 2].alias("end"),
                    match.alias("match"),
                ),
            ),
        )

    all_matches = F.regexp_extract_all(text, pattern, 0)
    return let(
        all_matches,
        lambda matches: F.when(F.size(matches) > 0, build_spans(matches)).otherwise(
            F.array()
        ),
    )


def concat_distinct(values: Column) -> Column:
    """Return the distinct strings of an array, sorted and joined with commas."""
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")
