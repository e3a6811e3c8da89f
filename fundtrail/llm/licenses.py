"""Licence detection with ordered signature rules, in a single pass of DataFrame functions without a shuffle.

Rules are prefiltered by keyword, so a regular expression runs only if its keyword occurs in the text. The rules
are embedded in the query plan as literal data, so the plan is the same size for ten rules or a thousand.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtrail.llm.corpus import text_or_empty, with_struct_fields
from fundtrail.llm.expressions import (
    nested_literal,
    let,
    find_match_spans,
    normalize_text,
    exclusive_scan,
)
from fundtrail.llm.license_rules import LICENSE_RULES, LicenseRule

_RULE_SCHEMA = (
    "struct<rule:int, label:string, pattern:string, priority:int, confidence:double>"
)


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = LICENSE_RULES
) -> DataFrame:
    """Detect licences in each document and add `n_words`, `detections`, `licenses` and `score`.

    Words come from `normalize_text`; null text has none. `detections` lists every match in text order, with its
    word span [`start`, `end`), `label`, `rule` index, `confidence` and `suppressed` flag. A match is suppressed if
    it is contained in a match of the same priority or starts inside one of higher priority. For matches with the
    same span and priority, the earliest rule wins. `licenses` holds the sorted distinct labels of the unsuppressed
    matches, and `score` is their highest confidence, or 0 if there are none.
    """

    def summarize(words: Column, detections: Column) -> Column:
        unsuppressed = F.filter(detections, lambda detection: ~detection["suppressed"])
        return F.struct(
            _count_words(words).cast("long").alias("n_words"),
            detections.alias("detections"),
            F.sort_array(F.array_distinct(unsuppressed["label"])).alias("licenses"),
            F.coalesce(F.array_max(unsuppressed["confidence"]), F.lit(0.0)).alias(
                "score"
            ),
        )

    def scan(words: Column) -> Column:
        resolved = let(
            _find_matches(words, rules),
            lambda matches: _resolve_overlaps(matches, rules),
        )
        return let(resolved, lambda detections: summarize(words, detections))

    # Prefix each word with one space, so the space count equals the word count and spaces mark word boundaries.
    return with_struct_fields(
        docs, let(F.rtrim(F.concat(F.lit(" "), normalize_text(text_or_empty()))), scan)
    )


def _count_words(words: Column) -> Column:
    return F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" ")))


def _find_matches(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the matches of the rules whose keyword occurs in `words`.

    Matches are sorted by start position, then descending priority, descending length and rule index.
    """
    rules_by_keyword = defaultdict(list)
    for index, rule in enumerate(rules):
        rules_by_keyword[rule.keyword].append(
            {**rule._asdict(), "rule": index, "pattern": f" (?:{rule.pattern})(?![^ ])"}
        )
    keywords = F.array_intersect(
        F.split(words, " "), nested_literal(list(rules_by_keyword), "array<string>")
    )
    rule_lookup = nested_literal(
        rules_by_keyword, f"map<string, array<{_RULE_SCHEMA}>>"
    )
    candidate_rules = F.flatten(
        F.transform(keywords, lambda keyword: rule_lookup[keyword])
    )

    def match_rule(rule: Column) -> Column:
        def with_sort_key(span: Column) -> Column:
            sort_key = F.array(
                span["start"], -rule["priority"], -span["end"], rule["rule"]
            )
            return F.struct(
                sort_key.alias("order"), span.alias("span"), rule.alias("rule")
            )

        return F.transform(
            find_match_spans(words, rule["pattern"], _count_words), with_sort_key
        )

    return F.sort_array(F.flatten(F.transform(candidate_rules, match_rule)))


def _resolve_overlaps(matches: Column, rules: Sequence[LicenseRule]) -> Column:
    """Flag suppressed matches by scanning the sorted `matches` with a running maximum end position per priority."""
    priorities = nested_literal(sorted({rule.priority for rule in rules}), "array<int>")

    def get_ends_by_priority(match: Column) -> Column:
        end = match["span"]["end"]
        return F.transform(
            priorities,
            lambda priority: F.when(
                priority == match["rule"]["priority"], end
            ).otherwise(0),
        )

    def elementwise_max(left: Column, right: Column) -> Column:
        return F.zip_with(left, right, lambda x, y: F.greatest(x, y))

    def build_detection(match: Column, max_ends: Column) -> Column:
        span, rule = match["span"], match["rule"]

        def is_suppressed_by(priority: Column, end: Column) -> Column:
            is_contained = (priority == rule["priority"]) & (end >= span["end"])
            return is_contained | (priority > rule["priority"]) & (end > span["start"])

        suppressed = F.array_contains(
            F.zip_with(priorities, max_ends, is_suppressed_by), True
        )
        fields = [span[name].alias(name) for name in ("start", "end")]
        fields += [rule[name].alias(name) for name in ("label", "rule", "confidence")]
        return F.struct(*fields, suppressed.alias("suppressed"))

    zeros = F.transform(priorities, lambda priority: priority * 0)
    return F.zip_with(
        matches,
        exclusive_scan(
            F.transform(matches, get_ends_by_priority), zeros, elementwise_max
        ),
        build_detection,
    )
