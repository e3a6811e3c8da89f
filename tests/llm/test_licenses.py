import re

from hypothesis import given, settings
from hypothesis import strategies as st

from fundtrail.llm.jobs import license_findings
from fundtrail.llm.license_rules import LICENSE_RULES
from fundtrail.llm.licenses import scan_licenses
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    reference_tokenize,
    read_sample_rows,
    with_conflicting_columns,
)

LICENSE_STATEMENT_CASES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "See the GNU Lesser General Public License for details.": ["lgpl"],
    "the GNU Affero General Public License, version 3": ["agpl-3.0"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "MIT License. Or, if you like, the Apache License.": ["apache", "mit"],
    "They submit license forms mit Licensee.": [],
}


def test_reports_most_specific_license(spark):
    scanned = scan_licenses(documents(spark, enumerate(LICENSE_STATEMENT_CASES)))
    assert {
        row.text: row.licenses for row in scanned.collect()
    } == LICENSE_STATEMENT_CASES
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(scanned))


def reference_license_matches(text):
    normalized = "".join(f" {word}" for word in reference_tokenize(text))
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_id,
            rule.priority,
        )
        for rule_id, rule in enumerate(LICENSE_RULES)
        for match in re.finditer(f" (?:{rule.pattern})(?![^ ])", normalized)
    ]

    def suppresses(other, hit):
        (start, end, rule_id, priority), (
            hit_start,
            hit_end,
            hit_rule_id,
            hit_priority,
        ) = (other, hit)
        if priority != hit_priority:
            return priority > hit_priority and start <= hit_start < end
        return (
            rule_id < hit_rule_id
            if other[:2] == hit[:2]
            else start <= hit_start and hit_end <= end
        )

    return sorted(
        (*hit[:3], any(suppresses(other, hit) for other in matches)) for hit in matches
    )


def generate_rule_examples(rule):
    examples = []

    @settings(max_examples=4, derandomize=True, database=None)
    @given(st.from_regex(rule.pattern.replace("[^ ]", "[a-z]"), fullmatch=True))
    def collect_examples(example):
        examples.append(example)

    collect_examples()
    return examples


def test_keyword_prefilter_and_suppression_match_brute_force(spark):
    assert len(LICENSE_RULES) > 200
    texts = [", ".join(generate_rule_examples(rule)).title() for rule in LICENSE_RULES]
    rows = [*enumerate(texts), (-1, " ".join(texts[::2])), *EDGE_CASE_ROWS]
    scanned = scan_licenses(with_conflicting_columns(documents(spark, rows))).collect()
    assert len(scanned) == len(rows)
    for row in scanned:
        actual = sorted(
            (hit.start, hit.end, hit.rule, hit.suppressed) for hit in row.detections
        )
        assert actual == reference_license_matches(row.text), row.text
        assert row.n_words == len(reference_tokenize(row.text))
        assert (row.score > 0) == bool(actual)


def test_finds_all_matches_in_long_text(spark):
    [row] = scan_licenses(documents(spark, [(1, "MIT License, é " * 40_000)])).collect()
    assert [hit.start for hit in row.detections] == list(range(0, 120_000, 3))


def test_counts_all_base_phrases_in_sample_corpus(spark, data_dir):
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    expected = []
    for doc_id, words in (
        (doc_id, reference_tokenize(text))
        for doc_id, text in read_sample_rows(data_dir)
    ):
        starts = range(len(words))
        matches = {
            i: name
            for name, phrase in phrases.items()
            for i in starts
            if words[i : i + len(phrase)] == phrase
        }
        bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    report = license_findings(spark, data_dir).collect()
    assert_rows([row[:6] for row in report], expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in report
    )
