import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundtrail.llm.jobs import secret_findings
from fundtrail.llm.secret_rules import SECRET_RULES, SecretRule
from fundtrail.llm.secret_scan import candidates, scan_secrets, build_trigram_index
from fundtrail.llm.trigram_queries import (
    MATCH_ALL,
    Query,
    build_trigram_query,
    trigrams_of,
)
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    read_sample_rows,
    with_conflicting_columns,
)

# These credentials are fake: each is a prefix followed by repeated filler characters.
FAKE_SECRET_TEXTS = [
    "🙂é PassWord = 'xxxxxxxx' and api_key:short, ApiKey=yyyyyy",
    "secret=token = zzzzzzzz; toKen=zzzzzzzz",
    f"token={'ab12' * 8} AKIA{'X' * 16} AKIA{'X' * 15} {'f' * 23}",
    f"ghp_{'x' * 36} xoxb-{'0' * 12} sk_live_{'x' * 24} db://user:xxxx@host",
    "-----BEGIN RSA PRIVATE KEY-----\nxxxx\n-----END RSA PRIVATE KEY-----",
    *(f"{'é' * prefix_length} passwd=xxxxxx" for prefix_length in range(1016, 1027)),
]


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(subquery, text) for subquery in query.parts
    )


def reference_secret_matches(text, rules):
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_chars
    ]
    return [
        (rules[rule_index].kind, start, end)
        for start, rule_index, end in sorted(matches)
    ]


def test_query_contains_only_required_trigrams():
    assert build_trigram_query(r"AKIA\w+") == Query(True, ("aki", "kia"))
    assert build_trigram_query("(cat|dog)s*x.") == Query(False, ("cat", "dog"))
    assert build_trigram_query("ab[cd]") == Query(False, ("abc", "abd"))
    for pattern in (
        "[0-9a-f]+",
        "abc|d",
        "(abc)*",
        r"\p{L}abc",
        "[a-c&&[^b]]xyz",
        "[a[b]]xyz",
        r"a\vb",
    ):
        assert build_trigram_query(pattern) == MATCH_ALL


@pytest.mark.parametrize(
    "pattern",
    [
        *(rule.pattern for rule in SECRET_RULES),
        "a(bc)?d{2,3}(ef|g)+hi",
        "x(?!abc)[^q]yz(?:|é)end{0}s",
    ],
)
@settings(max_examples=15, deadline=None)
@given(st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    assert matches_query(
        build_trigram_query(pattern),
        data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True)),
    )


def test_index_selects_only_documents_with_all_required_trigrams(spark):
    query = build_trigram_query("passw(or)?d")
    docs = documents(
        spark, enumerate(["PASSWD", "pass sword", "a password", "passw swd", "nothing"])
    )
    assert (
        candidates(
            build_trigram_index(docs, trigrams_of(query), shard_docs=2), {0: query}
        ).count()
        == 3
    )


def test_edge_case_rows_match_full_scan(spark, without_broadcasts):
    rows = [
        *enumerate(FAKE_SECRET_TEXTS),
        *EDGE_CASE_ROWS,
        (None, FAKE_SECRET_TEXTS[0]),
        (-1, "é token=xxxxxx " * 30_000),
    ]
    scanned_df = scan_secrets(
        with_conflicting_columns(documents(spark, rows)), shard_docs=4
    )
    actual = [
        (row.doc_id, str([tuple(secret) for secret in row.secrets]))
        for row in scanned_df.collect()
    ]
    assert_rows(
        actual,
        [
            (doc_id, str(reference_secret_matches(text, SECRET_RULES)))
            for doc_id, text in rows
        ],
    )
    assert not re.search("Python|Arrow", get_physical_plan(scanned_df))


def test_rules_without_trigrams_fall_back_to_full_scan(spark):
    scanned_df = scan_secrets(
        documents(spark, [(1, "a 1234")]), [SecretRule("pin", "[0-9]{4}")]
    )
    assert scanned_df.first().secrets == [("pin", 2, 6)]


def test_sample_corpus_matches_full_scan(spark, data_dir):
    base_rules = [
        SECRET_RULES[0],
        SecretRule("access", "AKIA[A-Z0-9]+", 0, 20),
        SecretRule("hex", "[0-9a-f]+", 0, 24),
    ]

    def format_spans(text, rules):
        return ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in reference_secret_matches(text, rules)
        )

    def build_expected_findings(text):
        spans = format_spans(text, base_rules)
        counts = (spans.count(rule.kind) for rule in base_rules)
        return (
            *counts,
            hashlib.sha256(spans.encode()).hexdigest(),
            format_spans(text, SECRET_RULES),
        )

    assert_rows(
        secret_findings(spark, data_dir),
        [
            (doc_id, *build_expected_findings(text))
            for doc_id, text in read_sample_rows(data_dir)
        ],
    )


def test_codegen_compiles_for_all_rules(spark, configure):
    configure({"spark.sql.codegen.fallback": "false"})
    # The password is fake.
    [row] = scan_secrets(documents(spark, [(1, "password=not-a-real-one")])).collect()
    assert row.secrets == [("assign", 0, 23)]
