"""Secret scanning with a trigram inverted index, using only DataFrame functions.

Each rule's regex is compiled to a Boolean trigram query. Documents are hash-partitioned into shards of bounded
size, each with its own posting lists, so no list grows with the corpus, even for common trigrams.
Intersections and unions of the posting lists give each rule's candidates, and the regex runs only on those.
A rule with no required trigrams runs on every document.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtrail.llm.corpus import row_key, text_or_empty, join_findings
from fundtrail.llm.expressions import nested_literal, let, find_match_spans
from fundtrail.llm.secret_rules import SECRET_RULES, SecretRule
from fundtrail.llm.trigram_queries import (
    MATCH_ALL,
    Query,
    build_trigram_query,
    trigrams_of,
)

_RULES_SCHEMA = "array<struct<kind:string, pattern:string, group:int, min_chars:int>>"

# Chunks overlap by two characters so that no trigram is lost at a chunk boundary.
_CHUNK_PATTERN = "(?s)(?=(.{3,1026})).{1,1024}"


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES, shard_docs: int = 256
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and exclusive `end` (in code points) of each match of `rules`.

    Each rule reports the full span of its leftmost non-overlapping matches, excluding those that are too short.
    Matches from different rules may overlap. Results are sorted by start, then by rule. A null text has no
    matches. `shard_docs` only affects performance.
    """
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    full_scan_rule_ids = nested_literal(
        sorted(queries.keys() - indexed_queries.keys()), "array<int>"
    )
    index = build_trigram_index(
        docs, set().union(*map(trigrams_of, indexed_queries.values())), shard_docs
    )

    def verify_candidates(candidate_rule_ids: Column) -> Column:
        rule_ids = F.concat(
            full_scan_rule_ids, F.coalesce(candidate_rule_ids, F.array())
        )
        return F.struct(
            let(
                text_or_empty(), lambda text: _find_matches(text, rule_ids, rules)
            ).alias("secrets")
        )

    return join_findings(
        docs, _posting_id(), candidates(index, indexed_queries), verify_candidates
    )


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str], shard_docs: int = 256
) -> DataFrame:
    """Build a case-insensitive inverted index of `trigrams`, with one `postings` list per `shard` and `trigram`.

    A posting is a hash of a document's id and text. A hash collision can only produce an extra candidate.
    """
    num_shards = max(1, math.ceil(docs.count() / shard_docs))
    chunks = F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(_CHUNK_PATTERN), 1
    ).cast("array<binary>")
    return (
        docs.select(_posting_id().alias("posting"), F.explode(chunks).alias("piece"))
        .select(
            "posting",
            "piece",
            F.explode(F.sequence(F.lit(1), F.length("piece") - 2)).alias("at"),
        )
        .select(
            "posting",
            F.substring("piece", F.col("at"), 3).cast("string").alias("trigram"),
        )
        .filter(F.col("trigram").isin(sorted(trigrams)))
        .distinct()
        .groupBy(F.pmod("posting", num_shards).alias("shard"), "trigram")
        .agg(F.collect_list("posting").alias("postings"))
    )


def candidates(index: DataFrame, queries: Mapping[int, Query | str]) -> DataFrame:
    """Return each `posting` in `index` that matches any of `queries`, with the matching query ids in `numbers`."""
    empty = F.array().cast("array<long>")

    def evaluate_all(posting_lists: Column) -> Column:
        def evaluate(query: Query | str) -> Column:
            if isinstance(query, str):
                return F.coalesce(posting_lists[query], empty)
            return reduce(
                F.array_intersect if query.needs_all else F.array_union,
                map(evaluate, query.parts),
            )

        return F.array(
            *(
                evaluate(queries[n]) if n in queries else empty
                for n in range(max(queries, default=0) + 1)
            )
        )

    # Spark skips codegen inside `let`. Generated code for all the queries would exceed the JVM method size limit.
    return (
        index.groupBy("shard")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "postings"))).alias(
                "lists"
            )
        )
        .select(
            F.posexplode(let(F.col("lists"), evaluate_all)).alias("number", "postings")
        )
        .select("number", F.explode("postings").alias("posting"))
        .groupBy("posting")
        .agg(F.collect_list("number").alias("numbers"))
    )


def _posting_id() -> Column:
    return F.xxhash64(row_key())


def _find_matches(
    text: Column, rule_ids: Column, rules: Sequence[SecretRule]
) -> Column:
    rules_array = nested_literal([rule._asdict() for rule in rules], _RULES_SCHEMA)

    def find_rule_spans(rule_id: Column) -> Column:
        rule = rules_array[rule_id]

        def meets_min_length(span: Column) -> Column:
            captured = F.call_function(
                "regexp_extract", span["match"], rule["pattern"], rule["group"]
            )
            return (
                F.length(F.when(rule["group"] > 0, captured).otherwise(span["match"]))
                >= rule["min_chars"]
            )

        return F.transform(
            F.filter(find_match_spans(text, rule["pattern"]), meets_min_length),
            lambda span: F.array(span["start"], rule_id, span["end"]),
        )

    def to_finding(match: Column) -> Column:
        return F.struct(
            rules_array[match[1]]["kind"].alias("kind"),
            match[0].alias("start"),
            match[2].alias("end"),
        )

    return F.transform(
        F.sort_array(F.flatten(F.transform(rule_ids, find_rule_spans))), to_finding
    )
