"""Compile a regular expression to a Boolean trigram query that every matching text satisfies.

The analysis follows Cox, "Regular Expression Matching with a Trigram Index", 2012, using the syntax tree from
Python's regex parser. Queries are conservative: they allow false positives but never false negatives.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _parser as syntax

_MAX_EXPANSIONS = 16

# Nested character classes and vertical whitespace, which Python accepts but interprets differently from Java.
_UNSUPPORTED_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*\[|\\v")


@dataclass(frozen=True)
class Query:
    """An AND (if `needs_all`) or OR of `parts`. Each part is a subquery or a lowercase ASCII trigram."""

    needs_all: bool
    parts: tuple[Query | str, ...]


MATCH_ALL = Query(True, ())


def build_trigram_query(pattern: str) -> Query | str:
    """Return the query for `pattern`, or `MATCH_ALL` if it has no required trigram or uses Java-specific syntax."""
    if _UNSUPPORTED_SYNTAX.search(pattern):
        return MATCH_ALL
    with warnings.catch_warnings(action="error", category=FutureWarning):
        try:
            return _query_for_sequence(syntax.parse(pattern))
        except (re.error, FutureWarning):
            return MATCH_ALL


def trigrams_of(query: Query | str) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def _all_of(parts: Iterable[Query | str]) -> Query | str:
    flattened = (
        child
        for part in parts
        for child in (part.parts if getattr(part, "needs_all", False) else [part])
    )
    distinct = tuple(dict.fromkeys(flattened))
    return distinct[0] if len(distinct) == 1 else Query(True, distinct)


def _any_of(parts: Iterable[Query | str]) -> Query | str:
    distinct = tuple(dict.fromkeys(parts))
    if MATCH_ALL in distinct:
        return MATCH_ALL
    return distinct[0] if len(distinct) == 1 else Query(False, distinct)


def _query_for_literals(literals: set[str]) -> Query | str:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in sorted(literals)
    )


def _query_for_sequence(items: Sequence) -> Query | str:
    """Build the query for a sequence of regex nodes.

    Adjacent nodes with few literal expansions are concatenated to capture the trigrams that span them.
    """
    conditions, literals = [], {""}
    for opcode, value in items:
        expansions = _expand_literals([(opcode, value)])
        if concatenated := _cross_concat(literals, expansions):
            literals = concatenated
            continue
        conditions.append(_query_for_literals(literals))
        literals = expansions or {""}
        if opcode is syntax.SUBPATTERN:
            conditions.append(_query_for_sequence(value[-1]))
        elif opcode is syntax.BRANCH:
            conditions.append(_any_of(map(_query_for_sequence, value[-1])))
        elif opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and value[0] > 0:
            conditions.append(_query_for_sequence(value[-1]))
    return _all_of([*conditions, _query_for_literals(literals)])


def _expand_literals(items: Sequence) -> set[str] | None:
    """Return all strings that a sequence matches, lowercased, or None if there are too many or any is non-ASCII."""
    literals = {""}
    for opcode, value in items:
        if opcode is syntax.LITERAL and value < 128:
            alternatives = [{chr(value).lower()}]
        elif opcode is syntax.IN:
            alternatives = [_expand_literals([member]) for member in value]
        elif opcode is syntax.RANGE and value[1] < 128:
            alternatives = [
                {chr(code).lower() for code in range(value[0], value[1] + 1)}
            ]
        elif opcode is syntax.SUBPATTERN:
            alternatives = [_expand_literals(value[-1])]
        elif opcode is syntax.BRANCH:
            alternatives = list(map(_expand_literals, value[-1]))
        elif (
            opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT)
            and value[1] <= _MAX_EXPANSIONS
        ):
            alternatives = [
                _expand_literals(list(value[-1]) * count)
                for count in range(value[0], value[1] + 1)
            ]
        elif opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
            alternatives = [{""}]
        else:
            return None
        if None in alternatives or not (
            literals := _cross_concat(literals, set().union(*alternatives))
        ):
            return None
    return literals


def _cross_concat(prefixes: set[str], suffixes: set[str] | None) -> set[str] | None:
    if suffixes is None or len(prefixes) * len(suffixes) > _MAX_EXPANSIONS:
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}
