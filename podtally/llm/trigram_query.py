"""Derive the trigrams that a text must contain to match a regular expression.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). A query is a necessary
condition on the lower-cased text, so unsupported regex constructs simply add no constraint.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# A subpattern that matches more than this many distinct strings is treated as unknown text.
_MAX_VARIANTS = 8
# Common characters in Latin-script prose, by descending frequency. All others count as rare.
_COMMON_CHARACTERS = " eatinorslhdcu"


@dataclass(frozen=True)
class Query:
    """A Boolean AND (if ``needs_all``) or OR of trigrams and subqueries."""

    needs_all: bool
    terms: frozenset["str | Query"]

    @property
    def trigrams(self) -> set[str]:
        """All trigrams referenced by the query and its subqueries."""
        return set().union(
            *({x} if isinstance(x, str) else x.trigrams for x in self.terms)
        )

    def loosened(self, max_trigrams: int) -> "Query":
        """Relax each AND to its ``max_trigrams`` rarest trigrams, which never loses a match."""
        subqueries = {
            term.loosened(max_trigrams)
            for term in self.terms
            if isinstance(term, Query)
        }
        trigrams = sorted(
            (term for term in self.terms if isinstance(term, str)),
            key=_frequency_sort_key,
        )
        selected = trigrams[:max_trigrams] if self.needs_all else trigrams
        return Query(self.needs_all, frozenset({*subqueries, *selected}))


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies; ``MATCH_ALL`` if no trigram is required."""
    return _as_query(_analyse_sequence(syntax.parse(pattern)))


def can_match_empty(pattern: str) -> bool:
    """Return whether the pattern can produce a zero-length match."""
    return syntax.parse(pattern).getwidth()[0] == 0


def _frequency_sort_key(trigram: str) -> tuple[int, str]:
    return sum(_COMMON_CHARACTERS[::-1].find(char) for char in trigram), trigram


def _combine_queries(needs_all: bool, operands: Iterable[str | Query]) -> Query:
    terms = set()
    for operand in operands:
        if operand == MATCH_ALL and not needs_all:
            return MATCH_ALL
        can_flatten = isinstance(operand, Query) and (
            operand.needs_all == needs_all or len(operand.terms) == 1
        )
        terms |= operand.terms if can_flatten else {operand}
    if len(terms) == 1 and isinstance(single_term := next(iter(terms)), Query):
        return single_term
    return Query(needs_all, frozenset(terms))


def _as_query(known: set[str] | Query) -> Query:
    """Convert a subpattern's set of exact matches to a query. Return a query unchanged."""
    if isinstance(known, Query):
        return known
    trigram_lists = ([text[i : i + 3] for i in range(len(text) - 2)] for text in known)
    return _combine_queries(
        False, (_combine_queries(True, trigrams) for trigrams in trigram_lists)
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> set[str] | Query:
    constraints, variants = [], {""}
    for part in map(_analyse_node, nodes):
        if isinstance(part, Query):
            constraints, variants = [*constraints, variants, part], {""}
            continue
        if len(variants) * len(part) > _MAX_VARIANTS:
            suffixes = {text[-2:] for text in variants}
            constraints.append(variants)
            variants = suffixes if len(suffixes) * len(part) <= _MAX_VARIANTS else {""}
        variants = {prefix + suffix for prefix in variants for suffix in part}
    return (
        _combine_queries(True, map(_as_query, [*constraints, variants]))
        if constraints
        else variants
    )


def _analyse_node(node: tuple) -> set[str] | Query:
    match node:
        case (syntax.LITERAL, code) if code < 128:
            return {chr(code).lower()}
        case (syntax.RANGE, (low, high)) if high < 128 and high - low < _MAX_VARIANTS:
            return {chr(code).lower() for code in range(low, high + 1)}
        case (syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _):
            return {""}
        case (syntax.SUBPATTERN, (*_, body)) | (syntax.ATOMIC_GROUP, body):
            return _analyse_sequence(body)
        case (syntax.IN, members):
            return _analyse_alternation(list(map(_analyse_node, members)))
        case (syntax.BRANCH, (_, branches)):
            return _analyse_alternation(list(map(_analyse_sequence, branches)))
        case (syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, repeat):
            return _analyse_repeat(*repeat)
    return MATCH_ALL


def _analyse_alternation(branches: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(branch, set) for branch in branches):
        if len(variants := set().union(*branches)) <= _MAX_VARIANTS:
            return variants
    return _combine_queries(False, map(_as_query, branches))


def _analyse_repeat(
    min_count: int, max_count: int, body: Iterable[tuple]
) -> set[str] | Query:
    if min_count == 0:
        return (
            _analyse_alternation([{""}, _analyse_sequence(body)])
            if max_count == 1
            else MATCH_ALL
        )
    required = _analyse_sequence(list(body) * min(min_count, 3))
    return required if min_count == max_count <= 3 else _as_query(required)
