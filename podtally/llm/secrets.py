"""Detect and redact credentials in pure Spark SQL.

Each rule's pattern is compiled to a Boolean query against a trigram index, and the regex runs only
on the candidate documents it returns. A rule with no required trigrams scans every document.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from podtally.llm.arrays import let_bind, prefix_scan
from podtally.llm.corpus import sanitised_text
from podtally.llm.trigram_index import posting_id, search, build_trigram_postings
from podtally.llm.trigram_query import MATCH_ALL, can_match_empty, build_trigram_query
from podtally.operators.columns import with_columns_no_pushdown
from podtally.operators.joins import Lookup, join_lookup


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret. The regex must be valid in both Java and Python.

    A match is discarded if its capture ``group`` is shorter than ``least_chars``, but it still
    consumes the matched text.
    """

    kind: str
    pattern: str
    group: int = 0
    least_chars: int = 0

    def __post_init__(self):
        if can_match_empty(self.pattern):
            raise ValueError(f"The pattern for {self.kind} can match an empty string.")


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_chars=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Credentials with a provider-specific or standardised format.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/=-]{24,}"),
    SecretRule("url_login", r"://[^\s/:@]+:[^\s/@]{3,}@"),
)
RULES = GENERIC_RULES + FORMAT_RULES

# Additional trigrams per word prune too few candidates to justify the indexing cost.
_TRIGRAMS_PER_WORD = 2


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets`` (``start``, ``rule``, ``kind`` and ``end``).

    Offsets are in code points with an exclusive end, and ``rule`` is the index into ``rules``.
    Matches are leftmost, non-overlapping within a kind, and sorted by start and rule. Null or empty
    text has no matches. ``postings`` is an optional prebuilt trigram index of the same documents.
    """
    scanned = _scan(docs.select("doc_id", "text"), rules, postings)
    return scanned.select("row.doc_id", "secrets")


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, placeholder: str = "<SECRET>"
) -> DataFrame:
    """Replace each secret with ``placeholder``, merging overlaps and keeping all rows and columns.

    ``n_chars`` is updated if present. Rows without secrets are unchanged, including null text.
    """
    scanned = _scan(docs, rules, None)
    text = when(
        F.size("secrets") > 0,
        _redact_spans(sanitised_text("row.text"), col("secrets"), placeholder),
    )
    row = col("row").withField("text", coalesce("redacted", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    return (
        with_columns_no_pushdown(scanned, redacted=text)
        .select(row.alias("row"))
        .select("row.*")
    )


def _scan(
    docs: DataFrame, rules: Sequence[SecretRule], postings: DataFrame | None
) -> DataFrame:
    """Return each document as a ``row`` struct, with its detected ``secrets``."""
    queries = {
        str(rule_id): build_trigram_query(rule.pattern)
        for rule_id, rule in enumerate(rules)
    }
    indexed = {
        name: q.loosened(_TRIGRAMS_PER_WORD)
        for name, q in queries.items()
        if q != MATCH_ALL
    }
    rows = docs.select(posting_id(), struct("*").alias("row"))
    if indexed:
        if postings is None:
            postings = build_trigram_postings(
                docs, set().union(*(q.trigrams for q in indexed.values()))
            )
        candidates = Lookup.of_result(search(postings, indexed))
        rows = join_lookup(rows, candidates, ["posting_id"], "left")

    spans = []
    for rule_id, rule in enumerate(rules):
        has_match = col("text").rlike(rule.pattern)
        if str(rule_id) in indexed:
            has_match = (
                array_contains("hits", str(rule_id)).eqNullSafe(True) & has_match
            )
        spans.append(
            when(has_match, _matches(col("text"), rule, rule_id)).otherwise(array())
        )
    texts = with_columns_no_pushdown(rows, text=sanitised_text("row.text"))
    return with_columns_no_pushdown(texts, secrets=sort_array(concat(*spans))).select(
        "row", "secrets"
    )


def _matches(text: Column, rule: SecretRule, rule_id: int) -> Column:
    """Return the spans matched by a rule.

    Spark does not return match offsets, so they are derived from a prefix sum of match and gap
    lengths.
    """

    def get_lengths(group: int) -> Column:
        return transform(regexp_extract_all(text, lit(rule.pattern), group), _length)

    def build_spans(sizes: Column) -> Column:
        gaps = transform(F.slice(split(text, rule.pattern), 1, F.size(sizes)), _length)
        ends = prefix_scan(
            zip_with(gaps, sizes, lambda gap, size: gap + size), operator.add
        )
        return zip_with(
            ends,
            sizes,
            lambda end, size: struct(
                (end - size).alias("start"),
                lit(rule_id).alias("rule"),
                lit(rule.kind).alias("kind"),
                end.alias("end"),
            ),
        )

    spans = let_bind(get_lengths(0), build_spans)
    if not rule.least_chars:
        return spans
    valid_spans = zip_with(
        spans,
        get_lengths(rule.group),
        lambda span, size: when(size >= rule.least_chars, span),
    )
    return array_compact(valid_spans)


def _length(text: Column) -> Column:
    return F.length(text)


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace sorted spans with ``placeholder``, merging any that overlap."""

    def redact(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def redact_span(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            prefix = slice_text(prev_end, span["start"])
            return when(span["start"] >= prev_end, concat(prefix, lit(placeholder)))

        suffix = slice_text(element_at(max_ends, -1), F.size(chars))
        return concat(array_join(transform(spans, redact_span), ""), suffix)

    max_ends = prefix_scan(spans["end"], greatest)
    return let_bind(
        split(text, ""),
        lambda chars: let_bind(max_ends, lambda ends: redact(chars, ends)),
    )
