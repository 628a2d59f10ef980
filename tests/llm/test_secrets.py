"""Test indexed secret scans against full regex scans. All credentials are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from podtally.llm.queries import secret_findings
from podtally.llm.secrets import (
    FORMAT_RULES,
    RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from podtally.llm.trigram_index import search, build_trigram_postings
from podtally.llm.trigram_query import MATCH_ALL, Query, build_trigram_query
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    uses_python_udf,
    read_document_texts,
)
from tests.support import rows

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
    *((rule.kind, rule.pattern, 0, 0) for rule in FORMAT_RULES),
]
TEXT_FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "passwd",
        "ſecret",
        "toKen",
        "😀",
        "é",
        "\n",
    ),
    *(
        "=",
        " = ",
        ": ",
        '"',
        "'",
        " ",
        "abcde",
        "abcdef",
        "0" * 23,
        "AKIA",
        "X" * 15,
        "X" * 16,
    ),
    *("ghp_" + "x" * 36, "xoxb-" + "0" * 10, "ftp://me:made-up@", "Bearer " + "y" * 24),
]


def reference_scan(text):
    return sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    )


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


def generate_fuzz_documents():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(600)
    ]
    texts += [
        "token=token: abcdefgh",
        "😀 secret=" + "a" * 30 + " é",
        "é token=abcdef " * 20_000,
    ]
    return [
        *enumerate(texts, 100),
        *make_edge_case_documents(),
        (None, "token=abcdef"),
        (6, "passwd:123456"),
    ]


def test_builds_trigram_queries_from_patterns():
    assert build_trigram_query("AKIA[A-Z0-9]+") == Query(
        True, frozenset({"aki", "kia"})
    )
    assert build_trigram_query("ab[cd]|xyz.*") == Query(
        False, frozenset({"abc", "abd", "xyz"})
    )
    assert (
        build_trigram_query("abc|d")
        == build_trigram_query("(abc)*d")
        == build_trigram_query("a[^b]c")
        == MATCH_ALL
    )
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "ca", "[ab]", "[a-c]", "[^a]", ".", "é", r"\w"]),
    lambda subpatterns: st.builds(
        str.format,
        st.sampled_from(
            ["{}{}"] * 4 + ["({}|{})", "({})?{}", "({})*{}", "{}({})+", "({}){{2}}{}"]
        ),
        subpatterns,
        subpatterns,
    ),
    max_leaves=10,
)


@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcBé"))
    assert matches_query(build_trigram_query(pattern), text) and matches_query(
        build_trigram_query(pattern).loosened(1), text
    )


def test_index_search_matches_reference(spark):
    documents = [
        (doc_id * 37 - 999, text) for doc_id, text in generate_fuzz_documents()[:200]
    ]
    queries = {
        rule.kind: build_trigram_query(rule.pattern)
        for rule in RULES
        if rule.kind != "hex"
    }
    expected_hits = [
        (doc_id, [name for name in queries if matches_query(queries[name], text)])
        for doc_id, text in documents
    ]
    docs_df = create_documents_df(spark, documents)
    postings_df = build_trigram_postings(docs_df)
    assert rows(search(postings_df, queries)) == rows(
        [hit for hit in expected_hits if hit[1]]
    )
    assert rows(find_secrets(docs_df, postings=postings_df)) == rows(
        [(doc_id, reference_scan(text)) for doc_id, text in documents]
    )


def test_findings_match_reference(spark):
    findings_df = find_secrets(create_documents_df(spark, generate_fuzz_documents()))
    assert rows(findings_df) == rows(
        [(doc_id, reference_scan(text)) for doc_id, text in generate_fuzz_documents()]
    )
    assert not uses_python_udf(findings_df)
    assert find_secrets(create_documents_df(spark, [])).collect() == []


def test_redaction_matches_reference(spark):
    def reference_redact(text):
        parts, redacted_end = [], 0
        for start, _, _, end in reference_scan(text):
            parts += [text[redacted_end:start], "<SECRET>"] * (start >= redacted_end)
            redacted_end = max(redacted_end, end)
        return text and "".join([*parts, text[redacted_end:]])

    docs_df = create_documents_df(spark, generate_fuzz_documents())
    expected_df = create_documents_df(
        spark,
        [
            (doc_id, reference_redact(text))
            for doc_id, text in generate_fuzz_documents()
        ],
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert rows(redacted_df) == rows(expected_df)


def test_rejects_rule_that_matches_empty_string():
    with pytest.raises(ValueError, match="empty"):
        SecretRule("nothing", "a*")


def test_sample_corpus(spark, sample_folder):
    def build_expected_row(doc_id, text):
        findings = reference_scan(text)
        spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in findings)
        counts = [
            sum(span[1] == rule_index for span in findings) for rule_index in range(3)
        ]
        return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans

    expected = [build_expected_row(*doc) for doc in read_document_texts(sample_folder)]
    assert any(row[-1] for row in expected)
    assert rows(secret_findings(spark, sample_folder)) == rows(expected)
