"""Test strict PII spans against regexes and the model on held-out text. All data is synthetic."""

import hashlib
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from podtally.llm.boosting import fit_trees
from podtally.llm.pii import fit_pii_model, fit_to_corpus, redact_personal_data
from podtally.llm.pii_candidates import KINDS, find_candidates, features
from podtally.llm.pii_examples import generate_synthetic_examples
from podtally.llm.queries import personal_data_findings
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_prose,
    read_document_texts,
)
from tests.support import rows

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([ -]?[0-9])+",
    r"\+[0-9][ ().0-9-]+[0-9]",
]
TEXT_FRAGMENTS = [
    *"0459.- +()@_aé\n٣",
    "255",
    "256",
    "000",
    "1.2",
    "4242",
    "424242424242",
    "b.c",
    "+12345",
]


def reference_spans(text):
    def is_valid(kind, value):
        digits = [int(char) for char in value if char.isdigit()]
        luhn_sum = sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits[::-1])
        )
        if kind == 1:
            return max(map(int, value.split("."))) <= 255
        if kind == 2:
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == 0 or 9 <= len(digits) <= 15

    return sorted(
        (match.start(), kind, match.end())
        for kind, pattern in enumerate(PATTERNS)
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    )


@pytest.fixture(scope="module")
def model():
    return fit_pii_model(
        generate_synthetic_examples(generate_prose(1, 500).split(), 6_000)
    )


@pytest.fixture(scope="module")
def held_out():
    return list(
        generate_synthetic_examples(generate_prose(2, 500).split(), 1_500, seed=99)
    )


@settings(max_examples=1_500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_strict_spans_match_reference(text):
    assert sorted(
        span for span, strict in find_candidates(text).items() if strict
    ) == reference_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "a.", "a@", "+1 "])
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_candidates(unit * 100_000 + " @1")
    assert time.process_time() - start_time < 10


def test_trees_learn_nonlinear_decision_boundary():
    points = np.random.default_rng(1).uniform(-1, 1, (4_000, 3))
    in_circle = np.hypot(points[:, 0], points[:, 1]) < 0.7
    trees = fit_trees(points[:3_000], in_circle[:3_000])
    assert np.mean((trees.margins(points[3_000:]) > 0) == in_circle[3_000:]) > 0.95


def test_probabilities_are_calibrated(model, held_out):
    examples = [
        (features(text, span), span in true_spans)
        for text, true_spans in held_out
        for span in find_candidates(text)
    ]
    probabilities = model.chances(np.array([example[0] for example in examples]))
    labels = [example[1] for example in examples]
    assert probabilities.sum() == pytest.approx(sum(labels), rel=0.03)
    assert np.mean((probabilities - labels) ** 2) < 0.01


def test_held_out_precision_and_recall(spark, model, held_out):
    actual = redact_personal_data(
        create_documents_df(spark, [text for text, _ in held_out]), model
    ).collect()
    predicted_spans = {
        (row.doc_id, span.start, KINDS.index(span.kind), span.end): span
        for row in actual
        for span in row.spans
    }
    true_spans = {
        (doc_id, *span)
        for doc_id, (_, doc_spans) in enumerate(held_out)
        for span in doc_spans
    }
    model_spans = {key for key, span in predicted_spans.items() if not span.strict}
    assert len(true_spans & set(predicted_spans)) > 0.97 * len(true_spans)
    assert (
        len(model_spans & true_spans) > 0.97 * len(model_spans) > 0.4 * len(true_spans)
    )


def test_redaction_depends_on_context(spark, model):
    expected = {
        "Please call 2025550143 today.": "Please call <PHONE> today.",
        "Your order 2025550143 has left.": None,
        "😀 ask jo [at] example [dot] org or jo@example.org!": "😀 ask <EMAIL> or <EMAIL>!",
        "Ring (202) 555-0143, or +1 (202) 555-0143.": "Ring <PHONE>, or <PHONE>.",
        "Paid with 4242 4242 4242 4242 12/29 online": "Paid with <CARD> 12/29 online",
        "From 2001:db8::ff00:42 and 192.0.2.7": "From <IP> and <IP>",
        "On 2024-02-05 10:30:45 we sold 1 250 000 of version 2.0.": None,
    }
    redacted_df = redact_personal_data(
        create_documents_df(spark, list(expected)), model
    ).orderBy("doc_id")
    assert [row.redacted for row in redacted_df.collect()] == [
        redacted or text for text, redacted in expected.items()
    ]


def test_edge_case_rows(spark):
    documents = make_edge_case_documents()
    empty_df = create_documents_df(spark, [])
    model = fit_to_corpus(empty_df, examples=1_000)
    redacted_df = redact_personal_data(create_documents_df(spark, documents), model)
    assert rows(redacted_df) == rows(
        [(doc_id, text or "", []) for doc_id, text in documents]
    )
    assert redact_personal_data(empty_df, model).collect() == []


def test_sample_corpus(spark, sample_folder):
    findings_by_id = {
        row.doc_id: row
        for row in personal_data_findings(spark, sample_folder).collect()
    }
    for doc_id, text in read_document_texts(sample_folder):
        spans, row = reference_spans(text), findings_by_id.pop(doc_id)
        formatted_spans = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
        assert row[1:5] == tuple(
            sum(span[1] == kind for span in spans) for kind in range(4)
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
        assert formatted_spans or not row.spans or re.search(r"\b[0-9]{16}\b", text)
    assert not findings_by_id
