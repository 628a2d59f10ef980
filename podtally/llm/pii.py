"""Detect and redact personally identifiable information (PII).

Candidate generators produce many overlapping spans. Boosted trees score each one on its format and
context, and a calibrated threshold is applied per kind. Spans that match a strict format are always
selected, so the model can only add to what the regexes find. Scanning requires no shuffle.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from podtally.llm.batches import Batches, map_batches
from podtally.llm.boosting import BoostedTrees, fit_trees
from podtally.llm.corpus import doc_id, sample_by_hash, sanitised_text
from podtally.llm.logistic import fit_logistic, sigmoid
from podtally.llm.pii_candidates import KINDS, find_candidates, features
from podtally.llm.pii_examples import Example, generate_synthetic_examples

_RESULT_SCHEMA = (
    "doc_id long, redacted string,"
    " spans array<struct<kind: string, start: int, end: int, strict: boolean, chance: double>>"
)
_SCORING_BATCH_SIZE = 4_096
_SAMPLE_TEXT_BYTES = 16_384
_THRESHOLDS = np.arange(1, 20) / 20


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees, the slope and offset that calibrate their margins, and per-kind thresholds."""

    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: tuple[float, ...]

    def chances(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return, for each feature row, the probability that its span is exactly one PII value."""
        slope, offset = self.calibration
        return sigmoid(slope * self.trees.margins(feature_matrix) + offset)


def fit_pii_model(
    examples: Iterable[Example], false_negative_cost: float = 2.0
) -> PiiModel:
    """Fit a model on annotated texts, holding out every third text for calibration.

    Each kind gets the threshold with the lowest cost on the held-out texts, where a missed span
    costs ``false_negative_cost`` times as much as a false positive.
    """
    samples = [
        (features(text, span), span in true_spans, span.kind, index % 3 == 0)
        for index, (text, true_spans) in enumerate(examples)
        for span in find_candidates(text)
    ]
    if len({sample[-1] for sample in samples}) < 2:
        raise ValueError(
            "These examples have too few candidates to fit and calibrate a model."
        )
    feature_matrix, labels, kinds, held_out = map(np.array, zip(*samples))
    trees = fit_trees(feature_matrix[~held_out], labels[~held_out])

    margins = np.column_stack(
        [trees.margins(feature_matrix[held_out]), np.ones(held_out.sum())]
    )
    calibration = fit_logistic(margins, labels[held_out], penalty=1e-2)
    predicted = sigmoid(margins @ calibration)[:, None] >= _THRESHOLDS
    costs = np.where(
        labels[held_out, None], false_negative_cost * ~predicted, predicted
    )
    # Break ties by distance from the optimal threshold for perfectly calibrated probabilities.
    tie_breaker = np.abs(_THRESHOLDS - 1 / (1 + false_negative_cost))
    costs_by_kind = [
        costs[kinds[held_out] == kind].sum(axis=0) for kind in range(len(KINDS))
    ]
    best_indices = np.argmin(costs_by_kind + tie_breaker, axis=1)
    return PiiModel(
        trees, tuple(calibration.tolist()), tuple(_THRESHOLDS[best_indices].tolist())
    )


def fit_to_corpus(
    docs: DataFrame, sample_size: int = 200, examples: int = 6_000
) -> PiiModel:
    """Fit a model without annotations, using synthetic values surrounded by corpus words.

    The words come from a sample of at most ``sample_size`` documents, excluding very long ones.
    """
    eligible = docs.select(doc_id(), "text").filter(
        octet_length("text") <= _SAMPLE_TEXT_BYTES
    )
    sample = sample_by_hash(eligible, sample_size, "doc_id").select(sanitised_text())
    texts = sorted(row.text for row in sample.collect())
    words = [
        word for word in " ".join(texts).split() if re.fullmatch(r"[^\W\d]+[.,]?", word)
    ]
    return fit_pii_model(generate_synthetic_examples(words, examples))


def redact_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Redact PII, returning each row's ``doc_id``, ``redacted`` text and ``spans``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and the model's
    probability in ``chance``. ``strict`` spans of different kinds may overlap. The rest are
    selected greedily by probability and may not overlap an already selected span, except to enclose
    strict ones. Spans are sorted by start and kind, and each is replaced with a tag such as
    ``<EMAIL>``. Null text is treated as empty.
    """
    return map_batches(
        docs.select(doc_id(), sanitised_text()),
        partial(_redact_batches, model=model),
        _RESULT_SCHEMA,
    )


def _redact_batches(batches: Batches, model: PiiModel) -> Iterator[list]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        spans = [_select_spans(text, model) for text in texts]
        yield [
            batch["doc_id"],
            list(map(_replace_spans_with_tags, texts, spans)),
            spans,
        ]


def _select_spans(text: str, model: PiiModel) -> list[tuple]:
    is_strict = find_candidates(text)
    if not is_strict:
        return []
    spans, probs = list(is_strict), {}
    for start in range(0, len(spans), _SCORING_BATCH_SIZE):
        batch = spans[start : start + _SCORING_BATCH_SIZE]
        probs.update(
            zip(batch, model.chances(np.array([features(text, x) for x in batch])))
        )

    selected = [span for span in spans if is_strict[span]]
    candidates = [
        x for x in spans if not is_strict[x] and probs[x] >= model.thresholds[x.kind]
    ]
    inside_strict, covered_by_model = np.zeros((2, len(text) + 1), bool)
    for start, _, end in selected:
        inside_strict[start + 1 : end] = True
    for span in sorted(candidates, key=lambda span: (-probs[span], span)):
        start, _, end = span
        adds_coverage = not inside_strict[start + 1 : end].all()
        splits_strict_span = inside_strict[start] or inside_strict[end]
        if adds_coverage and not (
            splits_strict_span or covered_by_model[start:end].any()
        ):
            covered_by_model[start:end] = True
            selected.append(span)
    return [
        (KINDS[x.kind], x.start, x.end, is_strict[x], probs[x])
        for x in sorted(selected)
    ]


def _replace_spans_with_tags(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
