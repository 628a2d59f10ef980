"""Test the quality ranker on held-out documents. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from podtally.llm.quality import (
    FEATURES,
    classify_quality,
    drop_low_quality,
    fit_ranker,
    strength_quantile,
)
from podtally.llm.queries import quality_scores
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_prose,
    table,
)
from tests.support import rows


def create_labels_df(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id long, quality int")


def make_mixed_quality_corpus():
    """Return ``(doc_id, text)`` pairs in which every fourth document is low quality."""
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:20] * 40,
    ]
    texts = [generate_prose(seed, 40 + seed) for seed in range(200)]
    return [
        (doc_id, text if doc_id % 4 else corruptions[doc_id % 3](text))
        for doc_id, text in enumerate(texts, 100)
    ]


def test_ranker_recovers_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(1)
    true_weights = rng.normal(size=len(FEATURES)) / 3
    first, second = rng.normal(size=(2, 20_000, len(FEATURES)))
    first_wins = (rng.logistic(size=20_000) < (first - second) @ true_weights)[:, None]
    columns = {
        "winner": np.where(first_wins, first, second),
        "loser": np.where(first_wins, second, first),
    }
    pairs_df = spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )
    assert fit_ranker(pairs_df).weights == pytest.approx(true_weights, abs=0.07)


@pytest.mark.parametrize("share, below", [(0, 0), (0.2, 1), (0.7, 4), (1, 5)])
def test_quantile_does_not_split_ties(spark, share, below):
    strengths = [-3.0, 2.0, 2.0, 2.0, 7.0]
    threshold = strength_quantile(
        spark.createDataFrame(pa.table({"strength": strengths})), share
    )
    assert sum(strength < threshold for strength in strengths) == below


def test_drops_low_quality_and_keeps_clean_documents(spark):
    documents = make_mixed_quality_corpus()
    labels_df = create_labels_df(
        spark,
        ((doc_id, int(doc_id % 4 > 0)) for doc_id, _ in documents if doc_id % 5 < 2),
    )
    filtered_df = drop_low_quality(
        create_documents_df(spark, documents), labels_df, per_class=15
    )
    assert rows(filtered_df) == rows(
        create_documents_df(spark, [doc for doc in documents if doc[0] % 4])
    )
    assert (
        drop_low_quality(
            create_documents_df(spark, documents), labels_df, reject_share=0.9
        ).count()
        == 20
    )


def test_edge_case_rows(spark):
    documents = [*make_mixed_quality_corpus(), *make_edge_case_documents()]
    labels = [
        *((doc_id, int(doc_id % 4 > 0)) for doc_id in range(100, 160)),
        (101, 1),
        (1, None),
        (None, 0),
        (2, 7),
    ]
    actual = classify_quality(
        create_documents_df(spark, documents), create_labels_df(spark, labels)
    ).collect()
    assert rows([row[:1] for row in actual]) == rows([doc[:1] for doc in documents])
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    assert len({row.score for row in actual if row.doc_id in (1, 2, 3)}) == 1


@pytest.mark.parametrize("marks", [[], [(0, 0), (1, 0)]])
def test_accepts_all_documents_when_a_label_class_is_missing(spark, marks):
    classified_df = classify_quality(
        create_documents_df(spark, ["a b", "c"]), create_labels_df(spark, marks)
    )
    assert rows(classified_df.select("score", "predicted")) == [(0.5, 1)] * 2
    assert (
        classify_quality(
            create_documents_df(spark, []), create_labels_df(spark, marks)
        ).collect()
        == []
    )


def test_sample_corpus_held_out_recall_without_label_leakage(spark, sample_folder, out):
    labels = {row["doc_id"]: row["quality"] for row in table(sample_folder, "labels")}
    scores = quality_scores(spark, sample_folder).collect()
    held_out_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    for quality in (0, 1):
        predictions = [
            row.predicted for row in held_out_rows if labels[row.doc_id] == quality
        ]
        assert predictions.count(quality) >= 0.85 * len(predictions) > 10

    flipped_labels = labels | {
        row.doc_id: 1 - labels[row.doc_id] for row in held_out_rows
    }
    create_labels_df(spark, flipped_labels.items()).write.parquet(
        f"{out}/labels.parquet"
    )
    docs_df = spark.read.parquet(f"{sample_folder}/documents.parquet")
    docs_df.select("doc_id", "text").write.parquet(f"{out}/documents.parquet")
    assert rows(quality_scores(spark, out)) == rows(scores)
