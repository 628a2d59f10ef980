"""Test the unigram baseline against reference counts, and mixer probabilities and held-out scores."""

import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

from podtally.llm import context_counts, context_mixing
from podtally.llm.context_mixing import score_by_mixing, train_context_model
from podtally.llm.queries import language_model_scores
from podtally.llm.unigrams import score_by_unigrams, train_unigram_model
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_prose,
    read_document_texts,
)
from tests.support import assert_same_rows, rows

BASE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)
TRAINING_TEXTS = [generate_prose(seed, 300) for seed in range(100)]


def reference_baseline(documents):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    counts = Counter(
        token
        for doc_id, text in documents
        if not is_held_out(doc_id)
        for token in tokenize(text)
    )
    total = counts.total()
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens := tokenize(text)),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, text in documents
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_context_model(
        create_documents_df(spark, TRAINING_TEXTS), table_bits=14
    )


def bits_per_byte(spark, texts, model, num_partitions=3):
    scores = score_by_mixing(
        create_documents_df(spark, texts, num_partitions), model
    ).collect()
    return [row.bits_per_byte for row in sorted(scores)]


def collect_model_counts(model):
    chunks = [
        context_counts.unpack(row.content, context_counts._RATED)
        for row in model.table.collect()
    ]
    return sorted(
        row for chunk in chunks for row in zip(*(column.tolist() for column in chunk))
    )


def modelled(text):
    return b" ".join(text.encode().lower().split()) + b"\n"


def reference_bit_contexts(text):
    """Yield ``(context, bit)`` for each byte, predictor and bit position."""
    data = b"\n" * 8 + text
    for pos in range(8, len(data)):
        word_order = next(
            (offset for offset in range(1, 8) if data[pos - offset] <= 32), 8
        )
        for predictor, order in enumerate([*context_mixing.ORDERS, word_order]):
            for bit_index in range(8):
                context = (
                    predictor,
                    data[pos - order : pos],
                    bit_index,
                    data[pos] >> 8 - bit_index,
                )
                yield context, data[pos] >> 7 - bit_index & 1


def reference_bits_per_byte(training_texts, texts):
    """Yield the mixer's bits per byte for each text, using counts keyed by full context."""
    counts = Counter(
        pair
        for text in map(modelled, training_texts)
        for pair in reference_bit_contexts(text)
    )
    for text in map(modelled, texts):
        odds = [
            (counts[ctx, bit] + 0.4) / (counts[ctx, 1 - bit] + 0.4)
            for ctx, bit in reference_bit_contexts(text)
        ]
        logits = (
            np.rint(12 * np.log(odds + [1] * 32 * 1_024))
            .clip(-127, 127)
            .astype(np.int8)
        )
        logits = logits.reshape(1, -1, 4, 8).transpose(2, 0, 1, 3)
        mixer = context_mixing._Mixer(1)
        nats = 0
        offset = 0
        step = 0
        while offset < len(text):
            step = context_mixing._STEP_BYTES.get(offset, step)
            step_logits = logits[:, :, offset : offset + step].copy()
            nats += mixer.predict_and_learn(
                step_logits, np.array([len(text) - offset])
            )[0]
            offset += step
        yield nats / math.log(2) / len(text)


@pytest.mark.parametrize("table_bits", [8, 16])
def test_contexts_never_share_counts(spark, table_bits):
    # Include synthetic words that differ only in a context's eighth byte, plus control bytes.
    training_texts = [
        *TRAINING_TEXTS[:10],
        "abcdefghx bbcdefghy " * 3,
        "\x00" * 9 + "\x01\x00\x01",
    ]
    texts = [
        TRAINING_TEXTS[0],
        generate_prose(200, 300),
        "abcdefghy quiz 梦",
        "\x00\x00\x00a\x01\x02",
        "",
    ]
    trained_model = train_context_model(
        create_documents_df(spark, training_texts), table_bits
    )
    expected = list(reference_bits_per_byte(training_texts, texts))
    assert bits_per_byte(spark, texts, trained_model) == pytest.approx(
        expected, rel=1e-5
    )


def test_counts_are_independent_of_partitioning(spark, model):
    resharded_model = train_context_model(
        create_documents_df(spark, TRAINING_TEXTS[::-1], 5), 14, shard_pairs=256
    )
    assert resharded_model.shards > model.shards
    assert collect_model_counts(resharded_model) == collect_model_counts(model)
    texts = [generate_prose(200, 400)]
    assert bits_per_byte(spark, texts, resharded_model) == bits_per_byte(
        spark, texts, model
    )


def test_count_aggregation_has_bounded_peak_memory():
    rng = np.random.default_rng(1)
    num_batches = 16
    batch_size = 1 << 17

    def make_batch():
        contexts = np.sort(rng.integers(0, 1 << 62, batch_size, np.uint64))
        return [
            contexts,
            np.zeros(batch_size, np.uint16),
            np.ones(batch_size, np.int64),
        ]

    tracemalloc.start()
    try:
        (([num_pairs], [content]),) = context_counts.aggregate_pair_counts(
            make_batch() for _ in range(num_batches)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    columns = context_counts.unpack(content, context_counts._COUNTED)
    assert (
        num_pairs == columns[2].sum() == num_batches * batch_size
        and (columns[0][:-1] < columns[0][1:]).all()
    )
    assert peak_bytes < 3.3 * sum(column.nbytes for column in columns)


@pytest.mark.parametrize("size", [0, 5, 127, 128, 1_100])
def test_next_byte_probabilities_sum_to_one(spark, model, size):
    prefix = generate_prose(200, 200).encode()[:size]
    texts = [*(prefix + bytes([byte]) for byte in range(256)), prefix]
    common_pairs = context_counts.CommonPairs(model.common)
    missing_pairs = context_mixing._find_missing_pairs(texts, common_pairs)
    requests, indices = context_counts.build_lookup_requests(
        *missing_pairs, model.shards
    )
    schema = "block long, shard int, content binary"
    requests_df = spark.createDataFrame([(0, *row) for row in requests.items()], schema)
    responses = [
        row.content
        for row in sorted(context_counts.lookup_logits(requests_df, model).collect())
    ]
    logits = context_counts.unpack_logits(responses)[indices]
    nats = context_mixing._compute_code_lengths(texts, common_pairs, logits)
    assert np.exp(nats[-1] - nats[:-1]).sum() == pytest.approx(1, abs=1e-3)


def test_unseen_prose_is_more_likely_than_shuffled_text(spark, model):
    text = generate_prose(200, 400)
    shuffled = "".join(random.Random(1).sample(text, len(text)))
    original_bpb, reformatted_bpb, shuffled_bpb = bits_per_byte(
        spark,
        [text, " " + text.replace(" ", "\n\t").replace("k", "K"), shuffled],
        model,
    )
    assert original_bpb == reformatted_bpb < 2.5 < 5 < shuffled_bpb


def test_score_is_independent_of_other_documents(spark, model):
    texts = [generate_prose(seed, 5 * seed) for seed in range(200, 300)]
    assert bits_per_byte(spark, texts, model, 1)[:3] == bits_per_byte(
        spark, texts[:3], model
    )


def test_mixer_adapts_to_out_of_domain_text(spark, model):
    text = "the quick brown fox jumps over the lazy dog while judges watch. "
    short_bpb, long_bpb = bits_per_byte(spark, [text * 2, text * 100], model)
    assert long_bpb < 0.9 * short_bpb


@pytest.mark.parametrize("step", [256, 1_024])
def test_mixer_update_weights_bytes_in_step_equally(step):
    def loss_after_update(mispredicted_slice):
        mixer = context_mixing._Mixer(1)
        logits = np.zeros((4, 1, step, 8), np.int8)
        logits[:, :, mispredicted_slice] = -12
        mixer.predict_and_learn(logits, np.array([step]))
        return mixer.predict_and_learn(np.full_like(logits, -12), np.array([step]))[0]

    early_loss, late_loss, baseline_loss = map(
        loss_after_update, [slice(64), slice(-64, None), slice(0)]
    )
    assert early_loss == pytest.approx(late_loss)
    assert early_loss < baseline_loss


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained_model = train_context_model(create_documents_df(spark, []), table_bits=8)
    assert bits_per_byte(
        spark, [None, generate_prose(1, 99)], untrained_model
    ) == pytest.approx([8, 8], rel=1e-4)


@pytest.mark.parametrize("common_words", [0, 10])
def test_rare_word_join_matches_reference(spark, common_words):
    documents = [
        (0, "a b"),
        (0, "a b"),
        *((doc_id, generate_prose(doc_id, 40)) for doc_id in range(1, 30)),
    ]
    expected = reference_baseline(documents)
    train_df = create_documents_df(
        spark, [doc for doc, row in zip(documents, expected) if not row[1]]
    )
    scores_df = score_by_unigrams(
        create_documents_df(spark, documents),
        train_unigram_model(train_df),
        common_words,
    )
    assert_same_rows(
        scores_df.drop("text_hash"),
        [(row[0], *row[2:4], row[5]) for row in expected[1:]],
    )


@pytest.mark.parametrize(
    "pairs", [make_edge_case_documents(), []], ids=["odd", "empty"]
)
def test_edge_case_rows(spark, out, pairs):
    create_documents_df(spark, pairs).write.parquet(f"{out}/documents.parquet")
    actual = language_model_scores(spark, out).collect()
    assert_same_rows(
        [row[: len(BASE_COLUMNS)] for row in actual], reference_baseline(pairs)
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def test_sample_corpus(spark, sample_folder):
    scores_df = language_model_scores(spark, sample_folder)
    actual = rows(scores_df.select(*BASE_COLUMNS, "bits_per_byte"))
    assert_same_rows(
        [row[:-1] for row in actual],
        reference_baseline(read_document_texts(sample_folder)),
    )
    assert np.median([row[-1] for row in actual if row[1]]) < 2.6
