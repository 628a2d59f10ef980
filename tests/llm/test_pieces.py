"""Test the reimplemented tokenizers for ``sentencepiece`` parity and encode/decode round trips."""

import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from podtally.llm import pieces
from podtally.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    PieceModel,
)
from podtally.llm.queries import sentence_pieces
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_prose,
    read_document_texts,
)
from tests.support import rows


@pytest.fixture(scope="module")
def model(spark):
    return pieces.read_model(spark)


@pytest.fixture(scope="module")
def original(model):
    return SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def codec(model):
    return pieces.PieceCodec(model)


def build_small_model(algorithm, byte_fallback, remove_extra_whitespaces):
    """Manually serialize a SentencePiece model protobuf with a small vocabulary."""

    def encode_varint(value):
        high_bits, low_bits = divmod(value, 128)
        return (
            bytes([low_bits | 128]) + encode_varint(high_bits)
            if high_bits
            else bytes([low_bits])
        )

    def encode_field(field_number, value):
        if isinstance(value, bytes):
            return (
                encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
            )
        if isinstance(value, float):
            return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        return encode_varint(field_number << 3) + encode_varint(value)

    vocab = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    vocab += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    normal_pieces = "ab ▁a bc ▁ab abc ca ▁ a b c s".split()
    vocab += [
        (piece, -2 - 0.3 * rank**1.37, NORMAL)
        for rank, piece in enumerate(normal_pieces)
    ]
    return b"".join(
        [
            *(
                encode_field(
                    1,
                    encode_field(1, piece.encode())
                    + encode_field(2, score)
                    + encode_field(3, kind),
                )
                for piece, score, kind in vocab
            ),
            encode_field(
                2, encode_field(3, algorithm) + encode_field(35, byte_fallback)
            ),
            encode_field(
                3,
                encode_field(1, b"identity")
                + encode_field(4, remove_extra_whitespaces),
            ),
        ]
    )


EDGE_CASE_FRAGMENTS = [" ", " ", " " * 9, "▁", "Á", "<s>", "<0x41>", "\n", "the"]
TEXTS = st.lists(st.text(max_size=6) | st.sampled_from(EDGE_CASE_FRAGMENTS)).map(
    "".join
)


@settings(max_examples=400)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_parity_and_round_trip(codec, original, texts):
    ids, parity = codec.encode(pa.array(texts))
    assert parity.all() and ids.to_pylist() == original.encode(texts)
    assert list(codec.decode(ids)) == [text.replace("▁", " ") for text in texts]


def test_full_cache_does_not_affect_encoding(model, original, monkeypatch):
    codec = pieces.PieceCodec(model)
    monkeypatch.setattr(pieces, "_REMEMBERED_BYTES", 2_000)
    for texts in (
        [generate_prose(seed, 300), generate_prose(seed + 1, 9)] for seed in range(6)
    ):
        assert codec.encode(pa.array(texts))[0].to_pylist() == original.encode(texts)


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize("byte_fallback, squeeze", [(1, 0), (0, 1)])
def test_parity_across_model_configurations(algorithm, byte_fallback, squeeze):
    model_proto = build_small_model(algorithm, byte_fallback, squeeze)
    texts = [
        "",
        " ",
        "abc",
        "  abcabc  cab ",
        "bca éé ab",
        "<s> a <unk>",
        "a\nb 😀",
        "ababca s",
    ]
    ids, parity = pieces.PieceCodec(model_proto).encode(pa.array(texts))
    assert all(parity)
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=model_proto).encode(
        texts
    )


def test_mismatch_is_flagged_and_falls_back_to_sentencepiece(monkeypatch):
    mismatched_tokenizer = PieceModel.parse(build_small_model(BPE, 1, 0)).tokenizer()
    monkeypatch.setattr(PieceModel, "tokenizer", lambda model: mismatched_tokenizer)
    model_proto = build_small_model(UNIGRAM, 0, 0)
    ids, parity = pieces.PieceCodec(model_proto).encode(
        pa.array(texts := ["abc a", ""])
    )
    assert parity.tolist() == [False, True]
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=model_proto).encode(
        texts
    )


def test_rejects_truncated_model_file(model):
    with pytest.raises(ValueError, match="cut off"):
        PieceModel.parse(model[:-3])


def test_edge_case_rows(spark, model, original):
    documents = [*make_edge_case_documents(), (7, "a▁b")]
    encoded_df = pieces.encode(create_documents_df(spark, documents), model)
    expected_ids = [original.encode(text or "") for _, text in documents]
    assert rows(encoded_df) == rows(
        [
            (doc_id, ids, len(ids), True, doc_id != 7)
            for (doc_id, _), ids in zip(documents, expected_ids)
        ]
    )
    expected_texts = [
        (doc_id, (text or "").replace("▁", " ")) for doc_id, text in documents
    ]
    assert rows(pieces.decode(encoded_df, model)) == rows(expected_texts)
    assert pieces.encode(create_documents_df(spark, []), model).collect() == []


def test_decode_skips_null_control_and_out_of_range_ids(spark, model, original):
    cases = [(1, None), (2, [1, *original.encode("ok"), None, -1, 10**6, 2])]
    encoded_df = spark.createDataFrame(cases, "doc_id long, ids array<int>")
    assert rows(pieces.decode(encoded_df, model)) == [(1, ""), (2, "ok")]


def test_reads_model_from_uri(spark, model, tmp_path):
    model_proto = build_small_model(UNIGRAM, 1, 0)
    (tmp_path / "own.model").write_bytes(model_proto)
    assert pieces.read_model(spark, (tmp_path / "own.model").as_uri()) == model_proto


def test_sample_corpus(spark, sample_folder, original):
    expected = [
        (doc_id, original.encode(text), True, True)
        for doc_id, text in read_document_texts(sample_folder)
    ]
    assert rows(sentence_pieces(spark, sample_folder).drop("n_tokens")) == rows(
        expected
    )
