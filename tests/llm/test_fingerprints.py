"""Test content-defined chunking against a byte-by-byte reference, and fingerprint containment."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_hexdigest

from podtally.llm import fingerprints
from podtally.llm.fingerprints import chunk_text, containment, fingerprint
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import rows


def reference_chunks(data, normal=64):
    gear_table = fingerprints._GEAR_TABLE.tolist()
    rolling_hash = 0
    start = 0
    chunks = []
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + gear_table[byte]) % 2**32
        length = end - start
        spacing = 2 * normal if length <= normal else normal // 2
        is_boundary = length >= normal // 4 and rolling_hash < 2**32 // spacing
        if is_boundary or length == 4 * normal or end == len(data):
            chunks.append((start, length, xxh64_hexdigest(data[start:end])))
            start = end
    return chunks


@given(
    st.lists(st.binary(max_size=40)), st.integers(1, 30), st.sampled_from([8, 16, 64])
)
def test_chunk_boundaries_match_reference(parts, repeats, normal):
    data = b"".join(parts) * repeats
    assert fingerprints._chunk_bytes(data, normal) == reference_chunks(data, normal)


def test_chunking_handles_edge_case_documents(spark):
    chunks_df = create_documents_df(spark, make_edge_case_documents()).select(
        "doc_id", chunk_text("text")
    )
    assert rows(chunks_df) == rows(
        [
            (doc_id, reference_chunks((text or "").encode()))
            for doc_id, text in make_edge_case_documents()
        ]
    )
    assert create_documents_df(spark, []).select(fingerprint("text")).collect() == []


def test_containment_measures_overlap_regardless_of_position(spark):
    text = generate_prose(1, 2_000)
    other = generate_prose(2, 2_000)
    cases = [
        (text, text, 1.0),
        (text, "x" + text, 1.0),
        (text, other + text + other, 1.0),
        (text + other, text, 0.5),
        (text, text[5_000:] + text[:5_000], 1.0),
        (text, other, 0.0),
        ("", None, 1.0),
        (None, text, 0.0),
        (text, "", 0.0),
    ]
    pairs_df = spark.createDataFrame(
        cases, "part string, whole string, expected double"
    )
    scores_df = pairs_df.select(
        "expected", containment(fingerprint("part"), fingerprint("whole"))
    )
    for expected, actual in scores_df.collect():
        assert actual == pytest.approx(expected, abs=0.05)
