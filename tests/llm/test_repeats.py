"""Test substring deduplication against brute force, and suffix sorting against ``sorted``."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from podtally.llm import repeats
from podtally.llm.queries import repeated_substrings
from podtally.llm.repeats import deduplicate_substrings
from podtally.llm.suffix_sort import distinct_suffixes
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_prose,
    read_document_texts,
)
from tests.support import rows
from tests.workload import stages_run


def reference_remove_repeats(documents, length=100):
    seen, results = set(), {}
    for doc in sorted(set(documents), key=lambda doc: (doc[0] is not None, doc[0])):
        data = (doc[1] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc] = (doc[0], len(data), spans, deduplicated)
    return [results[doc] for doc in documents]


def reference_distinct_suffixes(data, depth):
    return sorted(
        {data.index(data[pos : pos + depth]) for pos in range(len(data) - depth + 1)},
        key=lambda pos: data[pos : pos + depth],
    )


def run_distinct_suffixes(data, depth, **options):
    suffixes = np.arange(len(data) - depth + 1)
    array = np.frombuffer(data, np.uint8)
    return distinct_suffixes(array, suffixes, 0 * suffixes, depth, **options).tolist()


@given(
    st.lists(st.sampled_from(b"\0\1\xff"), min_size=12, max_size=90), st.integers(1, 12)
)
def test_suffix_array_matches_reference(values, depth):
    assert run_distinct_suffixes(bytes(values), depth) == reference_distinct_suffixes(
        bytes(values), depth
    )


@given(st.lists(st.sampled_from(b"abc"), min_size=8, max_size=60))
def test_hash_collisions_do_not_affect_result(values):
    # With hash base 1, all anagrams collide.
    assert run_distinct_suffixes(
        bytes(values), 6, bases=[1, 263]
    ) == reference_distinct_suffixes(bytes(values), 6)


def test_unresolved_hash_collision_raises():
    with pytest.raises(ArithmeticError):
        run_distinct_suffixes(b"abba", 2, bases=[1])


@pytest.mark.parametrize("length, crowd", [(100, 256), (100, 3), (7, 5)])
def test_deduplicates_shared_passages_exact_copies_and_periodic_text(
    spark, length, crowd
):
    rng = random.Random(1)
    passage = generate_prose(1, 60)
    texts = [generate_prose(2, 80)] * 5 + [
        "a" * 700,
        "a" * 100,
        "a" * 99,
        "ab é" * 200,
        passage * 3,
    ]
    for i in range(60):
        start = rng.randrange(100)
        size = rng.choice([60, 90, 97, 98, 99, 100, 101, 200])
        texts.append(
            generate_prose(100 + i, 20)
            + passage[start : start + size]
            + generate_prose(i + 3, 20)
        )
    documents = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    deduplicated_df = deduplicate_substrings(
        create_documents_df(spark, documents), length, crowd
    )
    assert rows(deduplicated_df) == rows(reference_remove_repeats(documents, length))


def test_anchors_are_shuffled_in_batches(spark):
    rng = random.Random(1)
    docs_df = create_documents_df(
        spark, [rng.randbytes(50_000).hex() for _ in range(10)]
    )
    with stages_run(spark) as stages:
        assert not any(row.spans for row in deduplicate_substrings(docs_df).collect())
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 1_000


def test_duplicate_runs_are_sorted_once(monkeypatch):
    window_counts = []

    def spy_distinct_suffixes(data, suffixes, *args):
        window_counts.append(len(suffixes))
        return distinct_suffixes(data, suffixes, *args)

    monkeypatch.setattr(repeats, "distinct_suffixes", spy_distinct_suffixes)
    shared_fields = {
        "text_hash": 0,
        "run": repeats._pack_run(0, 2, 1),
        "crowded": False,
        "core": 0,
    }
    runs = [
        {
            "doc_id": doc_id,
            "bytes": b"abcde" if doc_id < 50 else b"abcdf",
            **shared_fields,
        }
        for doc_id in range(99)
    ]
    resolved_batches = repeats._resolve_runs([pa.RecordBatch.from_pylist(runs)], 4)
    first_occurrences = [
        row
        for batch in resolved_batches
        for row in zip(batch[0].to_pylist(), np.array(batch[2]))
    ]
    assert first_occurrences == [
        (0, repeats._pack_run(0, 2, 0)),
        (50, repeats._pack_run(1, 1, 0)),
    ]
    assert window_counts == [4]


def test_matches_do_not_cross_document_boundaries(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=120))
    deduplicated_df = deduplicate_substrings(
        create_documents_df(spark, [text[:60], text[60:], text, text[:100] + "!"], 1)
    )
    assert rows(deduplicated_df.select("doc_id", "spans")) == [
        (0, ()),
        (1, ()),
        (2, ()),
        (3, ((0, 100),)),
    ]


def test_edge_case_rows(spark):
    documents = [
        *make_edge_case_documents(),
        (7, generate_prose(9, 60_000)[60_000:140_000]),
        (8, generate_prose(8, 50)),
    ]
    assert rows(deduplicate_substrings(create_documents_df(spark, documents))) == rows(
        reference_remove_repeats(documents)
    )
    assert deduplicate_substrings(create_documents_df(spark, [])).collect() == []


def test_sample_corpus(spark, sample_folder):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_remove_repeats(
            read_document_texts(sample_folder)
        )
    ]
    assert rows(repeated_substrings(spark, sample_folder)) == rows(expected)
