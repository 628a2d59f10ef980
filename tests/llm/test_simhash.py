"""Test SimHash fingerprints and clusters against bit counting and an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from podtally.llm.queries import simhash_classes
from podtally.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_classes,
    find_spanning_edges,
)
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_prose,
    read_document_texts,
)
from tests.support import rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        f"{xxh64_intdigest(b' '.join(words[pos : pos + 4]), 42):064b}"
        for pos in shingle_starts
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


@pytest.mark.parametrize(
    "distance, segments, tile_rows",
    [(4, None, 256), (4, 2, 16), (4, 5, 16), (0, 2, 9), (7, 3, 50)],
)
def test_spanning_edges_preserve_connected_components(
    spark, distance, segments, tile_rows
):
    rng = random.Random(1)

    def flip_random_bits(value, count, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, count))

    fingerprints = {rng.getrandbits(64) for _ in range(400)} | {0, 2**64 - 1}
    fingerprints |= {
        flip_random_bits(value, distance + rng.randrange(2)) for value in fingerprints
    }
    fingerprints |= {
        flip_random_bits(2**63, rng.randrange(9), range(0, 64, 4)) for _ in range(700)
    }
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    ]

    signed_fingerprints = np.array(list(fingerprints), np.uint64).view(np.int64)
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": signed_fingerprints})
    )
    signed_edges = find_spanning_edges(
        fingerprints_df, distance, segments, tile_rows
    ).collect()
    edges = [(a % 2**64, b % 2**64) for a, b in signed_edges]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, similar_pairs)
    assert len(edges) <= 4 * len(fingerprints)


def test_edge_case_rows(spark):
    documents = [
        *make_edge_case_documents(),
        (9, generate_prose(8, 50).replace(" ", "\n")),
        (0, "ONE"),
    ]
    docs_df = create_documents_df(spark, documents)
    actual = near_duplicate_classes(docs_df).collect()
    canonical_id_by_duplicate = {2: 1, 3: 1, 4: 0, None: 9}
    assert rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual]
    ) == rows(
        [
            (
                doc_id,
                reference_simhash(text),
                canonical_id_by_duplicate.get(doc_id, doc_id),
            )
            for doc_id, text in documents
        ]
    )
    expected_docs = [
        doc for doc in set(documents) if doc[0] not in canonical_id_by_duplicate
    ]
    assert rows(drop_near_duplicates(docs_df)) == rows(
        create_documents_df(spark, expected_docs)
    )
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_sample_corpus(spark, sample_folder):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_document_texts(sample_folder)
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in similar_pairs)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_connected_components(
            fingerprints, similar_pairs
        ).items()
    ]
    assert rows(simhash_classes(spark, sample_folder)) == rows(expected)
