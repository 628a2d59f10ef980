"""Test the containment search against a brute-force comparison of documents and benchmark items."""

import random
import re

from podtally.llm.decontamination import drop_contaminated, find_contamination
from podtally.llm.queries import benchmark_leaks
from podtally.operators.joins import BROADCAST_LIMIT_SETTING
from podtally.session import temporary_settings
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_prose,
    table,
    read_document_texts,
)
from tests.support import assert_same_rows, rows


def reference_matches(docs, items):
    def get_shingles(text):
        words = re.findall("[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingled_items = [
        (item_id, shingles)
        for item_id, text in set(items)
        if (shingles := get_shingles(text))
    ]
    return [
        (doc_id, item_id, containment)
        for doc_id, doc_shingles in (
            (doc_id, get_shingles(text)) for doc_id, text in set(docs)
        )
        for item_id, shingles in shingled_items
        if (containment := len(shingles & doc_shingles) / len(shingles)) >= 0.8
    ]


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_detects_exact_truncated_edited_and_split_items_of_varying_length(spark):
    rng = random.Random(1)
    items = [
        (n, generate_prose(n, size))
        for n, size in enumerate([5, 6, 9, 14, 20, 37, 70, 150, 600] * 3)
    ]
    texts = []
    for _, item in items:
        words = item.split()
        middle = len(words) // 2
        cutoff = round(0.8 * (len(words) - 4) + 4.5)
        edited = [*words[:middle], "changed", *words[middle + 1 :]]
        split = [*words[:middle], generate_prose(rng.random(), 300), *words[middle:]]
        for leak in (
            words,
            words[:cutoff],
            words[-cutoff:],
            words[: cutoff - 2],
            edited,
            split,
        ):
            prefix, suffix = (
                generate_prose(rng.random(), rng.choice([0, 30, 900])) for _ in range(2)
            )
            texts.append(" ".join([prefix, *leak, suffix]))
        texts.append(
            f"{generate_prose(rng.random(), 50)} ({item.upper().replace(' ', ' - ')})"
        )
    docs = list(enumerate(texts))
    expected = reference_matches(docs, items)
    assert sum(containment < 1 for *_, containment in expected) > 40
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: "-1"}):
        matches_df = find_contamination(
            create_documents_df(spark, docs), create_benchmark_df(spark, items)
        )
        assert_same_rows(matches_df.drop("text_hash"), expected)


def test_finds_and_drops_contamination_in_edge_case_documents(spark):
    docs = [*make_edge_case_documents(), (7, "one more word than that")]
    passage = " ".join(generate_prose(9, 60_000).split()[-14:])
    items = [
        (1, None),
        (2, "..."),
        (3, "one!"),
        (4, passage),
        (4, passage),
        (5, passage),
    ]
    items += [
        (None, generate_prose(5, 60)),
        (7, generate_prose(7, 70)),
        (8, generate_prose(8, 50)),
    ]
    docs_df = create_documents_df(spark, docs)
    matches_df = find_contamination(docs_df, create_benchmark_df(spark, items))
    assert_same_rows(matches_df.drop("text_hash"), reference_matches(docs, items))

    clean_docs = [doc for doc in docs if not reference_matches([doc], items)]
    assert (6, generate_prose(6, 60)) in clean_docs and len(clean_docs) == 6
    assert rows(drop_contaminated(docs_df, create_benchmark_df(spark, items))) == rows(
        create_documents_df(spark, clean_docs)
    )


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            create_documents_df(spark, ["a"]), create_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).count()
        == 0
    )


def test_benchmark_leaks_match_reference_on_sample_corpus(spark, sample_folder):
    items = [(row["item_id"], row["text"]) for row in table(sample_folder, "benchmark")]
    expected = reference_matches(read_document_texts(sample_folder), items)
    assert expected
    assert_same_rows(benchmark_leaks(spark, sample_folder), expected)
