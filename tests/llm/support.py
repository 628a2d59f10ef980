"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "text_hash",
    "fingerprint",
    "secrets",
    "hits",
    "count",
    "a.b",
)


def create_documents_df(spark, texts, num_partitions=3):
    """Build a DataFrame from texts or ``(doc_id, text)`` pairs, adding ``CONFLICTING_COLUMNS``."""
    docs = [
        item if isinstance(item, tuple) else (n, item) for n, item in enumerate(texts)
    ]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
        "text": pa.array([text for _, text in docs], pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for _, text in docs], pa.int64()
        ),
        **{
            name: pa.array([name] * len(docs), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions)


def generate_prose(seed, num_words):
    """Generate text from random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu pe ra so té vi wö xa yu ze ba co di".split()

    def generate_word():
        word = "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4])))
        return word + rng.choice([""] * 12 + [",", "."])

    return " ".join(generate_word() for _ in range(num_words)).capitalize()


def make_edge_case_documents():
    """Return ``(doc_id, text)`` pairs that cover edge cases.

    These include null, blank and very long texts, a duplicate row, and duplicate, null and
    min/max int64 ids.
    """
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "One"),
        (5, generate_prose(5, 60)),
        (5, generate_prose(5, 60)),
        (6, generate_prose(6, 60)),
        (6, generate_prose(7, 70)),
        (None, generate_prose(8, 50)),
        (-(2**63), "😀\x00 İẞ\xa0梦 " * 40),
        (2**63 - 1, generate_prose(9, 60_000)),
    ]


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def read_document_texts(folder):
    return [(row["doc_id"], row["text"]) for row in table(folder, "documents")]


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "MapInArrow", "InPandas"))
