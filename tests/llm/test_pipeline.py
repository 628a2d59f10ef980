"""End-to-end pipeline tests. The low-quality text, benchmark leak and credential are synthetic."""

import pytest

import corpus_pipeline
from podtally.llm import pieces
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import rows

BENCHMARK_ITEM = generate_prose(1_000, 30)
CLEAN_DOCUMENTS = [
    (doc_id, generate_prose(doc_id, 100 + doc_id)) for doc_id in range(100, 160)
]
LOW_QUALITY_DOCUMENTS = [
    (doc_id, generate_prose(doc_id, 100).upper().replace(" ", "!! "))
    for doc_id in range(200, 220)
]


def write_tables(spark, folder, documents):
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_DOCUMENTS[::2]] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCUMENTS[::2]
    ]
    tables = {
        "documents": create_documents_df(spark, documents),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")


def test_pipeline_applies_every_stage(spark, out):
    duplicates = [
        (300, CLEAN_DOCUMENTS[0][1]),
        (301, CLEAN_DOCUMENTS[1][1].replace(" ", "  ", 3)),
    ]
    contaminated_doc = (
        302,
        f"{generate_prose(1, 80)} {BENCHMARK_ITEM} {generate_prose(2, 80)}",
    )
    template = f"{generate_prose(3, 150)} %s {generate_prose(4, 150)}"
    write_tables(
        spark,
        out,
        [
            *CLEAN_DOCUMENTS,
            *LOW_QUALITY_DOCUMENTS,
            *duplicates,
            contaminated_doc,
            (303, template % "password: made-up"),
        ],
    )
    decoded_df = pieces.decode(
        corpus_pipeline.run(spark, out), pieces.read_model(spark)
    )
    assert rows(decoded_df) == rows([*CLEAN_DOCUMENTS, (303, template % "<SECRET>")])


@pytest.mark.parametrize(
    "pairs", [make_edge_case_documents(), []], ids=["odd", "empty"]
)
def test_edge_case_rows_preserve_schema_between_stages(spark, out, pairs):
    write_tables(spark, out, pairs)
    docs_df = spark.read.parquet(f"{out}/documents.parquet")
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        stage(spark, docs_df, out).write.parquet(f"{out}/{name}")
        docs_df = spark.read.parquet(f"{out}/{name}")
    expected_docs = {doc for doc in pairs if doc[0] not in (2, 3)}
    assert rows(docs_df.select("doc_id", "round_trip")) == rows(
        [(doc_id, True) for doc_id, _ in expected_docs]
    )
