"""From raw documents to token ids for training: filter, deduplicate, decontaminate, redact, encode.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve their input schema. Null text is treated as an empty
string, and every stage accepts an empty DataFrame. Usage:

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from podtally.llm import pieces
from podtally.llm.corpus import read_corpus_table, read_documents
from podtally.llm.decontamination import drop_contaminated
from podtally.llm.quality import drop_low_quality
from podtally.llm.queries import training_labels
from podtally.llm.secrets import redact_secrets
from podtally.llm.simhash import drop_near_duplicates
from podtally.session import get_session
from podtally.sources.scratch import stage_to_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a ranker trained on ``labels``; no-op if a class is missing."""
    return drop_low_quality(docs, training_labels(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder. No documents are dropped."""
    return redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids and verify that they decode to the original text."""
    return pieces.encode(docs, pieces.read_model(spark))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="a folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(get_session(), arguments.tables).write.parquet(arguments.output)
