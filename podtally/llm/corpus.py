"""Helpers for reading corpus tables and joining per-document results back to the documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from podtally.operators.joins import Lookup, join_lookup
from podtally.sources.tables import repartition_if_needed

# Join key identifying a document in result tables. Wrapping it in a struct makes joins null-safe.
DOC_KEY = ("doc_id", "text_hash")


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with all its columns."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, repartitioning if needed to use all cores."""
    return repartition_if_needed(
        read_corpus_table(spark, folder, "documents"), "doc_id"
    )


def doc_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitised_text(column: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(_null_to_empty(column)).alias("text")


def text_bytes(column: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return _null_to_empty(column).cast("binary").alias("text")


def doc_key_columns() -> list[Column]:
    """Return the column expressions that compute a document's ``DOC_KEY``."""
    return [doc_id(), F.hash(_null_to_empty("text")).alias("text_hash")]


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_by_hash(df: DataFrame, size: int, *key_columns: str) -> DataFrame:
    """Return a deterministic sample of up to ``size`` rows: those with the smallest key hashes.

    A plain top-k would collect ``size`` rows from every task. Hashes are uniform, so the row count
    gives a cutoff that prefilters the input to about twice ``size`` rows in total.
    """
    normalised_hash = xxhash64(*key_columns) / 2.0**64 + 0.5
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(normalised_hash <= fraction)
        .orderBy(normalised_hash, *key_columns)
        .limit(size)
    )


def join_doc_attributes(
    docs: DataFrame, attributes_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to a materialised table, returning ``DOC_KEY``, ``text`` and its attributes."""
    attribute_columns = [name for name in attributes_df.columns if name not in DOC_KEY]
    keyed_df = docs.select(struct(*doc_key_columns()).alias("document"), "text")
    lookup = Lookup.of_table(
        attributes_df.select(struct(*DOC_KEY).alias("document"), *attribute_columns)
    )
    return join_lookup(keyed_df, lookup, ["document"], how).select(
        "document.*", "text", *attribute_columns
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join documents against ``excluded_df`` on ``DOC_KEY``, keeping all their columns."""
    keyed_df = docs.select(
        struct(*doc_key_columns()).alias("document"), struct("*").alias("row")
    )
    lookup = Lookup.of_result(excluded_df.select(struct(*DOC_KEY).alias("document")))
    return join_lookup(keyed_df, lookup, ["document"], "left_anti").select("row.*")


def _null_to_empty(column: Column | str) -> Column:
    """Replace nulls with empty strings. Cast first, as an all-null column may have any type."""
    text = col(column) if isinstance(column, str) else column
    return coalesce(text.cast("string"), lit(""))
