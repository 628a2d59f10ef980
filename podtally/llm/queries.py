"""Predefined queries that each apply one operator to the full tables in a directory.

They report digests and counts instead of rewritten texts, which makes two runs easy to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from podtally.llm import pieces
from podtally.llm.context_mixing import score_by_mixing, train_context_model
from podtally.llm.corpus import DOC_KEY, in_fold, read_corpus_table, read_documents
from podtally.llm.decontamination import find_contamination
from podtally.llm.pii import fit_to_corpus, redact_personal_data
from podtally.llm.pii_candidates import STRICT_KINDS
from podtally.llm.quality import classify_quality
from podtally.llm.repeats import deduplicate_substrings
from podtally.llm.secrets import GENERIC_RULES, find_secrets
from podtally.llm.simhash import near_duplicate_classes
from podtally.llm.unigrams import score_by_unigrams, train_unigram_model

# The number of folds, and the fold held out from training.
LANGUAGE_MODEL_FOLD = (7, 2)
QUALITY_FOLD = (3, 1)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 100-byte substrings that occurred earlier."""
    return deduplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials detected in each document."""
    findings = find_secrets(read_documents(spark, data_dir))
    generic = F.filter("secrets", lambda secret: secret["rule"] < len(GENERIC_RULES))
    return _build_span_report(
        findings, col("secrets"), generic, [rule.kind for rule in GENERIC_RULES]
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids with the parity and round-trip check results."""
    return pieces.encode(read_documents(spark, data_dir), pieces.read_model(spark))


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document."""
    docs = read_documents(spark, data_dir)
    findings = redact_personal_data(docs, fit_to_corpus(docs))
    strict = F.filter("spans", lambda span: span["strict"])
    digest = sha2("redacted", 256).alias("redacted_sha256")
    return _build_span_report(findings, col("spans"), strict, STRICT_KINDS, digest)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under the context-mixing and unigram models."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*LANGUAGE_MODEL_FOLD)
    train_docs = docs.filter(~held_out)
    unigram_model = train_unigram_model(train_docs)
    join_key = struct(*DOC_KEY).alias("document")
    base_scores = score_by_unigrams(docs, unigram_model).select(
        join_key, "n_tokens", "n_known", "base_score"
    )
    mixing_scores = score_by_mixing(docs, train_context_model(train_docs)).select(
        join_key, "*"
    )
    return mixing_scores.join(base_scores, "document").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each pair of a document and a benchmark item it contains."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).drop(
        "text_hash"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    scores = classify_quality(
        read_documents(spark, data_dir), training_labels(spark, data_dir)
    )
    held_out = in_fold(*QUALITY_FOLD).alias("held_out")
    return scores.select("doc_id", held_out, "score", "predicted", "strength")


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    clusters = near_duplicate_classes(read_documents(spark, data_dir))
    return clusters.select("doc_id", fingerprint, "component_id")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the fold held out to evaluate the quality classifier."""
    return read_corpus_table(spark, data_dir, "labels").filter(~in_fold(*QUALITY_FOLD))


def _build_span_report(
    findings: DataFrame,
    spans: Column,
    base_spans: Column,
    kinds: Sequence[str],
    *extra_cols: Column,
) -> DataFrame:
    """Report per-kind counts and a digest of ``base_spans``, and all spans as ``kind:start:end``."""

    def format_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return findings.select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        *extra_cols,
    )
