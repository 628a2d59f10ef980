"""A unigram model with add-one (Laplace) smoothing, used as the language model baseline.

The vocabulary grows with the corpus, so it stays in a DataFrame. A bounded set of the most frequent
words is broadcast to score most tokens map-side. The remaining tokens are joined to the vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    log2,
    octet_length,
    rint,
)

from podtally.llm.batches import Batches, map_batches
from podtally.llm.corpus import DOC_KEY, doc_key_columns, sanitised_text
from podtally.operators.joins import join_skewed
from podtally.sources.scratch import stage_to_parquet

# The empty string serves as the end-of-text token.
_END_TOKEN = ""
_MAX_COMMON_WORD_BYTES = 32


@dataclass(frozen=True)
class UnigramModel:
    """Word frequencies (``word``, ``count``) with the total and distinct token counts."""

    counts: DataFrame
    tokens: int
    distinct: int


def train_unigram_model(docs: DataFrame) -> UnigramModel:
    """Count tokens across all rows: ASCII-lower-cased words plus one end token per text."""
    partial_counts = map_batches(
        docs.select(sanitised_text()), _count, "word string, count long"
    )
    counts = stage_to_parquet(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )
    total_tokens, vocab_size = counts.agg(F.sum("count"), count("*")).first()
    return UnigramModel(counts, total_tokens or 0, vocab_size)


def score_by_unigrams(
    docs: DataFrame, model: UnigramModel, max_broadcast_words: int = 1 << 18
) -> DataFrame:
    """Return ``DOC_KEY``, ``n_tokens``, ``n_known`` and ``base_score`` per distinct document.

    The score is the sum of ``log10((count + 1) / (tokens + distinct + 1))`` over its tokens. A null
    or empty text has only the end token. ``max_broadcast_words`` limits the broadcast size and does
    not affect the result.
    """
    common = _get_most_frequent_words(model.counts, max_broadcast_words).toArrow()
    partial_scores = map_batches(
        docs.select(*doc_key_columns(), sanitised_text()),
        partial(
            _score_common_words, common=docs.sparkSession.sparkContext.broadcast(common)
        ),
        "doc_id long, text_hash int, n_tokens long, n_known long, logs double, rare array<string>",
    )
    partial_scores = stage_to_parquet(partial_scores, "common-word-scores")
    rare_tokens = partial_scores.select(*DOC_KEY, explode("rare").alias("word"))
    matched_tokens = join_skewed(rare_tokens, model.counts, ["word"])
    contributions = partial_scores.selectExpr(
        *DOC_KEY, "1 AS rows", "n_tokens", "n_known", "logs"
    ).union(matched_tokens.selectExpr(*DOC_KEY, "0", "0", "1", "log10(count + 1)"))
    # Multiples of 2**-32 sum exactly in any order, so rounding gives equal texts equal scores.
    log_count_sum = F.sum(rint(col("logs") * 2**32)) / F.sum("rows") / 2**32
    log_denominator = np.log10(model.tokens + model.distinct + 1)
    return contributions.groupBy(*DOC_KEY).agg(
        F.max("n_tokens").alias("n_tokens"),
        expr("sum(n_known) div sum(rows) AS n_known"),
        (log_count_sum - F.max("n_tokens") * log_denominator).alias("base_score"),
    )


def _get_most_frequent_words(counts: DataFrame, max_words: int) -> DataFrame:
    """Return up to ``max_words`` frequent short words, using a count histogram for the cutoff."""
    short_words = counts.filter(octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    count_bin = floor(16 * log2("count"))
    histogram = sorted(
        short_words.select(count_bin.alias("level")).groupBy("level").count().collect()
    )[::-1]
    totals = accumulate(n_words for _, n_words in histogram)
    cutoff = next(
        (bin_id for (bin_id, _), total in zip(histogram, totals) if total > max_words),
        -1,
    )
    return short_words.filter(count_bin > cutoff)


def _tokenise(texts: pa.Array) -> pa.ListArray:
    """Lower-case and split on whitespace. An appended space produces the empty end token."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(trimmed, _END_TOKEN, " ")
    )
    return pc.ascii_split_whitespace(terminated)


def _count(batches: Batches) -> Iterator[list]:
    for batch in batches:
        yield _tokenise(batch["text"]).flatten().value_counts().flatten()


def _score_common_words(batches: Batches, common: Broadcast) -> Iterator[list]:
    words = common.value["word"].combine_chunks()
    log_counts = np.append(np.log10(common.value["count"].to_numpy() + 1), 0.0)
    for batch in batches:
        tokens = _tokenise(batch["text"])
        offsets = tokens.offsets.to_numpy()
        word_ids = pc.index_in(tokens.values, words).fill_null(len(words)).to_numpy()
        rare_indices = np.flatnonzero(word_ids == len(words))
        rare_offsets = np.searchsorted(rare_indices, offsets)
        yield [
            *batch.select(DOC_KEY).columns,
            np.diff(offsets),
            np.diff(offsets) - np.diff(rare_offsets),
            np.add.reduceat(log_counts[word_ids], offsets[:-1]),
            pa.ListArray.from_arrays(rare_offsets, tokens.values.take(rare_indices)),
        ]
