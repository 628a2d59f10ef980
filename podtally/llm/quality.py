"""A quality classifier trained on pairwise preferences (Bradley and Terry, 1952).

A document's strength is linear in its text features, and the probability that one document is
preferred over another is the logistic function of their strength difference. Differences alone do
not define a decision boundary, so the threshold is set from a quantile of the strengths.
"""

import math
import string
import zlib
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    row_number,
    xxhash64,
)

from podtally.llm.batches import map_values
from podtally.llm.corpus import (
    DOC_KEY,
    doc_id,
    sample_by_hash,
    doc_key_columns,
    text_bytes,
    exclude_documents,
)
from podtally.llm.logistic import fit_logistic
from podtally.operators.joins import Lookup, join_lookup
from podtally.sources.scratch import stage_to_parquet

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`|~{}[]",
}
_RATIO_FEATURES = (
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "letterless_words",
    "repeated_words",
    "stuttered_words",
    "commonest_word",
    "repeated_triples",
    "repeated_lines",
    "unfinished_lines",
    "compressible",
)
FEATURES = (
    "log_words",
    "log_word_length",
    *_RATIO_FEATURES,
    *(f"root_of_{name}" for name in _RATIO_FEATURES),
)

_CLASS_OF_BYTE = np.array(
    [[chr(b) in chars for b in range(256)] for chars in _BYTE_CLASSES.values()]
)
_NON_LETTER_BYTES = (string.punctuation + string.digits).encode()
# Bin width and clipping bound of the strength histogram used to compute quantiles.
_STEP, _REACH = 0.0001, 50.0


@dataclass(frozen=True)
class Ranker:
    """A linear model over ``FEATURES``, with an offset that puts a typical document near zero."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    offset: float = 0.0

    def strength(self, features: Column) -> Column:
        """Return a document's Bradley-Terry strength, in logits."""
        terms = (features[i] * weight for i, weight in enumerate(self.weights))
        return sum(terms, lit(self.offset))


def text_features(text: Column | str) -> Column:
    """Extract ``FEATURES`` from the full text. No feature depends on a language or word list."""
    return map_values(_extract_features, "array<float>", text_bytes(text))


def preferences_from_labels(
    labelled: DataFrame, per_class: int = 20_000, pairs_per_doc: int = 4
) -> DataFrame:
    """Pair the features of ``quality`` 1 documents (``winner``) with ``quality`` 0 (``loser``).

    At most ``per_class`` documents per label are sampled by hash. Each appears in at least
    ``pairs_per_doc`` pairs, so the number of pairs is linear in the sample size.
    """
    sort_keys = [xxhash64(*DOC_KEY), *DOC_KEY]
    samples = [
        sample_by_hash(labelled.filter(f"quality = {x}"), per_class, *DOC_KEY)
        for x in (1, 0)
    ]
    row_index = row_number().over(Window.partitionBy("quality").orderBy(*sort_keys)) - 1
    indexed = (
        samples[0]
        .union(samples[1])
        .select("quality", row_index.alias("seat"), "features")
    )
    indexed = stage_to_parquet(indexed, "labelled-sample")
    class_sizes = Counter(dict(indexed.groupBy("quality").count().collect()))
    max_size = (
        max(class_sizes[0], class_sizes[1]) if class_sizes[0] and class_sizes[1] else 0
    )

    base_index = col("id") % max(max_size, 1)
    shift = floor(col("id") / max(max_size, 1))
    pairs = labelled.sparkSession.range(max_size * pairs_per_doc)
    for name, quality, index in (
        ("winner", 1, base_index),
        ("loser", 0, base_index + shift),
    ):
        side = indexed.filter(col("quality") == quality).selectExpr(
            "seat", f"features AS {name}"
        )
        pairs = pairs.withColumn("seat", index % max(class_sizes[quality], 1)).join(
            side, "seat"
        )
    return pairs.select("winner", "loser")


def fit_ranker(
    preferences: DataFrame, max_pairs: int = 100_000, penalty: float = 1.0
) -> Ranker:
    """Fit a ranker by logistic regression on ``winner`` minus ``loser`` features.

    Uses at most ``max_pairs`` pairs. If there are none, all documents get the same strength.
    """
    pairs = preferences.orderBy(xxhash64("winner", "loser")).limit(max_pairs).toArrow()
    if not pairs.num_rows:
        return Ranker()
    winners, losers = (
        pairs[side].combine_chunks().flatten().to_numpy().reshape(pairs.num_rows, -1)
        for side in ("winner", "loser")
    )
    differences = (winners - losers).astype(np.float64)
    scale = np.sqrt(np.mean(differences**2, axis=0)) + 1e-2
    weights = (
        fit_logistic(differences / scale, np.ones(pairs.num_rows), penalty) / scale
    )
    midpoint = (np.median(winners @ weights) + np.median(losers @ weights)) / 2
    return Ranker(tuple(weights.tolist()), -float(midpoint))


def strength_quantile(scored: DataFrame, fraction: float) -> float:
    """Return the ``strength`` threshold with as close as possible to ``fraction`` of rows below it.

    The threshold lies midway between two documents, so tied documents stay on the same side.
    """
    bin_index = floor(greatest(least("strength", lit(_REACH)), lit(-_REACH)) / _STEP)
    histogram = (
        scored.groupBy(bin_index.alias("step")).count().toArrow().sort_by("step")
    )
    if not histogram.num_rows:
        return 0.0
    bins = histogram["step"].to_numpy()
    counts = histogram["count"].to_numpy()
    centres = (bins + 0.5) * _STEP
    cutoffs = np.concatenate(
        [centres[:1] - 1, (centres[:-1] + centres[1:]) / 2, centres[-1:] + 1]
    )
    cumulative_counts = np.concatenate([[0], np.cumsum(counts)])
    return float(
        cutoffs[np.argmin(np.abs(cumulative_counts - fraction * cumulative_counts[-1]))]
    )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    per_class: int = 20_000,
) -> DataFrame:
    """Return each row's ``DOC_KEY``, ``strength``, ``score`` from 0 to 1 and ``predicted`` label.

    ``labels`` assigns some ids a ``quality`` of 1 (good) or 0 (bad). Other values are ignored, and
    an id with both labels counts as bad. The ranker is fitted on at most ``per_class`` documents
    per label. The score is the probability of being preferred over a document at the threshold,
    which rejects the lowest-scoring ``reject_share`` of the corpus. By default, the threshold
    rejects as many labelled documents as are labelled bad. Nothing is rejected unless both classes
    are present. Null or empty text is scored with all-zero features.
    """
    features = text_features("text").alias("features")
    min_label = F.min("quality").alias("quality")
    doc_features = stage_to_parquet(
        docs.select(*doc_key_columns(), features), "features"
    )
    doc_labels = labels.filter("quality IN (0, 1)").groupBy(doc_id()).agg(min_label)
    labelled = join_lookup(doc_features, Lookup.of_result(doc_labels), ["doc_id"])
    ranker = fit_ranker(preferences_from_labels(labelled, per_class))
    strength = ranker.strength(col("features")).alias("strength")

    if ranker == Ranker():
        threshold = 0.0
    elif reject_share is None:
        negative_fraction = 1 - labelled.agg(avg("quality")).first()[0]
        threshold = strength_quantile(labelled.select(strength), negative_fraction)
    else:
        threshold = strength_quantile(doc_features.select(strength), reject_share)
    return (
        doc_features.select(*DOC_KEY, strength)
        .withColumn("score", 1 / (1 + exp(threshold - col("strength"))))
        .withColumn("predicted", (col("score") >= 0.5).cast("int"))
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Filter out the rows that :func:`classify_quality` rejects, keeping all columns."""
    return exclude_documents(
        docs, classify_quality(docs, labels, **options).filter("predicted = 0")
    )


def _extract_features(text: bytes) -> list[float]:
    words = text.lower().split()
    if not words:
        return [0.0] * len(FEATURES)
    counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    byte_class_counts = _CLASS_OF_BYTE @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    word_stats = (
        np.count_nonzero((lengths > 1) & (lengths < 4)),
        np.count_nonzero(lengths > 5),
        sum(
            count for word, count in counts.items() if not word.strip(_NON_LETTER_BYTES)
        ),
        len(words) - len(counts),
        sum(map(eq, words, words[1:])),
        max(counts.values()) - 1,
        max(len(words) - 2, 0) - len(set(zip(words, words[1:], words[2:]))),
    )
    line_stats = (
        len(lines) - len(set(lines)),
        sum(line[-1] not in b".!?\"'" for line in lines),
    )
    ratios = [
        *(byte_class_counts / len(text)),
        *(count / len(words) for count in word_stats),
        *(count / len(lines) for count in line_stats),
        max(0.0, 1 - len(zlib.compress(text, 1)) / len(text)),
    ]
    return [
        math.log1p(len(words)),
        math.log(lengths.mean()),
        *ratios,
        *map(math.sqrt, ratios),
    ]
