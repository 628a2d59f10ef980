"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

A short item has almost no Jaccard similarity to a long document that contains it, so plain MinHash
misses it. As in LSH Ensemble (Zhu et al., VLDB 2016), items are partitioned by size. For each
partition, every document is sketched in sliding windows of about that size. An item becomes a
candidate for a document whose windows share enough of its MinHash values. Candidates are then
verified by exact containment of word shingles.
"""

import math
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, shiftright, xxhash64

from podtally.llm.batches import (
    Batches,
    flatten_bytes,
    map_batches,
    ranges,
    find_run_starts,
)
from podtally.llm.corpus import (
    DOC_KEY,
    doc_key_columns,
    sanitised_text,
    join_doc_attributes,
    exclude_documents,
)
from podtally.llm.hashing import (
    GOLDEN_RATIO_64,
    PrefixHashes,
    odd_hash_constants,
    mix64,
    sliding_minima,
)
from podtally.operators.joins import Lookup, join_lookup
from podtally.sources.scratch import stage_to_parquet

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
_IS_WORD_BYTE = np.array([bool(_WORD.match(bytes([byte]))) for byte in range(256)])
# All larger items use this window size. A window smaller than its items only adds candidates.
_MAX_WINDOW_SIZE = 64
_BLOCK_ROWS = 128
# Lower bound on the probability that a shared shingle with an item's minimum hash is also a
# window's minimum, even if the item is scattered across the document.
_WINDOW_WINS = 0.6
_MAX_FALSE_NEGATIVE_RATE = 1e-4
# The Bloom filter uses 64 bits per key, clamped to these powers of two: 512 KiB to 32 MiB.
_BLOOM_LOG2_SIZE_RANGE = (22, 28)
_BLOOM_HASH_SHIFTS = (0, 12, 24, 36)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    permutations: int = 32,
) -> DataFrame:
    """Return ``DOC_KEY``, ``item_id`` and ``containment`` for matches at or above ``threshold``.

    Containment is the fraction of the item's distinct shingles found in the document. Words are
    lowercased runs of ASCII letters, digits and non-ASCII characters. A text with too few words
    forms a single shingle, so a one-word item does not flag every document containing that word.
    Texts without words match nothing, and duplicate rows count once. Every match is verified
    exactly. The false negative rate is below 1 in 10,000 at ``threshold``, and zero for verbatim
    copies.
    """
    sketch = partial(
        _compute_minhashes, shingle_words=shingle_words, permutations=permutations
    )
    items = benchmark.select("item_id", sanitised_text().alias("item_text")).distinct()
    items = Lookup.of_result(items.withColumn("item", xxhash64("item_text")))
    index = map_batches(
        items.rows.select("item", "item_text").distinct(),
        partial(_index_items, sketch=sketch),
        "item long, window int, key long",
    )
    index = Lookup.of_result(index)
    keys_per_window = dict(index.rows.groupBy("window").count().collect())
    bloom = _build_bloom_filter(index.rows, sum(keys_per_window.values()))

    keys_df = map_batches(
        docs.select(*doc_key_columns(), sanitised_text()),
        partial(
            _probe_windows, sketch=sketch, windows=sorted(keys_per_window), bloom=bloom
        ),
        "doc_id long, text_hash int, key long",
    )
    candidates_df = (
        join_lookup(keys_df, index, ["key"])
        .groupBy(*DOC_KEY, "item")
        .count()
        .filter(col("count") >= _required_matches(threshold, permutations))
    )
    pairs_df = join_doc_attributes(
        docs, stage_to_parquet(candidates_df.drop("count"), "leak-candidates"), "inner"
    )
    item_texts = Lookup(items.rows.select("item", "item_text").distinct(), items.size)
    verified_df = map_batches(
        join_lookup(pairs_df, item_texts, ["item"]).select(
            *DOC_KEY, "item_text", sanitised_text()
        ),
        partial(_verify_containment, shingle_words=shingle_words, threshold=threshold),
        "doc_id long, text_hash int, item_text string, containment double",
    )
    matches_df = join_lookup(verified_df, items, ["item_text"])
    return matches_df.groupBy(*DOC_KEY, "item_id").agg(
        F.max("containment").alias("containment")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, keeping all columns."""
    return exclude_documents(docs, find_contamination(docs, benchmark, **options))


def _required_matches(threshold: float, permutations: int) -> int:
    """Return the highest MinHash match count cutoff within the allowed false negative rate."""
    p_match = threshold * _WINDOW_WINS
    binomial_pmf = (
        math.comb(permutations, k) * p_match**k * (1 - p_match) ** (permutations - k)
        for k in range(permutations)
    )
    return max(
        1,
        len(
            list(
                takewhile(
                    lambda cdf: cdf <= _MAX_FALSE_NEGATIVE_RATE,
                    accumulate(binomial_pmf),
                )
            )
        ),
    )


def _compute_minhashes(texts: pa.Array, shingle_words: int, permutations: int) -> tuple:
    """Hash all shingles into one flat array, with ``_MAX_WINDOW_SIZE`` padding before each text.

    Returns each text's start offset and shingle count, and one hash array per permutation.
    Padding holds the maximum value, so no window's minimum is taken across two texts.
    """
    data, boundaries = flatten_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    word_edges = find_run_starts(_IS_WORD_BYTE.take(data))[1:]
    prefixes = PrefixHashes(data)
    starts = word_edges[::2]
    word_hashes = mix64(
        prefixes.portable(prefixes.of(starts, word_edges[1::2] - starts))
    )

    n_words = np.diff(np.searchsorted(starts, boundaries))
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    offsets = np.cumsum(n_words + _MAX_WINDOW_SIZE + shingle_words) - n_words
    size = offsets[-1] + n_words[-1] + _MAX_WINDOW_SIZE
    padded_words, shingles = np.zeros(size + shingle_words, np.uint64), np.zeros(
        size, np.uint64
    )
    padded_words[ranges(offsets, n_words)] = word_hashes
    for i in range(shingle_words):
        shingles = shingles * np.uint64(GOLDEN_RATIO_64) + padded_words[i : i + size]
    shingles = (mix64(shingles) >> 32).astype(np.uint32)
    padding_mask = np.full(size, 2**32 - 1, np.uint32)
    padding_mask[ranges(offsets, n_shingles)] = 0
    factors = odd_hash_constants(permutations).astype(np.uint32)
    return offsets, n_shingles, (shingles * factor | padding_mask for factor in factors)


def _build_join_keys(
    minima: np.ndarray, permutation: int, windows: np.ndarray | int
) -> np.ndarray:
    return mix64(minima + (np.uint64(windows * 65_536 + permutation) << 32)).view(
        np.int64
    )


def _index_items(batches: Batches, sketch: partial) -> Iterator[list]:
    for batch in batches:
        offsets, n_shingles, permuted_hashes = sketch(batch["item_text"])
        has_shingles = n_shingles > 0
        items = batch["item"].filter(has_shingles)
        windows = 1 << np.log2(
            np.minimum(n_shingles[has_shingles], _MAX_WINDOW_SIZE)
        ).astype(np.int64)
        for permutation, hashes in enumerate(permuted_hashes):
            minima = np.minimum.reduceat(hashes, offsets)[has_shingles]
            yield [items, windows, _build_join_keys(minima, permutation, windows)]


def _build_bloom_filter(index_df: DataFrame, n_keys: int) -> Broadcast:
    """Broadcast a size-bounded Bloom filter to drop nearly all unmatched keys before the join."""
    n_bits = 1 << int(np.clip((64 * n_keys).bit_length(), *_BLOOM_LOG2_SIZE_RANGE))
    bit_positions = [
        shiftright("key", shift).bitwiseAND(n_bits - 1) for shift in _BLOOM_HASH_SHIFTS
    ]
    bitset_words = (
        index_df.select(explode(array(*bit_positions)).alias("bit"))
        .groupBy(expr("int(bit >> 6) AS word"))
        .agg(expr("bit_or(1L << int(bit & 63)) AS bits"))
        .toArrow()
    )
    bloom = np.zeros(n_bits // 64, np.int64)
    bloom[bitset_words["word"].to_numpy()] = bitset_words["bits"].to_numpy()
    return index_df.sparkSession.sparkContext.broadcast(bloom)


def _probe_windows(
    batches: Batches, sketch: partial, windows: Sequence[int], bloom: Broadcast
) -> Iterator[list]:
    for batch in batches if windows else ():
        for start in range(0, batch.num_rows, _BLOCK_ROWS):
            block = batch.slice(start, _BLOCK_ROWS)
            offsets, _, permuted_hashes = sketch(block["text"])
            window_ends, candidate_keys = [], []
            for permutation, minima in enumerate(permuted_hashes):
                for previous_window, window in zip([1, *windows], windows):
                    minima = sliding_minima(minima, window, previous_window)
                    run_starts = find_run_starts(minima)
                    keys = _build_join_keys(minima[run_starts], permutation, window)
                    hit_indices = _bloom_might_contain(keys, bloom.value)
                    window_ends.append(run_starts[hit_indices] + window)
                    candidate_keys.append(keys[hit_indices])
            row_indices = np.maximum(
                np.searchsorted(offsets, np.concatenate(window_ends)) - 1, 0
            )
            row_indices, keys = np.unique(
                [row_indices, np.concatenate(candidate_keys)], axis=1
            )
            yield [*block.select(DOC_KEY).take(row_indices).columns, keys]


def _bloom_might_contain(keys: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    hit_indices = np.arange(len(keys))
    for shift in _BLOOM_HASH_SHIFTS:
        bit_positions = (keys >> shift) & (64 * len(bloom) - 1)
        present = np.flatnonzero(
            (bloom.take(bit_positions >> 6) >> (bit_positions & 63)) & 1 == 1
        )
        keys = keys[present]
        hit_indices = hit_indices[present]
    return hit_indices


def _verify_containment(
    batches: Batches, shingle_words: int, threshold: float
) -> Iterator[list]:
    def iter_shingle_sets(texts: pa.Array) -> Iterator[set[tuple]]:
        for words in map(
            _WORD.findall, pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
        ):
            yield set(
                zip(
                    *[
                        words[offset:]
                        for offset in range(min(shingle_words, len(words)))
                    ]
                )
            )

    for batch in batches:
        pairs = zip(
            iter_shingle_sets(batch["item_text"]), iter_shingle_sets(batch["text"])
        )
        scores = np.array([len(item & doc) / max(len(item), 1) for item, doc in pairs])
        is_match = scores >= threshold
        yield [
            *batch.select([*DOC_KEY, "item_text"]).filter(is_match).columns,
            scores[is_match],
        ]
