"""Cluster near-duplicates with SimHash and multi-index hashing (Norouzi et al., CVPR 2012).

Fingerprints are split into segments. Two fingerprints within a small Hamming distance nearly match
in at least one segment, so probing a small Hamming ball around each segment finds every such pair.
Only distinct fingerprints are compared, skewed hash buckets are split into tiles, and each task
emits a spanning forest rather than every edge it finds.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from podtally.llm.batches import Batches, map_groups, map_values, ranges
from podtally.llm.corpus import DOC_KEY, doc_key_columns, text_bytes, exclude_documents
from podtally.operators.components import connected_components
from podtally.operators.joins import Lookup, join_lookup
from podtally.sources.scratch import stage_to_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_PAIRS_PER_BATCH = 1 << 19
_BATCH_ROWS = 1 << 16
# Shuffling a probe costs about as much as this many distance checks.
_PROBE_COST = 100


@dataclass(frozen=True)
class Segment:
    """A contiguous bit range of a fingerprint and its Hamming search radius."""

    shift: int
    bits: int
    radius: int

    @property
    def ball(self) -> list[int]:
        """The XOR masks that flip at most ``radius`` of the segment's bits."""
        flips = (
            combinations(range(self.bits), count) for count in range(self.radius + 1)
        )
        return [
            sum(1 << bit for bit in positions)
            for combos in flips
            for positions in combos
        ]

    def entry(self) -> Column:
        """Return the bucket key: this segment's ``fingerprint`` bits, prefixed with its shift."""
        value = shiftrightunsigned("fingerprint", self.shift).bitwiseAND(
            (1 << self.bits) - 1
        )
        return value + (self.shift << 32)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint from the bits set in over half of the shingles' XXH64 hashes.

    Text is tokenised on ASCII whitespace, and only A to Z are lowercased. Text with fewer than
    ``shingle_words`` words forms a single shingle, and text with no words has fingerprint 0.
    """
    return map_values(partial(_simhash, size=shingle_words), "long", text_bytes(text))


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``DOC_KEY``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest document id in the connected component, and ``is_representative`` flags that document.
    Null ids sort last.
    """
    hashed = docs.select(
        *doc_key_columns(), simhash("text", shingle_words).alias("fingerprint")
    )
    hashed = stage_to_parquet(hashed, "fingerprints")
    sort_key = struct(isnull("doc_id").alias("unnamed"), *DOC_KEY)
    distinct = hashed.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n")
    )
    distinct = stage_to_parquet(distinct, "distinct-fingerprints")

    components = connected_components(find_spanning_edges(distinct, max_distance))
    component_lookup = Lookup.of_table(components.toDF("fingerprint", "component"))
    members = (
        join_lookup(distinct, component_lookup, ["fingerprint"], "left")
        .filter("n > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    min_keys = Lookup.of_result(
        members.groupBy("component").agg(F.min("first").alias("head"))
    )
    clusters = join_lookup(members, min_keys, ["component"]).select(
        "fingerprint", "head"
    )
    representative = coalesce("head", sort_key)
    return join_lookup(
        hashed, Lookup.of_result(clusters), ["fingerprint"], "left"
    ).select(
        *hashed.columns,
        representative["doc_id"].alias("component_id"),
        (representative == sort_key).alias("is_representative"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per cluster from :func:`near_duplicate_classes`."""
    clusters = near_duplicate_classes(docs, shingle_words, max_distance)
    counts = clusters.groupBy(*DOC_KEY, "is_representative").count()
    duplicates = stage_to_parquet(
        counts.filter("NOT is_representative OR count > 1"), "surplus"
    )
    unique_docs = exclude_documents(docs, duplicates)

    repeated = duplicates.filter("is_representative").select(
        struct(*DOC_KEY).alias("document")
    )
    repeated = Lookup.of_table(repeated)
    if repeated.is_empty:
        return unique_docs
    keyed = docs.select(
        struct(*doc_key_columns()).alias("document"), struct("*").alias("row")
    )
    copies = join_lookup(keyed, repeated, ["document"], "left_semi")
    canonical_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    return unique_docs.union(
        copies.groupBy("document").agg(canonical_row).select("row.*")
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int | None = None,
    tile_rows: int = 256,
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the near-duplicate graph of distinct fingerprints.

    They yield the same connected components as all pairs within ``max_distance``. ``segments``
    (at least two) and ``tile_rows`` only affect performance. By default, segments get wider as the
    corpus grows, to keep bucket collisions rare.
    """
    if segments is None:
        cost = partial(_estimate_search_cost, fingerprints.count(), max_distance)
        segments = min(range(2, max(2, max_distance + 1) + 1), key=cost)
    plan = _plan_segments(segments, max_distance)
    index = fingerprints.select(
        "fingerprint",
        explode(array(*[segment.entry() for segment in plan])).alias("entry"),
    )
    tile_counts = index.groupBy("entry").agg(
        ceil(F.count("*") / tile_rows).alias("tiles")
    )
    grids = Lookup.of_result(
        _generate_probes(tile_counts.filter("tiles > 1"), plan)
        .groupBy("entry")
        .agg(
            F.sum("tiles").alias("lanes"),
            expr("max(if(flips = 0, tiles, 1)) AS slices"),
        )
    )

    def assign_tiles(
        df: DataFrame, salt_axis: str, replica_axis: str, is_index: bool
    ) -> DataFrame:
        salts, replicas = (
            coalesce(f"{axis}s", lit(1)) for axis in (salt_axis, replica_axis)
        )
        salted = join_lookup(df, grids, ["entry"], "left").select(
            "entry",
            "fingerprint",
            pmod(xxhash64("fingerprint"), salts).alias(salt_axis),
            explode(sequence(lit(0), replicas - 1)).alias(replica_axis),
        )
        tile = xxhash64("entry", "lane", "slice").alias("tile")
        return salted.select(tile, "fingerprint", lit(is_index).alias("stored"))

    candidates = assign_tiles(index, "slice", "lane", True).union(
        assign_tiles(_generate_probes(index, plan), "lane", "slice", False)
    )
    verify = partial(_verify_candidate_pairs, max_distance=max_distance)
    return map_groups(
        candidates, ["tile"], verify, "a long, b long", _BATCH_ROWS
    ).distinct()


def _simhash(text: bytes, size: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join, zip(*[words[offset:] for offset in range(min(size, len(words)))])
    )
    hashes = np.array(
        [xxh64_intdigest(shingle, _SEED) for shingle in shingles], np.uint64
    )
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(votes > len(hashes) // 2).view(np.int64)[0])


def _plan_segments(count: int, max_distance: int) -> list[Segment]:
    """Choose segment widths and radii so any pair within ``max_distance`` matches on a segment."""
    widths = [(64 + i) // count for i in range(count)]
    thresholds = [(max_distance + 1 + i) // count for i in range(count)]
    layout = zip(accumulate(widths, initial=0), widths, thresholds)
    return [
        Segment(shift, bits, threshold - 1)
        for shift, bits, threshold in layout
        if threshold
    ]


def _estimate_search_cost(fingerprints: int, max_distance: int, segments: int) -> float:
    return sum(
        math.comb(segment.bits, flips) * (_PROBE_COST + fingerprints / 2**segment.bits)
        for segment in _plan_segments(segments, max_distance)
        for flips in range(segment.radius + 1)
    )


def _generate_probes(df: DataFrame, plan: list[Segment]) -> DataFrame:
    """Explode each row into one probe per bucket in its Hamming ball.

    Matching is symmetric, so a row only probes keys less than or equal to its own.
    """
    shift = shiftright("entry", 32)
    masks = [
        when(shift == seg.shift, lit(np.array(seg.ball, np.int64))) for seg in plan
    ]
    probe_key = col("entry").bitwiseXOR(col("flips"))
    exploded = df.withColumn("flips", explode(coalesce(*masks)))
    return exploded.filter(probe_key <= col("entry")).withColumn("entry", probe_key)


def _verify_candidate_pairs(
    batches: Batches, max_distance: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        hashes = batch["fingerprint"].to_numpy().view(np.uint64)
        is_index = batch["stored"].to_numpy(zero_copy_only=False)
        index = hashes[is_index]
        probes = hashes[~is_index]
        starts = np.searchsorted(tiles[is_index], tiles[~is_index])
        counts = (
            np.searchsorted(tiles[is_index], tiles[~is_index], side="right") - starts
        )
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(counts) // _PAIRS_PER_BATCH)) + 1
        )
        edges = np.zeros((2, 0), np.uint64)
        for chunk in np.split(np.arange(len(probes)), split_points):
            left = np.repeat(probes[chunk], counts[chunk])
            right = index[ranges(starts[chunk], counts[chunk])]
            is_match = (np.bitwise_count(left ^ right) <= max_distance) & (
                left != right
            )
            edges = _spanning_forest(
                np.hstack([edges, [left[is_match], right[is_match]]])
            )
        yield edges.view(np.int64)


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (ancestors := roots[roots])).any():
            roots = ancestors
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes != nodes[roots]
    return np.stack([nodes[is_child], nodes[roots[is_child]]])
