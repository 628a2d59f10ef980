"""Remove every long byte string that already occurred earlier in a corpus.

This is exact substring deduplication (Lee et al., ACL 2022) on a partitioned suffix array. A
*window* is the first ``length`` bytes of a suffix. Its *anchor* (minimizer) is its substring with
the smallest hash, so equal windows have the same anchor at the same offset. Consecutive windows
usually share an anchor and are shuffled together as one *run*.

1. Each block of documents sends its distinct anchor hashes to shards for counting. A run with a
   unique anchor cannot contain a duplicate.
2. The remaining runs are joined with their bytes and grouped by anchor. Identical runs are
   deduplicated, and a suffix sort finds the first occurrence of each window. Runs of a hot
   (``crowded``) anchor are first subdivided using more of their bytes.
3. Any candidate window that is not a first occurrence is a duplicate and is removed.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from podtally.llm.batches import (
    Batches,
    flatten_bytes,
    map_batches,
    map_each_group,
    map_groups,
    ranges,
    find_run_starts,
)
from podtally.llm.corpus import (
    DOC_KEY,
    doc_key_columns,
    text_bytes,
    join_doc_attributes,
)
from podtally.llm.hashing import GOLDEN_RATIO_64, PrefixHashes, mix64, sliding_minima
from podtally.llm.suffix_sort import distinct_suffixes
from podtally.operators.joins import Lookup, join_lookup
from podtally.sources.scratch import stage_to_parquet, create_work_folder
from podtally.sources.tables import write_table

_DOC_KEY_SCHEMA = "doc_id long, text_hash int"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
_ANCHOR_OFFSETS = 64
_SPLIT_WAYS = 8
_SCAN_BYTES = 1 << 16
_RUNS_PER_SORT_BATCH = 2_048
_RUNS_PER_SHARD = 1 << 19
# Anchor frequency classes: occurs once, fits in one sort group, or exceeds the group size limit.
_UNIQUE, _SHARED, _CROWDED = range(3)


def deduplicate_substrings(
    docs: DataFrame, length: int = 100, crowd: int = 256
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Substrings
    are matched against the original input, may overlap, and never cross documents. Null ids sort
    first, and different texts with the same id are ordered by hash. Identical rows do not count as
    duplicates of each other. ``crowd`` is the maximum number of runs per sort group and does not
    affect the result.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as UTF-8 byte offsets, and the
    ``kept`` bytes for each row. A span boundary may fall inside a multi-byte character.
    """
    offsets = min(_ANCHOR_OFFSETS, max(1, 2 * length // 3))
    candidates = _find_candidate_runs(docs, length, offsets, crowd)
    run_schema = f"{_DOC_KEY_SCHEMA}, run long, bytes binary"
    runs = map_batches(
        join_doc_attributes(docs, candidates, "inner").select(
            *DOC_KEY, text_bytes(), "runs", "crowded"
        ),
        partial(_extract_run_bytes, length=length),
        f"{run_schema}, crowded boolean",
    )
    # Runs of hot anchors are only deduplicated here, and keep their bytes for a later pass.
    group_key = when(col("crowded"), xxhash64("bytes")).otherwise(
        _core_hash(length, offsets)
    )
    resolved = map_groups(
        runs.withColumn("core", group_key),
        ["core", *DOC_KEY, "run"],
        partial(_resolve_runs, length=length),
        run_schema,
        _RUNS_PER_SORT_BATCH,
    )
    resolved = stage_to_parquet(resolved, "settled-runs")
    hot_first_runs = _find_first_occurrences(
        resolved.filter("bytes IS NOT NULL"), length, offsets, crowd
    )
    first_runs = _group_runs_by_document(
        resolved.filter("bytes IS NULL").drop("bytes").union(hot_first_runs)
    )
    join_key = struct(*DOC_KEY).alias("document")
    doc_runs = candidates.select(join_key, "runs").join(
        first_runs.select(join_key, col("runs").alias("firsts")), "document", "left"
    )
    spans = map_batches(
        doc_runs.select("document.*", "runs", "firsts"),
        partial(_find_duplicate_spans, length=length),
        f"{_DOC_KEY_SCHEMA}, borders array<long>",
    )
    annotated = join_doc_attributes(docs, stage_to_parquet(spans, "repeated-spans"))
    return map_batches(
        annotated.select("doc_id", text_bytes(), "borders"),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def _pack_run(start, windows, offset):
    """Pack a run's start, window count and first window's anchor offset into one integer."""
    return start * 65_536 + windows * 256 + offset


def _unpack_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return runs >> 16, (runs >> 8) & 255, runs & 255


def _unpack_run_column() -> tuple[Column, Column, Column]:
    return expr("run >> 16"), expr("int((run >> 8) & 255)"), expr("int(run & 255)")


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    return (
        runs.repartition(*DOC_KEY)
        .groupBy(*DOC_KEY)
        .agg(collect_set("run").alias("runs"))
    )


def _core_hash(length: int, width: int) -> Column:
    """Hash a run's core: the bytes shared by all windows in its anchor offset bucket."""
    offset = _unpack_run_column()[2]
    core = substring("bytes", offset % width + 1, length - width + 1)
    return xxhash64(floor(offset / width), core)


def _first_occurrence_indices(values: pa.Array) -> np.ndarray:
    """Return the index of each distinct value's first occurrence, in ascending order."""
    return np.sort(
        np.unique(values.dictionary_encode().indices.to_numpy(), return_index=True)[1]
    )


def _find_candidate_runs(
    docs: DataFrame, length: int, offsets: int, crowd: int
) -> DataFrame:
    """Return each document's ``runs`` with a non-unique anchor, flagging hot ones as ``crowded``.

    Anchors with colliding hashes are counted together, which only adds candidates to the sort.
    """
    spark = docs.sparkSession
    n_bytes = docs.select(text_bytes()).agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(
        2 * n_bytes // offsets // _RUNS_PER_SHARD,
        4 * spark.sparkContext.defaultParallelism,
    )
    blocks = map_batches(
        docs.select(*doc_key_columns(), text_bytes()),
        partial(_emit_runs, length=length, offsets=offsets, shards=shards),
        "block long, shard int, anchors array<int>, counts array<int>,"
        f" {_DOC_KEY_SCHEMA}, shapes array<short>, places array<int>",
    )
    # Results are matched by position in a block, so materialise blocks to keep retries consistent.
    with create_work_folder(spark, "anchors") as work_folder:
        blocks = write_table(blocks, work_folder.path)
        anchor_kinds = map_each_group(
            blocks.filter("shard IS NOT NULL").select(
                "block", "shard", "anchors", "counts"
            ),
            ["shard"],
            partial(_count_anchors, crowd=crowd),
            "block long, shard int, kinds array<byte>",
        )
        doc_runs = blocks.filter("shard IS NULL").drop("anchors", "counts")
        candidates = map_each_group(
            doc_runs.unionByName(anchor_kinds, allowMissingColumns=True),
            ["block", "shard"],
            _select_candidate_runs,
            f"{_DOC_KEY_SCHEMA}, runs array<long>, crowded array<boolean>",
        )
        return stage_to_parquet(
            candidates.dropDuplicates(list(DOC_KEY)), "suspect-runs"
        )


def _emit_runs(
    batches: Batches, length: int, offsets: int, shards: int
) -> Iterator[list]:
    """Emit one block per batch: a row of distinct anchors per shard, plus a row per document.

    A document row holds its runs, without start positions, and their anchors' indices in the block.
    """
    for block_id, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
        data, bounds = flatten_bytes(batch["text"])
        chunks = [
            (row, *_scan_anchored_runs(data[doc_start:doc_end], start, length, offsets))
            for row, (doc_start, doc_end) in enumerate(
                zip(bounds.tolist(), bounds[1:].tolist())
            )
            for start in range(0, doc_end - doc_start - length + 1, _SCAN_BYTES)
        ]
        if not chunks:
            continue
        rows, runs, anchors = zip(*chunks)
        rows = np.repeat(rows, list(map(len, runs)))
        anchors = mix64(np.concatenate(anchors))
        keys = (anchors >> 32) % shards << 32 | anchors & 0xFFFF_FFFF
        keys, anchor_indices, counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )

        starts = find_run_starts(keys >> 32)
        anchor_cols = _to_list_arrays(starts, keys.astype(np.int32), counts)
        yield [
            [block_id] * len(starts),
            keys[starts] >> 32,
            *anchor_cols,
            *[pa.nulls(len(starts))] * 4,
        ]
        starts = find_run_starts(rows)
        doc_keys = batch.select(DOC_KEY).take(rows[starts]).columns
        run_cols = _to_list_arrays(
            starts, np.concatenate(runs) & 0xFFFF, anchor_indices
        )
        yield [
            [block_id] * len(starts),
            *[pa.nulls(len(starts))] * 3,
            *doc_keys,
            *run_cols,
        ]


def _to_list_arrays(starts: np.ndarray, *columns: np.ndarray) -> list[pa.ListArray]:
    return [
        pa.ListArray.from_arrays(np.append(starts, len(values)), values)
        for values in columns
    ]


def _count_anchors(shards: Batches, crowd: int) -> Iterator[list]:
    for shard in shards:
        anchors = shard["anchors"].flatten().dictionary_encode().indices.to_numpy()
        totals = np.bincount(anchors, shard["counts"].flatten().to_numpy())
        kinds = np.select([totals == 1, totals <= crowd], [_UNIQUE, _SHARED], _CROWDED)
        sizes = shard["anchors"].value_lengths().to_numpy()
        yield [
            shard["block"],
            shard["shard"],
            *_to_list_arrays(np.cumsum(sizes) - sizes, kinds[anchors]),
        ]


def _select_candidate_runs(blocks: Batches) -> Iterator[list]:
    for block in blocks:
        docs = block[: block["shard"].null_count]
        kinds = block["kinds"].flatten().to_numpy()[docs["places"].flatten().to_numpy()]
        _, windows, offsets = _unpack_runs(
            docs["shapes"].flatten().to_numpy().astype(np.int64)
        )
        rows = np.repeat(np.arange(docs.num_rows), docs["shapes"].value_lengths())
        starts = np.cumsum(windows) - windows
        runs = _pack_run(starts - starts[find_run_starts(rows)][rows], windows, offsets)
        rows, runs, kinds = (values[kinds != _UNIQUE] for values in (rows, runs, kinds))
        if len(doc_starts := find_run_starts(rows)):
            doc_keys = docs.select(DOC_KEY).take(rows[doc_starts]).columns
            yield [*doc_keys, *_to_list_arrays(doc_starts, runs, kinds == _CROWDED)]


def _scan_anchored_runs(
    text: np.ndarray, start: int, length: int, offsets: int
) -> tuple:
    """Return the runs and anchor hashes for up to ``_SCAN_BYTES`` windows from ``start``."""
    prefixes = PrefixHashes(text[start : start + _SCAN_BYTES + length - 1])
    hashes = prefixes.portable(prefixes.of_all(length - offsets + 1))
    # Store the position in the low bits, so each minimum carries its index and ties break leftmost.
    position_mask = np.uint64(2 * _SCAN_BYTES - 1)
    ranks = (hashes ^ (hashes >> 29)) * np.uint64(GOLDEN_RATIO_64) & ~position_mask
    minima = sliding_minima(ranks | np.arange(len(ranks), dtype=np.uint64), offsets)
    run_starts = find_run_starts(minima)
    anchors = (minima[run_starts] & position_mask).view(np.int64)
    windows = np.concatenate([run_starts[1:], [len(minima)]]) - run_starts
    return _pack_run(start + run_starts, windows, anchors - run_starts), hashes[anchors]


def _extract_run_bytes(batches: Batches, length: int) -> Iterator[list]:
    """Emit runs with their bytes, dropping local duplicates as they hold no first occurrence."""
    for batch in batches:
        batch = batch.sort_by(
            [(name, "ascending") for name in DOC_KEY], null_placement="at_start"
        )
        is_hot = batch["crowded"].flatten()
        data, bounds = flatten_bytes(batch["text"])
        text = data.tobytes()
        all_runs = batch["runs"].flatten().to_numpy()
        all_rows = np.repeat(np.arange(batch.num_rows), batch["runs"].value_lengths())
        for i in range(0, len(all_runs), _SCAN_BYTES):
            runs = all_runs[i : i + _SCAN_BYTES]
            rows = all_rows[i : i + _SCAN_BYTES]
            starts, windows, _ = _unpack_runs(runs)
            starts = starts + bounds[rows]
            spans = zip(starts.tolist(), (starts + windows + length - 1).tolist())
            run_bytes = pa.array([text[a:b] for a, b in spans], pa.binary())
            indices = _first_occurrence_indices(run_bytes)
            doc_keys = batch.select(DOC_KEY).take(rows[indices]).columns
            yield [
                *doc_keys,
                runs[indices],
                run_bytes.take(indices),
                is_hot.take(i + indices),
            ]


def _find_first_occurrences(
    runs: DataFrame, length: int, width: int, crowd: int
) -> DataFrame:
    """Return each window's first occurrence, as runs. Input runs must have distinct bytes.

    Windows whose anchor offsets fall in the same bucket of ``width`` values overlap in a core of
    ``length - width + 1`` bytes, which is the grouping key. Narrower buckets have longer cores. At
    width 1 the core is the whole window, so no group is oversized after deduplication.
    """
    sortable = []
    while True:
        runs = stage_to_parquet(
            runs.withColumn("core", _core_hash(length, width)), "runs"
        )
        hot_keys = Lookup.of_result(
            runs.groupBy("core").count().filter(col("count") > crowd)
        )
        if width == 1 or hot_keys.is_empty:
            break
        sortable.append(join_lookup(runs, hot_keys, ["core"], "left_anti"))
        width = max(1, width // _SPLIT_WAYS)
        hot_runs = join_lookup(runs, hot_keys, ["core"], "left_semi")
        runs = _deduplicate_runs(_split_runs(hot_runs, length, width))
    return map_groups(
        reduce(DataFrame.unionByName, sortable, runs),
        ["core", *DOC_KEY, "run"],
        partial(_sort_windows, length=length),
        f"{_DOC_KEY_SCHEMA}, run long",
        _RUNS_PER_SORT_BATCH,
    )


def _deduplicate_runs(runs: DataFrame) -> DataFrame:
    earliest = F.min(struct(*DOC_KEY, "run")).alias("earliest")
    return runs.groupBy("bytes").agg(earliest).select("earliest.*", "bytes")


def _split_runs(runs: DataFrame, length: int, width: int) -> DataFrame:
    """Split runs at anchor offset bucket boundaries. The offset decreases with each window."""
    start, windows, offset = _unpack_run_column()
    last_offset = offset - windows + 1
    buckets = sequence(last_offset - last_offset % width, offset, lit(width))
    highest = least(offset, col("low") + width - 1)
    lowest = greatest(last_offset, "low")
    return runs.withColumn("low", explode(buckets)).select(
        *DOC_KEY,
        _pack_run(start + offset - highest, highest - lowest + 1, highest).alias("run"),
        substring("bytes", offset - highest + 1, highest - lowest + length).alias(
            "bytes"
        ),
    )


def _resolve_runs(batches: Batches, length: int) -> Iterator[list]:
    """Deduplicate runs, then suffix-sort them. Hot-anchor runs pass through with their bytes."""
    for batch in batches:
        batch = batch.take(_first_occurrence_indices(batch["bytes"]))
        yield batch.filter(batch["crowded"]).select([*DOC_KEY, "run", "bytes"]).columns
        for first_runs in _sort_windows(
            [batch.filter(pc.invert(batch["crowded"]))], length
        ):
            yield [*first_runs, pa.nulls(len(first_runs[0]))]


def _sort_windows(batches: Batches, length: int) -> Iterator[list]:
    for batch in batches:
        # Windows in a run have distinct anchor offsets, so single-run groups can skip the sort.
        sizes = np.diff(
            find_run_starts(batch["core"].to_numpy()), append=batch.num_rows
        )
        is_singleton = np.repeat(sizes == 1, sizes)
        yield batch.select([*DOC_KEY, "run"]).filter(is_singleton).columns
        if is_singleton.all():
            continue
        batch = batch.filter(~is_singleton)
        data, bounds = flatten_bytes(batch["bytes"])
        starts, windows, offsets = _unpack_runs(batch["run"].to_numpy())
        _, groups = np.unique(batch["core"].to_numpy(), return_inverse=True)
        buckets = ranges(groups * 256 - offsets, windows)
        order = np.argsort(buckets, kind="stable")
        suffixes = ranges(bounds[:-1], windows)[order]
        first_positions = np.sort(
            distinct_suffixes(data, suffixes, buckets[order], length)
        )

        rows = np.searchsorted(bounds, first_positions, side="right") - 1
        run_starts = find_run_starts(
            first_positions + rows - np.arange(len(first_positions))
        )
        counts = np.diff(run_starts, append=len(first_positions))
        rows = rows[run_starts]
        runs = _pack_run(
            starts[rows] + first_positions[run_starts] - bounds[rows], counts, 0
        )
        yield [*batch.select(DOC_KEY).take(rows).columns, runs]


def _find_duplicate_spans(batches: Batches, length: int) -> Iterator[list]:
    """Emit alternating span start and end offsets for each document that contains duplicates."""

    def get_edges(runs: pa.ListScalar) -> list[np.ndarray]:
        starts, windows, _ = _unpack_runs(
            runs.values.to_numpy() if runs.is_valid else np.arange(0)
        )
        return [starts, starts + windows]

    for batch in batches:
        rows, bounds = [], []
        for row, (candidates, first_runs) in enumerate(
            zip(batch["runs"], batch["firsts"])
        ):
            # First occurrences lie within the candidates, so every edge bounds a duplicate range.
            edges = np.sort(
                np.concatenate(get_edges(candidates) + get_edges(first_runs))
            ).reshape(-1, 2)
            covered = (edges[edges[:, 0] < edges[:, 1]] + (0, length - 1)).ravel()
            if len(covered):
                has_gap = np.repeat(covered[1:-1:2] < covered[2::2], 2)
                rows.append(row)
                bounds.append(covered[np.concatenate([[True], has_gap, [True]])])
        if rows:
            yield [*batch.select(DOC_KEY).take(rows).columns, bounds]


def _remove_spans(batches: Batches) -> Iterator[list]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        spans = []
        deduped = []
        for text, bounds in zip(texts, batch["borders"].to_pylist()):
            edges = [0, *(bounds or ()), len(text)]
            spans.append(list(zip(edges[1::2], edges[2::2])))
            deduped.append(
                b"".join(text[start:end] for start, end in zip(edges[::2], edges[1::2]))
            )
        yield [batch["doc_id"], list(map(len, texts)), spans, deduped]
