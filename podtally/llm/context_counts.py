"""Counts of how often each byte follows each context, in a table that grows with the corpus.

A pair consists of a context (up to eight bytes, encoded losslessly as one integer) and a symbol
(``256 * predictor + byte``). Counts are exact, with no collisions between pairs. Each pair has one
logit per bit of its byte, in favour of that bit's value, packed as eight int8 values in one uint64.

The table is sharded by context, with enough shards for each to fit in a task's memory. A bounded
number of the most frequent pairs is copied for broadcast. The rest are looked up in their shards.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from podtally.llm.batches import Batches, map_batches, find_run_starts
from podtally.llm.hashing import GOLDEN_RATIO_64, mix64
from podtally.sources.scratch import stage_to_parquet, create_work_folder
from podtally.sources.tables import write_table

PAIR_COUNTS_SCHEMA = "pairs long, content binary"
LOGIT_UNIT = 1 / 12

_SYMBOL_BITS = 10
_PRIOR_COUNT = 0.4
# Dtypes of the packed columns: (context, symbol), then with counts, then with counts and logits.
_PAIRS = ("u8", "u2")
_COUNTED = ("u8", "u2", "i8")
_RATED = ("u8", "u2", "i8", "u8")
_MAX_BUFFERED_PAIRS = 1 << 21
_PAIRS_PER_ROW = 1 << 15
_PAIRS_PER_SLICE = 1 << 17
_SAMPLE_STEP = 64
_COMMON_PIECE = -1
# Multipliers that derive a byte's logits from the nearest observed byte's, indexed by their XOR:
# 1 for the shared bit prefix, -1 at the first differing bit, and 0 (no prediction) after it.
_SIGNS = np.array(
    [[{0: 1, 1: -1}.get(xor >> 7 - bit, 0) for bit in range(8)] for xor in range(257)],
    np.int8,
)

Arrays = list[np.ndarray]


@dataclass(frozen=True)
class ContextModel:
    """The sharded table of all pairs, its shard count, and the serialised :class:`CommonPairs`."""

    table: DataFrame
    shards: int
    common: bytes


class CommonPairs:
    """Hash table of (context, logits). Slot and context determine the symbol, so hits are exact."""

    def __init__(self, packed: bytes):
        self._slots = np.frombuffer(zstandard.decompress(packed), np.uint64).reshape(
            -1, 2
        )

    def look_up(self, contexts: np.ndarray, symbols: np.ndarray) -> Arrays:
        """Return the logits of the given pairs and a mask of misses that need a shard lookup."""
        entries = self._slots.take(_slots(contexts, symbols, len(self._slots)), axis=0)
        return [entries[..., 1], entries[..., 0] != contexts]


@dataclass(frozen=True)
class PackedPairs:
    """Compressed payload that unpickles as :class:`CommonPairs`, so workers keep only that form."""

    packed: bytes

    def __reduce__(self) -> tuple:
        return CommonPairs, (self.packed,)


def aggregate_pair_counts(parts: Iterable[Arrays]) -> Iterator[list]:
    """Aggregate (contexts, symbols, counts) into ``PAIR_COUNTS_SCHEMA`` rows in bounded memory.

    Each part must be sorted by context.
    """

    def to_row(pair_counts: Arrays) -> list:
        return [[len(pair_counts[0])], [pack(pair_counts)]]

    buffer = []
    for part in parts:
        buffer.append(part)
        if sum(len(contexts) for contexts, _, _ in buffer) > _MAX_BUFFERED_PAIRS:
            buffer = [_concat_slices(_merge_counts_in_slices(buffer))]
            if len(buffer[0][0]) > _MAX_BUFFERED_PAIRS // 2:
                yield to_row(buffer.pop())
    if buffer:
        yield to_row(_concat_slices(_merge_counts_in_slices(buffer)))


def build_model(
    counts_df: DataFrame, common_slots: int, shard_pairs: int
) -> ContextModel:
    """Merge :func:`aggregate_pair_counts` rows into shards of up to about ``shard_pairs`` pairs."""
    spark = counts_df.sparkSession
    with create_work_folder(spark, "context-tallies") as folder:
        counts_df = write_table(counts_df, f"{folder.path}/tallies")
        n_pairs = counts_df.agg(F.sum("pairs")).first()[0] or 0
        shards = max(-(-n_pairs // shard_pairs), spark.sparkContext.defaultParallelism)
        sharded_df = map_batches(
            counts_df,
            partial(_partition_counts, shards=shards),
            "shard int, content binary",
        )
        merged_df = map_batches(
            sharded_df.repartition("shard").sortWithinPartitions("shard"),
            partial(_merge, most_common=common_slots // shards),
            "shard int, piece int, content binary",
        )
        table_df = stage_to_parquet(merged_df, "contexts")
    common_rows = (
        table_df.filter(col("piece") == _COMMON_PIECE).select("content").collect()
    )
    slots = _build_slot_table(
        (unpack(content, _RATED) for (content,) in common_rows), common_slots
    )
    return ContextModel(
        table_df.filter("piece >= 0"), shards, zstandard.compress(slots.tobytes(), 1)
    )


def build_lookup_requests(
    contexts: np.ndarray, symbols: np.ndarray, shards: int
) -> tuple[dict, np.ndarray]:
    """Return deduplicated pairs packed by shard, and each input pair's index in the responses."""
    order, starts = _group_pairs(contexts, symbols)
    packed, shard_order = _pack_by_shard(
        [contexts[order[starts]], symbols[order[starts]]], shards
    )
    inverse_order = np.empty(len(starts), np.int64)
    response_indices = np.empty(len(order), np.int64)
    inverse_order[shard_order] = np.arange(len(starts))
    response_indices[order] = np.repeat(
        inverse_order, np.diff(starts, append=len(order))
    )
    return packed, response_indices


def lookup_logits(requests_df: DataFrame, model: ContextModel) -> DataFrame:
    """Resolve :func:`build_lookup_requests` payloads to logits, per ``block`` and ``shard``."""
    combined_df = model.table.unionByName(requests_df, allowMissingColumns=True)
    sorted_df = combined_df.repartition("shard").sortWithinPartitions(
        "shard", "block", "piece"
    )
    return map_batches(
        sorted_df, _lookup_batches, "block long, shard int, content binary"
    )


def unpack_logits(responses: Iterable[bytes]) -> np.ndarray:
    """Decode the logits in a block's lookup responses, which must be ordered by shard."""
    return np.frombuffer(b"".join(map(zstandard.decompress, responses)), np.uint64)


def group_rows_by(batches: Batches, key: str) -> Iterator[tuple[int, Iterator[dict]]]:
    """Group rows by ``key``. The batches must already be sorted by that column."""
    return groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter(key)
    )


def pack(columns: Arrays) -> bytes:
    """Byte-shuffle and compress columns. Small or sorted integers compress best this way."""
    planes = [
        column.view(np.uint8).reshape(-1, column.itemsize).T for column in columns
    ]
    buffer = np.empty((sum(map(len, planes)), len(columns[0])), np.uint8)
    return zstandard.compress(np.concatenate(planes, out=buffer).ravel(), 1)


def unpack(packed: bytes, dtypes: tuple[str, ...]) -> Arrays:
    """Decode the equal-length columns serialised by :func:`pack`."""
    ends = np.cumsum([np.dtype(dtype).itemsize for dtype in dtypes])
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(ends[-1], -1)
    return [
        column.T.copy().view(dtype).ravel()
        for column, dtype in zip(np.split(planes, ends), dtypes)
    ]


def _slots(contexts: np.ndarray, symbols: np.ndarray, size: int) -> np.ndarray:
    slots = contexts * np.uint64(GOLDEN_RATIO_64)
    slots >>= 65 - size.bit_length()
    slots ^= symbols
    return slots.view(np.int64)


def _build_slot_table(parts: Iterable[Arrays], size: int) -> np.ndarray:
    """Build the hash table, resolving collisions in favour of the most frequent pair.

    An empty slot holds a sentinel context that can never hash to that slot.
    """
    slots = np.zeros((size, 2), np.uint64)
    max_counts = np.zeros(size, np.int64)
    slots[: 1 << _SYMBOL_BITS, 0] = 1
    for contexts, symbols, counts, logits in parts:
        indices = _slots(contexts, symbols, size)
        np.maximum.at(max_counts, indices, counts)
        is_max = counts == max_counts[indices]
        slots[indices[is_max]] = np.stack([contexts[is_max], logits[is_max]], axis=1)
    return slots


def _codes(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Encode each pair's context rank and symbol as one integer. Pairs must be sorted by context."""
    codes = np.zeros(len(contexts), np.int64)
    np.cumsum(contexts[1:] != contexts[:-1], out=codes[1:])
    codes <<= _SYMBOL_BITS
    codes |= symbols
    return codes


def _group_pairs(contexts: np.ndarray, symbols: np.ndarray) -> Arrays:
    """Return the indices that sort the pairs, and each distinct pair's offset in that order."""
    context_order = np.argsort(contexts)
    codes = _codes(contexts[context_order], symbols[context_order])
    code_order = np.argsort(codes, kind="stable")
    return [context_order[code_order], find_run_starts(codes[code_order])]


def _merge_counts(parts: Iterable[Arrays]) -> Arrays:
    contexts, symbols, counts = map(np.concatenate, zip(*parts))
    order, starts = _group_pairs(contexts, symbols)
    first_indices = order[starts]
    return [
        contexts[first_indices],
        symbols[first_indices],
        np.add.reduceat(counts[order], starts),
    ]


def _merge_counts_in_slices(parts: list[Arrays]) -> Iterator[Arrays]:
    """Merge context-sorted partial counts one context range at a time, then clear ``parts``.

    Sorting needs several times the memory of its input, so only one range is sorted at a time.
    A context is never split across ranges.
    """
    sample = np.sort(np.concatenate([part[0][::_SAMPLE_STEP] for part in parts]))
    boundaries = np.unique(sample[:: _PAIRS_PER_SLICE // _SAMPLE_STEP])
    part_offsets = [[*np.searchsorted(part[0], boundaries), None] for part in parts]
    for i in range(len(boundaries)):
        yield _merge_counts(
            [x[offsets[i] : offsets[i + 1]] for x in part]
            for part, offsets in zip(parts, part_offsets)
        )
    parts.clear()


def _concat_slices(slices: Iterable[Arrays]) -> Arrays:
    """Concatenate slices by column, releasing each column's inputs before copying the next."""
    columns = list(zip(*slices))
    return [np.concatenate(columns.pop(0)) for _ in range(len(columns))]


def _pack_by_shard(columns: Arrays, shards: int) -> tuple[dict[int, bytes], np.ndarray]:
    """Hash-partition by context (the first column). Return the packed shards and the row order."""
    shard_ids = (mix64(columns[0]) % shards).astype(np.min_scalar_type(shards))
    order = np.argsort(shard_ids, kind="stable")
    groups = np.split(order, find_run_starts(shard_ids[order]))[1:]
    return {
        int(shard_ids[group[0]]): pack([column[group] for column in columns])
        for group in groups
    }, order


def _partition_counts(batches: Batches, shards: int) -> Iterator[list]:
    for batch in batches:
        for content in batch["content"].to_pylist():
            packed, _ = _pack_by_shard(unpack(content, _COUNTED), shards)
            yield [list(packed), list(packed.values())]


def _merge(batches: Batches, most_common: int) -> Iterator[list]:
    for shard_id, rows in group_rows_by(batches, "shard"):
        slices = _merge_counts_in_slices(
            [unpack(row["content"], _COUNTED) for row in rows]
        )
        columns = _concat_slices(
            [*part, _logits(_codes(*part[:2]), part[2])] for part in slices
        )
        counts = columns[2]
        common_indices = np.sort(np.argsort(-counts, kind="stable")[:most_common])
        pieces = [
            slice(i, i + _PAIRS_PER_ROW) for i in range(0, len(counts), _PAIRS_PER_ROW)
        ]
        for piece_id, selection in enumerate([common_indices, *pieces], _COMMON_PIECE):
            yield [
                [shard_id],
                [piece_id],
                [pack([column[selection] for column in columns])],
            ]


def _logits(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute each bit's smoothed, quantised log-odds given the context and preceding bits."""
    logits = np.empty((len(codes), 8), np.int8)
    nodes = np.arange(len(codes))
    for bit in reversed(range(8)):
        starts = find_run_starts(codes >> 1)
        parents = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(codes)))
        totals = np.add.reduceat(counts, starts)
        log_odds = np.log(counts + _PRIOR_COUNT) - np.log(
            totals[parents] - counts + _PRIOR_COUNT
        )
        logits[:, bit] = np.clip(np.rint(log_odds / LOGIT_UNIT), -127, 127).astype(
            np.int8
        )[nodes]
        codes = codes[starts] >> 1
        counts = totals
        nodes = parents[nodes]
    return logits.view(np.uint64).ravel()


def _lookup_batches(batches: Batches) -> Iterator[list]:
    for shard_id, rows in group_rows_by(batches, "shard"):
        shard = None
        for is_table, group in groupby(rows, lambda row: row["block"] is None):
            if is_table:
                shard = _Shard(unpack(row["content"], _RATED) for row in group)
                continue
            for row in group:
                contexts, symbols = unpack(row["content"], _PAIRS)
                logits = (
                    shard.logits_of(contexts, symbols)
                    if shard
                    else np.zeros_like(contexts)
                )
                yield [
                    [row["block"]],
                    [shard_id],
                    [zstandard.compress(logits.tobytes(), 1)],
                ]


class _Shard:
    """Sorted in-memory index of all pairs whose contexts belong to one shard."""

    def __init__(self, pieces: Iterable[Arrays]):
        contexts, symbols, logits = _concat_slices(map(itemgetter(0, 1, 3), pieces))
        self._contexts = contexts[find_run_starts(contexts)]
        self._codes = _codes(contexts, symbols)
        self._logits = logits.view(np.int8).reshape(-1, 8)

    def logits_of(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return logits for both seen and unseen pairs. Unseen contexts get logits of 0."""
        ranks = np.searchsorted(self._contexts, contexts)
        codes = ranks << _SYMBOL_BITS | symbols
        positions = np.searchsorted(self._codes, codes)
        lower_xor, upper_xor = (
            self._codes.take(i, mode="clip") ^ codes for i in (positions - 1, positions)
        )
        is_known = self._contexts.take(ranks, mode="clip") == contexts
        xor_distances = np.where(is_known, np.minimum(lower_xor, upper_xor), 256)
        nearest_logits = self._logits.take(
            positions - (lower_xor < upper_xor), axis=0, mode="clip"
        )
        return nearest_logits * _SIGNS.take(xor_distances, axis=0, mode="clip")
