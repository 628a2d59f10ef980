"""Hash-based suffix sorting, vectorised across many small buckets of suffixes.

Two suffixes are compared by binary searching for their longest common extension, with one
polynomial hash comparison per step. A bottom-up mergesort uses this comparator and vectorises all
merges at each level. The result is then verified against the raw bytes. If a hash collision
corrupted it, the sort is retried with a different base.
"""

from collections.abc import Iterable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from podtally.llm.batches import ranges, find_run_starts
from podtally.llm.hashing import PrefixHashes, odd_hash_constants

_HASH_BASES = tuple(odd_hash_constants(16).tolist())


class SuffixOrder:
    """Compare suffixes of ``data`` by their first ``depth`` bytes. No suffix may be shorter."""

    def __init__(self, data: np.ndarray, depth: int, base: int):
        self._data, self._depth = data, depth
        self._hashes = PrefixHashes(data, base)

    def common_extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of each suffix pair, capped at ``depth``."""
        substring_hash = self._hashes.of
        extensions = np.full(len(left), self._depth)
        unequal = np.flatnonzero(
            substring_hash(left, self._depth) != substring_hash(right, self._depth)
        )
        left = left[unequal]
        right = right[unequal]
        lcp = np.zeros(len(unequal), np.int64)
        hash_left, hash_right = map(self._hashes.of_starts, (left, right))
        for bit in reversed(range((self._depth - 1).bit_length())):
            probe_length = np.minimum(lcp + (1 << bit), self._depth)
            lcp = np.where(
                hash_left(probe_length) == hash_right(probe_length), probe_length, lcp
            )
        extensions[unequal] = lcp
        return extensions

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs: negative if ``left`` sorts first, zero if equal, else positive."""
        offset = np.minimum(self.common_extensions(left, right), self._depth - 1)
        return self._data[left + offset].astype(np.int16) - self._data[right + offset]

    def heads(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the first ``depth`` bytes of each suffix, for verifying hash comparisons."""
        return sliding_window_view(self._data, self._depth)[suffixes].view(
            f"S{self._depth}"
        )[:, 0]


def distinct_suffixes(
    data: np.ndarray,
    suffixes: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    bases: Iterable[int] = _HASH_BASES,
) -> np.ndarray:
    """Sort each bucket's suffixes and deduplicate by ``depth``-byte prefix, keeping the first.

    ``suffixes`` are offsets into ``data``. Suffixes in the same bucket must be contiguous.
    """
    for base in bases:
        if (
            result := _mergesort(SuffixOrder(data, depth, base), suffixes, buckets)
        ) is not None:
            return result
    raise ArithmeticError("These suffixes collide under every hash base.")


def _mergesort(
    order: SuffixOrder, suffixes: np.ndarray, buckets: np.ndarray
) -> np.ndarray | None:
    """Return the sorted, distinct suffixes, or ``None`` if a hash collision is detected."""
    starts = find_run_starts(buckets)
    sizes = np.diff(starts, append=len(buckets))
    # A sorted run's id is its bucket's start offset plus its index within the bucket.
    bucket, run, n_runs = (
        np.repeat(starts, sizes),
        ranges(0, sizes),
        np.repeat(sizes, sizes),
    )
    sorted_chunks = []
    while True:
        done = n_runs == 1
        chunk = suffixes[done]
        pair_starts = np.flatnonzero(np.diff(bucket[done]) == 0)
        if (
            order.heads(chunk[pair_starts]) >= order.heads(chunk[pair_starts + 1])
        ).any():
            return None
        sorted_chunks.append(chunk)
        if done.all():
            return np.concatenate(sorted_chunks)
        suffixes, bucket, run, n_runs = (
            values[~done] for values in (suffixes, bucket, run, n_runs)
        )
        merged = _merge_pairs(order, suffixes, bucket + run, run % 2 == 1)
        if merged is None:
            return None
        suffixes, bucket = suffixes[merged], bucket[merged]
        run, n_runs = run[merged] // 2, (n_runs[merged] + 1) // 2


def _merge_pairs(
    order: SuffixOrder, suffixes: np.ndarray, run_ids: np.ndarray, is_right: np.ndarray
) -> np.ndarray | None:
    """Return indices that merge each right run into the previous run, keeping the left on ties."""
    starts = find_run_starts(run_ids)
    right = np.flatnonzero(is_right)
    right_run = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(run_ids)))[
        right
    ]
    low = starts[right_run - 1]
    high = starts[right_run]
    duplicate_of = np.full(len(right), -1)
    active = np.arange(len(right))
    while len(active):
        middle = (low[active] + high[active]) // 2
        sign = order.compare(suffixes[right[active]], suffixes[middle])
        duplicate_of[active[sign == 0]] = middle[sign == 0]
        low[active[sign > 0]] = middle[sign > 0] + 1
        high[active[sign < 0]] = middle[sign < 0]
        active = active[(sign != 0) & (low[active] < high[active])]

    tied = duplicate_of >= 0
    if (
        order.heads(suffixes[right[tied]]).tobytes()
        != order.heads(suffixes[duplicate_of[tied]]).tobytes()
    ):
        return None
    left_rank = np.cumsum(~is_right) - ~is_right
    return np.insert(np.flatnonzero(~is_right), left_rank[low[~tied]], right[~tied])
