"""Document fingerprints from content-defined chunks (FastCDC: Xia et al., USENIX ATC 2016).

A gear hash of the last 32 bytes determines chunk boundaries, so an insertion only moves nearby
boundaries and the other chunks keep their digests. All public functions return column expressions,
need no shuffle, and treat null text as empty.
"""

from bisect import bisect_left, bisect_right
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit
from xxhash import xxh64_hexdigest

from podtally.llm.batches import map_values
from podtally.llm.corpus import text_bytes
from podtally.llm.hashing import odd_hash_constants

NORMAL_CHUNK_BYTES = 64

_GEAR_TABLE = (odd_hash_constants(256) >> 32).astype(np.uint32)


def chunk_text(text: Column | str, normal_bytes: int = NORMAL_CHUNK_BYTES) -> Column:
    """Split text into ordered chunks: ``start`` and ``length`` in UTF-8 bytes, and XXH64 ``digest``.

    Every chunk except the last is between a quarter of and four times ``normal_bytes`` long.
    """
    return_type = "array<struct<start: int, length: int, digest: string>>"
    return map_values(
        partial(_chunk_bytes, normal=normal_bytes), return_type, text_bytes(text)
    )


def fingerprint(text: Column | str, normal_bytes: int = NORMAL_CHUNK_BYTES) -> Column:
    """Return distinct chunks as sorted, comma-separated ``digest:length``; empty for empty text."""
    return map_values(
        partial(_fingerprint, normal=normal_bytes), "string", text_bytes(text)
    )


def containment(part: Column | str, whole: Column | str) -> Column:
    """Return the length-weighted fraction of chunks in fingerprint ``part`` also in ``whole``.

    Null is treated as empty. The result is 1 if both fingerprints are empty and 0 if only one is.
    """
    return map_values(
        _containment, "double", *(coalesce(x, lit("")) for x in (part, whole))
    )


def _gear_hashes(data: bytes) -> np.ndarray:
    """Compute ``hash = 2 * hash + gear[byte]`` at every byte, in five vectorised doubling steps."""
    hashes = _GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    for shift in (1, 2, 4, 8, 16):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def _find_chunk_boundaries(data: bytes, normal: int) -> list[int]:
    """Find cut points by normalised chunking: four times as likely after ``normal`` bytes."""
    hashes, size = _gear_hashes(data), len(data)
    strict_cuts, loose_cuts = (
        [*(np.flatnonzero(hashes < 2**32 // spacing) + 1).tolist(), size]
        for spacing in (2 * normal, normal // 2)
    )
    boundaries = [start := 0]
    while start < size:
        end = strict_cuts[
            bisect_left(strict_cuts, min(start + max(1, normal // 4), size))
        ]
        if end > start + normal:
            end = min(
                loose_cuts[bisect_right(loose_cuts, start + normal)], start + 4 * normal
            )
        boundaries.append(start := end)
    return boundaries


def _chunk_bytes(data: bytes, normal: int) -> list[tuple[int, int, str]]:
    spans = pairwise(_find_chunk_boundaries(data, normal))
    return [
        (start, end - start, xxh64_hexdigest(data[start:end])) for start, end in spans
    ]


def _fingerprint(data: bytes, normal: int) -> str:
    return ",".join(
        sorted(
            {f"{digest}:{length}" for _, length, digest in _chunk_bytes(data, normal)}
        )
    )


def _containment(part: str, whole: str) -> float:
    if not part or not whole:
        return float(part == whole)
    part_chunks = set(part.split(","))
    return _total_chunk_length(
        part_chunks.intersection(whole.split(","))
    ) / _total_chunk_length(part_chunks)


def _total_chunk_length(entries: set[str]) -> int:
    return sum(int(entry.partition(":")[2]) for entry in entries)
