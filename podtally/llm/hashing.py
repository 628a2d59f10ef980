"""Vectorised hashes of bytes and integers. All arithmetic wraps at 64 bits."""

from collections.abc import Callable

import numpy as np

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def odd_hash_constants(count: int) -> np.ndarray:
    """Return the first ``count`` values of a fixed pseudorandom sequence of odd 64-bit integers."""
    return (
        mix64(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(GOLDEN_RATIO_64)) | 1
    )


def sliding_minima(
    values: np.ndarray, width: int, current_width: int = 1
) -> np.ndarray:
    """Compute sliding-window minima of size ``width`` from minima of size ``current_width``."""
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


class PrefixHashes:
    """Polynomial prefix hashes of a byte array, giving any substring's hash in two lookups."""

    def __init__(self, data: np.ndarray, base: int = GOLDEN_RATIO_64):
        powers = np.cumprod(np.full(len(data) + 1, base, np.uint64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(powers[:-1] * data, out=self._sums[1:])
        self._to_common_power = powers[::-1]

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return substring hashes that are comparable within the same byte array."""
        return (
            self._sums[starts + lengths] - self._sums[starts]
        ) * self._to_common_power[starts]

    def of_starts(self, starts: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Return :meth:`of` with ``starts`` bound, so each hash needs only one lookup."""
        start_sums = self._sums[starts]
        powers = self._to_common_power[starts]
        return lambda lengths: (self._sums.take(starts + lengths) - start_sums) * powers

    def of_all(self, length: int) -> np.ndarray:
        """Return :meth:`of` for every substring of the given length, in order."""
        return (self._sums[length:] - self._sums[:-length]) * self._to_common_power[
            :-length
        ]

    def portable(self, hashes: np.ndarray) -> np.ndarray:
        """Normalise hashes so they are comparable across different byte arrays."""
        return hashes * np.uint64(pow(int(self._to_common_power[0]), -1, 2**64))
