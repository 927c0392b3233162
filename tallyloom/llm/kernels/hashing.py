"""Vectorised 64-bit hashes. All arithmetic is modulo 2**64."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def powers(count: int, base: int = int(GOLDEN_RATIO_64)) -> np.ndarray:
    """Return powers 1 through `count` of an odd base."""
    return np.cumprod(np.full(count, base, np.uint64))


class RollingHash:
    """Polynomial hashes of all fixed-length substrings, for inputs of up to `capacity` bytes."""

    def __init__(self, capacity: int):
        self._powers = powers(capacity)
        self._inverses = (
            powers(capacity, pow(int(GOLDEN_RATIO_64), -1, 2**64)) * GOLDEN_RATIO_64
        )

    def __call__(self, data: np.ndarray, length: int) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        return (prefix_sums[length:] - prefix_sums[:-length]) * self._inverses[
            : len(data) - length + 1
        ]
