"""Vectorised 64-bit hashing. Hashes are deterministic, so task retries produce the same result."""

import numpy as np
import pyarrow as pa
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def combine_hashes(first: np.ndarray | int, second: np.ndarray | int) -> np.ndarray:
    """Return a well-mixed hash of each ordered pair of integers."""
    first, second = (
        np.atleast_1d(values).astype(np.uint64, copy=False)
        for values in (first, second)
    )
    mixed = (first + np.uint64(1)) * _STEP + second
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )


def to_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to a bucket index in ``[0, num_buckets)``."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def to_uniform(hashes: np.ndarray) -> np.ndarray:
    """Map each hash to a uniform float in [0, 1)."""
    return (hashes >> 11).view(np.int64) * 2.0**-53
