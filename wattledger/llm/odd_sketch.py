"""MinHash signatures, LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014) for shingle sets.

Each MinHash sample flips one bit of a bitmap. Samples shared by two sets cancel out when their bitmaps are XORed, so
the popcount measures only their differences, and the estimate is more precise for more similar sets. A sketch of
512 samples takes 128 bytes, compared with 2,048 for the full signature.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattledger.llm.arrays import sizes_to_offsets, concat_ranges, sorted_distinct
from wattledger.llm.hashing import combine_hashes, to_buckets
from wattledger.llm.words import Words

SAMPLES, SKETCH_BITS = 512, 1024

# Maximum probability that a pair exactly at the threshold shares no band. It is far lower for more similar pairs.
_FALSE_NEGATIVE_RATE = 1e-6
_MAX_BANDS = 64
# Reject a pair only if its sketch distance is this many standard deviations above that expected at the threshold.
_MARGIN_STDDEVS = 5
# Number of shingles permuted at a time, small enough for the products to fit in the CPU cache.
_SHINGLE_CHUNK_SIZE = 256


@dataclass(frozen=True)
class Similarity:
    """Matching criterion: the Jaccard similarity of two texts' word shingle sets must be at least ``percent``."""

    percent: int = 75
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 20 <= self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "the similarity must be 20 to 100 percent, of shingles of one word or more"
            )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the text's ASCII-lowercased shingle set. A text with too few words yields one shorter shingle."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(
            map(
                b" ".join, zip(*(words[shift:] for shift in range(width)), strict=False)
            )
        )

    def links(self, left: set[bytes], right: set[bytes]) -> bool:
        intersection_size = len(left & right)
        return (
            100 * intersection_size
            >= self.percent * (len(left) + len(right) - intersection_size)
            > 0
        )

    def banding(self) -> tuple[int, int]:
        """Return the band count and samples per band, using the widest bands that meet the false negative rate."""
        return next(
            (num_bands, band_width)
            for band_width in range(SAMPLES // _MAX_BANDS, 0, -1)
            for num_bands in range(1, _MAX_BANDS + 1)
            if (1 - (self.percent / 100) ** band_width) ** num_bands
            <= _FALSE_NEGATIVE_RATE
        )

    def max_distance(self) -> float:
        """Return the largest plausible Hamming distance between the sketches of matching texts."""
        threshold = self.percent / 100
        load = 2 * SAMPLES * (1 - threshold) / SKETCH_BITS
        expected_distance = SKETCH_BITS / 2 * (1 - math.exp(-2 * load))
        sampling_variance = (
            4 * SAMPLES * threshold * (1 - threshold) * math.exp(-4 * load)
        )
        collision_variance = (
            SKETCH_BITS / 4 * (1 - (1 + 4 * load) * math.exp(-4 * load))
        )
        return expected_distance + _MARGIN_STDDEVS * math.sqrt(
            sampling_variance + collision_variance
        )

    def sketch(self, texts: pa.Array) -> dict[str, object]:
        """Compute ``n_shingles``, the odd ``sketch`` and the LSH band ``buckets`` for each text."""
        set_sizes, signatures = self._minhash(Words(pc.ascii_lower(texts)))
        hashes = combine_hashes(signatures, np.arange(SAMPLES))
        bit_indices = (
            to_buckets(hashes, SKETCH_BITS)
            + SKETCH_BITS * np.arange(len(texts))[:, None]
        )
        parities = (
            np.bincount(
                bit_indices.ravel(), minlength=len(texts) * SKETCH_BITS
            ).reshape(-1, SKETCH_BITS)
            & 1
        )
        num_bands, band_width = self.banding()
        buckets = (
            hashes[:, : num_bands * band_width]
            .reshape(-1, num_bands, band_width)
            .sum(axis=2)
            .view(np.int64)
        )
        sketches = [bits.tobytes() for bits in np.packbits(parities, axis=1)]
        return {"n_shingles": set_sizes, "sketch": sketches, "buckets": list(buckets)}

    def _minhash(self, words: Words) -> tuple[list[int], np.ndarray]:
        # Zero-pad each text so that a short text still fills one shingle.
        starts = sizes_to_offsets(words.counts + self.shingle_words)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        hashes = padded
        for shift in range(1, self.shingle_words):
            hashes = combine_hashes(hashes[:-1], padded[shift:])
        shingle_counts = np.maximum(
            words.counts - self.shingle_words + 1, words.counts > 0
        )

        # Multiplying by an odd number permutes the odd 32-bit integers.
        multipliers = combine_hashes(np.arange(SAMPLES), 0).astype(np.uint32) | 1
        signatures = np.full(
            (len(words.counts), SAMPLES), np.iinfo(np.uint32).max, np.uint32
        )
        set_sizes = []
        for signature, start, count in zip(
            signatures, starts[:-1], shingle_counts, strict=True
        ):
            shingles = (
                sorted_distinct(hashes[start : start + count]).astype(np.uint32) | 1
            )
            set_sizes.append(len(shingles))
            for chunk_start in range(0, len(shingles), _SHINGLE_CHUNK_SIZE):
                permuted = (
                    shingles[chunk_start : chunk_start + _SHINGLE_CHUNK_SIZE, None]
                    * multipliers
                )
                np.minimum(signature, permuted.min(axis=0), out=signature)
        return set_sizes, signatures


def to_sketch_matrix(sketches: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)


def hamming_distances(sketches: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between each row of ``sketches`` and ``sketch``."""
    return np.bitwise_count(sketches ^ sketch).sum(axis=1)
