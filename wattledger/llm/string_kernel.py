"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between words, and its Nyström features for sentences.

Each word is represented as a vector of its four-character subsequences, including start and end markers. Every
skipped character applies a decay factor, so "idxiot" is still similar to "idiot". The kernel of two words is a power
of their cosine similarity, and the kernel of two sentences is its sum over all pairs of their distinct words.
Landmarks are single-word sentences.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattledger.llm.arrays import (
    run_start_mask,
    sizes_to_offsets,
    concat_ranges,
    get_string_buffers,
)
from wattledger.llm.hashing import combine_hashes
from wattledger.llm.sentences import Sentences

LENGTH, MAX_SKIPS, DECAY = 4, 2, 0.9
# The exponent suppresses weak similarities between unrelated words in the sentence-level sum.
POWER = 3

# A subsequence is packed into 32 bits: a hash of its characters, with the skip count in the low _SKIP_BITS bits.
_SKIP_BITS = 2
_FILTER_BITS = 20
_WORD_BATCH_SIZE = 256


class Landmarks:
    """Reference words for kernel evaluation, with an inverted index on their subsequences."""

    def __init__(self, words: list[str]):
        self.words = words
        postings = [np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0)]
        for word_idx, rows, codes, weights in _iter_subsequence_vectors(
            pa.array(words, pa.string())
        ):
            postings = [
                np.concatenate(pair)
                for pair in zip(postings, (word_idx[rows], codes, weights), strict=True)
            ]
        order = np.argsort(postings[1], kind="stable")
        self._owners, codes, self._weights = (values[order] for values in postings)
        self._codes = codes[run_start_mask(codes)]
        self._starts = np.append(np.flatnonzero(run_start_mask(codes)), len(codes))
        # Start offset of each hash prefix in the sorted codes. A single lookup rules out most subsequences.
        prefixes = self._codes >> 32 - _SKIP_BITS - _FILTER_BITS
        self._directory = sizes_to_offsets(
            np.bincount(prefixes, minlength=1 << _FILTER_BITS)
        ).astype(np.int32)

    def kernels(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of word indices and their kernel values per landmark. Omitted words have all-zero values."""
        has_prefix = np.diff(self._directory) > 0
        num_landmarks = len(self.words)
        for word_idx, rows, codes, weights in _iter_subsequence_vectors(words):
            prefixes = codes >> 32 - _SKIP_BITS - _FILTER_BITS
            matches = np.flatnonzero(has_prefix[prefixes])
            matches, entries = self._look_up(matches, codes[matches], prefixes[matches])
            counts = self._starts[entries + 1] - self._starts[entries]
            postings = concat_ranges(self._starts[entries], counts)
            flat_idx = (
                np.repeat(rows[matches] * num_landmarks, counts)
                + self._owners[postings]
            )
            products = np.repeat(weights[matches], counts) * self._weights[postings]
            cosines = np.bincount(
                flat_idx, products, len(word_idx) * num_landmarks
            ).reshape(len(word_idx), num_landmarks)
            yield word_idx, cosines ** (POWER - 1) * cosines

    def kernel_matrix(self, words: pa.Array) -> np.ndarray:
        matrix = np.zeros((len(words), len(self.words)), np.float32)
        for word_idx, kernels in self.kernels(words):
            matrix[word_idx] = kernels
        return matrix

    def sentence_kernels(self, sentences: Sentences) -> np.ndarray:
        sentence_ids, word_ids = sentences.word_sets()
        return np.add.reduceat(
            self.kernel_matrix(sentences.vocabulary)[word_ids],
            np.flatnonzero(run_start_mask(sentence_ids)),
        )

    def whitening(self) -> np.ndarray:
        """Return the inverse square root of the landmark Gram matrix, which maps kernel values to Nyström features."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel_matrix(pa.array(self.words, pa.string())).astype(float)
        )
        return eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )

    def _look_up(
        self, candidates: np.ndarray, codes: np.ndarray, prefixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates whose code occurs in a landmark, and the position of each such code in the index."""
        entries = self._directory[prefixes]
        last = self._directory[prefixes + 1] - 1
        while np.any(
            should_advance := (self._codes[entries] < codes) & (entries < last)
        ):
            entries += should_advance
        is_match = self._codes[entries] == codes
        return candidates[is_match], entries[is_match]


def _iter_subsequence_vectors(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield word indices and sparse unit vectors (rows, codes, weights) for each batch of equal-length words."""
    padded = pc.binary_join_element_wise("^", words.cast(pa.string()), "$", "")
    lengths = pc.utf8_length(padded).to_numpy()
    starts = sizes_to_offsets(lengths)
    code_points = np.frombuffer(
        get_string_buffers(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    hashes = combine_hashes(code_points, 0).astype(np.uint32) << _SKIP_BITS
    factors = combine_hashes(np.arange(LENGTH), 1).astype(np.uint32) | 1
    gap_patterns = [
        (0, *rest) for rest in combinations(range(1, LENGTH + MAX_SKIPS), LENGTH - 1)
    ]
    skip_weights = DECAY ** np.arange(1 << _SKIP_BITS)

    for length in np.unique(lengths[lengths >= LENGTH]):
        positions = np.array(
            [
                np.add(start, offsets)
                for offsets in gap_patterns
                for start in range(length - offsets[-1])
            ]
        )
        skips = (positions[:, -1] - positions[:, 0] + 1 - LENGTH).astype(np.uint32)
        same_length_idx = np.flatnonzero(lengths == length)
        for word_idx in np.split(
            same_length_idx,
            range(_WORD_BATCH_SIZE, len(same_length_idx), _WORD_BATCH_SIZE),
        ):
            char_hashes = hashes[starts[word_idx] + np.arange(length)[:, None]]
            packed = sum(
                (char_hashes * factor)[char_idx]
                for factor, char_idx in zip(factors, positions.T, strict=True)
            )
            packed = np.ascontiguousarray(packed.T + skips)
            packed.sort(axis=1)
            codes = packed.ravel() >> _SKIP_BITS
            is_first = run_start_mask(codes)
            is_first[:: len(positions)] = True
            weights = np.bincount(
                np.cumsum(is_first),
                skip_weights[packed.ravel() & (1 << _SKIP_BITS) - 1],
            )[1:]
            counts = is_first.reshape(packed.shape).sum(axis=1)
            weights /= np.repeat(
                np.sqrt(np.add.reduceat(weights**2, sizes_to_offsets(counts)[:-1])),
                counts,
            )
            yield word_idx, np.repeat(np.arange(len(word_idx)), counts), codes[
                is_first
            ], weights
