"""Tokenise a batch of texts into flat, dictionary-encoded arrays, so each distinct word is processed only once."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattledger.llm.arrays import run_start_mask, dense_ids
from wattledger.llm.hashing import hash_strings


class Words:
    """The words of a batch of texts, in order, split on ASCII whitespace. Null texts have no words.

    ``ids`` holds each word's index in the ``spellings`` vocabulary, ``rows`` the index of its text, and ``counts``
    the number of words per text.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        non_empty = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(non_empty).dictionary_encode()
        self.spellings = encoded.dictionary
        self.ids = encoded.indices.to_numpy().astype(np.int64)
        self.rows = tokens.value_parent_indices().filter(non_empty).to_numpy()
        self.counts = np.bincount(self.rows, minlength=len(texts))

    def hashes(self) -> np.ndarray:
        return hash_strings(self.spellings)[self.ids]

    def each(self, vocab_values: pa.Array) -> np.ndarray:
        """Expand one value per vocabulary entry to one value per word occurrence."""
        return vocab_values.to_numpy(zero_copy_only=False)[self.ids]

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        sums = np.bincount(self.rows, word_values, len(self.counts))
        return sums.astype(np.float64 if word_values.dtype.kind == "f" else np.int64)

    def mean(self, word_values: np.ndarray) -> np.ndarray:
        """Average per-word values for each text, returning 0 for texts with no words."""
        return self.total(word_values) / np.maximum(self.counts, 1)

    def previous(self, word_values: np.ndarray) -> np.ndarray:
        """Lag per-word values by one word, filling with 0 at the start of each text."""
        shifted = np.roll(word_values, 1)
        shifted[run_start_mask(self.rows)] = 0
        return shifted

    def ids_within_text(self) -> np.ndarray:
        """Return a dense id for each word occurrence that identifies its (text, word) pair."""
        return dense_ids(self.rows * len(self.spellings) + self.ids)
