"""Sentence splitting and word normalisation, including reversal of simple obfuscations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from wattledger.llm.arrays import (
    to_binary_array,
    run_start_mask,
    sizes_to_offsets,
    sorted_distinct,
    get_string_buffers,
)
from wattledger.llm.words import Words

# Length limits: unpunctuated text is split into fixed-length sentences, and unspaced text into overlapping windows.
_SENTENCE_WORDS, _WORD_CHARS = 32, 40
_WINDOW_CHARS, _WINDOW_STEP = 16, 8

_SPACED_LETTERS_PATTERN = regex.compile(r"(?<!\S)(?:\pL\pP? +){3,}\pL(?!\pL)")
_LONG_WORD_PATTERN = regex.compile(rf"[^\x20\x09-\x0D]{{{_WORD_CHARS},}}")
_NEEDS_NORMALIZATION_PATTERN = rf"(^|\s)(\pL\pP? +){{3}}\pL(\PL|$)|\S{{{_WORD_CHARS}}}"


class Sentences:
    """Tokenised sentences for a batch of texts. Words are lowercased and stripped to letters, marks and digits.

    ``ids`` holds each word's index in ``vocabulary`` and ``numbers`` its sentence index; ``rows`` maps each sentence
    to its input row.
    """

    def __init__(self, texts: pa.Array):
        words = Words(
            pc.replace_substring(_normalize_texts(texts.fill_null("")), "\n", " . ")
        )
        normalized = _collapse_repeated_letters(
            _strip_non_alphanumeric(pc.utf8_lower(words.spellings))
        )
        after_terminator = words.previous(
            words.each(pc.match_substring_regex(words.spellings, r"[.!?。][\"')»”]*$"))
        )
        non_empty = np.flatnonzero(words.each(pc.not_equal(normalized, "")))
        is_sentence_start = run_start_mask(
            np.cumsum(after_terminator | run_start_mask(words.rows))[non_empty]
        )
        positions = np.arange(len(non_empty))
        is_sentence_start |= (
            positions - np.maximum.accumulate(positions * is_sentence_start)
        ) % _SENTENCE_WORDS == 0

        encoded = normalized.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = words.each(encoded.indices)[non_empty]
        self.numbers = np.cumsum(is_sentence_start) - 1
        self.rows = words.rows[non_empty[is_sentence_start]]

    def __len__(self) -> int:
        return len(self.rows)

    def word_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return ``numbers`` and ``ids`` with words deduplicated within each sentence."""
        pairs = sorted_distinct(self.numbers << 32 | self.ids)
        return pairs >> 32, pairs & 0xFFFFFFFF

    def word_lists(self) -> pa.Array:
        offsets = sizes_to_offsets(np.bincount(self.numbers)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, self.vocabulary.take(self.ids))


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Join space-separated letters ("w o r d") and split very long words. Few texts need either step."""

    def split_into_windows(match: regex.Match) -> str:
        word = match[0]
        return " ".join(
            word[start : start + _WINDOW_CHARS]
            for start in range(0, len(word), _WINDOW_STEP)
        )

    def normalize(text: str) -> str:
        return _LONG_WORD_PATTERN.sub(
            split_into_windows,
            _SPACED_LETTERS_PATTERN.sub(lambda match: match[0].replace(" ", ""), text),
        )

    mask = pc.match_substring_regex(texts, _NEEDS_NORMALIZATION_PATTERN)
    return pc.replace_with_mask(
        texts,
        mask,
        pa.array(map(normalize, texts.filter(mask).to_pylist()), texts.type),
    )


def _strip_non_alphanumeric(words: pa.Array) -> pa.Array:
    # Fast path: trimming handles nearly all words and is much faster than the regex.
    trimmed = pc.ascii_rtrim(words, ".,")
    needs_regex = pc.invert(pc.utf8_is_alnum(trimmed))
    cleaned = pc.replace_substring_regex(
        trimmed.filter(needs_regex), r"[^\pL\pM\pN]+", ""
    )
    return pc.replace_with_mask(trimmed, needs_regex, cleaned)


def _collapse_repeated_letters(words: pa.Array) -> pa.Array:
    """Collapse runs of the same ASCII letter to two characters ("loooong" becomes "loong")."""
    data, offsets = get_string_buffers(words)
    is_repeat = ~run_start_mask(data) & (data < 0x80)
    is_repeat[offsets[offsets < len(data)]] = False
    drop_idx = np.flatnonzero(is_repeat[1:] & is_repeat[:-1]) + 1
    return to_binary_array(
        np.delete(data, drop_idx), offsets - np.searchsorted(drop_idx, offsets)
    ).cast(words.type)
