"""Weak supervision labelling functions: cheap, noisy and overlapping heuristics for text quality."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattledger.llm.shapes import (
    ALL_CAPITALS,
    ALPHABETIC,
    CAPITALISED,
    HAS_SYMBOL,
    NO_LETTERS,
    REPEATED,
    word_shapes,
)
from wattledger.llm.words import Words

JUNK, ABSTAIN, GOOD = -1, 0, 1

# Below this word count, ratios are too noisy to label a text as junk.
_MIN_WORDS = 15


class LabellerInput:
    """Features of a batch of texts, shared by the labelling functions."""

    def __init__(self, texts: pa.Array):
        self.texts = texts.fill_null("")
        self.words = Words(texts)
        self.shapes = word_shapes(self.words)

    def share(self, flag: int, without: int = 0) -> np.ndarray:
        """Return the fraction of words in each text whose shape has ``flag`` and none of the flags in ``without``."""
        return self.words.mean(self.shapes & (flag | without) == flag)

    def vote(
        self, *, good: np.ndarray | bool = False, junk: np.ndarray | bool = False
    ) -> np.ndarray:
        return np.where(
            junk & (self.words.counts >= _MIN_WORDS),
            JUNK,
            np.where(good, GOOD, ABSTAIN),
        )


Labeller = Callable[[LabellerInput], np.ndarray]


def _label_by_plain_word_ratio(seen: LabellerInput) -> np.ndarray:
    ratio = seen.share(ALPHABETIC, without=ALL_CAPITALS | REPEATED)
    return seen.vote(good=ratio >= 0.85, junk=ratio < 0.7)


def _label_by_lowercase_runs(seen: LabellerInput) -> np.ndarray:
    """Label texts by the ratio of consecutive lowercase words, which is high in prose."""
    is_lowercase = (
        seen.shapes & (ALPHABETIC | CAPITALISED | ALL_CAPITALS | REPEATED) == ALPHABETIC
    )
    ratio = seen.words.mean(is_lowercase & seen.words.previous(is_lowercase))
    return seen.vote(good=ratio >= 0.55, junk=ratio < 0.4)


def _label_by_dominant_word(seen: LabellerInput) -> np.ndarray:
    word_ids = seen.words.ids_within_text()
    is_dominant = (
        4 * np.bincount(word_ids)[word_ids] > seen.words.counts[seen.words.rows]
    )
    return seen.vote(junk=seen.words.total(is_dominant) > 0)


def _label_by_word_length(seen: LabellerInput) -> np.ndarray:
    mean_length = seen.words.mean(seen.words.each(pc.utf8_length(seen.words.spellings)))
    return seen.vote(junk=(mean_length < 3) | (mean_length > 10))


def _label_by_sentence_ending(seen: LabellerInput) -> np.ndarray:
    return seen.vote(
        good=pc.match_substring_regex(seen.texts, r"\p{Ll}[.!?]\s*$").to_numpy(
            zero_copy_only=False
        )
    )


STANDARD_LABELLERS: Mapping[str, Labeller] = {
    "plain_words": _label_by_plain_word_ratio,
    "running_text": _label_by_lowercase_runs,
    "whole_sentences": _label_by_sentence_ending,
    "dominant_word": _label_by_dominant_word,
    "word_length": _label_by_word_length,
    "symbols": lambda seen: seen.vote(junk=seen.share(HAS_SYMBOL) > 0.1),
    "letterless": lambda seen: seen.vote(junk=seen.share(NO_LETTERS) > 0.2),
    "shouting": lambda seen: seen.vote(junk=seen.share(ALL_CAPITALS) > 0.3),
    "stutter": lambda seen: seen.vote(junk=seen.share(REPEATED) > 0.2),
}
