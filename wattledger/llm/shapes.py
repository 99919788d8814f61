"""Word shapes: orthographic features, independent of word identity, that separate prose from noise in any language."""

import numpy as np
import pyarrow.compute as pc

from wattledger.llm.hashing import combine_hashes
from wattledger.llm.words import Words

SYMBOL = r"[#*$%&|<>]"
_PUNCTUATION = ".,;:!?()\"'«»“”„‘’¿¡…。、"

# A shape is a bitmask of these flags.
ALPHABETIC, NO_LETTERS, CAPITALISED, ALL_CAPITALS, HAS_SYMBOL, PUNCTUATED, REPEATED = (
    1 << bit for bit in range(7)
)


def word_shapes(words: Words) -> np.ndarray:
    """Return the shape bitmask of each word. ``REPEATED`` is set if the word equals the previous word."""
    trimmed = pc.utf8_trim(words.spellings, _PUNCTUATION)
    flag_masks = {
        ALPHABETIC: pc.match_substring_regex(trimmed, r"^\pL[\pL\pM'’-]*$"),
        NO_LETTERS: pc.invert(pc.match_substring_regex(trimmed, r"\pL")),
        CAPITALISED: pc.utf8_is_title(trimmed),
        ALL_CAPITALS: pc.and_(
            pc.utf8_is_upper(trimmed), pc.greater(pc.utf8_length(trimmed), 1)
        ),
        HAS_SYMBOL: pc.match_substring_regex(trimmed, SYMBOL),
        PUNCTUATED: pc.not_equal(trimmed, words.spellings),
    }
    shapes_by_id = sum(
        flag * mask.to_numpy(zero_copy_only=False) for flag, mask in flag_masks.items()
    )
    return shapes_by_id[words.ids] + REPEATED * (
        words.previous(words.ids + 1) == words.ids + 1
    )


def ngrams(words: Words, tokens: np.ndarray) -> list[np.ndarray]:
    """Return the hashes of the unigram and bigram ending at each word, given one integer token per word."""
    unigrams = combine_hashes(tokens, 1)
    return [unigrams, combine_hashes(words.previous(unigrams), unigrams)]
