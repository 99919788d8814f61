"""Quality rules: fixed length and repetition checks, followed by a likelihood ratio against a trusted corpus.

Two multinomials over hashed n-grams are estimated, one from trusted texts and one from the raw corpus. A text's score
is the mean log probability ratio of its n-grams: about 0 or higher if it resembles the trusted texts, and strongly
negative if dominated by n-grams found only in the raw corpus. Features are word and word-shape unigrams and bigrams.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from wattledger.llm.arrays import dense_ids
from wattledger.llm.batches import map_batches, map_texts, slice_batches
from wattledger.llm.corpus import select_columns
from wattledger.llm.hashing import to_buckets
from wattledger.llm.shapes import SYMBOL, ngrams, word_shapes
from wattledger.llm.words import Words

# Repetition is detected with sliding windows of 2 ** _WINDOW_DOUBLINGS words.
_WINDOW_DOUBLINGS = 3

_OUTPUT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, log_ratio double
"""


def fit_log_ratios(
    trusted_df: DataFrame,
    raw_df: DataFrame,
    num_buckets: int = 1 << 16,
    smoothing: float = 10.0,
) -> np.ndarray:
    """Estimate the trusted-to-raw log probability ratio per n-gram bucket from every ``text`` in both DataFrames.

    Raw counts are scaled to the trusted total before ``smoothing`` is added to both, so a low-count bucket has a log
    ratio near 0 at any corpus size. Duplicate rows are counted each time. If either DataFrame has no words, all log
    ratios are 0.
    """
    trusted_counts, raw_counts = (
        _count_ngrams(df, num_buckets) for df in (trusted_df, raw_df)
    )
    if not raw_counts.any():
        return np.zeros(num_buckets)
    expected_counts = raw_counts * (trusted_counts.sum() / raw_counts.sum())
    return np.log((trusted_counts + smoothing) / (expected_counts + smoothing))


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    threshold: float = -0.25,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Evaluate the quality rules on each row independently, without a shuffle. Return ``doc_id`` and:

    - ``n_words``, ``word_chars`` and ``n_symbols``: counts of words, their code points, and ``#*$%&|<>`` characters.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words inside 8-word windows that occur more than once.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``log_ratio``: the mean of ``log_ratios`` over the text's n-grams.
    - ``kept``: whether the base rules passed and ``log_ratio`` is at least ``threshold``.

    Null or empty texts get 0 for every metric and fail. Long texts are not truncated. Duplicate rows and rows with a
    null id each produce an output row, and extra input columns are ignored.
    """

    def evaluate_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        words = Words(texts)
        repeat_counts = words.total(_repeated_window_mask(words))
        failed = (words.counts < min_words) | (
            100 * repeat_counts > max_repeat_percent * words.counts
        )
        scores = words.mean(
            np.mean(
                [
                    log_ratios[buckets]
                    for buckets in _ngram_buckets(words, len(log_ratios))
                ],
                axis=0,
            )
        )
        return {
            "n_words": words.counts,
            "word_chars": words.total(words.each(pc.utf8_length(words.spellings))),
            "n_symbols": pc.count_substring_regex(texts, SYMBOL).fill_null(0),
            "n_dup_lines": [
                _count_duplicate_lines(text or b"")
                for text in texts.cast(pa.large_binary()).to_pylist()
            ],
            "n_repeat_words": repeat_counts,
            "base_failed": failed,
            "kept": ~failed & (scores >= threshold),
            "log_ratio": scores,
        }

    return map_texts(docs, evaluate_batch, _OUTPUT_SCHEMA)


def _ngram_buckets(words: Words, num_buckets: int) -> list[np.ndarray]:
    ngram_hashes = [*ngrams(words, words.hashes()), *ngrams(words, word_shapes(words))]
    return [to_buckets(hashes, num_buckets) for hashes in ngram_hashes]


def _count_ngrams(docs: DataFrame, num_buckets: int) -> np.ndarray:
    """Count n-grams per bucket. Tasks pre-aggregate, so at most ``num_buckets`` rows leave a task or are collected."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in slice_batches(batches):
            for buckets in _ngram_buckets(Words(batch["text"]), num_buckets):
                counts += np.bincount(buckets, minlength=num_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    texts_df = select_columns(docs, "text").withColumn("text", make_valid_utf8("text"))
    totals = (
        map_batches(texts_df, count_partition, "bucket long, count long")
        .groupBy("bucket")
        .sum("count")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), num_buckets)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_window_mask(words: Words) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in the same text.

    Each window's id is derived from the ids of its two halves, so matching is exact rather than hash-based. A window
    that crosses a text boundary never matches another, because ids are not shared between texts.
    """
    window_ids, width = words.ids_within_text(), 1
    for _ in range(_WINDOW_DOUBLINGS):
        window_ids = dense_ids(
            window_ids[:-width] * len(words.ids) + window_ids[width:]
        )
        width *= 2
    starts = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
    mask = np.zeros(len(words.ids), bool)
    for offset in range(width):
        mask[starts + offset] = True
    return mask
