from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    column,
    documents,
    generate_junk,
    generate_prose,
    split_words,
)
from wattledger.llm import queries
from wattledger.llm.quality_rules import apply_quality_rules, fit_log_ratios


def compute_expected_counts(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    }


def test_counts_match_reference_implementation(spark):
    rng = Random(1)
    texts = EDGE_CASE_TEXTS + [
        generate_prose(rng, 60_000) + " a b c d e f g h" * 2,
        "a b c d",
        "e f g h",
        "a b c d",
        "e f g h",
    ]
    texts += [
        "".join(rng.choices(["a ", "a ", "b ", "é#\n", "\n", "<"], k=size))
        for size in range(0, 300, 3)
    ]
    actual = collect_by_id(
        apply_quality_rules(documents(spark, texts, partitions=1), np.zeros(16))
    )
    for doc_id, text in enumerate(texts):
        assert compute_expected_counts(text).items() <= actual[doc_id].items()
        assert actual[doc_id]["kept"] != actual[doc_id]["base_failed"]


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(n_words: int, repeat_length: int = 0) -> str:
        repeated_words = [f"p{i}" for i in range(repeat_length)]
        return " ".join(
            repeated_words
            + [f"w{i}" for i in range(n_words - 2 * repeat_length)]
            + repeated_words
        )

    scored_df = apply_quality_rules(
        documents(
            spark, [make_text(19), make_text(20), make_text(60, 9), make_text(59, 9)]
        ),
        np.zeros(16),
    )
    assert column(scored_df, "base_failed") == [True, False, False, True]


def test_log_ratio_rejects_junk_that_passes_base_rules(spark):
    rng = Random(2)
    texts = [generate_prose(rng, 90) for _ in range(160)] + [
        generate_junk(rng, 90) for _ in range(40)
    ]
    docs = documents(spark, texts)
    scored_df = apply_quality_rules(
        docs, fit_log_ratios(documents(spark, texts[:60]), docs)
    )
    assert not any(column(scored_df, "base_failed"))
    assert column(scored_df, "kept") == [True] * 160 + [False] * 40


def test_log_ratio_equals_multinomial_log_likelihood_ratio_per_ngram(spark):
    raw_df = documents(spark, ["good"] * 30 + ["bad"] * 90)
    log_ratios = fit_log_ratios(documents(spark, ["good"] * 40), raw_df, smoothing=1)
    # Both words have the same word shape, so two of each word's four n-grams have zero weight.
    expected = [np.log(41 / 11) / 2, np.log(1 / 31) / 2]
    scored_df = apply_quality_rules(documents(spark, ["good", "bad"]), log_ratios)
    assert column(scored_df, "log_ratio") == pytest.approx(expected)


@pytest.mark.parametrize(
    ("trusted", "raw"), [([], ["some words"]), (["some words"], [None]), ([], [])]
)
def test_log_ratios_are_zero_when_either_corpus_has_no_words(spark, trusted, raw):
    assert not fit_log_ratios(documents(spark, trusted), documents(spark, raw)).any()


def test_sample_predictions_match_labels(spark, sample_dir):
    scored_df = queries.quality_rules(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    assert (
        scored_df.where("NOT base_failed")
        .selectExpr("avg(int(kept = (quality = 1)))")
        .first()[0]
        > 0.99
    )
