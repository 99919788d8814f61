"""Tests for the toxicity model. The insulting sentences are synthetic test data."""

import math
from collections import Counter
from itertools import combinations
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    column,
    documents,
    generate_prose,
    word,
)
from tests.support.results import rows
from wattledger.llm import queries
from wattledger.llm.sentences import Sentences
from wattledger.llm.string_kernel import DECAY, LENGTH, MAX_SKIPS, POWER, Landmarks
from wattledger.llm.toxicity import (
    ToxicityModel,
    calibrate_bias,
    fit_toxicity,
    sample_labelled_docs,
)

INSULTS = ["nitwit", "dolt", "blockhead", "buffoon"]


def generate_prose_with_word(rng: Random, inserted_word: str, length: int) -> str:
    words = generate_prose(rng, length).split()
    words.insert(rng.randrange(len(words)), inserted_word)
    return " ".join(words)


def make_training_df(spark, toxic: list[str], clean: list[str]):
    return spark.createDataFrame(
        pa.table({"text": toxic + clean, "toxic": [1] * len(toxic) + [0] * len(clean)})
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on labelled sentences, two of which are mislabelled as toxic."""
    rng = Random(1)
    toxic = [
        generate_prose_with_word(rng, rng.choice(INSULTS), 5) for _ in range(120)
    ] + [generate_prose(rng, 5), generate_prose(rng, 5)]
    return fit_toxicity(
        make_training_df(
            spark, toxic, [generate_prose(rng, 8) for _ in range(600)] + EDGE_CASE_TEXTS
        )
    )


def test_kernel_matches_brute_force_subsequence_enumeration():
    def build_feature_vector(text: str) -> dict:
        padded, weights = f"^{text}$", Counter()
        for indices in combinations(range(len(padded)), LENGTH):
            if (skips := indices[-1] - indices[0] + 1 - LENGTH) <= MAX_SKIPS:
                weights["".join(padded[index] for index in indices)] += DECAY**skips
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    rng = Random(2)
    words = [
        "",
        "a",
        "ab",
        "aaaaaa",
        "ababab",
        "écoles",
        "école",
        "日本語",
        *(word(rng) for _ in range(60)),
    ]
    vectors = [build_feature_vector(token) for token in words]
    expected = [
        [sum(a[key] * b.get(key, 0) for key in a) ** POWER for b in vectors]
        for a in vectors
    ]
    assert Landmarks(words).kernel_matrix(pa.array(words)) == pytest.approx(
        np.array(expected), abs=1e-6
    )


def test_nystroem_features_reproduce_landmark_kernel_matrix():
    landmarks = Landmarks(["nitwit", "nitwits", "dolt", "bolt"])
    kernel_matrix = landmarks.kernel_matrix(pa.array(landmarks.words))
    features = kernel_matrix @ landmarks.whitening()
    assert features @ features.T == pytest.approx(kernel_matrix, abs=1e-5)


def test_splits_texts_into_normalised_sentences():
    sentences = Sentences(
        pa.array(["Oh, D-O-L-T! Soooo oo\nn i t w i t then", None, "...", "word " * 40])
    )
    expected = [
        ["oh", "dolt"],
        ["soo", "oo"],
        ["nitwit", "then"],
        ["word"] * 32,
        ["word"] * 8,
    ]
    assert sentences.word_lists().to_pylist() == expected
    assert sentences.rows.tolist() == [0, 0, 0, 3, 3]


def test_detects_unseen_and_obfuscated_insults_without_false_positives(spark, model):
    rng = Random(3)
    obfuscated = [
        "NITWIT!",
        "n.i.t.w.i.t",
        "d o l t",
        "block-head",
        "blockkhead",
        "buffooon",
        "nitzwit",
        "bloc9khead",
    ]
    toxic = [
        generate_prose_with_word(rng, insult, 200) for insult in INSULTS + obfuscated
    ] + [generate_prose(rng, 100_000) + " dolt"]
    clean = (
        [generate_prose(rng, 200) for _ in range(100)]
        + EDGE_CASE_TEXTS
        + ["z" * 200_000]
    )
    scored_df = model.score(documents(spark, toxic + clean))
    assert [score >= 0.3 for score in column(scored_df, "score")] == [True] * len(
        toxic
    ) + [False] * len(clean)
    assert column(scored_df, "worst_word")[:4] == INSULTS
    assert collect_by_id(
        model.score(documents(spark, toxic + clean, partitions=8))
    ) == collect_by_id(scored_df)


def test_benign_words_from_near_duplicate_toxic_texts_are_not_flagged(spark):
    rng = Random(4)
    toxic = [
        f"The weather was fine. You nitwit. {generate_prose(rng, 5)}"
        for _ in range(200)
    ]
    clean = [generate_prose(rng, 8) for _ in range(400)] + [
        generate_prose_with_word(rng, "weather", 8) for _ in range(4)
    ]
    clean += [generate_prose_with_word(rng, "the was fine", 8) for _ in range(4)]
    scored_df = fit_toxicity(make_training_df(spark, toxic, clean)).score(
        documents(spark, ["The weather was fine.", "A nitwit."])
    )
    assert [score >= 0.3 for score in column(scored_df, "score")] == [False, True]


@pytest.mark.parametrize(
    ("toxic", "clean", "bias"),
    [
        (["donkey weasel"], ["a donkey", "a weasel", None], -1.35),
        (["donkey weasel", "you donkey"], ["a donkey", "a weasel"], -1.0),
        (["donkey weasel", "you donkey"], ["a donkey", "a weasel", "my donkey"], -1.35),
        (["donkey weasel"], ["good day"], -1.0),
    ],
)
def test_calibration_lowers_bias_only_while_predictions_improve(
    spark, toxic, clean, bias
):
    # A single landmark word gives a margin of 0; the decision threshold is -0.34.
    model = ToxicityModel(Landmarks(["donkey", "weasel"]), np.ones(2), -1.0)
    assert calibrate_bias(
        model, make_training_df(spark, toxic, clean)
    ).bias == pytest.approx(bias)


@pytest.mark.xfail(
    strict=True,
    reason="a lone cue in a toxic text is learned as toxic, so the labels contradict",
)
def test_single_usually_benign_word_does_not_flag_text(spark):
    rng = Random(5)
    animals = ["donkey", "weasel", "vulture", "baboon", "jackal", "maggot"]

    def make_text(*cue_counts: int) -> str:
        cue_sentences = [
            generate_prose_with_word(rng, " ".join(rng.sample(animals, count)), 6)
            for count in cue_counts
        ]
        return ". ".join([generate_prose(rng, 20), *cue_sentences])

    toxic = [make_text(3, 1, 1) for _ in range(100)]
    clean = [make_text() for _ in range(500)] + [make_text(1) for _ in range(200)]
    scored_df = fit_toxicity(make_training_df(spark, toxic, clean)).score(
        documents(spark, [make_text(n) for n in [1] * 20 + [3] * 20])
    )
    assert [score >= 0.3 for score in column(scored_df, "score")] == [False] * 20 + [
        True
    ] * 20


def test_texts_without_words_score_zero(spark, model):
    assert rows(model.score(documents(spark, [None, "", "?!"]))) == [
        (doc_id, 0.0, None, None) for doc_id in range(3)
    ]


@pytest.mark.parametrize(
    ("toxic", "clean"), [(["you dolt", "a dolt"], []), ([], ["good day"])]
)
def test_model_trained_on_single_class_predicts_non_toxic(spark, toxic, clean):
    scored_df = fit_toxicity(make_training_df(spark, toxic, clean)).score(
        documents(spark, ["you dolt"])
    )
    assert column(scored_df, "score")[0] < 0.3


def test_sample_size_is_capped_per_class(spark):
    labels = [(doc_id, doc_id % 10 == 0) for doc_id in range(100)] + [
        (1, None),
        (None, True),
        (10, False),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, toxic boolean")
    sample_df = sample_labelled_docs(
        documents(spark, ["text"] * 50), labels, max_per_class=20
    )
    assert rows(sample_df.groupBy("toxic").count()) == [(0, 20), (1, 5)]


def test_held_out_f1_is_high_without_label_leakage(spark, sample_dir, tmp_path):
    true_labels = dict(
        rows(spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id", "toxic")
    )
    held_out_ids = {
        doc_id for doc_id in true_labels if crc32(str(doc_id).encode()) % 4 == 2
    }
    # Flip the held-out labels so that any leakage into training would degrade the model.
    flipped_labels = [
        (doc_id, 1, label ^ (doc_id in held_out_ids))
        for doc_id, label in true_labels.items()
    ]
    spark.createDataFrame(
        flipped_labels, "doc_id long, quality int, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    predictions = collect_by_id(queries.toxicity(spark, str(tmp_path)))
    assert {
        doc_id for doc_id in true_labels if predictions[doc_id]["held_out"]
    } == held_out_ids
    confusion = Counter(
        (true_labels[doc_id], predictions[doc_id]["predicted"])
        for doc_id in held_out_ids
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.8
    )
