from random import Random

import numpy as np
import pytest

from tests.llm.support import column, documents, generate_junk, generate_prose
from wattledger.llm import queries
from wattledger.llm.quality_classifier import fit_label_model, fit_quality_classifier


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    coverage = np.array([0.7, 0.6, 1.0, 0.9, 1.0])
    y_true = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, y_true, -y_true) * (
        rng.random((50_000, 5)) < coverage
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.class_shares == pytest.approx([0.3, 0.7], abs=0.02)
    is_good = y_true[:, 0] > 0
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_good)
        > np.mean((votes.sum(axis=1) >= 0) == is_good) + 0.03
    )


def test_classifier_trained_on_bounded_sample_generalizes_to_unseen_texts(spark):
    rng = Random(2)
    texts = [generate_prose(rng, 80) for _ in range(500)] + [
        generate_junk(rng, 80) for _ in range(150)
    ]
    classifier = fit_quality_classifier(documents(spark, texts), max_examples=300)
    held_out = (
        [generate_prose(rng, 120) for _ in range(30)]
        + [generate_junk(rng, 120) for _ in range(30)]
        + [None, " "]
    )
    assert (
        column(classifier.score(documents(spark, held_out)), "kept")
        == [True] * 30 + [False] * 32
    )

    retrained = fit_quality_classifier(
        documents(spark, texts, partitions=7), max_examples=300
    )
    assert retrained.weights == pytest.approx(classifier.weights)


def test_score_is_neutral_when_training_data_has_no_words(spark):
    classifier = fit_quality_classifier(documents(spark, [None, ""]))
    assert column(
        classifier.score(documents(spark, ["some words", None])), "score"
    ) == [0.5, 0.0]


def test_sample_predictions_match_held_out_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    predictions = (
        queries.quality_classifier(spark, sample_dir)
        .join(labels, "doc_id")
        .selectExpr("quality", "int(kept) k")
    )
    keep_rates = dict(predictions.groupBy("quality").avg("k").collect())
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05
