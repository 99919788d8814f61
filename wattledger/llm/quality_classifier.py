"""Weakly supervised quality classifier that needs no manual labels.

Heuristic labellers vote on every document. Expectation-maximisation uses the vote pattern frequencies to estimate
each labeller's behaviour on good and junk texts (Dawid and Skene, 1979). The posterior of a document's vote pattern
is then used as a soft label to train a logistic regression on hashed features, which can also score texts on which
the labellers disagree or abstain.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wattledger.llm.batches import map_texts
from wattledger.llm.corpus import select_columns
from wattledger.llm.hashing import to_buckets
from wattledger.llm.labellers import (
    ABSTAIN,
    GOOD,
    JUNK,
    STANDARD_LABELLERS,
    LabellerInput,
    Labeller,
)
from wattledger.llm.linear import fit_linear, logistic_loss, sigmoid
from wattledger.llm.shapes import ngrams

_VOTE_VALUES = np.array([JUNK, ABSTAIN, GOOD])

# Vote pseudo-counts for the junk and good classes, in _VOTE_VALUES order. The prior assumes that a labeller is right
# more often than not, which also determines which latent class is the good one.
_PRIOR_VOTES = np.array([[1.0, 1.0, 0.1], [0.1, 1.0, 1.0]])
_MAX_EM_ITERATIONS = 500

_SHAPE_BUCKETS, _WORD_BUCKETS = 384, 128
_NUM_FEATURES = _SHAPE_BUCKETS + _WORD_BUCKETS
_SAMPLING_RANGE = 1 << 52


@dataclass(frozen=True)
class LabelModel:
    """Class priors (junk, good) and vote probabilities indexed by class, labeller and vote."""

    class_shares: np.ndarray
    vote_chances: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        log_likelihoods = np.einsum(
            "plv,clv->pc", votes[..., None] == _VOTE_VALUES, np.log(self.vote_chances)
        )
        log_joint_junk, log_joint_good = (log_likelihoods + np.log(self.class_shares)).T
        return sigmoid(log_joint_good - log_joint_junk)

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint = (
            self.class_shares[:, None, None]
            * self.vote_chances[..., _VOTE_VALUES != ABSTAIN]
        )
        return np.einsum("clc->l", joint) / joint.sum(axis=(0, 2))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model by EM on distinct vote patterns and their counts, initialised from the majority vote."""
    one_hot_votes = patterns[..., None] == _VOTE_VALUES
    p_good = sigmoid(2.0 * patterns.sum(axis=1))
    for _ in range(_MAX_EM_ITERATIONS):
        class_counts = np.stack([1 - p_good, p_good]) * counts
        votes = (
            np.einsum("cp,plv->clv", class_counts, one_hot_votes)
            + _PRIOR_VOTES[:, None]
        )
        model = LabelModel(
            (class_counts.sum(axis=1) + 1) / (counts.sum() + 2),
            votes / votes.sum(axis=2, keepdims=True),
        )
        prev_p_good = p_good
        p_good = model.posterior(patterns)
        if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-9):
            break
    return model


@dataclass(frozen=True)
class QualityClassifier:
    labellers: Mapping[str, Labeller]
    label_model: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, the linear model's ``score``, ``kept`` and the posterior ``weak_label`` for each row.

        ``kept`` is true if the score is at least ``threshold``. Texts that are null or have no words get 0 for both
        ``score`` and ``weak_label``. Long texts are not truncated. Duplicate rows and rows with a null id each produce
        an output row, and extra input columns are ignored.
        """
        score_batch = partial(
            _score_texts,
            self.labellers,
            self.label_model,
            self.weights,
            self.bias,
            threshold,
        )
        return map_texts(
            docs, score_batch, "score double, kept boolean, weak_label double"
        )


def fit_quality_classifier(
    docs: DataFrame,
    labellers: Mapping[str, Labeller] = STANDARD_LABELLERS,
    max_examples: int = 10_000,
    penalty: float = 0.1,
) -> QualityClassifier:
    """Fit the label model on all non-blank texts, and the linear model on a sample of at most ``max_examples``.

    Sampling uses a hash of id and text, so it is deterministic. The driver collects one row per example and one per
    vote pattern, of which there are at most ``3 ** len(labellers)``. If the training data has no words, the
    classifier scores every text 0.5.
    """
    docs = select_columns(docs, "doc_id", "text").where(
        col("text").rlike(r"[^\x20\x09-\x0D]")
    )

    def compute_votes(texts: pa.Array) -> dict[str, list]:
        return {"votes": list(_apply_labellers(LabellerInput(texts), labellers))}

    pattern_counts = (
        map_texts(docs, compute_votes, "votes array<long>", carry=())
        .groupBy("votes")
        .count()
        .toArrow()
    )
    patterns = _to_matrix(pattern_counts["votes"], len(labellers))
    counts = pattern_counts["count"].to_numpy()
    order = np.lexsort(patterns.T)
    label_model = fit_label_model(patterns[order], counts[order])

    def build_examples(texts: pa.Array) -> dict[str, object]:
        inputs = LabellerInput(texts)
        return {
            "label": label_model.posterior(_apply_labellers(inputs, labellers)),
            "features": list(_extract_features(inputs)),
        }

    sample_df = docs.withColumn(
        "draw", pmod(xxhash64("doc_id", "text"), lit(_SAMPLING_RANGE)) / _SAMPLING_RANGE
    )
    sample_df = sample_df.where(col("draw") * int(counts.sum()) < max_examples)
    examples_df = map_texts(
        sample_df, build_examples, "label double, features array<float>", carry=["draw"]
    )
    examples = examples_df.orderBy("draw").limit(max_examples).toArrow()
    features = _to_matrix(examples["features"], _NUM_FEATURES)
    weights, bias = fit_linear(
        features, examples["label"].to_numpy(), logistic_loss, penalty
    )
    return QualityClassifier(labellers, label_model, weights, bias)


def _score_texts(
    labellers: Mapping[str, Labeller],
    label_model: LabelModel,
    weights: np.ndarray,
    bias: float,
    threshold: float,
    texts: pa.Array,
) -> dict[str, np.ndarray]:
    inputs = LabellerInput(texts)
    has_words = inputs.words.counts > 0
    scores = has_words * sigmoid(
        (_extract_features(inputs) * weights).sum(axis=1) + bias
    )
    weak_labels = has_words * label_model.posterior(_apply_labellers(inputs, labellers))
    return {"score": scores, "kept": scores >= threshold, "weak_label": weak_labels}


def _apply_labellers(
    inputs: LabellerInput, labellers: Mapping[str, Labeller]
) -> np.ndarray:
    return np.stack(
        [labeller(inputs) for labeller in labellers.values()], axis=1
    ).astype(np.int64)


def _extract_features(inputs: LabellerInput) -> np.ndarray:
    """Return the square roots of the relative frequencies of hashed shape n-grams and hashed words."""
    words = inputs.words
    buckets = [
        to_buckets(hashes, _SHAPE_BUCKETS) for hashes in ngrams(words, inputs.shapes)
    ]
    buckets.append(_SHAPE_BUCKETS + to_buckets(words.hashes(), _WORD_BUCKETS))
    matrix_size = len(words.counts) * _NUM_FEATURES
    counts = sum(
        np.bincount(words.rows * _NUM_FEATURES + bucket_ids, minlength=matrix_size)
        for bucket_ids in buckets
    )
    return np.sqrt(
        counts.reshape(-1, _NUM_FEATURES) / np.maximum(words.counts, 1)[:, None]
    ).astype(np.float32)


def _to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)
