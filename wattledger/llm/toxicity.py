"""Toxicity classification with a sentence-level SVM, using a subsequence kernel and the Nystroem approximation.

Labels may be sentence-level or document-level. Every sentence of a clean text is treated as clean. A sentence of a
toxic text is treated as toxic if it contains a cue: a character n-gram strongly associated with toxic texts. Words
containing a cue are the initial landmarks. Each round of hard negative mining scores all clean sentences in the sample,
adds the highest-scoring ones to the training set, and adds the words that misled the model to the landmarks. Finally,
the bias is calibrated on the full texts.
"""

from dataclasses import dataclass, replace
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    concat,
    count_if,
    dense_rank,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    sequence,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from wattledger.llm.arrays import run_start_mask, sizes_to_offsets
from wattledger.llm.batches import map_texts
from wattledger.llm.corpus import select_columns
from wattledger.llm.linear import fit_linear, sigmoid, squared_hinge_loss
from wattledger.llm.sentences import Sentences
from wattledger.llm.string_kernel import Landmarks
from wattledger.sources.scratch import Stage, staging

# Texts scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.3

_CUE_CHARS = 5
_NAMED_CUES = 3
_SUSPECT_WORDS = 10_000
# Log-likelihood ratio that fewer than one cue in a million reaches by chance.
_SIGNIFICANCE_THRESHOLD = 12
# A text does not nominate a cue if another of its cues scores more than this many times as high.
_EXPLAINED_AWAY = 3
# Training set sizes: toxic sentences, initial clean sentences, and hard negatives added per mining round.
_TOXIC_SENTENCES = 1500
_CLEAN_SENTENCES = 1500
_HARD_SENTENCES = 1500
_CUE_LANDMARKS, _HARD_LANDMARKS = 256, 96
_SEARCH_ROUNDS = 2
# Down-weight synthetic obfuscations so that real sentences take precedence when a clean word looks similar.
_OBFUSCATED_WEIGHT = 0.3
_SENTENCE_BATCH_SIZE = 1000
# Slope of the sigmoid that maps margins to scores.
_SIGMOID_SLOPE = 2.5
# Step size for lowering the bias during calibration, and the exclusive upper bound on the number of steps.
_BIAS_STEP, _BIAS_STEPS = 0.05, 100


@dataclass(frozen=True)
class ToxicityModel:
    """Kernel SVM where a sentence's margin is ``bias`` plus its landmark kernels weighted by ``coefficients``."""

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float

    def score(self, docs: DataFrame, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
        """Return the ``carry`` columns, ``score``, ``worst_sentence`` and ``worst_word`` per row, without a shuffle.

        A text's score is its maximum sentence score, between 0 and 1, and is toxic at or above ``TOXICITY_THRESHOLD``.
        That sentence and its highest-contributing word are returned normalised. Texts that are null or have no words
        score 0, with null for both. Long texts are not truncated. Duplicate rows and rows with a null id are each
        scored separately, and other input columns are ignored.
        """
        schema = "score double, worst_sentence string, worst_word string"
        score_batch = partial(
            _score_texts, self.landmarks, self.coefficients, self.bias
        )
        return map_texts(docs, score_batch, schema, carry=carry)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_per_class: int = 3000
) -> DataFrame:
    """Sample up to ``max_per_class`` ids per class by hash and return their ``text`` and ``toxic`` columns.

    Labels other than 0 and 1 are ignored. An id with both labels is treated as toxic.
    """
    doc_labels = (
        select_columns(labels, "doc_id", "toxic")
        .where("toxic IN (0, 1)")
        .join(select_columns(docs, "doc_id"), "doc_id", "left_semi")
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    clean, toxic = (
        doc_labels.where(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    return (
        select_columns(docs, "doc_id", "text")
        .join(broadcast(clean.union(toxic)), "doc_id")
        .drop("doc_id")
    )


def fit_toxicity(examples: DataFrame, penalty: float = 0.1) -> ToxicityModel:
    """Train a model on rows of ``text`` and ``toxic`` (0 or 1), which may be sentences or documents.

    Only a few thousand sentences are collected to the driver, regardless of input size. Examples are deduplicated, and
    those with no words or no label are ignored. If either class is missing, the model classifies everything as clean.
    """
    with staging(examples.sparkSession, "toxicity") as stage:
        texts = stage(
            _split_sentences(
                select_columns(examples, "text", "toxic")
                .where("toxic IN (0, 1)")
                .distinct()
            )
        )
        toxic_rows = _collect_sample(
            _find_toxic_sentences(texts, stage), _TOXIC_SENTENCES
        )
        clean_df = texts.where("toxic = 0").select(explode("sentences").alias("words"))
        clean_df = clean_df.select(array_join("words", " ").alias("text"))
        train_set = [
            (row.text, 0, 1.0) for row in _collect_sample(clean_df, _CLEAN_SENTENCES)
        ]
        if not toxic_rows or not train_set:
            return ToxicityModel(Landmarks([]), np.zeros(0), -1.0)

        rng = Random(0)
        train_set += [(row.text, 1, 1.0) for row in toxic_rows]
        train_set += [
            (_insert_random_letter(row.text, row.word, rng), 1, _OBFUSCATED_WEIGHT)
            for row in toxic_rows
        ]
        words = list(dict.fromkeys(row.word for row in toxic_rows))[:_CUE_LANDMARKS]
        for _ in range(_SEARCH_ROUNDS):
            hard_negatives = (
                _train(words, train_set, penalty)
                .score(clean_df, carry=())
                .groupBy("worst_word")
                .agg(
                    F.max(struct("score", "worst_sentence")).alias("worst"),
                    F.count("*").alias("sentences"),
                )
                .orderBy(desc("worst"))
                .take(_HARD_SENTENCES)
            )
            train_set += [
                (row.worst.worst_sentence, 0, row.sentences) for row in hard_negatives
            ]
            words += [
                row.worst_word for row in hard_negatives if row.worst_word not in words
            ][:_HARD_LANDMARKS]
        lines = transform("sentences", lambda sentence: array_join(sentence, " "))
        return calibrate_bias(
            _train(words, train_set, penalty),
            texts.withColumn("text", array_join(lines, "\n")),
        )


def _score_texts(
    landmarks: Landmarks, coefficients: np.ndarray, bias: float, texts: pa.Array
) -> dict[str, object]:
    sentences = Sentences(texts)
    word_margins = np.zeros(len(sentences.vocabulary))
    for indices, kernels in landmarks.kernels(sentences.vocabulary):
        word_margins[indices] = kernels @ coefficients
    # Round to multiples of a power of two so that sums are exact and scores don't depend on word order in the batch.
    word_margins = np.round(word_margins * 2**20) / 2**20
    sentence_ids, word_ids = sentences.word_sets()
    margins = bias + np.bincount(sentence_ids, word_margins[word_ids], len(sentences))

    top_sentence_ids = _argmax_per_group(margins, sentences.rows)
    top_word_ids = sentences.ids[
        _argmax_per_group(word_margins[sentences.ids], sentences.numbers)[
            top_sentence_ids
        ]
    ]
    result_indices = pc.index_in(
        np.arange(len(texts)), pa.array(sentences.rows[top_sentence_ids])
    )
    return {
        "score": pa.array(sigmoid(_SIGMOID_SLOPE * margins[top_sentence_ids]))
        .take(result_indices)
        .fill_null(0),
        "worst_sentence": pc.binary_join(
            sentences.word_lists().take(top_sentence_ids), " "
        ).take(result_indices),
        "worst_word": sentences.vocabulary.take(top_word_ids).take(result_indices),
    }


def _argmax_per_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the index of the maximum value in each run of equal ``groups``, taking the first on ties."""
    starts = np.flatnonzero(run_start_mask(groups))
    group_max = np.repeat(
        np.maximum.reduceat(values, starts), np.diff(starts, append=len(values))
    )
    max_indices = np.flatnonzero(values == group_max)
    return max_indices[run_start_mask(groups[max_indices])]


def _split_sentences(examples: DataFrame) -> DataFrame:
    def split_batch(texts: pa.Array) -> dict[str, pa.Array]:
        sentences = Sentences(texts)
        offsets = sizes_to_offsets(
            np.bincount(sentences.rows, minlength=len(texts))
        ).astype(np.int32)
        return {"sentences": pa.ListArray.from_arrays(offsets, sentences.word_lists())}

    return map_texts(
        examples, split_batch, "sentences array<array<string>>", carry=["toxic"]
    )


def _collect_sample(sentences: DataFrame, sample_size: int) -> list:
    return (
        sentences.orderBy(xxhash64("text"), *sentences.columns)
        .limit(sample_size)
        .collect()
    )


def _extract_cues(word: Column) -> Column:
    padded = concat(lit("^"), word, lit("$"))
    starts = sequence(lit(1), greatest(length(word) + 3 - _CUE_CHARS, lit(1)))
    return transform(starts, lambda start: substring(padded, start, _CUE_CHARS))


def _find_candidate_words(texts: DataFrame, stage: Stage) -> DataFrame:
    """Return the top words, ranked by their ``best`` cue, among those found in more toxic texts than clean ones.

    A cue's ``suspicion`` score aggregates the counts of all words containing it, so rare variants of a word are
    detected together. A G-test determines whether the cue is ``significant``.
    """
    word_counts = stage(
        texts.select(
            "toxic", explode(array_distinct(flatten("sentences"))).alias("word")
        )
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - col("toxic")).alias("clean"))
    )
    n_toxic, n_clean = F.sum("toxic"), F.sum("clean")
    toxic_share = word_counts.agg(n_toxic / (n_toxic + n_clean)).first()[0] or 0.0

    def g_test_term(count: Column, expected_share: float) -> Column:
        return when(
            count > 0, count * log(count / ((n_toxic + n_clean) * expected_share))
        ).otherwise(0)

    cues = word_counts.withColumn(
        "cue", explode(array_distinct(_extract_cues(col("word"))))
    )
    cue_scores = cues.groupBy("cue").agg(
        (n_toxic / (n_clean + 1)).alias("suspicion"),
        (
            g_test_term(n_toxic, toxic_share) + g_test_term(n_clean, 1 - toxic_share)
            >= _SIGNIFICANCE_THRESHOLD
        ).alias("significant"),
        (n_toxic > (n_toxic + n_clean) * toxic_share).alias("is_favoured"),
    )
    return (
        cues.where("toxic > clean")
        .join(cue_scores.where("is_favoured"), "cue")
        .groupBy("word")
        .agg(F.max(struct("suspicion", "cue", "significant")).alias("best"))
        .orderBy(desc("best"), "word")
        .limit(_SUSPECT_WORDS)
    )


def _find_toxic_sentences(texts: DataFrame, stage: Stage) -> DataFrame:
    """Return the distinct sentences (``text``) of toxic texts that contain an accepted cue, with the matching ``word``.

    Each text nominates the cues of its top few candidate words. A cue is accepted if it is significant, or ranks first
    in at least two texts that nominate no significant cue. This way a mislabelled text contributes nothing, duplicate
    texts count once, and a rare word is not marked toxic just for co-occurring twice with an insult.
    """
    candidates = stage(
        texts.where("toxic = 1")
        .select(xxhash64("sentences").alias("example"), "sentences")
        .select("example", explode("sentences").alias("words"))
        .withColumn("word", explode("words"))
        .join(broadcast(_find_candidate_words(texts, stage)), "word")
        .select("example", array_join("words", " ").alias("text"), "word", "best")
    )
    rank_window = Window.partitionBy("example").orderBy(desc("best"))
    score_ratio = F.max("best.suspicion").over(rank_window) / col("best.suspicion")
    top_cues = (
        candidates.select(
            "example",
            "best",
            dense_rank().over(rank_window).alias("choice"),
            score_ratio.alias("lead"),
        )
        .where((col("choice") <= _NAMED_CUES) & (col("lead") <= _EXPLAINED_AWAY))
        .distinct()
        .withColumn(
            "is_explained",
            F.max("best.significant").over(Window.partitionBy("example")),
        )
    )
    votes = top_cues.groupBy("best").agg(
        count_if((col("choice") == 1) & ~col("is_explained")).alias("firsts")
    )
    return (
        candidates.join(
            broadcast(votes.where("best.significant OR firsts > 1")), "best"
        )
        .groupBy("text")
        .agg(F.max(struct("best", "word"))["word"].alias("word"))
    )


def _insert_random_letter(sentence: str, word: str, rng: Random) -> str:
    """Obfuscate ``word`` in the sentence by inserting a letter mid-word, where it breaks the most subsequences."""
    middle = len(word) // 2
    obfuscated = word[:middle] + rng.choice(sentence.replace(" ", "")) + word[middle:]
    return " ".join(
        obfuscated if token == word else token for token in sentence.split(" ")
    )


def _train(
    words: list[str], train_set: list[tuple[str, int, float]], penalty: float
) -> ToxicityModel:
    """Fit the SVM on (sentence, label, sample weight) tuples, using ``words`` as landmarks."""
    texts, labels, sample_weights = zip(*train_set, strict=True)
    landmarks = Landmarks(words)
    kernels = np.zeros((len(texts), len(words)), np.float32)
    for start in range(0, len(texts), _SENTENCE_BATCH_SIZE):
        sentences = Sentences(pa.array(texts[start : start + _SENTENCE_BATCH_SIZE]))
        kernels[start + sentences.rows] = landmarks.sentence_kernels(sentences)
    whitening = landmarks.whitening()
    weights, bias = fit_linear(
        kernels @ whitening,
        np.array(labels),
        squared_hinge_loss,
        penalty,
        np.array(sample_weights),
    )
    return ToxicityModel(landmarks, whitening @ weights, bias)


def calibrate_bias(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Lower the bias by the fewest steps that minimise the error cost on rows of ``text`` and ``toxic`` (0 or 1).

    The SVM is trained on sentences only. A word that is often harmless puts a sentence near the decision boundary, and
    a long clean text is likely to contain such a sentence. Costs follow from the threshold: ``TOXICITY_THRESHOLD`` for
    a false positive and ``1 - TOXICITY_THRESHOLD`` for a false negative.
    """
    scored = model.score(examples, carry=("toxic",)).where("toxic IN (0, 1)")
    odds_ratio = (
        try_divide("score", 1 - col("score"))
        * (1 - TOXICITY_THRESHOLD)
        / TOXICITY_THRESHOLD
    )
    steps_to_unflag = least(
        floor(log(odds_ratio) / (_SIGMOID_SLOPE * _BIAS_STEP)) + 1, lit(_BIAS_STEPS)
    )
    step_histogram = np.zeros((2, _BIAS_STEPS + 1))
    flagged = scored.where(col("score") >= TOXICITY_THRESHOLD)
    for label, steps, count in (
        flagged.groupBy("toxic", steps_to_unflag).count().collect()
    ):
        step_histogram[label, steps] = count
    fp_removed, fn_added = step_histogram[:, :_BIAS_STEPS].cumsum(axis=1)
    return replace(
        model,
        bias=model.bias
        - _BIAS_STEP
        * np.argmax(
            TOXICITY_THRESHOLD * fp_removed - (1 - TOXICITY_THRESHOLD) * fn_added
        ),
    )
