"""Queries that run each operator with its production settings on the ``documents`` table of a table folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from wattledger.llm.corpus import DOCUMENTS, LABELS, filter_by_ids
from wattledger.llm.exact_dedup import exact_duplicates
from wattledger.llm.licenses import scan_licenses
from wattledger.llm.mixing import MixPlan, mix_sources
from wattledger.llm.near_dedup import near_duplicates
from wattledger.llm.piece_sampling import encode_sampled
from wattledger.llm.pieces import Vocabulary
from wattledger.llm.quality_classifier import fit_quality_classifier
from wattledger.llm.quality_rules import apply_quality_rules, fit_log_ratios
from wattledger.llm.surrogates import replace_personal_data
from wattledger.llm.token_counts import count_tokens
from wattledger.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    sample_labelled_docs,
)
from wattledger.sources.tables import TableFolder

SURROGATE_KEY_VARIABLE = "WATTLEDGER_SURROGATE_KEY"
_DEMO_KEY = "a published key, for trial runs only"

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY content)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT s.doc_id, s.other_id
    FROM shared s JOIN sizes a ON a.doc_id = s.doc_id JOIN sizes b ON b.doc_id = s.other_id
    WHERE 100 * s.n >= 75 * (a.n_shingles + b.n_shingles - s.n)
), reach AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT r.doc_id, l.other_id FROM reach r JOIN links l ON l.doc_id = r.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, doc_id = component_id AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the length and repetition rules, then the likelihood ratio against documents labelled as good."""
    docs = _read_documents(spark, data_dir)
    labels_df = TableFolder(spark, data_dir).read(LABELS)
    trusted_df = filter_by_ids(docs, labels_df.where("quality = 1"))
    return apply_quality_rules(docs, fit_log_ratios(trusted_df, docs))


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with surrogates. Set ``WATTLEDGER_SURROGATE_KEY``, otherwise anyone can reverse the replacement."""
    key = os.environ.get(SURROGATE_KEY_VARIABLE, _DEMO_KEY)
    return replace_personal_data(_read_documents(spark, data_dir), key.encode())


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return exact_duplicates(_read_documents(spark, data_dir))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, at 75% Jaccard similarity of five-word shingles."""
    return near_duplicates(_read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the standard mix samples from each document."""
    return (
        standard_mix(_read_documents(spark, data_dir))
        .usage()
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as sampled SentencePiece ids and decode them to verify a lossless round trip."""
    return encode_sampled(_read_documents(spark, data_dir), Vocabulary())


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(_read_documents(spark, data_dir))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    return (
        train_toxicity_model(spark, data_dir)
        .score(_read_documents(spark, data_dir))
        .select(
            "doc_id",
            _is_holdout().alias("held_out"),
            "score",
            (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
            "worst_word",
        )
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained only on heuristic labels."""
    docs = _read_documents(spark, data_dir)
    return fit_quality_classifier(docs).score(docs)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document."""
    return count_tokens(_read_documents(spark, data_dir), Vocabulary())


def standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, cycling through source weights 5, 2, 1 with at most two epochs per source."""
    return mix_sources(docs, (5, 2, 1), scale=1.5, max_epochs=2)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the folder's labelled documents, holding out a quarter for evaluation."""
    labels_df = TableFolder(spark, data_dir).read(LABELS).where(~_is_holdout())
    return fit_toxicity(
        sample_labelled_docs(_read_documents(spark, data_dir), labels_df)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).read(DOCUMENTS)


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
