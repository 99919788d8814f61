"""Turn raw documents into training tokens: filter toxic text, deduplicate, mix the sources, and tokenize.

Every stage takes a session, the previous stage's output, and the table directory. All but the last return the
``documents`` schema. Extra input columns are dropped, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from wattledger.llm.corpus import DOCUMENTS, deduplicate_by_id, select_columns
from wattledger.llm.exact_dedup import exact_duplicates
from wattledger.llm.near_dedup import near_duplicates
from wattledger.llm.piece_sampling import encode_sampled
from wattledger.llm.pieces import Vocabulary
from wattledger.llm.queries import standard_mix, train_toxicity_model
from wattledger.llm.toxicity import TOXICITY_THRESHOLD
from wattledger.sources.scratch import (
    create_scratch_folder,
    staging,
    materialize_as_parquet,
)
from wattledger.sources.tables import TableFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with toxic content anywhere in their text, using a model trained on the labels in ``sf_dir``.

    The score depends only on the text, so duplicate rows are kept or dropped together. Null and empty texts are kept.
    """
    scored_df = train_toxicity_model(spark, sf_dir).score(
        docs, carry=tuple(DOCUMENTS.columns)
    )
    return DOCUMENTS.conform(scored_df.where(col("score") < TOXICITY_THRESHOLD))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id. Null and empty texts compare equal.

    Rows that share an id are collapsed into one, and all rows with a null id are kept.
    """
    return _apply_filter(docs, exact_duplicates)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words are all kept.

    Rows that share an id are collapsed into one, and all rows with a null id are kept.
    """
    return _apply_filter(docs, near_duplicates)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents with the standard source mix. Each appears zero, one or two times, with its original id.

    The mix samples blocks of words, so a document that spans a block boundary is returned as its sampled passages,
    with ``n_chars`` recomputed. Texts without words and rows with a null id are excluded. Rows that share an id count
    once, and a null source is treated as a separate source.
    """
    passages = standard_mix(docs).passages(docs, carry=["source", "lang"])
    return DOCUMENTS.conform(passages.withColumn("n_chars", length("text")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row's full text as sampled ``pieces`` (null for null text). Duplicate rows get the same pieces."""
    return encode_sampled(docs, Vocabulary(), key=["doc_id", "source"])


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix),
    ("sampled_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    Outputs are written under ``spark.checkpoint.dir``. Only the last, which backs the returned DataFrame, is retained.
    """
    docs = TableFolder(spark, sf_dir).read(DOCUMENTS)
    *intermediate_transforms, final_transform = (transform for _, transform in STAGES)
    with staging(spark, "pipeline") as stage:
        for transform in intermediate_transforms:
            docs = stage(transform(spark, docs, sf_dir))
        return materialize_as_parquet(
            final_transform(spark, docs, sf_dir),
            create_scratch_folder(spark, "encoded_corpus"),
        )


def _apply_filter(
    docs: DataFrame, flag_rows: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    docs = deduplicate_by_id(select_columns(docs, *DOCUMENTS.columns))
    return docs.join(flag_rows(docs).where("NOT kept"), "doc_id", "left_anti")
