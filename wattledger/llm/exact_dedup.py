"""Exact deduplication: group candidates by a 128-bit hash, then verify them byte for byte."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    md5,
    pmod,
    regexp_replace,
    sha2,
    size,
    sqrt,
    xxhash64,
)

from wattledger.llm.corpus import deduplicate_by_id, select_columns
from wattledger.llm.skew import with_group_summary
from wattledger.sources.scratch import materialize, staging

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def exact_duplicates(
    docs: DataFrame, content_hash: Callable[[Column], Column] = md5
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space. The digest is
    computed on this normalised text, and the smallest id in each group is kept. ``content_hash`` only selects
    candidates for comparison, so hash collisions never merge different texts.

    Null texts are treated as empty, and long texts are compared in full. Rows that share an id are treated as one
    document with their minimum text. Rows with a null id cannot be referenced, so they are kept without comparison.
    Other input columns are ignored.
    """
    docs = deduplicate_by_id(select_columns(docs, "doc_id", "text"))
    content = regexp_replace(coalesce("text", lit("")), _IRREGULAR_SPACE, " ").cast(
        "binary"
    )
    with staging(docs.sparkSession, "exact_dedup") as stage:
        hashed = stage(
            docs.withColumn("content", content).select(
                "doc_id",
                content_hash(col("content")).alias("hash"),
                sha2("content", 256).alias("text_sha256"),
            )
        )
        candidates = with_group_summary(
            hashed.where("doc_id IS NOT NULL").select("doc_id", "hash"),
            "hash",
            {"suspects": count("*")},
            lambda groups: groups.where("suspects > 1"),
        )
        groups = _group_by_content(
            docs.join(candidates, "doc_id").withColumn("content", content)
        )
        keep_id = coalesce("keep_id", "doc_id")
        return materialize(
            hashed.join(groups, "doc_id", "left").select(
                "doc_id",
                keep_id.alias("keep_id"),
                coalesce("group_size", lit(1)).alias("group_size"),
                keep_id.eqNullSafe(col("doc_id")).alias("kept"),
                "text_sha256",
            )
        )


def _group_by_content(candidates: DataFrame) -> DataFrame:
    """Group rows that share a hash by their exact content.

    The aggregation runs in two stages to limit skew: the n rows of a hash are grouped within sqrt(n) salted buckets,
    then the partial groups are merged, so no task sees more than about sqrt(n) copies.
    """
    salt = pmod(xxhash64("doc_id"), floor(sqrt("suspects")))
    partial_groups = candidates.groupBy("hash", salt, "content").agg(
        collect_list("doc_id").alias("ids")
    )
    content_window = Window.partitionBy("hash", "content")
    return partial_groups.select(
        "ids",
        F.min(array_min("ids")).over(content_window).alias("keep_id"),
        F.sum(size("ids")).over(content_window).alias("group_size"),
    ).select(explode("ids").alias("doc_id"), "keep_id", "group_size")
