"""Near-duplicate detection using MinHash LSH candidates, odd sketch filtering and exact shingle set verification.

1. Compute each document's LSH band buckets and odd sketch in one pass over the texts. Among documents with identical
   sketches, only the first is bucketed.
2. Within each bucket, compare sketches to link documents that could meet the threshold. No text is shuffled here.
3. Each candidate is now in exactly one cluster, so its text is shuffled only once. Repeat the search within each
   cluster, verifying every edge against the full shingle sets.
4. Group near duplicates by taking the connected components of the verified edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    struct,
    xxhash64,
)

from wattledger.llm.batches import map_texts
from wattledger.llm.components import connected_components
from wattledger.llm.corpus import deduplicate_by_id, select_columns
from wattledger.llm.linking import find_spanning_edges
from wattledger.llm.odd_sketch import Similarity
from wattledger.llm.skew import with_group_summary
from wattledger.sources.scratch import materialize, staging

DEFAULT_SIMILARITY = Similarity()


def near_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` (its component's minimum id) and ``kept``.

    There are no false positives. The false negative rate is about 1e-6 at the threshold and far lower above it.

    A text that is null or has no words has no shingles and matches nothing. Long texts are compared in full.
    Rows are deduplicated by id, keeping the minimum text. Rows with a null id cannot be referenced, so they
    match nothing and are kept. Extra input columns are ignored.
    """
    docs = deduplicate_by_id(select_columns(docs, "doc_id", "text"))
    with staging(docs.sparkSession, "near_dedup") as stage:
        sketched_df = stage(
            map_texts(
                docs,
                similarity.sketch,
                "n_shingles long, sketch binary, buckets array<long>",
            )
        )
        eligible_df = sketched_df.where("n_shingles > 0 AND doc_id IS NOT NULL")
        duplicates_df = stage(_find_duplicate_sketches(eligible_df))
        candidates_df = stage(_find_candidates(eligible_df, duplicates_df))

        banded_df = candidates_df.withColumn("group", explode("buckets")).drop(
            "buckets"
        )
        edges_df = find_spanning_edges(banded_df, similarity, stage).union(
            duplicates_df.select("doc_id", "first_twin")
        )
        clustered_df = stage(
            connected_components(edges_df, stage)
            .withColumnRenamed("component_id", "group")
            .join(eligible_df.drop("buckets"), "doc_id")
            .join(candidates_df.select("doc_id", "popularity"), "doc_id", "left")
        )
        components_df = connected_components(
            find_spanning_edges(clustered_df, similarity, stage, docs), stage
        )

        return materialize(
            sketched_df.join(components_df, "doc_id", "left")
            .select(
                "doc_id",
                "n_shingles",
                coalesce("component_id", "doc_id").alias("component_id"),
            )
            .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
        )


def _find_duplicate_sketches(sketched_df: DataFrame) -> DataFrame:
    """Return documents that share a sketch, with their group's minimum id (``first_twin``) and size (``copies``)."""
    aggregations = {"first_twin": F.min("doc_id"), "copies": count("*")}
    doc_sketches_df = sketched_df.select("doc_id", "sketch")
    return with_group_summary(
        doc_sketches_df, "sketch", aggregations, lambda df: df.where("copies > 1")
    ).drop("sketch")


def _find_candidates(sketched_df: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Return documents that share a bucket, with only the shared ``buckets`` and their total size as ``popularity``.

    Near-identical documents collide in dozens of bands, so buckets with identical members are deduplicated.
    """

    def deduplicate_shared_buckets(buckets_df: DataFrame) -> DataFrame:
        first_bucket = min_by(struct("bucket", "size", "salt"), "bucket").alias("first")
        return (
            buckets_df.where("is_shared")
            .groupBy("members")
            .agg(first_bucket)
            .select("first.*")
        )

    banded_df = (
        sketched_df.join(duplicates_df, "doc_id", "left")
        .where("first_twin IS NULL OR first_twin = doc_id")
        .select(
            "doc_id",
            coalesce("copies", lit(1)).alias("copies"),
            explode("buckets").alias("bucket"),
        )
    )
    aggregations = {
        "is_shared": count("*") > 1,
        "size": F.sum("copies"),
        "members": bit_xor(xxhash64("doc_id")),
    }
    return (
        with_group_summary(
            banded_df, "bucket", aggregations, deduplicate_shared_buckets
        )
        .groupBy("doc_id")
        .agg(collect_list("bucket").alias("buckets"), F.sum("size").alias("popularity"))
        .join(sketched_df.drop("buckets"), "doc_id")
    )
