"""Distributed connected components for graphs too large for a single machine.

Every edge points from a higher id to a lower one. Each iteration redirects an edge to the minimum id its target points
to, then contracts the edges within size-bounded partitions (the ``cell`` column). This is the alternating
large-star/small-star algorithm of Kiveris et al. (2014), with union-find replacing the small-star step. The edge count
never grows, and a chain converges in about log(length) iterations. Edges are partitioned by their higher id, so edges
to the root of a hot component are spread across all partitions.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64

from wattledger.llm.batches import map_batches
from wattledger.llm.skew import get_shuffle_partitions
from wattledger.sources.scratch import Stage

_EDGE_SCHEMA = "doc_id long, target long"
_EDGES_PER_PARTITION = 1_000_000


def connected_components(pairs: DataFrame, stage: Stage) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the minimum reachable id) for every id paired with a different id."""
    edges = stage(
        map_batches(
            pairs,
            lambda batches: (_build_star_edges(*batch.columns) for batch in batches),
            _EDGE_SCHEMA,
        )
    )
    num_partitions = max(
        get_shuffle_partitions(edges), edges.count() // _EDGES_PER_PARTITION
    )
    while True:
        # Add a self-loop to every target. The graph has converged to stars once each id has one distinct target.
        components = (
            edges.union(edges.select("target", "target"))
            .groupBy("doc_id")
            .agg(F.min("target").alias("component_id"), F.max("target").alias("rival"))
        )
        if not components.where("component_id != rival").count():
            return components.drop("rival")
        edges = stage(
            _contract_edges(
                edges.withColumn("cell", pmod(xxhash64("doc_id"), lit(num_partitions)))
            )
        )


def _contract_edges(edges: DataFrame) -> DataFrame:
    min_targets = edges.groupBy("doc_id").agg(F.min("target")).toDF("via", "onward")
    target_partitions = (
        edges.groupBy("target").agg(collect_set("cell")).toDF("via", "cells")
    )
    shortcuts = target_partitions.join(min_targets, "via").select(
        explode("cells").alias("for_cell"), "via", "onward"
    )

    def contract(local_edges: pa.Table, lookup: pa.Table) -> pa.Table:
        next_targets = lookup["onward"].take(
            pc.index_in(local_edges["target"], lookup["via"].combine_chunks())
        )
        return pa.table(
            _build_star_edges(
                local_edges["doc_id"], pc.coalesce(next_targets, local_edges["target"])
            )
        )

    return (
        edges.groupBy("cell")
        .cogroup(shortcuts.groupBy("for_cell"))
        .applyInArrow(contract, _EDGE_SCHEMA)
    )


def _build_star_edges(src: pa.Array, dst: pa.Array) -> pa.RecordBatch:
    """Run union-find on the edges and return one edge from each non-root id to the minimum id in its component."""
    ids, endpoints = np.unique(
        np.concatenate([src.to_numpy(), dst.to_numpy()]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while np.any((endpoint_roots := roots[endpoints])[0] != endpoint_roots[1]):
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while np.any((grandparents := roots[roots]) != roots):
            roots = grandparents
    is_non_root = ids[roots] != ids
    return pa.record_batch(
        {"doc_id": ids[is_non_root], "target": ids[roots[is_non_root]]}
    )
