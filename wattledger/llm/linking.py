"""Link similar documents within arbitrarily large groups without materialising all pairs.

Each group is split into size-bounded blocks, and its hub (the most representative member) is replicated to all of them.
A task searches a block and emits one edge per member. In a group of duplicates, almost every member connects to the
hub in this pass, so the cost is linear. The unmatched members are then compared against every block of their group,
one tile (pair of blocks) at a time. Any two members are therefore either already connected or compared, so no match is
missed.
"""

from collections.abc import Iterator
from functools import cache
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from wattledger.llm.batches import map_batches
from wattledger.llm.odd_sketch import Similarity, hamming_distances, to_sketch_matrix
from wattledger.llm.skew import with_group_summary
from wattledger.sources.scratch import Stage

# A block holds about sqrt(group size) members, clamped to these bounds, with an approximate cap on its shingle count.
_MIN_BLOCK, _MAX_BLOCK = 64, 1024
_BLOCK_SHINGLES = 250_000
# Unmatched members are replicated once per block they are compared against, so those blocks are larger by this factor.
_TILE_GROWTH_FACTOR = 4
_OUTPUT_ROWS = 256


def find_spanning_edges(
    members: DataFrame,
    similarity: Similarity,
    stage: Stage,
    texts: DataFrame | None = None,
) -> DataFrame:
    """Return ``(doc_id, root)`` edges with the same connected components as all similar pairs within the groups.

    ``members`` has ``group``, ``doc_id``, ``n_shingles``, ``sketch`` and ``popularity``, which is used to select hubs.
    Members are similar if their sketches are close and, when ``texts`` is given, their full shingle sets confirm it.
    """
    blocks = _assign_blocks(
        members.withColumn("load", lit(0) if texts is None else col("n_shingles"))
    )
    blocks = (
        blocks.withColumn("text", lit(None))
        if texts is None
        else blocks.join(texts, "doc_id")
    )
    tile_columns = {
        "text": col("text").cast("binary"),
        "tile": col("block"),
        "side": col("doc_id"),
    }
    intra_block = stage(
        _with_tile_roots(blocks.withColumns(tile_columns), similarity, hand_on=True)
    )
    cross_block = _with_tile_roots(
        _assign_tiles(intra_block.where("blocks > 1 AND doc_id != hub")),
        similarity,
        hand_on=False,
    )
    return (
        intra_block.select("doc_id", "root")
        .union(cross_block.select("doc_id", "root"))
        .where("doc_id != root")
    )


def _hash_partition(count_col: str) -> Column:
    return pmod(xxhash64("doc_id", "group"), col(count_col))


def _block_count(is_member: Column, growth_factor: int = 1) -> Column:
    size = count_if(is_member)
    total_shingles = F.sum(when(is_member, col("load")))
    block_size = growth_factor * least(
        greatest(sqrt(size), lit(_MIN_BLOCK)), lit(_MAX_BLOCK)
    )
    return ceil(greatest(size / block_size, total_shingles / _BLOCK_SHINGLES))


def _assign_blocks(members: DataFrame) -> DataFrame:
    aggs = {
        "hub": max_by("doc_id", struct("popularity", "doc_id")),
        "blocks": _block_count(lit(True)),
    }
    all_blocks = sequence(lit(0), col("blocks") - 1)
    block_ids = when(col("doc_id") == col("hub"), all_blocks).otherwise(
        array(_hash_partition("blocks"))
    )
    return with_group_summary(members, "group", aggs).select(
        "group",
        "doc_id",
        "sketch",
        "load",
        "hub",
        "blocks",
        explode(block_ids).alias("block"),
    )


def _assign_tiles(intra_block: DataFrame) -> DataFrame:
    """Hash each group's unmatched members into separate blocks, numbered first, and pair each with every block."""
    is_unmatched = col("root") != col("hub")
    conditions = {"stray_blocks": is_unmatched, "hub_blocks": ~is_unmatched}
    aggs = {
        name: _block_count(condition, _TILE_GROWTH_FACTOR)
        for name, condition in conditions.items()
    }
    df = with_group_summary(
        intra_block, "group", aggs, lambda groups: groups.where("stray_blocks > 0")
    )
    num_blocks = col("stray_blocks") + col("hub_blocks")
    block = when(is_unmatched, _hash_partition("stray_blocks")).otherwise(
        col("stray_blocks") + _hash_partition("hub_blocks")
    )
    paired_blocks = sequence(
        lit(0), when(is_unmatched, num_blocks).otherwise(col("stray_blocks")) - 1
    )
    return (
        df.withColumn("block", block)
        .withColumn("partner", explode(paired_blocks))
        .withColumn(
            "tile",
            least("block", "partner") * num_blocks + greatest("block", "partner"),
        )
        .withColumn(
            "side",
            when(col("block") == col("partner"), col("root")).otherwise(col("block")),
        )
        .drop("root", "partner", *aggs)
    )


def _with_tile_roots(df: DataFrame, similarity: Similarity, hand_on: bool) -> DataFrame:
    """Add each row's ``root`` within its tile. With ``hand_on``, multi-block groups keep their sketches and texts."""
    schema = df.withColumn("root", col("doc_id")).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def assign_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for _, members in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("group", "tile"),
        ):
            tile = list(members)
            cleared_fields = (
                {}
                if hand_on and tile[0]["blocks"] > 1
                else {"sketch": None, "text": None}
            )
            for row, root in zip(
                tile, _find_component_roots(tile, similarity), strict=True
            ):
                yield row | cleared_fields | {"root": tile[root]["doc_id"]}

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = assign_roots(batches)
        while chunk := list(islice(results, _OUTPUT_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    hub_first = col("doc_id") != col("hub")
    return map_batches(
        df.repartition("group", "tile").sortWithinPartitions(
            "group", "tile", hub_first
        ),
        process_batches,
        schema,
    )


def _find_component_roots(tile: list[dict], similarity: Similarity) -> np.ndarray:
    """Return the index of the first row in each row's component. Rows with the same ``side`` are not compared.

    The breadth-first search only checks unvisited rows, so each duplicate costs one comparison.
    """
    sketches = to_sketch_matrix([row["sketch"] for row in tile])
    max_distance = similarity.max_distance()
    sides = np.array([row["side"] for row in tile])
    get_shingles = cache(lambda i: similarity.shingles(tile[i]["text"]))
    roots = np.full(len(tile), -1)
    for start in range(len(tile)):
        queue = [start] if roots[start] < 0 else []
        roots[queue] = start
        for current in queue:
            candidates = np.flatnonzero((roots < 0) & (sides != sides[current]))
            matches = candidates[
                hamming_distances(sketches[candidates], sketches[current])
                <= max_distance
            ].tolist()
            if tile[current]["text"] is not None:
                matches = [
                    other
                    for other in matches
                    if similarity.links(get_shingles(current), get_shingles(other))
                ]
            roots[matches] = start
            queue.extend(matches)
    return roots
