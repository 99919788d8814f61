"""Mix sources according to target weights, in fixed-length blocks of words.

Each source's documents are concatenated in pseudorandom order and split into blocks. Each output shard samples its
number of slots per source from a multinomial distribution. A source's n-th slot overall is mapped to a block by a keyed
permutation of n, with a new permutation for each epoch. A single join on block number then matches slots to blocks,
which avoids skew however large a source is. Only sizes and offsets are shuffled until the text is requested.
"""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrays_zip,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
    zip_with,
)

from wattledger.llm.arrays import get_string_buffers
from wattledger.llm.batches import map_batches, map_texts
from wattledger.llm.corpus import deduplicate_by_id, select_columns
from wattledger.llm.shard_plan import SLOT_SCHEMA, ShardPlan
from wattledger.llm.skew import get_shuffle_partitions
from wattledger.operators.frames import join_null_safe
from wattledger.operators.ordered import with_exclusive_prefix_sum
from wattledger.sources.scratch import materialize

# Every shard samples from the list of sources, so the list is collected to the driver and sent to all tasks.
MAX_SOURCES = 200_000


@dataclass(frozen=True)
class MixPlan:
    """A data mixture represented as word offsets into documents.

    ``documents`` holds each document's ``doc_id``, ``source`` and ``size``, plus its source's ``source_size`` and
    ``target``, with sizes in words. Each row of ``spans`` maps ``n_words`` words of ``doc_id``, starting at
    ``first_word``, to ``position`` in the block at ``slot`` of ``shard``, for the given ``epoch`` of its source.
    """

    documents: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled from each, including repeats."""
        usage_df = self.spans.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        return self.documents.join(usage_df, "doc_id", "left").fillna({"taken": 0})

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return training blocks: ``shard``, ``slot`` and ``parts`` (each span's ``doc_id`` and ``text``, in order)."""
        excerpts_df = _with_excerpts(
            select_columns(docs, "doc_id", "text"), self._by_document()
        )
        sorted_parts = array_sort(
            collect_list(struct("span.position", "doc_id", "text"))
        )
        return excerpts_df.groupBy("span.shard", "span.slot").agg(
            sorted_parts.alias("parts")
        )

    def passages(self, docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Return ``doc_id``, ``text`` and the ``carry`` columns, with one row per contiguous passage and epoch.

        A document that is fully included in an epoch keeps its exact text.
        """
        merged_df = self._by_document().withColumn(
            "spans", _merge_adjacent(col("spans"))
        )
        return _with_excerpts(
            select_columns(docs, "doc_id", "text", *carry), merged_df
        ).drop("span")

    def _by_document(self) -> DataFrame:
        span = struct("epoch", "first_word", "n_words", "shard", "slot", "position")
        return self.spans.groupBy("doc_id").agg(
            array_sort(collect_list(span)).alias("spans")
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    scale: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mixture of ``scale`` times the corpus word count, split across ``source`` values by weight.

    ``weights`` is either a mapping by source (default 0) or a sequence cycled over the sources in code point order.
    No source is read more than ``max_epochs`` times; any shortfall is redistributed to the others by weight. Each
    source meets its target to the nearest word, so only the last block of an epoch can be partial. The result depends
    only on the documents and ``seed``, not on partitioning.

    A null source is treated as its own source and sorts last. Null or empty texts have size 0, and long texts span
    multiple blocks. Rows are deduplicated by id, keeping the minimum row. Rows with a null id cannot be referenced
    and are dropped. Extra input columns are ignored. More than ``MAX_SOURCES`` sources raises ``ValueError``.
    """
    spark = docs.sparkSession
    docs = deduplicate_by_id(select_columns(docs, "doc_id", "text", "source")).where(
        "doc_id IS NOT NULL"
    )
    doc_sizes_df = materialize(
        map_texts(docs, _count_words, "size long", carry=["doc_id", "source"])
    )
    totals_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("size"), count("*").alias("documents")
    )
    sources = (
        totals_df.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).toArrow()
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; merge them into coarser ones"
        )

    sizes = sources["size"].to_pylist()
    if isinstance(weights, Mapping):
        weights = [weights.get(name, 0) for name in sources["source"].to_pylist()]
    limits = [max_epochs * size for size in sizes]
    targets = allocate_budget(
        Fraction(scale) * sum(sizes), list(islice(cycle(weights), len(sizes))), limits
    )
    stream_columns = {
        "source": sources["source"],
        "stream": np.arange(len(sizes)),
        "source_size": sources["size"],
    }
    streams_df = spark.createDataFrame(
        pa.table(stream_columns | {"target": np.array(targets, float)})
    )
    documents_df = join_null_safe(doc_sizes_df, broadcast(streams_df), ["source"])

    quotas = np.array([round(target) for target in targets], np.int64)
    plan = ShardPlan(np.array(sizes, np.int64), quotas, block_words, shard_blocks, seed)

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            plan.slots(shard) for batch in batches for shard in batch["id"].to_pylist()
        )

    shards_df = spark.range(
        plan.shards, numPartitions=min(plan.shards, get_shuffle_partitions(docs))
    )
    num_buckets = math.isqrt(sum(sources["documents"].to_pylist())) + 1
    # Force a sort-merge join: Spark estimates the slots' size from the few shard rows and would broadcast them.
    spans_df = (
        map_batches(shards_df, generate_slots, SLOT_SCHEMA)
        .hint("merge")
        .join(
            _pack_into_blocks(documents_df, block_words, num_buckets, seed),
            ["stream", "block"],
        )
        .withColumn("n_words", least("n_words", col("length") - col("position")))
        .where("n_words > 0")
        .select("shard", "slot", "position", "epoch", "doc_id", "first_word", "n_words")
    )
    return MixPlan(documents_df.drop("stream"), spans_df)


def allocate_budget(
    budget: Fraction, weights: Sequence[float], limits: Sequence[int]
) -> list[Fraction]:
    """Split a budget by weight, capping each allocation at its limit and redistributing the excess by weight."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights cannot be negative")
    positive_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight
    }
    allocations = [Fraction(0)] * len(limits)
    remaining_weight = sum(positive_weights.values())
    for i in sorted(positive_weights, key=lambda i: limits[i] / positive_weights[i]):
        allocations[i] = min(
            Fraction(limits[i]), budget * positive_weights[i] / remaining_weight
        )
        budget -= allocations[i]
        remaining_weight -= positive_weights[i]
    return allocations


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_string_buffers(texts.fill_null(""))
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    after_whitespace = np.concatenate([[True], is_whitespace])
    after_whitespace[offsets] = True
    return {
        "size": np.diff(
            np.searchsorted(
                np.flatnonzero(after_whitespace[:-1] & ~is_whitespace), offsets
            )
        )
    }


def _pack_into_blocks(
    documents_df: DataFrame, block_words: int, num_buckets: int, seed: int
) -> DataFrame:
    """Pack each stream's documents into blocks, returning one span per document and block it overlaps.

    Offsets are summed within ``num_buckets`` buckets per stream and then across them, so no task sorts a whole source.
    """
    bucketed_df = (
        documents_df.where("size > 0")
        .select("stream", "doc_id", "size", xxhash64("doc_id", lit(seed)).alias("draw"))
        .withColumn("lane", pmod("draw", lit(num_buckets)))
    )
    offsets_df = with_exclusive_prefix_sum(
        bucketed_df,
        "start",
        col("size"),
        keys=["stream"],
        order=["lane", "draw", "doc_id"],
        block=col("lane"),
    )
    block_ids = expr(
        f"sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})"
    )
    block_start = col("block") * block_words
    begin = greatest("start", block_start)
    end = least(col("start") + col("size"), block_start + block_words)
    return offsets_df.withColumn("block", explode(block_ids)).select(
        "stream",
        "block",
        "doc_id",
        (begin - block_start).alias("position"),
        (begin - col("start")).alias("first_word"),
        (end - begin).alias("n_words"),
    )


def _merge_adjacent(spans: Column) -> Column:
    """Merge a document's sorted spans where they are contiguous within the same epoch."""

    def get_end(span: Column) -> Column:
        return span["first_word"] + span["n_words"]

    def is_boundary(left: Column, right: Column) -> Column:
        return coalesce(
            (left["epoch"] != right["epoch"]) | (get_end(left) != right["first_word"]),
            lit(True),
        )

    def merge_spans(first: Column, last: Column) -> Column:
        return struct(
            first["first_word"].alias("first_word"),
            (get_end(last) - first["first_word"]).alias("n_words"),
        )

    run_starts = F.filter(spans, lambda span, i: is_boundary(get(spans, i - 1), span))
    run_ends = F.filter(spans, lambda span, i: is_boundary(span, get(spans, i + 1)))
    return zip_with(run_starts, run_ends, merge_spans)


def _with_excerpts(docs: DataFrame, doc_spans_df: DataFrame) -> DataFrame:
    """Return one row per ``span`` with its ``text``. Each document is shuffled once, however many spans it has."""

    def extract_batch(texts: pa.Array, spans: pa.Array) -> dict[str, list]:
        rows = zip(
            texts.to_pylist(),
            _count_words(texts)["size"],
            spans.to_pylist(),
            strict=True,
        )
        return {"text": [_extract_excerpts(*row) for row in rows]}

    carry = [name for name in docs.columns if name != "text"]
    df = deduplicate_by_id(docs).join(doc_spans_df, "doc_id")
    texts_df = map_texts(
        df,
        extract_batch,
        "text array<string>",
        carry=[*carry, "spans"],
        arguments=[col("spans")],
    )
    return texts_df.select(
        *carry, inline(arrays_zip(col("spans").alias("span"), "text"))
    )


def _extract_excerpts(text: str, word_count: int, spans: list[dict]) -> list[str]:
    """Extract each span's text, keeping trailing whitespace so a full epoch's excerpts concatenate to the original."""
    if all(span["n_words"] == word_count for span in spans):
        return [text] * len(spans)
    words = re.findall(r"\s*\S+\s*", text, re.ASCII)
    return [
        "".join(words[span["first_word"] : span["first_word"] + span["n_words"]])
        for span in spans
    ]
