"""SentencePiece encoding with sampled segmentations (subword regularisation, Kudo 2018), and lossless decoding.

Forward filtering sums the weights of all paths into each node of the piece lattice. Backward sampling then traverses
each pre-token from end to start, choosing edges in proportion to their contribution to that sum, so whole segmentations
are sampled in proportion to their weight. Each random number is a hash of the row key and the byte offset, so the
output is deterministic across partitionings and task retries.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from wattledger.llm.batches import map_batches, map_texts
from wattledger.llm.corpus import select_columns
from wattledger.llm.hashing import combine_hashes, to_uniform
from wattledger.llm.lattice import TRIE_DEPTH, PrefixLattice
from wattledger.llm.pieces import Pretokens, Vocabulary

_DECODE_BATCH_ROWS = 256


def encode_sampled(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    alpha: float = 0.3,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode each row, returning the ``key`` columns, ``pieces``, ``n_pieces`` and a ``lossless`` round-trip flag.

    A segmentation's weight is its probability raised to the power ``alpha``: 0 samples uniformly, and a large value
    selects the most likely one. Change ``seed``, for example per epoch, to get a different sample.

    Null text gives null pieces and empty text an empty list; both have ``n_pieces`` 0. Long texts are not truncated.
    Duplicate rows get the same pieces, null is a valid key, and extra input columns are ignored.
    """
    log_weights = alpha * vocabulary.log_probs

    def encode(texts: pa.Array, row_seeds: pa.Array) -> dict[str, pa.Array]:
        pretokens = vocabulary.pretokenize(texts)
        lattice = PrefixLattice(pretokens.distinct, vocabulary)
        piece_by_end = _sample_backward(
            pretokens, lattice, log_weights, row_seeds.to_numpy(), vocabulary
        )
        end_positions = np.flatnonzero(piece_by_end >= 0)
        offsets = np.searchsorted(end_positions, pretokens.text_offsets).astype(
            np.int32
        )
        pieces = pa.ListArray.from_arrays(
            offsets, piece_by_end[end_positions], mask=texts.is_null()
        )
        lossless = pc.equal(vocabulary.decode(pieces), texts).fill_null(True)
        return {"pieces": pieces, "n_pieces": np.diff(offsets), "lossless": lossless}

    schema = "pieces array<int>, n_pieces long, lossless boolean"
    return map_texts(
        docs,
        encode,
        schema,
        carry=key,
        arguments=[xxhash64(*key, lit(seed))],
        slice_bytes=2 << 20,
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``pieces``, returning the ``key`` columns and ``text``. Null pieces decode to null.

    An id outside the vocabulary raises an error.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                chunk = batch.take(
                    np.arange(start, min(start + _DECODE_BATCH_ROWS, len(batch)))
                )
                yield chunk.select(key).append_column(
                    "text", vocabulary.decode(chunk["pieces"])
                )

    df = select_columns(encoded_df, *key, "pieces")
    return map_batches(
        df,
        decode_batches,
        df.select(*key, lit(None).cast("string").alias("text")).schema,
    )


def _filter_forward(lattice: PrefixLattice, log_weights: np.ndarray) -> np.ndarray:
    """Return each edge's probability: its fraction of the total weight of all paths into its target node."""
    forward = np.zeros(lattice.nodes)
    degrees = np.diff(lattice.first_edge)
    for nodes, edges, starts in lattice.depths():
        scores = forward[lattice.origin[edges]] + log_weights[lattice.piece[edges]]
        best = np.maximum.reduceat(scores, starts)
        forward[nodes] = best + np.log(
            np.add.reduceat(np.exp(scores - np.repeat(best, degrees[nodes])), starts)
        )
    node_scores = memoryview(forward)
    piece_scores = memoryview(log_weights)
    for node, edges in lattice.tails():
        scores = [node_scores[origin] + piece_scores[piece] for origin, piece in edges]
        best = max(scores)
        node_scores[node] = best + math.log(
            sum([math.exp(score - best) for score in scores])
        )
    probs = np.exp(
        forward[lattice.origin]
        + log_weights[lattice.piece]
        - np.repeat(forward, degrees)
    )
    # Each node's last edge absorbs any probability mass lost to rounding.
    probs[lattice.first_edge[2:] - 1] = np.inf
    return probs


def _sample_backward(
    pretokens: Pretokens,
    lattice: PrefixLattice,
    log_weights: np.ndarray,
    row_seeds: np.ndarray,
    vocabulary: Vocabulary,
) -> np.ndarray:
    """Return the id of the sampled piece ending at each byte of the slice, or -1 if none ends there.

    The tails of pre-tokens longer than ``TRIE_DEPTH`` are sampled first. The rest is vectorised across all pre-tokens.
    """
    probs = _filter_forward(lattice, log_weights)
    lengths = pc.binary_length(vocabulary.surfaces).to_numpy()
    piece_by_end = np.full(pretokens.offsets[-1], -1, np.int32)
    # Shift the seeds so that adding a slice offset gives the row's seed plus the offset within its own text.
    seeds = (row_seeds - pretokens.text_offsets[:-1])[pretokens.rows]
    nodes = lattice.terminals[pretokens.ids]
    positions = pretokens.offsets[1:] - 1

    tail_sizes = np.diff(pretokens.offsets) - TRIE_DEPTH
    for i in np.flatnonzero(tail_sizes > 0):
        back_offsets = np.arange(tail_sizes[i])
        edges = _sample_edges(
            lattice.first_edge[nodes[i] - back_offsets],
            probs,
            seeds[i] + (positions[i] - back_offsets),
        )
        visited = _follow_offsets(lengths[lattice.piece[edges]])
        piece_by_end[positions[i] - visited] = pieces = lattice.piece[edges[visited]]
        nodes[i] = lattice.origin[edges[visited[-1]]]
        positions[i] -= lengths[pieces].sum()

    while len(nodes):
        edges = _sample_edges(lattice.first_edge[nodes], probs, seeds + positions)
        piece_by_end[positions] = pieces = lattice.piece[edges]
        nodes = lattice.origin[edges]
        active = np.flatnonzero(nodes)
        nodes = nodes[active]
        seeds = seeds[active]
        positions = (positions - lengths[pieces])[active]
    return piece_by_end


def _sample_edges(
    edges: np.ndarray, probs: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Sample one edge per node by inverse transform, advancing ``edges`` in place from each node's first edge."""
    residual = to_uniform(combine_hashes(seeds, 0)) - probs[edges]
    active = np.flatnonzero(residual >= 0)
    while len(active):
        edges[active] += 1
        residual[active] -= probs[edges[active]]
        active = active[residual[active] >= 0]
    return edges


def _follow_offsets(step_sizes: np.ndarray) -> np.ndarray:
    """Return the indices visited by starting at 0 and repeatedly advancing by the step size at the current index."""
    visited = bytearray(len(step_sizes))
    index = 0
    steps_view = memoryview(step_sizes)
    while index < len(steps_view):
        visited[index] = 1
        index += steps_view[index]
    return np.flatnonzero(visited)
