"""Token counting under a unigram model, without materialising the tokens.

Each task builds a trie from the distinct pre-tokens in a batch of texts and runs the Viterbi forward pass over it,
visiting each shared prefix once. The terminal nodes then hold each pre-token's token count, and these are summed per
text. No shuffle is needed: a corpus-wide trie would save little computation and require a word-level join.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattledger.llm.batches import map_texts
from wattledger.llm.lattice import PrefixLattice
from wattledger.llm.pieces import Vocabulary

# Costs are negative log probabilities in units of 1e-6. In the trie, cost and token count are packed into one
# integer, with the count in the low _COUNT_BITS bits.
_SCORE_UNIT, _COUNT_BITS = 1e-6, 16


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_pretokens``, and the most likely segmentation's ``n_tokens`` and ``log_prob`` per row.

    Ties are broken by fewest tokens. Null or empty texts get 0 for all three metrics, and long texts are not
    truncated. Duplicate rows and rows with a null id each produce an output row, and extra input columns are
    ignored.
    """
    piece_costs = np.round(-vocabulary.log_probs / _SCORE_UNIT).astype(np.int64)

    def count_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        pretokens = vocabulary.pretokenize(texts)
        lattice = PrefixLattice(pretokens.distinct, vocabulary)
        costs, token_counts = (
            np.bincount(
                pretokens.rows,
                node_values[lattice.terminals][pretokens.ids],
                len(texts),
            ).astype(np.int64)
            for node_values in _best_paths(lattice, piece_costs)
        )
        return {
            "n_pretokens": pretokens.counts,
            "n_tokens": token_counts,
            "log_prob": -costs * _SCORE_UNIT,
        }

    return map_texts(
        docs, count_batch, "n_pretokens long, n_tokens long, log_prob double"
    )


def _best_paths(
    lattice: PrefixLattice, piece_costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cost and token count of the lowest-cost path to each node."""
    packed_costs = (piece_costs << _COUNT_BITS) + 1
    forward = np.zeros(lattice.nodes, np.int64)
    for nodes, edges, starts in lattice.depths():
        forward[nodes] = np.minimum.reduceat(
            forward[lattice.origin[edges]] + packed_costs[lattice.piece[edges]], starts
        )
    best = np.divmod(forward, 1 << _COUNT_BITS)
    costs, token_counts, step_costs = map(memoryview, (*best, piece_costs))
    for node, edges in lattice.tails():
        paths = [
            (costs[origin] + step_costs[piece], token_counts[origin] + 1)
            for origin, piece in edges
        ]
        costs[node], token_counts[node] = min(paths)
    return best
