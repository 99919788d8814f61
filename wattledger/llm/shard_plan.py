"""Assignment of source blocks to output shard slots. Any task can compute any shard independently."""

import math

import numpy as np
import pyarrow as pa

from wattledger.llm.arrays import concat_ranges
from wattledger.llm.hashing import combine_hashes

SLOT_SCHEMA = "shard long, slot long, stream long, epoch long, block long, length long"

# Maximum number of shards per sampling run. Each run is allocated an equal share of every source's blocks.
_RUN_SHARDS = 64
_FEISTEL_ROUNDS = 6


class ShardPlan:
    """Plan for sampling ``quotas`` words from streams of ``sizes`` words, up to about ``shard_blocks`` blocks per shard."""

    def __init__(
        self,
        sizes: np.ndarray,
        quotas: np.ndarray,
        block_words: int,
        shard_blocks: int,
        seed: int,
    ):
        self.sizes = sizes
        self.quotas = quotas
        self.block_words = block_words
        self.seed = seed
        self.blocks_per_epoch = -(-sizes // block_words)
        epochs, remainder = np.divmod(quotas, np.maximum(sizes, 1))
        self.draws = epochs * self.blocks_per_epoch - (-remainder // block_words)
        min_shards = max(1, math.ceil(self.draws.sum() / shard_blocks))
        self.runs = math.ceil(min_shards / _RUN_SHARDS)
        self.run_shards = math.ceil(min_shards / self.runs)
        self.shards = self.runs * self.run_shards

    def slots(self, shard: int) -> pa.RecordBatch:
        """Return a shard's slots, each with its assigned ``stream`` and ``block`` and the ``length`` to read."""
        consumed, counts = self.source_counts(shard)
        stream = np.repeat(np.arange(len(counts)), counts)
        epoch, position = np.divmod(
            concat_ranges(consumed, counts), self.blocks_per_epoch[stream]
        )
        size = self.sizes[stream]
        remaining = (
            np.minimum(size, self.quotas[stream] - epoch * size)
            - position * self.block_words
        )

        # A stream's trailing partial block stays last in every epoch so that word quotas can be met exactly.
        full_blocks = size // self.block_words
        keys = combine_hashes(combine_hashes(self.seed, stream), epoch)
        block = position.copy()
        is_full = position < full_blocks
        block[is_full] = permute(position[is_full], full_blocks[is_full], keys[is_full])
        return pa.record_batch(
            {
                "shard": np.full(len(stream), shard),
                "slot": np.argsort(combine_hashes(keys, position), kind="stable"),
                "stream": stream,
                "epoch": epoch,
                "block": block,
                "length": np.minimum(remaining, self.block_words),
            }
        )

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source slot counts for all earlier shards combined and for this shard.

        Multinomial probabilities are proportional to each source's remaining quota in the run, and excess slots are
        resampled. Shards therefore vary like independent samples, but every source meets its quota exactly.
        """
        run, shard_in_run = divmod(shard, self.run_shards)
        consumed = self.draws * run // self.runs
        target = self.draws * (run + 1) // self.runs
        rng = np.random.default_rng(combine_hashes(self.seed, run))
        counts = np.zeros_like(consumed)
        for remaining_shards in range(
            self.run_shards, self.run_shards - shard_in_run - 1, -1
        ):
            consumed, counts = consumed + counts, np.zeros_like(consumed)
            shard_size = (target - consumed).sum() // remaining_shards
            while unassigned := shard_size - counts.sum():
                remaining = target - consumed - counts
                counts += np.minimum(
                    rng.multinomial(unassigned, remaining / remaining.sum()), remaining
                )
        return consumed, counts


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` selected by its key.

    Uses a Feistel network over the next larger perfect square, with cycle walking for out-of-range results.
    """
    radices = np.sqrt(sizes).astype(np.uint64) + 1
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        radix = radices[pending]
        high, low = np.divmod(permuted[pending], radix)
        for round_idx in range(_FEISTEL_ROUNDS):
            high, low = (
                low,
                (
                    high
                    + combine_hashes(combine_hashes(keys[pending], round_idx), low)
                    % radix
                )
                % radix,
            )
        permuted[pending] = high * radix + low
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.astype(np.int64)
