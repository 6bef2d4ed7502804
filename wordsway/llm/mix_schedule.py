"""Assign a source block to each slot of a mixture. Any task can compute any shard independently."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from wordsway.llm.arrays import concat_ranges, hash_int64

SLOT_COLUMNS = "shard long, slot long, source_no long, block long"
_FEISTEL_ROUNDS = 6


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: int, max_passes: int
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over ``max_passes`` per source."""
    targets = [Fraction(0)] * len(sizes)
    positive_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight > 0
    }
    remaining = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        share = remaining * positive_weights[source] / remaining_weight
        targets[source] = min(share, Fraction(max_passes * sizes[source]))
        remaining = remaining - targets[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map ``index`` through the pseudorandom permutation of ``range(size)`` defined by ``key``.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range values.
    No lookup table is stored, regardless of the size of the range.
    """
    half_bits = ((np.frexp(size)[1] + 1) // 2).astype(np.uint64)
    result = index.astype(np.uint64)
    pending = np.arange(len(index))
    while len(pending):
        shift = half_bits[pending]
        round_key = key[pending]
        mask = (np.uint64(1) << shift) - np.uint64(1)
        left = result[pending] >> shift
        right = result[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            round_key = hash_int64(round_key)
            left, right = right, left ^ (hash_int64(right ^ round_key) & mask)
        result[pending] = left << shift | right
        pending = pending[result[pending].astype(np.int64) >= size[pending]]
    return result.astype(np.int64)


def _sample_capped_multinomial(
    rng: np.random.Generator, num_slots: int, quotas: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts proportional to ``quotas``, resampling draws that exceed a quota."""
    counts = np.zeros_like(quotas)
    while remaining := num_slots - counts.sum():
        capacity = quotas - counts
        counts += np.minimum(
            rng.multinomial(remaining, capacity / capacity.sum()), capacity
        )
    return counts


@dataclass(frozen=True)
class MixSchedule:
    """A schedule for sampling ``quotas`` blocks from sources containing ``sizes`` words."""

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @classmethod
    def for_targets(
        cls,
        sizes: Sequence[int],
        targets: Sequence[Fraction],
        block_words: int,
        *args: int,
    ) -> MixSchedule:
        """Build a schedule of full passes per source, rounding the rest to the nearest block."""
        quotas = []
        for size, target in zip(sizes, targets):
            passes, remainder = divmod(target, max(size, 1))
            quotas.append(
                passes * -(-size // block_words) + round(remainder / block_words)
            )
        return cls(
            np.array(sizes, np.int64), np.array(quotas, np.int64), block_words, *args
        )

    @property
    def shards(self) -> int:
        """The number of shards in the mixture. Only the last one may be partial."""
        return -(-int(self.quotas.sum()) // self.shard_blocks)

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source block counts for all preceding shards and for this shard.

        The shard range is bisected repeatedly, and a seeded multinomial draw splits the quotas
        between the halves, so the counts across all shards sum exactly to the quotas.
        """
        start, stop = 0, self.shards
        offsets = np.zeros_like(self.quotas)
        counts = self.quotas
        while stop - start > 1:
            middle = (start + stop) // 2
            rng = np.random.default_rng([self.seed, start, stop])
            left_counts = _sample_capped_multinomial(
                rng, (middle - start) * self.shard_blocks, counts
            )
            if shard < middle:
                stop, counts = middle, left_counts
            else:
                start = middle
                offsets = offsets + left_counts
                counts = counts - left_counts
        return offsets, counts

    def _blocks(self, sources: np.ndarray, draw_indices: np.ndarray) -> np.ndarray:
        """Map draws to blocks. Each pass reshuffles the full blocks; any partial block is last."""
        sizes = self.sizes[sources]
        passes, blocks = np.divmod(draw_indices, -(-sizes // self.block_words))
        keys = hash_int64(
            hash_int64(sources + (self.seed << 32)) ^ passes.astype(np.uint64)
        )
        num_full_blocks = sizes // self.block_words
        is_full = blocks < num_full_blocks
        blocks[is_full] = permute(
            blocks[is_full], num_full_blocks[is_full], keys[is_full]
        )
        return blocks

    def fill_shards(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a ``SLOT_COLUMNS`` batch for each shard number in ``batches``."""
        for shard in (
            shard_id for batch in batches for shard_id in batch[0].to_pylist()
        ):
            offsets, counts = self.source_counts(shard)
            sources = np.repeat(np.arange(len(counts)), counts)
            rng = np.random.default_rng([self.seed, shard, shard + 1])
            yield pa.record_batch(
                {
                    "shard": np.full(len(sources), shard),
                    "slot": rng.permutation(len(sources)),
                    "source_no": sources,
                    "block": self._blocks(sources, concat_ranges(offsets, counts)),
                }
            )
