"""Per-task class counts for the candidate splits at each level of forest training.

Posts are packed into blocks once, so each level sends Python a few arrays instead of individual
rows. Bitsets locate a post's node in each tree, and only that node's candidates are evaluated.
This takes at most one lookup per term and tree, regardless of the number of nodes in the level.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from wordsway.models.tree_arrays import (
    InvertedIndex,
    BatchSlicer,
    bootstrap_copies,
    expand_repeats,
)

# Pickle this module with the task closure, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = "block binary"
COUNTS_SCHEMA = "node int, neg_rows bigint, pos_rows bigint, term int, at_least bigint, neg bigint, pos bigint"
# A post's node index within a group must fit in one byte.
NODES_PER_GROUP = 255
# Each post needs one bit per split, so blocks are processed in chunks for large forests.
_BITS_PER_PART = 2**29
_TARGET_BATCH_BYTES = 32 * 1024**2
_COUNTS_PER_BATCH = 200_000


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches to amortize per-tree overhead across more posts."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _TARGET_BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def pack_blocks(
    batches: Iterable[pa.RecordBatch], idf: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Serialize rows of ``key_hash, label, vector`` into blocks of at most a few megabytes.

    Drops terms indexed beyond ``idf`` and terms with zero IDF, whose TF-IDF is always zero.
    """
    inverse_idf = np.append(np.divide(1, idf, out=np.zeros(len(idf)), where=idf > 0), 0)
    for coalesced in _coalesce_batches(batches):
        width = (
            coalesced["vector"].field("indices").flatten().to_numpy().max(initial=0) + 1
        )
        for batch, features in BatchSlicer(1, np.ones(width)).cut([coalesced]):
            tf = np.rint(features.value * inverse_idf.take(features.term, mode="clip"))
            nonzero = np.flatnonzero(tf)
            sizes = np.bincount(features.post[nonzero], minlength=features.posts)
            buffer = io.BytesIO()
            np.save(buffer, batch["key_hash"].to_numpy())
            for values in (
                batch["label"].to_numpy(),
                sizes,
                features.term[nonzero],
                tf[nonzero],
            ):
                np.save(
                    buffer,
                    values.astype(np.min_scalar_type(int(values.max(initial=0)))),
                )
            yield pa.record_batch({"block": [buffer.getvalue()]})


class Block(NamedTuple):
    """Sparse term counts for a batch of posts.

    ``sizes`` is the number of entries per post. Each entry has a ``term`` index and its
    frequency, ``times``.
    """

    key_hash: np.ndarray
    label: np.ndarray
    sizes: np.ndarray
    term: np.ndarray
    times: np.ndarray

    def parts(self, max_posts: int) -> Iterator[Block]:
        """Split the block into evenly sized chunks of at most ``max_posts`` posts."""
        num_chunks = -(-len(self.sizes) // max_posts)
        offsets = np.arange(1, num_chunks) * len(self.sizes) // num_chunks
        entry_offsets = np.cumsum(self.sizes, dtype=np.int64)[offsets - 1]
        by_post = [
            np.split(values, offsets)
            for values in (self.key_hash, self.label, self.sizes)
        ]
        by_entry = [
            np.split(values, entry_offsets) for values in (self.term, self.times)
        ]
        return map(Block, *by_post, *by_entry)


def unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize the blocks produced by :func:`pack_blocks`."""
    for batch in batches:
        for block in batch["block"]:
            buffer = io.BytesIO(block.as_py())
            yield Block(*[np.load(buffer) for _ in Block._fields])


class _IndexedBlock:
    """A block whose entries are indexed by both post and term."""

    def __init__(self, block: Block, width: int) -> None:
        self.posts = len(block.sizes)
        self.sizes = block.sizes.astype(np.int64)
        self.ends = np.cumsum(self.sizes)
        self.term, self.times = block.term, block.times
        order = np.argsort(block.term, kind="stable")
        self._holders = np.repeat(np.arange(self.posts), self.sizes)[order]
        self._times_held = block.times[order]
        self._holder_counts = np.bincount(block.term, minlength=width)
        self._holder_ends = np.cumsum(self._holder_counts)

    def holders_of(
        self, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the terms' postings as arrays of (index into ``terms``, post, term frequency)."""
        term_idx, entry_idx = _expand_ranges(
            self._holder_ends[terms], self._holder_counts[terms]
        )
        return term_idx, self._holders[entry_idx], self._times_held[entry_idx]

    def passing(self, terms: np.ndarray, at_least: np.ndarray) -> np.ndarray:
        """Return one uint64-packed bitset per split, marking the posts that meet its threshold."""
        split, post, tf = self.holders_of(terms)
        bitsets = np.zeros((len(terms), 8 * (self.posts // 64 + 1)), np.uint8)
        bit_mask = (tf >= at_least[split]) * np.uint8(128) >> (post & 7).astype(
            np.uint8
        )
        np.add.at(bitsets.ravel(), split * bitsets.shape[1] + (post >> 3), bit_mask)
        return bitsets.view(np.uint64)

    def entries_of(self, posts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the posts' entries as arrays of (index into ``posts``, entry index)."""
        return _expand_ranges(self.ends[posts], self.sizes[posts])


def _expand_ranges(
    ends: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the ranges ``[end - size, end)`` into arrays of (range index, value)."""
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return range_idx, np.arange(len(range_idx)) + (ends - np.cumsum(sizes))[range_idx]


class TreeLevel(NamedTuple):
    """Nodes at one depth: each node's ``parent`` in the previous level, ``split`` and branch."""

    parent: np.ndarray
    split: np.ndarray
    is_left: np.ndarray


class NodeGroup(NamedTuple):
    """A slice (``part``) of one tree's open nodes and the levels (``steps``) leading to them."""

    tree_no: int
    part: slice
    steps: list[TreeLevel]

    def places(self, right_bitsets: np.ndarray, posts: int) -> np.ndarray:
        """Return each post's 1-based node index within the group, or 0 if outside the group."""
        all_ones = ~np.uint64(0)
        node_bitsets = np.full((1, right_bitsets.shape[1]), all_ones)
        for level in self.steps:
            child_bitsets = right_bitsets[level.split]
            child_bitsets ^= level.is_left[:, None] * all_ones
            child_bitsets &= node_bitsets[level.parent]
            node_bitsets = child_bitsets
        node_indices = np.arange(1, len(node_bitsets) + 1)
        node_by_post = np.zeros(posts, np.uint8)
        for bit in reversed(range(len(node_bitsets).bit_length())):
            has_bit = np.bitwise_or.reduce(node_bitsets[node_indices >> bit & 1 == 1])
            node_by_post += node_by_post + np.unpackbits(
                has_bit.view(np.uint8), count=posts
            )
        return node_by_post


class LevelCounter(NamedTuple):
    """Counts the posts routed right by each candidate split of a set of open nodes.

    Each of the ``open_nodes`` has its class counts and a row of ``candidates``. ``split_terms`` and
    ``split_at_least`` define the distinct splits already chosen for their ancestors.
    """

    width: int
    groups: list[NodeGroup]
    open_nodes: np.ndarray
    neg_rows: np.ndarray
    pos_rows: np.ndarray
    candidates: np.ndarray
    split_terms: np.ndarray
    split_at_least: np.ndarray

    def passed_tests(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial class counts for batches of blocks, in ``COUNTS_SCHEMA``.

        Counts for ``at_least == 1`` are aggregated per task. Higher thresholds are met less often
        and are aggregated per block.
        """
        totals = np.zeros(2 * self.candidates.size, np.int64)
        max_posts = _BITS_PER_PART // max(1, len(self.split_terms))
        for chunk in (
            part for block in unpack_blocks(batches) for part in block.parts(max_posts)
        ):
            repeats = []
            for group, split, post, tf in self._matches(
                _IndexedBlock(chunk, self.width)
            ):
                weights = bootstrap_copies(
                    chunk.key_hash[post], np.array([group.tree_no])
                )
                bins = (
                    2 * (split + group.part.start * self.candidates.shape[1])
                    + chunk.label[post]
                )
                np.add.at(totals, bins, weights)
                repeated = np.flatnonzero((tf > 1) & (weights > 0))
                repeats.append(
                    (bins[repeated], weights[repeated], tf[repeated].astype(np.int64))
                )
            bins, weights, tf = map(np.concatenate, zip(*repeats, strict=True))
            match_idx, repeat_idx = expand_repeats(tf - 1)
            repeat_splits = (
                bins[match_idx] // 2 + (repeat_idx + 1) * self.candidates.size
            )
            split_ids, row_idx = np.unique(repeat_splits, return_inverse=True)
            counts = np.zeros(2 * len(split_ids), np.int64)
            np.add.at(counts, 2 * row_idx + bins[match_idx] % 2, weights[match_idx])
            yield from self._rows(split_ids, counts.reshape(-1, 2))
        split_ids = np.flatnonzero(totals[::2] + totals[1::2])
        yield from self._rows(split_ids, totals.reshape(-1, 2)[split_ids])

    def _matches(self, block: _IndexedBlock) -> Iterator[tuple]:
        """Yield (group, candidate indices, posts, frequencies) for each node's candidate terms.

        One node per tree usually contains most posts, so its candidates are looked up in the
        inverted index. Only the remaining posts need a lookup for each of their terms.
        """
        right_bitsets = block.passing(self.split_terms, self.split_at_least)
        subset_size = self.candidates.shape[1]
        max_group_size = max(
            group.part.stop - group.part.start for group in self.groups
        )
        # Maps (node index, term) to a 1-based candidate index, or 0 if the term isn't a candidate.
        lookup = np.zeros(
            (max_group_size + 1) * self.width, np.min_scalar_type(subset_size)
        )
        for group in self.groups:
            node_by_post = group.places(right_bitsets, block.posts)
            candidates = self.candidates[group.part]
            largest = int(
                np.argmax(self.neg_rows[group.part] + self.pos_rows[group.part])
            )
            column, post, tf = block.holders_of(candidates[largest])
            in_node = np.flatnonzero(node_by_post[post] == largest + 1)
            yield group, largest * subset_size + column[in_node], post[in_node], tf[
                in_node
            ]

            remaining = np.flatnonzero(
                (node_by_post != 0) & (node_by_post != largest + 1)
            )
            node, (row_idx, entry) = node_by_post[remaining].astype(
                np.int64
            ), block.entries_of(remaining)
            lookup_keys = (
                np.arange(1, len(candidates) + 1)[:, None] * self.width + candidates
            )
            lookup[lookup_keys] = np.arange(1, subset_size + 1, dtype=lookup.dtype)
            candidate_idx = lookup.take(
                (node * self.width).take(row_idx) + block.term.take(entry)
            )
            lookup[lookup_keys] = 0
            match_idx = np.flatnonzero(candidate_idx != 0)
            split = (
                (node[row_idx[match_idx]] - 1) * subset_size
                + candidate_idx[match_idx]
                - 1
            )
            yield group, split, remaining[row_idx[match_idx]], block.times[
                entry[match_idx]
            ]

    def _rows(self, tests: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Decode the split IDs in ``tests`` and yield their counts as record batches.

        Each ID is ``(at_least - 1) * candidates.size + candidate_idx``.
        """
        for start in range(0, len(tests), _COUNTS_PER_BATCH):
            span = slice(start, start + _COUNTS_PER_BATCH)
            threshold_idx, candidate_idx = np.divmod(tests[span], self.candidates.size)
            node = candidate_idx // self.candidates.shape[1]
            yield pa.record_batch(
                {
                    "node": self.open_nodes[node],
                    "neg_rows": self.neg_rows[node],
                    "pos_rows": self.pos_rows[node],
                    "term": self.candidates.ravel()[candidate_idx],
                    "at_least": threshold_idx + 1,
                    "neg": counts[span, 0],
                    "pos": counts[span, 1],
                }
            )
