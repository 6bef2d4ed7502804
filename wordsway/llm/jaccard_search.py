"""The parameters of :mod:`wordsway.llm.jaccard_join`, and the work inside its tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wordsway.llm.arrays import (
    concat_ranges,
    find_run_starts,
    counts_to_offsets,
    align_batches_to_groups,
)
from wordsway.llm.components import find_local_roots
from wordsway.llm.lsh_forest import LSHForest
from wordsway.llm.shingles import exact_overlaps, shingle_hashes

TILE_KEY = ["family", "low", "high"]
LINK_RESULT_COLUMNS = ["vertex", "parent", "linked_docs", "linked_texts", "lone_links"]


@dataclass(frozen=True)
class JaccardSearch:
    """Similarity threshold, recall targets and block size limits for the Jaccard join.

    ``link_recall`` is the minimum probability of finding any given link, and sets the initial
    prefix length. The prefix is then shortened until measured recall reaches ``target_recall``. A
    low ``link_recall`` generates fewer candidates when most links are well above the threshold, but
    requires extra passes otherwise.
    """

    threshold: float = 0.8
    link_recall: float = 0.99999
    target_recall: float = 0.99999
    forest: LSHForest = LSHForest()
    block_texts: int = 512
    block_shingles: int = 256 * 1024

    def prefixes(self) -> list[int]:
        """Return the prefix lengths that meet ``link_recall`` at the threshold, longest first."""
        lengths = range(self.forest.depth, 0, -1)
        eligible = [
            n
            for n in lengths
            if self.forest.recall(self.threshold, n) >= self.link_recall
        ]
        if not eligible:
            raise ValueError(
                "The forest has too few trees for this threshold and recall"
            )
        return eligible

    def measured_recall(
        self, num_links: int, single_tree_links: int, prefix: int
    ) -> float:
        """Estimate recall by capture-recapture, inferring misses from links only one tree found."""
        collision_prob = self.threshold**prefix
        missed = (
            single_tree_links
            * (1 - collision_prob)
            / (collision_prob * self.forest.trees)
        )
        return num_links / (num_links + missed) if num_links else 1.0

    def count_shingles(self, block: pa.Table) -> pa.Table:
        """Return one row for the family with the block's shingle document frequencies above 1."""
        hashes, counts = np.unique(
            self._distinct_shingles(block)[0], return_counts=True
        )
        packed = np.stack([hashes, counts.astype(np.uint64)])[:, counts > 1].tobytes()
        return (
            block.select(["family", "blocks"])
            .slice(0, 1)
            .append_column("common", [[packed]])
        )

    def rarest_shingles(self, block: pa.Table, shingle_counts: pa.Table) -> pa.Table:
        """Select enough of each text's rarest shingles that any two linked texts must share one.

        Prefix filtering (Chaudhuri et al., 2006) works with any order that is consistent across
        the family, so the frequencies from :meth:`count_shingles` on a single block are sufficient.
        """
        if not block.num_rows:
            return block.select(["vertex", "block"]).append_column(
                "node", block["vertex"]
            )
        hashes, row_indices = self._distinct_shingles(block)
        packed = b"".join(shingle_counts["common"].to_pylist())
        common_hashes, counts = np.frombuffer(packed, np.uint64).reshape(2, -1)
        frequency = np.zeros_like(hashes)
        is_common = np.isin(hashes, common_hashes)
        frequency[is_common] = counts[np.searchsorted(common_hashes, hashes[is_common])]
        sizes = np.bincount(row_indices)
        threshold = self._exact_threshold()
        max_unmatched = (
            sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        rarest = np.lexsort((hashes, frequency, row_indices))[
            concat_ranges(counts_to_offsets(sizes), max_unmatched + 1)
        ]
        nodes = pa.array(hashes[rarest].view(np.int64) ^ block["family"][0].as_py())
        return (
            block.select(["vertex", "block"])
            .take(row_indices[rarest])
            .append_column("node", nodes)
        )

    def verify(
        self, batches: Iterable[pa.RecordBatch], prefix: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``LINK_RESULT_COLUMNS`` per tile and linked vertex. Input must be sorted by tile."""
        for batch, bounds in align_batches_to_groups(batches, TILE_KEY):
            tiles = (
                batch.slice(start, stop - start) for start, stop in pairwise(bounds)
            )
            link_results = np.hstack(
                [self._verify_tile(tile, prefix) for tile in tiles]
            )
            yield pa.record_batch(list(link_results), names=LINK_RESULT_COLUMNS)

    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def _distinct_shingles(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, counts = shingle_hashes(
            block["text"].combine_chunks(), self.forest.shingle_words
        )
        row_indices = np.repeat(np.arange(block.num_rows), counts)
        order = np.lexsort((hashes, row_indices))
        distinct = order[find_run_starts(row_indices, hashes[order])]
        return hashes[distinct], row_indices[distinct]

    def _verify_tile(self, tile: pa.RecordBatch, prefix: int) -> np.ndarray:
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        blocks = tile["block"].to_numpy()
        left = np.flatnonzero(blocks == low)
        right = np.flatnonzero(blocks == high)
        nodes = self.forest.trie_nodes(tile["signature"], prefix)
        matching_trees = (nodes[left, None] == nodes[right]).sum(axis=2)
        if low == high:
            matching_trees = np.triu(matching_trees, 1)

        intersection, union = exact_overlaps(
            tile["text"], self.forest.shingle_words, left, right
        )
        threshold = self._exact_threshold()
        is_similar = intersection * threshold.denominator >= union * threshold.numerator
        rows, columns = np.nonzero(is_similar & (matching_trees > 0))
        src, dst = left[rows], right[columns]

        endpoints = np.concatenate([src, dst])
        num_rows = tile.num_rows
        neighbour_copies = tile["copies"].to_numpy()[np.concatenate([dst, src])]
        is_single_tree = np.tile(matching_trees[rows, columns] == 1, 2)
        vertices = tile["vertex"].to_numpy()
        link_counts = [
            np.bincount(endpoints, weights, num_rows).astype(np.int64)
            for weights in (neighbour_copies, None, is_single_tree)
        ]
        return np.stack(
            [vertices, vertices[find_local_roots(num_rows, src, dst)], *link_counts]
        )[:, link_counts[1] > 0]
