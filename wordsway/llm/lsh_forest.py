"""A MinHash LSH forest (Bawa et al., 2005): each tree is a prefix trie of MinHash labels."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wordsway.llm.arrays import (
    get_bytes_and_offsets,
    hash_int64,
    split_batches,
    counts_to_offsets,
)
from wordsway.llm.shingles import shingle_hashes

SYMBOL_DTYPE = np.dtype(">u2")
_SLICE_BYTES = 512 * 1024


@dataclass(frozen=True)
class LSHForest:
    """Hashes a text's word shingles into ``trees`` labels of ``depth`` MinHash symbols each."""

    trees: int = 32
    depth: int = 8
    shingle_words: int = 5
    seed: int = 42

    def recall(self, similarity: float, prefix: int) -> float:
        """Return the probability that texts this similar share ``prefix`` symbols in some tree."""
        return 1 - (1 - similarity**prefix) ** self.trees

    def sign(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with ``n_shingles`` and ``signature`` (all labels packed as bytes)."""
        rng = np.random.default_rng(self.seed)
        multipliers = (
            rng.integers(2**32, size=self.trees * self.depth, dtype=np.uint32) | 1
        )
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            hashes, counts = shingle_hashes(batch["text"], self.shingle_words)
            odd_hashes, offsets = hashes.astype(np.uint32) | 1, counts_to_offsets(
                counts
            )
            minhashes = np.stack(
                [np.minimum.reduceat(odd_hashes * m, offsets) for m in multipliers],
                axis=1,
            )
            signatures = [
                row.tobytes() for row in hash_int64(minhashes).astype(SYMBOL_DTYPE)
            ]
            yield (
                batch.drop_columns("text")
                .append_column("n_shingles", pa.array(counts))
                .append_column("signature", pa.array(signatures, pa.binary()))
            )

    def trie_nodes(self, signatures: pa.Array, prefix: int) -> np.ndarray:
        """Return the id of the trie node at depth ``prefix`` for each signature and tree.

        A trie is represented by its sorted labels, so the leaves under any node are contiguous.
        """
        labels = (
            get_bytes_and_offsets(signatures)[0]
            .view(SYMBOL_DTYPE)
            .reshape(-1, self.trees, self.depth)
        )
        order = np.argsort(
            labels.view(f"S{self.depth * SYMBOL_DTYPE.itemsize}"), axis=0
        )
        sorted_prefixes = np.take_along_axis(labels[:, :, :prefix], order, axis=0)
        is_new_node = (sorted_prefixes[1:] != sorted_prefixes[:-1]).any(axis=2)
        nodes = np.zeros(labels.shape[:2], np.int32)
        np.put_along_axis(
            nodes, order[1:, :, 0], np.cumsum(is_new_node, axis=0), axis=0
        )
        return nodes
