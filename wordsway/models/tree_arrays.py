"""Vectorized NumPy routines for forest training and inference on Arrow batches.

A post contains only a few of the terms that a forest splits on, so these routines join its
terms to the matching split nodes instead of visiting every node.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from wordsway.functions.sampling import POISSON_CDF

# Pickle this module with task closures, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELLS_PER_SLICE = 500_000


def expand_repeats(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's zero-based offset."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


class SparseFeatures(NamedTuple):
    """A sparse matrix in COO format, with ``posts`` rows and one entry per stored (post, term)."""

    posts: int
    post: np.ndarray
    term: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, vectors: pa.StructArray) -> SparseFeatures:
        """Flatten sparse vectors given as structs of ``indices`` and ``values``."""
        indices = vectors.field("indices")
        values = vectors.field("values").flatten().to_numpy()
        post_idx = np.repeat(
            np.arange(len(vectors)), indices.value_lengths().to_numpy()
        )
        return cls(len(vectors), post_idx, indices.flatten().to_numpy(), values)


class BatchSlicer(NamedTuple):
    """Splits Arrow batches to keep intermediate arrays small regardless of text length.

    Each post needs ``cells_per_post`` array elements, plus ``cells_per_term`` for each term.
    """

    cells_per_post: int
    cells_per_term: np.ndarray

    def cut(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, SparseFeatures]]:
        """Yield each batch slice with the sparse features from its ``vector`` column."""
        for batch in batches:
            features = SparseFeatures.of(batch["vector"])
            cells = np.bincount(
                features.post, self.cells_per_term[features.term], features.posts
            )
            slice_ids = np.cumsum(cells + self.cells_per_post) // _CELLS_PER_SLICE
            _, starts, sizes = np.unique(
                slice_ids, return_index=True, return_counts=True
            )
            for batch_slice in map(batch.slice, starts, sizes):
                yield batch_slice, SparseFeatures.of(batch_slice["vector"])


class InvertedIndex(NamedTuple):
    """Maps each term to the items that reference it. Items with term -1 are excluded."""

    items: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, num_terms: int) -> InvertedIndex:
        """Index items by their term indices, which must be less than ``num_terms``."""
        items = np.argsort(terms, kind="stable")[np.count_nonzero(terms < 0) :]
        return cls(
            items,
            np.searchsorted(terms[items], np.arange(num_terms + 1)).astype(np.int32),
        )

    def sizes(self) -> np.ndarray:
        """Return the number of items per term."""
        return np.diff(self.starts)

    def join(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inner join on term, returning the position in ``terms`` and the item for each match."""
        starts = self.starts[terms]
        entry, offset = expand_repeats(self.starts[terms + 1] - starts)
        return entry, self.items[starts[entry] + offset]


class TreeTraverser(NamedTuple):
    """Traverses all trees at once for a batch of posts. The arrays are indexed by node.

    ``idle_leaf`` holds each node's default leaf, the one an all-zero vector reaches. A post starts
    with the root's default leaf and switches to a child's whenever one of its terms selects the
    non-default branch. ``levels`` indexes the internal nodes at each depth by term, and
    ``idle_levels`` indexes only those on the default path from the root.
    """

    roots: np.ndarray
    levels: list[InvertedIndex]
    idle_levels: list[InvertedIndex]
    tree: np.ndarray
    term: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    idle_leaf: np.ndarray
    share: np.ndarray

    def _child(self, node: np.ndarray, value: np.ndarray | float) -> np.ndarray:
        return np.where(
            value <= self.threshold[node], self.left[node], self.right[node]
        )

    def _walk(self, features: SparseFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaves, and (entry, node, child) for each visited split on a post's terms."""
        leaves = np.tile(self.idle_leaf[self.roots], features.posts)
        steps = [np.empty((3, 0), np.int64)]
        for level in self.levels:
            entry, node = level.join(features.term)
            path = features.post[entry] * len(self.roots) + self.tree[node]
            on_path = np.flatnonzero(leaves[path] == self.idle_leaf[node])
            entry, node = entry[on_path], node[on_path]
            child = self._child(node, features.value[entry])
            leaves[path[on_path]] = self.idle_leaf[child]
            steps.append((entry, node, child))
        return leaves.reshape(features.posts, len(self.roots)), np.hstack(steps)

    def leaves(self, features: SparseFeatures) -> np.ndarray:
        """Return the leaf indices as an array of shape (posts, trees).

        Only paths that diverge from the default path are followed, one node at a time. This skips
        the many unvisited nodes in a large forest that also split on a post's terms.
        """
        num_trees = len(self.roots)
        entry_keys = features.post << 32 | features.term
        leaves = np.tile(self.idle_leaf[self.roots], features.posts)
        path = node = np.empty(0, np.int64)
        for level in self.idle_levels:
            internal = np.flatnonzero(self.term[node] >= 0)
            path, node = path[internal], node[internal]
            keys = path // num_trees << 32 | self.term[node]
            idx = np.searchsorted(entry_keys[:-1], keys)
            node = self._child(
                node, np.where(entry_keys[idx] == keys, features.value[idx], 0.0)
            )

            entry, split = level.join(features.term)
            matched = features.post[entry] * num_trees + self.tree[split]
            child = self._child(split, features.value[entry])
            default = self.idle_leaf[split]
            diverged = np.flatnonzero(
                (leaves[matched] == default) & (self.idle_leaf[child] != default)
            )
            path = np.append(path, matched[diverged])
            node = np.append(node, child[diverged])
            leaves[path] = self.idle_leaf[node]
        return leaves.reshape(features.posts, num_trees)

    def probability(self, leaves: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of leaves, averaged over trees."""
        return self.share[leaves].mean(axis=1)

    def path_credits(self, features: SparseFeatures) -> dict[str, np.ndarray]:
        """For each entry, count visited splits on its term and sum their probability changes."""
        entry, node, child = self._walk(features)[1]
        deltas = np.bincount(
            entry, self.share[child] - self.share[node], len(features.term)
        )
        split_counts = np.bincount(entry, minlength=len(features.term))
        return {
            "tests": split_counts.astype(np.int32),
            "path_credit": deltas / len(self.roots),
        }

    def removals(self, features: SparseFeatures) -> dict[str, np.ndarray]:
        """For each entry, return its post's probability with and without the term (ablation).

        Only paths that split on the term are traversed again, starting at the first such split.
        """
        leaves, (entry, node, _) = self._walk(features)
        first_split = np.unique(
            entry * len(self.roots) + self.tree[node], return_index=True
        )[1]
        entry = entry[first_split]
        node = node[first_split]
        entry_keys = features.post << 32 | features.term
        while len(internal := np.flatnonzero(self.term[node] >= 0)):
            keys = features.post[entry[internal]] << 32 | self.term[node[internal]]
            idx = np.searchsorted(entry_keys, keys) % len(entry_keys)
            present = (entry_keys[idx] == keys) & (idx != entry[internal])
            node[internal] = self._child(
                node[internal], np.where(present, features.value[idx], 0.0)
            )
        ablated_leaves = leaves[features.post]
        ablated_leaves[entry, self.tree[node]] = node
        return {
            "probability": self.probability(leaves)[features.post],
            "probability_without": self.probability(ablated_leaves),
        }

    def _reachable(self, features: SparseFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return every leaf reachable with a subset of a post's terms, and its path's decisions.

        A path branches where a term first affects a split. Its row of decisions has one element
        per level: the one-based entry index, positive if the term was included at that level and
        negative if it was excluded.
        """
        leaf_keys = (
            np.arange(features.posts)[:, None] << 32 | self.idle_leaf[self.roots]
        ).ravel()
        decisions = np.zeros((len(leaf_keys), len(self.levels)), np.int32)
        for depth, level in enumerate(self.levels):
            entry, node = level.join(features.term)
            child = self._child(node, features.value[entry])
            prefix = features.post[entry] << 32
            default_keys = prefix | self.idle_leaf[node]
            child_keys = prefix | self.idle_leaf[child]
            diverged = np.flatnonzero(default_keys != child_keys)
            idx = (
                pc.index_in(leaf_keys, pa.array(default_keys[diverged]))
                .fill_null(-1)
                .to_numpy()
            )
            path = np.flatnonzero(idx >= 0)
            entry_id = entry[diverged[idx[path]]] + 1
            child_keys = child_keys[diverged[idx[path]]]

            history = decisions[path]
            is_included = (history == entry_id[:, None]).any(axis=1)
            is_new = (np.abs(history) != entry_id[:, None]).all(axis=1)
            leaf_keys[path[is_included]] = child_keys[is_included]
            history[:, depth], decisions[path[is_new], depth] = (
                entry_id,
                -entry_id[is_new],
            )
            leaf_keys = np.concatenate([leaf_keys, child_keys[is_new]])
            decisions = np.concatenate([decisions, history[is_new]])
        return leaf_keys % 2**32, decisions

    def shapley_values(self, features: SparseFeatures) -> dict[str, np.ndarray]:
        """Return each entry's exact Shapley value, with an empty text's probability as baseline.

        A subset of a post's terms reaches a leaf if and only if it contains all of the path's
        included terms and none of its excluded terms. Counting both therefore gives exact Shapley
        values without enumerating subsets (Lundberg et al., 2020).
        """
        leaves, decisions = self._reachable(features)
        path, depth = np.nonzero(decisions)
        signed_ids = decisions[path, depth]
        is_included = signed_ids > 0
        # A term is pivotal in a permutation if exactly the other included terms precede it.
        n_others = np.bincount(path)[path] - 1
        n_before = (
            np.bincount(path[is_included], minlength=len(leaves))[path] - is_included
        )
        factorial = np.cumprod([1.0, *range(1, len(self.levels) + 1)])
        weights = (
            factorial[n_before]
            * factorial[n_others - n_before]
            / factorial[n_others + 1]
        )
        contributions = np.sign(signed_ids) * weights * self.share[leaves[path]]
        values = np.bincount(np.abs(signed_ids) - 1, contributions, len(features.term))
        return {"shapley_value": values / len(self.roots)}


def bootstrap_copies(key_hashes: np.ndarray, trees: np.ndarray) -> np.ndarray:
    """Return each post's count in a tree's bootstrap sample, a Poisson draw using SplitMix64."""
    state = key_hashes.astype(np.uint64) + trees.astype(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = (state ^ state >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(POISSON_CDF, (state ^ state >> np.uint64(31)) / 2.0**64)
