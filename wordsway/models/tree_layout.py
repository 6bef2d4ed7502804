"""Converts a forest's node table to the arrays used by executor tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd

from wordsway.models.tree_arrays import InvertedIndex, TreeTraverser, BatchSlicer

LEAF = -1


class TreeLayout:
    """The array representation of a forest. Nodes are identified by their row index in the table.

    ``nodes`` has ``tree_no, node_no, term, threshold, neg_rows, pos_rows``, where ``term`` is a
    feature index less than ``width``, or ``LEAF``. Unreachable nodes are ignored.
    """

    def __init__(self, nodes: pd.DataFrame, width: int) -> None:
        self.width = width
        self.term = nodes["term"].to_numpy(np.int64)
        # No value compares <= a missing threshold, so traversal always takes the right branch.
        self.threshold = nodes["threshold"].astype(float).fillna(-np.inf).to_numpy()
        self.share = (
            nodes["pos_rows"] / (nodes["neg_rows"] + nodes["pos_rows"])
        ).to_numpy(float)
        self.tree, tree_numbers = pd.factorize(nodes["tree_no"], sort=True)

        node_no = nodes["node_no"].to_numpy(np.int64)
        node_index = pd.MultiIndex.from_arrays([self.tree, node_no])

        def locate(trees: np.ndarray, node_numbers: np.ndarray) -> np.ndarray:
            return node_index.get_indexer(
                pd.MultiIndex.from_arrays([trees, node_numbers])
            )

        self.left, self.right = locate(self.tree, 2 * node_no), locate(
            self.tree, 2 * node_no + 1
        )
        self.roots = locate(
            np.arange(len(tree_numbers)), np.ones(len(tree_numbers), np.int64)
        )
        self.inner_by_depth = self._walk_down()

    def _walk_down(self) -> list[np.ndarray]:
        if not len(self.roots):
            raise ValueError("The forest has no trees")
        internal_by_depth, level = [], self.roots
        while len(level):
            if (level < 0).any():
                raise ValueError("A tree lacks its root or a child of an inner node")
            internal = level[self.term[level] != LEAF]
            internal_by_depth.append(internal)
            level = np.concatenate([self.left[internal], self.right[internal]])
        return internal_by_depth[:-1]

    def router(self) -> TreeTraverser:
        """Build the traverser that routes posts to their leaves."""
        default_leaf = np.arange(len(self.term), dtype=np.int32)
        for nodes in reversed(self.inner_by_depth):
            left = default_leaf[self.left[nodes]]
            right = default_leaf[self.right[nodes]]
            default_leaf[nodes] = np.where(self.threshold[nodes] >= 0, left, right)
        is_default = default_leaf == default_leaf[self.roots][self.tree]
        levels = [self._by_term(nodes) for nodes in self.inner_by_depth]
        default_levels = [
            self._by_term(nodes[is_default[nodes]]) for nodes in self.inner_by_depth
        ]
        arrays = (self.tree, self.term, self.threshold, self.left, self.right)
        return TreeTraverser(
            self.roots, levels, default_levels, *arrays, default_leaf, self.share
        )

    def _by_term(self, nodes: np.ndarray) -> InvertedIndex:
        index = InvertedIndex.of(self.term[nodes], self.width)
        return InvertedIndex(nodes[index.items], index.starts)

    def slicer(self, cells_per_term: np.ndarray | int = 0) -> BatchSlicer:
        """Build a slicer sized for the traversal arrays plus ``cells_per_term`` extra elements."""
        split_counts = np.bincount(self.term[self.term != LEAF], minlength=self.width)
        return BatchSlicer(len(self.roots), split_counts + cells_per_term)
