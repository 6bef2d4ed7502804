"""Train a random forest on sparse text features, with one Spark aggregation per level.

Spark ML's forest expands each row to one integer per vocabulary term, which turns a post of ten
words into 200 KB at 50,000 terms. Here a post only counts towards the terms it contains. Counts
for posts without a term are derived by subtracting from the node's totals, so the cost of a level
is proportional to the text size, and only class counts are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsway.execution import RowLimitExceededError, cached
from wordsway.functions.metrics import gini_gain
from wordsway.functions.sampling import SEED
from wordsway.models.forest import MAX_FOREST_NODES, ForestModel
from wordsway.models.split_counts import (
    BLOCK_SCHEMA,
    COUNTS_SCHEMA,
    NODES_PER_GROUP,
    LevelCounter,
    NodeGroup,
    TreeLevel,
    pack_blocks,
    unpack_blocks,
)
from wordsway.models.training import TrainingSet
from wordsway.models.tree_arrays import bootstrap_copies
from wordsway.models.tree_layout import LEAF

_FEATURES_PER_TASK = 50_000
# Limits the data sent to executors in each pass; wider levels take multiple passes.
_CANDIDATES_PER_PASS = 10_000_000
# Node numbers double with each level and are stored as 32-bit integers.
_MAX_DEPTH = 30


@dataclass(frozen=True)
class ForestTrainer:
    """Trains a forest using bootstrap samples, Gini impurity and per-node feature subsampling.

    ``terms_per_node`` defaults to the square root of the vocabulary size. Every possible
    threshold is evaluated, without binning. Results are deterministic for a given dataset and
    seed, regardless of partitioning. Exceeding ``max_nodes`` raises ``RowLimitExceededError``.
    """

    trees: int = 100
    max_depth: int = 10
    terms_per_node: int | None = None
    seed: int = SEED
    name: str = "Random Forest"
    max_nodes: int = MAX_FOREST_NODES

    def __post_init__(self) -> None:
        if self.trees < 1 or not 0 <= self.max_depth <= _MAX_DEPTH:
            raise ValueError(
                f"A forest needs at least one tree and a depth of 0 to {_MAX_DEPTH}"
            )

    def fit(self, training: TrainingSet) -> ForestModel:
        """Train on prepared features."""
        *_, forest = self.grow(training)
        return forest

    def grow(
        self, training: TrainingSet, max_terms: int | None = None
    ) -> Iterator[ForestModel]:
        """Yield the forest at each depth from 0, equivalent to training with that ``max_depth``.

        If ``max_terms`` is set, only the first ``max_terms`` vocabulary terms are used.
        """
        vocab = training.vocabulary
        sub_vocab = replace(
            vocab, tokens=vocab.tokens[:max_terms], idf=vocab.idf[:max_terms]
        )
        if not len(sub_vocab):
            raise ValueError(
                "The vocabulary is empty: a forest needs at least one term"
            )
        tokens = np.array([*sub_vocab.tokens, None], dtype=object)
        idf = sub_vocab.idf
        posts = training.in_tasks_of(_FEATURES_PER_TASK).select(
            F.xxhash64("key_hash", F.lit(self.seed)).alias("key_hash"),
            F.col("label").cast("bigint"),
            F.unwrap_udt("tfidf").alias("vector"),
        )
        with cached(
            posts.mapInArrow(lambda batches: pack_blocks(batches, idf), BLOCK_SCHEMA)
        ) as blocks:
            roots = (
                _count_root_classes(blocks, self.trees)
                .toArrow()
                .sort_by("tree_no")
                .to_pandas()
            )
            nodes = roots.assign(node_no=1, term=LEAF, threshold=np.nan)
            for depth in range(self.max_depth + 1):
                if depth:
                    nodes = self._split_level(blocks, nodes, depth - 1, idf)
                if len(nodes) > self.max_nodes:
                    raise RowLimitExceededError(
                        f"The forest outgrew {self.max_nodes:,} nodes at {depth=}"
                    )
                model_nodes = nodes.assign(token=tokens[nodes["term"]]).drop(
                    columns="term"
                )
                yield ForestModel(sub_vocab, model_nodes)

    def _split_level(
        self, blocks: DataFrame, nodes: pd.DataFrame, depth: int, idf: np.ndarray
    ) -> pd.DataFrame:
        width = len(idf)
        is_impure = (nodes["neg_rows"] > 0) & (nodes["pos_rows"] > 0)
        open_nodes = nodes[is_impure & (nodes["node_no"] >= 2**depth)]
        open_nodes = open_nodes.sort_values(["tree_no", "node_no"])
        subset_size = min(width, self.terms_per_node or math.ceil(math.sqrt(width)))
        nodes_per_pass = max(1, _CANDIDATES_PER_PASS // subset_size)
        for start in range(0, len(open_nodes), nodes_per_pass):
            node_batch = open_nodes.iloc[start : start + nodes_per_pass]
            candidates = self._draw_candidates(node_batch, subset_size, width)
            counter = _build_level_counter(nodes, node_batch, candidates, idf)
            splits = _select_best_splits(_aggregate_split_counts(blocks, counter))
            nodes = _apply_splits(
                nodes, splits.toArrow().sort_by("node").to_pandas(), idf
            )
        return nodes

    def _draw_candidates(
        self, open_nodes: pd.DataFrame, subset_size: int, width: int
    ) -> np.ndarray:
        """Sample candidate split terms without replacement, returning one row per node."""
        terms = [
            np.random.default_rng([self.seed, tree, node]).choice(
                width, subset_size, replace=False
            )
            for tree, node in zip(
                open_nodes["tree_no"], open_nodes["node_no"], strict=True
            )
        ]
        return np.array(terms, np.int32)


def _count_root_classes(blocks: DataFrame, trees: int) -> DataFrame:
    """Return class counts for each tree's bootstrap sample, dropping trees with an empty sample."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree_no = np.arange(trees)
        neg = np.zeros(trees, np.int64)
        pos = np.zeros(trees, np.int64)
        for block in unpack_blocks(batches):
            key_hash = block.key_hash
            label = block.label.astype(np.int64)
            for tree in range(trees):
                weights = bootstrap_copies(key_hash, tree_no[tree : tree + 1])
                neg[tree] += weights @ (1 - label)
                pos[tree] += weights @ label
        yield pa.record_batch({"tree_no": tree_no, "neg": neg, "pos": pos})

    return (
        blocks.mapInArrow(count_partition, "tree_no bigint, neg bigint, pos bigint")
        .groupBy("tree_no")
        .agg(F.sum("neg").alias("neg_rows"), F.sum("pos").alias("pos_rows"))
        .where(F.col("neg_rows") + F.col("pos_rows") > 0)
    )


def _build_level_counter(
    nodes: pd.DataFrame,
    open_nodes: pd.DataFrame,
    candidates: np.ndarray,
    idf: np.ndarray,
) -> LevelCounter:
    """Build the executor-side counter for one level.

    ``open_nodes`` must all be at the same depth and sorted by tree and node number.
    """
    internal_nodes = nodes[nodes["term"] != LEAF].sort_values(["tree_no", "node_no"])
    tree_no, node_no, term = (
        internal_nodes[["tree_no", "node_no", "term"]].to_numpy(np.int64).T
    )
    min_tf = np.ceil(internal_nodes["threshold"].to_numpy() / idf[term]).astype(
        np.int64
    )
    split_keys, split_by_node = np.unique(term << 32 | min_tf, return_inverse=True)
    node_keys = tree_no << 32 | node_no

    def build_levels(tree: int, node_ids: np.ndarray) -> list[TreeLevel]:
        if node_ids[0] == 1:
            return []
        parent_ids, parent_idx = np.unique(node_ids // 2, return_inverse=True)
        split = split_by_node[np.searchsorted(node_keys, tree << 32 | node_ids // 2)]
        return [
            *build_levels(tree, parent_ids),
            TreeLevel(parent_idx, split, node_ids % 2 == 0),
        ]

    open_node_ids = open_nodes["node_no"].to_numpy(np.int64)
    groups = []
    for tree, row_indices in open_nodes.groupby("tree_no").indices.items():
        for start in row_indices[::NODES_PER_GROUP]:
            span = slice(start, min(start + NODES_PER_GROUP, row_indices[-1] + 1))
            groups.append(
                NodeGroup(tree, span, build_levels(tree, open_node_ids[span]))
            )
    return LevelCounter(
        len(idf),
        groups,
        open_nodes.index.to_numpy(np.int32),
        open_nodes["neg_rows"].to_numpy(np.int64),
        open_nodes["pos_rows"].to_numpy(np.int64),
        candidates,
        *np.divmod(split_keys, 2**32),
    )


def _aggregate_split_counts(blocks: DataFrame, counter: LevelCounter) -> DataFrame:
    """Aggregate parent and right-child class counts for each node and candidate split.

    A split tests whether a term's frequency is >= ``at_least``, so a post with three occurrences
    passes three thresholds. Terms with zero IDF are excluded because their TF-IDF is always zero.
    """
    return (
        blocks.mapInArrow(lambda batches: counter.passed_tests(batches), COUNTS_SCHEMA)
        .groupBy("node", "neg_rows", "pos_rows", "term", "at_least")
        .agg(F.expr("sum(neg) AS right_neg"), F.expr("sum(pos) AS right_pos"))
    )


def _select_best_splits(tests: DataFrame) -> DataFrame:
    """Return each node's best split and right-child counts, if its Gini gain is positive."""
    return (
        tests.withColumn("gain", gini_gain())
        .where("gain > 0")
        .groupBy("node")
        .agg(
            F.expr(
                "min(struct(-gain AS loss, term, at_least, right_neg, right_pos)) AS best"
            )
        )
        .selectExpr("node", "best.*")
    )


def _apply_splits(
    nodes: pd.DataFrame, splits: pd.DataFrame, idf: np.ndarray
) -> pd.DataFrame:
    """Record the splits and append their child nodes, preserving existing row indices."""
    splits = splits.set_index("node")
    parents = nodes.loc[splits.index]
    left = parents.assign(
        node_no=2 * parents["node_no"],
        neg_rows=parents["neg_rows"] - splits["right_neg"],
        pos_rows=parents["pos_rows"] - splits["right_pos"],
    )
    right = parents.assign(
        node_no=2 * parents["node_no"] + 1,
        neg_rows=splits["right_neg"],
        pos_rows=splits["right_pos"],
    )
    updated = pd.concat([nodes, left, right], ignore_index=True)
    updated.loc[splits.index, "term"] = splits["term"]
    updated.loc[splits.index, "threshold"] = (splits["at_least"] - 0.5) * idf[
        splits["term"]
    ]
    return updated
