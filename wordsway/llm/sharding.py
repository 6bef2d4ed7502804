"""Partition documents into size-balanced shards, co-locating linked documents.

Linked documents start from a balanced assignment. Each iteration uses joins to count a document's
neighbours per shard and proposes a move to the shard with the most. Proposals are aggregated into a
small table and approved, highest gain first, subject to shard capacity (Ugander and Backstrom,
"Balanced label propagation", 2013). Unlinked documents are then assigned to balance the shards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsway.execution import collect_bounded, create_local_df
from wordsway.llm.columns import FINGERPRINT, fingerprint, unwrap_rows, text_or_empty
from wordsway.llm.grouping import aggregate_salted_groups, with_running_total, with_salt
from wordsway.llm.staging import SaveFn, hint_shuffle_hash, scratch, stage_table

MAX_SHARDS = 512
_GAIN_CLASSES = 4
# Maximum row count after aggregating proposals by source shard, target, gain class and hash bucket.
_MAX_REQUESTS = MAX_SHARDS**2 * _GAIN_CLASSES
# A document is heavy if it exceeds 1% of the mean shard size, so there are at most 100 per shard.
_HEAVY_PER_SHARD = 100


def _node_id(id_col: str) -> Column:
    return F.xxhash64(F.col(id_col).cast("long"))


def _allocate_to_lightest_shards(loads: np.ndarray, amount: int) -> np.ndarray:
    """Return each shard's share of ``amount``, filling the least-loaded shards first."""
    target_load = (
        (np.cumsum(np.sort(loads)) + amount) / np.arange(1, len(loads) + 1)
    ).min()
    return np.maximum(target_load - loads, 0)


def _assign_balanced_shards(
    nodes: DataFrame, total_weight: int, loads: np.ndarray, mean_load: float
) -> DataFrame:
    """Assign a ``shard`` to each node to balance ``loads``. Node weights sum to ``total_weight``.

    The few heavy nodes are assigned greedily to the least-loaded shard. The rest are range
    partitioned by cumulative weight.
    """
    is_heavy = F.col("weight") > mean_load / _HEAVY_PER_SHARD
    loads = loads.copy()
    heavy_nodes = collect_bounded(
        nodes.filter(is_heavy), _HEAVY_PER_SHARD * len(loads), "Heavy documents"
    )
    assignments = []
    for row in heavy_nodes.sort_by(
        [("weight", "descending"), ("node", "ascending")]
    ).to_pylist():
        assignments.append((row["node"], row["weight"], int(loads.argmin())))
        loads[loads.argmin()] += row["weight"]
        total_weight -= row["weight"]

    bounds = F.lit(
        [
            *np.cumsum(_allocate_to_lightest_shards(loads, total_weight))[:-1].tolist(),
            math.inf,
        ]
    )
    midpoint = F.col("before") + F.col("weight") / 2
    light_nodes = with_running_total(
        nodes.filter(~is_heavy), [], ["node"], F.col("weight"), "before"
    )
    light_nodes = light_nodes.select(
        "node", "weight", F.size(F.filter(bounds, lambda bound: bound <= midpoint))
    )
    return create_local_df(
        nodes.sparkSession, assignments, "node long, weight long, shard int"
    ).union(light_nodes)


def _propose_moves(
    labels: DataFrame, edges: DataFrame, n_shards: int, step: int
) -> DataFrame:
    """Return each node with its highest-gain ``target`` shard and the move's priority, ``rank``.

    Two neighbours moving to each other's shard would oscillate forever. To prevent this, a move is
    eligible (``free``) only towards a neighbour with a lower id on even steps, or a higher id on
    odd steps.
    """
    is_eligible = (F.col("neighbour") < F.col("node")) == F.lit(step % 2 == 0)
    votes = (
        edges.join(
            labels.select("node", "shard").toDF("neighbour", "target"), "neighbour"
        )
        .groupBy("node", "target")
        .agg(F.count("*").alias("votes"), F.bool_or(is_eligible).alias("free"))
    )
    current_votes = F.max(
        F.when(F.col("target") == F.col("shard"), F.col("votes")).otherwise(0)
    )
    gain = F.col("best.votes") - F.col("at_home")
    n_buckets = min(64, _MAX_REQUESTS // (n_shards**2 * _GAIN_CLASSES))
    gain_class = F.least(F.floor(F.log2(gain)), F.lit(_GAIN_CLASSES - 1))
    rank = F.when(
        gain > 0,
        gain_class * n_buckets + F.pmod(F.xxhash64("node", F.lit(step)), n_buckets),
    )
    return (
        labels.join(votes, "node", "left")
        .groupBy("node", "weight", "shard")
        .agg(
            current_votes.alias("at_home"),
            F.max(F.struct("votes", "free", "target")).alias("best"),
        )
        .select(
            "node", "weight", "shard", "best.target", "best.free", rank.alias("rank")
        )
    )


def approve_moves(
    proposals: pa.Table, loads: np.ndarray, capacity: float
) -> tuple[list[tuple[int, int, int]], np.ndarray]:
    """Return the approved ``(shard, target, rank)`` moves and the resulting shard loads.

    All moves are approved initially so that full shards can still exchange nodes. While a shard
    would grow beyond ``capacity``, its lowest-ranked incoming move is rolled back, which may in
    turn overload the source shard.
    """
    limits, loads = np.maximum(loads, capacity), loads.copy()
    approved: list[list[dict]] = [[] for _ in loads]

    def update_loads(proposal: dict, sign: int) -> None:
        loads[proposal["target"]] += sign * proposal["weight"]
        loads[proposal["shard"]] -= sign * proposal["weight"]

    for proposal in proposals.sort_by(
        [("rank", "descending"), ("shard", "ascending")]
    ).to_pylist():
        approved[proposal["target"]].append(proposal)
        update_loads(proposal, 1)
    while (loads > limits).any():
        update_loads(approved[(loads - limits).argmax()].pop(), -1)
    return [
        (m["shard"], m["target"], m["rank"]) for moves in approved for m in moves
    ], loads


def _propagate_labels(
    labels: DataFrame,
    edges: DataFrame,
    n_shards: int,
    capacity: float,
    steps: int,
    save: SaveFn,
) -> tuple[DataFrame, np.ndarray]:
    """Run up to ``steps`` iterations of label propagation and return the labels and shard loads.

    Stops early if no move has a positive gain, or none is approved for two consecutive iterations.
    """
    shard_weights = dict(labels.groupBy("shard").sum("weight").collect())
    loads = np.array([shard_weights.get(shard, 0) for shard in range(n_shards)])
    idle_steps = 0
    move_keys = ["shard", "target", "rank"]
    for step in range(steps):
        proposals = save(_propose_moves(labels, edges, n_shards, step))
        aggregated = proposals.filter(F.isnotnull("rank")).groupBy(*move_keys, "free")
        aggregated = aggregated.agg(F.sum("weight").alias("weight"))
        aggregated = collect_bounded(aggregated, 2 * _MAX_REQUESTS, "Summed requests")
        approved, loads = approve_moves(
            aggregated.filter(aggregated["free"]), loads, capacity
        )
        idle_steps = 0 if approved else idle_steps + 1
        if not aggregated.num_rows or idle_steps == 2:
            break
        approved_df = create_local_df(
            labels.sparkSession, approved, "shard int, target int, rank long"
        )
        approved_df = F.broadcast(approved_df.withColumn("granted", F.lit(True)))
        new_shard = F.when(F.col("granted") & F.col("free"), F.col("target")).otherwise(
            F.col("shard")
        )
        labels = proposals.join(approved_df, move_keys, "left").select(
            "node", "weight", new_shard.alias("shard")
        )
    return labels, loads


def _build_duplicate_edges(df: DataFrame) -> DataFrame:
    """Connect each group of duplicate texts as a star graph to avoid generating all pairs."""
    salted = with_salt(df, "node")
    hubs = aggregate_salted_groups(
        salted, FINGERPRINT, neighbour=(F.min("node"), F.min)
    )
    return salted.join(hubs, [*FINGERPRINT, "salt"]).select("node", "neighbour")


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    links: DataFrame | None = None,
    keep: Sequence[Column | str] = ("*",),
    slack: float = 0.01,
    steps: int = 10,
) -> DataFrame:
    """Return each row's ``keep`` columns with its ``size``, ``shard`` and ``slot`` in the shard.

    ``size`` is the text's UTF-8 byte length plus one, and shards are balanced by total size. Moves
    may fill a shard to the mean size, or up to ``slack`` above it if nearly all documents are
    linked. ``links`` is an edge list of ``doc_id`` and ``other_id``; by default, duplicate texts
    are linked. A group too large for one shard is split. Every iteration preserves balance, so
    ``steps`` only limits how far the edge cut is reduced.

    Null or empty texts have size 1, and a text larger than a shard gets a dedicated shard. Rows
    with the same id, including null, get the same shard and distinct slots. Ties are broken by a
    hash of the id, and links to unknown ids are ignored. Output columns replace input columns of
    the same name. Empty input returns an empty result.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must be between 1 and {MAX_SHARDS}")
    rows = docs.select(
        F.struct(*keep).alias("row"),
        _node_id("doc_id").alias("node"),
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        *fingerprint(text_or_empty()),
    )
    rows = stage_table(rows, "shard-rows")
    if links is None:
        links = _build_duplicate_edges(rows)
    else:
        links = links.select(
            _node_id("doc_id").alias("node"), _node_id("other_id").alias("neighbour")
        )

    with scratch(docs.sparkSession, "sharding") as save:
        symmetric_pairs = F.expr(
            "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
        )
        edges = save(
            links.filter("node != neighbour").select(symmetric_pairs).distinct()
        )
        linked = edges.groupBy("node").agg(F.lit(True).alias("linked"))
        nodes = rows.groupBy("node").agg(F.sum("size").alias("weight"))
        nodes = save(nodes.join(linked, "node", "left").fillna(False, "linked"))
        weights = {True: 0, False: 0} | dict(
            nodes.groupBy("linked").sum("weight").collect()
        )
        mean_load = sum(weights.values()) / n_shards

        initial_labels = save(
            _assign_balanced_shards(
                nodes.filter("linked"),
                weights[True],
                np.zeros(n_shards, np.int64),
                mean_load,
            )
        )
        capacity = max(mean_load, weights[True] / n_shards * (1 + slack))
        labels, loads = _propagate_labels(
            initial_labels, edges, n_shards, capacity, steps, save
        )
        unlinked_labels = _assign_balanced_shards(
            nodes.filter("NOT linked"), weights[False], loads, mean_load
        )
        assignments = stage_table(
            labels.union(unlinked_labels).drop("weight"), "shard-places"
        )

    sharded = rows.join(hint_shuffle_hash(assignments), "node").withColumn(
        "draw", F.xxhash64("node", "hash_a")
    )
    sharded = with_running_total(sharded, ["shard"], ["draw"], F.lit(1), "slot")
    return unwrap_rows(
        sharded, size=F.col("size"), shard=F.col("shard"), slot=F.col("slot")
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by ``shard``, with files sorted by ``slot``."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
