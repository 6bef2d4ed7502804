"""Pack tokenized documents into bounded-length sequences using hierarchical best-fit bin packing.

Each task tokenizes its documents and packs the chunks with best-fit decreasing. Nearly full bins
are finalized immediately, so their tokens are never shuffled. Residual (underfull) bins are merged
in a tree: each node packs its children's residual bins as items, finalizes the nearly full results
and passes the rest to its parent.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsway.llm.arrays import coalesce_batches
from wordsway.llm.columns import text_or_empty
from wordsway.llm.staging import hint_shuffle_hash, stage_table
from wordsway.llm.tokens import CHUNK_COLUMNS, TokenEncoder, tokenize_and_chunk

_PLACEMENT_COLUMNS = "sequence_id long, offset long, residual boolean"
_BLOCK_ROWS, _BLOCK_BYTES = 200_000, 64 * 1024**2
# A bin id encodes the tree level, the node on that level and the bin number within the node.
_NODE_BITS, _NUMBER_BITS = 26, 32


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, assigning items longest first to the tightest fit."""
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = {}
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_idx = bisect_left(free_sizes, length)
        if best_idx == len(free_sizes):
            free_size = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            free_size = free_sizes[best_idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_idx], bins_by_free_size[free_size]
        bins[item], offsets[item] = bin_id, capacity - free_size
        if (remaining := free_size - length) not in bins_by_free_size:
            insort(free_sizes, remaining)
        bins_by_free_size.setdefault(remaining, []).append(bin_id)
    return bins, offsets


@dataclass(frozen=True)
class Packer:
    """Configuration of the packing tree.

    A bin filled to the ``nearly_full`` fraction of ``capacity`` is final. Of the others, each
    packing pass sends the ``max_residual`` emptiest to the parent and finalizes the rest, so a node
    with ``fan_in`` children has bounded input even if the item lengths can't fill any bin.
    """

    capacity: int = 4096
    nearly_full: float = 0.995
    fan_in: int = 64
    max_residual: int = 1024

    def __post_init__(self):
        if self.capacity < 1 or self.fan_in < 2:
            raise ValueError(
                "Packing needs a capacity of at least 1 and a fan-in of at least 2"
            )

    def place(
        self, items: pa.Table, level: int, node_id: int, first_bin_number: int = 0
    ) -> pa.Table:
        """Pack one table by ``length`` and append ``_PLACEMENT_COLUMNS``."""
        lengths = items["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, self.capacity)
        bin_loads = np.bincount(bins, lengths)
        is_residual = bin_loads < self.nearly_full * self.capacity
        is_residual[np.argsort(bin_loads, kind="stable")[self.max_residual :]] = False
        first_id = ((level << _NODE_BITS | node_id) << _NUMBER_BITS) + first_bin_number
        return (
            items.append_column("sequence_id", pa.array(first_id + bins))
            .append_column("offset", pa.array(offsets))
            .append_column("residual", pa.array(is_residual[bins]))
        )

    def place_partition(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Pack the current partition, a leaf of the tree, in blocks that fit in memory."""
        node_id = TaskContext.get().partitionId()
        rows_seen = 0
        for block in coalesce_batches(batches, _BLOCK_ROWS, _BLOCK_BYTES):
            yield from self.place(block, 0, node_id, rows_seen).to_batches()
            rows_seen += block.num_rows


def _packing_node_id() -> Column:
    return F.shiftright("sequence_id", _NUMBER_BITS) % (1 << _NODE_BITS)


def _merge_residuals(
    packed_df: DataFrame, packer: Packer, num_nodes: int, level: int = 1
) -> DataFrame:
    """Merge residual bins in the staged output of ``num_nodes`` nodes and return final placements."""

    def pack_node(bins: pa.Table) -> pa.Table:
        # Sort so that placement is deterministic across task retries.
        items = bins.sort_by("child").select(["child", "length"])
        return packer.place(items, level, bins["node"][0].as_py())

    residual_df = packed_df.filter("residual")
    parent_id = F.floor(_packing_node_id() / packer.fan_in).alias("node")
    merged_df = (
        residual_df.groupBy(parent_id, F.col("sequence_id").alias("child"))
        .agg(F.sum("length").alias("length"))
        .groupBy("node")
        .applyInArrow(pack_node, f"child long, length long, {_PLACEMENT_COLUMNS}")
    )
    if (num_parents := -(-num_nodes // packer.fan_in)) > 1:
        merged_df = _merge_residuals(
            stage_table(merged_df, "packed-bins"), packer, num_parents, level + 1
        )
    bin_mapping = merged_df.select("child", "sequence_id", "offset").toDF(
        "old_id", "sequence_id", "shift"
    )
    remapped_df = (
        residual_df.withColumnRenamed("sequence_id", "old_id")
        .join(hint_shuffle_hash(bin_mapping), "old_id")
        .withColumn("offset", F.col("offset") + F.col("shift"))
    )
    finalized_df = packed_df.filter(~F.col("residual")).drop("residual")
    return finalized_df.unionByName(remapped_df.select(finalized_df.columns))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    packer: Packer = Packer(),
    payload: Column | str = "ids",
) -> DataFrame:
    """Tokenize documents and pack them into sequences using best fit.

    A document is encoded as its token ids followed by ``eos_token_id``. It is split only if it
    exceeds the capacity, into full chunks and a remainder. The result has one row per chunk:
    ``doc_id``, ``piece``, ``start`` and ``length`` within the document, ``payload``,
    ``sequence_id`` and ``offset``. ``payload`` selects what to keep of ``ids``, the chunk's
    little-endian 32-bit token ids as bytes. ``tokenizer_file`` is a ``tokenizers`` JSON file on the
    machine that submits the job.

    Null or empty text produces one chunk containing ``eos_token_id``. Every row is packed,
    including duplicates and rows with a null id, and chunks of equal length are placed in input
    order. Other columns are ignored. Empty input produces an empty result.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_and_pack(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder here keeps its cache.
        worker_state = tokenizer_bc.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = TokenEncoder(worker_state["definition"])
        chunks = tokenize_and_chunk(
            batches, worker_state["encoder"], packer.capacity, eos_token_id
        )
        return packer.place_partition(chunks)

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().cast("binary"))
    packed_df = (
        texts.toDF("doc_id", "text")
        .mapInArrow(tokenize_and_pack, f"{CHUNK_COLUMNS}, {_PLACEMENT_COLUMNS}")
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            payload,
            "sequence_id",
            "offset",
            "residual",
        )
    )
    packed_df = stage_table(packed_df, "packed-pieces")
    num_leaves = 1 + (packed_df.agg(F.max(_packing_node_id())).first()[0] or 0)
    return _merge_residuals(packed_df, packer, num_leaves)


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
