"""Approximate nearest neighbour search by cosine similarity, using shifted Hilbert curves.

A range-partitioned sort gives every vector a position on each curve. A query searches a window on
both sides of its own position; the candidates from all curves are merged and ranked by exact cosine
similarity. The window is calibrated on the data: ground truth for a sample of queries is computed
by brute force, and the smallest window that reaches the target recall is used. Clustered vectors
need narrow windows. Unstructured vectors need wide ones, which saves little over brute force.

Identical vectors share one position, so a heavily duplicated vector doesn't widen the window.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordsway.execution import create_local_df
from wordsway.llm.columns import FINGERPRINT, fingerprint
from wordsway.llm.cosines import MATCH_COLUMNS, Vectors, top_k_matches
from wordsway.llm.hilbert import Curves
from wordsway.llm.staging import SaveFn, hint_shuffle_hash, scratch, stage_table

log = logging.getLogger(__name__)

_BLOCK_VECTORS = 2048
_QUERIES_PER_BATCH = 512
# Each curve shuffles all vectors once. Processing curves in batches bounds shuffle disk usage.
_CURVES_PER_BATCH = 4
# monotonically_increasing_id stores the row number within a partition in this many low bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class NeighbourSearchResult:
    """The ``matches`` found, the ``window`` searched, and the ``recall`` on the sampled queries."""

    matches: DataFrame
    window: int
    recall: float


def _filter_valid_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = vectors.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    modal_dim = valid_df.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
    return valid_df.filter(F.size("embedding") == F.lit(modal_dim)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").alias("embedding"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
        *fingerprint(F.col("embedding")),
    )


def _split_batch(batch: pa.RecordBatch, max_rows: int) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, max_rows) for start in range(0, batch.num_rows, max_rows)
    )


def _compute_curve_positions(
    vectors: DataFrame, curves: Curves, save: SaveFn
) -> DataFrame:
    """Return each distinct vector's fingerprint and ``positions``, its rank on every curve."""

    def compute_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for curve, keys in enumerate(curves.keys(Vectors.of(batch).units()).T):
                columns = [
                    batch["row_no"],
                    batch["vec_id"],
                    np.full(len(keys), curve),
                    keys,
                ]
                yield pa.record_batch(
                    columns, names=["row_no", "vec_id", "curve", "key"]
                )

    keys_df = save(
        vectors.mapInArrow(
            compute_keys, "row_no long, vec_id long, curve long, key long"
        )
    )
    sort_cols = ["curve", "key", "vec_id", "row_no"]
    sorted_df = keys_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed_df = save(
        sorted_df.select("row_no", F.monotonically_increasing_id().alias("place"))
    )
    indexed_df = indexed_df.withColumn("part", F.shiftright("place", _ROW_BITS))

    offsets, total_rows = [], 0
    for partition_id, row_count in sorted(indexed_df.groupBy("part").count().collect()):
        offsets.append((partition_id, total_rows - (partition_id << _ROW_BITS)))
        total_rows += row_count
    offsets = F.broadcast(
        create_local_df(vectors.sparkSession, offsets, "part long, shift long")
    )
    global_ranks = F.sort_array(F.collect_list(F.col("place") + F.col("shift")))
    curve_ranks = F.transform(
        global_ranks, lambda rank: rank % max(1, total_rows // curves.count)
    )
    positions = (
        indexed_df.join(offsets, "part")
        .groupBy("row_no")
        .agg(curve_ranks.alias("positions"))
    )
    return save(
        vectors.join(hint_shuffle_hash(positions), "row_no").select(
            *FINGERPRINT, "positions"
        )
    )


def _build_index(vectors: DataFrame, k: int, curves: Curves, save: SaveFn) -> DataFrame:
    """Return the candidates and the queries (flagged by ``asks``) with their curve positions.

    Ties go to the smaller id and a query excludes only its own id, so keeping each vector's
    ``k + 1`` smallest ids doesn't change the result. Each task prunes duplicates before the shuffle.
    """
    duplicate_rank = F.row_number().over(
        Window.partitionBy(*FINGERPRINT).orderBy("vec_id")
    )
    candidates = (
        vectors.drop("asks")
        .distinct()
        .withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
    )
    candidates = save(candidates.withColumn("row_no", F.monotonically_increasing_id()))
    positions = _compute_curve_positions(candidates.filter("copy = 1"), curves, save)
    entries = candidates.withColumn("asks", F.lit(False)).select(vectors.columns)
    entries = entries.union(vectors.filter("asks"))
    return save(
        entries.join(hint_shuffle_hash(positions), FINGERPRINT).drop(*FINGERPRINT)
    )


def _merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Merge partial top-k results. Duplicates share a dense rank, so tasks can prune locally."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = matches.withColumn("rank", F.dense_rank().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score").distinct()


def _calibrate_window(
    index: DataFrame, k: int, target_recall: float, sample_size: int
) -> tuple[int, float]:
    """Return the smallest window that reaches ``target_recall`` on a query sample, and its recall."""
    sample = (
        index.filter("asks").orderBy(F.xxhash64("vec_id")).limit(sample_size).toArrow()
    )
    if not sample.num_rows:
        return k, 1.0
    queries = Vectors.of(sample.combine_chunks().to_batches()[0])

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            chunk for batch in batches for chunk in _split_batch(batch, _BLOCK_VECTORS)
        ):
            yield top_k_matches(queries, Vectors.of(block), k)

    candidates = index.filter("NOT asks")
    ground_truth = _merge_top_k(
        candidates.select("vec_id", "embedding").mapInArrow(
            search_brute_force, MATCH_COLUMNS
        ),
        k,
    )
    grouped_pairs = candidates.join(F.broadcast(ground_truth), "vec_id").groupBy(
        "query_id", "vec_id"
    )
    query_positions = dict(zip(queries.ids.tolist(), sample["positions"].to_pylist()))
    pairs = grouped_pairs.agg(F.min("positions")).collect()
    min_gaps = [
        np.abs(np.subtract(query_positions[query_id], positions)).min()
        for query_id, _, positions in pairs
    ]
    distances = np.array(min_gaps or [0])
    window = max(k, int(np.quantile(distances, target_recall, method="inverted_cdf")))
    return window, float((distances <= window).mean())


def _search_windows(
    index: DataFrame, first_curve: int, k: int, window: int
) -> DataFrame:
    """Partition a batch of curves into blocks and search those each query's window overlaps."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A block's candidates sort first and are buffered. Its queries are unbounded, so stream them.
        current_block, candidate_batches = None, []
        for batch in batches:
            for block in pc.unique(batch["block"]):
                rows = batch.filter(pc.equal(batch["block"], block))
                if block != current_block:
                    current_block, candidate_batches = block, []
                candidate_batches.extend(
                    _split_batch(rows.filter(pc.invert(rows["asks"])), _BLOCK_VECTORS)
                )
                query_batches = _split_batch(
                    rows.filter(rows["asks"]), _QUERIES_PER_BATCH
                )
                for queries, candidates in product(query_batches, candidate_batches):
                    deltas = (
                        queries["position"].to_numpy()[:, None]
                        - candidates["position"].to_numpy()
                    )
                    in_window = np.abs(deltas) <= window
                    yield top_k_matches(
                        Vectors.of(queries), Vectors.of(candidates), k, in_window
                    )

    def get_block_id(offset: Column) -> Column:
        block_index = F.floor(
            F.greatest(F.col("position") + offset, F.lit(0)) / _BLOCK_VECTORS
        )
        return F.shiftleft(F.col("curve").cast("long"), 48) + block_index

    positions = F.slice("positions", first_curve + 1, _CURVES_PER_BATCH)
    exploded_df = index.select("*", F.posexplode(positions).alias("curve", "position"))
    radius = F.when(F.col("asks"), window).otherwise(0)
    return (
        exploded_df.withColumn(
            "block", F.explode(F.sequence(get_block_id(-radius), get_block_id(radius)))
        )
        .select("block", "asks", "position", "vec_id", "embedding")
        .repartition("block")
        .sortWithinPartitions("block", "asks")
        .mapInArrow(search_partition, MATCH_COLUMNS)
    )


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    target_recall: float = 0.96,
    sample_size: int = 512,
    curves: Curves = Curves(),
) -> NeighbourSearchResult:
    """Find the ``k`` nearest neighbours by cosine similarity of each row matching ``is_query``.

    ``vectors`` has ``vec_id`` and ``embedding``. Every row is indexed; only the window size is
    calibrated on a sample, of at most ``sample_size`` queries. Matches have ``query_id``, a 1-based
    ``rank``, ``vec_id`` and the exact ``score``, with ties going to the smaller id.

    A row is excluded if its id is null, if its vector is null, empty or zero or contains a null or
    non-finite value, or if its dimension is not the most common one. An id never matches itself,
    and duplicate rows count once. With fewer than ``k`` candidates, all are returned. Other columns
    are ignored. Empty input produces no matches.
    """
    with scratch(vectors.sparkSession, "curves") as save:
        index = _build_index(_filter_valid_vectors(vectors, is_query), k, curves, save)
        window, recall = _calibrate_window(index, k, target_recall, sample_size)
        log.info(
            "A window of %d positions each way has a sampled recall of %.3f",
            window,
            recall,
        )
        partial_matches = [
            save(_merge_top_k(_search_windows(index, first_curve, k, window), k))
            for first_curve in range(0, curves.count, _CURVES_PER_BATCH)
        ]
        matches = stage_table(
            _merge_top_k(reduce(DataFrame.union, partial_matches), k), "neighbours"
        )
    return NeighbourSearchResult(matches, window, recall)
