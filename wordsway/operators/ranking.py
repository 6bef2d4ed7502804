"""Top-k selection, ranking and deterministic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordsway.execution import estimated_tasks, get_shuffle_partitions
from wordsway.functions.sampling import SEED, key_digest
from wordsway.sources.storage import new_work_folder
from wordsway.sources.tables import write_table

Order = Sequence[Column | str]

_MAX_MERGED_ROWS = 16_000_000
# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def max_merge_fan_in(k: int) -> int:
    """Return the maximum number of partitions whose top ``k`` rows a single task can merge."""
    return max(1, _MAX_MERGED_ROWS // max(k, 1))


def head(rows: DataFrame, n: int, order: Order = ()) -> DataFrame:
    """Return the first ``n`` rows by ``order`` (arbitrary if omitted), at most ``n`` per task."""
    return (
        rows.coalesce(max_merge_fan_in(n)).orderBy(*order) if order else rows
    ).limit(n)


def top_ranked(rows: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with a leading 1-based ``rank``, computed after the limit."""
    rank = F.row_number().over(Window.orderBy(*order))
    return head(rows, k, order).select(rank.alias("rank"), "*")


def top_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each task limits a
    group to ``k`` rows before the shuffle, so a skewed group costs no more than a small one.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return (
        rows.coalesce(max_merge_fan_in(k))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k)
    )


def keyed_sample(rows: DataFrame, key: str, n: int, seed: int = SEED) -> DataFrame:
    """Sample ``n`` rows uniformly by taking the lowest key hashes, independent of row order.

    A scan that exceeds the merge fan-in keeps its parallelism: each partition is limited to ``n``
    rows, and only those are shuffled into fewer partitions.
    """
    hashed = rows.withColumn("_digest", key_digest(key, seed))
    if estimated_tasks(rows) > max_merge_fan_in(n):
        row_index = F.monotonically_increasing_id() % (1 << _ROW_BITS)
        candidates = hashed.sortWithinPartitions("_digest").filter(row_index < n)
        num_partitions = min(
            max_merge_fan_in(n), get_shuffle_partitions(rows.sparkSession)
        )
        hashed = candidates.repartition(num_partitions, "_digest")
    sample = head(hashed, n, ["_digest"])
    # The sample is already in one partition. coalesce(1) stops Catalyst from pushing later
    # projections between the sort and the limit, which would sort the entire input.
    return sample.coalesce(1).drop("_digest")


def with_rank(rows: DataFrame, order: Order) -> DataFrame:
    """Add a global 1-based ``rank`` by ``order`` without moving all rows to a single partition.

    The rows are range-partitioned, sorted and materialized. A row's rank is its position in its
    partition plus the sizes of the preceding partitions, so only one offset per task is needed.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    index_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed = write_table(
        sorted_df.withColumns(index_cols), new_work_folder(rows.sparkSession, "ranks")
    )
    cumulative_count = F.sum(F.count("*")).over(Window.orderBy("_range"))
    offsets = indexed.groupBy("_range").agg(
        (cumulative_count - F.max("_place")).alias("_shift")
    )
    rank = (F.col("_place") + F.col("_shift")).cast("int").alias("rank")
    return indexed.join(F.broadcast(offsets), "_range").select(*rows.columns, rank)
