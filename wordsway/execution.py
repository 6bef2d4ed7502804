"""Helpers for partitioning, caching, concurrent jobs and bounded collection to the driver."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

_MIN_BYTES_PER_TASK = 128 * 1024
# Spark's default minimum and maximum file split sizes.
_MIN_SPLIT_BYTES = 4 * 1024**2
_MAX_SPLIT_BYTES = 128 * 1024**2


class RowLimitExceededError(ValueError):
    """Raised when a table that must fit in memory exceeds its row limit."""


def collect_bounded(rows: DataFrame, limit: int, name: str) -> pa.Table:
    """Collect up to ``limit`` rows to the driver; raise :class:`RowLimitExceededError` if more."""
    table = rows.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise RowLimitExceededError(
            f"{name} has more than {limit:,} rows and can't be held in memory"
        )
    return table


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def _count_row_groups(spark: SparkSession, parquet_file: str) -> int:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(parquet_file))
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader
    return reader.readFooter(spark._jsc.hadoopConfiguration(), path).getBlocks().size()


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimated_tasks(df: DataFrame) -> int:
    """Estimate the number of scan tasks at the maximum split size, without running a job."""
    return math.ceil(_estimate_size_bytes(df) / _MAX_SPLIT_BYTES)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small Parquet table to increase parallelism before expensive per-row work.

    Each row group is read by a single task, regardless of core count. A table with enough row
    groups to occupy the cores is returned unchanged, so large tables are never shuffled here.
    Hash partitioning on ``key`` keeps row placement deterministic across task retries.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    size_bytes = _estimate_size_bytes(df)
    target_partitions = min(cores, math.ceil(size_bytes / _MIN_BYTES_PER_TASK))
    if target_partitions <= 1 or size_bytes >= cores * _MAX_SPLIT_BYTES:
        return df
    files = df._jdf.inputFiles()
    if not files or not files[0].endswith(".parquet"):
        return df
    splits_per_file = math.ceil(size_bytes / len(files) / _MIN_SPLIT_BYTES)
    scan_parallelism = len(files) * min(
        splits_per_file, _count_row_groups(spark, files[0])
    )
    return (
        df.repartition(target_partitions, key)
        if 2 * scan_parallelism <= target_partitions
        else df
    )


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on computed columns, blocking predicate pushdown to avoid recomputing them.

    Catalyst pushes an ordinary filter below its input projection and inlines the expressions,
    so every text would be tokenized and scored again for each reference to its score.
    """
    return rows.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(1))))
    ).drop("_kept")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is kept so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 4,
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in input order.

    Iterative training leaves the cluster idle between passes, so overlapping jobs improves
    utilization.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
