"""Stage intermediate tables on the cluster's shared storage.

A materialized table truncates the lineage, is computed once however often it is read, and survives
executor loss.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsway.sources.storage import delete, new_work_folder

SaveFn = Callable[[DataFrame], DataFrame]

# Deletes a query's shuffle files when it finishes instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _materialize(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(df.schema).parquet(path)


def stage_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` and read it back. The files are retained because a result depends on them."""
    return _materialize(df, new_work_folder(df.sparkSession, purpose))


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[SaveFn]:
    """Yield a function like :func:`stage_table` that writes to a new directory deleted on exit."""
    scratch_dir = new_work_folder(spark, purpose)
    table_ids = itertools.count()
    try:
        yield lambda df: _materialize(df, f"{scratch_dir}/{next(table_ids)}")
    finally:
        delete(spark, scratch_dir)


def broadcast_if_small(staged_df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow staged table if it has at most ``max_rows`` rows."""
    return F.broadcast(staged_df) if staged_df.count() <= max_rows else staged_df


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark a narrow table that grows with the corpus as the build side of a shuffle hash join.

    This avoids sorting the texts on the other side of the join. It also prevents a broadcast based
    on size estimates, which are far too low for compressed or generated tables.
    """
    return df.hint("shuffle_hash")
