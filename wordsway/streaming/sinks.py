"""Streaming sinks and query startup. A job stores its checkpoint and output table in one folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wordsway.execution import cached, create_local_df
from wordsway.sources import storage
from wordsway.sources.merge_table import MergeTable

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_table_path(folder: str) -> str:
    """Return the path of the job's output table."""
    return f"{folder}/table"


def build_append_writer(stream_df: DataFrame, folder: str) -> DataStreamWriter:
    """Build a Parquet append writer. The file sink's metadata log ensures exactly-once output."""
    return stream_df.writeStream.format("parquet").option(
        "path", get_table_path(folder)
    )


def build_batch_append_writer(
    stream_df: DataFrame, folder: str, transform: Callable[[DataFrame], DataFrame]
) -> DataStreamWriter:
    """Build a writer that appends ``transform(batch_df)``, which may be any batch query.

    A replayed batch overwrites its own partition.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            path = f"{get_table_path(folder)}/batch={batch_id}"
            transform(batch_df).write.parquet(path, mode="overwrite")

    return stream_df.writeStream.foreachBatch(write_batch)


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the batches written so far by :func:`build_batch_append_writer`."""
    if not storage.exists(spark, get_table_path(folder)):
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(
        get_table_path(folder), recursiveFileLookup=True
    )


def build_merge_writer(
    stream_df: DataFrame, table: MergeTable, transform: Callable[[DataFrame], DataFrame]
) -> DataStreamWriter:
    """Build a writer that commits ``transform(batch_df)`` to ``table`` under the batch ID."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.commit(batch_id, transform(batch_df)):
            # A replayed batch must still be consumed, or upstream operators won't commit state.
            batch_df.write.format("noop").mode("append").save()

    return stream_df.writeStream.foreachBatch(commit_batch)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    interval: str | None = None,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a streaming query, resuming from the job's checkpoint if there is one.

    With a trigger ``interval`` such as ``"1 minute"`` the query keeps running. Without one it
    processes the available data and stops, which suits scheduled jobs. ``large_state`` keeps the
    state in RocksDB rather than on the heap, unless the session already configures a state store.
    """
    defaults = dict(_ROCKSDB_STATE_STORE_CONF) if large_state else {}
    if spark.sparkContext.master.startswith("local"):
        # State partitions are never coalesced, and each one commits files in every batch.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _temporary_conf_defaults(spark, defaults):
        return (
            writer.option("checkpointLocation", f"{folder}/progress")
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset keys. A query copies the session config at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
