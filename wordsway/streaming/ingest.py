"""Streaming ingestion of CSV files from a landing folder into the labelled corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordsway.operators.corpus import labelled_corpus
from wordsway.sources.csv_files import stream_csv_folder
from wordsway.streaming import sinks


def _session_for_many_files(spark: SparkSession) -> SparkSession:
    """Return a copy of the session in which task count scales with data size, not file count.

    By default, Spark runs one listing task per file in a batch. It also adds a 4 MB open cost to
    each file, so a task would read only a few small files and write a tiny Parquet file.
    """
    session = spark.newSession()
    parallelism = spark.sparkContext.defaultParallelism
    defaults = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        "spark.sql.files.openCostInBytes": "16k",
    }
    for key, value in (defaults | spark.conf.getAll).items():
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return session


def start_ingest(
    spark: SparkSession,
    landing_folder: str,
    folder: str,
    interval: str | None = None,
    **options,
) -> StreamingQuery:
    """Append the clean, labelled records of each new file to the corpus table, exactly once.

    The query runs in a separate session, so ``spark.streams`` doesn't list it.
    """
    session = _session_for_many_files(spark)
    corpus_df = labelled_corpus(stream_csv_folder(session, landing_folder, **options))
    output_df = corpus_df.select("file_id", "user_name", "text", "label")
    return sinks.start(
        session, sinks.build_append_writer(output_df, folder), folder, interval
    )


def read_ingested(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus records ingested so far."""
    schema = "file_id bigint, user_name string, text string, label double"
    return spark.read.schema(schema).parquet(sinks.get_table_path(folder))
