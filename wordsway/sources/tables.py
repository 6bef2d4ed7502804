"""Schemas and I/O for a data folder's Parquet tables, stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wordsway.execution import collect_bounded
from wordsway.sources import storage

MAX_STOP_WORDS = 100_000

SCHEMAS = {
    # Labelled posts, one row per loaded CSV record. row_id is unique.
    "tweets": (
        "row_id bigint, target string, tweet_id string, tweet_date string, flag string, "
        "user_name string, text string"
    ),
    # Raw CSV deliveries of labelled posts. file_id is unique.
    "tweet_files": (
        "file_id bigint, file_name string, arrived_at timestamp, text_encoding string, "
        "quote_escape string, file_bytes binary"
    ),
    # Unlabelled posts and their edits. Rows with the same (tweet_id, revision) are duplicates.
    "tweet_feed": (
        "tweet_id bigint, revision int, user_name string, posted_at timestamp, "
        "received_at timestamp, text string"
    ),
    # Predictions logged by scoring runs. Rows with the same (run_id, row_id) are duplicates.
    "prediction_log": (
        "run_id bigint, row_id bigint, label double, prediction double, probability double, "
        "scored_at timestamp"
    ),
    "scoring_runs": (
        "run_id bigint, classifier string, started_at timestamp, train_seconds double, "
        "predict_seconds double"
    ),
    "stop_words": "list_name string, word string",
    # Saved models; see wordsway.models.store.
    "saved_models": "model_name string, intercept double, saved_at timestamp",
    "saved_terms": (
        "model_name string, term_index int, token string, idf double, coefficient double"
    ),
    "saved_tree_nodes": (
        "tree_no int, node_no int, token string, threshold double, neg_rows bigint, "
        "pos_rows bigint"
    ),
    # A second corpus of long documents, partially labelled. doc_id is unique in both tables.
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in a folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid opening files for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write rows as Parquet, overwriting any existing table, and read the result back."""
    rows.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def work_table(rows: DataFrame, purpose: str, partition_by: str) -> Iterator[DataFrame]:
    """Materialise rows to a table in the shared folder instead of memory, and delete it on exit."""
    path = storage.new_work_folder(rows.sparkSession, purpose)
    try:
        yield write_table(rows, path, partition_by)
    finally:
        storage.delete(rows.sparkSession, path)


def read_stop_lists(spark: SparkSession, folder: str) -> dict[str, tuple[str, ...]]:
    """Return each stop list's distinct words by list name, lowercased but not trimmed."""
    table = collect_bounded(
        read_table(spark, folder, "stop_words"), MAX_STOP_WORDS, "stop_words"
    )
    stop_lists: dict[str, set[str]] = {}
    for row in table.to_pylist():
        words = stop_lists.setdefault(row["list_name"], set())
        if row["word"]:
            words.add(row["word"].lower())
    return {name: tuple(sorted(words)) for name, words in sorted(stop_lists.items())}
