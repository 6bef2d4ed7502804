"""Evaluation metrics for scoring runs, computed from a streaming prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordsway.operators.evaluation import confusion_counts, with_metrics
from wordsway.sources.reports import read_report, write_report
from wordsway.streaming import sinks

_REPORT_SCHEMA = (
    "run_id bigint, tn bigint, fp bigint, fn bigint, tp bigint, skipped bigint, accuracy double, "
    "f1 double"
)


def start_metrics_report(
    predictions_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Overwrite a CSV report of per-run confusion counts and metrics after each batch.

    The state is only five counts per run, so overwriting the whole report is cheap. The write is
    idempotent if a batch is replayed.
    """
    counts_df = confusion_counts(predictions_df, ["run_id"])
    report_df = with_metrics(counts_df).select(*counts_df.columns, "accuracy", "f1")
    writer = report_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: write_report(batch_df, sinks.get_table_path(folder))
    )
    return sinks.start(predictions_df.sparkSession, writer, folder, interval)


def read_metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest metrics report."""
    return read_report(spark, sinks.get_table_path(folder), _REPORT_SCHEMA)
