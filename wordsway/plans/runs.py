"""Jobs that evaluate logged scoring runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordsway.functions.metrics import METRICS
from wordsway.operators import evaluation, probabilities
from wordsway.sources.reports import read_report, write_report
from wordsway.sources.storage import new_work_folder
from wordsway.sources.tables import read_table

_REPORT_SCHEMA = (
    "run_id bigint, classifier string, n bigint, accuracy double, precision double, "
    "recall double, f1 double, train_seconds double, predict_seconds double"
)


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def _counts_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    runs_df = read_table(spark, data_dir, "scoring_runs")
    return evaluation.counts_per_run(
        runs_df, _read_prediction_log(spark, data_dir), "run_id"
    )


def evaluation_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a CSV report of each run's metrics and timings, then read it back."""
    output = output or new_work_folder(spark, "evaluation")
    metrics_df = evaluation.with_metrics(_counts_per_run(spark, data_dir))
    report_df = metrics_df.select(
        "run_id", "classifier", "n", *METRICS, *evaluation.TIMINGS
    )
    write_report(report_df, f"{output}/evaluation_results")
    return read_report(spark, f"{output}/evaluation_results", _REPORT_SCHEMA)


def comparison_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the evaluation report and unpivot it into series for the metric and timing charts."""
    report_df = evaluation_report(spark, data_dir, output)
    series_df = evaluation.chart_series(report_df, keep=["run_id", "classifier"])
    return series_df.select("run_id", "measure", "chart", "classifier", "value")


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's confusion matrix in long format, with missing cells filled with zero."""
    cells_df = evaluation.confusion_cells(_counts_per_run(spark, data_dir), ["run_id"])
    return cells_df.drop("label_rows")


def confusion_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each run's confusion matrix for a heat map: labels as rows, predictions as columns."""
    return evaluation.confusion_grid(_counts_per_run(spark, data_dir), ["run_id"])


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each run."""
    return evaluation.metrics_per_class(_counts_per_run(spark, data_dir), ["run_id"])


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for each run's accuracy and F1 to show sampling noise."""
    counts_df = evaluation.confusion_counts(
        _read_prediction_log(spark, data_dir), ["run_id"]
    )
    return evaluation.bootstrap_intervals(counts_df, ["run_id"])


def paired_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of runs using McNemar's statistic on the posts that both scored."""
    return evaluation.paired_comparison(
        _read_prediction_log(spark, data_dir), "run_id", "row_id"
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion counts per decision threshold and flag the most accurate one."""
    return probabilities.sweep_thresholds(
        _read_prediction_log(spark, data_dir), "run_id"
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-independent metrics for each run: exact ROC AUC and average precision."""
    return probabilities.ranking_quality(
        _read_prediction_log(spark, data_dir), "run_id"
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's binned predicted probabilities with the observed positive rate."""
    return probabilities.calibration(_read_prediction_log(spark, data_dir), "run_id")


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the predicted probability by run and true label."""
    return probabilities.score_quantiles(
        _read_prediction_log(spark, data_dir), "run_id"
    )
