"""Build chart series for a study using only its saved reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsway.functions.metrics import METRICS
from wordsway.functions.shapes import explode_records
from wordsway.models.forest_training import ForestTrainer
from wordsway.models.logistic import LogisticTrainer
from wordsway.operators.evaluation import TIMINGS
from wordsway.sources.reports import read_report, write_report
from wordsway.study import read_confusion_matrices, read_evaluation
from wordsway.term_reports import FOREST_TERMS, NEGATIVE_TERMS, POSITIVE_TERMS

_SCHEMA = "model string, chart string, position int, item string, value double"
_MEASURE_CHARTS = {"metrics": METRICS, "timing": TIMINGS}
_TERM_CHARTS = {
    "top_positive": (LogisticTrainer.name, POSITIVE_TERMS),
    "top_negative": (LogisticTrainer.name, NEGATIVE_TERMS),
    "importance": (ForestTrainer.name, FOREST_TERMS),
}


def write_chart_series(spark: SparkSession, study_dir: str) -> DataFrame:
    """Write ``chart_series`` to a completed study's directory, then read it back and return it.

    Each row is one bar or cell, with ``model``, ``chart``, 1-based ``position``, ``item`` and
    ``value`` columns. A missing evaluation report raises an error; a missing term report is
    skipped with a warning.
    """
    measures = explode_records(
        {"chart": chart, "position": position, "item": item, "value": F.col(item)}
        for chart, items in _MEASURE_CHARTS.items()
        for position, item in enumerate(items, start=1)
    )
    cells = [
        "'confusion'",
        "2 * label + prediction + 1",
        "concat(label, prediction)",
        "double(n)",
    ]
    series_dfs = [
        read_evaluation(spark, study_dir).select("model", measures),
        read_confusion_matrices(spark, study_dir).selectExpr("model", *cells),
        *(
            report.bars(spark, study_dir).select(F.lit(model), F.lit(chart), "*")
            for chart, (model, report) in _TERM_CHARTS.items()
        ),
    ]
    write_report(reduce(DataFrame.union, series_dfs), f"{study_dir}/chart_series")
    return read_report(spark, f"{study_dir}/chart_series", _SCHEMA)
