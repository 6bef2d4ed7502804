"""Classifier evaluation. Metrics derive from a single aggregation of confusion matrix counts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsway.functions.metrics import (
    CONFUSION_CELLS,
    CLASSES,
    METRICS,
    class_metrics,
    total_count,
    safe_divide,
    weighted_metrics,
)
from wordsway.functions.sampling import SEED
from wordsway.functions.shapes import explode_records

TIMINGS = ("train_seconds", "predict_seconds")


def confusion_counts(
    predictions: DataFrame,
    group_cols: Sequence[str] = (),
    label_col: str = "label",
    prediction_col: str = "prediction",
) -> DataFrame:
    """Count ``tn, fp, fn, tp`` per group. Rows matching none of them count as ``skipped``."""
    cell_counts = [
        F.expr(
            f"count_if(`{label_col}` = {label} AND `{prediction_col}` = {predicted}) AS {name}"
        )
        for (label, predicted), name in CONFUSION_CELLS.items()
    ]
    counts = predictions.groupBy(*group_cols).agg(
        *cell_counts, F.count("*").alias("skipped")
    )
    return counts.withColumn("skipped", F.col("skipped") - total_count())


def counts_per_run(runs: DataFrame, predictions: DataFrame, join_key: str) -> DataFrame:
    """Left join confusion counts to ``runs``, filling in zeros for runs with no predictions."""
    counts = confusion_counts(predictions, [join_key]).drop("skipped")
    return runs.join(counts, join_key, "left").fillna(0, list(CONFUSION_CELLS.values()))


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add ``n, accuracy, precision, recall, f1`` to confusion counts."""
    return counts.withColumns({"n": total_count(), **weighted_metrics()})


def evaluate(
    predictions: DataFrame,
    group_cols: Sequence[str] = (),
    label_col: str = "label",
    prediction_col: str = "prediction",
) -> DataFrame:
    """Compute ``n``, accuracy, and support-weighted precision, recall and F1 in one pass."""
    counts = confusion_counts(predictions, group_cols, label_col, prediction_col)
    return with_metrics(counts).select(*group_cols, "n", *METRICS)


def confusion_cells(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot counts to four rows per group: ``label, prediction, n, label_rows, label_share``."""
    cells = explode_records(
        {
            "label": label,
            "prediction": predicted,
            "n": F.col(name),
            "label_rows": F.col(CONFUSION_CELLS[label, 0])
            + F.col(CONFUSION_CELLS[label, 1]),
        }
        for (label, predicted), name in CONFUSION_CELLS.items()
    )
    label_share = safe_divide(F.col("n"), F.col("label_rows"))
    return counts.select(*group_cols, cells).withColumn("label_share", label_share)


def confusion_grid(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the confusion matrix: one row per true label, one column per predicted class."""
    matrix_rows = explode_records(
        {
            "label": label,
            **{f"predicted_{c}": F.col(CONFUSION_CELLS[label, c]) for c in CLASSES},
        }
        for label in CLASSES
    )
    return counts.select(*group_cols, matrix_rows)


def metrics_per_class(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``label, support, predicted, correct, precision, recall, f1`` per group and class."""
    class_rows = explode_records(
        {"label": label, **class_metrics(label)} for label in CLASSES
    )
    return counts.select(*group_cols, class_rows)


def chart_series(report: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot an evaluation report to ``measure, value`` rows, each tagged with its ``chart``."""
    series = report.unpivot(list(keep), [*METRICS, *TIMINGS], "measure", "value")
    chart = F.when(F.col("measure").isin(*TIMINGS), "timing").otherwise("metrics")
    return series.withColumn("chart", chart)


def bootstrap_intervals(
    counts: DataFrame,
    group_cols: Sequence[str],
    metrics: Sequence[str] = ("accuracy", "f1"),
    confidence: float = 0.95,
    resamples: int = 4_000,
    seed: int = SEED,
) -> DataFrame:
    """Compute percentile intervals per group: ``metric, n, estimate, lower_bound, upper_bound``.

    The metrics depend only on the four confusion counts, which follow a multinomial distribution
    when n rows are resampled with replacement. Each bootstrap resample is therefore a single draw
    regardless of n, and the predictions are never rescanned.
    """
    cells = list(CONFUSION_CELLS.values())

    @F.pandas_udf("array<array<bigint>>")
    def resample_counts(observed: pd.Series, seeds: pd.Series) -> pd.Series:
        return pd.Series(
            [
                list(
                    np.random.default_rng(row_seed).multinomial(
                        row.sum(), row / row.sum(), resamples
                    )
                )
                for row, row_seed in zip(observed, seeds, strict=True)
            ]
        )

    metric_exprs = weighted_metrics()
    group_seed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *group_cols), 1)
    draws = counts.where(total_count() > 0).select(
        *group_cols,
        F.array(*[metric_exprs[name] for name in metrics]).alias("estimates"),
        F.explode(resample_counts(F.array(*cells), group_seed)).alias("draw"),
    )
    replicates = draws.withColumns(
        {name: F.col("draw")[i] for i, name in enumerate(cells)}
    ).select(
        *group_cols,
        total_count().alias("n"),
        explode_records(
            {
                "metric": name,
                "estimate": F.col("estimates")[i],
                "value": metric_exprs[name],
            }
            for i, name in enumerate(metrics)
        ),
    )
    tail_prob = (1 - confidence) / 2
    return replicates.groupBy(*group_cols, "metric", "n", "estimate").agg(
        F.percentile("value", tail_prob).alias("lower_bound"),
        F.percentile("value", 1 - tail_prob).alias("upper_bound"),
    )


def paired_comparison(predictions: DataFrame, run_col: str, key: str) -> DataFrame:
    """Compute McNemar's contingency table and statistic for each pair of runs with shared rows.

    Each row is first reduced to a pattern: which runs scored it and which were correct. Patterns
    are counted, and runs are then paired once per distinct pattern rather than once per row.
    """
    label = F.col("label")
    predicted = F.col("prediction")
    outcome = F.struct(F.col(run_col).alias("run"), (label == predicted).alias("right"))
    patterns = (
        predictions.where(label.isin(*CLASSES) & predicted.isin(*CLASSES))
        .groupBy(key)
        .agg(F.sort_array(F.collect_set(outcome)).alias("pattern"))
        .groupBy("pattern")
        .agg(F.count("*").alias("rows"))
    )
    later_runs = F.filter("pattern", lambda other: other.run > F.col("a.run"))
    pairs = patterns.withColumn("a", F.explode("pattern")).withColumn(
        "b", F.explode(later_runs)
    )

    a_correct = F.col("a.right")
    b_correct = F.col("b.right")
    cases = {
        "both_right": a_correct & b_correct,
        "only_a_right": a_correct & ~b_correct,
        "only_b_right": ~a_correct & b_correct,
        "both_wrong": ~a_correct & ~b_correct,
    }
    table = pairs.groupBy(
        F.col("a.run").alias("run_a"), F.col("b.run").alias("run_b")
    ).agg(
        F.sum("rows").alias("shared_rows"),
        *[
            F.sum(case.cast("int") * F.col("rows")).alias(name)
            for name, case in cases.items()
        ],
    )
    only_a = F.col("only_a_right")
    only_b = F.col("only_b_right")
    return table.withColumn(
        "chi_square", safe_divide(F.pow(only_a - only_b, 2), only_a + only_b)
    )
