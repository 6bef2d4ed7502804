"""Evaluation of predicted probabilities, independent of the decision threshold used.

The input has ``label``, ``probability`` and a run identifier column. Rows are ignored unless the
label is 0 or 1 and the probability is in [0, 1]. Run sizes may be heavily skewed, so no step
sorts an entire run in one task.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordsway.execution import get_shuffle_partitions
from wordsway.functions.metrics import CLASSES, accuracy
from wordsway.functions.shapes import explode_records
from wordsway.sources.storage import new_work_folder
from wordsway.sources.tables import write_table

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def _filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.filter(
        F.col("label").isin(*CLASSES) & F.col("probability").between(0, 1)
    )


def _class_counts(predictions: DataFrame, *group_cols) -> DataFrame:
    return predictions.groupBy(*group_cols).agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"),
    )


def sweep_thresholds(predictions: DataFrame, run_col: str) -> DataFrame:
    """Compute confusion counts and accuracy at each whole-percent threshold and flag the best.

    A row is predicted 1 strictly above the threshold. Each row is counted once, at the lowest
    threshold that predicts 0, and cumulative sums over a run's 101 thresholds give the rest.
    """
    probability = F.col("probability")
    nearest_pct = F.rint(probability * 100).cast("int")
    min_negative_pct = nearest_pct + (probability > nearest_pct / 100).cast("int")
    threshold_counts = (
        _class_counts(
            _filter_valid_predictions(predictions),
            run_col,
            min_negative_pct.alias("step"),
        )
        .groupBy(run_col)
        .agg(F.collect_list(F.struct("step", F.struct("pos", "neg"))).alias("steps"))
        .withColumn("steps", F.map_from_entries("steps"))
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100))))
    )
    counts_at_threshold = F.try_element_at("steps", "threshold_pct")
    pos, neg = (
        F.coalesce(counts_at_threshold[name], F.lit(0)) for name in ("pos", "neg")
    )
    run_window = Window.partitionBy(run_col)
    cumulative_window = run_window.orderBy("threshold_pct")
    accuracy_window = run_window.orderBy(
        F.desc(F.col("tp") + F.col("tn")), "threshold_pct"
    )
    return threshold_counts.select(
        run_col,
        "threshold_pct",
        (F.sum(pos).over(run_window) - F.sum(pos).over(cumulative_window)).alias("tp"),
        (F.sum(neg).over(run_window) - F.sum(neg).over(cumulative_window)).alias("fp"),
        F.sum(pos).over(cumulative_window).alias("fn"),
        F.sum(neg).over(cumulative_window).alias("tn"),
    ).withColumns(
        {"accuracy": accuracy(), "is_best": F.row_number().over(accuracy_window) == 1}
    )


def _with_cumulative_counts(
    scores: DataFrame, run_col: str, num_buckets: int
) -> DataFrame:
    """Add ``pos_from`` and ``neg_from``: per-run class counts at or above each probability.

    Distinct probabilities are split into quantile buckets of roughly equal size. Cumulative sums
    are computed within each bucket, then offset by the totals of the higher buckets.
    """
    quantiles = [i / num_buckets for i in range(1, num_buckets)]
    boundaries = scores.approxQuantile("probability", quantiles, 0.5 / num_buckets)
    splits = sorted({float("-inf"), 0.5, *boundaries, float("inf")})
    bucketed = Bucketizer(
        splits=splits, inputCol="probability", outputCol="range"
    ).transform(scores)

    run_window = Window.partitionBy(run_col).orderBy(F.desc("range"))
    bucket_window = Window.partitionBy(run_col, "range").orderBy(F.desc("probability"))
    count_cols = ("pos", "neg")
    offsets = (
        bucketed.groupBy(run_col, "range")
        .agg(*[F.sum(c).alias(c) for c in count_cols])
        .select(
            run_col,
            "range",
            *[
                (F.sum(c).over(run_window) - F.col(c)).alias(f"{c}_higher")
                for c in count_cols
            ],
        )
    )
    return bucketed.join(offsets, [run_col, "range"]).withColumns(
        {
            f"{c}_from": F.col(f"{c}_higher") + F.sum(c).over(bucket_window)
            for c in count_cols
        }
    )


def ranking_quality(
    predictions: DataFrame, run_col: str, num_buckets: int | None = None
) -> DataFrame:
    """Compute exact ``roc_auc``, ``average_precision`` and class counts per run.

    Ties get half credit in the AUC. ``num_buckets`` sets the parallelism within a run, by default
    four per shuffle partition, capped at 1,000. It does not affect the result.
    """
    num_buckets = num_buckets or min(
        4 * get_shuffle_partitions(predictions.sparkSession), 1_000
    )
    # Materialize the counts, which feed both bucketing and aggregation, to scan the log only once.
    scores = _class_counts(
        _filter_valid_predictions(predictions), run_col, "probability"
    )
    scores = write_table(
        scores, new_work_folder(predictions.sparkSession, "score-counts")
    )
    pos, neg, cum_pos, cum_neg = map(F.col, ("pos", "neg", "pos_from", "neg_from"))
    concordant_pairs = F.sum(neg * (cum_pos - pos / 2))
    precision_sum = F.sum(pos * (cum_pos / (cum_pos + cum_neg)))
    return (
        _with_cumulative_counts(scores, run_col, max(num_buckets, 2))
        .groupBy(run_col)
        .agg(
            F.sum(pos).alias("positives"),
            F.sum(neg).alias("negatives"),
            F.try_divide(
                concordant_pairs, F.sum(pos).cast("double") * F.sum(neg)
            ).alias("roc_auc"),
            F.try_divide(precision_sum, F.sum(pos)).alias("average_precision"),
        )
    )


def calibration(predictions: DataFrame, run_col: str, bins: int = 10) -> DataFrame:
    """Compute mean probability, positive rate and Brier score per run and probability ``bin``."""
    probability = F.col("probability")
    label = F.col("label")
    bin_index = F.least(F.floor(probability * bins), F.lit(bins - 1)).cast("int")
    return (
        _filter_valid_predictions(predictions)
        .groupBy(run_col, bin_index.alias("bin"))
        .agg(
            F.count("*").alias("n"),
            F.avg(probability).alias("mean_probability"),
            F.avg(label).alias("positive_share"),
            F.avg((probability - label) * (probability - label)).alias("brier_score"),
        )
    )


def score_quantiles(
    predictions: DataFrame,
    run_col: str,
    percentiles: tuple[int, ...] = PERCENTILES,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate probability percentiles per run and true label using mergeable sketches.

    Each result is an observed value with a rank error of at most ``rank_error`` * group size.
    """
    quantiles = [pct / 100 for pct in percentiles]
    estimates = (
        _filter_valid_predictions(predictions)
        .groupBy(run_col, F.col("label").cast("int").alias("label"))
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("probability", quantiles, round(1 / rank_error)).alias(
                "values"
            ),
        )
    )
    percentile_rows = explode_records(
        {"pct": pct, "n": F.col("n"), "probability": F.col("values")[position]}
        for position, pct in enumerate(percentiles)
    )
    return estimates.select(run_col, "label", percentile_rows)
