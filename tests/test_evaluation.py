"""Tests for metrics (against hand-computed values and Spark ML) and approximation error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from tests.helpers import assert_same_rows, reference_corpus, rows_of, read_table_rows
from wordsway.execution import create_local_df
from wordsway.operators.evaluation import bootstrap_intervals, evaluate, with_metrics
from wordsway.operators.probabilities import ranking_quality
from wordsway.operators.profiling import frequent_terms
from wordsway.plans import features, runs
from wordsway.sources.tables import read_table

PARAMETRIZE_DATASETS = pytest.mark.parametrize(
    "data", ["medium_data", "awkward_data", "empty_data"]
)
COUNTS_SCHEMA = "run_id int, tn bigint, fp bigint, fn bigint, tp bigint"


@pytest.mark.parametrize(
    ("cells", "expected"),
    [
        ((4, 2, 1, 3), (0.7, 0.72, 0.7, 0.703030)),
        ((0, 1, 0, 3), (0.75, 0.5625, 0.75, 0.642857)),
    ],
)
def test_weighted_metrics_match_expected_values_and_spark_ml(spark, cells, expected):
    pairs = [(0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)]
    rows = [
        pair for pair, count in zip(pairs, cells, strict=True) for _ in range(count)
    ]
    predictions = create_local_df(spark, rows, "label double, prediction double")
    _, *metrics = evaluate(predictions).first()
    assert metrics == pytest.approx(expected, abs=1e-6)
    names = ("accuracy", "weightedPrecision", "weightedRecall", "f1")
    spark_ml_metrics = [
        MulticlassClassificationEvaluator(metricName=n).evaluate(predictions)
        for n in names
    ]
    assert metrics == pytest.approx(spark_ml_metrics)


def test_metrics_do_not_overflow_on_large_counts(spark):
    counts = create_local_df(
        spark, [(1, 4 * 10**12, 2 * 10**12, 10**12, 3 * 10**12)], COUNTS_SCHEMA
    )
    assert with_metrics(counts).first().precision == pytest.approx(0.72)
    interval = bootstrap_intervals(counts, ["run_id"], ["accuracy"]).first()
    assert 0.699999 < interval.lower_bound < 0.7 < interval.upper_bound < 0.700001


def test_ranking_metrics_are_independent_of_range_count(spark, awkward_data):
    log_df = read_table(spark, awkward_data, "prediction_log")
    assert_same_rows(
        *[
            rows_of(ranking_quality(log_df, "run_id", num_ranges))
            for num_ranges in (2, 500)
        ]
    )


def reference_metric(
    name: str, labels: np.ndarray, predictions: np.ndarray
) -> np.ndarray:
    if name == "accuracy":
        return (labels == predictions).mean(axis=-1)
    weighted_f1 = 0
    for label in (0, 1):
        is_actual = labels == label
        is_predicted = predictions == label
        tp = (is_actual & is_predicted).sum(-1)
        denominator = is_actual.sum(-1) + is_predicted.sum(-1)
        weighted_f1 += is_actual.mean(axis=-1) * 2 * tp / np.maximum(denominator, 1)
    return weighted_f1


@PARAMETRIZE_DATASETS
def test_bootstrap_intervals_match_row_level_resampling(spark, request, data):
    data_dir = request.getfixturevalue(data)
    pairs_by_run = defaultdict(list)
    for row in read_table_rows(data_dir, "prediction_log"):
        if row["label"] in (0, 1) and row["prediction"] in (0, 1):
            pairs_by_run[row["run_id"]].append((row["label"], row["prediction"]))
    intervals = runs.bootstrap_metric_intervals(spark, data_dir).collect()
    assert sorted(row.run_id for row in intervals) == sorted(2 * list(pairs_by_run))
    assert sorted(intervals) == sorted(
        runs.bootstrap_metric_intervals(spark, data_dir).collect()
    )
    for row in intervals:
        labels, predictions = np.array(pairs_by_run[row.run_id], dtype=np.int8).T
        assert row.n == len(labels)
        assert row.estimate == pytest.approx(
            reference_metric(row.metric, labels, predictions)
        )
        sample_indices = np.random.default_rng(0).integers(row.n, size=(4_000, row.n))
        values = reference_metric(
            row.metric, labels[sample_indices], predictions[sample_indices]
        )
        low, high = np.quantile(values, [0.025, 0.975])
        tolerance = (high - low) / 16 + 1 / row.n
        assert (row.lower_bound, row.upper_bound) == pytest.approx(
            (low, high), abs=tolerance
        )


@PARAMETRIZE_DATASETS
def test_score_quantiles_are_within_rank_error_bounds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    groups = defaultdict(list)
    for row in read_table_rows(data_dir, "prediction_log"):
        if row["label"] in (0, 1) and row["probability"] is not None:
            if 0 <= row["probability"] <= 1:
                groups[row["run_id"], row["label"]].append(row["probability"])
    quantiles = runs.approx_score_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 7 * len(groups)
    for row in quantiles:
        values = sorted(groups[row.run_id, row.label])
        assert row.n == len(values) and row.probability in values
        assert (
            bisect_left(values, row.probability) <= (row.pct / 100 + 0.0005) * row.n + 1
        )
        assert (
            bisect_right(values, row.probability)
            >= (row.pct / 100 - 0.0005) * row.n - 1
        )


@PARAMETRIZE_DATASETS
def test_approx_distinct_counts_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = features.approx_distinct_terms(spark, data_dir).collect()
    estimates = {row.scope: row for row in rows}
    for scope, labels in {"negative": {0}, "positive": {1}, "all": {0, 1}}.items():
        posts = [post for post in reference_corpus(data_dir) if post["label"] in labels]
        tokens = [token for post in posts for token in post["tokens"]]
        authors = {post["user_name"] for post in posts} - {None}
        row = estimates[scope]
        assert (row.posts, row.token_occurrences) == (len(posts), len(tokens))
        assert row.distinct_tokens == pytest.approx(len(set(tokens)), rel=0.03)
        assert row.distinct_authors == pytest.approx(len(authors), rel=0.03)


def assert_frequent_within_bounds(
    rows: list, counts: Counter, min_support: float
) -> None:
    min_count = min_support * counts.total()
    assert {token for token in counts if counts[token] >= min_count} <= {
        row.token for row in rows
    }
    for row in rows:
        assert row.label_tokens == counts.total() and counts[row.token] >= min_count / 2
        assert abs(row.estimated_count - counts[row.token]) <= min_count / 4


@PARAMETRIZE_DATASETS
def test_frequent_terms_are_within_error_bounds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = features.approx_frequent_terms(spark, data_dir).collect()
    for label in (0, 1):
        posts = [post for post in reference_corpus(data_dir) if post["label"] == label]
        counts = Counter(token for post in posts for token in post["tokens"])
        assert_frequent_within_bounds(
            [row for row in rows if row.label == label], counts, 0.001
        )


@pytest.mark.parametrize("order", [list, reversed])
def test_frequent_terms_are_found_among_many_rare_terms(spark, order):
    tokens = ["common"] * 1_010 + ["less"] * 480 + [f"rare{n}" for n in range(99_000)]
    posts = [(1.0, [token]) for token in order(tokens)]
    corpus = create_local_df(spark, posts, "label double, tokens array<string>")
    assert_frequent_within_bounds(
        frequent_terms(corpus, 0.01).collect(), Counter(tokens), 0.01
    )
