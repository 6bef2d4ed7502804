"""Tests for train/test splits, sampling and top-term ranking."""

import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, reference_corpus, rows_of
from wordsway.execution import create_local_df
from wordsway.functions.sampling import bootstrap_count
from wordsway.operators import ranking
from wordsway.operators.importance import top_negative_terms, top_positive_terms
from wordsway.operators.ranking import head, keyed_sample, with_rank
from wordsway.operators.splits import split_at_random, split_by_key, get_train_test
from wordsway.plans import loading


def is_about_seventy_percent(train_count: int, total: int) -> bool:
    return abs(train_count - 0.7 * total) <= 4 * math.sqrt(0.21 * total)


def test_random_split_preserves_rows_and_splits_classes_proportionally(
    spark, medium_data
):
    rows = rows_of(loading.split_random(spark, medium_data))
    for label in (0.0, 1.0):
        splits = [row["split"] for row in rows if row["label"] == label]
        assert set(splits) == {"train", "test"}
        assert is_about_seventy_percent(splits.count("train"), len(splits))

    def select_fields(post):
        return {name: post[name] for name in ("row_id", "user_name", "text", "label")}

    assert_same_rows(
        list(map(select_fields, rows)),
        list(map(select_fields, reference_corpus(medium_data))),
    )


@pytest.mark.parametrize("split", [split_at_random, split_by_key])
def test_keyed_splits_are_stable_after_repartitioning_and_appends(spark, split):
    original_rows = rows_of(split(spark.range(500, numPartitions=1), "id"))
    repartitioned_df = split(spark.range(900).repartition(7), "id").filter("id < 500")
    assert_same_rows(rows_of(repartitioned_df), original_rows)
    assert (
        rows_of(split(spark.range(500, numPartitions=1), "id", seed=1)) != original_rows
    )


def test_random_split_does_not_require_key(spark):
    train_df, test_df = get_train_test(
        split_at_random(spark.range(5_000, numPartitions=3))
    )
    assert train_df.count() + test_df.count() == 5_000
    assert is_about_seventy_percent(train_df.count(), 5_000)


def test_sample_of_sorted_rows_covers_full_range(spark):
    sample_df = keyed_sample(spark.range(10_000), "id", 400)
    assert sample_df.columns == ["id"]
    assert 160 < sample_df.filter("id < 5000").count() < 240
    assert head(spark.range(10), 3).count() == 3


def test_bootstrap_counts_have_mean_and_variance_one(spark):
    counts_df = spark.range(100_000).select(bootstrap_count("id").alias("n"))
    assert counts_df.agg(F.avg("n"), F.var_pop("n")).first() == pytest.approx(
        (1, 1), abs=0.02
    )


def test_top_terms_do_not_filter_by_sign_and_break_ties_by_token(spark):
    rows = [("tea", 2.0), ("day", 2.0), ("rain", 0.0), ("bad", -1.0)]
    weights_df = create_local_df(spark, rows, "token string, coefficient double")
    assert [row[:2] for row in top_positive_terms(weights_df, 2).collect()] == [
        (1, "day"),
        (2, "tea"),
    ]
    assert [row.token for row in top_negative_terms(weights_df, 3).collect()] == [
        "bad",
        "rain",
        "day",
    ]
    assert top_positive_terms(weights_df, 0).count() == 0


def test_ranks_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = with_rank(session.range(1_000), [F.desc("id")])
    assert sorted(ranked_df.collect()) == [
        (row_id, 1_000 - row_id) for row_id in range(1_000)
    ]


def test_per_partition_limit_on_large_scan_returns_same_sample(spark, monkeypatch):
    df = spark.range(0, 5_000, 1, 20)
    expected = keyed_sample(df, "id", 40).collect()
    monkeypatch.setattr(ranking, "estimated_tasks", lambda _: 1_000_000)
    sample_df = keyed_sample(df, "id", 40)
    assert sample_df.collect() == expected
    plan = sample_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("RepartitionByExpression") < plan.index(
        "monotonically_increasing_id"
    )
