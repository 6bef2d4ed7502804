"""Tests for physical plan properties that determine whether jobs scale."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import get_executed_plan
from wordsway import execution
from wordsway.models.store import load_term_weights
from wordsway.operators.influence import term_influence
from wordsway.operators.probabilities import ranking_quality
from wordsway.plans import features, loading, saved_forest, saved_logistic
from wordsway.sources.tables import read_table


def name_of(job) -> str:
    return job.__name__


@pytest.mark.parametrize(
    "job",
    [
        features.remove_stop_words,
        saved_logistic.score_saved_logistic,
        saved_logistic.token_contributions,
        saved_logistic.prediction_flip_terms,
    ],
    ids=name_of,
)
def test_per_post_jobs_tokenize_once_without_shuffle_or_python_udfs(
    spark, small_data, job
):
    plan = get_executed_plan(job(spark, small_data))
    assert plan.count("regexp_extract_all") == 1
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


@pytest.mark.parametrize(
    "job",
    [
        saved_forest.score_saved_forest,
        saved_forest.forest_path_explanations,
        saved_forest.forest_shapley_explanations,
    ],
    ids=name_of,
)
def test_forest_jobs_use_one_arrow_pass_without_shuffle(spark, small_data, job):
    plan = get_executed_plan(job(spark, small_data))
    assert plan.count("regexp_extract_all") == plan.count("Arrow") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "job",
    [
        features.fit_vocabulary,
        features.vocabulary_coverage,
        features.term_class_association,
        features.unknown_feed_terms,
        features.approx_distinct_terms,
        features.approx_frequent_terms,
        saved_logistic.author_sentiment,
        saved_logistic.accuracy_by_text_slice,
        saved_logistic.daily_sentiment_drivers,
        saved_logistic.explanation_fidelity,
        saved_logistic.misleading_terms,
        saved_logistic.model_release_flips,
        saved_forest.logistic_forest_agreement,
        saved_forest.forest_term_ablation,
    ],
    ids=name_of,
)
def test_aggregations_tokenize_once_without_nested_loop_or_cartesian_joins(
    spark, small_data, job
):
    plan = get_executed_plan(job(spark, small_data))
    assert plan.count("regexp_extract_all") == 1
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize(
    "job",
    [saved_logistic.confident_errors, saved_logistic.misleading_terms],
    ids=name_of,
)
def test_top_k_jobs_apply_partial_limit_before_shuffle(spark, small_data, job):
    limits = [
        line
        for line in get_executed_plan(job(spark, small_data)).splitlines()
        if "Limit" in line
    ]
    assert any("WindowGroupLimit" in line and "Partial" in line for line in limits)


def test_cleaning_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(loading.split_by_key(session, small_data))
    assert "In(target, [0,4])" in plan and "IsNotNull(text)" in plan
    assert "ReadSchema: struct<row_id:bigint,target:string,text:string>" in plan


def count_table_scans(df, job) -> float:
    """Return the average number of times each row of ``df`` is read across a job's actions."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    count_udf = F.udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()
    job(df.filter(count_udf())).collect()
    return rows_read.value / df.count()


def test_ranking_metrics_scan_prediction_log_once(spark, small_data):
    log_df = read_table(spark, small_data, "prediction_log")
    assert count_table_scans(log_df, lambda df: ranking_quality(df, "run_id")) == 1


def test_term_influence_scans_posts_once(spark, small_data):
    posts = read_table(spark, small_data, "tweets")
    model = load_term_weights(spark, small_data)
    assert count_table_scans(posts, lambda df: term_influence(df, model)) == 1


@pytest.mark.parametrize(
    "job",
    [
        loading.corpus_preview,
        features.fit_vocabulary,
        saved_logistic.explanation_preview,
        saved_forest.saved_forest_top_terms,
    ],
    ids=name_of,
)
def test_limits_use_take_ordered_instead_of_global_sort(spark, small_data, job):
    plan = get_executed_plan(job(spark, small_data))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_repartitions_only_tables_with_low_scan_parallelism(
    spark, medium_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(execution, "_MIN_SPLIT_BYTES", 1_000)
    posts = pq.read_table(f"{medium_data}/tweets.parquet")
    pq.write_table(posts, tmp_path / "tweets.parquet", row_group_size=500)
    multi_row_group_df = read_table(spark, str(tmp_path), "tweets")
    assert execution.spread(multi_row_group_df, "row_id") is multi_row_group_df

    single_row_group_df = read_table(spark, medium_data, "tweets")
    is_repartitioned = (
        execution.spread(single_row_group_df, "row_id") is not single_row_group_df
    )
    assert is_repartitioned == (spark.sparkContext.defaultParallelism > 1)
    monkeypatch.setattr(execution, "_MAX_SPLIT_BYTES", 1_000)
    assert execution.spread(single_row_group_df, "row_id") is single_row_group_df
