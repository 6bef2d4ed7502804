"""Tests for sentiment by author: totals are independent of partitioning and task sizes are bounded.

All posts and user names are synthetic.
"""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import get_executed_plan
from wordsway.execution import create_local_df
from wordsway.models.logistic import JoinedLogisticModel, LogisticModel
from wordsway.models.vocabulary import Vocabulary
from wordsway.operators import influence
from wordsway.operators.influence import sentiment_by_author

FILLER_TOKENS = [f"w{i}" for i in range(40)]
WEIGHTS = {"good": 1.0, "bad": -1.0, "zero": 0.0, **dict.fromkeys(FILLER_TOKENS, 1.5)}
SCHEMA = "row_id bigint, user_name string, label double, text string"


@pytest.fixture(scope="module")
def model(spark):
    vocabulary = Vocabulary(list(WEIGHTS), np.ones(len(WEIGHTS)))
    return LogisticModel(vocabulary, np.array(list(WEIGHTS.values())), -0.5)


@pytest.fixture(params=["broadcast", "joined"])
def any_model(spark, model, request):
    if request.param == "broadcast":
        return model
    return JoinedLogisticModel(model.term_table(spark), model.intercept)


def make_posts(spark, num_posts, author, text, partitions=4):
    return spark.range(num_posts, numPartitions=partitions).select(
        author.alias("user_name"), F.lit(1.0).alias("label"), text.alias("text")
    )


def get_shuffle_stages(df) -> list:
    """Run a query and return its shuffle stages, the earliest first."""

    def iter_shuffle_stages(node):
        is_stage = node.nodeName().endswith("QueryStage")
        children = [node.children().apply(n) for n in range(node.children().size())]
        for child in [node.plan()] if is_stage else children:
            yield from iter_shuffle_stages(child)
        if node.nodeName() == "ShuffleQueryStage":
            yield node

    df.collect()
    return list(
        iter_shuffle_stages(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def test_counts_edge_case_and_duplicate_posts(spark, any_model):
    rows = [
        (1, None, 1.0, "good good"),
        (1, None, 1.0, "good good"),
        (2, None, 1.0, "bad bad bad"),
        (3, None, 0.0, None),
        (4, "", 0.0, "bad good"),
        (5, "Ann", None, "good"),
        (None, "ann", 1.0, "zero"),
        (6, "wordless", 0.0, ""),
        (7, "wordless", 1.0, "unknown"),
    ]
    expected = {
        (None, 4, 3, 2, 0.75, -0.25, "good"),
        ("", 1, 0, 0, 1.0, -0.5, "good"),
        ("Ann", 1, 0, 1, 0.0, 0.5, "good"),
        ("ann", 1, 1, 0, 0.0, -0.5, "zero"),
        ("wordless", 2, 1, 0, 0.5, -0.5, None),
    }

    def summarize(posts):
        return set(
            sentiment_by_author(
                create_local_df(spark, posts, SCHEMA), any_model
            ).collect()
        )

    assert summarize([]) == set()
    assert summarize(rows) == expected
    # With one long post dominating the input, every other author fits in a single task.
    long_post = (8, "long", 0.0, "bad " * 5_000)
    long_post_summary = ("long", 1, 0, 0, 1, -5_000.5, "bad")
    assert summarize([*rows, long_post]) == {*expected, long_post_summary}


@pytest.mark.parametrize("author", ["bot", None])
def test_global_top_word_need_not_rank_first_in_any_partition(spark, any_model, author):
    rows = [(1, author, 1.0, f"good {f'{word} ' * 26}") for word in FILLER_TOKENS]
    summary_df = sentiment_by_author(create_local_df(spark, rows, SCHEMA), any_model)
    assert summary_df.collect() == [(author, 40, 40, 40, 1.0, 39.5, "good")]


@pytest.mark.parametrize("bot_posts", [0, 400])
def test_shuffles_posts_instead_of_exploded_tokens(spark, model, bot_posts):
    author = F.when(F.col("id") < bot_posts, -1).otherwise(F.col("id") % 500)
    summary_df = sentiment_by_author(
        make_posts(spark, 2_000, author, F.lit(" ".join(FILLER_TOKENS))), model
    )
    row_counts = [
        stage.getRuntimeStatistics().rowCount().get()
        for stage in get_shuffle_stages(summary_df)
    ]
    assert max(map(int, row_counts)) == 2_000
    plan = get_executed_plan(summary_df)
    assert "HashAggregate" not in plan and plan.count("Sort [") <= len(row_counts)


@pytest.mark.parametrize("bot", ["bot", None])
def test_duplicate_posts_from_skewed_author_are_spread_across_partitions(
    spark, model, bot
):
    author = F.when(F.col("id") % 2 == 0, bot).otherwise(F.col("id").cast("string"))
    posts_df = make_posts(spark, 4_000, author, F.lit("good bad"), partitions=40)
    first_shuffle = get_shuffle_stages(sentiment_by_author(posts_df, model))[0]
    partition_sizes = [
        len(rows) for rows in first_shuffle.execute().toJavaRDD().glom().collect()
    ]
    assert sum(partition_sizes) == 4_000 and max(partition_sizes) < 1_200


def test_partition_count_scales_with_text_size(spark, model, monkeypatch):
    monkeypatch.setattr(influence, "_TEXT_BYTES_PER_TASK", 500)

    def get_num_partitions(num_posts):
        summary_df = sentiment_by_author(
            make_posts(spark, num_posts, F.col("id"), F.lit("good")), model
        )
        return int(
            re.search(r"(\d+)\), REPARTITION_BY_NUM", get_executed_plan(summary_df))[1]
        )

    assert (get_num_partitions(1_000), get_num_partitions(3_000)) == (10, 30)


def test_skewed_author_limit_does_not_affect_results(spark, model, monkeypatch):
    monkeypatch.setattr(influence, "_MAX_SHARED_AUTHORS", 1)
    summary_df = sentiment_by_author(
        make_posts(spark, 90, F.col("id") % 3, F.lit("bad")), model
    )
    assert sorted(summary_df.collect()) == [
        (n, 30, 30, 0, 0.0, -1.5, "bad") for n in range(3)
    ]
