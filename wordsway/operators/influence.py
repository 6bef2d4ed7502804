"""Term contributions to a model's predictions, aggregated by term, author and period.

Terms are partially aggregated before the shuffle, so even a term found in a third of the posts
adds only one row per task and group. Similarly skewed authors are salted across many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordsway.execution import create_local_df, get_shuffle_partitions
from wordsway.models.logistic import (
    AnyLogisticModel,
    LogisticModel,
    with_total_contribution,
)
from wordsway.operators.explanations import contribution_rows
from wordsway.operators.ranking import head, top_per_group, with_rank

# Aggregating by author sorts one row per in-vocabulary term, many times the size of the raw text.
_TEXT_BYTES_PER_TASK = 4 * 1024**2
# Size each salt bucket at a fraction of a task's load, since several may hash to one partition.
_SALT_BUCKETS_PER_TASK = 8
_MAX_SHARED_AUTHORS = 10_000
_POST_METRICS = ("posts", "positive_labels", "positive_predictions", "right", "margin")


def term_influence(
    posts: DataFrame, model: AnyLogisticModel, top_k: int = 10
) -> DataFrame:
    """Return ``posts``, ``total_contribution`` and ``rank`` by absolute total for each model term.

    ``top_posts`` counts the posts in which the term is among the ``top_k`` contributors.
    """
    counts = (
        contribution_rows(model.score(posts))
        .groupBy("token")
        .agg(
            F.count("*").alias("posts"),
            F.sum("tf").alias("tf"),
            F.count_if(F.col("rank") <= top_k).alias("top_posts"),
        )
    )
    terms = model.term_table(posts.sparkSession).select("token", "term_index")
    totals = terms.join(with_total_contribution(counts, model), "token", "left").fillna(
        0
    )
    ranked = with_rank(totals, [F.desc(F.abs("total_contribution")), "term_index"])
    return ranked.select("token", "posts", "total_contribution", "top_posts", "rank")


def _plan_author_salting(corpus: DataFrame, author_col: str) -> tuple[int, DataFrame]:
    """Return the partition count and the largest authors' bucket counts (``_author, _shares``).

    Both affect only partitioning, never the results.
    """
    spark = corpus.sparkSession
    text_bytes = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    sizes = (
        corpus.rollup(author_col)
        .agg(text_bytes, F.grouping_id())
        .toDF("author", "size", "is_total")
    )
    largest = (
        head(sizes, _MAX_SHARED_AUTHORS + 1, [F.desc("size")]).toArrow().to_pylist()
    )
    total_bytes = max((row["size"] for row in largest), default=0)
    num_partitions = max(
        get_shuffle_partitions(spark), math.ceil(total_bytes / _TEXT_BYTES_PER_TASK)
    )
    bucket_bytes = total_bytes / (num_partitions * _SALT_BUCKETS_PER_TASK)
    authors = [row for row in largest if not row["is_total"]]
    # With an empty list, Catalyst would constant-fold the salt and lose the output partitioning.
    skewed_authors = [row for row in authors if row["size"] > bucket_bytes] or authors[
        :1
    ]
    bucket_counts = [
        (row["author"], math.ceil(row["size"] / bucket_bytes)) for row in skewed_authors
    ]
    author_type = sizes.schema["author"].dataType.simpleString()
    return num_partitions, create_local_df(
        spark, bucket_counts, f"_author {author_type}, _shares int"
    )


def _explode_terms(scored: DataFrame, *keep: str) -> DataFrame:
    """Explode ``terms`` into one row per term, keeping at least one row per post.

    Post-level metrics are set only on each post's first row, so one scoring pass gives both
    per-post and per-term totals.
    """
    label = F.col("label")
    prediction = F.col("prediction")
    is_first_row = F.coalesce("position", F.lit(0)) == 0
    terms = F.posexplode_outer("terms").alias("position", "term")
    return scored.select(*keep, label, prediction, "margin", terms).select(
        *keep,
        "term.*",
        F.when(is_first_row, 1).otherwise(0).alias("posts"),
        F.when(is_first_row & (label == 1), 1).otherwise(0).alias("positive_labels"),
        F.when(is_first_row & (prediction == 1), 1)
        .otherwise(0)
        .alias("positive_predictions"),
        F.when(is_first_row & (label == prediction), 1).otherwise(0).alias("right"),
        F.when(is_first_row, F.col("margin")).alias("margin"),
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _top_term(field: str) -> Column:
    """Select ``term_index`` and ``field`` of a group's top term by absolute contribution, if any."""
    candidate = F.struct(-F.abs("total_contribution"), "term_index", field)
    return F.min(F.when(F.col("term_index").isNotNull(), candidate))


def _get_top_term_candidates(
    scored: DataFrame,
    model: LogisticModel,
    author_col: str,
    num_partitions: int,
    bucket_counts: DataFrame,
) -> DataFrame:
    """Return each author's top-term candidates, with ``tf`` summed over all the author's posts.

    An unsalted author is reduced to one row within a single task. A salted author keeps every
    term, since the overall top term may not rank first in any one bucket. Summing the post-level
    metrics over an author's rows gives that author's totals.
    """
    # Include the partition ID so that duplicate texts are also spread across buckets.
    salt = F.hash("term_index", F.spark_partition_id())
    salted = (
        scored.select(
            author_col, "label", "prediction", "margin", "terms.term_index", "terms.tf"
        )
        .join(
            F.broadcast(bucket_counts),
            F.col(author_col).eqNullSafe(F.col("_author")),
            "left",
        )
        .withColumn("_share", F.when(F.col("_shares") > 1, F.pmod(salt, "_shares")))
        .repartition(num_partitions, author_col, "_share")
        .withColumn("terms", F.arrays_zip("term_index", "tf"))
    )
    group_cols = (author_col, "_share", "_kept_term")
    # The next groupBy reuses the window's sort. Hash aggregates would buffer each term twice more.
    counts = (
        _explode_terms(salted, author_col, "_share")
        .withColumn(
            "_kept_term", F.when(F.col("_share").isNotNull(), F.col("term_index"))
        )
        .withColumn(
            "tf", F.sum("tf").over(Window.partitionBy(*group_cols, "term_index"))
        )
        .withColumn("task_tf", F.col("tf"))
    )
    return (
        with_total_contribution(counts, model, on="term_index")
        .groupBy(*group_cols)
        .agg(*_sum_columns(*_POST_METRICS), _top_term("task_tf").alias("top"))
        .select(author_col, *_POST_METRICS, "top.term_index", "top.task_tf")
        .withColumn(
            "tf", F.sum("task_tf").over(Window.partitionBy(author_col, "term_index"))
        )
    )


def sentiment_by_author(
    corpus: DataFrame, model: AnyLogisticModel, author_col: str = "user_name"
) -> DataFrame:
    """Return each author's labelled and predicted sentiment and top contributing term.

    There are nearly as many (author, term) pairs as tokens, too many to hold in memory during a
    scan. Posts are therefore repartitioned by author first, then exploded in tasks of bounded
    size. An eager pass over the text sizes determines the partition count.
    """
    scored = model.score(corpus)
    if isinstance(model, LogisticModel):
        num_partitions, bucket_counts = _plan_author_salting(corpus, author_col)
        counts = _get_top_term_candidates(
            scored, model, author_col, num_partitions, bucket_counts
        )
        totals = with_total_contribution(counts, model, on="term_index")
    else:
        # A join-based model shuffles to look up weights, so no task can reduce an author locally.
        by_term = _explode_terms(scored, author_col).groupBy(
            author_col, "term_index", "token"
        )
        totals = with_total_contribution(
            by_term.agg(*_sum_columns(*_POST_METRICS, "tf")), model
        )
    return totals.groupBy(author_col).agg(
        F.sum("posts").alias("posts"),
        F.sum("positive_labels").alias("positive_labels"),
        F.sum("positive_predictions").alias("positive_predictions"),
        (F.sum("right") / F.sum("posts")).alias("accuracy"),
        (F.sum("margin") / F.sum("posts")).alias("mean_margin"),
        _top_term("token")["token"].alias("top_token"),
    )


def strongest_terms_by_period(
    posts: DataFrame, model: AnyLogisticModel, period_col: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` positive and ``k`` negative terms per period by total contribution."""
    total_contribution = F.col("total_contribution")
    counts = (
        contribution_rows(model.score(posts), period_col)
        .groupBy(period_col, "term_index", "token")
        .agg(F.count("*").alias("posts"), F.sum("tf").alias("tf"))
    )
    totals = (
        with_total_contribution(counts, model)
        .filter(total_contribution != 0)
        .withColumn(
            "direction",
            F.when(total_contribution > 0, "positive").otherwise("negative"),
        )
    )
    order = [F.desc(F.abs(total_contribution)), "term_index"]
    return top_per_group(totals, [period_col, "direction"], order, k).select(
        period_col, "direction", "rank", "token", "posts", "total_contribution"
    )


def removal_impact(effects: DataFrame, tokens: DataFrame) -> DataFrame:
    """Measure how removing each token in ``tokens`` changes a forest's predictions.

    ``effects`` comes from :meth:`wordsway.models.forest.ForestModel.removals` and must include
    ``label``. ``correct_lost`` is negative when removing the token improves accuracy.
    """
    pred_before = F.col("probability") > 0.5
    pred_after = F.col("probability_without") > 0.5
    is_positive = F.col("label") == 1
    correct_lost = (pred_before == is_positive).cast("int") - (
        pred_after == is_positive
    ).cast("int")
    impact = effects.groupBy("token").agg(
        F.count("*").alias("posts"),
        F.count_if(pred_before != pred_after).alias("flipped_posts"),
        F.sum(correct_lost).alias("correct_lost"),
    )
    return (
        tokens.select("token")
        .dropna()
        .distinct()
        .join(impact, "token", "left")
        .fillna(0)
    )
