"""Local explanations of logistic regression predictions.

The input is the output of :meth:`wordsway.models.logistic.LogisticModel.score`. All operators
are row-wise, so they require no shuffle and also work on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsway.functions.contributions import (
    predicted_class,
    supporting_terms,
    top_tokens_by_sign,
    top_contributions,
)
from wordsway.functions.text import snippet

TOKEN_LISTS = ("top_pos_tokens", "top_neg_tokens")
EXPLANATION_COLUMNS = (*TOKEN_LISTS, "explanations")


def explain_predictions(
    scored: DataFrame, top_k: int = 10, max_per_sign: int = 5
) -> DataFrame:
    """Add the ``top_k`` contributions by magnitude and their top positive and negative tokens.

    The ``top_k`` limit applies before the split by sign, so a list can be empty even if the post
    has smaller contributions of that sign. The lists are never null.
    """
    return scored.withColumn(
        "explanations", top_contributions("terms", top_k)
    ).withColumns(
        {
            "top_pos_tokens": top_tokens_by_sign("explanations", +1, max_per_sign),
            "top_neg_tokens": top_tokens_by_sign("explanations", -1, max_per_sign),
        }
    )


def explanation_rows(scored: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` and the label, prediction and explanation columns for export."""
    return explain_predictions(scored).select(
        *keep_cols, "label", "prediction", *EXPLANATION_COLUMNS
    )


def preview(
    explained: DataFrame, key: str, text_col: str = "text", width: int = 120
) -> DataFrame:
    """Return explanations with truncated text for display. Token lists reflect the full text."""
    return explained.select(
        key,
        snippet(text_col, width).alias("snippet"),
        F.col("prediction").cast("int"),
        *TOKEN_LISTS,
    )


def contribution_rows(scored: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``term_index, token, tf, tfidf, contribution, rank`` per post and vocabulary term."""
    fields = ("term_index", "token", "tf", "tfidf", "contribution")
    # A non-outer explode makes Catalyst infer a filter that evaluates the array a second time.
    exploded = scored.select(
        *keep_cols, F.posexplode_outer("terms").alias("position", "term")
    )
    return exploded.filter(F.col("position").isNotNull()).select(
        *keep_cols,
        *[f"term.{name}" for name in fields],
        (F.col("position") + 1).alias("rank"),
    )


def with_flip_terms(scored: DataFrame) -> DataFrame:
    """Add ``flip_tokens``, the fewest terms whose removal flips the class, and ``flipped_margin``.

    Contributions are additive, so greedily removing the strongest supporting terms is optimal. If
    removing all of them doesn't flip the prediction, the list is empty and the margin is null.
    """
    prediction = F.col("prediction")

    def make_state(num_removed: Column, margin: Column) -> Column:
        return F.struct(num_removed.alias("removed"), margin.alias("margin"))

    def remove_until_flipped(acc: Column, contribution: Column) -> Column:
        return F.when(predicted_class(acc.margin) != prediction, acc).otherwise(
            make_state(acc.removed + 1, acc.margin - contribution)
        )

    initial = make_state(F.lit(0), F.col("margin"))
    is_flipped = predicted_class(F.col("_end.margin")) != prediction
    num_removed = F.when(is_flipped, F.col("_end.removed")).otherwise(0)
    return (
        scored.withColumn("_support", supporting_terms("terms", prediction))
        .withColumn(
            "_end", F.aggregate("_support.contribution", initial, remove_until_flipped)
        )
        .withColumn("flip_tokens", F.slice("_support.token", 1, num_removed))
        .withColumn("flipped_margin", F.when(is_flipped, F.col("_end.margin")))
        .drop("_support", "_end")
    )
