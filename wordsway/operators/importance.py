"""Global model explanations: top terms by coefficient or feature importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordsway.functions.metrics import gini_gain
from wordsway.operators.ranking import top_ranked


def top_positive_terms(weights: DataFrame, k: int = 30) -> DataFrame:
    """Return ``rank, token, coefficient`` for the ``k`` highest coefficients, even if negative."""
    return top_ranked(
        weights.select("token", "coefficient"), [F.desc("coefficient"), "token"], k
    )


def top_negative_terms(weights: DataFrame, k: int = 30) -> DataFrame:
    """Return ``rank, token, coefficient`` for the ``k`` lowest coefficients, even if positive."""
    return top_ranked(
        weights.select("token", "coefficient"), ["coefficient", "token"], k
    )


def top_important_terms(importances: DataFrame, k: int = 50) -> DataFrame:
    """Return ``rank, token, importance`` for the ``k`` most important terms, including zeros."""
    return top_ranked(
        importances.select("token", "importance"), [F.desc("importance"), "token"], k
    )


def forest_importances(nodes: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute the forest's Gini importance for every ``token`` in ``terms``.

    Importances are normalized per tree and averaged over the trees with positive gain, so they
    sum to 1. They measure how much a term is used, not which class it favours.
    """
    splits = nodes.filter(F.col("token").isNotNull()).withColumn(
        "right_child", 2 * F.col("node_no") + 1
    )
    children = nodes.select(
        "tree_no",
        F.col("node_no").alias("right_child"),
        F.col("neg_rows").alias("right_neg"),
        F.col("pos_rows").alias("right_pos"),
    )
    gains = (
        splits.join(children, ["tree_no", "right_child"])
        .select("tree_no", "token", gini_gain().alias("gain"))
        .filter(F.col("gain") > 0)
    )
    # Both windows are bounded by the model size, regardless of the corpus size.
    importances = (
        gains.withColumn(
            "share", F.col("gain") / F.sum("gain").over(Window.partitionBy("tree_no"))
        )
        .groupBy("token")
        .agg(F.sum("share").alias("share"))
        .withColumn(
            "importance", F.col("share") / F.sum("share").over(Window.partitionBy())
        )
    )
    return (
        terms.join(importances, "token", "left").select("token", "importance").fillna(0)
    )
