"""Jobs that apply and explain the saved random forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsway.models.store import load_forest, load_logistic, saved_terms
from wordsway.operators.diagnostics import compute_model_agreement
from wordsway.operators.importance import forest_importances, top_important_terms
from wordsway.operators.influence import removal_impact
from wordsway.plans import inputs
from wordsway.sources.tables import read_table


def score_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every post by averaging the leaf probabilities across trees."""
    scored_df = load_forest(spark, data_dir).score(inputs.all_posts(spark, data_dir))
    return scored_df.select("row_id", "probability", "prediction")


def saved_forest_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's top 50 terms by impurity-based feature importance."""
    nodes_df = read_table(spark, data_dir, "saved_tree_nodes")
    return top_important_terms(
        forest_importances(nodes_df, saved_terms(spark, data_dir))
    )


def forest_path_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each prediction to the post's terms used in splits along its decision paths."""
    path_df = load_forest(spark, data_dir).path_credits(
        inputs.all_posts(spark, data_dir), "row_id"
    )
    return path_df.filter(F.col("tests") > 0).select(
        "row_id", "token", "tests", F.col("path_credit").alias("contribution")
    )


def forest_shapley_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each prediction to the post's terms using exact Shapley values."""
    return load_forest(spark, data_dir).shapley_values(
        inputs.all_posts(spark, data_dir), "row_id"
    )


def forest_term_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each term's importance by counting the predictions that flip when it is removed."""
    ablation_df = load_forest(spark, data_dir).removals(
        inputs.corpus(spark, data_dir), "label"
    )
    return removal_impact(ablation_df, read_table(spark, data_dir, "saved_tree_nodes"))


def logistic_forest_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the saved logistic and forest models' predictions against the true label."""
    corpus_df = inputs.corpus(spark, data_dir)
    return compute_model_agreement(
        corpus_df, load_logistic(spark, data_dir), load_forest(spark, data_dir)
    )
