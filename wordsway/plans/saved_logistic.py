"""Jobs that apply, explain and audit the saved logistic model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordsway.functions.calendar import utc_day
from wordsway.models.store import load_logistic, load_term_weights, saved_terms
from wordsway.operators import diagnostics, drift, explanations, influence
from wordsway.operators.corpus import drop_empty_text
from wordsway.operators.ranking import keyed_sample
from wordsway.plans import inputs
from wordsway.sources.reports import read_explanations, write_explanations
from wordsway.sources.storage import new_work_folder
from wordsway.term_reports import NEGATIVE_TERMS, POSITIVE_TERMS, read_chart_series


def _scored_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_logistic(spark, data_dir).score(inputs.corpus(spark, data_dir))


def _scored_sample(spark: SparkSession, data_dir: str, posts: int) -> DataFrame:
    sample_df = keyed_sample(inputs.corpus(spark, data_dir), "row_id", posts)
    return load_logistic(spark, data_dir).score(sample_df)


def _export_explanations(
    scored_df: DataFrame, output: str | None, single_file: bool
) -> DataFrame:
    spark = scored_df.sparkSession
    output = output or new_work_folder(spark, "export")
    explanations_df = explanations.explanation_rows(scored_df, "row_id", "text")
    write_explanations(explanations_df, f"{output}/explanations", single_file)
    return read_explanations(spark, f"{output}/explanations", explanations_df.schema)


def score_saved_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every post. Posts with no in-vocabulary terms are scored on the intercept alone."""
    scored_df = load_logistic(spark, data_dir).score(inputs.all_posts(spark, data_dir))
    return scored_df.select(
        "row_id", "known_tokens", "margin", "probability", "prediction"
    )


def token_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each post's score into ranked contributions, with one row per post and token."""
    scored_df = load_term_weights(spark, data_dir).score(
        inputs.all_posts(spark, data_dir)
    )
    return explanations.contribution_rows(scored_df, "row_id").drop("term_index")


def explain_all_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export explanations for all labelled posts as JSON Lines, written in parallel."""
    return _export_explanations(
        _scored_corpus(spark, data_dir), output, single_file=False
    )


def explanation_sample_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export a deterministic sample of 2,000 explanations to a single file for manual review."""
    return _export_explanations(
        _scored_sample(spark, data_dir, 2_000), output, single_file=True
    )


def explanation_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return abbreviated explanations for a sample of five posts."""
    explanations_df = explanations.explain_predictions(
        _scored_sample(spark, data_dir, 5)
    )
    return explanations.preview(explanations_df, "row_id")


def prediction_flip_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest set of terms whose removal would flip each labelled post's prediction."""
    flips_df = explanations.with_flip_terms(_scored_corpus(spark, data_dir))
    return flips_df.select("row_id", "prediction", "flip_tokens", "flipped_margin")


def term_chart_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the model's top-term reports, then read them back as bar chart series."""
    output = output or new_work_folder(spark, "term-reports")
    for report in (POSITIVE_TERMS, NEGATIVE_TERMS):
        report.write(saved_terms(spark, data_dir), output)
    return read_chart_series(spark, output)


def global_term_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank terms by absolute total contribution across the corpus, not by coefficient alone."""
    model = load_term_weights(spark, data_dir)
    ranked_df = influence.term_influence(
        inputs.corpus(spark, data_dir), model, top_k=10
    )
    return ranked_df.withColumnRenamed("top_posts", "top_ten_posts")


def author_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate labelled and predicted sentiment by author, with their top contributing term."""
    corpus_df = inputs.corpus(spark, data_dir)
    return influence.sentiment_by_author(corpus_df, load_logistic(spark, data_dir))


def daily_sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's top ten positive and top ten negative terms per day by contribution."""
    feed_df = inputs.current_feed(spark, data_dir).dropna(subset="posted_at")
    posts_df = feed_df.withColumn("day", utc_day("posted_at"))
    return influence.strongest_terms_by_period(
        posts_df, load_term_weights(spark, data_dir), "day"
    )


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily term and score drift in the feed relative to the corpus."""
    model = load_logistic(spark, data_dir)
    feed_df = drop_empty_text(inputs.current_feed(spark, data_dir)).dropna(
        subset="posted_at"
    )
    scored_df = model.score(feed_df.withColumn("day", utc_day("posted_at")))
    return drift.daily_drift(model.score(inputs.corpus(spark, data_dir)), scored_df)


def accuracy_by_text_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy where text handling is weakest: negations, Arabic, unknown words and long posts."""
    return diagnostics.accuracy_by_slice(
        _scored_corpus(spark, data_dir), diagnostics.text_slices()
    )


def misleading_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that contribute most to the wrong class in misclassified posts."""
    corpus_df = inputs.corpus(spark, data_dir)
    return diagnostics.most_misleading_terms(corpus_df, load_logistic(spark, data_dir))


def confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-confidence misclassifications, each with its top contributing term."""
    corpus_df = inputs.corpus(spark, data_dir)
    return diagnostics.most_confident_errors(
        corpus_df, load_logistic(spark, data_dir), "row_id"
    )


def explanation_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the top k terms reproduce the full prediction, for k from 1 to 10."""
    model = load_logistic(spark, data_dir)
    return diagnostics.compute_explanation_fidelity(
        model.score(inputs.corpus(spark, data_dir)), model.intercept
    )


def model_release_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find predictions that flip from the previous model to the current one, with driver terms."""
    previous = load_logistic(spark, data_dir, "previous")
    current = load_logistic(spark, data_dir)
    return diagnostics.find_prediction_flips(
        inputs.all_posts(spark, data_dir), previous, current, "row_id"
    )
