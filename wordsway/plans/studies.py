"""Jobs that train several models and compare them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsway.charts import write_chart_series
from wordsway.functions.metrics import METRICS
from wordsway.models import experiments
from wordsway.models.forest_training import ForestTrainer
from wordsway.models.logistic import LogisticTrainer
from wordsway.operators.evaluation import TIMINGS, confusion_cells, with_metrics
from wordsway.plans import inputs
from wordsway.sources.storage import new_work_folder
from wordsway.sources.tables import read_stop_lists
from wordsway.study import StudySettings, read_outputs, run_study, run_study_on_files


def sentiment_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full study on the delivered CSV files and return its evaluation report."""
    output = output or new_work_folder(spark, "study")
    settings = StudySettings(text=inputs.english_settings(spark, data_dir))
    return run_study_on_files(spark, data_dir, output, settings)


def study_chart_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the study and build the data series for each chart from its reports."""
    output = output or new_work_folder(spark, "study")
    settings = StudySettings(text=inputs.english_settings(spark, data_dir))
    run_study(inputs.split_corpus(spark, data_dir), output, settings)
    return write_chart_series(spark, output)


def sentiment_study_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stop the study after the logistic model, resume it, and return each output's row count."""
    output = output or new_work_folder(spark, "study")
    corpus = inputs.split_corpus(spark, data_dir)
    settings = StudySettings(text=inputs.english_settings(spark, data_dir))
    run_study(corpus, output, settings, stop_after_logistic=True)
    run_study(corpus, output, settings, resume=True)
    counts = [
        df.agg(F.lit(name).alias("output_name"), F.count("*").alias("row_count"))
        for name, df in read_outputs(spark, output).items()
    ]
    return reduce(DataFrame.unionByName, counts)


def _compare_classifiers(
    spark: SparkSession, data_dir: str, side_by_side: bool
) -> DataFrame:
    train, heldout = inputs.train_and_heldout(spark, data_dir)
    trainers = [LogisticTrainer(), ForestTrainer()]
    settings = inputs.english_settings(spark, data_dir)
    return experiments.compare_models(train, heldout, trainers, settings, side_by_side)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out metrics and timings for both classifiers without writing any output."""
    counts = _compare_classifiers(spark, data_dir, side_by_side=False)
    return with_metrics(counts).select("model", "n", *METRICS, *TIMINGS)


def heldout_confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both classifiers on the same split and return their confusion matrices."""
    counts = _compare_classifiers(spark, data_dir, side_by_side=True)
    return confusion_cells(counts, ["model"]).drop("label_share")


def cross_validate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the ridge penalty by three-fold cross-validation."""
    corpus = inputs.corpus(spark, data_dir)
    settings = inputs.english_settings(spark, data_dir)
    return experiments.cross_validate(corpus, (0.0, 0.001, 0.01, 0.1), settings)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure accuracy after training on 25%, 50%, 75% and 100% of the training posts."""
    train, heldout = inputs.train_and_heldout(spark, data_dir)
    train_sizes = (1_750, 3_500, 5_250, 7_000)
    settings = inputs.english_settings(spark, data_dir)
    return experiments.accuracy_by_training_size(train, heldout, train_sizes, settings)


def stop_list_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train once per stop list to measure the effect of keeping negations or removing noise."""
    train, heldout = inputs.train_and_heldout(spark, data_dir)
    return experiments.compare_stop_lists(
        train, heldout, read_stop_lists(spark, data_dir)
    )


def forest_size_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare random forest accuracy and runtime across vocabulary sizes and tree depths."""
    train, heldout = inputs.train_and_heldout(spark, data_dir)
    settings = inputs.english_settings(spark, data_dir)
    return experiments.compare_forest_sizes(
        train, heldout, (1_000, 5_000), (5, 10), settings
    )


def top_term_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on resampled posts and report how often each top term stays in the top 30."""
    train, _ = inputs.train_and_heldout(spark, data_dir)
    return experiments.term_stability(train, inputs.english_settings(spark, data_dir))
