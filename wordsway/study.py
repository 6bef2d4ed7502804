"""End-to-end study pipeline: train both classifiers on one split, then compare and explain them.

A completed study folder contains:

- ``corpus`` and ``vocabulary``: the split and the features that both models share;
- ``models/<name>`` and ``predictions/model=<name>``: each model and its held-out predictions;
- ``lr_top_positive_terms``, ``lr_top_negative_terms``, ``rf_top_features``: top terms, as CSV;
- ``explanations``: a sample of explained held-out posts, as one JSON-lines file;
- ``evaluation_results`` and ``confusion_matrices``: the model comparison, as CSV.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsway.execution import cached, create_local_df, spread
from wordsway.functions.metrics import METRICS
from wordsway.models.forest_training import ForestTrainer
from wordsway.models.logistic import LogisticTrainer
from wordsway.models.store import load_forest, load_logistic, save_model, saved_terms
from wordsway.models.training import Classifier, Trainer, TrainingSet, training_set
from wordsway.models.vocabulary import Vocabulary
from wordsway.operators.corpus import labelled_corpus
from wordsway.operators.evaluation import (
    TIMINGS,
    confusion_cells,
    counts_per_run,
    with_metrics,
)
from wordsway.operators.explanations import explanation_rows
from wordsway.operators.importance import forest_importances
from wordsway.operators.ranking import keyed_sample
from wordsway.operators.splits import split_at_random, get_train_test
from wordsway.operators.terms import TextSettings, fit_vocabulary
from wordsway.sources import storage
from wordsway.sources.csv_files import read_csv_folder
from wordsway.sources.deliveries import parse_deliveries
from wordsway.sources.progress import OutputFolder
from wordsway.sources.reports import (
    read_explanations,
    read_report,
    write_explanations,
    write_report,
)
from wordsway.sources.tables import read_table, table_path, write_table
from wordsway.term_reports import (
    FOREST_TERMS,
    NEGATIVE_TERMS,
    POSITIVE_TERMS,
    TermReport,
)

_CORPUS_SCHEMA = "row_id bigint, text string, label double, split string"
_PREDICTIONS_SCHEMA = (
    "row_id bigint, label double, probability double, prediction double, model string"
)
_EXPLANATIONS_SCHEMA = (
    "row_id bigint, text string, label double, prediction double, top_pos_tokens array<string>, "
    "top_neg_tokens array<string>, explanations array<struct<token:string,contribution:double>>"
)
_CONFUSION_SCHEMA = "model string, label int, prediction int, n bigint, label_rows bigint, label_share double"
_EVALUATION_SCHEMA = (
    "model string, corpus_rows bigint, accuracy double, precision double, recall double, "
    "f1 double, train_seconds double, predict_seconds double"
)


@dataclass(frozen=True)
class StudySettings:
    """Configuration that, together with the corpus, determines a study's results."""

    text: TextSettings = TextSettings()
    logistic: LogisticTrainer = LogisticTrainer()
    forest: ForestTrainer = ForestTrainer()
    explained_posts: int = 2_000


def _read_records_with_row_id(
    spark: SparkSession, folder: str, csv_options: dict
) -> DataFrame:
    if storage.exists(spark, table_path(folder, "tweet_files")):
        records_df = parse_deliveries(
            read_table(spark, folder, "tweet_files"), "position"
        )
        return records_df.withColumn("row_id", F.xxhash64("file_id", "position"))
    # Records have no natural key. Surrogate keys are generated directly on the file scan, so they
    # are stable across task retries, and they become permanent when the study writes its corpus.
    records_df = read_csv_folder(spark, folder, **csv_options)
    return records_df.withColumn("row_id", F.monotonically_increasing_id())


def run_study_on_files(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    settings: StudySettings = StudySettings(),
    resume: bool = False,
    **csv_options,
) -> DataFrame:
    """Run the study on raw CSV files with a random split and return the saved evaluation report.

    ``input_folder`` contains either the CSV files or a ``tweet_files`` table with one file per row.
    """
    records_df = _read_records_with_row_id(spark, input_folder, csv_options)
    run_study(
        split_at_random(labelled_corpus(records_df), "row_id"),
        output_folder,
        settings,
        resume,
    )
    return read_evaluation(spark, output_folder)


def run_study(
    corpus_df: DataFrame,
    folder: str,
    settings: StudySettings = StudySettings(),
    resume: bool = False,
    stop_after_logistic: bool = False,
) -> None:
    """Run the study on rows of ``row_id, text, label, split``.

    By default, a rerun overwrites every output. With ``resume``, completed outputs are kept,
    including the stored corpus, and only missing or partially written ones are produced.
    """
    with ExitStack() as exit_stack:
        runner = _StudyRunner(corpus_df, folder, settings, resume, exit_stack)
        logistic_timings = runner.logistic_outputs()
        if not stop_after_logistic:
            runner.comparison_outputs([logistic_timings, runner.forest_outputs()])


def read_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Read a study's evaluation report, which has one row per model."""
    return read_report(spark, f"{folder}/evaluation_results", _EVALUATION_SCHEMA)


def read_confusion_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Read a study's confusion matrices, which have four rows per model."""
    return read_report(spark, f"{folder}/confusion_matrices", _CONFUSION_SCHEMA)


def read_outputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the final outputs of a completed study, keyed by name."""
    reports = (POSITIVE_TERMS, NEGATIVE_TERMS, FOREST_TERMS)
    return {
        "evaluation_results": read_evaluation(spark, folder),
        "confusion_matrices": read_confusion_matrices(spark, folder),
        "predictions": _read_predictions(spark, folder),
        "explanations": read_explanations(
            spark, f"{folder}/explanations", _EXPLANATIONS_SCHEMA
        ),
        **{report.name: report.read(spark, folder) for report in reports},
    }


def _read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_PREDICTIONS_SCHEMA).parquet(f"{folder}/predictions")


class _Timings(NamedTuple):
    model: str
    train_seconds: float
    predict_seconds: float


def _get_model_path(model_name: str) -> str:
    return f"models/{model_name}"


def _get_predictions_path(model_name: str) -> str:
    return f"predictions/model={model_name}"


class _StudyRunner:
    """Runs the study's steps. Each reads its inputs from storage, so a run can resume at any step.

    Features are built and saved models are loaded lazily, only when an incomplete step needs them.
    """

    def __init__(
        self,
        corpus_df: DataFrame,
        folder: str,
        settings: StudySettings,
        resume: bool,
        exit_stack: ExitStack,
    ) -> None:
        self._spark = corpus_df.sparkSession
        self._folder = folder
        self._settings = settings
        self._outputs = OutputFolder(self._spark, folder, repr(settings), resume)
        self._resources = exit_stack
        self._features: TrainingSet | None = None

        self._corpus_rows = self._store_corpus(corpus_df)
        stored_df = self._spark.read.schema(_CORPUS_SCHEMA).parquet(
            self._outputs.path("corpus")
        )
        self._train, self._test = get_train_test(spread(stored_df, "row_id"))
        self._vocabulary_seconds = self._store_vocabulary()

    def logistic_outputs(self) -> _Timings:
        """Produce the logistic model and its predictions, term reports and explanations."""
        trainer = self._settings.logistic
        model_output = _get_model_path(trainer.name)
        model_path = self._outputs.path(model_output)
        load_model = cache(lambda: load_logistic(self._spark, model_path))
        timings = self._store_model_and_predictions(trainer, load_model)
        for report in (POSITIVE_TERMS, NEGATIVE_TERMS):
            self._store_terms(
                report, saved_terms(self._spark, model_path), model_output
            )

        def write_sample(path: str) -> None:
            sample_df = keyed_sample(
                self._test, "row_id", self._settings.explained_posts
            )
            explained_df = explanation_rows(
                load_model().score(sample_df), "row_id", "text"
            )
            write_explanations(explained_df, path, single_file=True)

        self._outputs.produce("explanations", write_sample, model_output)
        return timings

    def forest_outputs(self) -> _Timings:
        """Produce the random forest and its predictions and feature importance report."""
        trainer = self._settings.forest
        model_output = _get_model_path(trainer.name)
        model_path = self._outputs.path(model_output)
        timings = self._store_model_and_predictions(
            trainer, lambda: load_forest(self._spark, model_path)
        )
        nodes_df = read_table(self._spark, model_path, "saved_tree_nodes")
        importances_df = forest_importances(
            nodes_df, saved_terms(self._spark, model_path)
        )
        self._store_terms(FOREST_TERMS, importances_df, model_output)
        return timings

    def comparison_outputs(self, timings: list[_Timings]) -> None:
        """Produce the confusion matrices and the evaluation report that compare the models."""
        schema = "model string, train_seconds double, predict_seconds double"
        timings_df = create_local_df(self._spark, timings, schema)
        predictions_df = _read_predictions(self._spark, self._folder)
        dependencies = [_get_predictions_path(timing.model) for timing in timings]
        corpus_rows = F.lit(self._corpus_rows).alias("corpus_rows")
        with cached(counts_per_run(timings_df, predictions_df, "model")) as counts_df:
            results_df = with_metrics(counts_df).select(
                "model", corpus_rows, *METRICS, *TIMINGS
            )
            cells_df = confusion_cells(counts_df, ["model"])
            self._outputs.produce(
                "confusion_matrices", partial(write_report, cells_df), *dependencies
            )
            self._outputs.produce(
                "evaluation_results", partial(write_report, results_df), *dependencies
            )

    def _store_corpus(self, corpus_df: DataFrame) -> int:
        def write_corpus(path: str) -> dict:
            output_df = corpus_df.select("row_id", "text", "label", "split")
            return {"rows": write_table(output_df, path, partition_by="split").count()}

        return self._outputs.produce("corpus", write_corpus)["rows"]

    def _store_vocabulary(self) -> float:
        def write_vocabulary(path: str) -> None:
            fit_vocabulary(self._train, self._settings.text).write.parquet(
                path, mode="overwrite"
            )

        return self._outputs.produce("vocabulary", write_vocabulary, "corpus")[
            "seconds"
        ]

    def _training_set(self) -> TrainingSet:
        if self._features is None:
            terms_df = self._spark.read.parquet(self._outputs.path("vocabulary"))
            vocabulary = Vocabulary.from_table(terms_df, self._settings.text)
            self._features = self._resources.enter_context(
                training_set(self._train, vocabulary)
            )
        return self._features

    def _store_model_and_predictions(
        self, trainer: Trainer, load_model: Callable[[], Classifier]
    ) -> _Timings:
        """Train and save a model, write its test predictions and return the timings.

        Each model's training time includes feature extraction, although that runs only once.
        """

        def train(path: str) -> dict:
            training = self._training_set()
            start_time = time.perf_counter()
            model = trainer.fit(training)
            fit_seconds = time.perf_counter() - start_time
            save_model(self._spark, model, path, overwrite=True)
            return {
                "train_seconds": self._vocabulary_seconds
                + training.seconds
                + fit_seconds
            }

        def predict(path: str) -> None:
            scored_df = load_model().score(self._test)
            predictions_df = scored_df.select(
                "row_id", "label", "probability", "prediction"
            )
            predictions_df.write.parquet(path, mode="overwrite")

        name = trainer.name
        train_stats = self._outputs.produce(_get_model_path(name), train, "vocabulary")
        predict_stats = self._outputs.produce(
            _get_predictions_path(name), predict, _get_model_path(name)
        )
        return _Timings(name, train_stats["train_seconds"], predict_stats["seconds"])

    def _store_terms(
        self, report: TermReport, weights_df: DataFrame, dependency: str
    ) -> None:
        self._outputs.produce(
            report.name, lambda _: report.write(weights_df, self._folder), dependency
        )
