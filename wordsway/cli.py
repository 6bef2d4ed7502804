"""Command-line interface. Run ``python -m wordsway --help`` for usage."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wordsway.charts import write_chart_series
from wordsway.execution import spread
from wordsway.models.forest_training import ForestTrainer
from wordsway.models.logistic import LogisticTrainer
from wordsway.models.store import load_logistic
from wordsway.operators.explanations import (
    EXPLANATION_COLUMNS,
    explain_predictions,
    preview,
)
from wordsway.operators.terms import TextSettings
from wordsway.plans import (
    backfills,
    features,
    loading,
    runs,
    saved_forest,
    saved_logistic,
    studies,
    training,
)
from wordsway.session import build_session
from wordsway.sources.csv_files import BACKSLASH, ESCAPE_CHARS, UTF_8
from wordsway.sources.reports import write_explanations
from wordsway.study import StudySettings, read_outputs, run_study_on_files

_JOB_MODULES = (
    studies,
    loading,
    features,
    training,
    saved_logistic,
    saved_forest,
    runs,
    backfills,
)


def get_available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return public :mod:`wordsway.plans` functions taking ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _run_study_command(spark: SparkSession, args: argparse.Namespace) -> None:
    stop_words = (
        tuple(args.stop_words.read_text("utf-8").split()) if args.stop_words else None
    )
    settings = StudySettings(
        TextSettings(stop_words, args.max_terms, args.min_posts),
        LogisticTrainer(args.max_iterations, l2=args.l2),
        ForestTrainer(args.trees, args.max_depth),
    )
    csv_opts = {
        "encoding": args.encoding,
        "escape": ESCAPE_CHARS[args.quote_escape],
        "multiLine": not args.single_line_records,
    }
    report = run_study_on_files(
        spark, args.input, args.output, settings, args.resume, **csv_opts
    )
    report.show(truncate=False)
    preview(read_outputs(spark, args.output)["explanations"], "row_id").show(
        5, truncate=False
    )


def _run_charts_command(spark: SparkSession, args: argparse.Namespace) -> None:
    write_chart_series(spark, args.study).show(truncate=False)


def _run_explain_command(spark: SparkSession, args: argparse.Namespace) -> None:
    posts = spread(spark.read.parquet(args.input), args.key).select(args.key, args.text)
    scored = load_logistic(spark, args.model).score(posts, args.text)
    columns = [args.key, args.text, "probability", "prediction", *EXPLANATION_COLUMNS]
    write_explanations(
        explain_predictions(scored).select(columns), f"{args.output}/explanations"
    )


def _run_job_command(spark: SparkSession, args: argparse.Namespace) -> None:
    result = get_available_jobs()[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wordsway", description="Explainable text classification"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    study = subparsers.add_parser(
        "study", help="train, compare and explain both classifiers"
    )
    study.add_argument("input", help="a six-column CSV file, or a folder of them")
    study.add_argument("output", help="the folder for models and reports")
    study.add_argument(
        "--resume", action="store_true", help="keep the finished outputs"
    )
    study.add_argument("--encoding", default=UTF_8)
    study.add_argument("--quote-escape", choices=ESCAPE_CHARS, default=BACKSLASH)
    study.add_argument(
        "--single-line-records",
        action="store_true",
        help="let several tasks share a large file",
    )
    study.add_argument(
        "--stop-words", type=Path, help="a local file of words (default: English)"
    )
    study.add_argument("--max-terms", type=int, default=TextSettings.max_terms)
    study.add_argument("--min-posts", type=int, default=TextSettings.min_posts)
    study.add_argument(
        "--max-iterations", type=int, default=LogisticTrainer.max_iterations
    )
    study.add_argument(
        "--l2", type=float, default=LogisticTrainer.l2, help="the ridge penalty"
    )
    study.add_argument("--trees", type=int, default=ForestTrainer.trees)
    study.add_argument("--max-depth", type=int, default=ForestTrainer.max_depth)
    study.set_defaults(action=_run_study_command)

    charts = subparsers.add_parser(
        "charts", help="write the series behind a study's charts"
    )
    charts.add_argument(
        "study", help="a finished study's folder; gets a report chart_series"
    )
    charts.set_defaults(action=_run_charts_command)

    explain = subparsers.add_parser(
        "explain", help="explain texts with a saved logistic model"
    )
    explain.add_argument("model", help="the model's folder")
    explain.add_argument("input", help="a Parquet table of texts")
    explain.add_argument("output", help="the JSON lines go to <output>/explanations")
    explain.add_argument(
        "--key", default="row_id", help="a column that identifies a text"
    )
    explain.add_argument("--text", default="text", help="the column of texts")
    explain.set_defaults(action=_run_explain_command)

    run = subparsers.add_parser(
        "run", help="run one of the ready-made jobs on a data folder"
    )
    run.add_argument("job", choices=get_available_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--output", help="a new Parquet table for the result (default: print some)"
    )
    run.set_defaults(action=_run_job_command)

    subparsers.add_parser("jobs", help="list the ready-made jobs")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in get_available_jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wordsway").setLevel(logging.INFO)
    args.action(spark or build_session(), args)
