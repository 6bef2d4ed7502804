"""Backfill jobs that replay a stored table through a streaming query and return its output.

Rows arrive in batches, and the query is stopped and restarted between batches. To consume a live
source instead, call the functions in :mod:`wordsway.streaming` with an ``interval``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordsway.execution import run_concurrently, create_local_df
from wordsway.models.store import load_logistic
from wordsway.operators.evaluation import evaluate
from wordsway.plans import inputs
from wordsway.sources.deliveries import land_deliveries
from wordsway.sources.storage import new_work_folder
from wordsway.sources.tables import read_table
from wordsway.streaming import feed, ingest, monitoring
from wordsway.streaming.online import OnlineLogistic
from wordsway.streaming.replay import split_into_batches, replay


def _replay_feed(spark: SparkSession, data_dir: str, purpose: str, start_job) -> str:
    work_dir = new_work_folder(spark, purpose)
    model = load_logistic(spark, data_dir)
    posts = read_table(spark, data_dir, "tweet_feed")
    replay(
        posts,
        "received_at",
        f"{work_dir}/inbox",
        lambda df: start_job(df, model, work_dir),
    )
    return work_dir


def stream_ingest_tweet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files as they land and append labelled records to the corpus exactly once."""
    work_dir = new_work_folder(spark, "ingest")
    for batch in split_into_batches(inputs.deliveries(spark, data_dir), "arrived_at"):
        land_deliveries(batch, f"{work_dir}/inbox")
        ingest.start_ingest(spark, f"{work_dir}/inbox", work_dir).awaitTermination()
    return ingest.read_ingested(spark, work_dir)


def stream_explain_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify and explain new posts as they arrive, deduplicating repeated deliveries."""
    work_dir = _replay_feed(spark, data_dir, "feed-explanations", feed.start_explaining)
    return feed.read_feed_explanations(spark, work_dir)


def stream_prediction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest sentiment for each post, handling out-of-order edits."""
    work_dir = _replay_feed(spark, data_dir, "current-sentiment", feed.start_upserting)
    return feed.sentiment_table(spark, work_dir).read()


def stream_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted sentiment by event-time hour, including late-arriving posts."""
    work_dir = _replay_feed(
        spark, data_dir, "hourly-sentiment", feed.start_hourly_sentiment
    )
    return feed.read_hourly_sentiment(spark, work_dir)


def stream_running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each run's confusion counts, accuracy and F1 as predictions are logged."""
    work_dir = new_work_folder(spark, "running-metrics")
    replay(
        read_table(spark, data_dir, "prediction_log"),
        "scored_at",
        f"{work_dir}/inbox",
        lambda predictions: monitoring.start_metrics_report(predictions, work_dir),
    )
    return monitoring.read_metrics_report(spark, work_dir)


def stream_online_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model incrementally and evaluate each saved version on the held-out set."""
    work_dir = new_work_folder(spark, "online-model")
    train, heldout = inputs.train_and_heldout(spark, data_dir)
    learner = OnlineLogistic(spark, work_dir, inputs.english_settings(spark, data_dir))
    # Stored posts have no arrival time, so replay by hash bucket, which mixes the classes evenly.
    replay(
        train.drop("target", "user_name", "split"),
        "bucket",
        f"{work_dir}/inbox",
        learner.start,
    )

    def evaluate_version(batch_id: int) -> tuple[int, float]:
        return (
            batch_id,
            evaluate(learner.model(batch_id).score(heldout)).first().accuracy,
        )

    accuracies = run_concurrently(spark, evaluate_version, learner.saved_batches())
    accuracy_df = create_local_df(
        spark, accuracies, "batch_id bigint, heldout_accuracy double"
    )
    return learner.history().join(accuracy_df, "batch_id")
