"""Tests for restarts, replays and out-of-order data in incremental jobs, using synthetic posts."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, list_part_files, rows_of, run_sql
from wordsway.execution import create_local_df
from wordsway.functions.calendar import utc_day
from wordsway.models.store import load_logistic
from wordsway.operators.evaluation import evaluate
from wordsway.operators.terms import TextSettings
from wordsway.plans import backfills, backfills_sql, features_sql, inputs
from wordsway.sources.merge_table import MergeTable
from wordsway.sources.tables import SCHEMAS, read_table
from wordsway.streaming import feed, monitoring
from wordsway.streaming.daily_terms import DailyTermStatistics, get_newer_revisions
from wordsway.streaming.online import OnlineLogistic
from wordsway.streaming.replay import split_into_batches, replay

FEED_JOBS = {
    "explain": (feed.start_explaining, feed.read_feed_explanations),
    "upsert": (feed.start_upserting, lambda *args: feed.sentiment_table(*args).read()),
    "hourly": (feed.start_hourly_sentiment, feed.read_hourly_sentiment),
}
FEED_SQL = {
    "explain": backfills_sql.STREAM_EXPLAIN_FEED,
    "upsert": backfills_sql.STREAM_PREDICTION_UPSERT,
    "hourly": backfills_sql.STREAM_HOURLY_SENTIMENT,
}


def uncommit_last_batch(folder) -> None:
    """Delete the last checkpoint commit to simulate a crash between writing and committing."""
    for commit in sorted((folder / "progress" / "commits").glob("[0-9]*"))[-1:]:
        commit.unlink()
        commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)


def replay_out_of_order_with_crashes(df, folder, start_job) -> None:
    def restart(stream_df):
        uncommit_last_batch(folder)
        return start_job(stream_df)

    randomized_df = df.withColumn("order", F.xxhash64(F.monotonically_increasing_id()))
    replay(randomized_df, "order", str(folder / "inbox"), restart)


@pytest.mark.parametrize(
    ("job", "max_terms"), [*((job, 99) for job in FEED_JOBS), ("explain", 3)]
)
def test_feed_jobs_handle_out_of_order_data_and_replays_for_any_model_size(
    spark, awkward_data, tmp_path, job, max_terms
):
    start_job, read_output = FEED_JOBS[job]
    model = load_logistic(spark, awkward_data, max_broadcast_terms=max_terms)
    posts = read_table(spark, awkward_data, "tweet_feed")
    original_conf = spark.conf.getAll
    replay_out_of_order_with_crashes(
        posts, tmp_path, lambda df: start_job(df, model, str(tmp_path))
    )
    expected = run_sql(awkward_data, FEED_SQL[job]).to_pylist()
    assert_same_rows(rows_of(read_output(spark, str(tmp_path))), expected)
    assert spark.conf.getAll == original_conf


def test_running_metrics_are_correct_after_replayed_batches(
    spark, awkward_data, tmp_path
):
    log_df = read_table(spark, awkward_data, "prediction_log")
    folder = str(tmp_path)
    replay_out_of_order_with_crashes(
        log_df, tmp_path, lambda df: monitoring.start_metrics_report(df, folder)
    )
    expected = run_sql(awkward_data, backfills_sql.STREAM_RUNNING_METRICS).to_pylist()
    assert_same_rows(rows_of(monitoring.read_metrics_report(spark, folder)), expected)


def test_bulk_duplicates_are_dropped_before_state_store(spark, awkward_data, tmp_path):
    input_folder = str(tmp_path / "inbox")
    output_folder = str(tmp_path / "job")
    duplicates_df = spark.range(50_000, numPartitions=2).selectExpr(
        "7L AS tweet_id", "1 AS revision", "'good day' AS text"
    )
    duplicates_df.write.parquet(input_folder)
    stream_df = spark.readStream.schema(duplicates_df.schema).parquet(input_folder)
    query = feed.start_explaining(
        stream_df, load_logistic(spark, awkward_data), output_folder, "1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    (state,) = query.recentProgress[0].stateOperators
    assert (
        state.numRowsTotal == 1 and state.customMetrics["numDroppedDuplicateRows"] < 10
    )
    assert feed.read_feed_explanations(spark, output_folder).count() == 1


@pytest.mark.parametrize("values", [[], [None, 3, 3, 3], [None, *range(30)]])
def test_batches_contain_each_row_exactly_once(spark, values):
    df = create_local_df(spark, [(value,) for value in values], "at bigint")
    batched_rows = [
        row for batch_df in split_into_batches(df, "at") for row in rows_of(batch_df)
    ]
    assert_same_rows(batched_rows, rows_of(df))


def test_daily_terms_apply_edits_and_ignore_stale_revisions(spark, tmp_path):
    def make_feed_row(day_offset: int, tweet_id: int, revision: int, text: str | None):
        received_at = datetime(2024, 6, 1, 23, tzinfo=UTC) + timedelta(days=day_offset)
        return tweet_id, revision, None, None, received_at, text

    rows = [
        make_feed_row(0, 1, 1, "old tea"),
        make_feed_row(0, 2, 2, "tea tea"),
        make_feed_row(0, 3, 1, "withdrawn"),
        make_feed_row(1, 1, 2, "new tea"),
        make_feed_row(1, 2, 1, "stale"),
        make_feed_row(3, 3, 2, None),
    ]
    statistics = DailyTermStatistics(spark, str(tmp_path), TextSettings())
    days = statistics.catch_up(create_local_df(spark, rows, SCHEMAS["tweet_feed"]))
    assert days == [date(2024, 6, 1), date(2024, 6, 2), date(2024, 6, 4)]
    assert sorted(row[:3] for row in statistics.read().collect()) == [
        ("new", 1, 1),
        ("tea", 3, 2),
    ]
    assert statistics.read().filter("token = 'tea'").first().idf == 0


def test_reloading_partial_day_counts_each_post_once(spark, tmp_path):
    morning = (1, 1, None, None, datetime(2024, 6, 1, 9, tzinfo=UTC), "tea")
    evening = (2, 1, None, None, datetime(2024, 6, 1, 20, tzinfo=UTC), "tea wine")
    for rows in ([morning], [morning, evening], [morning, evening]):
        statistics = DailyTermStatistics(spark, str(tmp_path), TextSettings())
        statistics.catch_up(create_local_df(spark, rows, SCHEMAS["tweet_feed"]))
    assert sorted(row[:3] for row in statistics.read().collect()) == [
        ("tea", 2, 2),
        ("wine", 1, 1),
    ]


def shuffled_rows(plan) -> int:
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = (plan.children().apply(n) for n in range(plan.children().size()))
    return (metric.get().value() if metric.isDefined() else 0) + sum(
        map(shuffled_rows, children)
    )


def test_editing_oldest_post_does_not_shuffle_unrelated_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    stored_df = session.range(50_000).selectExpr(
        "id AS tweet_id", "1 AS revision", "hex(id) AS text"
    )
    edit_df = create_local_df(
        session, [(0, 2, "edited")], "tweet_id bigint, revision int, text string"
    )
    revisions_df = get_newer_revisions(stored_df, edit_df)
    assert revisions_df.collect() == [(0, 2, "edited", "0")]
    # Only three rows are shuffled: the edit, the post it replaces, and one filter bitmap word.
    assert shuffled_rows(revisions_df._jdf.queryExecution().executedPlan()) == 3


@pytest.mark.parametrize("failing_table", ["posts", "terms"])
def test_daily_terms_recover_from_commit_failure_in_either_table(
    spark, awkward_data, tmp_path, monkeypatch, failing_table
):
    posts = read_table(spark, awkward_data, "tweet_feed")
    second_day = date(2024, 6, 2)
    settings = inputs.english_settings(spark, awkward_data)
    statistics = DailyTermStatistics(spark, str(tmp_path), settings)
    original_commit = MergeTable.commit

    def commit_or_fail(table, batch, changes):
        if table.folder.endswith(failing_table) and table.last_batch() is not None:
            raise RuntimeError("made-up failure")
        return original_commit(table, batch, changes)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up"):
        patch.setattr(MergeTable, "commit", commit_or_fail)
        statistics.catch_up(posts)
    assert statistics.last_finished_day() == date(2024, 6, 1)

    days = statistics.catch_up(posts)
    assert days[:2] == [date(2024, 6, 1), second_day]
    files = list_part_files(tmp_path)
    statistics.load_day(second_day, posts.filter(utc_day("received_at") == second_day))
    assert (
        statistics.catch_up(posts) == days[-1:] and list_part_files(tmp_path) == files
    )
    expected = run_sql(
        awkward_data, features_sql.INCREMENTAL_TERM_STATISTICS
    ).to_pylist()
    assert_same_rows(rows_of(statistics.read()), expected)


def test_online_model_accuracy_improves_over_batches(spark, medium_data):
    history = (
        backfills.stream_online_logistic(spark, medium_data)
        .orderBy("batch_id")
        .collect()
    )
    train_df, _ = inputs.train_and_heldout(spark, medium_data)
    assert (
        history[-1].posts_seen == sum(row.posts for row in history) == train_df.count()
    )
    assert history[0].heldout_accuracy < history[-1].heldout_accuracy
    assert history[-1].heldout_accuracy > 0.79 and history[-1].accuracy_before > 0.77


def test_online_model_ignores_replays_and_handles_single_class_batches(
    spark, medium_data, tmp_path
):
    train_df, heldout_df = inputs.train_and_heldout(spark, medium_data)
    learner = OnlineLogistic(spark, str(tmp_path))
    first_id = train_df.agg(F.min("row_id")).first()[0]
    for _ in range(2):
        OnlineLogistic(spark, str(tmp_path)).learn(
            train_df.filter(F.col("row_id") == first_id), 0
        )
    total_posts = train_df.count()
    train_df = train_df.filter(F.col("row_id") != first_id)
    with pytest.raises(LookupError):
        learner.model()
    learner.learn(train_df.filter("bucket <= 3500"), 1)
    for _ in range(2):
        learner.learn(train_df.filter("bucket > 3500 AND label = 0"), 2)
    learner.learn(train_df.filter("bucket > 3500 AND label = 1"), 3)
    assert learner.saved_batches() == [1, 2, 3]
    posts_seen = learner.history().agg(F.max("posts_seen")).first()[0]
    assert posts_seen == total_posts
    assert evaluate(learner.model().score(heldout_df)).first().accuracy > 0.77
