"""Score a stream of posts that may be duplicated, edited, late or out of order.

No watermark is set, because a post must never be dropped or double-counted, however late it
arrives. Results are independent of micro-batch boundaries.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordsway.functions.calendar import utc_hour
from wordsway.models.logistic import AnyLogisticModel
from wordsway.operators.corpus import drop_empty_text, latest_revisions
from wordsway.operators.explanations import TOKEN_LISTS, explain_predictions
from wordsway.sources.merge_table import MergeTable
from wordsway.streaming import sinks

_DEDUP_KEY = ["tweet_id", "revision"]
_HOURLY_SUMS = ("posts", "positive_posts", "margin_sum", "late_posts")


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate by post and revision, however late duplicates arrive. State holds only keys.

    Streaming deduplication shuffles every row, so duplicates are first dropped within each Arrow
    batch of keys. Otherwise a heavily duplicated post would skew the shuffle and overload one task.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(tweet_id: pa.Array, revision: pa.Array) -> pa.Array:
        return pa.array(
            ~pa.table([tweet_id, revision], _DEDUP_KEY).to_pandas().duplicated()
        )

    prefiltered_df = feed.where(is_first_in_batch.asNondeterministic()(*_DEDUP_KEY))
    return prefiltered_df.dropDuplicates(_DEDUP_KEY)


def start_explaining(
    feed: DataFrame, model: AnyLogisticModel, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends one explanation per post revision with non-empty text."""

    def explain_batch(batch_df: DataFrame) -> DataFrame:
        explained_df = explain_predictions(model.score(batch_df))
        return explained_df.select(
            *_DEDUP_KEY, "probability", "prediction", *TOKEN_LISTS
        )

    deduped_df = deduplicate_feed(drop_empty_text(feed.select(*_DEDUP_KEY, "text")))
    writer = sinks.build_batch_append_writer(deduped_df, folder, explain_batch)
    return sinks.start(feed.sparkSession, writer, folder, interval, large_state=True)


def read_feed_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the explanations written so far by :func:`start_explaining`."""
    schema = (
        "tweet_id bigint, revision int, probability double, prediction double, "
        "top_pos_tokens array<string>, top_neg_tokens array<string>"
    )
    return sinks.read_batches(spark, folder, schema)


def sentiment_table(spark: SparkSession, folder: str) -> MergeTable:
    """Return the sentiment table, which has one row per post, scored on its latest revision."""
    schema = (
        "tweet_id bigint, revision int, user_name string, received_at timestamp, margin double, "
        "prediction double"
    )
    return MergeTable(
        spark, sinks.get_table_path(folder), schema, merge=latest_revisions
    )


def start_upserting(
    feed: DataFrame, model: AnyLogisticModel, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each batch into :func:`sentiment_table`, keeping each post's highest revision."""

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return model.score(latest_revisions(batch_df)).select(
            "tweet_id", "revision", "user_name", "received_at", "margin", "prediction"
        )

    table = sentiment_table(feed.sparkSession, folder)
    return sinks.start(
        feed.sparkSession,
        sinks.build_merge_writer(feed, table, score_batch),
        folder,
        interval,
    )


def _hourly_table(spark: SparkSession, folder: str) -> MergeTable:
    def sum_by_hour(df: DataFrame) -> DataFrame:
        return df.groupBy("hour_start").agg(
            *[F.sum(name).alias(name) for name in _HOURLY_SUMS]
        )

    schema = (
        "hour_start timestamp, posts bigint, positive_posts bigint, margin_sum double, "
        "late_posts bigint"
    )
    return MergeTable(spark, sinks.get_table_path(folder), schema, merge=sum_by_hour)


def start_hourly_sentiment(
    feed: DataFrame,
    model: AnyLogisticModel,
    folder: str,
    interval: str | None = None,
    late_after_seconds: int = 3_600,
) -> StreamingQuery:
    """Aggregate the sentiment of deduplicated original posts by UTC hour of ``posted_at``."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("posted_at")

    def compute_increments(batch_df: DataFrame) -> DataFrame:
        return model.score(batch_df).select(
            utc_hour("posted_at").alias("hour_start"),
            F.lit(1).cast("bigint").alias("posts"),
            F.col("prediction").cast("bigint").alias("positive_posts"),
            F.col("margin").alias("margin_sum"),
            (delay_micros > late_after_seconds * 1_000_000)
            .cast("bigint")
            .alias("late_posts"),
        )

    originals_df = feed.where((F.col("revision") == 1) & F.col("posted_at").isNotNull())
    deduped_df = deduplicate_feed(originals_df.drop("user_name"))
    writer = sinks.build_merge_writer(
        deduped_df, _hourly_table(feed.sparkSession, folder), compute_increments
    )
    return sinks.start(feed.sparkSession, writer, folder, interval, large_state=True)


def read_hourly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current aggregates: ``hour_start, posts, positive_posts, mean_margin, late_posts``."""
    mean_margin = (F.col("margin_sum") / F.col("posts")).alias("mean_margin")
    totals_df = _hourly_table(spark, folder).read()
    return totals_df.select(
        "hour_start", "posts", "positive_posts", mean_margin, "late_posts"
    )
