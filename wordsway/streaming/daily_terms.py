"""Incremental daily term statistics over a feed of new and edited posts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsway.execution import collect_bounded
from wordsway.functions.calendar import utc_day
from wordsway.operators.corpus import drop_empty_text, latest_revisions
from wordsway.operators.terms import (
    STATISTICS_SCHEMA,
    TextSettings,
    content_words,
    sum_statistics,
    term_statistics,
    with_idf,
)
from wordsway.sources.merge_table import MergeTable
from wordsway.sources.storage import new_work_folder
from wordsway.sources.tables import write_table

_POST_COLUMNS = ("tweet_id", "revision", "text")
# Each stored revision records its batch ID and the text that it replaced.
_POSTS_SCHEMA = (
    "tweet_id bigint, revision int, text string, replaced string, batch bigint"
)
_MAX_DAYS = 100_000
# Batch ID = day ordinal * _LOADS_PER_DAY + the load's sequence number within that day.
_LOADS_PER_DAY = 10**9
# Bloom filter size in 64-bit words, which also caps the number of broadcast rows.
_BLOOM_FILTER_WORDS = 2**21


def _apply_bloom_filter(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Prefilter stored rows, without shuffling them, using a Bloom filter of the incoming IDs."""
    word_index = F.pmod(F.xxhash64("tweet_id"), _BLOOM_FILTER_WORDS).alias("word")
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, hash(tweet_id, {seed}))" for seed in range(3))
    )
    bloom_df = incoming_df.groupBy(word_index).agg(F.bit_or(bitmask).alias("bits"))
    joined_df = stored_df.withColumn("word", word_index).join(
        F.broadcast(bloom_df), "word"
    )
    return joined_df.filter(F.col("bits").bitwiseAND(bitmask) == bitmask).select(
        stored_df.columns
    )


def get_newer_revisions(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the latest revision of each new or updated post, with its old text in ``replaced``."""
    current_df = latest_revisions(
        _apply_bloom_filter(stored_df.select(*_POST_COLUMNS), incoming_df)
    )
    return (
        latest_revisions(incoming_df.select(*_POST_COLUMNS))
        .join(
            current_df.toDF("tweet_id", "known_revision", "replaced"),
            "tweet_id",
            "left",
        )
        .filter("known_revision IS NULL OR revision > known_revision")
        .drop("known_revision")
    )


class DailyTermStatistics:
    """Maintains a table of term statistics over the latest revision of every loaded post.

    A load first commits the new revisions, then adds their term counts and subtracts those of the
    texts they replace. If it is interrupted between the two steps, the next load completes the
    term update from the committed revisions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: TextSettings
    ) -> None:
        self._spark, self._settings = spark, settings
        self._posts = MergeTable(
            spark, f"{folder}/posts", _POSTS_SCHEMA, latest_revisions
        )
        self._terms = MergeTable(
            spark, f"{folder}/terms", STATISTICS_SCHEMA, sum_statistics
        )

    def last_finished_day(self) -> date | None:
        """Return the latest day with a completed load. More data for that day may still arrive."""
        batch_id = self._terms.last_batch()
        return (
            None if batch_id is None else date.fromordinal(batch_id // _LOADS_PER_DAY)
        )

    def catch_up(self, feed: DataFrame) -> list[date]:
        """Load each UTC day of ``received_at`` in order, starting with the last finished day."""
        pending_df = feed.select(*_POST_COLUMNS, utc_day("received_at").alias("day"))
        if last_day := self.last_finished_day():
            pending_df = pending_df.filter(F.col("day") >= last_day)
        # Stage the backlog partitioned by day to avoid a full scan for each day.
        staged_df = write_table(
            pending_df, new_work_folder(self._spark, "days"), partition_by="day"
        )
        days_df = staged_df.groupBy("day").agg(F.min("tweet_id").alias("lowest_id"))
        backlog = (
            collect_bounded(days_df, _MAX_DAYS, "The backlog")
            .sort_by("day")
            .to_pylist()
        )
        for entry in backlog:
            incoming_df = staged_df.filter(F.col("day") == entry["day"])
            self.load_day(entry["day"], incoming_df, entry["lowest_id"])
        return [entry["day"] for entry in backlog]

    def load_day(
        self, day: date, incoming_df: DataFrame, min_tweet_id: int | None = None
    ) -> None:
        """Upsert one day's records. Records that were already loaded are ignored.

        If ``min_tweet_id``, the lowest incoming ID, is given, the lookup of replaced texts skips
        files that contain only lower IDs. This prunes nearly all files when IDs increase over time.
        """
        self._count_last_batch()
        stored_df = self._posts.read_unmerged()
        if min_tweet_id is not None:
            stored_df = stored_df.filter(F.col("tweet_id") >= min_tweet_id)
        revisions_df = get_newer_revisions(stored_df, incoming_df)
        first_batch_id = day.toordinal() * _LOADS_PER_DAY
        batch_id = max(first_batch_id, (self._posts.last_batch() or 0) + 1)
        if batch_id == first_batch_id or not revisions_df.isEmpty():
            self._posts.commit(
                batch_id,
                revisions_df.withColumn("batch", F.lit(batch_id).cast("bigint")),
            )
            self._count_last_batch()

    def read(self) -> DataFrame:
        """Return ``token, term_count, doc_freq, idf`` over posts with non-empty text."""
        return with_idf(self._terms.read())

    def _count_last_batch(self) -> None:
        batch_id = self._posts.last_batch()
        if batch_id == self._terms.last_batch():
            return
        revisions_df = self._posts.read_unmerged().filter(F.col("batch") == batch_id)
        texts_df = revisions_df.selectExpr(
            "stack(2, text, 1, replaced, -1) AS (text, weight)"
        )
        words_df = content_words(drop_empty_text(texts_df), self._settings)
        self._terms.commit(batch_id, term_statistics(words_df, weight_col="weight"))
