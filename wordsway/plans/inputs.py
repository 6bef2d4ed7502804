"""Input loaders shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordsway.execution import spread
from wordsway.operators.corpus import labelled_corpus, latest_revisions, select_corpus
from wordsway.operators.splits import split_by_key, get_train_test
from wordsway.operators.terms import TextSettings
from wordsway.sources.tables import read_stop_lists, read_table


def all_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all loaded records without filtering on target or text."""
    return spread(read_table(spark, data_dir, "tweets"), "row_id")


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty positive and negative posts with a ``label`` column."""
    return labelled_corpus(select_corpus(all_posts(spark, data_dir)))


def split_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus with a 70/30 train/test ``split`` column, assigned by ``row_id`` hash."""
    return split_by_key(corpus(spark, data_dir), "row_id")


def train_and_heldout(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the training and held-out sets from the hash-based split."""
    return get_train_test(split_corpus(spark, data_dir))


def current_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unlabelled feed, deduplicated to the latest revision of each post."""
    return latest_revisions(read_table(spark, data_dir, "tweet_feed"))


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of source CSV files."""
    return read_table(spark, data_dir, "tweet_files")


def english_settings(spark: SparkSession, data_dir: str) -> TextSettings:
    """Return the default text settings with the English stop words from ``data_dir``."""
    return TextSettings(stop_words=read_stop_lists(spark, data_dir).get("english", ()))
