"""Jobs that ingest and clean raw records and split the corpus into training and test sets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wordsway.operators import corpus, splits
from wordsway.operators.ranking import head
from wordsway.operators.validation import validate_deliveries
from wordsway.plans import inputs
from wordsway.sources.deliveries import parse_deliveries
from wordsway.sources.storage import new_work_folder
from wordsway.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def read_tweet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each source CSV file into raw string records, using its own encoding and quoting."""
    return parse_deliveries(inputs.deliveries(spark, data_dir))


def validate_tweet_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine records that fail schema validation and count the errors per file."""
    output = output or new_work_folder(spark, "validation")
    return validate_deliveries(
        inputs.deliveries(spark, data_dir), f"{output}/checked_records"
    )


def load_labelled_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean and label the source records and write them to a corpus table for training."""
    output = output or new_work_folder(spark, "load")
    records_df = corpus.select_corpus(read_tweet_files(spark, data_dir).drop("file_id"))
    corpus_df = write_table(corpus.labelled_corpus(records_df), f"{output}/corpus")
    log.info("Kept %d labelled posts in %s/corpus", corpus_df.count(), output)
    return corpus_df


def labelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, labelled records with unused columns dropped."""
    return corpus.labelled_corpus(
        corpus.select_corpus(read_table(spark, data_dir, "tweets"))
    )


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records dropped by each cleaning rule and the records retained per class."""
    return corpus.cleaning_outcomes(read_table(spark, data_dir, "tweets"))


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and per-class post counts after cleaning."""
    return corpus.corpus_size(labelled_posts(spark, data_dir))


def corpus_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five cleaned posts to sanity-check the column mapping."""
    return head(labelled_posts(spark, data_dir), 5, ["row_id"])


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each cleaned post to the training set with probability 0.7."""
    split_df = splits.split_at_random(labelled_posts(spark, data_dir), "row_id")
    return split_df.select("row_id", "user_name", "text", "label", "split")


def split_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cleaned posts 70/30 by ``row_id`` hash, so assignments are stable across runs."""
    split_df = splits.split_by_key(labelled_posts(spark, data_dir), "row_id")
    return split_df.select("row_id", "label", "bucket", "split")
