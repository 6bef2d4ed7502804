"""Text feature jobs: tokenization, vocabulary fitting, TF-IDF features and term statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsway.models.store import saved_terms
from wordsway.models.vocabulary import Vocabulary
from wordsway.operators import profiling, terms
from wordsway.operators.splits import get_train_test
from wordsway.plans import inputs
from wordsway.sources.storage import new_work_folder
from wordsway.sources.tables import read_table, write_table
from wordsway.streaming.daily_terms import DailyTermStatistics


def _content_words(spark: SparkSession, data_dir: str, posts: DataFrame) -> DataFrame:
    return terms.content_words(posts, inputs.english_settings(spark, data_dir))


def tokenize_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every post into lower-case English, Arabic and numeric tokens."""
    return terms.tokenize(inputs.all_posts(spark, data_dir)).select("row_id", "tokens")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove English stop words from each post and count the removed tokens."""
    stop_words = inputs.english_settings(spark, data_dir).stop_list()
    cleaned_df = terms.remove_stop_words(tokenize_tweets(spark, data_dir), stop_words)
    removed_count = F.size("tokens") - F.size("tokens_clean")
    return cleaned_df.select("row_id", "tokens_clean", removed_count.alias("removed"))


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the vocabulary and IDF weights on the training split only."""
    train_df, _ = inputs.train_and_heldout(spark, data_dir)
    return terms.fit_vocabulary(train_df, inputs.english_settings(spark, data_dir))


def tfidf_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the vocabulary and each post's sparse term-frequency and TF-IDF vectors.

    Any Spark ML classifier can read the feature table. The features are returned in long format.
    """
    output = output or new_work_folder(spark, "features")
    corpus_df = inputs.split_corpus(spark, data_dir)
    settings = inputs.english_settings(spark, data_dir)
    vocab_df = terms.fit_vocabulary(get_train_test(corpus_df)[0], settings)
    vocabulary = Vocabulary.from_table(
        write_table(vocab_df, f"{output}/vocabulary"), settings
    )
    vectors_df = vocabulary.vectorize(vocabulary.tokenize(corpus_df))
    features_df = vectors_df.select("row_id", "label", "tf", "tfidf", "split")
    saved_df = write_table(features_df, f"{output}/features", partition_by="split")
    return vocabulary.feature_rows(saved_df, "row_id", "split").select(
        "row_id", "token", "split", "term_index", "tf", "tfidf"
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure held-out token coverage at four vocabulary sizes to help choose the size limit."""
    train_df, test_df = inputs.train_and_heldout(spark, data_dir)
    settings = inputs.english_settings(spark, data_dir)
    return profiling.coverage(
        terms.content_words(test_df, settings),
        Vocabulary.fit(train_df, settings),
        size_limits=(100, 1_000, 10_000, settings.max_terms),
    )


def incremental_term_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the term statistics table from the feed in daily increments and return it."""
    output = output or new_work_folder(spark, "term-statistics")
    statistics = DailyTermStatistics(
        spark, output, inputs.english_settings(spark, data_dir)
    )
    statistics.catch_up(read_table(spark, data_dir, "tweet_feed"))
    return statistics.read()


def term_class_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model-independent term-label associations to cross-check the models' top terms."""
    corpus_df = inputs.corpus(spark, data_dir)
    return profiling.class_association(_content_words(spark, data_dir, corpus_df))


def unknown_feed_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent feed terms outside the saved model's vocabulary, as a retraining signal."""
    posts_df = _content_words(spark, data_dir, inputs.current_feed(spark, data_dir))
    return profiling.unknown_terms(posts_df, saved_terms(spark, data_dir))


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct terms and authors per class to size the vocabulary before training."""
    corpus_df = inputs.corpus(spark, data_dir)
    return profiling.distinct_estimates(_content_words(spark, data_dir, corpus_df))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms per class with bounded error and bounded memory."""
    corpus_df = inputs.corpus(spark, data_dir)
    return profiling.frequent_terms(_content_words(spark, data_dir, corpus_df))
