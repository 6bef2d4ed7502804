"""Tokenization, term statistics and vocabulary selection."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordsway.execution import get_shuffle_partitions
from wordsway.functions.text import TOKEN_CHARS, is_in_words, tokens_of, remove_words
from wordsway.operators.ranking import head, max_merge_fan_in

STATISTICS_SCHEMA = "token string, term_count bigint, doc_freq bigint"


def english_stop_words() -> tuple[str, ...]:
    """Return Spark's English stop words. They include negations, so "not good" becomes "good"."""
    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


@dataclass(frozen=True)
class TextSettings:
    """Settings for text feature extraction.

    A term must occur in at least ``min_posts`` training posts; of those that do, the ``max_terms``
    most frequent are kept. ``stop_words=None`` means :func:`english_stop_words`.
    """

    stop_words: tuple[str, ...] | None = None
    max_terms: int = 50_000
    min_posts: int = 5
    token_chars: str = TOKEN_CHARS

    def stop_list(self) -> tuple[str, ...]:
        """Return the configured stop words, or the English defaults if unset."""
        return english_stop_words() if self.stop_words is None else self.stop_words


def tokenize(
    posts: DataFrame, text_col: str = "text", token_chars: str = TOKEN_CHARS
) -> DataFrame:
    """Tokenize ``text_col`` into a non-null ``tokens`` column."""
    return posts.withColumn("tokens", tokens_of(text_col, token_chars))


def remove_stop_words(
    posts: DataFrame,
    stop_words: Collection[str] | None = None,
    tokens_col: str = "tokens",
) -> DataFrame:
    """Add ``tokens_clean``: the tokens with ``stop_words`` (English by default) removed."""
    stop_words = english_stop_words() if stop_words is None else stop_words
    return posts.withColumn("tokens_clean", remove_words(tokens_col, stop_words))


def content_words(
    posts: DataFrame, settings: TextSettings, text_col: str = "text"
) -> DataFrame:
    """Add a ``tokens`` column with stop words removed."""
    tokenized = tokenize(posts, text_col, settings.token_chars)
    return tokenized.withColumn("tokens", remove_words("tokens", settings.stop_list()))


def term_statistics(
    posts: DataFrame, tokens_col: str = "tokens", weight_col: str | None = None
) -> DataFrame:
    """Count each token's occurrences (``term_count``) and posts (``doc_freq``) in one pass.

    As in a rollup, the row with a null token is the total: its ``doc_freq`` is the number of
    posts, including those without tokens. A post with weight -1 is subtracted, so stored
    statistics can be updated incrementally when posts are edited.
    """
    # Explode each post's distinct tokens (for doc_freq), then all of its tokens (for term_count).
    distinct_tokens = F.expr(f"array_prepend(array_distinct(`{tokens_col}`), NULL)")
    occurrences = posts.withColumn("once_each", distinct_tokens).selectExpr(
        f"`{weight_col}` AS weight" if weight_col else "1 AS weight",
        "size(once_each) AS boundary",
        f"posexplode(concat(once_each, `{tokens_col}`)) AS (position, token)",
    )
    return occurrences.groupBy("token").agg(
        F.expr("sum(if(position < boundary, 0, weight)) AS term_count"),
        F.expr("sum(if(position < boundary, weight, 0)) AS doc_freq"),
    )


def sum_statistics(statistics: DataFrame) -> DataFrame:
    """Sum multiple :func:`term_statistics` results, dropping tokens whose counts net to zero."""
    totals = statistics.groupBy("token").agg(
        F.sum("term_count").alias("term_count"), F.sum("doc_freq").alias("doc_freq")
    )
    return totals.filter((F.col("term_count") != 0) | (F.col("doc_freq") != 0))


def inverse_document_frequency(doc_freq: Column, num_posts: Column) -> Column:
    """Compute smoothed IDF, which is 0 for a term that appears in every post."""
    return F.log((num_posts + 1) / (doc_freq + 1))


def with_idf(statistics: DataFrame) -> DataFrame:
    """Add ``idf`` to the output of :func:`term_statistics` and drop the total row."""
    is_total = F.col("token").isNull()
    num_posts = statistics.filter(is_total).select("doc_freq").scalar()
    return statistics.filter(~is_total).withColumn(
        "idf", inverse_document_frequency(F.col("doc_freq"), num_posts)
    )


def select_vocabulary(statistics: DataFrame, settings: TextSettings) -> DataFrame:
    """Return the vocabulary as ``token, term_index, term_count, doc_freq, idf``.

    Terms are ordered by descending frequency with ties broken by token, so the result doesn't
    depend on partitioning. The window that assigns indices runs after the ``max_terms`` limit.
    """
    is_total = F.col("token").isNull()
    is_eligible = (F.col("doc_freq") >= settings.min_posts) & ~is_in_words(
        "token", settings.stop_list()
    )
    candidates = statistics.filter(is_total | is_eligible)
    # A large top-k coalesces to few partitions. Shuffle first to keep the aggregation parallel.
    max_partitions = max_merge_fan_in(settings.max_terms + 1)
    if get_shuffle_partitions(statistics.sparkSession) > max_partitions:
        candidates = candidates.repartition(max_partitions, "token")
    order = [is_total.desc(), F.desc("term_count"), F.asc("token")]
    window = Window.orderBy(*order)
    num_posts = F.first("doc_freq").over(window)
    return (
        head(candidates, settings.max_terms + 1, order)
        .select(
            "token",
            (F.row_number().over(window) - 2).alias("term_index"),
            "term_count",
            "doc_freq",
            inverse_document_frequency(F.col("doc_freq"), num_posts).alias("idf"),
        )
        .filter(~is_total)
    )


def fit_vocabulary(
    training: DataFrame, settings: TextSettings, text_col: str = "text"
) -> DataFrame:
    """Fit the vocabulary table on raw training text."""
    statistics = term_statistics(tokenize(training, text_col, settings.token_chars))
    return select_vocabulary(statistics, settings)
