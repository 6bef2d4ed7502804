"""Cleaning and labelling raw records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsway.functions.shapes import explode_records
from wordsway.operators.ranking import top_per_group

# Values of the raw target column.
NEGATIVE, NEUTRAL, POSITIVE = "0", "2", "4"

# Maps each cleaning outcome to whether the record is kept.
_CLEANING_OUTCOMES = {
    "null_text": False,
    "empty_text": False,
    "negative": True,
    "positive": True,
    "neutral": False,
    "other_target": False,
}


def select_corpus(
    records: DataFrame, drop_cols: Sequence[str] = ("tweet_id", "tweet_date", "flag")
) -> DataFrame:
    """Drop columns that are not used downstream."""
    return records.drop(*drop_cols)


def drop_null_text(records: DataFrame, text_col: str = "text") -> DataFrame:
    """Remove rows whose text is null."""
    return records.filter(F.col(text_col).isNotNull())


def drop_empty_text(records: DataFrame, text_col: str = "text") -> DataFrame:
    """Keep rows with non-empty text. Text is not trimmed, so whitespace-only rows are kept."""
    return records.filter(F.col(text_col) != "")


def filter_classes(
    records: DataFrame,
    target_col: str = "target",
    classes: Sequence = (NEGATIVE, POSITIVE),
) -> DataFrame:
    """Keep rows whose target is exactly one of ``classes``; ``'4.0'`` does not match ``'4'``."""
    return records.filter(F.col(target_col).isin(*classes))


def binarize_label(
    records: DataFrame, target_col: str = "target", positive_class: object = POSITIVE
) -> DataFrame:
    """Add ``label``: 1.0 for ``positive_class`` and 0.0 otherwise, so filter classes first."""
    return records.withColumn(
        "label", F.col(target_col).eqNullSafe(positive_class).cast("double")
    )


def labelled_corpus(
    records: DataFrame,
    text_col: str = "text",
    target_col: str = "target",
    classes: Sequence = (NEGATIVE, POSITIVE),
) -> DataFrame:
    """Keep rows with non-empty text and one of two ``classes``, labelling the second class 1."""
    with_text = drop_empty_text(drop_null_text(records, text_col), text_col)
    return binarize_label(
        filter_classes(with_text, target_col, classes), target_col, classes[1]
    )


def corpus_size(corpus: DataFrame) -> DataFrame:
    """Return one row with the total and per-class post counts of a labelled corpus."""
    return corpus.agg(
        F.count("*").alias("posts"),
        F.count_if(F.col("label") == 0).alias("negative_posts"),
        F.count_if(F.col("label") == 1).alias("positive_posts"),
    )


def cleaning_outcomes(
    records: DataFrame, text_col: str = "text", target_col: str = "target"
) -> DataFrame:
    """Count records by their first matching cleaning rule, including outcomes with no records."""
    text, target = F.col(text_col), F.col(target_col)
    outcome = (
        F.when(text.isNull(), "null_text")
        .when(text == "", "empty_text")
        .when(target == NEGATIVE, "negative")
        .when(target == POSITIVE, "positive")
        .when(target == NEUTRAL, "neutral")
        .otherwise("other_target")
    )
    counts = records.select(outcome.alias("outcome")).agg(
        *[
            F.count_if(F.col("outcome") == name).alias(name)
            for name in _CLEANING_OUTCOMES
        ]
    )
    return counts.select(
        explode_records(
            {"outcome": name, "kept": kept, "n": F.col(name)}
            for name, kept in _CLEANING_OUTCOMES.items()
        )
    )


def latest_revisions(
    posts: DataFrame, key: str = "tweet_id", revision_col: str = "revision"
) -> DataFrame:
    """Deduplicate posts by ``key``, keeping the latest revision."""
    return top_per_group(posts, [key], [F.desc(revision_col)], 1).drop("rank")
