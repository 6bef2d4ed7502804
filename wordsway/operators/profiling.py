"""Model-independent profiling of the tokens in a corpus.

The input must have a ``tokens`` column with stop words already removed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsway.functions.metrics import safe_divide
from wordsway.functions.shapes import vector_indices, vector_values
from wordsway.models.vocabulary import Vocabulary

_LABELS_BY_SCOPE = {"negative": (0,), "positive": (1,), "all": (0, 1)}


def _explode_tokens(posts: DataFrame, *keep: Column | str) -> DataFrame:
    """Explode to one row per token. ``first`` flags one row per post, even if it has no tokens."""
    exploded = posts.select(
        *keep, F.posexplode_outer("tokens").alias("position", "token")
    )
    return exploded.withColumn("first", F.coalesce("position", F.lit(0)) == 0).drop(
        "position"
    )


def coverage(
    heldout: DataFrame, vocabulary: Vocabulary, size_limits: Sequence[int]
) -> DataFrame:
    """Compute held-out token coverage for each vocabulary size in ``size_limits``.

    Smaller vocabularies are prefixes of the largest, so one pass handles every limit.
    """
    known_terms = F.arrays_zip(
        vector_indices("tf").alias("index"), vector_values("tf").alias("count")
    )
    terms = vocabulary.vectorize(heldout).select(
        F.size("tokens").alias("length"),
        F.posexplode_outer(known_terms).alias("position", "term"),
    )
    # Terms are in vocabulary order, so a post's first row holds its top-ranked term, if any.
    is_first_row = F.coalesce("position", F.lit(0)) == 0

    def sum_where(condition: Column, value_col: str) -> Column:
        return F.coalesce(
            F.sum(F.when(condition, F.col(value_col).cast("bigint"))), F.lit(0)
        )

    def build_metrics(limit: int) -> Column:
        in_vocab = F.coalesce(F.col("term.index") < limit, F.lit(False))
        total = sum_where(is_first_row, "length")
        covered = sum_where(in_vocab, "term.count")
        return F.struct(
            F.lit(limit).alias("size_limit"),
            F.lit(min(limit, len(vocabulary))).alias("vocabulary_size"),
            total.alias("heldout_tokens"),
            covered.alias("covered_tokens"),
            F.try_divide(covered, total).alias("coverage"),
            F.count_if(is_first_row & ~in_vocab).alias("uncovered_rows"),
        )

    metrics = terms.agg(F.array(*map(build_metrics, size_limits)).alias("limits"))
    return metrics.select(F.inline("limits"))


def class_association(corpus: DataFrame, min_posts: int = 5) -> DataFrame:
    """Compute each token's post counts by class, smoothed log ratio and chi-square statistic."""

    def count_by_class() -> list[Column]:
        return [
            F.count_if(F.col("label") == 1).alias("positive_posts"),
            F.count_if(F.col("label") == 0).alias("negative_posts"),
        ]

    counts = (
        corpus.select("label", F.explode(F.array_distinct("tokens")).alias("token"))
        .groupBy("token")
        .agg(*count_by_class())
        .filter(F.col("positive_posts") + F.col("negative_posts") >= min_posts)
        .withColumn("corpus", corpus.select(F.struct(*count_by_class())).scalar())
    )
    # Cast to double: products of counts overflow 64-bit integers even on a modest corpus.
    pos, neg, total_pos, total_neg = (
        F.col(f"{prefix}{name}_posts").cast("double")
        for prefix in ("", "corpus.")
        for name in ("positive", "negative")
    )
    num_posts = total_pos + total_neg
    doc_freq = pos + neg
    return counts.withColumns(
        {
            "log_ratio": F.log(
                ((pos + 1) * (total_neg + 2)) / ((neg + 1) * (total_pos + 2))
            ),
            "chi_square": safe_divide(
                num_posts * F.pow(pos * total_neg - neg * total_pos, 2),
                total_pos * total_neg * doc_freq * (num_posts - doc_freq),
            ),
        }
    ).drop("corpus")


def unknown_terms(
    posts: DataFrame, known_terms: DataFrame, min_posts: int = 5
) -> DataFrame:
    """Return tokens missing from ``known_terms``, with usage counts and first-seen timestamps.

    Aggregating by token and author first spreads a very common token across many tasks and avoids
    a distinct count of authors.
    """
    occurrences = posts.withColumn("once_each", F.array_distinct("tokens")).select(
        "user_name",
        "posted_at",
        F.size("once_each").alias("boundary"),
        F.posexplode(F.concat("once_each", "tokens")).alias("position", "token"),
    )
    is_doc_freq_row = F.col("position") < F.col("boundary")
    return (
        occurrences.join(known_terms, "token", "left_anti")
        .groupBy("token", "user_name")
        .agg(
            F.count_if(is_doc_freq_row).alias("posts"),
            F.count_if(~is_doc_freq_row).alias("occurrences"),
            F.min("posted_at").alias("posted_at"),
        )
        .groupBy("token")
        .agg(
            F.sum("posts").alias("posts"),
            F.sum("occurrences").alias("occurrences"),
            F.count("user_name").alias("authors"),
            F.min("posted_at").alias("first_posted_at"),
        )
        .filter(F.col("posts") >= min_posts)
    )


def distinct_estimates(corpus: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Count posts and tokens, and estimate distinct tokens and authors, per class and overall.

    The estimates come from HyperLogLog sketches with 2^``precision_bits`` registers; at the
    default their standard error is 0.8%. The overall estimate merges the two class sketches.
    """
    # Hash user names because the sketch skips empty strings, which are valid authors.
    author_hash = F.when(
        F.col("first") & F.col("user_name").isNotNull(), F.xxhash64("user_name")
    )
    by_class = (
        _explode_tokens(corpus, "label", "user_name")
        .groupBy("label")
        .agg(
            F.count_if("first").alias("posts"),
            F.count("token").alias("token_occurrences"),
            F.hll_sketch_agg("token", precision_bits).alias("distinct_tokens"),
            F.hll_sketch_agg(author_hash, precision_bits).alias("distinct_authors"),
        )
    )

    def build_metrics(scope: str) -> Column:
        def mask_to_scope(name: str) -> Column:
            return F.when(F.col("label").isin(*_LABELS_BY_SCOPE[scope]), F.col(name))

        sums = {
            name: F.sum(mask_to_scope(name)) for name in ("posts", "token_occurrences")
        }
        estimates = {
            name: F.hll_sketch_estimate(F.hll_union_agg(mask_to_scope(name), True))
            for name in ("distinct_tokens", "distinct_authors")
        }
        return F.struct(
            F.lit(scope).alias("scope"),
            *[
                F.zeroifnull(value).alias(name)
                for name, value in (sums | estimates).items()
            ],
        )

    return by_class.agg(
        F.array(*map(build_metrics, _LABELS_BY_SCOPE)).alias("scopes")
    ).select(F.inline("scopes"))


def frequent_terms(corpus: DataFrame, support: float = 0.001) -> DataFrame:
    """Find tokens with relative frequency of at least ``support`` per class, via a fixed-size sketch.

    Every such token is returned, none below half of ``support`` is, and the error in
    ``estimated_count`` is at most ``support * label_tokens / 4``.
    """
    # A Misra-Gries sketch with m counters has an error of at most 3.5 / m of the stream length.
    num_counters = math.ceil(3.5 / (support / 4))
    max_candidates = math.ceil(2 / support)
    top_k = F.call_function(
        "approx_top_k", F.col("token"), F.lit(max_candidates), F.lit(num_counters)
    )
    return (
        _explode_tokens(corpus, F.col("label").cast("int"))
        .filter(F.col("token").isNotNull())
        .groupBy("label")
        .agg(top_k.alias("top"), F.count("*").alias("label_tokens"))
        .select(
            "label", F.inline("top").alias("token", "estimated_count"), "label_tokens"
        )
        .filter(F.col("estimated_count") >= 0.75 * support * F.col("label_tokens"))
    )
