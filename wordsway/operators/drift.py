"""Token and score distribution drift between new posts and a reference corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsway.sources.storage import new_work_folder
from wordsway.sources.tables import write_table


def _item_counts(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Count tokens and integer margin buckets in one pass. Each post falls in one bucket."""
    items = F.array_prepend("tokens", F.floor("margin").cast("string"))
    counts = (
        scored.select(*group_cols, F.posexplode_outer(items).alias("position", "item"))
        .groupBy(*group_cols, (F.col("position") == 0).alias("is_score"), "item")
        .count()
    )
    return write_table(counts, new_work_folder(scored.sparkSession, "drift-counts"))


def _shares(counts: DataFrame, output_col: str, *group_cols: str) -> DataFrame:
    totals = counts.groupBy(*group_cols, "is_score").agg(F.sum("count").alias("total"))
    with_totals = counts.join(F.broadcast(totals), [*group_cols, "is_score"])
    return with_totals.withColumn(output_col, F.col("count") / F.col("total")).drop(
        "total"
    )


def daily_drift(scored_corpus: DataFrame, scored_posts: DataFrame) -> DataFrame:
    """Compute the post count, ``term_drift`` and ``score_drift`` for each ``day``.

    Both metrics are Jensen-Shannon divergences from the corpus in bits, from 0 for identical
    distributions to 1 for disjoint ones. Term drift compares token frequencies and score drift
    compares floored margins. A metric is null when either distribution is empty.

    The divergence is computed as 1 minus a sum over shared items, which avoids a cross join of
    days with the full corpus vocabulary. The broadcast totals have two rows per calendar day.
    """
    corpus_dist = _shares(_item_counts(scored_corpus), "q").drop("count")
    daily_dist = _shares(_item_counts(scored_posts, "day"), "p", "day")
    corpus_item_types = [
        row.is_score for row in corpus_dist.select("is_score").distinct().collect()
    ]
    p = F.col("p")
    q = F.col("q")
    is_score = F.col("is_score")
    overlap = F.coalesce(
        (p * F.log2((p + q) / p) + q * F.log2((p + q) / q)) / 2, F.lit(0.0)
    )
    has_baseline = is_score.isin(corpus_item_types)
    return (
        daily_dist.join(corpus_dist, ["is_score", "item"], "left")
        .groupBy("day")
        .agg(
            F.sum(F.when(is_score, F.col("count"))).alias("posts"),
            F.abs(1 - F.sum(F.when(has_baseline & ~is_score, overlap))).alias(
                "term_drift"
            ),
            F.abs(1 - F.sum(F.when(has_baseline & is_score, overlap))).alias(
                "score_drift"
            ),
        )
    )
