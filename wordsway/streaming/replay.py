"""Backfill a streaming job by replaying a stored table in its original arrival order."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

DEFAULT_NUM_BATCHES = 3


def split_into_batches(
    df: DataFrame, order_col: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split rows into up to ``num_batches`` similarly sized ``order_col`` ranges, nulls first."""
    sort_key = F.coalesce(F.col(order_col).cast("double"), F.lit(float("-inf")))
    probabilities = [i / num_batches for i in range(1, num_batches)]
    quantiles = df.select(sort_key.alias("position")).approxQuantile(
        "position", probabilities, 0.01
    )
    bounds = sorted({float("-inf"), *quantiles, float("inf")})
    return [
        df.filter((sort_key >= low) & (sort_key < high))
        for low, high in pairwise(bounds)
    ]


def replay(
    df: DataFrame,
    order_col: str,
    landing_folder: str,
    start_job: Callable[[DataFrame], StreamingQuery],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Append the rows to ``landing_folder`` in batches, running the job after each one.

    The job terminates after every batch and is restarted from its checkpoint.
    """
    for batch_df in split_into_batches(df, order_col, num_batches):
        batch_df.write.mode("append").parquet(landing_folder)
        stream_df = df.sparkSession.readStream.schema(df.schema).parquet(landing_folder)
        start_job(stream_df).awaitTermination()
