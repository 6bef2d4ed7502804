"""Aggregations over skewed groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordsway.execution import get_shuffle_partitions


def with_salt(df: DataFrame, *columns: str) -> DataFrame:
    """Add a ``salt`` column, hashed from ``columns``, to spread a skewed group across tasks."""
    num_salts = get_shuffle_partitions(df.sparkSession)
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(*columns), F.lit(num_salts)).cast("int")
    )


def aggregate_salted_groups(
    salted: DataFrame,
    keys: Sequence[str],
    **aggs: tuple[Column, Callable[[str], Column]],
) -> DataFrame:
    """Return one row per key and salt, with aggregates computed over the whole key.

    Each entry of ``aggs`` pairs a per-salt partial aggregate with its merge function. Joining back
    on key and salt gives every row its group's aggregates without shuffling a group into one task.
    """
    partials = salted.groupBy(*keys, "salt").agg(
        *(partial_agg.alias(name) for name, (partial_agg, _) in aggs.items())
    )
    window = Window.partitionBy(*keys)
    return partials.withColumns(
        {name: merge(name).over(window) for name, (_, merge) in aggs.items()}
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add a per-group running total of ``weight``, excluding the current row. Reads ``df`` twice.

    The first ``order_by`` column must be a 64-bit hash. Its leading bits split each group into
    slices that are summed separately, so the result doesn't depend on the number of slices.
    """
    slice_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 2
    sliced = df.withColumn("slice", F.shiftright(order_by[0], 64 - slice_bits))
    frame = (Window.unboundedPreceding, -1)
    slice_window = Window.partitionBy(*keys).orderBy("slice").rowsBetween(*frame)
    row_window = (
        Window.partitionBy(*keys, "slice").orderBy(*order_by).rowsBetween(*frame)
    )
    slice_offsets = (
        sliced.groupBy(*keys, "slice")
        .agg(F.sum(weight).alias(output_col))
        .withColumn(
            output_col, F.coalesce(F.sum(output_col).over(slice_window), F.lit(0))
        )
    )
    offset_in_slice = F.coalesce(F.sum(weight).over(row_window), F.lit(0))
    joined = sliced.join(slice_offsets, [*keys, "slice"])
    return joined.withColumn(output_col, F.col(output_col) + offset_in_slice).drop(
        "slice"
    )
