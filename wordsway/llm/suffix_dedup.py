"""Remove all long duplicate substrings using a distributed sparse suffix array.

1. The first pass shuffles only anchor hashes (see :mod:`wordsway.llm.sparse_suffixes`). Text around
   a unique anchor can't be a duplicate, so it is excluded from the sort.
2. The remaining suffixes are partitioned by anchor (their leading bytes), and each task runs a
   deep-shallow sort on its partition. Common prefixes in sorted order identify duplicate windows.
   Hashes are only used for partitioning; matches are always verified on the bytes.
3. Hot anchors too frequent for one task are salted into slices. Windows that a slice can't resolve
   are repartitioned on a longer key until every group fits.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsway.execution import get_shuffle_partitions
from wordsway.llm.columns import (
    ROW_KEY,
    bind,
    row_key,
    unwrap_rows,
    text_or_empty,
    wrap_rows,
)
from wordsway.llm.sparse_suffixes import ANCHOR_COLUMNS, SPAN_COLUMNS, SparseSuffixes
from wordsway.llm.staging import (
    SaveFn,
    broadcast_if_small,
    hint_shuffle_hash,
    scratch,
    stage_table,
)

_SEGMENT_KEY = [*ROW_KEY, "origin"]
_SEGMENT_WINDOWS = 64 * 1024
_MAX_BROADCAST_KEYS = 1_000_000
_NARROWING = 6


def _split_segments(docs: DataFrame, window_bytes: int) -> DataFrame:
    """Split texts into overlapping, bounded-size segments so each window is in exactly one."""
    offsets = F.sequence(
        F.lit(0), F.length("bytes") - window_bytes, F.lit(_SEGMENT_WINDOWS)
    )
    segment = F.substring(
        "bytes", F.col("origin") + 1, _SEGMENT_WINDOWS + window_bytes - 1
    )
    return (
        docs.select(*row_key(), text_or_empty().cast("binary").alias("bytes"))
        .withColumn(
            "origin", F.explode(F.when(F.length("bytes") >= window_bytes, offsets))
        )
        .select(*ROW_KEY, F.col("origin").cast("long"), segment.alias("bytes"))
    )


def _count_anchors(
    segments: DataFrame, suffixes: SparseSuffixes, hot_key_threshold: int
) -> DataFrame:
    """Return the locations of unique anchors and the keys with ``n > hot_key_threshold``."""
    location_aggs = [
        F.max(name).alias(name) for name in (*_SEGMENT_KEY, "number", "repeats")
    ]
    is_unique = (F.col("n") == 1) & (F.col("repeats") == 1)
    return (
        segments.mapInArrow(suffixes.list_anchors, ANCHOR_COLUMNS)
        .groupBy("key")
        .agg(F.count("*").alias("n"), *location_aggs)
        .filter(is_unique | (F.col("n") > hot_key_threshold))
        .withColumn("key", F.when(~is_unique, F.col("key")))
    )


def _sort_spans(
    spans: DataFrame,
    counts: DataFrame,
    limit: int,
    suffixes: SparseSuffixes,
    next_span: int,
) -> DataFrame:
    """Sort the spans for each key, salting keys with more than ``limit`` spans into slices."""
    hot_keys = broadcast_if_small(
        counts.filter(F.col("n") > limit), _MAX_BROADCAST_KEYS
    )
    return (
        spans.join(hot_keys.select("key", "n"), "key", "left")
        .withColumn("slices", F.coalesce(F.ceil(F.col("n") / limit), F.lit(1)))
        .withColumn("slice", F.pmod(F.xxhash64(*ROW_KEY, "start"), F.col("slices")))
        .drop("n", "end")
        .repartition("key", "slice")
        .sortWithinPartitions("key", "slice")
        .mapInArrow(partial(suffixes.sort, next_span=next_span), SPAN_COLUMNS)
    )


def _repeated_ranges(
    docs: DataFrame,
    suffixes: SparseSuffixes,
    group_limits: tuple[int, int],
    save: SaveFn,
) -> DataFrame:
    segments = _split_segments(docs, suffixes.length)
    counts = save(_count_anchors(segments, suffixes, group_limits[0]))
    unique_anchors = counts.filter(F.col("n") == 1)
    anchors_per_partition = unique_anchors.count() // get_shuffle_partitions(
        docs.sparkSession
    )
    limit = min(max(anchors_per_partition, group_limits[0]), group_limits[1])

    unique_anchors = unique_anchors.groupBy(_SEGMENT_KEY).agg(
        F.collect_list("number").alias("unique")
    )
    annotated_segments = segments.join(
        hint_shuffle_hash(save(unique_anchors)), _SEGMENT_KEY, "left"
    )
    spans = annotated_segments.mapInArrow(suffixes.cut_stretches, SPAN_COLUMNS)
    range_dfs, span_width = [], suffixes.offsets
    while True:
        span_width = -(-span_width // _NARROWING)
        result = save(_sort_spans(spans, counts, limit, suffixes, span_width))
        range_dfs.append(result.filter(F.isnotnull("end")))
        spans = result.filter(F.isnull("end"))
        if spans.isEmpty():
            return reduce(DataFrame.union, range_dfs)
        counts = save(
            spans.groupBy("key").agg(F.count("*").alias("n")).filter(f"n > {limit}")
        )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges.

    Starts and ends are sorted independently, so a gap is any start greater than the previous end.
    """
    starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > F.get("ends", i - 1))
    )
    ends = F.filter(
        "ends", lambda end, i: F.coalesce(F.get("starts", i + 1) > end, F.lit(True))
    )
    merged = F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )
    boundary_aggs = [
        F.sort_array(F.collect_list(name)).alias(f"{name}s")
        for name in ("start", "end")
    ]
    return (
        ranges.groupBy(ROW_KEY)
        .agg(*boundary_aggs)
        .select(*ROW_KEY, merged.alias("removed"))
    )


def _remove_ranges(data: Column, ranges: Column) -> Column:
    starts = F.array_prepend(ranges["end"], F.lit(0).cast("long"))
    ends = F.array_append(ranges["start"], F.length(data).cast("long"))
    parts = F.zip_with(
        starts, ends, lambda a, b: F.substring(data, a + 1, b - a).cast("string")
    )
    # Spark's concatenation is linear-time only for strings. The casts preserve the raw bytes.
    return F.concat_ws("", parts).cast("binary")


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    group_limits: tuple[int, int] = (1024, 65_536),
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. Matches never cross document boundaries, but may overlap or
    occur in the same document, and all occurrences are removed. Every row is returned with
    ``removed``, the merged ``start``/``end`` ranges, and ``kept``, the remaining bytes. A range
    boundary may split a multi-byte character. An anchor is salted into slices when its suffix count
    exceeds the number of unique anchors per shuffle partition, clamped to ``group_limits``. This
    affects only the query plan, never the result.

    Nothing is removed from null, empty or short texts, and long texts are searched in full.
    Duplicate rows match each other, and null ids are treated like any other id. Other columns pass
    through unless they share a name with an output column. Empty input returns an empty result.
    """
    if min_bytes < 8 or min(group_limits) < 4:
        raise ValueError("min_bytes must be at least 8, and group_limits at least 4")
    with scratch(docs.sparkSession, "suffixes") as save:
        ranges = _repeated_ranges(docs, SparseSuffixes(min_bytes), group_limits, save)
        merged_ranges = stage_table(_merge_ranges(ranges), "repeated-runs")
    removed = F.coalesce(
        "removed", F.array().cast(merged_ranges.schema["removed"].dataType)
    )
    remaining_bytes = bind(
        text_or_empty("row.text").cast("binary"),
        lambda data: _remove_ranges(data, removed),
    )
    return unwrap_rows(
        wrap_rows(docs).join(hint_shuffle_hash(merged_ranges), ROW_KEY, "left"),
        removed=removed,
        kept=remaining_bytes,
    )
