"""Mix sources to target weights by sampling fixed-length blocks.

The words of each source's documents are concatenated and split into fixed-length blocks. Each
output shard samples a block count per source, then maps its slots to block numbers through that
source's pseudorandom permutation. A join on the block numbers fetches the blocks. Only positions
are shuffled up to that point; texts are re-read on demand.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsway.execution import collect_bounded, create_local_df, get_shuffle_partitions
from wordsway.llm.columns import (
    ROW_KEY,
    bind,
    row_key,
    unwrap_rows,
    text_or_empty,
    split_words,
    wrap_rows,
)
from wordsway.llm.grouping import with_running_total
from wordsway.llm.mix_schedule import SLOT_COLUMNS, MixSchedule, allocate_capped_targets
from wordsway.llm.staging import hint_shuffle_hash, stage_table

MAX_SOURCES = 200_000
_BLOCK_KEY = ["source_no", "block"]

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]


@dataclass(frozen=True)
class DataMixture:
    """A sampled mixture: each document's offset in its source and each slot's assigned block."""

    docs: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_words: int

    def _fragments(self) -> DataFrame:
        """Split documents at block boundaries into spans of ``n_words`` from ``first_word``."""
        block_words = self.block_words
        blocks = F.expr(
            f"sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})"
        )
        block_start = F.col("block") * block_words - F.col("start")
        return (
            self.layout.filter(F.col("size") > 0)
            .withColumn("block", F.explode(blocks))
            .withColumn("first_word", F.greatest(block_start, F.lit(0)))
            .withColumn(
                "n_words",
                F.least(block_start + block_words, "size") - F.col("first_word"),
            )
        )

    def _usage(self) -> DataFrame:
        midpoint_offset = F.expr("size DIV 2") - F.col("first_word")
        contains_midpoint = (midpoint_offset >= 0) & (
            midpoint_offset < F.col("n_words")
        )
        sample_counts = (
            self._fragments()
            .join(hint_shuffle_hash(self.slots), _BLOCK_KEY)
            .groupBy("row_no")
            .agg(
                F.sum("n_words").alias("taken"),
                F.count_if(contains_midpoint).alias("copies"),
            )
        )
        return self.layout.join(
            hint_shuffle_hash(sample_counts), "row_no", "left"
        ).fillna(0, ["taken", "copies"])

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, source size and target, and sampled words (``taken``)."""
        return self._usage().select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return the sampled blocks: ``source`` and ``words`` for each ``shard`` and ``slot``."""
        span = F.struct(*_BLOCK_KEY, "start", "first_word", "n_words")
        doc_spans = (
            self._fragments().groupBy(ROW_KEY).agg(F.collect_list(span).alias("cuts"))
        )
        texts = self.docs.select(
            *row_key("source"), "source", text_or_empty().alias("text")
        )
        spans_with_words = bind(
            split_words(F.col("text")),
            lambda words: F.transform(
                "cuts",
                lambda s: s.withField(
                    "words", F.slice(words, s["first_word"] + 1, s["n_words"])
                ),
            ),
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "words")))
        return (
            texts.dropDuplicates(ROW_KEY)
            .join(hint_shuffle_hash(doc_spans), ROW_KEY)
            .select("source", F.inline(spans_with_words))
            .groupBy(*_BLOCK_KEY)
            .agg(
                F.first("source").alias("source"),
                F.flatten(sorted_spans["words"]).alias("words"),
            )
            .join(hint_shuffle_hash(self.slots), _BLOCK_KEY)
            .select("shard", "slot", "source", "words")
        )

    def documents(self) -> DataFrame:
        """Return each whole input row once for every time its middle word's block is sampled.

        This avoids length bias, so source proportions are preserved in expectation.
        """
        copy_counts = (
            self._usage()
            .groupBy(ROW_KEY)
            .agg(F.min_by("copies", "start").alias("copies"))
        )
        sampled_docs = wrap_rows(self.docs, "source").join(
            hint_shuffle_hash(copy_counts.filter("copies > 0")), ROW_KEY
        )
        return unwrap_rows(
            sampled_docs.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        )


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    """Collect the word count per source, with sources in code point order and null last."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    table = collect_bounded(totals, MAX_SOURCES, "The list of sources").sort_by(
        "source"
    )
    return dict(zip(table["source"].to_pylist(), table["size"].to_pylist()))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_words: int | None = None,
    max_passes: int = 3,
    block_words: int = 128,
    shard_blocks: int = 16_384,
    seed: int = 42,
) -> DataMixture:
    """Sample ``total_words`` (default: the corpus size) from ``docs``, weighted by ``source``.

    ``weights`` is either a mapping from source to weight (0 if missing) or a function from the
    sorted sources to their weights. Each source is capped at ``max_passes`` passes, and the excess
    is redistributed to the others. Each source ends up within one block of its target. The sample
    depends only on the rows and ``seed``, not on row order or partitioning.

    A null or empty text has no words and is never sampled; a long text spans multiple blocks. A
    null source is treated as a separate source. Duplicate rows and rows with null ids are included.
    Other columns don't affect sampling. Empty input produces an empty mixture.
    """
    spark = docs.sparkSession
    doc_sizes = docs.select(
        "doc_id",
        *row_key("source"),
        F.col("source").cast("string").alias("source"),
        F.size(split_words(text_or_empty())).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    doc_sizes = stage_table(doc_sizes, "mix-sizes")

    source_sizes = _collect_source_sizes(doc_sizes)
    names = list(source_sizes)
    sizes = list(source_sizes.values())
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    total = sum(sizes) if total_words is None else total_words
    targets = allocate_capped_targets(sizes, source_weights, total, max_passes)
    sources = create_local_df(
        spark,
        zip(range(len(names)), names, sizes, map(float, targets)),
        "source_no long, name string, source_size long, target double",
    )

    joined = doc_sizes.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    )
    joined = joined.withColumn("draw", F.xxhash64(F.lit(seed), *ROW_KEY))
    order_by = ["draw", *ROW_KEY, "row_no"]
    layout = with_running_total(joined, ["source_no"], order_by, F.col("size"), "start")

    schedule = MixSchedule.for_targets(sizes, targets, block_words, shard_blocks, seed)
    num_partitions = max(1, min(schedule.shards, get_shuffle_partitions(spark)))
    slots = spark.range(0, schedule.shards, 1, num_partitions).mapInArrow(
        schedule.fill_shards, SLOT_COLUMNS
    )
    return DataMixture(
        docs, stage_table(layout.drop("name", "draw"), "mix-layout"), slots, block_words
    )
