"""Tests for source mixing: target allocation, scheduling and sampled output."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    many_tasks,
    edge_case_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from wordsway.llm import queries
from wordsway.llm.mix_schedule import MixSchedule, allocate_capped_targets, permute
from wordsway.llm.mixing import mix_sources


def make_numbered_corpus(spark):
    """Build a corpus in which each word encodes its document id and position."""
    sources = ["a", "a", "a", "b", "b", None]
    texts = [
        " ".join(f"{doc_id}:{pos}" for pos in range(1 + doc_id % 23))
        for doc_id in range(120)
    ]
    return documents(
        spark,
        [
            (doc_id, text, "en", sources[doc_id % 6])
            for doc_id, text in enumerate(texts)
        ],
    )


def test_excess_is_redistributed_until_no_source_exceeds_cap():
    assert allocate_capped_targets([900, 10, 90, 0], [1, 2, 3, 1], 1_000, 3) == [
        700,
        30,
        270,
        0,
    ]
    assert allocate_capped_targets([5, 5], [1, 0], 100, 3) == [15, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000])
def test_permutations_are_bijective(size):
    def permute_indices(key):
        return permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()

    assert sorted(permute_indices(1)) == list(range(size))
    assert size < 16 or permute_indices(1) != permute_indices(2)


def test_shard_counts_vary_but_sum_to_quotas():
    quotas = np.array([5_000, 0, 3, 2_500])
    schedule = MixSchedule(quotas * 4, quotas, block_words=4, shard_blocks=100, seed=1)
    offsets, counts = map(
        np.array, zip(*map(schedule.source_counts, range(schedule.shards)))
    )
    assert counts.sum(axis=0).tolist() == quotas.tolist()
    assert counts.sum(axis=1).tolist() == [100] * 75 + [3]
    assert (offsets == np.cumsum(counts, axis=0) - counts).all()
    assert 2 < counts[:-1, 0].std() < 10


def test_report_totals_are_within_one_block_of_targets(spark, medium_data):
    usage_df = queries.source_mixing(spark, medium_data)
    sources = (
        usage_df.groupBy("source", "source_size", "target")
        .sum("size", "taken")
        .collect()
    )
    assert sum(row.target for row in sources) == pytest.approx(
        sum(row[3] for row in sources)
    )
    for _, source_size, target, total_words, sampled_words in sources:
        assert total_words == source_size and abs(sampled_words - target) <= 128
    first, second, third, fourth = [row.target for row in sorted(sources)[:4]]
    assert (second, third, fourth) == pytest.approx((2 * first, 3 * first, first))
    assert usage_df.filter("taken > 3 * size").count() == 0


def test_block_contents_match_reported_usage(spark):
    mix = mix_sources(
        make_numbered_corpus(spark), {"a": 1, "b": 2, None: 9}, None, 3, 8, 16
    )
    blocks = mix.blocks().collect()
    assert sorted(16 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block.words) != 8 for block in blocks) <= 4
    word_counts = Counter(word for block in blocks for word in block.words)
    assert max(word_counts.values()) == 3
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == Counter(
        dict(collect_sorted_tuples(mix.usage(), "doc_id", "taken"))
    )
    middle_word_counts = {
        doc_id: word_counts[f"{doc_id}:{(1 + doc_id % 23) // 2}"]
        for doc_id in range(120)
    }
    assert Counter(row.doc_id for row in mix.documents().collect()) == Counter(
        middle_word_counts
    )


def test_sampling_is_independent_of_partitioning(spark):
    docs = make_numbered_corpus(spark)
    expected = collect_sorted_tuples(
        mix_sources(docs, queries.rotating_weights, block_words=8).usage()
    )
    with many_tasks(spark, 3):
        reordered_df = docs.orderBy(F.desc("doc_id")).repartition(5)
        mix = mix_sources(reordered_df, queries.rotating_weights, block_words=8)
        assert collect_sorted_tuples(mix.usage()) == expected


def test_all_edge_case_rows_are_included(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    mix = mix_sources(docs, queries.rotating_weights, total_words=10**9, max_passes=2)
    sizes = sorted(len((row[1] or "").encode().split()) for row in edge_case_rows())
    assert sorted(collect_sorted_tuples(mix.usage(), "size", "taken")) == [
        (size, 2 * size) for size in sizes
    ]
    non_blank_df = docs.filter(F.col("text").rlike(r"\S"))
    assert collect_sorted_tuples(mix.documents()) == collect_sorted_tuples(
        non_blank_df.union(non_blank_df)
    )
    assert mix.blocks().agg(F.sum(F.size("words"))).first()[0] == 2 * sum(sizes)


def test_empty_table(spark):
    mix = mix_sources(documents(spark, []), queries.rotating_weights)
    assert mix.usage().count() == mix.documents().count() == mix.blocks().count() == 0
